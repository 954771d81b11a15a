"""Language scores, language identification and repetition rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from small_texts import vocabulary

from stowlens.llm import langid, maxent, repetition


def test_language_model(spark, docs, texts, nothing):
    got = {r.id: r for r in maxent.score(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(seen.values())
    for i, own in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.unigram == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert r.score < 0
    assert maxent.score(nothing, F.lit(True)).count() == 0
    assert maxent.score(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_language_model_learns_order(spark):
    """Words that follow each other in training make held-out text likelier than their counts do."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["a b c", "d e f", "g h i"]) for _ in range(120))) for i in range(200)]
    found = maxent.score(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") % 5 != 0).where("id % 5 = 0")
    base, model = found.agg(F.sum("unigram"), F.sum("score")).first()
    assert model > 0.8 * base


def test_word_probability_sums_all_segmentations():
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    tables = langid.piece_tables(ranks)
    assert sum(map(len, tables)) == len(ranks.splitlines())
    begin = np.cumsum([0, *map(len, tables)])
    p = np.append(np.random.default_rng(0).random(begin[-1]) / 1e4, 0)[:, None]
    listed = [b" the", b"x", " été".encode(), b" internationally"]

    def total(word: bytes) -> float:
        upto = [1.0]
        for end in range(1, len(word) + 1):
            upto.append(0.0)
            for n in range(1, min(len(tables), end) + 1):
                piece = word[end - n:end]
                at = np.flatnonzero(tables[n - 1] == (int.from_bytes(piece, "little") if n <= 8 else piece))
                upto[-1] += upto[end - n] * p[begin[n - 1] + at, 0].sum()
        return math.log(upto[-1])

    assert langid.Lattice(listed, tables).word_logs(p)[:, 0] == pytest.approx([total(w) for w in listed])


def test_language_of_held_out_texts(spark, docs, texts, nothing):
    rng, ranks = random.Random(2), vocabulary("byte_bpe_multi_50k.tiktoken")
    parts = {"xx": ["the", "ing", "and", "er"], "yy": ["che", "ella", "gli", "zione"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(20)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    made = spark.createDataFrame([*rows, (500, None, "xx"), (501, "12 34", "yy"), (502, "the", None)], "doc_id int, text string, lang string")
    got = {r.id: r.lang_pred for r in langid.identify(made, F.col("doc_id") % 4 != 0, ranks).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert got[500] == got[501] == "und" and got[502] in parts
    assert langid.identify(docs, F.lit(False), ranks).where("lang_pred <> 'und'").count() == 0
    assert langid.identify(nothing, F.lit(True), ranks).count() == 0


def test_repetition():
    rng = random.Random(1)
    texts = [b"", b" ", b"a", b"a " * 30] + [b" ".join(rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    texts += [t + b" zz\nzz\nzz\nzz " + t for t in texts[4:10]]
    got = repetition.measure_texts(texts)
    for i, text in enumerate(texts):
        words = text.split()
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        triples = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        covered, longest = set(), 0
        for a in range(len(words)):
            for b in range(len(words)):
                n = 0
                while a != b and max(a, b) + n < len(words) and words[a + n] == words[b + n]:
                    n += 1
                if n >= repetition.MIN_REPEAT:
                    covered |= set(range(a, a + n))
                    longest = max(longest, n)
        assert (got["n_repeat_words"][i], got["covered_words"][i], got["longest_repeat"][i]) == (len(triples), len(covered), longest)
    assert got["n_dup_lines"][-1] == 1


def test_repetition_of_odd_rows(docs, texts, nothing):
    found = repetition.measure(docs).withColumn("fine", repetition.acceptable()).toPandas().set_index("id")
    assert len(found) == len(texts) and not found.fine[texts.index("Aa " * 3000)] and found.fine[texts.index(None)]
    assert repetition.measure(nothing).count() == 0
