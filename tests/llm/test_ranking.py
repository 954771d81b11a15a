"""Ranked search against scoring every pair."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest
from small_texts import prose_of

from stowlens.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, items, k):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, Counter(terms(t))) for i, t in docs]
    count, length = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    df = Counter(w for _, c in found for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in found:
            m = 75 + 25 * c.total() * count // max(length, 1)
            score = sum(floor(1000 * log((2 * count + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text))
            scores.append((-score, i))
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(rows)


@pytest.mark.parametrize("small", [False, True])
def test_best_documents(spark, monkeypatch, small):
    if small:  # several chunks, nodes and query blocks, and first bounds from half of the rows
        monkeypatch.setattr(ranking, "BLOCK_CELLS", 900)
        monkeypatch.setattr(ranking, "FIRST", 2)
    shape = ranking.Shape(40, 12, 4, 2) if small else ranking.Shape()
    rng = random.Random(11)
    texts = [prose_of(rng, rng.randint(1, 40)) for _ in range(250)]
    texts += [texts[0]] * 30 + [None, "", "...", "É é É", texts[1].upper(), texts[2] * 200]
    docs = list(enumerate(texts))
    items = [(n, " ".join(texts[n].split()[:12])) for n in range(0, 60, 3)] + [(100, "é É! nothing"), (101, None), (102, "absent"), (103, texts[0]), (103, "é")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, query string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in ranking.rank(table, queries, k=7, shape=shape).collect())
    assert got == expected(docs, items, 7)
    assert ranking.rank(table.limit(0), queries).count() == ranking.rank(table, queries.limit(0)).count() == 0
