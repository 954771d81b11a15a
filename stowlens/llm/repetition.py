"""Quality rules on repetition inside a document, from a suffix array of its words.

The suffixes of all texts of a chunk are sorted by prefix doubling, only groups that still
tie being sorted again. Neighbouring suffixes give the longest common prefixes, and with
them every maximal repeated run of words. The union of those runs and the longest of them
are limited.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.llm.batches import map_texts, sums

#: Repeats shorter than this many words occur by chance in ordinary prose.
MIN_REPEAT = 8
#: Limits of acceptable(): share of words inside repeats, and words of the longest repeat.
MAX_COVERED, MAX_LONGEST = 0.35, 100
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure repetition in whole texts; one row per input row.

    ``n_words`` are white-space separated words, ``word_chars`` their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in three-word windows found at
    least twice, ``covered_words`` the words inside repeated runs of ``MIN_REPEAT`` words
    or more, and ``longest_repeat`` the words of the longest such run. NULL and empty
    texts have zeros.
    """
    return map_texts(docs, id_col, text_col, measure_texts, FIELDS)


def acceptable(max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> Column:
    """Whether a measured row's repeats stay within both limits; true for a text without words."""
    return (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)


def measure_texts(texts: list[bytes]) -> dict:
    ids, lengths, chars, dup_lines = [], [], [], []
    seen = 0
    for text in texts:
        words = text.split()
        number = dict.fromkeys(words)
        for i, word in enumerate(number, seen):
            number[word] = i
        # one number that occurs once ends each text, so no repeat crosses it
        ids.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        ids.append(np.array([seen + len(number)]))
        seen += len(number) + 1
        lengths.append(len(words))
        chars.append(len(b"".join(words).decode("utf-8", "replace")))
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    lengths = np.array(lengths)
    in_triples, in_runs, run = repeats(np.concatenate(ids))
    with_end = lengths + 1
    starts = np.cumsum(with_end) - with_end
    return {
        "n_words": lengths, "word_chars": chars,
        "n_symbols": [len(t) - len(t.translate(None, b"#*$%&|<>")) for t in texts],
        "n_dup_lines": dup_lines, "n_repeat_words": sums(in_triples, with_end), "covered_words": sums(in_runs, with_end),
        "longest_repeat": np.maximum.reduceat(run, starts),
    }


def repeats(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each position of a sequence: whether it lies in a repeated run of three, whether
    it lies in a repeated run of ``MIN_REPEAT``, and the longest repeated run of at least
    that length that starts there (else 0)."""
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    first = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, step = [rank.copy()], 1  # ranks by the first 1, 2, 4, ... elements
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n)] + 1
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[tied] = at
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        levels.append(rank.copy())
        tied = tied[~(first & np.append(first[1:], True))]
        step *= 2

    in_triples = np.zeros(n + 3, bool)
    if len(levels) > 1:
        pair = levels[1][:n]
        often = np.flatnonzero(np.bincount(pair, minlength=n)[pair] > 1)
        key = pair[often] * (n + 1) + levels[0][np.minimum(often + 2, n)] + 1
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        at = often[count[same] > 1]
        for i in range(3):
            in_triples[at + i] = True

    run = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    least = MIN_REPEAT.bit_length() - 1  # the level whose runs are at most MIN_REPEAT long
    if len(levels) > least:
        close = levels[least][a] == levels[least][b]
        a, b = a[close], b[close]
        i, j, common = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (levels[level][i] == levels[level][j]) & (i < n) & (j < n)
            common += same << level
            i, j = np.minimum(i + (same << level), n), np.minimum(j + (same << level), n)
        common[common < MIN_REPEAT] = 0
        np.maximum.at(run, a, common)
        np.maximum.at(run, b, common)
    edges = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(run)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + run[at], -1)
    return in_triples[:n], np.cumsum(edges)[:n] > 0, run
