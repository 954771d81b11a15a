"""Language identification by unigram pieces summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be
cut into pieces in many ways; the forward algorithm sums the probability of all of them, so
no single segmentation has to be chosen. A text's score is the product over its words, and
the language with the largest share wins. Piece probabilities are learned by expectation
maximization over the same lattice of segmentations.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.llm.batches import map_texts

#: Labelled rows per language to learn from, on average; all of them if there are fewer.
SAMPLE = 1000
#: Bytes after which a word is cut, or those of the longest piece if that is longer.
WORD = 24
#: Words whose lattices are held at once.
WORDS_AT_ONCE = 16_384
EM_ROUNDS = 4
UNDETERMINED = "und"


@lru_cache(maxsize=2)
def piece_tables(ranks: bytes) -> list[np.ndarray]:
    """All pieces of the vocabulary, sorted, by length: up to 8 bytes as integers, longer ones as bytes."""
    pieces: dict[int, list[bytes]] = {}
    for line in ranks.splitlines():
        piece = base64.b64decode(line.split()[0])
        pieces.setdefault(len(piece), []).append(piece)
    return [np.sort(np.array([int.from_bytes(p, "little") for p in pieces.get(n, [])], np.uint64) if n <= 8 else np.array(pieces.get(n, []), f"S{n}"))
            for n in range(1, max(pieces) + 1)]


def find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys


class Lattice:
    """All pieces inside each of a list of words (bytes)."""

    def __init__(self, words: list[bytes], tables: list[np.ndarray]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.order = np.argsort(-lengths, kind="stable")  # longest first: words that reach a place are a prefix
        self.longest = int(lengths.max(initial=0))
        padded = np.frombuffer(b"".join(w.ljust(self.longest + 8, b"\0") for w in words), np.uint8).reshape(len(words), -1)[self.order]
        self.lengths = lengths[self.order]
        reach = [int(np.searchsorted(-self.lengths, -end, "right")) for end in range(self.longest + 1)]
        begin = np.cumsum([0, *map(len, tables)])
        self.missing = int(begin[-1])
        heads = np.unique(np.concatenate([np.ascontiguousarray(t.view(np.uint8).reshape(len(t), -1)[:, :8]).view("<u8").ravel()
                                          for t in tables[8:] if len(t)] or [np.zeros(0, np.uint64)]))
        self.edges = []  # (start, end, words that reach it, piece number or ``missing``)
        for start in range(self.longest):
            eight = np.ascontiguousarray(padded[:reach[start + 1], start:start + 8]).view("<u8").ravel()
            most = min(len(tables), self.longest - start)
            for n in range(1, min(8, most) + 1):
                rows = slice(reach[start + n])
                at, there = find(eight[rows] & np.uint64((1 << 8 * n) - 1), tables[n - 1])
                self.edges.append((start, start + n, rows, np.where(there, begin[n - 1] + at, self.missing)))
            # Few words go on like a longer piece, so these edges list the words that have it.
            rows = np.flatnonzero(find(eight[:reach[start + 9]], heads)[1]) if most > 8 else np.zeros(0, np.int64)
            for n in range(9, most + 1):
                rows = rows[rows < reach[start + n]]
                at, there = find(np.ascontiguousarray(padded[rows, start:start + n]).view(f"S{n}").ravel(), tables[n - 1])
                if there.any():
                    self.edges.append((start, start + n, rows[there], begin[n - 1] + at[there]))
        self.edges.sort(key=lambda e: e[1])

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Probability of each word's first bytes up to each place, by column of ``p``."""
        total = np.zeros((self.longest + 1, len(self.lengths), p.shape[1]))
        total[0] = 1
        for start, end, rows, piece in self.edges:
            total[end, rows] += total[start, rows] * p[piece]
        return total

    def word_logs(self, p: np.ndarray) -> np.ndarray:
        """Log probability of each word in its given order."""
        total = self.forward(p)
        logs = np.empty(total.shape[1:])
        logs[self.order] = np.log(total[self.lengths, np.arange(len(self.lengths))])
        return logs

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of words seen ``counts`` times."""
        ahead, n = self.forward(p), len(self.lengths)
        behind = np.zeros_like(ahead)
        behind[self.lengths, np.arange(n)] = 1
        whole = ahead[self.lengths, np.arange(n), 0]
        uses = np.zeros(self.missing + 1)
        for start, end, rows, piece in sorted(self.edges, key=lambda e: -e[0]):
            share = behind[end, rows] * p[piece]
            behind[start, rows] += share
            uses += np.bincount(piece, counts[self.order][rows] * ahead[start, rows, 0] * share[:, 0] / whole[rows], len(uses))
        return uses


def parts(text: bytes, tables: list[np.ndarray]) -> list[bytes]:
    """Words in lower case with the space before them, long ones cut."""
    longest = max(WORD, len(tables))
    words = text.decode("utf-8", "replace").lower().encode("utf-8", "replace").split()
    return [w[i:i + longest] for w in (b" " + w for w in words) for i in range(0, len(w), longest)]


def learn(labelled: DataFrame, ranks: bytes, text_col: str, lang_col: str, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Piece probabilities of each language in ``labelled``: names and a table of pieces by
    languages. A language learns from about ``sample`` of its rows, chosen by hash, in one
    task; the tables have a fixed size for each language."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = {r["lang"]: sample / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return [], np.zeros((0, 0))
    below = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(s)) for lang, s in share.items()])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < below * 1_000_000)

    def maximize(frame: pd.DataFrame) -> pd.DataFrame:
        counts: dict[bytes, int] = {}
        tables = piece_tables(ranks)
        for text in frame["text"]:
            for part in parts(text.encode(), tables):
                counts[part] = counts.get(part, 0) + 1
        p = np.full((sum(map(len, tables)) + 1, 1), 1e-4)
        p[-1] = 0
        if counts:
            lattice, n = Lattice(list(counts), tables), np.array(list(counts.values()), float)
            for _ in range(EM_ROUNDS):
                uses = lattice.expected(p, n)[:-1] + 0.01
                p[:-1, 0] = uses / uses.sum()
        return pd.DataFrame({"lang": [frame["lang"].iloc[0]], "p": [p[:, 0].tobytes()]})

    learned = sorted(chosen.groupBy("lang").applyInPandas(maximize, "lang string, p binary").collect())
    return [r["lang"] for r in learned], np.column_stack([np.frombuffer(r["p"]) for r in learned]) if learned else np.zeros((0, 0))


def identify(docs: DataFrame, training: Column, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of whole texts, learning from labelled rows where ``training`` holds.

    ``ranks`` is the content of a rank file of a byte-level vocabulary (about a megabyte).
    Returns one row per input row: ``id``, the columns of ``keep``, ``lang_pred`` and
    ``score``, the language's share of the text's probability. NULL, empty and letterless
    texts are ``und`` with score 0, as is every text if there is nothing to learn from.
    """
    names, table = learn(docs.where(training), ranks, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def predict(texts: list[bytes]) -> dict:
        tables = piece_tables(ranks)
        split = [parts(t, tables) if any(map(str.isalpha, t.decode("utf-8", "replace"))) else [] for t in texts]
        every = sorted({w for words in split for w in words}, key=len)  # words of like length make small lattices
        if not names or not every:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        number = {w: i for i, w in enumerate(every)}
        logs = np.concatenate([Lattice(every[i:i + WORDS_AT_ONCE], tables).word_logs(shared.value) for i in range(0, len(every), WORDS_AT_ONCE)])
        langs, scores = [], []
        for words in split:
            if not words:
                langs.append(UNDETERMINED), scores.append(0.0)
                continue
            total = logs[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            langs.append(names[best]), scores.append(float(1 / np.exp(total - total[best]).sum()))
        return {"lang_pred": langs, "score": scores}

    return map_texts(docs, id_col, text_col, predict, "lang_pred string, score double", keep)
