"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is that of its class, given the tokens before it, times its own
within the class. Classes are hashes of the token. The class follows a softmax over hashed
features of the previous two tokens (each alone, the nearer one and both together). Within
a class only a bias per token is a feature, whose best values are the token counts, so that
factor comes from exact counts over the whole training text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.llm import common as C
from stowlens.llm.batches import chunks
from stowlens.llm.lookup import frequent, look_up, word_counts
from stowlens.session import materialize

CLASSES = 32
BUCKETS = 1 << 15
#: Bound on a class score, so that no exponential overflows or vanishes.
LARGEST = 40
#: Rows of the weight table that travel together when tasks' updates are added up.
BLOCK = 512
#: Tokens per gradient step of a task, and its size.
STEP_TOKENS, RATE = 8192, 0.5
#: Parts of the training text; each is one round of updates from all tasks.
ROUNDS = 2
#: Ends each text; no word can hold it.
END = b"\n"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Token hashes of all texts in a row, tokens per text, and the tokens themselves."""
    split = [[*text.lower().split(), END] for text in texts]
    lengths = np.array([len(t) for t in split])
    return np.fromiter((h for t in split for h in map(zlib.crc32, t)), np.int64, lengths.sum()), lengths, split


def features(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The three weight rows of each token's context; a text starts with an empty context."""
    one = np.concatenate([[0], hashes[:-1]])
    two = np.concatenate([[0, 0], hashes[:-2]])[:len(hashes)]
    starts = np.cumsum(lengths) - lengths
    one[starts] = 0
    two[starts] = 0
    two[np.minimum(starts + 1, len(two) - 1)[lengths > 1]] = 0
    mixed = [one * 0x9E3779B1, two * 0x85EBCA77 + 1, (one * 31 + two) * 0xC2B2AE3D + 2]
    return np.stack([(m >> 15 & BUCKETS - 1).astype(np.uint16) for m in mixed])


def class_scores(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's exponential score in each context, and their sums."""
    scores = weights.take(rows[0], axis=0)
    for of_kind in rows[1:]:
        scores += weights.take(of_kind, axis=0)
    scores += weights[BUCKETS]
    np.exp(np.clip(scores, -LARGEST, LARGEST, out=scores), out=scores)
    return scores, scores @ np.ones(CLASSES, np.float32)


def descend(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step in place; rows seen often move less."""
    error, total = class_scores(weights, rows)
    error /= total[:, None]
    error[np.arange(len(classes)), classes] -= 1
    for of_kind in rows:
        order = np.argsort(of_kind, kind="stable")
        at = of_kind[order]
        begin = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        row = at[begin]
        seen[row] += np.diff(np.append(begin, len(at)))
        weights[row] -= RATE * np.add.reduceat(error.take(order, axis=0), begin, axis=0) / np.sqrt(seen[row] * len(rows))[:, None]


def fit(training: DataFrame, text_col: str, prior: np.ndarray) -> np.ndarray:
    """Train the class weights on whole texts. Each task follows the gradient over its own
    texts from the shared weights; rows are then averaged by how often each task saw them.
    The weight table has a fixed size, whatever the input."""
    weights = np.zeros((BUCKETS + 1, CLASSES), np.float32)
    weights[BUCKETS] = np.log(prior)
    source = training.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    part = F.pmod(F.xxhash64("__text"), F.lit(ROUNDS))
    for round_ in range(ROUNDS):
        shared = source.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value.copy(), np.zeros(BUCKETS, np.float32)
            for _, texts in chunks(batches):
                hashes, lengths, _ = tokens(texts)
                rows = features(hashes, lengths)
                for s in range(0, len(hashes), STEP_TOKENS):
                    descend(own, seen, rows[:, s:s + STEP_TOKENS], hashes[s:s + STEP_TOKENS] % CLASSES)
            moved = (own - shared.value)[:BUCKETS] * seen[:, None]
            blocks = [b for b in range(BUCKETS // BLOCK) if seen[b * BLOCK:(b + 1) * BLOCK].any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array([moved[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in blocks], pa.binary()),
                 pa.array([seen[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in blocks], pa.binary())], names=["block", "moved", "seen"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, list[np.ndarray]] = {}  # of the few blocks that this task gets
            for batch in batches:
                for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                    new = [np.frombuffer(p, np.float32).astype(np.float64) for p in parts]
                    total[block] = [a + b for a, b in zip(total[block], new)] if block in total else new
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), *(pa.array([t[i].tobytes() for t in total.values()], pa.binary()) for i in (0, 1))],
                names=["block", "moved", "seen"])

        fields = "block int, moved binary, seen binary"
        updates = source.where(part == round_).mapInArrow(run, fields).repartition("block").mapInArrow(add, fields)
        for block, moved, seen in updates.collect():  # the weight table at most
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            count = np.maximum(np.frombuffer(seen), 1)[:, None]
            weights[at] += (np.frombuffer(moved).reshape(BLOCK, CLASSES) / count).astype(np.float32)
        shared.unpersist()
    return weights


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model of the rows for which ``training`` holds.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text.
    Returns one row per input row: ``id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``unigram`` (log10 probability by token counts with one added,
    a yardstick) and ``score`` (log10 probability by the model). NULL and empty texts are the
    end alone. With no training rows every token is unknown.
    """
    learned = docs.where(training)
    counts = materialize(word_counts(learned, C.ascii_lower(F.col(text_col)), (END.decode(),)))
    mass = np.ones(CLASSES)  # one for what training has not seen
    all_tokens = distinct = 0
    for k, n, v in counts.groupBy(F.pmod(F.crc32("word"), F.lit(CLASSES))).agg(F.sum("n"), F.count("*")).collect():
        mass[k] += n + v
        all_tokens, distinct = all_tokens + n, distinct + v
    weights = docs.sparkSession.sparkContext.broadcast(fit(learned, text_col, mass / mass.sum()))
    known = {w: math.log10(n + 1) for w, n in frequent(counts, "n").items()}
    log_mass = np.log10(mass)

    def summarize(texts: list[bytes]) -> tuple[list[dict[bytes, int]], dict]:
        hashes, lengths, split = tokens(texts)
        rows, classes = features(hashes, lengths), hashes % CLASSES
        share = np.empty(len(hashes))
        for s in range(0, len(hashes), STEP_TOKENS):
            of_step = classes[s:s + STEP_TOKENS]
            scores, total = class_scores(weights.value, rows[:, s:s + STEP_TOKENS])
            share[s:s + STEP_TOKENS] = scores[np.arange(len(of_step)), of_step] / total
        given = np.concatenate([[0], np.cumsum(np.log10(share) - log_mass[classes])])
        ends = np.cumsum(lengths)
        left, seen, logs = [], [], []
        for words in split:
            found = Counter(words)
            left.append({w: n for w, n in found.items() if w not in known})
            own = [(n, known[w]) for w, n in found.items() if w in known]
            seen.append(sum(n for n, _ in own))
            logs.append(sum(n * log for n, log in own))
        return left, {"tokens": lengths, "seen": seen, "logs": np.array(logs, float), "context": given[ends] - given[ends - lengths]}

    lines = look_up(docs, id_col, text_col, counts, "n", summarize, "tokens long, seen long, logs double, context double")
    found = F.coalesce("value", F.lit(0))
    logs = F.sum(F.col("logs") + F.col("n") * F.log10(found + 1))
    return lines.groupBy("id", "row").agg(
        F.sum("tokens").alias("n_tokens"), F.sum(F.col("seen") + F.when(found > 0, F.col("n")).otherwise(0)).alias("n_known"),
        logs.alias("logs"), F.sum("context").alias("context"),
    ).select("id", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
             (F.col("logs") - F.col("n_tokens") * float(np.log10(all_tokens + distinct + 1))).alias("unigram"),
             (F.col("logs") + F.col("context")).alias("score"))
