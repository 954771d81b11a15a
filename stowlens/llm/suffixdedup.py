"""Removing passages that an earlier document has, by prefix doubling over sampled places.

Every passage of the threshold length holds one sampled half-length prefix: the one with the
smallest name among those inside it, and equal passages hold the same one. First, whole
stretches of text that a document with a smaller id has are found and set aside. In what is
left, Spark ranks only the sampled prefixes by the documents that have them; passages whose
sampled prefix another document shares are then doubled to full length and ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowlens.llm.batches import chunks

MIN_BYTES = 50
#: Passage starts handled at once in a task.
BLOCK = 1 << 19
#: Average passage starts of a stretch (a power of two).
STRETCH = 256
#: Most passage starts of a piece, one bit each.
PIECE = 32
ODD = np.uint64(0x9E3779B97F4A7C15)


class Starts(NamedTuple):
    """The passage starts of some texts, and the stretches they form."""

    text: np.ndarray
    at: np.ndarray
    anchor: np.ndarray  #: name of the sampled prefix inside the passage
    heads: np.ndarray  #: first start of each stretch
    stretch: np.ndarray  #: name of each stretch


def mixed(name: np.ndarray) -> np.ndarray:
    name = name * ODD
    return name ^ name >> np.uint64(29)


def prefix_names(text: bytes, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` (8 or more) bytes from each place of a text."""
    n = len(text) - length + 1
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    name = np.zeros(n, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        name = mixed(name ^ eight[at:at + n])
    return name


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done:width - done + n])


def passage_starts(texts: list[bytes], threshold: int) -> Iterator[Starts]:
    """All passage starts of the texts, about ``BLOCK`` at a time."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - threshold + 1, BLOCK):
            held.append((number, at, text[at:at + BLOCK + threshold - 1]))
            size += len(held[-1][2])
            if size >= BLOCK:
                yield measure(held, threshold)
                held, size = [], 0
    if held:
        yield measure(held, threshold)


def measure(parts: list[tuple[int, int, bytes]], threshold: int) -> Starts:
    numbers, offsets, data = zip(*parts)
    length = np.array([len(d) for d in data])
    count = length - threshold + 1
    first = np.cumsum(count) - count
    inside = np.arange(count.sum()) - np.repeat(first, count)
    place = inside + np.repeat(np.cumsum(length) - length, count)
    half = (threshold + 1) // 2
    short = prefix_names(b"".join(data), half)
    here = short[place]
    cut = here >> np.uint64(20) & np.uint64(STRETCH - 1) == 0
    cut[first] = True
    heads = np.flatnonzero(cut)
    order = np.arange(len(here)) - np.repeat(heads, np.diff(heads, append=len(here)))
    whole = mixed(here) + short[place + threshold - half]
    stretch = np.add.reduceat(mixed(mixed(whole) + order.astype(np.uint64)), heads)
    return Starts(np.repeat(numbers, count), inside + np.repeat(offsets, count),
                  smallest(short, threshold - half + 1)[place], heads, stretch)


def breaks(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def members(names: np.ndarray, text: np.ndarray, listed: pa.Array) -> np.ndarray:
    """Which names are among those that a list column has for their text."""
    size = np.array([len(v) if v.is_valid else 0 for v in listed], np.int64)
    found = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    salt = mixed(np.arange(len(size), dtype=np.uint64))
    return np.isin(names + salt[text], found + np.repeat(salt, size))


def late_stretches(rows: DataFrame, threshold: int) -> DataFrame:
    """For each id the stretches that a smaller id has too."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            for s in passage_starts(texts, threshold):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(s.text[s.heads])), pa.array(s.stretch.view(np.int64))], names=["id", "name"])

    kind = rows.schema["id"].dataType.simpleString()
    named = rows.where("id is not null").select("id", "__text").mapInArrow(name, f"id {kind}, name long")
    ranked = named.withColumn("first", F.min("id").over(Window.partitionBy("name")))
    return ranked.where("first < id").groupBy("id").agg(F.collect_list("name").alias("late"))


def left_open(s: Starts, late: pa.Array) -> np.ndarray:
    """The passage starts outside late stretches."""
    gone = members(s.stretch, s.text[s.heads], late)
    return np.flatnonzero(~np.repeat(gone, np.diff(s.heads, append=len(s.at))))


def shared_prefixes(texts: DataFrame, threshold: int) -> DataFrame:
    """For each id the sampled prefixes, outside late stretches, that another id has too."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in chunks(batches):
            for s in passage_starts(data, threshold):
                rest = left_open(s, batch.column(3))
                if len(rest):
                    rest = rest[breaks(s.text[rest], s.anchor[rest])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(s.text[rest])), pa.array(s.anchor[rest].view(np.int64))], names=["id", "name"])

    kind = texts.schema["id"].dataType.simpleString()
    same = Window.partitionBy("name")
    named = texts.mapInArrow(name, f"id {kind}, name long").where("id is not null")
    ranked = named.select("id", "name", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last"))
    return ranked.where("first < last").groupBy("id").agg(F.collect_list("name").alias("shared"))


def repeated_places(texts: DataFrame, threshold: int) -> DataFrame:
    """For each id the passages outside late stretches that a smaller id has: places from
    ``at`` on, one bit of ``bits`` each, in the text with the hash ``th``."""
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in chunks(batches):
            for s in passage_starts(data, threshold):
                rest = left_open(s, batch.column(3))
                rest = rest[members(s.anchor[rest], s.text[rest], batch.column(4))]
                if not len(rest):
                    continue
                begin = breaks(s.text[rest], s.anchor[rest], s.at[rest] - np.arange(len(rest)))
                order = np.arange(len(rest)) - np.repeat(begin, np.diff(begin, append=len(rest)))
                begin = np.flatnonzero(order % PIECE == 0)
                size = np.diff(begin, append=len(rest))
                text, at = s.text[rest[begin]], s.at[rest[begin]]
                piece = [data[t][a:a + n + threshold - 1] for t, a, n in zip(text.tolist(), at.tolist(), size.tolist())]
                of = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), pa.array(s.anchor[rest[begin]].view(np.int64)), pa.array(at.astype(np.int32)), pa.array(piece, pa.binary())],
                    names=["id", "th", "anchor", "at", "piece"])

    # A left join, like the last one, so that all steps read one shuffle of the texts.
    pieces = texts.join(shared_prefixes(texts, threshold), "id", "left").mapInArrow(cut, f"id {kind}, th long, anchor long, at int, piece binary")
    last = F.octet_length("piece") - threshold
    passages = pieces.repartition("anchor").select("*", F.explode(F.sequence(F.lit(0), last)).alias("bit")).select(
        "id", "th", "anchor", "at", "bit", F.xxhash64(F.substring("piece", F.col("bit") + 1, F.lit(threshold))).alias("name"))
    ranked = passages.withColumn("first", F.min("id").over(Window.partitionBy("anchor", "name"))).where("first < id")
    bits = ranked.groupBy("anchor", "id", "th", "at").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    return bits.groupBy("id").agg(F.collect_list(F.struct("th", "at", "bits")).alias("places"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = MIN_BYTES) -> DataFrame:
    """Remove every byte inside ``threshold`` (16 or more) bytes that also start in a document with a smaller id.

    Texts are UTF-8 bytes of less than 2 GB, matches never cross documents, and passages are
    judged on the input. Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes). NULL is an empty text. Rows
    with the same id are no source for each other, and rows without an id none for any.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("th"), text.alias("__text"))
    texts = rows.join(late_stretches(rows, threshold), "id", "left")
    joined = texts.join(repeated_places(texts, threshold), "id", "left")
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in chunks(batches):
            spans: list[list] = [[] for _ in data]
            for s in passage_starts([t if v.is_valid else b"" for t, v in zip(data, batch.column(3))], threshold):
                late = members(s.stretch, s.text[s.heads], batch.column(3))
                size = np.diff(s.heads, append=len(s.at))[late]
                for i, at, n in zip(s.text[s.heads[late]].tolist(), s.at[s.heads[late]].tolist(), size.tolist()):
                    spans[i].append((at, at + n + threshold - 1))
            out = [remaining(t, v, p.values if p.is_valid else None, th, threshold)
                   for t, v, p, th in zip(data, spans, batch.column(4), batch.column(1).to_pylist())]
            removed, runs, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in data], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remaining(text: bytes, spans: list[tuple[int, int]], places: pa.StructArray | None, th: int, threshold: int) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left of a text."""
    if not spans and places is None:
        return 0, 0, text
    edges = np.zeros(len(text) + 1, np.int32)
    if spans:
        begin, end = np.array(spans).T
        np.add.at(edges, begin, 1)
        np.add.at(edges, end, -1)
    if places is not None:
        own = places.field("th").to_numpy() == th
        piece, bit = np.nonzero(places.field("bits").to_numpy()[own, None] >> np.arange(PIECE) & 1)
        at = places.field("at").to_numpy()[own][piece] + bit
        np.add.at(edges, at, 1)
        np.add.at(edges, at + threshold, -1)
    gone = np.cumsum(edges, dtype=np.int32)[:-1] > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
    return int(gone.sum()), int(runs), np.frombuffer(text, np.uint8)[~gone].tobytes()
