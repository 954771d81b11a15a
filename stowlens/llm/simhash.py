"""Near-duplicate documents by SimHash fingerprints, matched through a Golay code.

A 64-bit fingerprint is cut into four segments of 16 bits. Three differing bits leave two
segments with at most one difference between them: one equal, the other equal or one bit
off. The perfect Golay code maps any 23-bit word to the one codeword at most three bits
away, so a segment and its one-bit neighbours decode to a few codeword indices, and two
segments one bit apart always share one. Fingerprints that share an equal segment and an
index of another segment are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.llm.batches import map_texts
from stowlens.operators.graph import connected
from stowlens.session import materialize

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one key that a task compares at once; larger groups are cut into pairs of blocks.
BLOCK = 4096


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the columns of ``keep``, and ``fingerprint`` (64 bits as a long) of each row."""
    return map_texts(docs, id_col, text_col, lambda texts: {"fingerprint": fingerprint_texts(texts, shingle)},
                     "fingerprint long", keep)


def fingerprint_texts(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """A bit is set if more than half of a text's shingle hashes have it set. A text with
    fewer words than a shingle is one shingle; a text without words gives zero."""
    prints = np.zeros((len(texts), 8), np.uint8)
    for i, text in enumerate(texts):
        words = text.lower().split()  # of bytes: A-Z and ASCII white space only
        parts = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts], dtype=">u8")
        ones = np.zeros(64, np.int64)
        for s in range(0, len(hashes), 65_536):  # a bit takes a byte here
            ones += np.unpackbits(hashes[s:s + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        prints[i] = np.packbits(2 * ones > len(hashes))
    return prints.view(">u8").ravel().astype(np.uint64).view(np.int64)


@lru_cache(maxsize=1)
def segment_keys() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit segment the codeword indices of it and its one-bit neighbours, as an
    array of all indices and the place where each segment's begin."""
    generator = 0b110001110101  # of the (23, 12) Golay code
    def remainder(word: np.ndarray) -> np.ndarray:
        word = word.copy()
        for bit in range(22, 10, -1):
            word ^= np.where(word >> bit & 1, generator << (bit - 11), 0)
        return word

    flips = 1 << np.arange(23)
    errors = np.unique(np.concatenate([[0], flips, (flips[:, None] ^ flips).ravel(),
                                       (flips[:, None, None] ^ flips[:, None] ^ flips).ravel()]))
    error_of = np.zeros(2048, np.int64)
    error_of[remainder(errors)] = errors
    words = np.arange(1 << 16)
    index = (words ^ error_of[remainder(words)]) >> 11
    near = np.sort(np.column_stack([index, *(index[words ^ (1 << b)] for b in range(16))]), axis=1)
    new = np.column_stack([np.ones(len(near), bool), near[:, 1:] != near[:, :-1]])
    return near[new], np.concatenate([[0], np.cumsum(new.sum(axis=1))])


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, key) of fingerprints: an equal segment, which one, and a nearby index of another."""
    indices, begins = segment_keys()
    segments = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    rows, keys = [], []
    for j in range(4):
        count = begins[segments[j] + 1] - begins[segments[j]]
        row = np.repeat(np.arange(len(prints)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        index = indices[begins[segments[j]][row] + within]
        for i in range(4):
            if i != j:
                rows.append(row)
                keys.append(((i * 4 + j) << 28) | (segments[i][row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def link_group(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Link each fingerprint to the first one of its connected group: as many links as
    members, whatever the number of close pairs."""
    n = len(values)
    group, step = np.arange(n), max(1, 4_000_000 // n)
    while True:
        before = group.copy()
        for s in range(0, n, step):
            close = np.bitwise_count(values[s:s + step, None] ^ values) <= max_bits
            group[s:s + step] = np.where(close, group, n).min(axis=1)
        group = group[group]
        if (group == before).all():
            break
    moved = group != np.arange(n)
    return np.column_stack([values[moved], values[group[moved]]])


def link_keys(batches: Iterator[pa.RecordBatch], max_bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows (key, fingerprint) sorted by key, and all rows of keys
    with over ``block`` fingerprints, which are left to compare, with their key."""
    last, held = None, np.empty(0, np.int64)  # the key that may go on in the next batch
    aside = None  # the key whose rows pass through uncompared, if it may go on
    for batch in batches:
        keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if aside is not None:
            n = int(np.searchsorted(keys, aside, "right"))
            yield as_rows(values[:n], values[:n], keys[:n])
            keys, values = keys[n:], values[n:]
        if not len(keys):
            continue
        aside = None
        if len(held):
            keys, values = np.concatenate([np.full(len(held), last), keys]), np.concatenate([held, values])
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(np.append(begin, len(keys)))
        last, held = keys[-1], values[begin[-1]:]
        if len(held) > block:
            aside = last
            yield as_rows(held, held, np.full(len(held), last))
            held = held[:0]
        begin, size = begin[:-1], size[:-1]
        for b, n in zip(begin[size > 2], size[size > 2]):
            group = values[b:b + n]
            if n > block:
                yield as_rows(group, group, keys[b:b + n])
            else:
                found = link_group(group.view(np.uint64), max_bits).view(np.int64)
                yield as_rows(found[:, 0], found[:, 1])
        two = begin[size == 2]
        a, b = values[two], values[two + 1]
        close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        yield as_rows(a[close], b[close])
    if len(held) > 1:
        found = link_group(held.view(np.uint64), max_bits).view(np.int64)
        yield as_rows(found[:, 0], found[:, 1])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that connect
    all those at most ``max_bits`` (up to 3) apart; not every pair is written.

    A task sets aside keys with over ``BLOCK`` fingerprints. Those are cut into blocks, and
    each pair of blocks is compared by itself, so no task holds such a key as a whole.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).to_numpy()
            rows, keys = candidate_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["key", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch], block=BLOCK) -> Iterator[pa.RecordBatch]:
        return link_keys(batches, max_bits, block)

    spread = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    sorted_rows = spread.repartition("key").sortWithinPartitions("key")
    first = materialize(sorted_rows.mapInArrow(compared, "a long, b long, key long"))
    links, large = first.where("key IS NULL").select("a", "b"), first.where("key IS NOT NULL").select("key", "a")
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("a"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    dealt = large.join(blocks, "key").select("key", "a", own.alias("own"), other.alias("other"))
    pairs = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "a")

    def crossed(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(link_group(frame["a"].to_numpy().view(np.uint64), max_bits).view(np.int64), columns=["a", "b"])

    return links.unionByName(pairs.groupBy("key", "i", "j").applyInPandas(crossed, "a long, b long")).distinct()


def as_rows(a: np.ndarray, b: np.ndarray, key: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(a), pa.int64()) if key is None else pa.array(key)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), keys], names=["a", "b", "key"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id``, the columns of ``keep``, ``fingerprint`` (a long),
    ``component``, the smallest id of the group, the row's own included, and ``chosen``, true
    for one row of each group, one with that id. Texts without words share the fingerprint
    zero and form a group like any other. A row without an id gets the smallest id of its
    group, NULL if the group has none.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle, keep).withColumn("row", F.monotonically_increasing_id()))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    labels = connected(near_links(distinct, max_bits))
    rooted = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("least"))
    members = rooted.join(smallest, "root").select("fingerprint", "least")
    return prints.join(members, "fingerprint").select(
        "id", *keep, "fingerprint", F.col("least.id").alias("component"), (F.col("row") == F.col("least.row")).alias("chosen"))
