"""Removing lines that repeat an earlier line of the corpus, up to a few edits.

Equal lines of any length meet in a group-by on their digests; lines that are long enough
are also compared with slightly different ones.
Two lines at most k edits apart agree on one of any k + 1 segments of the shorter one, a
little shifted at most. Each line is indexed by its segments and probes the segments that a
line of its own or a slightly smaller length could have. Lines that meet are compared by a
banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowlens.llm.batches import chunks
from stowlens.session import materialize

MAX_EDITS = 2
#: Shorter lines (in code points) go only if they repeat an earlier one exactly: a few edits
#: can turn a short line into an unrelated one.
MIN_CHARS = 40

#: Names of lines to compare (8 bytes each) up to which they are broadcast.
BROADCAST_LINES = 1_000_000
#: Lines of one key that are compared in one task.
BLOCK = 4096


def segments(length: int, k: int) -> list[tuple[int, int]]:
    """Start and size of k + 1 segments of nearly equal size."""
    size, longer = divmod(length, k + 1)
    starts, at = [], 0
    for i in range(k + 1):
        n = size + (i >= k + 1 - longer)
        starts.append((at, n))
        at += n
    return starts


@lru_cache(maxsize=10_000)
def cuts(n: int, k: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """For a line of ``n`` characters the pieces under which it is indexed, and those that
    find lines of its length or up to ``k`` less: (seed, start, end). The seed stands for the
    indexed line's length and the segment's number."""
    own = [(n * (k + 1) + i, at, at + size) for i, (at, size) in enumerate(segments(n, k))]
    probes = []
    for less in range(min(k, n) + 1):
        for i, (at, size) in enumerate(segments(n - less, k)):
            # edits left of the segment shift it by at most i, those right of it by at most k - i
            first, last = max(0, at - i, at + less - (k - i)), min(n - size, at + i, at + less + (k - i))
            probes += [((n - less) * (k + 1) + i, start, start + size) for start in range(first, last + 1)]
    return own, probes


def keys(line: str, k: int, probing: bool) -> list[int]:
    """Hashes of a line's pieces."""
    raw = line.encode("utf-32-le", "surrogatepass")
    return [xxhash.xxh3_64_intdigest(raw[4 * start:4 * end], seed) for seed, start, end in cuts(len(line), k)[probing]]


def parities(lines: list[str]) -> np.ndarray:
    """For each line a bit for each of 32 character classes, set if an odd number of its
    characters fall in it. An edit changes two bits at most."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32) & 31
    odd = np.bincount(np.repeat(np.arange(len(lines)) * 32, lengths) + codes, minlength=32 * len(lines)).reshape(-1, 32) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int32).ravel()


def within(a: str, b: str, k: int) -> bool:
    """Whether the edit distance is at most ``k``: the column differences of the table are
    kept as bits, in a band of 2k + 1 rows around the diagonal."""
    if abs(len(a) - len(b)) > k:
        return False
    width = 2 * k + 1
    mask, m = (1 << width) - 1, len(a)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << (i + k)
    # bit r of column j stands for row j - k + r of the table; rows above the first cost nothing to leave
    plus, minus = mask & ~((1 << k) - 1), 0
    score = min(k, m)  # value at the lowest row of the band
    for j, c in enumerate(b):
        equal = where.get(c, 0) >> j & mask
        zero = (((equal & plus) + plus) ^ plus | equal | minus) & mask
        right_up = minus | ~(zero | plus) & mask
        right_down = zero & plus
        if j + k < m:
            score += not zero >> 2 * k & 1  # down the diagonal
        else:
            row = m - 1 - j + k  # along the last row
            score += (right_up >> row & 1) - (right_down >> row & 1)
        down = zero >> 1
        plus = (right_down | ~(down | right_up)) & mask
        minus = down & right_up
    return score <= k


def lines_of(text: bytes, min_chars: int) -> Iterator[tuple[int, str]]:
    for i, line in enumerate(text.decode("utf-8", "replace").split("\n")):
        if len(line) >= min_chars:
            yield i, line


def countable(text: bytes, min_chars: int) -> Iterator[tuple[int, str]]:
    """The lines that can repeat another: all but short blank ones, which only part paragraphs."""
    return ((i, line) for i, line in lines_of(text, 1) if len(line) >= min_chars or not line.isspace())


def digest(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line)


def short_name(line: str) -> int:
    return int.from_bytes(digest(line)[:8], "little", signed=True)


def pieces(source: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``key``, ``name``, ``parity`` and ``role`` of each distinct line's pieces: 1 if the key
    is one of its segments, 2 if it looks for a segment of another line, 3 for both. Only keys
    that two lines share are kept."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches):
            lines = list({line for text in texts for _, line in lines_of(text, min_chars)})
            found = [(keys(line, max_edits, False), keys(line, max_edits, True)) for line in lines]
            count = np.fromiter((len(own) + len(others) for own, others in found), np.int64, len(found))
            role = np.repeat(np.tile(np.array([1, 2], np.int8), len(found)), [len(part) for both in found for part in both])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.uint64, count.sum()).view(np.int64)),
                 pa.array(np.repeat(np.fromiter(map(short_name, lines), np.int64, len(lines)), count)),
                 pa.array(np.repeat(parities(lines), count)), pa.array(role)], names=["key", "name", "parity", "role"])

    each = source.mapInArrow(index, "key long, name long, parity int, role byte").repartition("key").groupBy("key", "name", "parity").agg(
        F.bit_or("role").alias("role"))
    group = Window.partitionBy("key")
    shared = (F.col("least") != F.col("most")) & (F.col("roles") == 3)
    return each.withColumns({"least": F.min("name").over(group), "most": F.max("name").over(group), "roles": F.bit_or("role").over(group)}).where(
        shared).drop("least", "most", "roles")


def earlier_matches(source: DataFrame, first: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """For lines at most ``max_edits`` from another that appears earlier: ``line`` and the
    ``first`` place of such a line, among them the earliest.

    ``first`` has the first place of every line. The lines of a key are compared in order of
    appearance, each with the earlier ones until one is close enough, so a large group of
    similar lines takes one comparison for each. Very large groups are compared in blocks.
    """
    found = materialize(pieces(source, max_edits, min_chars))

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches):
            lines = list({line for text in texts for _, line in lines_of(text, min_chars)})
            yield pa.RecordBatch.from_arrays([pa.array(list(map(short_name, lines)), pa.int64()), pa.array(list(map(digest, lines)), pa.binary()),
                                              pa.array(lines, pa.string())], names=["name", "line", "text"])

    wanted = materialize(found.select("name").distinct())
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = source.mapInArrow(texts_of, "name long, line binary, text string").join(wanted, "name", "left_semi").distinct().join(first, "line")
    blocks = found.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.col("name"), F.col("blocks"))
    dealt = found.join(blocks, "key").withColumn("block", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))))
    group = ["key", "block"]
    ordered = dealt.join(materialize(texts), "name").select(*group, "role", "parity", "text", "line", "first").repartition(*group).sortWithinPartitions(*group, "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, earlier = None, []
        for batch in batches:
            rows, hits, places = list(zip(*(c.to_pylist() for c in batch.columns[:5]))), [], []
            for i, (key, block, role, parity, text) in enumerate(rows):
                parity &= 0xFFFFFFFF
                if (key, block) != at:
                    at, earlier = (key, block), []
                for other_role, other_parity, other, place in earlier:
                    # one of the two must look for a segment of the other
                    if (role | other_role) == 3 and (parity ^ other_parity).bit_count() <= 2 * max_edits and within(text, other, max_edits):
                        hits.append(i)
                        places.append(place)
                        break
                earlier.append((role, parity, text, batch.column(6)[i]))
            yield pa.RecordBatch.from_arrays([batch.column(5).take(pa.array(hits, pa.int64())), pa.array([p.as_py() for p in places], batch.schema.field(6).type)],
                                             names=["line", "first"])

    kinds = {f.name: f.dataType.simpleString() for f in first.schema}
    return ordered.mapInArrow(compare, f"line binary, first {kinds['first']}")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove each line that repeats an earlier one, up to ``max_edits`` edits if both have
    ``min_chars`` code points or more, else exactly.

    Earlier means a smaller id, or a smaller line number in the same document; lines are
    judged on the input, so a line also goes if the earlier one goes itself. Blank lines of
    under ``min_chars`` stay. Returns the rows of ``docs`` with the new
    text and two more columns, ``n_lines`` and ``n_removed``. NULL stays NULL with no lines;
    rows that repeat both id and text count as one document. An id of NULL comes first.
    """
    text, th = F.col(text_col), F.xxhash64(text_col)
    source = docs.select(F.col(id_col).alias("id"), th.alias("th"), F.coalesce(text, F.lit("")).cast("binary").alias("__text"))
    kind = source.schema["id"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            found = [(i, at, digest(line)) for i, text in enumerate(texts) for at, line in countable(text, min_chars)]
            row, at, line = zip(*found) if found else ((), (), ())
            index = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0).take(index), rows.column(1).take(index), pa.array(at, pa.int32()), pa.array(line, pa.binary())],
                                             names=["id", "th", "at", "line"])

    lines = materialize(source.mapInArrow(places, f"id {kind}, th long, at int, line binary"))
    first = materialize(lines.groupBy("line").agg(F.min(F.struct("id", "th", "at")).alias("first")))
    near = earlier_matches(source.select("__text"), first, max_edits, min_chars)
    earliest = first.unionByName(near).groupBy("line").agg(F.min("first").alias("first"))
    repeated = lines.join(earliest, "line").where(F.struct("id", "th", "at") != F.col("first"))
    gone = repeated.groupBy(F.col("id").alias("g_id"), F.col("th").alias("g_th")).agg(F.collect_set("at").alias("gone"))

    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), th.alias("th"))
    joined = whole.join(gone, F.col("id").eqNullSafe(F.col("g_id")) & (F.col("th") == F.col("g_th")), "left")
    old = F.split(F.col("row")[text_col], "\n")
    kept = F.array_join(F.filter(old, lambda _, i: ~F.array_contains("gone", i)), "\n")
    new = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(kept)
    return joined.select(*[(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns],
                         F.coalesce(F.size(old), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
