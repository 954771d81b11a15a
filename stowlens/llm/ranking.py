"""Ranked lexical search: the best documents for each query, found with two hierarchies.

Documents and queries are vectors over the queries' terms. Neighbouring documents form
nodes of two sizes, and neighbouring queries form groups; each node holds the largest value
of each term within it. The product of two nodes bounds all scores between them, so a pair
whose bound is below the weakest of the best scores known for its queries is left out with
everything in it. All values are whole numbers, so no bound is ever too low by rounding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowlens.llm.batches import map_texts
from stowlens.session import materialize

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Queries times their distinct terms handled in one pass over the documents.
BLOCK_CELLS = 8_000_000
#: One document in so many gives the first bounds.
FIRST = 64
#: Floats add whole numbers exactly up to here.
EXACT = 2 ** 53


def terms(text: str | bytes | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Shape:
    """How many documents are searched together, and are in a node and in a leaf; how many
    queries are in a group."""

    chunk: int = 4096
    node: int = 512
    leaf: int = 64
    group: int = 8


@dataclass
class Queries:
    """A block of queries: their ids and terms, and after ``weigh`` their hierarchy."""

    shape: Shape
    ids: list = field(default_factory=list)
    found: list[Counter] = field(default_factory=list)
    place: dict[bytes, int] = field(default_factory=dict)

    def add(self, key, words: list[bytes]) -> None:
        self.ids.append(key)
        self.found.append(Counter(words))
        for word in words:
            self.place.setdefault(word, len(self.place))

    def weigh(self, weights: np.ndarray) -> None:
        """Put queries that share a rare term next to each other."""
        rarest = [max((int(weights[self.place[w]]), self.place[w]) for w in c) for c in self.found]
        order = sorted(range(len(self.ids)), key=rarest.__getitem__)
        self.ids, self.found = [self.ids[i] for i in order], [self.found[i] for i in order]
        longest = max(sum(c.values()) for c in self.found)
        kind = np.float64 if longest * int(weights.max()) * 1_000_000 < EXACT else np.int64
        self.weights, self.counts = weights, np.zeros((len(self.ids), len(self.place)), kind)
        for i, c in enumerate(self.found):
            self.counts[i, [self.place[w] for w in c]] = list(c.values())
        self.groups = np.maximum.reduceat(self.counts, np.arange(0, len(self.ids), self.shape.group), axis=0)


def query_blocks(queries: DataFrame, id_col: str, text_col: str, shape: Shape) -> Iterator[Queries]:
    """Queries in blocks of bounded size; those without a term match nothing and are left out."""
    block = Queries(shape)
    for key, text in queries.select(id_col, text_col).toLocalIterator():
        if words := terms(text):
            if block.ids and (len(block.ids) + 1) * (len(block.place) + len(set(words))) > BLOCK_CELLS:
                yield block
                block = Queries(shape)
            block.add(key, words)
    if block.ids:
        yield block


def rank(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
         query_id: str = "item_id", query_text: str = "text", shape: Shape = Shape()) -> DataFrame:
    """The ``k`` best documents of each query by term frequency, document length and rarity.

    With N documents that hold a term, L terms in all and n in the document, a term that
    stands in df documents weighs floor(1000 ln((2N+2)/(2df+1))); standing tf times in the
    document it adds weight * (10^9 tf div (1000 tf + 12 (75 + 25 n N div L))), once for each
    time it stands in the query. Returns ``query``, ``rank`` (from 1), ``id`` and ``score``
    for scores above 0; equal scores go by id, NULL first. Every row of ``queries`` and every
    row of ``docs`` counts for itself, also if it repeats another. NULL texts have no terms.
    A query without a match, and an empty table on either side, give no rows. Other columns
    are not read. The documents are read once for each block of queries (about a thousand).
    """
    spark = docs.sparkSession
    kinds = queries.schema[query_id].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    columns = f"row long, id {kinds[1]}, score long"
    result, row = spark.createDataFrame([], f"{columns}, query {kinds[0]}"), 0
    for block in query_blocks(queries, query_id, query_text, shape):
        vectors = materialize(map_texts(docs, id_col, text_col, counter(block.place), "n long, terms array<int>, tf array<int>"))
        total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not total[0]:
            break
        df = np.zeros(len(block.place), np.int64)
        for t, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            df[t] = n
        block.weigh(np.array([floor(1000 * log((2 * total[0] + 2) / (2 * n + 1))) for n in df.tolist()]))
        vectors = vectors.where(F.size("terms") > 0)
        first = vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST)) == 0).mapInArrow(search(block, total, k, None, row), columns)
        last = Window.partitionBy("row").orderBy(F.desc("score"))
        bounds = first.withColumn("place", F.row_number().over(last)).where(F.col("place") == k).select("row", "score").collect()
        floors = np.ones(len(block.ids), np.int64)
        for at, score in bounds:
            floors[at - row] = score
        keys = spark.createDataFrame([(row + i, key) for i, key in enumerate(block.ids)], f"row long, query {kinds[0]}")
        result = result.unionByName(vectors.mapInArrow(search(block, total, k, floors, row), columns).join(F.broadcast(keys), "row"))
        row += len(block.ids)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def counter(place: dict[bytes, int]):
    """Count a text's terms, and each term that a query has."""
    def run(texts: list[bytes]) -> dict:
        n, ends, found, tf = [], [0], [], []
        for text in texts:
            words = terms(text)
            n.append(len(words))
            for word, times in Counter(words).items():
                if word in place:
                    found.append(place[word])
                    tf.append(times)
            ends.append(len(found))
        return {"n": n, "terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                "tf": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tf, pa.int32()))}

    return run


def search(queries: Queries, total: tuple[int, int], k: int, floors: np.ndarray | None, row: int):
    """Search a task's documents, chunk by chunk, with bounds that rise on the way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((len(queries.ids), k), np.int64)
        least = np.ones(len(queries.ids), np.int64) if floors is None else floors.copy()
        for docs in gathered(batches, queries.shape.chunk):
            doc, query, score = pairs(queries, total, docs, least)
            ids = docs.column("id").combine_chunks()
            place = np.empty(len(ids), np.int64)
            place[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            order = np.lexsort((place[doc], -score, query))
            doc, query, score = doc[order], query[order], score[order]
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            nth = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
            doc, query, score, nth = (a[nth < k] for a in (doc, query, score, nth))
            new = np.zeros_like(known)
            new[query, nth] = score
            known = np.sort(np.concatenate([known, new], axis=1), axis=1)[:, k:]
            least = np.maximum(least, known[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(query + row), ids.take(pa.array(doc)), pa.array(score)], names=["row", "id", "score"])

    return run


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Small batches together, and large ones in parts."""
    waiting, rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), size):
            waiting.append(batch.slice(start, size))
            rows += len(waiting[-1])
            if rows >= size:
                yield pa.Table.from_batches(waiting)
                waiting, rows = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def pairs(queries: Queries, total: tuple[int, int], docs: pa.Table, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of documents and queries that score ``least`` or more: document, query, score."""
    lists = docs.column("terms").combine_chunks()
    term = lists.flatten().to_numpy()
    tf = docs.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
    lengths = lists.value_lengths().to_numpy()
    m = 75 + 25 * docs.column("n").to_numpy() * total[0] // total[1]
    doc = np.repeat(np.arange(len(lengths)), lengths)
    value = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
    # Documents that share a rare term become neighbours.
    rarest = np.lexsort((term, queries.weights[term], doc))[np.cumsum(lengths) - 1]
    order = np.lexsort((term[rarest], queries.weights[term[rarest]]))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    at = place[doc]

    by_place = np.argsort(at, kind="stable")
    at, term, value = at[by_place], term[by_place], value[by_place]
    shape, kind, size = queries.shape, queries.counts.dtype, len(queries.place)
    leaves = np.zeros((-(-len(order) // shape.leaf), size), kind)
    np.maximum.at(leaves.reshape(-1), at // shape.leaf * size + term, value.astype(kind))
    step = shape.node // shape.leaf
    nodes = np.maximum.reduceat(leaves, np.arange(0, len(leaves), step), axis=0)
    weakest = np.minimum.reduceat(least, np.arange(0, len(least), shape.group))
    open_groups = nodes @ queries.groups.T >= weakest
    found = []
    for node in np.flatnonzero(open_groups.any(axis=1)):
        own = np.flatnonzero(np.repeat(open_groups[node], shape.group)[:len(least)])
        counts = queries.counts[own]
        open_leaves = leaves[node * step:(node + 1) * step] @ counts.T >= least[own]
        for leaf in np.flatnonzero(open_leaves.any(axis=1)):
            some = open_leaves[leaf]
            first = (node * step + leaf) * shape.leaf
            start, end = np.searchsorted(at, (first, first + shape.leaf))
            vectors = np.zeros((shape.leaf, size), kind)
            vectors[at[start:end] - first, term[start:end]] = value[start:end]
            scores = vectors @ counts[some].T
            d, q = np.nonzero(scores >= least[own[some]])
            found.append((order[first + d], own[some][q], scores[d, q].astype(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found))
