"""A Merkle manifest: one digest for a dataset, and a proof for each of its rows.

The rows of each group (for example a source) are the leaves of a tree in which every
``WIDTH`` neighbours become one node; the roots of the groups, in order, are the leaves of
a last tree. Only every ``STEP``-th level is stored. A proof needs the nodes between two
stored levels too: they are computed again, subtree by subtree, from the stored nodes
below them, give their siblings to the proofs, and are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stowlens.session import materialize

WIDTH = 3
STEP = 4
#: The siblings of a node on each level, from its own up to the root.
PROOF = "array<struct<before string, after string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value is its UTF-8 byte count, a colon and its text, or ``-``
    for NULL, so no two different rows read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof, one after the other."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def manifest(docs: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "source",
             keep: tuple[Column, ...] = ()) -> DataFrame:
    """Build the trees over all rows, and prove each row.

    ``digest`` is the digest of a row (see ``leaf_digest``). Returns ``id``, the columns of
    ``keep``, ``leaf``, ``subroot`` (of the row's group), ``root`` and ``proof``, one row per
    input row. Groups are ordered by their UTF-8 bytes, NULL first, and rows within a group by
    id, NULL first. Repeated ids are ordered by their digests, so equal rows may swap proofs.
    An empty table gives no rows. No group has to fit into one task.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    row = F.struct(F.col(id_col).alias("id"), *keep)
    stored = climb(number(docs.select(group.alias("tree"), row.alias("row"), digest.alias("digest"))))
    subroots = stored[-1].select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("id")).alias("row"), "digest")
    above = climb(number(subroots))
    root = above[-1].select("tree", "pos", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    groups = descend(above, root).select(
        F.col("row.id").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", F.col("digest").alias("subroot"), "root")
    return descend(stored, materialize(groups)).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def number(leaves: DataFrame) -> DataFrame:
    """Add each leaf's position ``pos`` in its tree, and ``height``, the levels above it.

    The rows are sorted over all tasks; counts per tree and task, which are few, turn places
    within a task into positions.
    """
    order = ["tree", "row.id", "digest"]
    rows = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("line", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.select("tree", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("total"))
    height = sum((F.lit(WIDTH ** k) < F.col("total")).cast("int") for k in range(39))
    return rows.join(totals, ["tree", "part"]).select(
        "tree", (F.col("line") - F.col("first") + F.col("start")).alias("pos"), height.alias("height"), "digest", "row")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels, from the leaves to the level where each tree has one node."""
    stored = [materialize(nodes)]
    while (stored[-1].agg(F.max("height")).first()[0] or 0) > 0:
        stored.append(materialize(subtrees(stored[-1]).mapInArrow(tops, "tree string, pos long, height int, digest string")))
    return stored


def subtrees(nodes: DataFrame) -> DataFrame:
    """The stored nodes below each node of the next stored level: a bounded number."""
    members = F.array_sort(F.collect_list(F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "pos", "height")])))
    return nodes.groupBy("tree", F.expr(f"pos div {WIDTH ** STEP}").alias("pos")).agg(F.max("height").alias("height"), members.alias("nodes"))


def rise(digests: list[str], height: int) -> list[list[str]]:
    """The levels of a subtree, from its lowest nodes to its top."""
    levels = [digests]
    for _ in range(min(height, STEP)):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + WIDTH]).encode()).hexdigest() for i in range(0, len(below), WIDTH)])
    return levels


def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            r["digest"] = rise([n["digest"] for n in r.pop("nodes")], r["height"])[-1][0]
            r["height"] = max(r["height"] - STEP, 0)
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("height", pa.int32()), ("digest", pa.string())]))


def descend(stored: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """From the proofs of the top nodes (``tree, pos, proof`` and further columns), those of
    the lowest stored nodes."""
    for nodes in reversed(stored[:-1]):
        proofs = proofs.drop("digest")  # of the node above
        rows = subtrees(nodes).join(proofs, ["tree", "pos"])
        rest = [f for f in proofs.schema if f.name not in ("tree", "pos", "proof")]
        own = rows.schema["nodes"].dataType.elementType
        schema = StructType([StructField("tree", rows.schema["tree"].dataType), *own, proofs.schema["proof"], *rest])
        proofs = rows.mapInArrow(prove, schema)
    if len(stored) == 1:
        proofs = stored[0].drop("height").join(proofs, ["tree", "pos"])
    return proofs


def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of each subtree: its siblings there, then the proof of the top."""
    for batch in batches:
        nodes = batch.column("nodes")
        own = nodes.flatten()
        row, proofs = [], []
        for i, (height, members, above) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("height", "nodes", "proof")))):
            levels = rise([m["digest"] for m in members], height)
            for at in range(len(members)):
                proof = []
                for level in levels[:-1]:
                    start = at - at % WIDTH
                    proof.append({"before": "".join(level[start:at]), "after": "".join(level[at + 1:start + WIDTH])})
                    at //= WIDTH
                row.append(i)
                proofs.append(proof + above)
        take = pa.array(row, pa.int64())
        columns = {"tree": batch.column("tree").take(take)}
        columns |= {f.name: own.field(k) for k, f in enumerate(own.type)}
        columns["proof"] = pa.array(proofs, batch.column("proof").type)
        columns |= {c: batch.column(c).take(take) for c in batch.schema.names if c not in ("tree", "pos", "height", "nodes", "proof")}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
