"""Merkle manifests against a plain tree, and proofs of rows that were changed."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stowlens.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_trees_and_proofs(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "large": 700, "é": 82, "z": 243}
    rows = [(i, source, f"text {i}\n" if i % 3 else None, "mine") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, "a", "no id", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string").repartition(7)
    changed = F.replace("text", F.lit("\n"), F.lit(""))
    make = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("source"), text)
    found = merkle.manifest(docs, make(F.col("text")), keep=(make(changed).alias("changed"),)).select(
        "*", merkle.fold(F.col("leaf"), F.col("proof")).alias("same"), merkle.fold(F.col("changed"), F.col("proof")).alias("other"),
        merkle.siblings(F.col("proof")).alias("siblings")).collect()
    assert len(found) == len(rows)

    trees = {}
    for i, source, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        trees.setdefault(source, []).append(leaf(i, source, text))
    subroots = {s: root_of(trees[s]) for s in sorted(trees, key=lambda s: (s is not None, (s or "").encode()))}
    root = root_of(list(subroots.values()))
    known = {leaf(i, source, text): (i, source, text) for i, source, text, _ in rows}
    for r in found:
        i, source, text = known[r.leaf]
        assert (r.id, r.subroot, r.root, r.same) == (i, subroots[source], root, root)
        assert (r.other == root) == (text is None or "\n" not in text)
    one = next(r for r in found if known[r.leaf][1] == "b" and r.leaf == trees["b"][3])
    top = list(subroots.values())
    assert one.siblings == digest(*trees["b"][:3]) + top[4] + top[5] + digest(*top[:3]) + digest(top[6])


@pytest.mark.parametrize("rows", [[], [(1, "a", "x")]])
def test_smallest_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = merkle.manifest(docs, merkle.leaf_digest(F.col("doc_id"), F.col("text"))).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in found] == [(leaf(1, "x"),) * 3 + ([],) for _ in rows]
