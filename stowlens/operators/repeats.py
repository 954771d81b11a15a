"""Dropping exact repeats from wide tables that have few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.session import materialize

#: Fingerprints that are sent to every task (8 bytes each) at most.
MOST_SENT = 4_000_000


def distinct_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with exact repeats once, as ``distinct`` gives them, or with one row for each
    value of ``keys``.

    A first pass counts 8-byte fingerprints. A row whose fingerprint no other row has can't
    have a repeat and stays where it is; only the others are shuffled whole and compared. If
    they are too many for that, all rows are.
    """
    mark = F.xxhash64(*(keys or rows.columns))
    shared = materialize(rows.select(mark.alias("_mark")).groupBy("_mark").count().where("count > 1").select("_mark"))
    if shared.count() > MOST_SENT:
        return rows.dropDuplicates(list(keys or rows.columns))
    marked, shared = rows.withColumn("_mark", mark), F.broadcast(shared)
    alone = marked.join(shared, "_mark", "left_anti").drop("_mark")
    return alone.unionByName(marked.join(shared, "_mark", "left_semi").drop("_mark").dropDuplicates(list(keys or rows.columns)))
