"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """For each ``node`` of the undirected links ``a``, ``b`` the smallest node it reaches
    (``label``). No links give an empty table.

    Every round each node takes the smallest label next to it and then the label of that
    label, so rounds grow with the logarithm of the longest path. Each round is written to
    the shared work folder; only a count of changes reaches the driver.
    """
    both = materialize(links.select("a", "b").unionAll(links.select("b", "a")))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        least = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("new"))
        target = labels.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
        jumped = materialize(least.join(target, F.col("new") == F.col("t_node")).select(
            "node", F.least("new", "t_label").alias("label"), (F.least("new", "t_label") < F.col("label")).alias("changed")))
        labels = jumped.select("node", "label")
        if jumped.where("changed").isEmpty():
            return labels
