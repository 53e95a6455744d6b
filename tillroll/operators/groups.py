"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs.storage import frozen


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links(a, b)``; the group is its
    smallest node.

    Every node takes the smallest label among its neighbours and then that
    label's own, so labels travel twice as far with each pass. Meant for many
    small groups: the passes follow the longest chain of links.
    """
    both = frozen(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = frozen(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("group")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        ahead = labels.select(F.col("node").alias("group"), F.col("group").alias("ahead"))
        moved = labels.join(near, F.col("node") == F.col("a")).join(ahead, "group").select(
            "node", F.least("near", "ahead", "group").alias("group"), (F.least("near", "ahead") < F.col("group")).alias("moved")
        )
        moved = frozen(moved)
        labels = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return labels
