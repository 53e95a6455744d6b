"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch


def _ordered(edges: DataFrame) -> DataFrame:
    """Each undirected link once, loops and nulls dropped."""
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component
    is its smallest node. No links give no rows.

    Each pass points every node at its smallest neighbour, follows the
    pointers to their ends and contracts the links to those ends. The links
    shrink with each pass, and only emptiness tests reach the session.
    """
    edges = scratch.keep(_ordered(edges))
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ends = scratch.keep(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("end"))
            .select("node", F.least("node", "end").alias("end"), F.lit(True).alias("moved"))
        )
        while not ends.where("moved").isEmpty():
            further = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            ends = scratch.keep(
                ends.join(further, "end").select("node", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved"))
            )
        ends = ends.select("node", "end")
        if labels is None:
            labels = ends
        else:
            step = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            labels = scratch.keep(labels.join(step, "end", "left").select("node", F.coalesce("next", "end").alias("end")))
        left = ends.select(F.col("node").alias("a"), F.col("end").alias("x"))
        right = ends.select(F.col("node").alias("b"), F.col("end").alias("y"))
        edges = scratch.keep(_ordered(edges.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))))
    return labels.withColumnRenamed("end", "component")
