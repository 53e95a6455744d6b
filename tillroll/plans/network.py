"""The range as a network of products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.jobs.storage import frozen
from tillroll.operators.orders import completed_lines
from tillroll.plans.prospects import product_likeness
from tillroll.sources.tables import Tables, as_tables

#: Share of its standing that a product passes on to its partners.
PASSED_ON = 0.85
#: Passes between two looks at how much the standings still move.
PASSES = 4


def standings(links: DataFrame, nodes: DataFrame, tolerance: float = 1e-6, most_passes: int = 100) -> DataFrame:
    """``(node, standing)``: a node stands high if nodes that stand high lean on
    it (PageRank).

    ``links(node, other, weight)`` hold both directions; each node passes its
    standing on to the others by weight. A node without links has the least
    standing. The standings are scaled to a mean of 1.
    """
    total = links.groupBy("node").agg(F.sum("weight").alias("total"))
    shares = frozen(links.join(total, "node").select("node", "other", (F.col("weight") / F.col("total")).alias("share")))
    base = 1 - PASSED_ON
    now = frozen(nodes.select("node", F.lit(1.0).alias("standing")))
    for _ in range(0, most_passes, PASSES):
        new = now
        for _ in range(PASSES):
            given = shares.join(new, "node").groupBy(F.col("other").alias("node")).agg(F.sum(F.col("standing") * F.col("share")).alias("given"))
            new = nodes.select("node").join(given, "node", "left").select("node", (base + PASSED_ON * F.coalesce("given", F.lit(0.0))).alias("standing"))
        new = frozen(new)
        moved = new.join(now.withColumnRenamed("standing", "before"), "node").agg(F.max(F.abs(F.col("standing") - F.col("before")))).first()[0]
        now = new
        if moved is None or moved < tolerance:
            break
    mean = now.agg(F.avg("standing")).scalar()
    return now.select("node", (F.col("standing") / mean).alias("standing"))


def product_centrality(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """How strongly each product of the range holds it together.

    ``centrality`` is 1 on average and high for products that many others, which
    matter themselves, are bought with. ``partners`` counts the products bought
    with it in completed orders, and ``dependents`` those that go best with this
    one, so that dropping it would cost them their main companion. Likeness
    instead of order counts keeps a bestseller from being everyone's companion.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=(), line_columns=("order_item_id", "product_id"))
    baskets = frozen(lines.join(t.products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id").distinct())
    likeness = frozen(product_likeness(baskets))
    found = standings(likeness.select(F.col("product_id").alias("node"), F.col("other_id").alias("other"), F.col("likeness").alias("weight")), t.products.select(F.col("product_id").alias("node")))
    partners = likeness.groupBy("product_id").agg(F.count(F.lit(1)).alias("partners"), F.min_by("other_id", F.struct(-F.col("likeness"), "other_id")).alias("main"))
    dependents = partners.groupBy(F.col("main").alias("product_id")).agg(F.count(F.lit(1)).alias("dependents"))
    rows = found.select(F.col("node").alias("product_id"), F.round("standing", 4).alias("centrality")).join(partners, "product_id", "left").join(dependents, "product_id", "left")
    # The range is small next to the sales; one task can rank it.
    place = F.rank().over(Window.orderBy(F.desc("centrality")))
    return rows.select("product_id", "centrality", place.alias("rank"), F.coalesce("partners", F.lit(0)).alias("partners"), F.coalesce("dependents", F.lit(0)).alias("dependents"))
