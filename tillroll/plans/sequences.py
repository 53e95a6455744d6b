"""Products that customers buy one after another.

Frequent sequences are grown product by product. What matters of a customer's
past is only the earliest day on which the sequence so far was complete: if any
later purchase extends it, one after that day does. So every step keeps one row
per customer and sequence and joins it to the days on which the customer bought
the next product. A sequence can only be frequent if each two of its products
are, in their order; that leaves few next products to try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import percent
from tillroll.jobs.storage import frozen, union_all
from tillroll.operators.orders import completed_lines
from tillroll.sources.tables import Tables, as_tables

SHARE_PCT = 5


def _common(rows: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Keys that hold for at least ``least`` customers, with their number. Rows
    are distinct by key and customer."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)


def purchase_sequences(spark: SparkSession, source: "str | Tables", share_pct: int = SHARE_PCT) -> DataFrame:
    """Sequences of two or more different products that at least ``share_pct``
    percent of all buying customers bought on successive days, in that order.

    Other purchases before, between or after don't matter, and a customer counts
    once per sequence.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("customer_id", "order_date"), line_columns=("order_item_id", "product_id"))
    # A busy account has at most one row a product, with its days: the calendar bounds them.
    bought = frozen(lines.groupBy("customer_id", "product_id").agg(F.sort_array(F.collect_set(F.to_date("order_date"))).alias("days")))
    buyers = bought.select("customer_id").distinct().count()
    least = max(1, -(-buyers * share_pct // 100))

    products = _common(bought, ["product_id"], least).select("product_id")
    bought = frozen(bought.join(products, "product_id"))
    ends = bought.select("customer_id", F.array("product_id").alias("products"), F.get("days", F.lit(0)).alias("day"))
    following, levels = None, []
    while True:
        if following is None:
            steps = ends.join(bought.select("customer_id", F.col("product_id").alias("next"), "days"), "customer_id")
        else:
            known = ends.withColumn("last", F.element_at("products", -1)).join(following, "last")
            steps = known.join(bought.select("customer_id", F.col("product_id").alias("next"), "days"), ["customer_id", "next"])
        later = F.array_min(F.filter("days", lambda day: day > F.col("day")))
        steps = steps.where(~F.array_contains("products", F.col("next"))).select("customer_id", F.concat("products", F.array("next")).alias("products"), later.alias("day"))
        steps = frozen(steps.where("day is not null"))
        found = frozen(_common(steps, ["products"], least))
        if found.isEmpty():
            break
        levels.append(found)
        if following is None:
            following = found.select(F.get("products", F.lit(0)).alias("last"), F.get("products", F.lit(1)).alias("next"))
        ends = steps.join(found.select("products"), "products", "left_semi")
    found = union_all(levels) if levels else found
    return found.select(
        F.array_join(F.col("products").cast("array<string>"), ">").alias("products"), F.size("products").alias("length"),
        "customers", percent(F.col("customers"), F.lit(buyers), scale=0).alias("share_pct"),
    )
