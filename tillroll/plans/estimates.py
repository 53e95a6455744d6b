"""Approximate and sampled estimates of sales measures.

- Distinct buyers per month with HyperLogLog++ (``approx_count_distinct``):
  fixed-size sketches per month instead of a shuffle of every
  (month, customer) pair.
- Order-value percentiles per year with ``percentile_approx`` (a mergeable
  quantile summary; each returned value is one that occurs in the data).
- Heavy-hitter products by line count. Partial aggregation already folds
  each product's lines into one counter per task, so the counts are exact
  at the cost of a sketch; the threshold is taken against the exact total.
- Store revenue per year from a fixed one-percent sample of order ids,
  filtered on both tables before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.operators.orders import completed_lines, completed_orders
from tillroll.plans.common_sql import WITH_LINES
from tillroll.sources.tables import Tables, as_tables


def approx_distinct_customers_monthly(
    spark: SparkSession, source: "str | Tables", relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    return orders.groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("long").alias("approx_customers")
    )


def approx_order_value_quantiles(spark: SparkSession, source: "str | Tables", accuracy: int = 10_000) -> DataFrame:
    """Per year: completed orders and the approximate median, 90th and 99th
    percentile of order value (rank error about 1/``accuracy``)."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date",))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    yearly = orders.groupBy(F.year("order_date").alias("yr")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return yearly.select(
        "yr",
        "orders",
        F.col("_q")[0].cast("decimal(31,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(31,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(31,2)").alias("p99"),
    )


def heavy_hitter_products(spark: SparkSession, source: "str | Tables", min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of all completed lines."""
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=())
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    # One row per product id: the total is a window over that bounded table,
    # so the line pipeline runs once.
    counted = per_product.withColumn("_total", F.sum("approx_lines").over(Window.partitionBy()))
    total = F.col("_total")
    hitters = counted.where(F.col("approx_lines") >= total * F.lit(min_share))
    return hitters.select(
        "product_id",
        "approx_lines",
        (F.col("approx_lines").cast("double") * F.lit(100.0) / total.cast("double")).alias("share_pct"),
    )


HEAVY_HITTER_PRODUCTS_SQL = f"""{WITH_LINES},
c AS (SELECT product_id, count(*) AS approx_lines FROM done_lines GROUP BY 1),
n AS (SELECT sum(approx_lines) AS total FROM c)
SELECT product_id, approx_lines, approx_lines * 100.0 / (SELECT total FROM n) AS share_pct
FROM c WHERE approx_lines >= 0.01 * (SELECT total FROM n)
"""


def sampled_revenue_estimate(
    spark: SparkSession, source: "str | Tables", modulus: int = 100, residue: int = 7
) -> DataFrame:
    """Yearly completed revenue per store estimated from the orders whose
    id leaves ``residue`` modulo ``modulus`` (a fixed 1/``modulus`` sample).

    The sample is applied to both tables before the join, so only the
    sampled rows are shuffled.
    """
    t = as_tables(spark, source)
    in_sample = (F.col("order_id") % F.lit(modulus)) == F.lit(residue)
    orders = completed_orders(
        t.shop_orders.where(in_sample), t.order_items.where(in_sample), keys=("store_id", "order_date")
    )
    per_store = orders.groupBy("store_id", F.year("order_date").alias("yr")).agg(
        F.count(F.lit(1)).alias("sampled_orders"), F.sum("revenue").alias("sampled_revenue")
    )
    return per_store.withColumn(
        "estimated_revenue", (F.col("sampled_revenue") * F.lit(modulus)).cast("decimal(34,2)")
    )


SAMPLED_REVENUE_ESTIMATE_SQL = f"""{WITH_LINES}
SELECT store_id, CAST(year(order_date) AS BIGINT) AS yr, count(DISTINCT order_id) AS sampled_orders,
       sum(line_revenue) AS sampled_revenue, CAST(sum(line_revenue) * 100 AS DECIMAL(34,2)) AS estimated_revenue
FROM done_lines WHERE order_id % 100 = 7
GROUP BY 1, 2
"""
