"""Sales against the campaign calendar and the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_label
from tillroll.functions.exact import growth_percent
from tillroll.operators.orders import completed_lines
from tillroll.operators.tallies import customer_tallies
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.sources.tables import Tables, as_tables, reference_table

MONEY_SUM = "decimal(31,2)"


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and day, from as many days before its start as it
    lasts to its end. Campaigns that end before they start have none."""
    length = F.date_diff("ends_on", "starts_on") + 1
    return campaigns.where("ends_on >= starts_on").select(
        "campaign_id",
        F.col("category_id").alias("of_category"),
        F.col("store_id").alias("of_store"),
        "starts_on",
        F.explode(F.sequence(F.date_sub("starts_on", length), "ends_on")).alias("day"),
    )


def campaign_performance(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per campaign: completed orders, buyers, units and revenue of the products
    and stores it covers while it ran, and the revenue of the equally long time
    just before.

    Sales are summed per customer, day, store and category before they meet the
    campaigns, and per campaign and customer right after, within the same task.
    """
    t = as_tables(spark, source)
    campaigns = reference_table(spark, source, "campaigns")
    lines = completed_lines(t.shop_orders, t.order_items).withColumn("day", day_of("order_date"))
    lines = lines.join(t.products.select("product_id", "category_id"), "product_id", "left")
    covered = (F.col("of_category").isNull() | (F.col("of_category") == F.col("category_id"))) & (
        F.col("of_store").isNull() | (F.col("of_store") == F.col("store_id"))
    )
    matched = customer_tallies(lines, ["day", "store_id"]).join(campaign_days(campaigns), "day").where(covered)
    running = F.col("day") >= F.col("starts_on")
    orders = F.when(F.col("of_category").isNull(), F.col("whole_orders")).otherwise(F.col("orders"))
    buyers = matched.groupBy("campaign_id", "customer_id").agg(
        F.sum(F.when(running, orders)).alias("orders"),
        F.count(F.when(running, 1)).alias("visits"),
        F.sum(F.when(running, F.col("units"))).alias("units"),
        F.sum(F.when(running, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(~running, F.col("revenue"))).alias("baseline_revenue"),
    )
    sums = buyers.groupBy("campaign_id").agg(
        F.sum("orders").alias("orders"),
        F.count(F.when(F.col("visits") > 0, 1)).alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("baseline_revenue").alias("baseline_revenue"),
    )
    none = F.lit(0)
    return (
        campaigns.select("campaign_id", "campaign_name")
        .join(sums, "campaign_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            *(F.coalesce(c, none).cast("long").alias(c) for c in ("orders", "customers", "units")),
            *(F.coalesce(c, none).cast(MONEY_SUM).alias(c) for c in ("revenue", "baseline_revenue")),
        )
        .withColumn("uplift_pct", growth_percent("revenue", "baseline_revenue"))
    )


CAMPAIGN_PERFORMANCE_SQL = f"""{WITH_LINES},
sold AS (
    SELECT d.*, CAST(d.order_date AS DATE) AS sold_on, p.category_id
    FROM done_lines d LEFT JOIN products p ON p.product_id = d.product_id
),
fits AS (
    SELECT c.campaign_id, s.sold_on >= c.starts_on AS running, s.order_id, s.customer_id, s.quantity, s.line_revenue
    FROM campaigns c JOIN sold s
      ON s.sold_on BETWEEN c.starts_on - CAST(c.ends_on - c.starts_on + 1 AS INTEGER) AND c.ends_on
     AND (c.category_id IS NULL OR c.category_id = s.category_id)
     AND (c.store_id IS NULL OR c.store_id = s.store_id)
    WHERE c.ends_on >= c.starts_on
),
sums AS (
    SELECT campaign_id, count(DISTINCT order_id) FILTER (running) AS orders,
           count(DISTINCT customer_id) FILTER (running) AS customers,
           coalesce(sum(quantity) FILTER (running), 0) AS units,
           coalesce(sum(line_revenue) FILTER (running), 0) AS revenue,
           coalesce(sum(line_revenue) FILTER (NOT running), 0) AS baseline
    FROM fits GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name, coalesce(orders, 0), coalesce(customers, 0), coalesce(units, 0),
       coalesce(revenue, 0), coalesce(baseline, 0), {ratio_sql('revenue - baseline', 'baseline', times=100)}
FROM campaigns c LEFT JOIN sums s ON s.campaign_id = c.campaign_id
"""


def price_spans(price_changes: DataFrame) -> DataFrame:
    """List price and cost of each product with the days they held for.

    Of several changes on one day the one with the highest id holds;
    ``until`` is the day of the next change, null for the last.
    """
    per_day = price_changes.groupBy("product_id", F.col("valid_from").alias("since")).agg(
        F.max_by(F.struct("list_price", "unit_cost", "price_change_id"), "price_change_id").alias("price")
    )
    following = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    return per_day.select("product_id", "since", following.alias("until"), "price.list_price", "price.unit_cost", "price.price_change_id")


def product_margin_history(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per product and month: completed units and revenue, with list value,
    markdown and profit at the price and cost that held on the order day.

    Lines are summed per product and day first, so a product sold in every
    tenth order line meets its price history with one row a day.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("order_date",))
    sales = lines.groupBy("product_id", day_of("order_date").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    prices = price_spans(reference_table(spark, source, "price_changes")).withColumnRenamed("product_id", "priced_id")
    held = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    priced = sales.join(prices, (F.col("product_id") == F.col("priced_id")) & held, "left")

    def total(value) -> "F.Column":
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    known, units = F.col("priced_id").isNotNull(), F.col("units").cast("decimal(18,0)")
    monthly = priced.groupBy("product_id", month_label("day").alias("month")).agg(
        F.sum("units").alias("units"),
        total(F.col("revenue")).alias("revenue"),
        total(F.when(~known, F.col("revenue"))).alias("unpriced_revenue"),
        total(units * F.col("list_price")).alias("list_value"),
        total(units * F.col("unit_cost")).alias("cost"),
    )
    charged = (F.col("revenue") - F.col("unpriced_revenue")).cast(MONEY_SUM)
    return monthly.select(
        "product_id",
        "month",
        "units",
        "revenue",
        "unpriced_revenue",
        "list_value",
        (F.col("list_value") - charged).alias("markdown"),
        (charged - F.col("cost")).alias("profit"),
    )


PRODUCT_MARGIN_HISTORY_SQL = f"""{WITH_LINES},
priced AS (
    SELECT d.product_id, strftime(d.order_date, '%Y-%m') AS month, d.quantity, d.line_revenue,
           (SELECT {{'list': c.list_price, 'cost': c.unit_cost}} FROM price_changes c
            WHERE c.product_id = d.product_id AND c.valid_from <= CAST(d.order_date AS DATE)
            ORDER BY c.valid_from DESC, c.price_change_id DESC LIMIT 1) AS price
    FROM done_lines d
)
SELECT product_id, month, sum(quantity), sum(line_revenue),
       coalesce(sum(line_revenue) FILTER (price IS NULL), 0),
       coalesce(sum(quantity * price.list), 0),
       coalesce(sum(quantity * price.list - line_revenue) FILTER (price IS NOT NULL), 0),
       coalesce(sum(line_revenue - quantity * price.cost) FILTER (price IS NOT NULL), 0)
FROM priced GROUP BY product_id, month
"""
