"""Dashboard totals and the restatement of closed months."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_label
from tillroll.functions.text import canonical_status
from tillroll.operators.orders import by_order, completed_lines, line_revenue, order_partitions
from tillroll.operators.tallies import customer_tallies
from tillroll.plans.common_sql import WITH_LINES, trimmed
from tillroll.schema import COMPLETED
from tillroll.sources.tables import Tables, as_tables

MONEY_SUM = "decimal(31,2)"
CUBE_DIMS = ("month", "region", "category_id")


def sales_cube(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed sales by month, store region and category, with every subtotal
    and the grand total.

    A dimension that a row sums over is null and has its ``all_...`` flag set,
    so a store without a region stays apart from the total over regions. Lines
    of unknown products, categories or stores are left out.
    """
    t = as_tables(spark, source)
    categories = t.products.select("product_id", "category_id").join(t.categories.select("category_id"), "category_id")
    lines = (
        completed_lines(t.shop_orders, t.order_items)
        .join(categories, "product_id")
        .join(t.stores.select("store_id", "region"), "store_id")
        .withColumn("month", month_label("order_date"))
    )
    # Customers are told apart in every subtotal; all else adds up. A customer's
    # rows are brought together once, so that the subtotals are made and summed
    # in place and only the sums of each task are shuffled.
    choices = [kept for n in range(len(CUBE_DIMS) + 1) for kept in combinations(CUBE_DIMS, n)]
    flags = {"month": "all_months", "region": "all_regions", "category_id": "all_categories"}
    cells = F.array(*(
        F.struct(*(F.when(F.lit(c in kept), F.col(c)).alias(c) for c in CUBE_DIMS), *(F.lit(c not in kept).alias(flag) for c, flag in flags.items()))
        for kept in choices
    ))
    tallies = by_order(customer_tallies(lines, ["month", "region"]), order_partitions(t.order_items, len(choices)), "customer_id")
    each = tallies.select("customer_id", "orders", "whole_orders", "units", "revenue", F.explode(cells).alias("cell"))
    buyers = each.select("*", "cell.*").groupBy("customer_id", *CUBE_DIMS, *flags.values()).agg(
        F.sum("orders").alias("holding"),
        F.sum("whole_orders").alias("whole"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(21,2)").alias("revenue"),
    )
    orders = F.when(F.col("all_categories"), F.col("whole")).otherwise(F.col("holding"))
    return buyers.groupBy(*CUBE_DIMS, *flags.values()).agg(
        F.sum(orders).alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


SALES_CUBE_SQL = f"""{WITH_LINES},
placed AS (
    SELECT strftime(d.order_date, '%Y-%m') AS month, s.region, p.category_id, d.order_id, d.customer_id, d.quantity, d.line_revenue
    FROM done_lines d JOIN products p ON p.product_id = d.product_id
    JOIN categories c ON c.category_id = p.category_id JOIN stores s ON s.store_id = d.store_id
)
SELECT month, region, category_id, grouping(month) = 1, grouping(region) = 1, grouping(category_id) = 1,
       count(DISTINCT order_id), count(DISTINCT customer_id), sum(quantity), sum(line_revenue)
FROM placed GROUP BY CUBE (month, region, category_id) HAVING count(*) > 0
"""


def month_close_restatement(spark: SparkSession, source: "str | Tables", closing_day: int = 6) -> DataFrame:
    """Per order month: completed revenue as known when the month was closed
    against revenue known now, split by cause.

    A month closes at the start of ``closing_day`` of the next month. Orders
    completed now that the feed had not delivered by then are late; others were
    reversed or reinstated since.
    """
    t = as_tables(spark, source)
    next_month = F.add_months(F.trunc(day_of("order_date"), "month"), 1)
    in_time = F.col("loaded_at") < F.date_add(next_month, closing_day - 1).cast("timestamp_ntz")
    done = F.coalesce(canonical_status("order_status") == COMPLETED, F.lit(False))
    feed = t.shop_orders.select("order_id", "order_date", "loaded_at", done.alias("done"))
    partitions = order_partitions(t.order_items)
    if partitions:
        feed = by_order(feed, partitions)
    orders = feed.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"),
        F.max_by("done", "loaded_at").alias("now"),
        F.max_by("done", F.when(in_time, F.col("loaded_at"))).alias("then"),
    )
    items = by_order(t.order_items.select("order_id", "order_item_id", "quantity", "unit_price"), partitions)
    values = items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.sum(line_revenue()).cast("decimal(21,2)").alias("value")
    )
    joined = orders.where(F.col("now") | F.col("then")).join(values, "order_id")

    def total(condition) -> "F.Column":
        return F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0)).cast(MONEY_SUM)

    now, then = F.col("now"), F.col("then")
    return joined.groupBy(month_label("order_date").alias("month")).agg(
        total(then).alias("revenue_at_close"),
        total(now & then.isNull()).alias("late_revenue"),
        total(then & ~now).alias("reversed_revenue"),
        total(now & ~then).alias("reinstated_revenue"),
        total(now).alias("revenue_now"),
    )


MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH
feed AS (
    SELECT *, lower({trimmed('order_status')}) = 'completed' AS done,
           date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes
    FROM shop_orders
),
states AS (
    SELECT order_id, any_value(strftime(order_date, '%Y-%m')) AS month, arg_max(done, loaded_at) AS now,
           arg_max(done, loaded_at) FILTER (loaded_at < closes) AS known
    FROM feed GROUP BY order_id
),
order_values AS (
    SELECT order_id, sum(quantity * unit_price) AS value
    FROM (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_items) GROUP BY order_id
)
SELECT month, coalesce(sum(value) FILTER (known), 0), coalesce(sum(value) FILTER (now AND known IS NULL), 0),
       coalesce(sum(value) FILTER (known AND NOT now), 0), coalesce(sum(value) FILTER (now AND NOT known), 0),
       coalesce(sum(value) FILTER (now), 0)
FROM states JOIN order_values USING (order_id) WHERE now OR known GROUP BY month
"""
