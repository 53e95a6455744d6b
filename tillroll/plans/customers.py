"""Per-customer order histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import rounded_ratio
from tillroll.operators.orders import anchor_time, completed_orders, current_orders, is_status, line_revenue
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.schema import CANCELLED, COMPLETED, RETURNED
from tillroll.sources.tables import Tables, as_tables


def order_revenue(order_items: DataFrame) -> DataFrame:
    """Revenue of every order id in the line table, one row per order.

    Lines are hash-partitioned on ``order_id`` once; de-duplication and the
    sum stay inside those partitions.
    """
    lines = order_items.select("order_id", "order_item_id", "quantity", "unit_price").repartition("order_id")
    unique = lines.dropDuplicates(["order_id", "order_item_id"])
    return unique.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def customer_lifetime_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per customer with a current order: first and last order, order counts
    by status, completed revenue and returned value (orders without lines
    still count as orders)."""
    t = as_tables(spark, source)
    orders = current_orders(t.shop_orders, keep_payment=False).select(
        "order_id", "customer_id", "order_date", "order_status"
    )
    with_value = orders.join(order_revenue(t.order_items), "order_id", "left")
    zero = F.lit(0).cast("decimal(31,2)")

    def value_of(status: str):
        return F.coalesce(F.sum(F.when(is_status(status), F.col("revenue"))), zero).cast("decimal(31,2)")

    return with_value.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(is_status(COMPLETED)).alias("completed_orders"),
        F.count_if(is_status(CANCELLED)).alias("cancelled_orders"),
        F.count_if(is_status(RETURNED)).alias("returned_orders"),
        value_of(COMPLETED).alias("completed_revenue"),
        value_of(RETURNED).alias("returned_value"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""{WITH_LINES},
rev AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM uniq_items GROUP BY 1),
o AS (SELECT c.*, r.revenue FROM cur_orders c LEFT JOIN rev r USING (order_id))
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(31,2)) AS completed_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_status = 'Returned'), 0) AS DECIMAL(31,2)) AS returned_value
FROM o GROUP BY customer_id
"""


def customer_repeat_interval(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per customer with two or more completed orders (with lines): the mean
    number of days between consecutive orders."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    repeat = per_customer.where(F.col("completed_orders") >= 2)
    span = F.datediff(F.to_date("_last"), F.to_date("_first"))
    return repeat.select(
        "customer_id",
        "completed_orders",
        rounded_ratio(span, F.col("completed_orders") - F.lit(1), scale=0).alias("mean_gap_days"),
    )


CUSTOMER_REPEAT_INTERVAL_SQL = f"""{WITH_LINES},
c AS (
    SELECT customer_id, count(DISTINCT order_id) AS completed_orders,
           date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS span
    FROM done_lines GROUP BY 1
)
SELECT customer_id, completed_orders, {ratio_sql('span', 'completed_orders - 1')} AS mean_gap_days
FROM c WHERE completed_orders >= 2
"""


def customer_churn_flags(spark: SparkSession, source: "str | Tables", factor: int = 3) -> DataFrame:
    """Repeat customers (two or more completed orders with lines) whose days
    from their last completed order to the anchor exceed ``factor`` times
    their own mean days between consecutive completed orders.

    The test is done on whole numbers, ``days_since_last * (orders - 1) >
    factor * span``, so the rounding of the reported mean never decides a
    flag. One aggregate per customer after the per-order collapse; the hot
    customer is one group of partially aggregated rows.
    """
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    repeat = per_customer.where(F.col("completed_orders") >= 2)
    span = F.datediff(F.to_date("last_order_date"), F.to_date("_first"))
    since = F.datediff(F.to_date(anchor_time(t.shop_orders)), F.to_date("last_order_date"))
    measured = repeat.select(
        "customer_id",
        "completed_orders",
        "last_order_date",
        span.alias("_span"),
        since.alias("days_since_last"),
    )
    flagged = measured.where(
        F.col("days_since_last").cast("long") * (F.col("completed_orders") - F.lit(1))
        > F.lit(factor) * F.col("_span").cast("long")
    )
    return flagged.select(
        "customer_id",
        "completed_orders",
        "last_order_date",
        rounded_ratio("_span", F.col("completed_orders") - F.lit(1), scale=0).alias("mean_gap_days"),
        "days_since_last",
    )


CUSTOMER_CHURN_FLAGS_SQL = f"""{WITH_LINES},
c AS (
    SELECT customer_id, count(DISTINCT order_id) AS completed_orders, max(order_date) AS last_order_date,
           date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS span
    FROM done_lines GROUP BY 1
),
m AS (
    SELECT c.*, date_diff('day', CAST(last_order_date AS DATE),
                          CAST((SELECT max(order_date) FROM shop_orders) AS DATE)) AS days_since_last
    FROM c WHERE completed_orders >= 2
)
SELECT customer_id, completed_orders, last_order_date, {ratio_sql('span', 'completed_orders - 1')} AS mean_gap_days,
       days_since_last
FROM m WHERE days_since_last * (completed_orders - 1) > 3 * span
"""


def customer_survival(spark: SparkSession, source: "str | Tables", ended_after: int = 180) -> DataFrame:
    """Share of customers still active n days after their first purchase.

    A customer's life runs from the first to the last completed purchase. It has
    ended if ``ended_after`` days have passed since without another; otherwise
    its end is yet unknown. Such customers count as active up to now and leave
    the sum afterwards, so recent ones don't pull the share down
    (Kaplan-Meier estimate).
    """
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    lives = orders.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ended = F.datediff(anchor_time(t.shop_orders), "last") > ended_after
    # One row per length of life, bounded by the calendar.
    by_days = lives.groupBy(F.datediff("last", "first").alias("days")).agg(F.count(F.lit(1)).alias("customers"), F.count_if(ended).alias("ended"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ends = by_days.withColumn("at_risk", F.sum("customers").over(longer)).where("ended > 0")
    return ends.select("days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("active_share"))


CUSTOMER_SURVIVAL_SQL = f"""{WITH_LINES},
lives AS (SELECT customer_id, CAST(min(order_date) AS DATE) AS first, CAST(max(order_date) AS DATE) AS last FROM done_lines GROUP BY 1),
by_days AS (
    SELECT last - first AS days, count(*) AS customers,
           count(*) FILTER (WHERE (SELECT CAST(max(order_date) AS DATE) FROM shop_orders) - last > 180) AS ended
    FROM lives GROUP BY 1
),
risk AS (SELECT *, sum(customers) OVER (ORDER BY days DESC) AS at_risk FROM by_days)
SELECT days, at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY days) AS active_share FROM risk WHERE ended > 0
"""
