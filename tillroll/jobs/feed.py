"""Applying the order feed incrementally.

``order_feed_merge`` keeps a current-orders table (one row per order id)
up to date by applying the feed in ``loaded_at`` batches.
``incremental_monthly_refresh`` keeps the monthly revenue table up to date
from the feed rows loaded since its last run. Both record their progress in
a small log next to the table, so a stopped run resumes after the last
finished step, and both are idempotent: repeating a step gives the same
table.

The current-orders table is partitioned by order month. Every version of an
order shares its ``order_date``, so a batch rewrites only the months its
orders were placed in: mostly the latest month or two, plus the few months
that late rows and status changes reach back to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.exact import rounded_ratio
from tillroll.functions.text import canonical_status
from tillroll.jobs.storage import append_progress, frozen, progress_mark, read_if_exists, upsert_partitions, write_parquet
from tillroll.operators.orders import ORDER_COLUMNS, completed_lines, order_totals
from tillroll.plans.common_sql import CURRENT_ORDERS_CTE
from tillroll.session import default_target
from tillroll.sources.tables import Tables, as_tables

PERIODS = ("day", "week", "month", "quarter", "year")


def canonical_feed(shop_orders: DataFrame) -> DataFrame:
    """Feed rows with canonical status spelling and their order month."""
    status = F.coalesce(canonical_status("order_status"), F.col("order_status"))
    return shop_orders.select(*ORDER_COLUMNS).withColumn("order_status", status).withColumn(
        "order_month", month_label("order_date")
    )


def apply_feed_batch(spark: SparkSession, rows: DataFrame, target: str) -> list[str]:
    """Upsert one batch of raw feed rows into the current-orders table."""
    return upsert_partitions(
        spark, canonical_feed(rows), target, key=["order_id"], version="loaded_at", partition="order_month"
    )


def read_current_orders(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*ORDER_COLUMNS)


def order_feed_merge(
    spark: SparkSession, source: "str | Tables", target: "str | None" = None, period: str = "year"
) -> DataFrame:
    """Merge the feed into a current-orders table in ``loaded_at`` batches.

    Batches are calendar ``period``s of ``loaded_at``, applied oldest first.
    After each batch the largest ``loaded_at`` it held is appended to
    ``<target>/_progress``; a rerun applies only rows loaded after that
    mark. Returns the final table.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    t = as_tables(spark, source)
    target = target or default_target(spark, "order_feed_merge", source)
    progress = f"{target}/_progress"
    mark = progress_mark(spark, progress, "high_water_mark")
    pending = t.shop_orders if mark is None else t.shop_orders.where(F.col("loaded_at") > F.lit(mark))
    starts = [
        r[0]
        for r in pending.select(F.date_trunc(period, "loaded_at").cast("timestamp_ntz").alias("s"))
        .distinct()
        .orderBy("s")
        .collect()
    ]
    for i, start in enumerate(starts):
        batch = pending.where(F.col("loaded_at") >= F.lit(start))
        if i + 1 < len(starts):
            batch = batch.where(F.col("loaded_at") < F.lit(starts[i + 1]))
        high = batch.agg(F.max("loaded_at")).first()[0]
        apply_feed_batch(spark, batch, target)
        append_progress(spark, progress, [(high,)], "high_water_mark timestamp_ntz")
    return read_current_orders(spark, target)


ORDER_FEED_MERGE_SQL = "WITH " + CURRENT_ORDERS_CTE.strip() + """
SELECT order_id, customer_id, store_id, order_date, payment_method, order_status, loaded_at FROM cur_orders
"""


def _month_ranges(months: list[str]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Contiguous [start, end) instants covering the given yyyy-MM months."""
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for label in sorted(set(months)):
        year, month = (int(x) for x in label.split("-"))
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def in_months(column: str, months: list[str]):
    """Range predicate on a timestamp for a set of months (pushed to the scan)."""
    cond = F.lit(False)
    for start, end in _month_ranges(months):
        cond = cond | ((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
    return cond


def with_monthly_measures(monthly: DataFrame, periods: int = 3) -> DataFrame:
    """Average order value and trailing mean over a stored month table."""
    trailing = Window.orderBy("month").rowsBetween(-(periods - 1), 0)
    return monthly.select(
        "month",
        F.col("revenue").cast("decimal(31,2)").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        rounded_ratio("revenue", "orders").alias("avg_order_value"),
        rounded_ratio(F.sum("revenue").over(trailing), F.count("revenue").over(trailing)).alias(
            "revenue_3mo_moving_avg"
        ),
    )


def recompute_months(shop_orders: DataFrame, order_items: DataFrame, months: list[str]) -> DataFrame:
    """Completed revenue and orders of the given months, from scratch.

    Only lines in the order-id range of those months' orders are read: the
    range reaches the Parquet scan, whose min/max statistics skip the row
    groups outside it when lines are stored in order-id order.
    """
    scoped = shop_orders.where(in_months("order_date", months))
    low, high = scoped.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None:
        lines = order_items.where(F.lit(False))
    else:
        lines = order_items.where(F.col("order_id").between(F.lit(low), F.lit(high)))
    orders = order_totals(completed_lines(scoped, lines, order_columns=("order_date",), few_orders=True), ("order_date",))
    return orders.groupBy(month_label("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def refresh_monthly_table(
    spark: SparkSession, shop_orders: DataFrame, order_items: DataFrame, months: list[str], table: str
) -> None:
    """Replace the given months of the stored monthly table and recompute
    the trailing means that depend on them."""
    fresh = recompute_months(shop_orders, order_items, months)
    stored = read_if_exists(spark, table)
    kept = None
    if stored is not None:
        kept = stored.select("month", "revenue", "orders").where(~F.col("month").isin(months))
    combined = fresh if kept is None else kept.unionByName(fresh)
    # One row per calendar month: a small table, rewritten whole.
    write_parquet(frozen(with_monthly_measures(combined).coalesce(1)), table)


def incremental_monthly_refresh(
    spark: SparkSession, source: "str | Tables", target: "str | None" = None
) -> DataFrame:
    """Refresh the stored monthly revenue table from feed rows loaded since
    the last run, recomputing only the months those rows touch.

    Touched months are the order months of the new rows and of the earlier
    versions of the same orders. The high-water mark of ``loaded_at`` is
    recorded after the table is written, so a failed run is simply run
    again. Returns the stored table.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "incremental_monthly_refresh", source)
    table, progress = f"{target}/monthly", f"{target}/_progress"
    # A write that failed midway may have left no table: then start over.
    lost = read_if_exists(spark, table) is None
    mark = None if lost else progress_mark(spark, progress, "high_water_mark")
    feed = t.shop_orders
    new_rows = feed if mark is None else feed.where(F.col("loaded_at") > F.lit(mark))
    high = new_rows.agg(F.max("loaded_at")).first()[0]
    if high is not None:
        seen = feed.where(F.col("loaded_at") <= F.lit(high))
        earlier = seen if mark is None else seen.where(F.col("loaded_at") <= F.lit(mark))
        moved = earlier.join(new_rows.select("order_id").distinct(), "order_id", "left_semi")
        touched = new_rows.select(month_label("order_date").alias("m")).union(
            moved.select(month_label("order_date").alias("m"))
        )
        months = [r[0] for r in touched.distinct().collect()]
        refresh_monthly_table(spark, seen, t.order_items, months, table)
        append_progress(spark, progress, [(high,)], "high_water_mark timestamp_ntz")
    stored = read_if_exists(spark, table)
    if stored is None:
        return spark.createDataFrame(
            [], "month string, revenue decimal(31,2), orders bigint, avg_order_value decimal(38,2), "
            "revenue_3mo_moving_avg decimal(38,2)"
        )
    return stored
