"""Distinct buyers of any span of days, from one stored summary a day.

Distinct customers don't add up: who buys on several days counts once. So each
order day keeps a HyperLogLog sketch of its buyers, some kilobytes whatever their
number, and the sketches of any days merge into one. A question about a year
then reads 365 sketches instead of its orders, and a day's sketch is built anew
only when orders of that day were loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.jobs.storage import append_progress, frozen, progress_mark, read_if_exists, write_parquet
from tillroll.operators.orders import current_orders, is_status
from tillroll.schema import COMPLETED
from tillroll.session import default_target
from tillroll.sources.tables import Tables, as_tables

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8%.
REGISTERS = 14
SUMMARIES = "buyers binary, order_day date"


def _sketches(shop_orders: DataFrame, order_items: DataFrame, days: DataFrame) -> DataFrame:
    """``(order_day, buyers)`` of the given days; null for days without a
    completed line."""
    day = F.to_date("order_date")
    scoped = shop_orders.withColumn("order_day", day).join(days, "order_day", "left_semi")
    # Lines outside this range of ids are skipped by their stored bounds.
    low, high = scoped.agg(F.min("order_id"), F.max("order_id")).first()
    lines = order_items.where(F.col("order_id").between(F.lit(low), F.lit(high))).select("order_id")
    sold = current_orders(scoped, keep_payment=False).where(is_status(COMPLETED)).join(lines, "order_id", "left_semi")
    found = sold.groupBy(day.alias("order_day")).agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("buyers"))
    return days.join(found, "order_day", "left").select("buyers", "order_day")


def refresh_daily_buyers(spark: SparkSession, source: "str | Tables", target: str) -> list[dt.date]:
    """Bring the stored summaries up to date with the feed.

    Only the order days of rows loaded since the last run are summarised anew,
    each in a partition of its own. All versions of an order share its day, so
    a changed status reaches no other. The high-water mark of ``loaded_at`` is
    recorded last, so a failed run is simply run again. Returns those days.
    """
    t = as_tables(spark, source)
    table, progress = f"{target}/days", f"{target}/_progress"
    mark = progress_mark(spark, progress, "high_water_mark")
    fresh = t.shop_orders if mark is None else t.shop_orders.where(F.col("loaded_at") > F.lit(mark))
    high = fresh.agg(F.max("loaded_at")).first()[0]
    if high is None:
        return []
    days = frozen(fresh.where(F.col("loaded_at") <= F.lit(high)).select(F.to_date("order_date").alias("order_day")).distinct())
    seen = t.shop_orders.where(F.col("loaded_at") <= F.lit(high))
    # Small rows, but a folder a day: several tasks write them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(_sketches(seen, t.order_items, days).repartition(tasks, "order_day"), table, ["order_day"], keep_others=mark is not None)
    append_progress(spark, progress, [(high,)], "high_water_mark timestamp_ntz")
    return sorted(r[0] for r in days.collect())  # as many as the calendar has


def daily_buyers(spark: SparkSession, target: str) -> DataFrame:
    """The stored summaries, ``(order_day, buyers)``, of days with buyers."""
    stored = read_if_exists(spark, f"{target}/days", SUMMARIES)
    stored = spark.createDataFrame([], SUMMARIES) if stored is None else stored
    return stored.where("buyers is not null").select("order_day", "buyers")


def _estimate(merged: Column) -> Column:
    """Customers of a merged sketch. Merging it with itself drops what it still
    knows of the order its parts came in, so the same days always give the same
    estimate."""
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def buyers_between(days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: about how many customers bought from ``start`` to ``end``, both
    inclusive. Reads only the partitions of these days."""
    span = days.where(F.col("order_day").between(F.lit(start), F.lit(end)))
    return span.agg(F.coalesce(_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("approx_customers"))


def buyers_by_month_span(days: DataFrame) -> DataFrame:
    """Buyers from the first day of ``from_month`` to the last of ``to_month``,
    for every such pair of months with buyers."""
    months = days.groupBy(F.trunc("order_day", "month").alias("month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    first = months.agg(F.min("month")).scalar()
    starts = F.explode(F.sequence(first, "month", F.expr("interval 1 month")))
    spans = months.select("month", "buyers", starts.alias("start"))
    spans = spans.join(months.select(F.col("month").alias("start")), "start", "left_semi")
    # Each span adds one month to the span before; the calendar bounds them all.
    so_far = Window.partitionBy("start").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select("start", "month", F.hll_union_agg("buyers").over(so_far).alias("buyers"))
    return merged.select(month_label("start").alias("from_month"), month_label("month").alias("to_month"), _estimate(F.col("buyers")).alias("approx_customers"))


def distinct_customers_any_range(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Refresh the daily summaries and estimate from them how many different
    customers bought in every span of whole months."""
    target = target or default_target(spark, "distinct_customers_any_range", source)
    refresh_daily_buyers(spark, source, target)
    return buyers_by_month_span(daily_buyers(spark, target))
