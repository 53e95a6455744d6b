"""Structured Streaming jobs over the order feed.

The feed arrives as Parquet files in a landing folder, in ``loaded_at``
order. Each job reads it with ``readStream`` and keeps its results in
Parquet tables, with Spark's checkpoint folder recording which files were
processed, so a restarted query resumes where it stopped.

Exactly-once results come from idempotent writes inside ``foreachBatch``:

- Upserts (current orders, monthly revenue) replace rows by key with the
  latest version, so replaying a micro-batch changes nothing.
- Counted orders and daily units per product are written per micro-batch into
  a partition named after the batch id, with dynamic partition overwrite; a
  replayed batch overwrites its own partition instead of adding to it.

An order counts once however many micro-batches hold it: the daily jobs keep
a table of counted orders, by order month, instead of state that a watermark
on the order day would drop. An order dated far ahead so never closes the days
before it. Days close by ``loaded_at``, the order in which rows arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_HOUR, micros_between, month_label
from tillroll.jobs.feed import apply_feed_batch, read_current_orders, refresh_monthly_table
from tillroll.jobs.storage import append_progress, frozen, read_if_exists, write_parquet
from tillroll.operators.orders import ORDER_COLUMNS
from tillroll.schema import SHOP_ORDERS

# A day is closed this long after it starts (its end plus three days).
CLOSE_AFTER = "4 days"
DAILY_ORDERS = "store_id bigint, order_day date, orders bigint"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The order feed as a stream of Parquet files with the declared schema."""
    return spark.readStream.schema(SHOP_ORDERS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now through ``handler``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def with_order_day(rows: DataFrame) -> DataFrame:
    """Add the order day, its month and the on-time flag: a row is on time
    when it was loaded before its day closed."""
    day_start = F.to_date("order_date").cast("timestamp_ntz")
    close = day_start + F.expr(f"INTERVAL {CLOSE_AFTER}")
    return (
        rows.withColumn("order_day", F.to_date("order_date"))
        .withColumn("order_month", month_label("order_date"))
        .withColumn("on_time", F.col("loaded_at") < close)
    )


# --- current orders --------------------------------------------------------


def order_dedup_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, *, files_per_batch: int = 1) -> DataFrame:
    """Keep the latest version of every order from the stream in ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        apply_feed_batch(spark, batch.select(*ORDER_COLUMNS), target)
        batch.unpersist()

    run_to_end(read_feed_stream(spark, landing, files_per_batch), handle, checkpoint)
    return read_current_orders(spark, target)


# --- monthly revenue ---------------------------------------------------------


def monthly_revenue_stream(
    spark: SparkSession, landing: str, order_items: DataFrame, target: str, checkpoint: str, *, files_per_batch: int = 1
) -> DataFrame:
    """Keep monthly completed revenue current while the feed streams in.

    Each micro-batch is merged into a current-orders table; the months it
    touched are then recomputed from that table and ``order_items``, so a
    late row or a status change moves revenue out of (or into) its month.
    """
    orders_table, monthly_table = f"{target}/current_orders", f"{target}/monthly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        months = apply_feed_batch(spark, batch.select(*ORDER_COLUMNS), orders_table)
        batch.unpersist()
        if months:
            current = spark.read.parquet(orders_table).where(F.col("order_month").isin(months))
            # The recompute reads only lines in the id range of these orders.
            refresh_monthly_table(spark, current.select(*ORDER_COLUMNS), order_items, months, monthly_table)

    run_to_end(read_feed_stream(spark, landing, files_per_batch), handle, checkpoint)
    stored = read_if_exists(spark, monthly_table)
    return stored if stored is not None else spark.createDataFrame(
        [], "month string, revenue decimal(31,2), orders bigint, avg_order_value decimal(38,2), "
        "revenue_3mo_moving_avg decimal(38,2)"
    )


# --- daily orders per store, with late rows aside ---------------------------


def _write_batch_partition(df: DataFrame, table: str, batch_id: int, by_month: bool = False) -> None:
    folders = ["order_month", "batch"] if by_month else ["batch"]
    if by_month:
        df = df.hint("rebalance", "order_month")  # few files a month, and several tasks for a busy one
    write_parquet(df.withColumn("batch", F.lit(batch_id)), table, folders, keep_others=True)


def _publish_days(spark: SparkSession, target: str, since: dt.date, until: "dt.date | None" = None) -> None:
    """Write the counts of the days up to ``until``, from the month of ``since`` on."""
    counted = read_if_exists(spark, f"{target}/counted")
    if counted is None:
        return
    days = counted.where(F.col("order_month") >= since.isoformat()[:7])
    if until is not None:
        days = days.where(F.col("order_day") <= F.lit(until))
    daily = days.groupBy("order_month", "store_id", "order_day").agg(F.count_distinct("order_id").alias("orders"))
    write_parquet(daily.hint("rebalance", "order_month"), f"{target}/daily", ["order_month"], keep_others=True)


def store_daily_orders_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, *, feed_ended: bool = False, files_per_batch: int = 1
) -> DataFrame:
    """Count distinct orders per store and order day from on-time rows;
    write late rows (loaded after their day closed) to ``<target>/late``.

    A day is published once a row loaded after its close has arrived. With
    ``feed_ended``, the days still open are published too. Returns the
    published counts; :func:`late_rows_of` reads the late table.
    """
    rows = with_order_day(read_feed_stream(spark, landing, files_per_batch))
    closings = f"{target}/closings"

    def closed_before(batch_id: "int | None" = None) -> dt.date:
        """Last day closed by the micro-batches before this one."""
        log = read_if_exists(spark, closings)
        if log is not None and batch_id is not None:
            log = log.where(F.col("batch") < batch_id)
        return (log.agg(F.max("closed")).first()[0] if log is not None else None) or dt.date(1, 1, 1)

    def handle_counts(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keys = batch.where("on_time").select("store_id", "order_day", "order_id").distinct()
        _write_batch_partition(keys.withColumn("order_month", month_label("order_day")), f"{target}/counted", batch_id, by_month=True)
        closed, earliest = batch.agg(
            F.to_date(F.max("loaded_at") - F.expr(f"INTERVAL {CLOSE_AFTER}")), F.min(F.when(F.col("on_time"), F.col("order_day")))
        ).first()
        batch.unpersist()
        if closed is not None:
            before = closed_before(batch_id)
            # Rows that arrive out of order may belong to days already published.
            _publish_days(spark, target, min(before, earliest or before), max(before, closed))
            append_progress(spark, closings, [(batch_id, closed)], "batch bigint, closed date")

    # A micro-batch is held with all its columns, so it gets no others than are counted.
    run_to_end(rows.select("order_id", "store_id", "order_day", "loaded_at", "on_time"), handle_counts, f"{checkpoint}/daily")
    if feed_ended:
        _publish_days(spark, target, closed_before())

    late_table = f"{target}/late"

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        late = batch.dropDuplicates(["order_id", "loaded_at"]).persist()
        since = late.agg(F.min("loaded_at")).first()[0]
        earlier = read_if_exists(spark, late_table)
        fresh = late
        if earlier is not None and since is not None:
            # Re-sent copies carry the same loaded_at, so older rows needn't be read.
            known = earlier.where((F.col("batch") < batch_id) & (F.col("loaded_at") >= F.lit(since)))
            fresh = late.join(known.select("order_id", "loaded_at"), ["order_id", "loaded_at"], "left_anti")
        delay = F.floor(micros_between("order_date", "loaded_at") / F.lit(MICROS_PER_HOUR)).cast("long").alias("delay_hours")
        # Rows of other batches are read above, this batch's own are replaced.
        out = frozen(fresh.select("order_id", "store_id", "order_date", "order_status", "loaded_at", delay))
        late.unpersist()
        _write_batch_partition(out, late_table, batch_id)

    run_to_end(rows.where(~F.col("on_time")).drop("order_day", "order_month"), handle_late, f"{checkpoint}/late")
    return daily_orders_of(spark, target)


def daily_orders_of(spark: SparkSession, target: str) -> DataFrame:
    daily = read_if_exists(spark, f"{target}/daily")
    if daily is None:
        return spark.createDataFrame([], DAILY_ORDERS)
    return daily.select("store_id", "order_day", "orders")


def late_rows_of(spark: SparkSession, target: str) -> DataFrame:
    parts = read_if_exists(spark, f"{target}/late")
    columns = ["order_id", "store_id", "order_date", "order_status", "loaded_at", "delay_hours"]
    if parts is None:
        return spark.createDataFrame(
            [], "order_id bigint, store_id bigint, order_date timestamp_ntz, order_status string, "
            "loaded_at timestamp_ntz, delay_hours bigint"
        )
    return parts.select(*columns)


# --- daily units per product ------------------------------------------------


def product_daily_units_stream(
    spark: SparkSession, landing: str, order_items: DataFrame, target: str, checkpoint: str, *, files_per_batch: int = 1
) -> DataFrame:
    """Units and lines per order day and product, from each order's first
    arrival when that arrival is on time.

    An order's first arrival is on time exactly when any of its rows is (the
    first is the earliest), so each order counts in the first micro-batch that
    holds an on-time row of it.
    """
    rows = with_order_day(read_feed_stream(spark, landing, files_per_batch))
    lines = order_items.select("order_id", "order_item_id", "product_id", "quantity")
    table, counted = f"{target}/units", f"{target}/counted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.where("on_time").select("order_id", "order_day", "order_month").distinct()
        earlier = read_if_exists(spark, counted)
        if earlier is not None:
            batch.persist()
            months = [r[0] for r in firsts.select("order_month").distinct().collect()]
            known = earlier.where((F.col("batch") < batch_id) & F.col("order_month").isin(months))
            firsts = firsts.join(known.select("order_id"), "order_id", "left_anti")
        firsts = frozen(firsts)
        batch.unpersist()
        low, high = firsts.agg(F.min("order_id"), F.max("order_id")).first()
        if low is None:
            return
        _write_batch_partition(firsts, counted, batch_id, by_month=True)
        # The id range of the batch reaches the Parquet scan, so row groups
        # of lines outside it are skipped on their min/max statistics.
        scoped = lines.where(F.col("order_id").between(F.lit(low), F.lit(high)))
        joined = scoped.join(firsts, "order_id", "inner").dropDuplicates(["order_id", "order_item_id"])
        units = joined.groupBy("order_day", "product_id").agg(
            F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")
        )
        _write_batch_partition(units, table, batch_id)

    run_to_end(rows, handle, checkpoint)
    parts = read_if_exists(spark, table)
    if parts is None:
        return spark.createDataFrame([], "order_day date, product_id bigint, units bigint, lines bigint")
    return parts.groupBy("order_day", "product_id").agg(
        F.sum("units").cast("long").alias("units"), F.sum("lines").cast("long").alias("lines")
    )


# --- what each stream must hold once the whole feed has streamed -------------

_DAY_CLOSE_SQL = "CAST(CAST(order_date AS DATE) AS TIMESTAMP) + INTERVAL 4 DAY"

STORE_DAILY_ORDERS_SQL = f"""
SELECT store_id, CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders
FROM shop_orders WHERE loaded_at < {_DAY_CLOSE_SQL}
GROUP BY 1, 2
"""

LATE_ROWS_SQL = f"""
SELECT DISTINCT order_id, store_id, order_date, order_status, loaded_at,
       (epoch_us(loaded_at) - epoch_us(order_date)) // 3600000000 AS delay_hours
FROM shop_orders WHERE loaded_at >= {_DAY_CLOSE_SQL}
"""

PRODUCT_DAILY_UNITS_SQL = """
WITH firsts AS (SELECT order_id, min(loaded_at) AS first_loaded, min(order_date) AS order_date FROM shop_orders GROUP BY 1),
counted AS (
    SELECT order_id, CAST(order_date AS DATE) AS order_day FROM firsts
    WHERE first_loaded < CAST(CAST(order_date AS DATE) AS TIMESTAMP) + INTERVAL 4 DAY
),
items AS (SELECT DISTINCT * FROM order_items)
SELECT c.order_day, i.product_id, sum(i.quantity) AS units, count(*) AS lines
FROM items i JOIN counted c ON c.order_id = i.order_id
GROUP BY 1, 2
"""
