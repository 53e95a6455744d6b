"""Clustered copies of the order and customer tables for fast lookups.

Parquet has no secondary indexes; a lookup is fast when the files and row
groups it needs can be told apart by their stored min/max statistics. Each
writer range-partitions the rows on the lookup's key columns and sorts
within each file, so every file covers a narrow key range and a filter on
those columns skips most of the data:

- ``layout_date_status``: by order day, then status (date-range reports).
- ``layout_customer_date``: by customer, then order time (order history).
  The range partition is on both columns, so the guest account's many
  orders are spread over several files by time instead of one huge file.
- ``layout_email``: by a stored, normalised ``email_key`` (point lookups),
  with a Parquet bloom filter on that column.
- ``layout_store_date``: one folder per store, sorted by time; the range
  partition splits the busiest stores' orders over several tasks.

``layout_scan_report`` measures the effect: per lookup, the files and rows
whose min/max bounds cannot exclude a match, before and after clustering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import canonical_status, email_key
from tillroll.jobs.storage import union_all
from tillroll.operators.curves import range_edges, with_curve_position
from tillroll.operators.orders import ORDER_COLUMNS, current_orders
from tillroll.plans import lookups
from tillroll.plans.common_sql import BLANKS_SQL, CURRENT_ORDERS_CTE
from tillroll.session import default_target
from tillroll.sources.footers import file_bounds
from tillroll.sources.tables import Tables, as_tables

ORDER_DAY_COLUMNS = [
    "order_id",
    "customer_id",
    "store_id",
    "order_date",
    "order_day",
    "payment_method",
    "order_status",
    "loaded_at",
]


def _slices(spark: SparkSession, slices: "int | None") -> int:
    return slices or int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_clustered(
    df: DataFrame,
    path: str,
    range_keys: list[str],
    sort_keys: "list[str] | None" = None,
    *,
    partition_by: "list[str] | None" = None,
    slices: "int | None" = None,
    bloom_columns: tuple[str, ...] = (),
    max_records_per_file: int = 0,
    unstored: tuple[str, ...] = (),
) -> None:
    """Range-partition on ``range_keys``, sort each file, and write all columns
    but the ``unstored`` ones, which only give the order."""
    spark = df.sparkSession
    laid = df.repartitionByRange(_slices(spark, slices), *range_keys).sortWithinPartitions(
        *(partition_by or []), *(sort_keys or range_keys)
    ).drop(*unstored)
    writer = laid.write.mode("overwrite").option("partitionOverwriteMode", "static")
    for column in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def current_with_day(shop_orders: DataFrame) -> DataFrame:
    orders = current_orders(shop_orders, keep_unknown_status=True)
    return orders.withColumn("order_day", F.to_date("order_date")).select(*ORDER_DAY_COLUMNS)


def layout_date_status(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Current orders with ``order_day``, clustered by (order_day, status).

    The order time is the last range key, so a very busy day and status is
    still split over several tasks and files.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_date_status", source)
    keys = ["order_day", "order_status", "order_date"]
    write_clustered(current_with_day(t.shop_orders), target, keys, keys)
    return spark.read.parquet(target).select(*ORDER_DAY_COLUMNS)


def layout_customer_date(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Current orders clustered by (customer_id, order_date)."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_customer_date", source)
    orders = current_orders(t.shop_orders, keep_unknown_status=True).select(*ORDER_COLUMNS)
    write_clustered(orders, target, ["customer_id", "order_date"])
    return spark.read.parquet(target).select(*ORDER_COLUMNS)


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "region", "signup_date"]


def layout_email(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Customers plus ``email_key`` (trimmed, lower case), clustered by it.

    The customer id is the last range key, so an address shared by many
    customers (a guest-checkout address) is still split over several tasks.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_email", source)
    keyed = t.customers.select(*CUSTOMER_COLUMNS, email_key("email").alias("email_key"))
    keys = ["email_key", "customer_id"]
    write_clustered(keyed, target, keys, keys, bloom_columns=("email_key",))
    return spark.read.parquet(target).select(*CUSTOMER_COLUMNS, "email_key")


def layout_store_date(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Current orders in one folder per store, sorted by order time."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_store_date", source)
    write_clustered(
        current_with_day(t.shop_orders), target, ["store_id", "order_date"], ["order_date"], partition_by=["store_id"]
    )
    # Folder names are text; left to itself, Spark would read them as int.
    stored = spark.read.parquet(target)
    return stored.withColumn("store_id", F.col("store_id").cast("long")).select(*ORDER_DAY_COLUMNS)


#: Files of the copy for several keys: enough for each of three keys to be cut
#: at least four times, and more once files would exceed this many rows.
MULTI_KEY_FILES, MULTI_KEY_ROWS = 128, 4_000_000


def layout_multi_key(spark: SparkSession, source: "str | Tables", target: "str | None" = None, slices: "int | None" = None) -> DataFrame:
    """Current orders with ``order_day`` in one copy that serves lookups by
    date, by customer and by store.

    The order time breaks ties on the curve, so orders of one busy customer,
    store and day still spread over several files.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_multi_key", source)
    # All versions of an order share these keys, so the raw feed tells their ranges.
    keys = {"store_id": F.col("store_id"), "customer_id": F.col("customer_id"), "order_date": F.to_date("order_date")}
    files = slices or max(MULTI_KEY_FILES, -(-t.shop_orders.count() // MULTI_KEY_ROWS))
    placed = with_curve_position(current_with_day(t.shop_orders), keys, range_edges(t.shop_orders, keys), "curve")
    write_clustered(placed, target, ["curve", "order_date"], slices=files, unstored=("curve",))
    return spark.read.parquet(target).select(*ORDER_DAY_COLUMNS)


# Current orders plus their order day, as the date-based copies hold them.
LAYOUT_DATE_STATUS_SQL = "WITH " + CURRENT_ORDERS_CTE.strip() + """
SELECT order_id, customer_id, store_id, order_date, CAST(order_date AS DATE) AS order_day, payment_method,
       order_status, loaded_at
FROM cur_orders
"""

LAYOUT_EMAIL_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, state, region, signup_date,
       lower(trim(email, {BLANKS_SQL})) AS email_key
FROM customers
"""


# --- lookups on the clustered copies -------------------------------------


def _instant(value: "str | dt.datetime") -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def _placed(start: dt.datetime, end: "dt.datetime | None" = None) -> Column:
    """``start <= order_date <= end``, on wall-clock values."""
    since = F.col("order_date") >= F.lit(start).cast("timestamp_ntz")
    return since if end is None else since & (F.col("order_date") <= F.lit(end).cast("timestamp_ntz"))


def orders_in_range_on_copy(copy: DataFrame, start, end, status: str = "Completed") -> DataFrame:
    """``orders_in_range`` on the date/status copy, which holds one row per
    order; all filters reach the scan, and the one on ``order_day`` lets it
    skip files by their stored bounds."""
    s, e = _instant(start), _instant(end)
    days = F.col("order_day").between(F.lit(s.date()), F.lit(e.date()))
    wanted = F.col("order_status") == canonical_status(F.lit(status))
    return copy.where(days & wanted & _placed(s, e)).select("order_id", "customer_id", "order_date", "order_status")


def customer_history_on_copy(copy: DataFrame, customer_id: int, since) -> DataFrame:
    mine = copy.where((F.col("customer_id") == F.lit(customer_id)) & _placed(_instant(since)))
    return mine.select("order_id", "order_date", "order_status").orderBy(F.desc("order_date"), F.asc("order_id"))


def customer_by_email_on_copy(copy: DataFrame, email: str) -> DataFrame:
    return lookups.customer_by_email_of(copy, email, key_column="email_key")


def store_orders_on_copy(copy: DataFrame, store_id: int, start, end) -> DataFrame:
    mine = copy.where((F.col("store_id") == F.lit(store_id)) & _placed(_instant(start), _instant(end)))
    return mine.select("order_id", "order_date", "order_status")


# --- scan report -----------------------------------------------------------


def _may_match(ranges: dict[str, tuple[object, object]]) -> Column:
    """True unless a file's bounds lie outside a [low, high] range (None = open).
    A file without bounds can't be left out."""
    cond = F.lit(True)
    for column, (low, high) in ranges.items():
        if low is not None:
            cond = cond & F.coalesce(F.col(f"max_{column}") >= F.lit(low), F.lit(True))
        if high is not None:
            cond = cond & F.coalesce(F.col(f"min_{column}") <= F.lit(high), F.lit(True))
    return cond


def scan_summary(df: DataFrame, lookup: str, layout: str, ranges: dict, matched: DataFrame) -> DataFrame:
    """Files and rows that ``ranges`` cannot exclude, with the true matches."""
    bounds = file_bounds(df, list(ranges))
    flagged = bounds.withColumn("_read", _may_match(ranges))
    summary = flagged.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_read").alias("files_read"),
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_read"), F.col("rows"))), F.lit(0)).cast("long").alias("rows_read"),
    )
    return summary.select(
        F.lit(lookup).alias("lookup"),
        F.lit(layout).alias("layout"),
        "files",
        "files_read",
        "rows",
        "rows_read",
        matched.agg(F.count(F.lit(1))).scalar().alias("rows_matched"),
    )


def layout_scan_report(
    spark: SparkSession,
    source: "str | Tables",
    target: "str | None" = None,
    *,
    start: str = "2024-10-01 00:00:00",
    end: str = "2024-12-31 00:00:00",
    status: str = "Completed",
    customer_id: int = 2200000000,
    since: str = "2025-01-01 00:00:00",
    email: str = "Guest.Checkout@Example.COM",
    store_id: int = 3,
    store_start: str = "2025-01-01 00:00:00",
    store_end: str = "2025-06-30 00:00:00",
) -> DataFrame:
    """Per lookup: files and rows a reader must scan on the stored source
    tables ("before"), on the clustered copies ("after") and, for orders, on
    the one copy for several keys ("one copy").

    Bounds are per file, read from the Parquet footers; the copies are written by the five layout jobs
    into ``<target>/<layout>``.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "layout_scan_report", source)
    raw_orders, raw_customers = t.shop_orders, t.customers
    by_day = layout_date_status(spark, t, f"{target}/date_status")
    by_customer = layout_customer_date(spark, t, f"{target}/customer_date")
    by_email = layout_email(spark, t, f"{target}/email")
    by_store = layout_store_date(spark, t, f"{target}/store_date")
    by_all = layout_multi_key(spark, t, f"{target}/multi_key")
    s, e = _instant(start), _instant(end)
    since_at = _instant(since)
    ss, se = _instant(store_start), _instant(store_end)
    key = email.strip(" \t\n\r\f\v").lower()
    parts = [
        scan_summary(raw_orders, "orders_in_range", "before", {"order_date": (s, e)},
                     lookups.orders_in_range_of(raw_orders, s, e, status)),
        scan_summary(by_day, "orders_in_range", "after",
                     {"order_day": (s.date(), e.date()), "order_status": (status, status)},
                     orders_in_range_on_copy(by_day, s, e, status)),
        scan_summary(raw_orders, "customer_order_history", "before",
                     {"customer_id": (customer_id, customer_id), "order_date": (since_at, None)},
                     lookups.customer_order_history_of(raw_orders, customer_id, since_at)),
        scan_summary(by_customer, "customer_order_history", "after",
                     {"customer_id": (customer_id, customer_id), "order_date": (since_at, None)},
                     customer_history_on_copy(by_customer, customer_id, since_at)),
        scan_summary(raw_customers, "customer_by_email", "before", {},
                     lookups.customer_by_email_of(raw_customers, email)),
        scan_summary(by_email, "customer_by_email", "after", {"email_key": (key, key)},
                     customer_by_email_on_copy(by_email, email)),
        scan_summary(raw_orders, "store_orders_in_range", "before",
                     {"store_id": (store_id, store_id), "order_date": (ss, se)},
                     lookups.store_orders_in_range_of(raw_orders, store_id, ss, se)),
        scan_summary(by_store, "store_orders_in_range", "after",
                     {"store_id": (store_id, store_id), "order_date": (ss, se)},
                     store_orders_on_copy(by_store, store_id, ss, se)),
        scan_summary(by_all, "orders_in_range", "one copy", {"order_day": (s.date(), e.date())},
                     orders_in_range_on_copy(by_all, s, e, status)),
        scan_summary(by_all, "customer_order_history", "one copy",
                     {"customer_id": (customer_id, customer_id), "order_date": (since_at, None)},
                     customer_history_on_copy(by_all, customer_id, since_at)),
        scan_summary(by_all, "store_orders_in_range", "one copy",
                     {"store_id": (store_id, store_id), "order_date": (ss, se)},
                     store_orders_on_copy(by_all, store_id, ss, se)),
    ]
    return union_all(parts)
