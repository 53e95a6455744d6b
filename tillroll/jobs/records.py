"""Keeping order history and erasing personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_label
from tillroll.functions.text import canonical_status
from tillroll.jobs.storage import frozen, read_if_exists, write_parquet
from tillroll.operators.orders import anchor_time
from tillroll.plans.common_sql import canonical_status_sql
from tillroll.session import default_target
from tillroll.sources.tables import Tables, as_tables, table_path

_FEED = ["order_id", "customer_id", "store_id", "order_date", "payment_method", "order_status"]
HISTORY_COLUMNS = ["order_id", "version_no", *_FEED[1:], "valid_from", "valid_to", "is_current"]


def version_spans(versions: DataFrame) -> DataFrame:
    """Number each order's versions and end each where the next one begins."""
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    return (
        versions.withColumn("version_no", F.row_number().over(by_time))
        .withColumn("valid_to", F.lead("valid_from").over(by_time))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def order_version_history(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Add the feed's order versions to the history table and return the table.

    Every version has the time span in which it held, so rows with
    ``valid_from <= t`` and ``valid_to`` null or later than ``t`` are the orders
    as known at ``t``. The table is partitioned by order month. A load rewrites
    only months with versions that the table lacks, so the same rows loaded
    again change nothing, and several loads give the same table as one.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "order_version_history", source)
    loaded = (
        t.shop_orders.dropDuplicates(["order_id", "loaded_at"])
        .withColumn("order_status", F.coalesce(canonical_status("order_status"), "order_status"))
        .select(*_FEED, F.col("loaded_at").alias("valid_from"), month_label("order_date").alias("order_month"))
    )
    stored = read_if_exists(spark, target)
    versions = loaded
    if stored is not None:
        added = loaded.join(stored.select("order_id", "valid_from"), ["order_id", "valid_from"], "left_anti")
        added = frozen(added.select(*loaded.columns))
        months = [row[0] for row in added.select("order_month").distinct().collect()]
        if not months:
            return stored.select(*HISTORY_COLUMNS)
        kept = stored.withColumn("order_month", F.col("order_month").cast("string")).where(F.col("order_month").isin(months))
        versions = added.unionByName(kept.select(*loaded.columns))
    # Frozen first, since the write replaces files that the rows come from.
    spans = frozen(version_spans(versions).select(*HISTORY_COLUMNS, "order_month"))
    laid_out = spans.repartitionByRange("order_month", "order_id").sortWithinPartitions("order_month", "order_id")
    write_parquet(laid_out, target, partition_by=["order_month"], keep_others=stored is not None)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


ORDER_VERSION_HISTORY_SQL = f"""WITH versions AS (
    SELECT DISTINCT order_id, customer_id, store_id, order_date, payment_method,
           {canonical_status_sql('order_status', other='order_status')} AS order_status, loaded_at
    FROM shop_orders
)
SELECT order_id, row_number() OVER w, customer_id, store_id, order_date, payment_method, order_status, loaded_at,
       lead(loaded_at) OVER w, lead(loaded_at) OVER w IS NULL
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""


def inactive_customer_erasure(
    spark: SparkSession, source: "str | Tables", target: "str | None" = None, days: int = 730
) -> DataFrame:
    """Write customers without the names and addresses of inactive ones.

    A customer is inactive when the sign-up and every order, of any status, lie
    more than ``days`` days before the latest order of the feed. Ids, regions
    and sign-up dates stay, so sales figures by customer or region do too. The
    table is written as ``<target>/customers.parquet`` and returned.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "inactive_customer_erasure", source)
    last = t.shop_orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    seen = F.greatest(F.col("signup_date"), day_of("last_order"))
    inactive = F.coalesce(F.date_diff(day_of(anchor_time(t.shop_orders)), seen) > days, F.lit(False))
    people = t.customers.join(last, "customer_id", "left").withColumn("erased", inactive)
    address = F.concat(F.lit("erased-"), F.col("customer_id").cast("string"), F.lit("@example.invalid"))
    instead = {"first_name": F.lit(""), "last_name": F.lit(""), "email": address, "city": F.lit(None), "state": F.lit(None)}
    erased = people.select(
        *(F.when(~F.col("erased"), F.col(c)).otherwise(instead[c]).alias(c) if c in instead else F.col(c) for c in t.customers.columns),
        "erased",
    )
    write_parquet(erased, table_path(target, "customers"))
    return spark.read.parquet(table_path(target, "customers"))


INACTIVE_CUSTOMER_ERASURE_SQL = """WITH seen AS (
    SELECT c.*, coalesce((SELECT CAST(max(order_date) AS DATE) FROM shop_orders)
        - greatest(c.signup_date, coalesce(CAST(o.last_order AS DATE), c.signup_date)) > 730, false) AS erased
    FROM customers c LEFT JOIN (SELECT customer_id, max(order_date) AS last_order FROM shop_orders GROUP BY 1) o
      ON o.customer_id = c.customer_id
)
SELECT customer_id, CASE WHEN erased THEN '' ELSE first_name END, CASE WHEN erased THEN '' ELSE last_name END,
       CASE WHEN erased THEN 'erased-' || customer_id || '@example.invalid' ELSE email END,
       CASE WHEN erased THEN NULL ELSE city END, CASE WHEN erased THEN NULL ELSE state END, region, signup_date, erased
FROM seen
"""
