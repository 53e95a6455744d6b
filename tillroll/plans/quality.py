"""Data-quality checks: keys, references, required values, lengths, profile.

Parquet tables do not enforce primary keys, foreign keys, NOT NULL or
``varchar`` limits, so these jobs check the raw tables against the declared
schema in :mod:`tillroll.schema` and return the violations as DataFrames.
Each check reads a table once: all column counts of a table come from one
aggregate, and reference checks aggregate the child values before the anti
join, so a hot value is counted map-side instead of being shuffled row by
row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import MICROS_PER_DAY, micros_between, month_label
from tillroll.functions.text import canonical_status, email_key
from tillroll.plans.common_sql import ratio_sql
from tillroll.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TEXT_LIMITS, key_role, required_columns
from tillroll.sources.tables import Tables, as_tables, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(df: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    """Turn a one-row aggregate with one column per name into rows."""
    return df.unpivot([], columns, "column_name", value).select(
        F.lit(table).alias("table_name"), "column_name", F.col(value).cast("long").alias(value)
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), "occurrences")


def primary_key_check(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Primary key values held by two or more raw rows, and null keys."""
    t = as_tables(spark, source)
    return _union([primary_key_violations(t.get(name), name, key) for name, key in PRIMARY_KEYS.items()])


PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS occurrences FROM {name} "
    f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    for name, key in PRIMARY_KEYS.items()
)


def foreign_key_check(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Non-null child key values with no parent row, per declared reference."""
    t = as_tables(spark, source)
    frames = []
    for fk in FOREIGN_KEYS:
        child = t.get(fk.child_table)
        values = child.where(F.col(fk.child_column).isNotNull()).groupBy(fk.child_column).agg(
            F.count(F.lit(1)).alias("child_rows")
        )
        parents = t.get(fk.parent_table).select(F.col(fk.parent_column).alias(fk.child_column))
        missing = values.join(parents, fk.child_column, "left_anti")
        frames.append(
            missing.select(
                F.lit(fk.child_table).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                F.col(fk.child_column).cast("long").alias("missing_key"),
                "child_rows",
            )
        )
    return _union(frames)


FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column, "
    f"{fk.child_column} AS missing_key, count(*) AS child_rows FROM {fk.child_table} "
    f"WHERE {fk.child_column} IS NOT NULL AND {fk.child_column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent_table} WHERE {fk.parent_column} IS NOT NULL) "
    f"GROUP BY {fk.child_column}"
    for fk in FOREIGN_KEYS
)


def null_violations(df: DataFrame, table: str) -> DataFrame:
    columns = required_columns(table)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, table, columns, "null_count")


def not_null_check(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Null count of every column the declared schema requires."""
    t = as_tables(spark, source)
    return _union([null_violations(t.get(name), name) for name in SCHEMAS])


NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {name}"
    for name in SCHEMAS
    for col in required_columns(name)
)


def domain_violations(df: DataFrame, table: str) -> DataFrame:
    limits = TEXT_LIMITS[table]
    counts = df.agg(*[F.count_if(F.char_length(c) > F.lit(n)).alias(c) for c, n in limits.items()])
    rows = _unpivot_counts(counts, table, list(limits), "violations")
    limit_of = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return rows.select(
        "table_name", "column_name", limit_of[F.col("column_name")].cast("int").alias("max_length"), "violations"
    )


def type_domain_check(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Text values longer (in characters) than their declared limit."""
    t = as_tables(spark, source)
    return _union([domain_violations(t.get(name), name) for name in TEXT_LIMITS])


TYPE_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, {n} AS max_length, "
    f"count(*) FILTER (WHERE length({col}) > {n}) AS violations FROM {name}"
    for name, limits in TEXT_LIMITS.items()
    for col, n in limits.items()
)

_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
        T.StructField("key_role", T.StringType(), True),
    ]
)


def schema_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each column's stored type, declared nullability, key role, and the
    table's row count and the column's null count.

    Position and type are those of the stored files; columns that aren't
    declared are listed as nullable."""
    frames = []
    for name in SCHEMAS:
        df = source.get(name) if isinstance(source, Tables) else spark.read.parquet(table_path(source, name))
        declared = {f.name: f.nullable for f in SCHEMAS[name].fields}
        meta = [
            (name, f.name, i + 1, f.dataType.simpleString(), declared.get(f.name, True), key_role(name, f.name))
            for i, f in enumerate(df.schema.fields)
        ]
        columns = [f.name for f in df.schema.fields]
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        nulls = counts.unpivot(["_rows"], columns, "column_name", "null_count")
        described = spark.createDataFrame(meta, _PROFILE_SCHEMA)
        frames.append(
            described.join(nulls, "column_name", "inner").select(
                "table_name",
                "column_name",
                "position",
                "data_type",
                "nullable",
                "key_role",
                F.col("_rows").cast("long").alias("row_count"),
                F.col("null_count").cast("long").alias("null_count"),
            )
        )
    return _union(frames)


def status_spelling_audit(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every raw order status spelling with its canonical value and rows."""
    t = as_tables(spark, source)
    spellings = t.shop_orders.groupBy(F.col("order_status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return spellings.select("raw_status", canonical_status("raw_status").alias("canonical_status"), "rows")


STATUS_SPELLING_AUDIT_SQL = f"""
SELECT order_status AS raw_status,
       CASE lower(trim(order_status, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))))
            WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END
           AS canonical_status,
       count(*) AS rows
FROM shop_orders GROUP BY order_status
"""


def shared_email_members(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per customer whose address (trimmed, lower case) is held by
    two or more customers: ``email_key``, ``customer_id`` and the number of
    customers sharing the key.

    This long form stays distributed however many customers share one
    address (a guest-checkout address can hold a large share of them); keys
    are counted with map-side partial sums and only shared keys are kept.
    """
    t = as_tables(spark, source)
    keyed = t.customers.select(email_key("email").alias("email_key"), "customer_id").distinct()
    counts = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= 2)
    return keyed.join(counts, "email_key", "inner").select("email_key", "customer_id", "customers")


def shared_email_audit(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Addresses (trimmed, lower case) held by two or more customers, with
    the sorted list of their customer ids.

    Keys are counted first; only shared keys have their ids gathered, so the
    id lists hold just the customers the report names. The list of one
    address is a single value, so it grows with the number of customers
    sharing it; :func:`shared_email_members` gives the same pairs as rows.
    """
    shared = shared_email_members(spark, source)
    return shared.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )


SHARED_EMAIL_MEMBERS_SQL = """
WITH k AS (
    SELECT DISTINCT lower(trim(email, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) AS email_key, customer_id
    FROM customers
),
c AS (SELECT email_key, count(*) AS customers FROM k GROUP BY email_key HAVING count(*) >= 2)
SELECT k.email_key, k.customer_id, c.customers FROM k JOIN c ON c.email_key = k.email_key
"""


SHARED_EMAIL_AUDIT_SQL = """
WITH k AS (
    SELECT DISTINCT lower(trim(email, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) AS email_key, customer_id
    FROM customers
)
SELECT email_key, count(*) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM k GROUP BY email_key HAVING count(*) >= 2
"""


def late_arrival_audit(spark: SparkSession, source: "str | Tables", late_after_hours: int = 24) -> DataFrame:
    """Per order month: orders, orders whose first feed row came more than a
    day after the order, and the largest delay in whole days."""
    t = as_tables(spark, source)
    firsts = t.shop_orders.groupBy("order_id").agg(
        F.min("loaded_at").alias("first_loaded"), F.min("order_date").alias("order_date")
    )
    delay = micros_between("order_date", "first_loaded")
    return (
        firsts.withColumn("_delay", delay)
        .groupBy(month_label("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_delay") > F.lit(late_after_hours * 3_600_000_000)).alias("late_orders"),
            F.max(F.floor(F.col("_delay") / F.lit(MICROS_PER_DAY))).cast("long").alias("max_delay_days"),
        )
    )


LATE_ARRIVAL_AUDIT_SQL = """
WITH f AS (SELECT order_id, min(loaded_at) AS first_loaded, min(order_date) AS order_date FROM shop_orders GROUP BY 1),
d AS (SELECT *, epoch_us(first_loaded) - epoch_us(order_date) AS delay FROM f)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE delay > 86400000000) AS late_orders,
       CAST(max(floor(delay / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1
"""


def line_price_audit(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Lines whose charged price differs from list price less the discount."""
    t = as_tables(spark, source)
    lines = (
        t.order_items.where(F.col("discount_pct").isNotNull())
        .select("order_item_id", "product_id", "unit_price", "discount_pct")
        .dropDuplicates(["order_item_id"])
    )
    listed = t.products.select("product_id", F.col("unit_price").alias("list_price"))
    joined = lines.join(listed, "product_id", "inner")
    expected = F.round(
        F.col("list_price") * (F.lit(100) - F.col("discount_pct").cast("int")).cast("decimal(10,0)") / F.lit(100), 2
    ).cast("decimal(10,2)")
    checked = joined.withColumn("expected_price", expected)
    return checked.where(F.col("unit_price") != F.col("expected_price")).select(
        "order_item_id",
        "product_id",
        "unit_price",
        "expected_price",
        (F.col("unit_price") - F.col("expected_price")).cast("decimal(11,2)").alias("difference"),
    )


LINE_PRICE_AUDIT_SQL = f"""
WITH i AS (SELECT DISTINCT order_item_id, product_id, unit_price, discount_pct FROM order_items WHERE discount_pct IS NOT NULL),
e AS (
    SELECT i.order_item_id, i.product_id, i.unit_price,
           CAST({ratio_sql('p.unit_price * (100 - i.discount_pct)', '100')} AS DECIMAL(10,2)) AS expected_price
    FROM i JOIN products p ON p.product_id = i.product_id
)
SELECT *, unit_price - expected_price AS difference FROM e WHERE unit_price <> expected_price
"""


def status_change_audit(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Orders whose status changed between feed versions, by first and final
    status, with the mean days from first to last version."""
    t = as_tables(spark, source)
    status = canonical_status("order_status", other="Other")
    per_order = t.shop_orders.withColumn("_status", status).groupBy("order_id").agg(
        F.min_by("_status", "loaded_at").alias("first_status"),
        F.max_by("_status", "loaded_at").alias("final_status"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    changed = per_order.where(F.col("_last") > F.col("_first"))
    days = micros_between("_first", "_last").cast("double") / F.lit(float(MICROS_PER_DAY))
    return changed.groupBy("first_status", "final_status").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(days).alias("mean_days_to_change")
    )


STATUS_CHANGE_AUDIT_SQL = """
WITH s AS (
    SELECT order_id, loaded_at,
           coalesce(CASE lower(trim(order_status, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))))
                WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END,
                'Other') AS st
    FROM shop_orders
),
o AS (
    SELECT order_id, arg_min(st, loaded_at) AS first_status, arg_max(st, loaded_at) AS final_status,
           min(loaded_at) AS f, max(loaded_at) AS l
    FROM s GROUP BY 1
)
SELECT first_status, final_status, count(*) AS orders,
       avg((epoch_us(l) - epoch_us(f)) / 86400000000.0) AS mean_days_to_change
FROM o WHERE l > f GROUP BY 1, 2
"""
