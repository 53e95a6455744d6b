"""Loading, validating and publishing tables.

- ``table_create_load`` writes the six raw tables as typed, de-duplicated
  tables (current order versions, one row per order line).
- ``completed_lines_build`` writes the completed-lines table the sales
  reports share, partitioned by order month.
- ``order_lines_enriched`` writes one wide table of all current order lines
  with their order, product, category, store and customer attributes.
- ``quarantine_bad_rows`` sets aside rows that break the declared schema or a
  reference, with the reason, and writes clean tables without them.
- ``analytics_refresh`` computes the standard reports and publishes each to
  its own folder.

Every job replaces its earlier output with Spark's overwrite, so running it
again on the same input gives the same tables. Large outputs are
range-partitioned on time before writing: each task then writes one or two
month folders of similar size, and the files are sorted, so min/max
statistics let later date filters skip data. A range partition cannot pile
a hot customer or product into one task the way a hash partition on that
key would.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.jobs.storage import frozen, union_all, write_parquet
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.orders import by_order, current_orders, joined_lines, order_lines, order_partitions
from tillroll.plans.common_sql import WITH_LINES
from tillroll.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TEXT_LIMITS, required_columns
from tillroll.session import default_target
from tillroll.sources.tables import Tables, as_tables, read_table, table_path


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clean_tables(t: Tables) -> dict[str, DataFrame]:
    """The six tables de-duplicated: current order versions in canonical
    status spelling, one row per order line; the rest as read."""
    orders = current_orders(t.shop_orders, keep_unknown_status=True)
    items = t.order_items.dropDuplicates(["order_item_id"])
    out = {name: t.get(name) for name in ("categories", "products", "stores", "customers")}
    out["shop_orders"] = orders.select(*SCHEMAS["shop_orders"].fieldNames())
    out["order_items"] = items.select(*SCHEMAS["order_items"].fieldNames())
    return out


def table_create_load(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Write the six tables, typed and de-duplicated, replacing earlier
    contents, as ``<target>/<table>.parquet`` (so ``target`` can be used as
    the source of every report). Returns per table the raw rows read and
    the rows written."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "table_create_load", source)
    cleaned = clean_tables(t)
    for name in SCHEMAS:
        df = cleaned[name]
        if name == "shop_orders":
            df = df.repartitionByRange(_partitions(spark), "order_date", "order_id")
        write_parquet(df, table_path(target, name))
    counts = [
        t.get(name).agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            read_table(spark, target, name).agg(F.count(F.lit(1))).scalar().alias("rows_written"),
        )
        for name in SCHEMAS
    ]
    return union_all(counts)


def completed_lines_build(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Write the completed-lines table (one row per line of a current
    completed order), partitioned by order month, and return it."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "completed_lines_build", source)
    lines = order_lines(
        t.shop_orders,
        t.order_items,
        status="Completed",
        order_columns=("customer_id", "store_id", "order_date"),
    ).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "store_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "line_revenue",
    )
    laid_out = (
        lines.withColumn("order_month", month_label("order_date"))
        .repartitionByRange(_partitions(spark), "order_date", "order_item_id")
        .sortWithinPartitions("order_month", "order_date")
    )
    write_parquet(laid_out, target, partition_by=["order_month"])
    return spark.read.parquet(target).drop("order_month")


ENRICHED_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "order_status",
    "payment_method",
    "customer_id",
    "customer_region",
    "store_id",
    "store_name",
    "store_region",
    "product_id",
    "product_name",
    "category_id",
    "category_name",
    "quantity",
    "unit_price",
    "discount_pct",
    "list_price",
    "unit_cost",
    "line_revenue",
]


def enriched_lines(t: Tables) -> DataFrame:
    """All lines of current orders with outer lookups of every dimension.

    Products, categories and stores are small and are broadcast by Spark's
    size check. Customers grow with the data, so their region is looked up once
    per order and reaches the lines by order: only order and customer ids are
    shuffled for it, not wide lines. The guest account carries a few percent of
    all orders, so that lookup broadcasts the rows of the hot customer keys and
    sort-merges the rest.
    """
    lines = order_lines(
        t.shop_orders,
        t.order_items,
        order_columns=("customer_id", "store_id", "order_date", "payment_method"),
        line_columns=("order_item_id", "product_id", "quantity", "unit_price", "discount_pct"),
    )
    products = t.products.select(
        "product_id", "product_name", "category_id", F.col("unit_price").alias("list_price"), "unit_cost"
    )
    categories = t.categories.select("category_id", "category_name")
    stores = t.stores.select("store_id", "store_name", F.col("region").alias("store_region"))
    customers = t.customers.select("customer_id", F.col("region").alias("customer_region"))
    # Hot customers are found on a sample of the raw feed, which is one cheap scan.
    buyers = current_orders(t.shop_orders, keep_payment=False, partitions=order_partitions(t.order_items)).select("order_id", "customer_id")
    regions = skew_aware_join(buyers, customers, "customer_id", "left", detect_from=t.shop_orders, fraction=0.05)
    wide = (
        lines.join(regions.select("order_id", "customer_region"), "order_id", "left")
        .join(products, "product_id", "left")
        .join(categories, "category_id", "left")
        .join(stores, "store_id", "left")
    )
    return wide.select(*ENRICHED_COLUMNS)


def order_lines_enriched(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Write the wide order-line table partitioned by order month."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "order_lines_enriched", source)
    wide = (
        enriched_lines(t)
        .withColumn("order_month", month_label("order_date"))
        .repartitionByRange(_partitions(spark), "order_date", "order_item_id")
        .sortWithinPartitions("order_month", "order_date")
    )
    write_parquet(wide, target, partition_by=["order_month"])
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)


# Reasons a raw row is quarantined.
NULL_REQUIRED = "null_required"
TOO_LONG = "too_long"
ORPHAN = "orphan"


def _keyed(df: DataFrame, table: str, cond, reason: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    return df.where(cond).select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), F.lit(reason).alias("reason")
    )


def _row_rules(name: str) -> dict[str, Column]:
    """What a single row of a table can break, by reason."""
    needed = [F.col(c).isNull() for c in required_columns(name) if c != PRIMARY_KEYS[name]]
    long = [F.coalesce(F.char_length(c) > F.lit(n), F.lit(False)) for c, n in TEXT_LIMITS.get(name, {}).items()]
    return {reason: reduce(or_, rules) for reason, rules in ((NULL_REQUIRED, needed), (TOO_LONG, long)) if rules}


def _missing_parents(t: Tables, fk) -> DataFrame:
    """Values of a reference that name no parent row. Distinct child values
    first: the anti join then sees each value once."""
    values = t.get(fk.child_table).where(F.col(fk.child_column).isNotNull()).select(fk.child_column)
    parents = t.get(fk.parent_table).select(F.col(fk.parent_column).alias(fk.child_column))
    if fk.parent_table == "shop_orders":
        # Nearly as many values as rows, so no task may get more as tables grow.
        partitions = order_partitions(t.order_items)
        if partitions:
            values, parents = by_order(values, partitions), by_order(parents, partitions)
    return values.distinct().join(parents, fk.child_column, "left_anti")


def quarantine_reasons(t: Tables) -> DataFrame:
    """(table_name, row_key, reason) for every rule a raw row breaks."""
    found = [_keyed(t.get(name), name, rule, reason) for name in SCHEMAS for reason, rule in _row_rules(name).items()]
    for fk in FOREIGN_KEYS:
        orphans = t.get(fk.child_table).join(_missing_parents(t, fk), fk.child_column, "left_semi")
        found.append(_keyed(orphans, fk.child_table, F.lit(True), ORPHAN))
    return union_all(found).distinct()


def clean_rows(t: Tables, name: str) -> DataFrame:
    """The rows of a table that break no rule. Another version of the same
    key may be in quarantine."""
    rows = t.get(name)
    for rule in _row_rules(name).values():
        rows = rows.where(~rule)
    for fk in FOREIGN_KEYS:
        if fk.child_table == name:
            rows = rows.join(_missing_parents(t, fk), fk.child_column, "left_anti")
    return rows.select(*SCHEMAS[name].fieldNames())


def quarantine_bad_rows(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Write the quarantine (table_name, row_key, reason) and clean copies
    of the six tables without the quarantined rows; return the quarantine.

    Rows are judged one by one. An order whose latest version is bad keeps its
    good earlier versions, so the clean feed then shows an older state of it.
    """
    t = as_tables(spark, source)
    target = target or default_target(spark, "quarantine_bad_rows", source)
    quarantine = frozen(quarantine_reasons(t))
    write_parquet(quarantine, f"{target}/quarantine")
    stored = spark.read.parquet(f"{target}/quarantine")
    for name in SCHEMAS:
        write_parquet(clean_rows(t, name), table_path(f"{target}/clean", name))
    return stored


def standard_reports() -> dict[str, Callable[[SparkSession, Tables], DataFrame]]:
    """The reports that are published together, by name."""
    from tillroll.plans import products, rfm, trends

    return {
        "monthly_revenue": trends.monthly_revenue,
        "monthly_yoy": trends.monthly_yoy,
        "annual_summary": trends.annual_summary,
        "region_quarter_revenue": trends.region_quarter_revenue,
        "day_of_week_sales": trends.day_of_week_sales,
        "top_products": products.top_products,
        "category_performance": products.category_performance,
        "store_rank_in_region": products.store_rank_in_region,
        "category_return_rate": products.category_return_rate,
        "slow_moving_products": products.slow_moving_products,
        "rfm_customers": rfm.rfm_customers,
        "rfm_segment_summary": rfm.rfm_segment_summary,
        "database_overview": products.database_overview,
    }


def with_joined_lines(t: Tables, folder: str) -> Tables:
    """The same tables, with the join of orders and lines stored in ``folder``.
    Reports read from it just the columns they need."""
    write_parquet(joined_lines(t.shop_orders, t.order_items), folder)
    return t.replace(order_items=t.spark.read.parquet(folder))


def analytics_refresh(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Compute the standard reports and publish each to ``<target>/<report>``.

    All reports are first written to ``<target>/_staging``; only when every
    one of them has been computed are the published folders replaced, so a
    failed run leaves the previous run's folders in place. Orders and lines are
    joined once for all reports. Returns per report the number of rows published.
    """
    target = target or default_target(spark, "analytics_refresh", source)
    t = with_joined_lines(as_tables(spark, source), f"{target}/_lines")
    reports = standard_reports()
    for name, report in reports.items():
        write_parquet(report(spark, t), f"{target}/_staging/{name}")
    for name in reports:
        staged = spark.read.parquet(f"{target}/_staging/{name}")
        write_parquet(staged, f"{target}/{name}")
    counts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report_name"), "rows"
        )
        for name in reports
    ]
    return union_all(counts)


def _load_counts_sql() -> str:
    parts = []
    for name in SCHEMAS:
        written = {
            "shop_orders": "count(DISTINCT order_id)",
            "order_items": "count(DISTINCT order_item_id)",
        }.get(name, "count(*)")
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows_read, {written} AS rows_written FROM {name}")
    return " UNION ALL ".join(parts)


TABLE_CREATE_LOAD_SQL = _load_counts_sql()

COMPLETED_LINES_BUILD_SQL = f"""{WITH_LINES}
SELECT order_item_id, order_id, customer_id, store_id, order_date, product_id, quantity, unit_price, line_revenue
FROM done_lines
"""

ORDER_LINES_ENRICHED_SQL = f"""{WITH_LINES}
SELECT l.order_item_id, l.order_id, l.order_date, l.order_status, l.payment_method, l.customer_id,
       cu.region AS customer_region, l.store_id, s.store_name, s.region AS store_region, l.product_id,
       p.product_name, p.category_id, c.category_name, l.quantity, l.unit_price, l.discount_pct,
       p.unit_price AS list_price, p.unit_cost, l.line_revenue
FROM all_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN customers cu ON cu.customer_id = l.customer_id
"""


def _quarantine_sql() -> str:
    parts = []
    for name in SCHEMAS:
        key = PRIMARY_KEYS[name]
        needed = [c for c in required_columns(name) if c != key]
        if needed:
            cond = " OR ".join(f"{c} IS NULL" for c in needed)
            parts.append(f"SELECT '{name}' AS table_name, {key} AS row_key, 'null_required' AS reason FROM {name} WHERE {cond}")
        limits = TEXT_LIMITS.get(name, {})
        if limits:
            cond = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits.items())
            parts.append(f"SELECT '{name}', {key}, 'too_long' FROM {name} WHERE {cond}")
    for fk in FOREIGN_KEYS:
        key = PRIMARY_KEYS[fk.child_table]
        parts.append(
            f"SELECT '{fk.child_table}', {key}, 'orphan' FROM {fk.child_table} "
            f"WHERE {fk.child_column} IS NOT NULL AND {fk.child_column} NOT IN "
            f"(SELECT {fk.parent_column} FROM {fk.parent_table} WHERE {fk.parent_column} IS NOT NULL)"
        )
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()


def _refresh_sql() -> str:
    from tillroll.plans import products, rfm, trends

    statements = {
        "monthly_revenue": trends.MONTHLY_REVENUE_SQL,
        "monthly_yoy": trends.MONTHLY_YOY_SQL,
        "annual_summary": trends.ANNUAL_SUMMARY_SQL,
        "region_quarter_revenue": trends.REGION_QUARTER_REVENUE_SQL,
        "day_of_week_sales": trends.DAY_OF_WEEK_SALES_SQL,
        "top_products": products.TOP_PRODUCTS_SQL,
        "category_performance": products.CATEGORY_PERFORMANCE_SQL,
        "store_rank_in_region": products.STORE_RANK_IN_REGION_SQL,
        "category_return_rate": products.CATEGORY_RETURN_RATE_SQL,
        "slow_moving_products": products.SLOW_MOVING_PRODUCTS_SQL,
        "rfm_customers": rfm.RFM_CUSTOMERS_SQL,
        "rfm_segment_summary": rfm.RFM_SEGMENT_SUMMARY_SQL,
        "database_overview": products.DATABASE_OVERVIEW_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, count(*) AS rows FROM ({sql})" for name, sql in statements.items()
    )


ANALYTICS_REFRESH_SQL = _refresh_sql()
