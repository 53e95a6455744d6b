"""The normalised tables as a star schema for BI tools.

One fact table of order lines points at customer, store, product, price and date
dimensions. Each dimension has an unknown member with the key -1, so a line that
names a missing customer still joins, and totals stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, weekday_name
from tillroll.jobs.storage import write_parquet
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.orders import current_orders, line_revenue
from tillroll.plans.common_sql import CURRENT_ORDERS_CTE, canonical_status_sql
from tillroll.plans.promotions import price_spans
from tillroll.session import default_target
from tillroll.sources.tables import Tables, as_tables, reference_table

UNKNOWN = -1
FACT_COLUMNS = ["order_item_id", "order_id", "date_key", "customer_key", "store_key", "product_key", "price_key", "order_status", "quantity", "revenue"]


def _date_key(day: "F.Column") -> "F.Column":
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def _known(ids: DataFrame, column: str, key: str) -> DataFrame:
    return ids.select(column, F.col(column).alias(key))


def fact_lines(t: Tables, price_changes: DataFrame) -> DataFrame:
    """Lines of current orders with the keys of their dimensions."""
    orders = current_orders(t.shop_orders, keep_payment=False, keep_unknown_status=True).select(
        "order_id", "customer_id", "store_id", F.to_date("order_date").alias("day"), "order_status"
    )
    # Customers are looked up per order, before orders fan out into lines.
    orders = skew_aware_join(orders, _known(t.customers, "customer_id", "customer_key"), "customer_id", detect_from=t.shop_orders, fraction=0.01)
    orders = orders.join(_known(t.stores, "store_id", "store_key"), "store_id", "left").drop("customer_id", "store_id")
    items = t.order_items.select("order_id", "order_item_id", "product_id", "quantity", "unit_price").repartition("order_id")
    lines = items.join(orders, "order_id").dropDuplicates(["order_id", "order_item_id"])
    lines = lines.join(_known(t.products, "product_id", "product_key"), "product_id", "left")

    # Each product's calendar of prices: one row a day, whatever it sells.
    last = lines.agg(F.max("day")).scalar()
    until = F.least(F.coalesce(F.date_sub("until", 1), last), last)
    spans = price_spans(price_changes).where(F.col("since") <= last)
    prices = spans.select("product_id", F.explode(F.sequence("since", until)).alias("day"), F.col("price_change_id").alias("price_key"))
    lines = lines.join(prices, ["product_id", "day"], "left")
    keys = [F.coalesce(key, F.lit(UNKNOWN)).cast("long").alias(key) for key in ("customer_key", "store_key", "product_key", "price_key")]
    return lines.select("order_item_id", "order_id", _date_key(F.col("day")).alias("date_key"), *keys, "order_status", "quantity", line_revenue().alias("revenue"), month_label("day").alias("order_month"))


def dimensions(t: Tables, price_changes: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions, each with its key first and its unknown member."""
    day = F.to_date("order_date")
    dates = t.shop_orders.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    categories = t.categories.select("category_id", "category_name")
    found = {
        "date": dates.select(_date_key(F.col("day")).alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"), weekday_name("day").alias("weekday")),
        "customer": t.customers.select(F.col("customer_id").alias("customer_key"), "*"),
        "store": t.stores.select(F.col("store_id").alias("store_key"), "*"),
        "product": t.products.join(categories, "category_id", "left").select(F.col("product_id").alias("product_key"), *t.products.columns, "category_name"),
        "price": price_changes.select(F.col("price_change_id").alias("price_key"), "*"),
    }

    def with_unknown(rows: DataFrame) -> DataFrame:
        key = rows.columns[0]
        unknown = t.spark.range(1).select(F.lit(UNKNOWN).cast(rows.schema[key].dataType).alias(key))
        return rows.unionByName(unknown, allowMissingColumns=True)

    return {name: with_unknown(rows) for name, rows in found.items()}


def check_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Fail unless every key of the fact table stands exactly once in its dimension."""
    for name, rows in dims.items():
        key = f"{name}_key"
        members = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
        wrong = fact.select(key).distinct().join(members, key, "left").where("members is null or members != 1").limit(5).collect()
        if wrong:
            raise ValueError(f"{key} of the fact table without exactly one member in its dimension: {[r[key] for r in wrong]}")


def star_schema_build(spark: SparkSession, source: "str | Tables", target: "str | None" = None) -> DataFrame:
    """Write ``<target>/fact_lines`` (by order month) and ``<target>/dim_<name>``,
    replacing earlier contents, check the keys, and return the fact table."""
    t = as_tables(spark, source)
    target = target or default_target(spark, "star_schema_build", source)
    price_changes = reference_table(spark, source, "price_changes")
    write_parquet(fact_lines(t, price_changes).hint("rebalance", "order_month"), f"{target}/fact_lines", ["order_month"])
    for name, rows in dimensions(t, price_changes).items():
        write_parquet(rows, f"{target}/dim_{name}")
    fact = spark.read.parquet(f"{target}/fact_lines").select(*FACT_COLUMNS)
    check_keys(fact, {name: spark.read.parquet(f"{target}/dim_{name}") for name in ("date", "customer", "store", "product", "price")})
    return fact


STAR_SCHEMA_BUILD_SQL = f"""WITH {CURRENT_ORDERS_CTE.strip()},
stated AS (SELECT order_id, {canonical_status_sql('order_status', 'order_status')} AS status FROM ranked_orders WHERE version_rank = 1),
held AS (
    SELECT product_id, valid_from, max(price_change_id) AS id,
           lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS until
    FROM price_changes GROUP BY 1, 2
)
SELECT l.order_item_id, l.order_id, CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(c.customer_id, -1), coalesce(s.store_id, -1), coalesce(p.product_id, -1), coalesce(h.id, -1), o.status, l.quantity, l.line_revenue
FROM all_lines l JOIN stated o USING (order_id)
LEFT JOIN customers c USING (customer_id) LEFT JOIN stores s USING (store_id) LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN held h ON h.product_id = l.product_id AND h.valid_from <= CAST(l.order_date AS DATE) AND (h.until IS NULL OR h.until > CAST(l.order_date AS DATE))
"""
