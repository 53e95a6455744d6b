"""Operations lookups over current orders and customers.

Each lookup filters the raw feed on columns that every version of an order
shares (``order_date``, ``customer_id``, ``store_id``) *before* choosing the
latest version, so the version-selection aggregate only sees matching
orders and the Parquet reader can skip row groups. Filters on the status, which
changes between versions, are applied after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import canonical_status, email_key
from tillroll.operators.orders import current_orders
from tillroll.plans.common_sql import CURRENT_ORDERS_CTE
from tillroll.sources.tables import Tables, as_tables

WITH_ORDERS = "WITH " + CURRENT_ORDERS_CTE.strip()


def _instant(value: "str | dt.datetime") -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def orders_in_range_of(orders: DataFrame, start, end, status: str) -> DataFrame:
    window = orders.where(F.col("order_date").between(_instant(start), _instant(end)))
    wanted = canonical_status(F.lit(status))
    return current_orders(window).where(F.col("order_status") == wanted).select(
        "order_id", "customer_id", "order_date", "order_status"
    )


def orders_in_range(
    spark: SparkSession,
    source: "str | Tables",
    start: "str | dt.datetime" = "2024-10-01 00:00:00",
    end: "str | dt.datetime" = "2024-12-31 00:00:00",
    status: str = "Completed",
) -> DataFrame:
    """Current orders of one status with ``start <= order_date <= end``.

    Bounds are instants: an end given as a date means its midnight, so
    later orders that day are excluded.
    """
    t = as_tables(spark, source)
    return orders_in_range_of(t.shop_orders, start, end, status)


ORDERS_IN_RANGE_SQL = f"""{WITH_ORDERS}
SELECT order_id, customer_id, order_date, order_status FROM cur_orders
WHERE order_date BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  AND order_status = 'Completed'
"""


def customer_order_history_of(orders: DataFrame, customer_id: int, since) -> DataFrame:
    mine = orders.where((F.col("customer_id") == F.lit(customer_id)) & (F.col("order_date") >= _instant(since)))
    return (
        current_orders(mine)
        .select("order_id", "order_date", "order_status")
        .orderBy(F.desc("order_date"), F.asc("order_id"))
    )


def customer_order_history(
    spark: SparkSession,
    source: "str | Tables",
    customer_id: int = 2200000000,
    since: "str | dt.datetime" = "2025-01-01 00:00:00",
) -> DataFrame:
    """One customer's current orders of any status since an instant, newest
    first (ties by order id)."""
    t = as_tables(spark, source)
    return customer_order_history_of(t.shop_orders, customer_id, since)


CUSTOMER_ORDER_HISTORY_SQL = f"""{WITH_ORDERS}
SELECT order_id, order_date, order_status FROM cur_orders
WHERE customer_id = 2200000000 AND order_date >= TIMESTAMP '2025-01-01 00:00:00'
ORDER BY order_date DESC, order_id
"""


def customer_by_email_of(customers: DataFrame, email: str, key_column: "str | None" = None) -> DataFrame:
    wanted = email.strip(" \t\n\r\f\v").lower()
    key = F.col(key_column) if key_column else email_key("email")
    return customers.where(key == F.lit(wanted)).select("customer_id", "first_name", "last_name", "city")


def customer_by_email(
    spark: SparkSession, source: "str | Tables", email: str = "Guest.Checkout@Example.COM"
) -> DataFrame:
    """Customers whose e-mail matches, ignoring case and surrounding blanks.
    Several customers may share an address."""
    t = as_tables(spark, source)
    return customer_by_email_of(t.customers, email)


CUSTOMER_BY_EMAIL_SQL = """
SELECT customer_id, first_name, last_name, city FROM customers
WHERE lower(trim(email, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) = 'guest.checkout@example.com'
"""


def store_orders_in_range_of(orders: DataFrame, store_id: int, start, end) -> DataFrame:
    mine = orders.where(
        (F.col("store_id") == F.lit(store_id)) & F.col("order_date").between(_instant(start), _instant(end))
    )
    return current_orders(mine).select("order_id", "order_date", "order_status")


def store_orders_in_range(
    spark: SparkSession,
    source: "str | Tables",
    store_id: int = 3,
    start: "str | dt.datetime" = "2025-01-01 00:00:00",
    end: "str | dt.datetime" = "2025-06-30 00:00:00",
) -> DataFrame:
    """One store's current orders of any status between two instants."""
    t = as_tables(spark, source)
    return store_orders_in_range_of(t.shop_orders, store_id, start, end)


STORE_ORDERS_IN_RANGE_SQL = f"""{WITH_ORDERS}
SELECT order_id, order_date, order_status FROM cur_orders
WHERE store_id = 3 AND order_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
"""
