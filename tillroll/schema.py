"""Declared schemas of the six retail tables.

Every reader applies these schemas instead of guessing types, so a file whose
columns drift from the contract fails at read time rather than producing a
silently different report. Keys are 64-bit, money is ``decimal(10,2)`` and
order times are ``timestamp_ntz`` (local wall-clock time, no zone shift).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        T.StructField("category_name", T.StringType(), False),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("category_id", T.LongType(), False),
        T.StructField("unit_price", MONEY, False),
        T.StructField("unit_cost", MONEY, False),
        T.StructField("launch_date", T.DateType(), True),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType(), False),
        T.StructField("store_name", T.StringType(), False),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), False),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("signup_date", T.DateType(), False),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("store_id", T.LongType(), False),
        T.StructField("order_date", T.TimestampNTZType(), False),
        T.StructField("payment_method", T.StringType(), False),
        T.StructField("order_status", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("unit_price", MONEY, False),
        T.StructField("discount_pct", T.ByteType(), False),
    ]
)

# Table name -> declared schema, in load order (parents before children).
SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "stores": STORES,
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

# Tables kept by the marketing, pricing and web teams. Only the reports that need them
# read them; the load and quality jobs cover the six above.
REFERENCE_SCHEMAS: dict[str, T.StructType] = {
    "price_changes": T.StructType(
        [
            T.StructField("price_change_id", T.LongType(), False),
            T.StructField("product_id", T.LongType(), False),
            T.StructField("valid_from", T.DateType(), False),
            T.StructField("list_price", MONEY, False),
            T.StructField("unit_cost", MONEY, False),
        ]
    ),
    "campaigns": T.StructType(
        [
            T.StructField("campaign_id", T.LongType(), False),
            T.StructField("campaign_name", T.StringType(), False),
            T.StructField("category_id", T.LongType(), True),
            T.StructField("store_id", T.LongType(), True),
            T.StructField("starts_on", T.DateType(), False),
            T.StructField("ends_on", T.DateType(), False),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType(), False),
            T.StructField("ts", T.TimestampNTZType(), True),
            T.StructField("user_id", T.LongType(), True),
            T.StructField("event_type", T.StringType(), True),
            T.StructField("value", T.DoubleType(), True),
            T.StructField("props", T.StringType(), True),
        ]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary key column of each table (its first column).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The five declared references between the tables.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("shop_orders", "customer_id", "customers", "customer_id"),
    ForeignKey("shop_orders", "store_id", "stores", "store_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
)

# Declared maximum character lengths of the text columns.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customers": {
        "first_name": 50,
        "last_name": 50,
        "email": 120,
        "city": 60,
        "state": 60,
        "region": 30,
    },
    "categories": {"category_name": 60},
    "products": {"product_name": 100},
    "stores": {"store_name": 100, "city": 60, "state": 60, "region": 30},
    "shop_orders": {"payment_method": 30, "order_status": 20},
}

# The canonical order statuses.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
RETURNED = "Returned"
STATUSES: tuple[str, ...] = (COMPLETED, CANCELLED, RETURNED)


def required_columns(table: str) -> list[str]:
    """Columns the declared schema marks NOT NULL, in stored order."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


def key_role(table: str, column: str) -> str | None:
    """'primary', 'foreign' or None for a column of a declared table."""
    if PRIMARY_KEYS[table] == column:
        return "primary"
    if any(fk.child_table == table and fk.child_column == column for fk in FOREIGN_KEYS):
        return "foreign"
    return None
