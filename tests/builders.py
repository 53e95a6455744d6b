"""Small hand-made tables for edge-case tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tillroll.schema import SCHEMAS
from tillroll.sources.tables import Tables

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build(spark, **rows) -> Tables:
    """A table bundle from lists of tuples; unnamed tables are empty or defaults."""
    defaults = {
        "categories": [(1, "Audio Gear"), (2, "Garden & Patio")],
        "products": [
            (10, "Speaker", 1, D("12.00"), D("6.00"), day("2021-01-01")),
            (11, "Rake", 2, D("20.00"), D("15.00"), None),
        ],
        "stores": [(1, "West Store", "Town", "State", "West"), (2, "Online", None, None, None)],
        "customers": [
            (100, "Ana", "Lee", "ana@example.com", "Town", "State", "West", day("2020-01-01")),
            (101, "Bo", "Kim", "bo@example.com", None, None, None, day("2020-01-01")),
        ],
        "shop_orders": [],
        "order_items": [],
    }
    defaults.update(rows)
    # Stored files are read as nullable, so the test tables may hold nulls too.
    loose = {name: T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMAS[name].fields]) for name in SCHEMAS}
    return Tables(**{name: spark.createDataFrame(defaults[name], loose[name]) for name in SCHEMAS})


def order(order_id, customer_id, store_id, when, status="Completed", loaded=None, payment="Cash"):
    placed = ts(when)
    return (order_id, customer_id, store_id, placed, payment, status, ts(loaded) if loaded else placed)


def line(order_id, n, product_id, quantity, price, discount=0):
    return (order_id * 100 + n, order_id, product_id, quantity, D(price), discount)
