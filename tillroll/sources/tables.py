"""Reading the six retail tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import REFERENCE_SCHEMAS, SCHEMAS


def table_path(folder: str, table: str) -> str:
    """Location of one table under a folder: ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table with its declared schema (no inference).

    The scan is lazy; Catalyst prunes columns and pushes filters of the
    query that uses it into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


@dataclass(frozen=True)
class Tables:
    """The six raw tables as lazy DataFrames, with the reference tables that
    some reports need."""

    categories: DataFrame
    products: DataFrame
    stores: DataFrame
    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    price_changes: "DataFrame | None" = None
    campaigns: "DataFrame | None" = None
    events: "DataFrame | None" = None

    @property
    def spark(self) -> SparkSession:
        return self.shop_orders.sparkSession

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.get(name)) for name in SCHEMAS]

    def replace(self, **frames: DataFrame) -> "Tables":
        return replace(self, **frames)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily bind the six tables stored under ``folder``."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder path or an already bound table bundle."""
    if isinstance(source, Tables):
        return source
    return load_tables(spark, source)


def reference_table(spark: SparkSession, source: "str | Tables", name: str) -> DataFrame:
    """``price_changes``, ``campaigns`` or ``events`` of a folder or a bundle."""
    if not isinstance(source, Tables):
        return spark.read.schema(REFERENCE_SCHEMAS[name]).parquet(table_path(source, name))
    if source.get(name) is None:
        raise ValueError(f"the bundle of tables lacks {name}")
    return source.get(name)


def table_scan(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Read chosen columns of the stored order feed as they are: every row
    and version, raw status spelling kept. Only these columns are read."""
    t = as_tables(spark, source)
    return t.shop_orders.select("order_id", "order_date", "order_status")


TABLE_SCAN_SQL = "SELECT order_id, order_date, order_status FROM shop_orders"
