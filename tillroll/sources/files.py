"""Readers for exported files: CSV, multi-line JSON and partial Parquet.

All readers apply the declared schema (no type guessing) and fail on a
malformed record instead of skipping it or nulling the value, so a bad
export stops the load rather than silently shrinking a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import ORDER_ITEMS, SHOP_ORDERS

# Text form of order times in JSON exports (no zone; fraction optional).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: "str | list[str]", schema: T.StructType = ORDER_ITEMS) -> DataFrame:
    """Read headered, comma-separated files with the declared schema.

    An empty field is null. The header must name the schema's columns; a
    row with a wrong field count or an unparsable value fails the read,
    whichever columns are used.
    """
    # True of every row, but it needs every column, so Spark can't leave out
    # one that holds a bad value.
    every_column = F.xxhash64(*schema.fieldNames()).bitwiseAND(F.lit(1)) < 2
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .csv(path)
        .where(every_column)
    )


def read_json(spark: SparkSession, path: "str | list[str]", schema: T.StructType = SHOP_ORDERS) -> DataFrame:
    """Read files that each hold one JSON array of flat objects.

    Timestamps are zone-less ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text. A file
    that is not a valid JSON array fails the read. Spark's reader would take
    a file with a single object as one row, so the first mark of every file is
    looked at beforehand.
    """
    text = spark.read.text(path).select(F.ltrim("value").alias("value"), "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    place = F.struct("file_block_start", "at")
    firsts = text.where("value != ''").groupBy("file_path").agg(F.min_by(F.left("value", F.lit(1)), place).alias("mark"))
    wrong = firsts.where("mark != '['").first()
    if wrong:
        raise ValueError(f"not a JSON array: {wrong['file_path']}")
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


# Value used when an order-line file has no discount_pct column.
DISCOUNT_DEFAULT = 0


def with_defaults(df: DataFrame, schema: T.StructType = ORDER_ITEMS) -> DataFrame:
    """Conform one file's rows to the declared schema, filling an omitted
    ``discount_pct`` column with 0. A column that is present keeps its
    values, explicit nulls included."""
    if "discount_pct" not in df.columns:
        df = df.withColumn("discount_pct", F.lit(DISCOUNT_DEFAULT).cast(T.ByteType()))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_items_with_defaults(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read order-line Parquet datasets whose columns may differ and union
    them in the declared schema.

    Each dataset is read with its own stored schema, so a missing column
    (default 0) stays distinguishable from a stored null; a merged schema
    would turn both into null.
    """
    frames = [with_defaults(spark.read.parquet(p)) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
