"""Writing and versioned replacement of stored tables.

Jobs write Parquet folders. A folder that other runs read is replaced only
through Spark's overwrite, either whole or, for month-partitioned tables,
one partition at a time (dynamic partition overwrite), so the untouched
months of a large table are never rewritten. Rows that are read from a
folder and written back to it are checkpointed first: the write then reads
the checkpoint, not the files it replaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def read_if_exists(spark: SparkSession, path: str, schema=None) -> "DataFrame | None":
    """The Parquet table at ``path``, or None when nothing was written there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing folder raises here
        return df
    except AnalysisException:
        return None


def write_parquet(
    df: DataFrame, path: str, partition_by: "list[str] | None" = None, mode: str = "overwrite", *, keep_others: bool = False
) -> None:
    """Replace the table at ``path``; with ``keep_others``, only the
    partitions that ``df`` has rows for."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_by_key(rows: DataFrame, key: list[str], version: str) -> DataFrame:
    """Per key, the row with the largest ``version`` (ties are copies)."""
    others = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*others), version).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*rows.columns)


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    *,
    key: list[str],
    version: str,
    partition: str,
) -> list[str]:
    """Merge ``batch`` into the table at ``target``: latest ``version`` wins.

    The table is partitioned by ``partition`` and every version of a key
    must fall in the same partition. Only the partitions the batch touches
    are read and rewritten. A row with an equal or older version changes
    nothing, so applying the same batch again is a no-op. Returns the
    partitions written.
    """
    touched = sorted(r[0] for r in batch.select(partition).distinct().collect())
    if not touched:
        return []
    existing = read_if_exists(spark, target)
    merged = batch
    if existing is not None:
        current = existing.where(F.col(partition).isin(touched)).select(*batch.columns)
        merged = batch.unionByName(current)
    result = frozen(latest_by_key(merged, key, version))
    write_parquet(result, target, partition_by=[partition], keep_others=True)
    return touched


def append_progress(spark: SparkSession, folder: str, rows: list[tuple], schema: str) -> None:
    """Record finished steps in a small log table (one row per step)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def progress_mark(spark: SparkSession, folder: str, column: str):
    """Largest recorded value of ``column`` in a progress log, or None."""
    log = read_if_exists(spark, folder)
    if log is None:
        return None
    return log.agg(F.max(column)).first()[0]
