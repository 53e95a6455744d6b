"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts lineage and survives the loss of an executor. It also
gives the planner true sizes, so later joins broadcast a side only when it is
under the session's threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


#: Rows that travel to a Python worker at once. Whole texts are large, and the
#: usual 10,000 of them would fill an executor's memory.
BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size for Python workers; results don't change."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


class Scratch:
    """Tables of one run, each in a fresh folder of its own."""

    def __init__(self, spark: SparkSession) -> None:
        small_batches(spark)
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write a frame once and return it as read back."""
        path = f"{self.root}/{len(self._paths)}"
        self._paths[len(self._paths)] = path
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
