"""Session settings and shared folders.

The library never invents storage locations on a cluster. Checkpoints go to
the folder the cluster names in ``spark.checkpoint.dir``; write jobs default to
a folder under ``spark.sql.warehouse.dir``. Only a local-mode session without
a checkpoint folder gets a fresh private one, which is what tests and single
machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every session running these jobs should have: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions; Spark's size-checked broadcast rule picks broadcast joins
# only for sides under the threshold, with a sort-merge join beyond it.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: "str | None" = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context or named by
    ``spark.checkpoint.dir``. A local-mode session without one gets a fresh
    private folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Default parent folder for tables written by the jobs."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/tillroll"


def default_target(spark: SparkSession, job: str, source: object) -> str:
    """Stable default output folder of a job for one input folder.

    Bundles of DataFrames have no name to tell them apart, so jobs over a
    bundle need a ``target``.
    """
    if not isinstance(source, str):
        raise ValueError(f"{job}: pass a target folder when the source is a bundle of tables")
    tag = hashlib.sha1(str(source).encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
