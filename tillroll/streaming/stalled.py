"""Orders whose latest version has stood unchanged for a set time.

A sale can be settled once its order has not changed for 30 days. That moment
comes without any further row of the order, so the stream has to remember it.
Time is the latest ``loaded_at`` received: a feed that pauses settles nothing by
the wall clock.

The versions not yet due are kept in a table instead of Spark's keyed state,
whose timers go by a watermark that trails one micro-batch behind and drops rows
at the boundary. The table holds one waiting period of the feed, however long
the stream runs: two folders take turns, each micro-batch reading the one and
replacing the other. Reports lie in a folder per micro-batch. So a replayed
micro-batch finds its input unchanged and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import canonical_status
from tillroll.jobs.storage import append_progress, read_if_exists, write_parquet
from tillroll.plans.common_sql import canonical_status_sql
from tillroll.streaming.feed import read_feed_stream, run_to_end

STANDS_FOR = "720 hours"
REPORTS = "order_id bigint, loaded_at timestamp_ntz, due_at timestamp_ntz, order_status string"


def judge_versions(versions: DataFrame, now, stands_for: str = STANDS_FOR) -> DataFrame:
    """Add ``due_at`` and ``due`` to the versions that no later one of the same
    order overtakes before they are due. ``due`` tells whether time has got
    there. Copies of a version count once."""
    single = versions.dropDuplicates(["order_id", "loaded_at"]).withColumn("due_at", F.col("loaded_at") + F.expr(f"INTERVAL {stands_for}"))
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    standing = single.withColumn("_next", following).where("_next is null or _next >= due_at").drop("_next")
    return standing.withColumn("due", F.col("due_at") <= F.lit(now).cast("timestamp_ntz"))


def stalled_order_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1, stands_for: str = STANDS_FOR) -> DataFrame:
    """Report every order version once it has stood for ``stands_for``.

    The feed arrives in ``loaded_at`` order. A version loaded when the one before
    was already due leaves that report standing and may be reported itself.
    Returns all reports so far; versions not yet due are absent.
    """
    times, reports = f"{target}/times", f"{target}/reports"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        log = read_if_exists(spark, times)
        before = None if log is None else log.where(F.col("batch") < batch_id).agg(F.max("now")).first()[0]
        latest = batch.agg(F.max("loaded_at")).first()[0]
        now = max(filter(None, (before, latest)), default=None)
        if now is None:
            return
        status = F.coalesce(canonical_status("order_status"), F.col("order_status"))
        versions = batch.select("order_id", "loaded_at", status.alias("order_status"))
        waiting = read_if_exists(spark, f"{target}/waiting/{(batch_id + 1) % 2}") if batch_id else None
        if waiting is not None:
            versions = versions.unionByName(waiting)
        judged = judge_versions(versions, now, stands_for).persist()
        write_parquet(judged.where("not due").select("order_id", "loaded_at", "order_status"), f"{target}/waiting/{batch_id % 2}")
        due = judged.where("due").select("order_id", "loaded_at", "due_at", "order_status")
        write_parquet(due.withColumn("batch", F.lit(batch_id)), reports, ["batch"], keep_others=True)
        judged.unpersist()
        batch.unpersist()
        append_progress(spark, times, [(batch_id, now)], "batch bigint, now timestamp_ntz")

    run_to_end(read_feed_stream(spark, landing, files_per_batch), handle, checkpoint)
    found = read_if_exists(spark, reports)
    return spark.createDataFrame([], REPORTS) if found is None else found.select("order_id", "loaded_at", "due_at", "order_status")


STALLED_ORDERS_SQL = f"""
WITH versions AS (
    SELECT DISTINCT order_id, loaded_at, loaded_at + INTERVAL 720 HOUR AS due_at,
           {canonical_status_sql('order_status', 'order_status')} AS order_status
    FROM shop_orders
),
followed AS (SELECT *, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS next FROM versions)
SELECT order_id, loaded_at, due_at, order_status FROM followed
WHERE (next IS NULL OR next >= due_at) AND due_at <= (SELECT max(loaded_at) FROM shop_orders)
"""
