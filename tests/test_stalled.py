from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import build, order
from tests.oracle import assert_matches_sql
from tillroll.sources.tables import read_table
from tillroll.streaming import stalled


def test_reports_survive_restarts_and_any_batch_size(spark, odd_dir, scratch_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    cuts = ["2022-01-01", "2022-09-03", "2022-09-20", "2024-01-01", "2025-12-20", "2027-01-01"]
    landing = f"{scratch_dir}/landing"
    for start, end in zip(cuts, cuts[1:]):
        part = orders.where((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(landing)
        if start in ("2022-09-03", "2024-01-01"):  # the stream stops here and goes on later
            stalled.stalled_order_stream(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    found = stalled.stalled_order_stream(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert_matches_sql(found, odd_dir, stalled.STALLED_ORDERS_SQL)


def test_orders_are_due_without_a_further_row_of_them(spark, scratch_dir):
    # Made-up feed: order 1 changes in time, order 2 after it was settled.
    landing = f"{scratch_dir}/landing"

    def run(*rows):
        build(spark, shop_orders=rows).shop_orders.coalesce(1).write.mode("append").parquet(landing)
        found = stalled.stalled_order_stream(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ck").collect()
        return sorted((r.order_id, r.loaded_at.date(), r.order_status) for r in found)

    first = dt.date(2024, 1, 1)
    assert run(order(1, 1, 1, "2024-01-01 10:00:00", " completed"), order(2, 1, 1, "2024-01-01 10:00:00", "Odd")) == []
    assert run(order(1, 1, 1, "2024-01-01 10:00:00", "Returned", "2024-01-31 09:59:59"), order(3, 1, 1, "2024-01-31 10:00:00")) == [(2, first, "Odd")]
    later = run(order(2, 1, 1, "2024-01-01 10:00:00", "Returned", "2024-02-02 10:00:00"), order(4, 1, 1, "2024-03-03 10:00:00"))
    assert later == [(1, dt.date(2024, 1, 31), "Returned"), (2, first, "Odd"), (2, dt.date(2024, 2, 2), "Returned"), (3, dt.date(2024, 1, 31), "Completed")]
