from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import build, line, order
from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark, duck
from tillroll.jobs import feed
from tillroll.plans import trends
from tillroll.plans.common_sql import CURRENT_ORDERS_CTE
from tillroll.sources.tables import load_tables

CURRENT_SQL = "WITH " + CURRENT_ORDERS_CTE.strip() + """
SELECT order_id, customer_id, store_id, order_date, payment_method, order_status, loaded_at FROM cur_orders
"""


def _upto(tables, cutoff):
    return tables.replace(shop_orders=tables.shop_orders.where(F.col("loaded_at") <= F.lit(cutoff)))


def test_feed_merge_equals_latest_versions(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "current")
    result = feed.order_feed_merge(spark, odd_dir, target, period="year")
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(odd_dir), CURRENT_SQL))


def test_feed_merge_resumes_and_ignores_repeats(spark, odd_dir, scratch_dir):
    import datetime as dt

    tables = load_tables(spark, odd_dir)
    target = os.path.join(scratch_dir, "current")
    # A run that stopped early: only rows loaded up to mid-2023 had arrived.
    feed.order_feed_merge(spark, _upto(tables, dt.datetime(2023, 6, 30)), target, period="quarter")
    # Re-applying an already merged batch changes nothing.
    feed.apply_feed_batch(spark, tables.shop_orders.where(F.col("loaded_at") < F.lit(dt.datetime(2023, 1, 1))), target)
    result = feed.order_feed_merge(spark, tables, target, period="quarter")
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(odd_dir), CURRENT_SQL))


def test_incremental_refresh_matches_full_report(spark, odd_dir, scratch_dir):
    import datetime as dt

    tables = load_tables(spark, odd_dir)
    target = os.path.join(scratch_dir, "monthly")
    for cutoff in (dt.datetime(2023, 3, 1), dt.datetime(2024, 11, 15), dt.datetime(2025, 12, 31)):
        feed.incremental_monthly_refresh(spark, _upto(tables, cutoff), target)
        expected = trends.monthly_revenue(spark, _upto(tables, cutoff))
        got = feed.incremental_monthly_refresh(spark, _upto(tables, cutoff), target)
        assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    final = feed.incremental_monthly_refresh(spark, tables, target)
    assert_same_rows(rows_of_spark(final), rows_of_spark(trends.monthly_revenue(spark, tables)))


def test_lines_of_other_months_are_not_sorted(spark, capsys):
    tables = build(
        spark,
        shop_orders=[order(1, 100, 1, "2024-01-05 10:00"), order(2, 100, 1, "2024-02-05 10:00")],
        order_items=[line(1, 1, 10, 2, "12.00"), line(1, 2, 11, 1, "20.00"), line(2, 1, 10, 1, "12.00")],
    )
    found = feed.recompute_months(tables.shop_orders, tables.order_items, ["2024-01"])
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r.month, str(r.revenue), r.orders) for r in found.collect()] == [("2024-01", "44.00", 1)]
