from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import build, line, order
from tests.oracle import assert_matches_sql
from tillroll.jobs.feed import ORDER_FEED_MERGE_SQL
from tillroll.plans.trends import MONTHLY_REVENUE_SQL
from tillroll.sources.tables import read_table
from tillroll.streaming import feed as streams


def _land(spark, folder, landing, start, end):
    """Append the feed rows loaded in [start, end) as one landing file per quarter."""
    orders = read_table(spark, folder, "shop_orders")
    bounds = []
    cursor = start
    while cursor < end:
        nxt = dt.datetime(cursor.year + (cursor.month + 2) // 12, (cursor.month + 2) % 12 + 1, 1)
        bounds.append((cursor, min(nxt, end)))
        cursor = nxt
    for lo, hi in bounds:
        part = orders.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)


def test_streams_resume_after_stop(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    items = read_table(spark, odd_dir, "order_items")
    first, middle, last = dt.datetime(2022, 1, 1), dt.datetime(2023, 10, 1), dt.datetime(2026, 7, 1)
    _land(spark, odd_dir, landing, first, middle)
    # First run stops when the landed files are processed.
    streams.order_dedup_stream(spark, landing, f"{scratch_dir}/cur", f"{scratch_dir}/ck1")
    streams.monthly_revenue_stream(spark, landing, items, f"{scratch_dir}/mon", f"{scratch_dir}/ck2")
    open_days = streams.store_daily_orders_stream(spark, landing, f"{scratch_dir}/daily", f"{scratch_dir}/ck3")
    # Days that may still get on-time rows aren't published yet.
    assert open_days.agg(F.max("order_day")).first()[0] <= dt.date(2023, 9, 26)
    streams.product_daily_units_stream(spark, landing, items, f"{scratch_dir}/units", f"{scratch_dir}/ck4")
    _land(spark, odd_dir, landing, middle, last)
    # Restarted queries resume from their checkpoints.
    current = streams.order_dedup_stream(spark, landing, f"{scratch_dir}/cur", f"{scratch_dir}/ck1")
    monthly = streams.monthly_revenue_stream(spark, landing, items, f"{scratch_dir}/mon", f"{scratch_dir}/ck2")
    daily = streams.store_daily_orders_stream(
        spark, landing, f"{scratch_dir}/daily", f"{scratch_dir}/ck3", feed_ended=True
    )
    units = streams.product_daily_units_stream(spark, landing, items, f"{scratch_dir}/units", f"{scratch_dir}/ck4")
    assert_matches_sql(current, odd_dir, ORDER_FEED_MERGE_SQL)
    assert_matches_sql(monthly, odd_dir, MONTHLY_REVENUE_SQL)
    assert_matches_sql(daily, odd_dir, streams.STORE_DAILY_ORDERS_SQL)
    assert_matches_sql(streams.late_rows_of(spark, f"{scratch_dir}/daily"), odd_dir, streams.LATE_ROWS_SQL)
    assert_matches_sql(units, odd_dir, streams.PRODUCT_DAILY_UNITS_SQL)


def test_an_order_dated_ahead_closes_no_other_day(spark, scratch_dir):
    # Made-up feed: the first file holds an order dated 2034; later files hold
    # on-time orders of 2024 and second versions of both.
    landing = f"{scratch_dir}/landing"

    def land(*orders):
        build(spark, shop_orders=orders).shop_orders.coalesce(1).write.mode("append").parquet(landing)

    items = build(spark, order_items=[line(n, 1, 10, 2, "1.00") for n in (1, 2, 3)]).order_items

    def run(**ended):
        daily = streams.store_daily_orders_stream(spark, landing, f"{scratch_dir}/d", f"{scratch_dir}/ck1", **ended)
        units = streams.product_daily_units_stream(spark, landing, items, f"{scratch_dir}/u", f"{scratch_dir}/ck2")
        return {(r.order_day.isoformat(), r.orders) for r in daily.collect()}, {
            (r.order_day.isoformat(), r.units) for r in units.collect()
        }

    land(order(1, 100, 1, "2034-01-01 10:00:00", loaded="2024-03-01 00:00:00"))
    assert run() == (set(), {("2034-01-01", 2)})
    land(order(2, 100, 1, "2024-03-02 10:00:00", loaded="2024-03-03 00:00:00"), order(1, 100, 1, "2034-01-01 10:00:00", loaded="2024-03-03 01:00:00"))
    assert run() == (set(), {("2034-01-01", 2), ("2024-03-02", 2)})
    land(order(3, 100, 1, "2024-03-05 10:00:00", loaded="2024-03-06 00:00:00"), order(2, 100, 1, "2024-03-02 10:00:00", loaded="2024-03-06 01:00:00"))
    assert run()[0] == {("2024-03-02", 1)}
    everything = {("2024-03-02", 1), ("2024-03-05", 1), ("2034-01-01", 1)}
    assert run(feed_ended=True) == (everything, {(day, 2 * n) for day, n in everything})


def test_daily_orders_hold_only_what_they_count(spark, scratch_dir, monkeypatch):
    held = {}
    run = streams.run_to_end
    monkeypatch.setattr(streams, "run_to_end", lambda rows, handler, checkpoint: held.update({checkpoint[-5:]: rows.columns}) or run(rows, handler, checkpoint))
    feed = build(spark, shop_orders=[order(1, 100, 1, "2024-03-02 10:00:00", loaded="2024-03-03 00:00:00")]).shop_orders
    feed.write.parquet(f"{scratch_dir}/landing")
    daily = streams.store_daily_orders_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/d", f"{scratch_dir}/ck", feed_ended=True)
    assert [tuple(r) for r in daily.collect()] == [(1, dt.date(2024, 3, 2), 1)]
    assert held["daily"] == ["order_id", "store_id", "order_day", "loaded_at", "on_time"]
