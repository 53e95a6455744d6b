from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import duck
from tillroll.operators import orders
from tillroll.plans import prospects
from tillroll.plans.common_sql import WITH_LINES
from tillroll.sources.tables import load_tables

LATEST_UNITS_SQL = f"""{WITH_LINES}
SELECT product_id, sum(quantity) FROM done_lines WHERE order_date > (SELECT max(order_date) - INTERVAL 28 DAY FROM shop_orders) GROUP BY 1
"""


def test_levels_cover_the_latest_four_weeks(spark, sf_mid):
    sold = dict(duck(sf_mid).execute(LATEST_UNITS_SQL).fetchall())
    levels = {r.product_id: r.reorder_level for r in prospects.product_reorder_levels(spark, sf_mid).collect()}
    assert min(levels.values()) >= 0
    assert sum(sold.get(p, 0) <= level for p, level in levels.items()) >= 0.88 * len(levels)
    assert sum(levels.values()) <= 6 * sum(sold.get(p, 0) for p in levels)


def test_rows_loaded_later_change_no_level(spark, sf_small):
    t = load_tables(spark, sf_small)
    last = t.shop_orders.agg(F.max("order_date")).first()[0]
    later = F.col("loaded_at") > F.lit(last).cast("timestamp_ntz") - F.expr("INTERVAL 28 DAYS")
    changed = t.shop_orders.withColumn("order_status", F.when(later, "Cancelled").otherwise(F.col("order_status")))
    assert sorted(prospects.product_reorder_levels(spark, t).collect()) == sorted(prospects.product_reorder_levels(spark, t.replace(shop_orders=changed)).collect())


def test_every_past_forecast_beats_the_mean(spark, sf_mid):
    runs = {}
    for r in prospects.customer_order_forecast_error(spark, sf_mid).collect():
        assert abs(r.expected_orders - r.actual_orders) <= r.customers * r.mean_abs_error + 1e-6
        runs.setdefault(r.run_cutoff, []).append(r)
    assert len(runs) == 6
    for rows in runs.values():
        assert sum(r.customers * r.mean_abs_error for r in rows) <= 0.7 * sum(r.customers * r.benchmark_error for r in rows)


def test_past_forecasts_join_orders_and_lines_once(spark, sf_small, monkeypatch):
    joined = []
    current = orders.current_orders
    monkeypatch.setattr(orders, "current_orders", lambda *args, **more: joined.append(args) or current(*args, **more))
    found = prospects.customer_order_forecast_error(spark, sf_small)
    assert found.select("run_cutoff").distinct().count() == 6
    assert len(joined) == 1


def test_history_tells_the_orders_of_any_moment(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    history = orders.order_history(t.shop_orders, t.order_items)
    first, last = t.shop_orders.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    columns = ["order_id", "customer_id", "store_id", "order_date", "revenue", "units", "lines"]
    for moment in (first + (last - first) / 3, first + (last - first) / 2, last):
        now = F.lit(moment).cast("timestamp_ntz")
        known = t.shop_orders.where(F.col("loaded_at") <= now)
        expected = orders.completed_orders(known, t.order_items).select(columns).collect()
        assert expected
        assert sorted(orders.completed_orders(known, orders.orders_as_of(history, now)).select(columns).collect(), key=str) == sorted(expected, key=str)
