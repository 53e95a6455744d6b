from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import build, line, order
from tests.oracle import duck
from tillroll.jobs import buyers
from tillroll.plans.common_sql import WITH_LINES
from tillroll.sources.tables import load_tables

EXACT_SQL = f"""{WITH_LINES},
m AS (SELECT DISTINCT strftime(order_date, '%Y-%m') AS month FROM done_lines)
SELECT a.month, b.month, count(DISTINCT customer_id)
FROM m a JOIN m b ON a.month <= b.month JOIN done_lines d ON strftime(d.order_date, '%Y-%m') BETWEEN a.month AND b.month
GROUP BY 1, 2
"""


def test_every_span_is_within_five_percent(spark, sf_mid, scratch_dir):
    found = {(r.from_month, r.to_month): r.approx_customers for r in buyers.distinct_customers_any_range(spark, sf_mid, scratch_dir).collect()}
    exact = {(a, b): n for a, b, n in duck(sf_mid).execute(EXACT_SQL).fetchall()}
    assert found.keys() == exact.keys() and len(exact) > 1000
    assert all(found[k] >= 1 and abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_later_loads_rewrite_only_their_days(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    first, whole = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "whole")
    early = t.replace(shop_orders=t.shop_orders.where("loaded_at < '2025-12-01'"))
    buyers.refresh_daily_buyers(spark, early, first)

    def files():
        return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(os.path.join(first, "days")) for f in names if f.endswith(".parquet")}

    before = files()
    days = buyers.refresh_daily_buyers(spark, t, first)
    after = files()
    assert 0 < len(days) < 200 and len(before.keys() - after.keys()) <= len(days)
    assert len(before.keys() & after.keys()) >= len(before) - len(days)
    buyers.refresh_daily_buyers(spark, t, whole)
    spans = [sorted(map(tuple, buyers.buyers_by_month_span(buyers.daily_buyers(spark, x)).collect())) for x in (first, whole)]
    assert spans[0] == spans[1]
    assert buyers.refresh_daily_buyers(spark, t, first) == []


def test_a_returned_order_leaves_its_day(spark, scratch_dir):
    # Made-up orders of two customers on two days.
    rows = [order(1, 100, 1, "2024-03-30 10:00:00"), order(2, 101, 1, "2024-04-02 10:00:00"), order(3, 100, 1, "2024-04-02 11:00:00"), order(4, 102, 1, "2024-04-03 11:00:00")]
    lines = [line(n, 1, 10, 1, "1.00") for n in (1, 2, 3)]
    buyers.refresh_daily_buyers(spark, build(spark, shop_orders=rows, order_items=lines), scratch_dir)
    days = buyers.daily_buyers(spark, scratch_dir)
    assert buyers.buyers_between(days, dt.date(2024, 3, 1), dt.date(2024, 4, 30)).first()[0] == 2
    rows.append(order(1, 100, 1, "2024-03-30 10:00:00", "Returned", "2024-04-09 10:00:00"))
    assert buyers.refresh_daily_buyers(spark, build(spark, shop_orders=rows, order_items=lines), scratch_dir) == [dt.date(2024, 3, 30)]
    days = buyers.daily_buyers(spark, scratch_dir)
    assert buyers.buyers_between(days, dt.date(2024, 3, 1), dt.date(2024, 3, 31)).first()[0] == 0
    assert days.select(F.max("order_day")).first()[0] == dt.date(2024, 4, 2)
