"""Campaigns, margins, subtotals, restatements and what customers buy next."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tillroll.jobs import records
from tillroll.operators.orders import completed_orders
from tillroll.plans import promotions, prospects, summaries
from tillroll.sources.tables import load_tables

CASES = [
    (promotions.campaign_performance, promotions.CAMPAIGN_PERFORMANCE_SQL),
    (promotions.product_margin_history, promotions.PRODUCT_MARGIN_HISTORY_SQL),
    (summaries.sales_cube, summaries.SALES_CUBE_SQL),
    (summaries.month_close_restatement, summaries.MONTH_CLOSE_RESTATEMENT_SQL),
    (prospects.customer_recommendations, prospects.CUSTOMER_RECOMMENDATIONS_SQL),
    (prospects.signup_conversion, prospects.SIGNUP_CONVERSION_SQL),
    (records.order_version_history, records.ORDER_VERSION_HISTORY_SQL),
    (records.inactive_customer_erasure, records.INACTIVE_CUSTOMER_ERASURE_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, folder_name, report, sql):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(report(spark, folder), folder, sql)


def test_history_of_several_loads_equals_one(spark, sf_small, scratch_dir):
    t = load_tables(spark, sf_small)
    halves = [t.replace(shop_orders=t.shop_orders.where(rule)) for rule in ("loaded_at < '2024-03-01'", "loaded_at >= '2024-02-01'")]
    for part in [halves[1], halves[0], halves[0]]:
        found = records.order_version_history(spark, part, f"{scratch_dir}/history")
    assert_matches_sql(found, sf_small, records.ORDER_VERSION_HISTORY_SQL)


def test_erasure_of_its_own_output_changes_nothing(spark, sf_small, scratch_dir):
    t = load_tables(spark, sf_small)
    once = records.inactive_customer_erasure(spark, t, f"{scratch_dir}/once", days=200)
    again = records.inactive_customer_erasure(spark, t.replace(customers=once.drop("erased")), f"{scratch_dir}/again", days=200)
    assert once.where("erased").count() > 0 and sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


def test_forecast_beats_the_mean_and_ignores_later_rows(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    cutoff = t.shop_orders.agg(F.max("order_date") - F.expr("INTERVAL 180 DAYS")).first()[0]
    actual = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date")).where(F.col("order_date") > F.lit(cutoff).cast("timestamp_ntz"))
    counts = {r.customer_id: r["count"] for r in actual.groupBy("customer_id").count().collect()}
    rows = prospects.customer_order_forecast(spark, t).collect()
    truth = [counts.get(r.customer_id, 0) for r in rows]
    mean = sum(truth) / len(truth)
    error = sum(abs(r.expected_orders - n) for r, n in zip(rows, truth))
    assert error <= 0.6 * sum(abs(mean - n) for n in truth)
    assert abs(sum(r.expected_orders for r in rows) - sum(truth)) <= 0.25 * sum(truth)
    # Later rows other than the one that sets the cutoff.
    latest = t.shop_orders.agg(F.max("order_date")).scalar()
    fewer = t.shop_orders.where((F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")) | (F.col("order_date") == latest))
    assert sorted(prospects.customer_order_forecast(spark, t.replace(shop_orders=fewer)).collect()) == sorted(rows)
