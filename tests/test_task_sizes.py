"""Tasks that join and sum order lines keep their size as tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import build, line, order
from tests.oracle import assert_matches_sql
from tillroll.operators import orders
from tillroll.jobs import load
from tillroll.plans import customers, estimates, products, prospects, summaries, trends
from tillroll.schema import FOREIGN_KEYS
from tillroll.sources.tables import load_tables

REPORTS = [
    (products.category_performance, products.CATEGORY_PERFORMANCE_SQL),
    (products.basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL),
    (products.repeat_purchase_products, products.REPEAT_PURCHASE_PRODUCTS_SQL),
    (trends.category_monthly_revenue, trends.CATEGORY_MONTHLY_REVENUE_SQL),
    (summaries.month_close_restatement, summaries.MONTH_CLOSE_RESTATEMENT_SQL),
    (products.product_pair_counts, products.PRODUCT_PAIR_COUNTS_SQL),
    (estimates.heavy_hitter_products, estimates.HEAVY_HITTER_PRODUCTS_SQL),
    (products.top_products, products.TOP_PRODUCTS_SQL),
    (customers.customer_churn_flags, customers.CUSTOMER_CHURN_FLAGS_SQL),
    (customers.customer_repeat_interval, customers.CUSTOMER_REPEAT_INTERVAL_SQL),
]


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(orders, "LINES_A_TASK", 100)


def test_more_lines_go_to_more_tasks(spark, small_tasks):
    t = build(
        spark,
        shop_orders=[order(i, 100, 1, "2024-01-05 10:00") for i in range(2_000)],
        order_items=[line(i, n, 10, 1, "12.00") for i in range(2_000) for n in (1, 2)],
    )
    lines = orders.completed_lines(t.shop_orders, t.order_items)
    assert lines.count() == 4_000
    most = lines.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= 250


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_is_dealt_by_its_lines(spark, small_tasks, capsys, sf_small, report, sql):
    found = report(spark, sf_small)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_matches_sql(found, sf_small, sql)


def test_monthly_customers_are_dealt_by_their_lines(spark, small_tasks, capsys, sf_small):
    estimates.approx_distinct_customers_monthly(spark, sf_small).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_orphans_are_sought_by_the_number_of_lines(spark, small_tasks, capsys, sf_small, scratch_dir):
    reference = next(fk for fk in FOREIGN_KEYS if fk.parent_table == "shop_orders")
    load._missing_parents(load_tables(spark, sf_small), reference).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_matches_sql(load.quarantine_bad_rows(spark, sf_small, scratch_dir), sf_small, load.QUARANTINE_BAD_ROWS_SQL)


def test_subtotals_are_made_where_a_customer_is_whole(spark, small_tasks, capsys, sf_small):
    cube = summaries.sales_cube(spark, sf_small)
    cube.explain()
    # Spark's own grouping sets would shuffle every customer's rows eight times over.
    assert "Expand" not in capsys.readouterr().out
    assert_matches_sql(cube, sf_small, summaries.SALES_CUBE_SQL)


def test_likeness_deals_baskets_by_their_number(spark, small_tasks, capsys):
    baskets = spark.createDataFrame([(i, p) for i in range(2_000) for p in (10, 11)], "order_id long, product_id long")
    found = prospects.product_likeness(baskets)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(tuple(r) for r in found.collect()) == [(10, 11, 1.0), (11, 10, 1.0)]


def test_more_customers_are_scored_in_more_tasks(spark, monkeypatch, capsys, sf_small):
    monkeypatch.setattr(prospects, "BLOCK", 500)
    monkeypatch.setattr(prospects, "PIECE", 1_000_000)
    found = prospects.customer_recommendations(spark, sf_small)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_matches_sql(found, sf_small, prospects.CUSTOMER_RECOMMENDATIONS_SQL)


def test_regions_are_looked_up_per_order(spark, monkeypatch, sf_small):
    looked_up = []
    join = load.skew_aware_join
    monkeypatch.setattr(load, "skew_aware_join", lambda rows, *args, **more: looked_up.append(rows.columns) or join(rows, *args, **more))
    load.enriched_lines(load_tables(spark, sf_small))
    assert looked_up == [["order_id", "customer_id"]]
