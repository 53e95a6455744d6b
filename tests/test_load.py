from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, rows_of_spark
from tillroll.jobs import load
from tillroll.schema import SCHEMAS
from tillroll.sources.tables import load_tables, read_table

CASES = [
    (load.table_create_load, load.TABLE_CREATE_LOAD_SQL),
    (load.completed_lines_build, load.COMPLETED_LINES_BUILD_SQL),
    (load.order_lines_enriched, load.ORDER_LINES_ENRICHED_SQL),
    (load.quarantine_bad_rows, load.QUARANTINE_BAD_ROWS_SQL),
    (load.analytics_refresh, load.ANALYTICS_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_output_matches_sql(spark, odd_dir, scratch_dir, job, sql):
    out = job(spark, odd_dir, os.path.join(scratch_dir, "out"))
    assert_matches_sql(out, odd_dir, sql)


def test_create_load_is_repeatable_and_typed(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "tables")
    first = sorted(rows_of_spark(load.table_create_load(spark, odd_dir, target)))
    snapshot = {name: sorted(rows_of_spark(read_table(spark, target, name))) for name in SCHEMAS}
    second = sorted(rows_of_spark(load.table_create_load(spark, odd_dir, target)))
    assert first == second
    for name in SCHEMAS:
        stored = spark.read.parquet(f"{target}/{name}.parquet")
        assert [f.dataType for f in stored.schema.fields] == [f.dataType for f in SCHEMAS[name].fields]
        assert sorted(rows_of_spark(read_table(spark, target, name))) == snapshot[name]
    statuses = {r[0] for r in spark.read.parquet(f"{target}/shop_orders.parquet").select("order_status").distinct().collect()}
    assert statuses <= {"Completed", "Cancelled", "Returned"}


def test_quarantine_writes_clean_tables(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "q")
    quarantine = load.quarantine_bad_rows(spark, odd_dir, target)
    bad_orders = {r.row_key for r in quarantine.where("table_name = 'shop_orders'").collect()}
    assert bad_orders
    clean = read_table(spark, f"{target}/clean", "shop_orders")
    # Good versions of an order stay when another version of it is bad.
    assert load.quarantine_bad_rows(spark, load_tables(spark, odd_dir).replace(shop_orders=clean), os.path.join(scratch_dir, "again")).where("table_name = 'shop_orders'").isEmpty()
    assert clean.where(F.col("order_id").isin(bad_orders)).count() > 0


def test_refresh_keeps_published_folders_when_a_report_fails(spark, odd_dir, scratch_dir, monkeypatch):
    target = os.path.join(scratch_dir, "reports")
    load.analytics_refresh(spark, odd_dir, target)
    before = sorted(rows_of_spark(spark.read.parquet(f"{target}/monthly_revenue")))
    reports = load.standard_reports()

    def broken(spark, source):
        raise RuntimeError("report failed")

    reports["database_overview"] = broken
    monkeypatch.setattr(load, "standard_reports", lambda: reports)
    with pytest.raises(RuntimeError):
        load.analytics_refresh(spark, odd_dir, target)
    assert sorted(rows_of_spark(spark.read.parquet(f"{target}/monthly_revenue"))) == before


def test_skew_aware_join_equals_plain_join(spark, odd_dir):
    from tillroll.operators.joins import hot_keys, skew_aware_join
    from tillroll.sources.tables import load_tables

    t = load_tables(spark, odd_dir)
    orders = t.shop_orders.select("order_id", "customer_id", "loaded_at")
    customers = t.customers.select("customer_id", "region")
    assert 2200000000 in hot_keys(orders, "customer_id", 0.01)
    for how in ("left", "inner"):
        ours = sorted(rows_of_spark(skew_aware_join(orders, customers, "customer_id", how)))
        plain = sorted(rows_of_spark(orders.join(customers, "customer_id", how)))
        assert ours == plain


def test_reports_are_the_same_on_joined_lines(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    shared = load.with_joined_lines(t, os.path.join(scratch_dir, "lines"))
    for name, report in load.standard_reports().items():
        assert sorted(map(repr, rows_of_spark(report(spark, shared)))) == sorted(map(repr, rows_of_spark(report(spark, t)))), name
