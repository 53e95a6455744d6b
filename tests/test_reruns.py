"""Write jobs run again on smaller input, and readers on malformed files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import feed, layout, load
from tillroll.sources.files import read_csv, read_json
from tillroll.sources.tables import load_tables


def _year(t, year):
    return t.replace(shop_orders=t.shop_orders.where(F.year("order_date") == year))


@pytest.mark.parametrize("job", [load.completed_lines_build, load.order_lines_enriched, layout.layout_store_date])
def test_rerun_leaves_nothing_of_earlier_input(spark, sf_small, scratch_dir, job):
    t = load_tables(spark, sf_small)
    job(spark, t, f"{scratch_dir}/out")
    few = t.replace(shop_orders=_year(t, 2023).shop_orders.where("store_id > 3"))
    again = job(spark, few, f"{scratch_dir}/out").agg(F.min("store_id"), F.min(F.year("order_date")), F.max(F.year("order_date"))).first()
    assert again[0] > 3 and again[1:] == (2023, 2023)


def test_lost_monthly_table_is_rebuilt(spark, sf_small, scratch_dir):
    t = load_tables(spark, sf_small)
    whole = feed.incremental_monthly_refresh(spark, t, f"{scratch_dir}/a").count()
    # A write that failed midway: the mark is there, the table is not.
    feed.append_progress(spark, f"{scratch_dir}/b/_progress", [(t.shop_orders.agg(F.max("loaded_at")).first()[0],)], "high_water_mark timestamp_ntz")
    assert feed.incremental_monthly_refresh(spark, t, f"{scratch_dir}/b").count() == whole


def test_bundles_need_a_target(spark, sf_small):
    with pytest.raises(ValueError, match="target"):
        load.completed_lines_build(spark, load_tables(spark, sf_small))


def test_good_version_of_a_quarantined_order_stays(spark, sf_small, scratch_dir):
    t = load_tables(spark, sf_small)
    # One order gets a second version without a payment method.
    one = t.shop_orders.where("payment_method is not null").orderBy("order_id", "loaded_at").limit(1)
    bad = one.withColumn("payment_method", F.lit(None).cast("string"))
    load.quarantine_bad_rows(spark, t.replace(shop_orders=one.union(bad)), f"{scratch_dir}/q")
    clean = spark.read.parquet(f"{scratch_dir}/q/clean/shop_orders.parquet")
    assert [r.payment_method is not None for r in clean.collect()] == [True]


def test_malformed_files_fail_whatever_is_read(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "w") as file:
        file.write("order_item_id,order_id,product_id,quantity,unit_price,discount_pct\n1,1,1,two,3.00,0\n")
    for read in (lambda d: d.count(), lambda d: d.select("order_id").collect()):
        with pytest.raises(Exception, match="(?i)malformed"):
            read(read_csv(spark, f"{scratch_dir}/csv"))
    with open(f"{scratch_dir}/one.json", "w") as file:
        file.write('\n  {"order_id": 1}\n')
    with pytest.raises(ValueError, match="not a JSON array"):
        read_json(spark, f"{scratch_dir}/one.json")
