from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tillroll.jobs import star
from tillroll.plans.changes import REVENUE_CHANGE_DRIVERS_SQL, revenue_change_drivers
from tillroll.plans.trends import monthly_revenue


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_star_schema(spark, request, scratch_dir, folder):
    path = request.getfixturevalue(folder)
    target = os.path.join(scratch_dir, "star")
    for _ in range(2):  # a rerun replaces the tables
        fact = star.star_schema_build(spark, path, target)
        assert_matches_sql(fact, path, star.STAR_SCHEMA_BUILD_SQL)
    done = fact.where("order_status = 'Completed'").agg(F.sum("revenue")).first()[0]
    assert done == monthly_revenue(spark, path).agg(F.sum("revenue")).first()[0]
    for name in ("date", "customer", "store", "product", "price"):
        members = spark.read.parquet(f"{target}/dim_{name}")
        assert members.where(F.col(f"{name}_key") == -1).count() == 1
    twice = {"store": spark.read.parquet(f"{target}/dim_store").union(spark.read.parquet(f"{target}/dim_store"))}
    with pytest.raises(ValueError, match="store_key"):
        star.check_keys(fact, twice)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_drivers_add_up(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = revenue_change_drivers(spark, path)
    assert_matches_sql(found, path, REVENUE_CHANGE_DRIVERS_SQL)
    assert found.where("revenue != previous_revenue + volume_effect + price_effect + new_revenue - lost_revenue").isEmpty()
