from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tillroll.plans import trends

CASES = [
    (trends.monthly_revenue, trends.MONTHLY_REVENUE_SQL),
    (trends.monthly_yoy, trends.MONTHLY_YOY_SQL),
    (trends.annual_summary, trends.ANNUAL_SUMMARY_SQL),
    (trends.region_quarter_revenue, trends.REGION_QUARTER_REVENUE_SQL),
    (trends.day_of_week_sales, trends.DAY_OF_WEEK_SALES_SQL),
    (trends.hour_of_day_sales, trends.HOUR_OF_DAY_SALES_SQL),
    (trends.store_monthly_revenue, trends.STORE_MONTHLY_REVENUE_SQL),
    (trends.category_monthly_revenue, trends.CATEGORY_MONTHLY_REVENUE_SQL),
    (trends.payment_method_mix, trends.PAYMENT_METHOD_MIX_SQL),
    (trends.cohort_retention, trends.COHORT_RETENTION_SQL),
    (trends.new_vs_returning_monthly, trends.NEW_VS_RETURNING_MONTHLY_SQL),
    (trends.store_region_mismatch_sales, trends.STORE_REGION_MISMATCH_SALES_SQL),
    (trends.store_weekday_heatmap, trends.STORE_WEEKDAY_HEATMAP_SQL),
    (trends.category_price_elasticity, trends.CATEGORY_PRICE_ELASTICITY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_trend_report_matches_sql(spark, request, folder_name, report, sql):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(report(spark, folder), folder, sql)
