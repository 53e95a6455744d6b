from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql, duck
from tillroll.plans import estimates
from tillroll.plans.common_sql import WITH_LINES


@pytest.mark.parametrize("folder_name", ["sf_mid", "odd_dir"])
def test_distinct_customers_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(duck(folder).execute(
        f"{WITH_LINES} SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM done_lines GROUP BY 1"
    ).fetchall())
    got = {r.month: r.approx_customers for r in estimates.approx_distinct_customers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(1, 0.05 * n), (month, got[month], n)


@pytest.mark.parametrize("folder_name", ["sf_mid", "odd_dir"])
def test_order_value_quantiles_within_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    values = {}
    for yr, value in duck(folder).execute(
        f"{WITH_LINES} SELECT year(order_date), sum(line_revenue) FROM done_lines GROUP BY order_id, year(order_date)"
    ).fetchall():
        values.setdefault(yr, []).append(value)
    rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {r.yr for r in rows} == set(values)
    for r in rows:
        vals = values[r.yr]
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            at_most = sum(1 for v in vals if v <= got)
            assert abs(at_most - q * n) <= 0.01 * n + 1, (r.yr, q, at_most, n)


@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_heavy_hitters_and_sample_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(estimates.heavy_hitter_products(spark, folder), folder, estimates.HEAVY_HITTER_PRODUCTS_SQL)
    assert_matches_sql(
        estimates.sampled_revenue_estimate(spark, folder), folder, estimates.SAMPLED_REVENUE_ESTIMATE_SQL
    )
