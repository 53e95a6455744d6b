from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tillroll.plans import customers, stores


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("report, sql", [(customers.customer_survival, customers.CUSTOMER_SURVIVAL_SQL), (stores.store_sales_anomalies, stores.STORE_SALES_ANOMALIES_SQL)])
def test_activity_reports_match_sql(spark, request, folder, report, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(report(spark, path), path, sql)


def test_shares_fall_and_stay_between_0_and_1(spark, sf_mid):
    shares = [r.active_share for r in customers.customer_survival(spark, sf_mid).orderBy("days").collect()]
    assert len(shares) > 100 and shares == sorted(shares, reverse=True) and 0 <= shares[-1] <= shares[0] <= 1
