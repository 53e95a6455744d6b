from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tillroll.plans import lookups, products

CASES = [
    (products.top_products, products.TOP_PRODUCTS_SQL),
    (products.category_performance, products.CATEGORY_PERFORMANCE_SQL),
    (products.store_rank_in_region, products.STORE_RANK_IN_REGION_SQL),
    (products.category_return_rate, products.CATEGORY_RETURN_RATE_SQL),
    (products.product_return_rate, products.PRODUCT_RETURN_RATE_SQL),
    (products.slow_moving_products, products.SLOW_MOVING_PRODUCTS_SQL),
    (products.store_yoy_growth, products.STORE_YOY_GROWTH_SQL),
    (products.product_pair_counts, products.PRODUCT_PAIR_COUNTS_SQL),
    (products.category_share_by_region, products.CATEGORY_SHARE_BY_REGION_SQL),
    (products.negative_margin_products, products.NEGATIVE_MARGIN_PRODUCTS_SQL),
    (products.database_overview, products.DATABASE_OVERVIEW_SQL),
    (products.discount_effect_audit, products.DISCOUNT_EFFECT_AUDIT_SQL),
    (products.basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL),
    (products.repeat_purchase_products, products.REPEAT_PURCHASE_PRODUCTS_SQL),
    (lookups.orders_in_range, lookups.ORDERS_IN_RANGE_SQL),
    (lookups.customer_order_history, lookups.CUSTOMER_ORDER_HISTORY_SQL),
    (lookups.customer_by_email, lookups.CUSTOMER_BY_EMAIL_SQL),
    (lookups.store_orders_in_range, lookups.STORE_ORDERS_IN_RANGE_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, folder_name, report, sql):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(report(spark, folder), folder, sql)
