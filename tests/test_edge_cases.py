"""Hand-computed cases the generated tables do not cover (made-up rows)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import D, build, day, line, order
from tillroll.functions.exact import percent, rounded_ratio
from tillroll.plans import customers, lookups, products, quality, trends


def test_order_with_three_lines_counts_once_and_discount_is_not_applied(spark):
    t = build(
        spark,
        shop_orders=[order(1, 100, 1, "2024-01-05 10:00:00"), order(2, 100, 1, "2024-01-06 10:00:00")],
        order_items=[line(1, 1, 10, 2, "10.00", 50), line(1, 2, 10, 1, "1.00"), line(1, 3, 11, 1, "1.00")],
    )
    row = trends.monthly_revenue(spark, t).first()
    assert (row.month, row.orders, row.revenue) == ("2024-01", 1, Decimal("22.00"))


def test_trailing_mean_reaches_across_missing_month(spark):
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-01-10 10:00:00"),
            order(2, 100, 1, "2024-02-10 10:00:00"),
            order(3, 100, 1, "2024-04-10 10:00:00"),
        ],
        order_items=[line(1, 1, 10, 1, "10.00"), line(2, 1, 10, 1, "20.00"), line(3, 1, 10, 1, "60.00")],
    )
    rows = {r.month: r.revenue_3mo_moving_avg for r in trends.monthly_revenue(spark, t).collect()}
    assert rows == {"2024-01": D("10.00"), "2024-02": D("15.00"), "2024-04": D("30.00")}


def test_growth_against_latest_earlier_year_and_zero_divisor(spark):
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2020-03-10 10:00:00"),
            order(2, 100, 1, "2022-03-10 10:00:00"),
            order(3, 100, 1, "2023-03-10 10:00:00"),
            order(4, 100, 1, "2024-03-10 10:00:00"),
        ],
        order_items=[
            line(1, 1, 10, 1, "100.00"),
            line(2, 1, 10, 1, "150.00"),
            line(3, 1, 10, 0, "5.00"),
            line(4, 1, 10, 1, "7.00"),
        ],
    )
    rows = {r.yr: r.yoy_growth_pct for r in trends.monthly_yoy(spark, t).collect()}
    assert rows == {2020: None, 2022: D("50.00"), 2023: D("-100.00"), 2024: None}


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("2.01"), 2), (D("1.00"), 20001), (D("-2.01"), 2), (D("0.00"), 0)], "n decimal(31,2), d bigint"
    )
    rows = df.select(rounded_ratio("n", "d").alias("q"), percent("n", F.lit(D("20001.00"))).alias("p")).collect()
    assert [r.q for r in rows] == [D("1.01"), D("0.00"), D("-1.01"), None]
    assert rows[1].p == D("0.00")


def test_null_region_customer_in_west_store(spark):
    t = build(
        spark,
        shop_orders=[order(1, 101, 1, "2024-05-01 10:00:00")],
        order_items=[line(1, 1, 10, 1, "9.00")],
    )
    r9 = trends.region_quarter_revenue(spark, t).collect()
    r13 = products.store_rank_in_region(spark, t).collect()
    assert [(r.region, r.year_quarter) for r in r9] == [(None, "2024-Q2")]
    assert [(r.region, r.rank_within_region) for r in r13] == [("West", 1)]


def test_top_products_cut_through_ties_keeps_lower_id(spark):
    items = [(i, f"P{i}", 1, D("1.00"), D("0.50"), None) for i in range(1, 18)]
    orders_, lines_ = [], []
    for i in range(1, 18):
        orders_.append(order(i, 100, 1, "2024-06-01 10:00:00"))
        price = "100.00" if i >= 15 else f"{200 - i}.00"
        lines_.append(line(i, 1, i, 1, price))
    t = build(spark, products=items, shop_orders=orders_, order_items=lines_)
    rows = products.top_products(spark, t).collect()
    assert len(rows) == 15
    assert [r.product_id for r in rows][-1] == 15
    assert rows[-1].revenue_rank == 15


def test_store_ranks_with_ties_leave_a_gap(spark):
    stores = [(i, f"S{i}", None, None, "West") for i in (1, 2, 3)]
    t = build(
        spark,
        stores=stores,
        shop_orders=[order(i, 100, i, "2024-06-01 10:00:00") for i in (1, 2, 3)],
        order_items=[line(1, 1, 10, 1, "50.00"), line(2, 1, 10, 1, "50.00"), line(3, 1, 10, 1, "10.00")],
    )
    assert sorted(r.rank_within_region for r in products.store_rank_in_region(spark, t).collect()) == [1, 1, 3]


def test_return_rate_counts_lines_and_cancelled_only_in_total(spark):
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-06-01 10:00:00"),
            order(2, 100, 1, "2024-06-02 10:00:00", "Cancelled"),
            order(3, 100, 1, "2024-06-03 10:00:00", "Completed", "2024-06-03 10:05:00"),
            order(3, 100, 1, "2024-06-03 10:00:00", " returned ", "2024-06-20 09:00:00"),
        ],
        order_items=[line(1, 1, 10, 1, "1.00"), line(1, 2, 10, 5, "1.00"), line(2, 1, 10, 1, "1.00"),
                     line(3, 1, 10, 9, "1.00"), line(3, 1, 10, 9, "1.00")],
    )
    row = products.category_return_rate(spark, t).first()
    assert (row.total_line_items, row.returned_items, row.return_rate_pct) == (4, 1, D("25.00"))


def test_slow_moving_cutoff_keeps_time_of_day(spark):
    prods = [(i, f"P{i}", 1, D("1.00"), D("0.50"), None) for i in (1, 2, 3, 4)]
    t = build(
        spark,
        products=prods,
        shop_orders=[
            order(1, 100, 1, "2024-06-30 12:00:00"),
            order(2, 100, 1, "2024-04-01 12:00:00"),
            order(3, 100, 1, "2024-04-01 11:59:59"),
            order(4, 100, 1, "2024-06-01 10:00:00", "Cancelled"),
        ],
        order_items=[line(2, 1, 1, 1, "1.00"), line(3, 1, 2, 1, "1.00"), line(4, 1, 3, 1, "1.00")],
    )
    assert sorted(r.product_id for r in products.slow_moving_products(spark, t).collect()) == [2, 4]


def test_range_end_means_midnight_and_email_ignores_case(spark):
    t = build(
        spark,
        customers=[
            (100, "Ana", "Lee", " Guest.Checkout@example.com", "Town", None, None, day("2020-01-01")),
            (101, "Bo", "Kim", "guest.checkout@EXAMPLE.com", None, None, None, day("2020-01-01")),
        ],
        shop_orders=[order(1, 100, 1, "2024-12-31 00:00:00"), order(2, 100, 1, "2024-12-31 09:00:00")],
    )
    assert [r.order_id for r in lookups.orders_in_range(spark, t).collect()] == [1]
    assert sorted(r.customer_id for r in lookups.customer_by_email(spark, t).collect()) == [100, 101]


def test_quality_checks_find_planted_faults(spark):
    t = build(
        spark,
        customers=[
            (100, "Ana", "L" * 51, "a@example.com", None, None, None, day("2020-01-01")),
            (100, None, "Kim", "b@example.com", None, None, None, day("2020-01-01")),
        ],
        shop_orders=[order(1, 999, 1, "2024-01-01 10:00:00")],
    )
    pk = [(r.table_name, r.key_value, r.occurrences) for r in quality.primary_key_check(spark, t).collect()]
    fk = [(r.child_table, r.child_column, r.missing_key) for r in quality.foreign_key_check(spark, t).collect()]
    nn = {(r.table_name, r.column_name): r.null_count for r in quality.not_null_check(spark, t).collect()}
    dv = {(r.table_name, r.column_name): r.violations for r in quality.type_domain_check(spark, t).collect()}
    assert pk == [("customers", 100, 2)]
    assert fk == [("shop_orders", "customer_id", 999)]
    assert nn[("customers", "first_name")] == 1 and sum(nn.values()) == 1
    assert dv[("customers", "last_name")] == 1 and sum(dv.values()) == 1


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(map(tuple, trends.hour_of_day_sales(spark, sf_small).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = sorted(map(tuple, trends.hour_of_day_sales(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


def test_churn_flag_needs_gap_strictly_above_three_mean_intervals(spark):
    # Customer 100: orders 10 days apart, last one 30 days before the anchor
    # (exactly three intervals, not flagged). Customer 101: 10 days apart,
    # last one 31 days before the anchor (flagged). The anchor order is
    # cancelled, so it sets the anchor but is no completed order.
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-01-01 09:00:00"),
            order(2, 100, 1, "2024-01-11 18:00:00"),
            order(3, 101, 1, "2023-12-31 09:00:00"),
            order(4, 101, 1, "2024-01-10 09:00:00"),
            order(5, 102, 1, "2024-02-10 08:00:00", "Cancelled"),
        ],
        order_items=[line(i, 1, 10, 1, "5.00") for i in range(1, 6)],
    )
    rows = customers.customer_churn_flags(spark, t).collect()
    assert [(r.customer_id, r.days_since_last, r.mean_gap_days) for r in rows] == [(101, 31, Decimal("10.00"))]


def test_heatmap_splits_by_weekday_and_hour_and_keeps_unknown_store(spark):
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-01-01 09:15:00"),
            order(2, 100, 1, "2024-01-08 09:45:00"),
            order(3, 100, 1, "2024-01-08 10:00:00"),
            order(4, 101, 9, "2024-01-02 09:00:00"),
        ],
        order_items=[line(i, 1, 10, 1, "5.00") for i in range(1, 5)],
    )
    rows = {(r.store_id, r.store_name, r.day_of_week, r.hour): (r.orders, r.revenue)
            for r in trends.store_weekday_heatmap(spark, t).collect()}
    assert rows == {
        (1, "West Store", "Monday", 9): (2, Decimal("10.00")),
        (1, "West Store", "Monday", 10): (1, Decimal("5.00")),
        (9, None, "Tuesday", 9): (1, Decimal("5.00")),
    }


def test_discount_groups_keep_unrecorded_discount_apart(spark):
    t = build(
        spark,
        shop_orders=[order(1, 100, 1, "2024-01-05 10:00:00"), order(2, 100, 1, "2024-01-06 10:00:00", "Returned")],
        order_items=[
            line(1, 1, 10, 2, "10.00", 10),
            line(1, 2, 10, 1, "12.00", 0),
            line(1, 3, 10, 3, "12.00", None),
            line(1, 4, 10, 1, "9.00", 25),
            line(2, 1, 10, 5, "12.00", 0),
        ],
    )
    rows = {r.discounted: (r.lines, r.units, r.revenue) for r in products.discount_effect_audit(spark, t).collect()}
    assert rows == {
        True: (2, 3, Decimal("29.00")),
        False: (1, 1, Decimal("12.00")),
        None: (1, 3, Decimal("36.00")),
    }


def test_elasticity_skips_empty_month_and_is_null_for_unchanged_price(spark):
    # January: 2 units at 10.00. March: 4 units at 5.00 (price -50%, units
    # +100%, elasticity -2). April: 1 unit at 5.00 (price unchanged).
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-01-10 10:00:00"),
            order(2, 100, 1, "2024-03-10 10:00:00"),
            order(3, 100, 1, "2024-04-10 10:00:00"),
        ],
        order_items=[line(1, 1, 10, 2, "10.00"), line(2, 1, 10, 4, "5.00"), line(3, 1, 10, 1, "5.00")],
    )
    rows = {r.month: r for r in trends.category_price_elasticity(spark, t).collect()}
    assert rows["2024-01"].prev_month is None and rows["2024-01"].elasticity is None
    march = rows["2024-03"]
    assert (march.prev_month, march.units_change_pct, march.price_change_pct) == ("2024-01", D("100.00"), D("-50.00"))
    assert march.elasticity == -2.0
    april = rows["2024-04"]
    assert (april.price_change_pct, april.elasticity) == (D("0.00"), None)


def test_repeat_buyer_needs_two_completed_orders_not_two_lines(spark):
    # Customer 100 buys product 10 in orders 1 and 2 (repeat). Customer 101
    # buys it twice within order 3 and again in returned order 4 (no repeat).
    t = build(
        spark,
        shop_orders=[
            order(1, 100, 1, "2024-01-05 10:00:00"),
            order(2, 100, 1, "2024-02-05 10:00:00"),
            order(3, 101, 1, "2024-01-07 10:00:00"),
            order(4, 101, 1, "2024-03-07 10:00:00", "Returned"),
        ],
        order_items=[
            line(1, 1, 10, 1, "5.00"),
            line(2, 1, 10, 1, "5.00"),
            line(3, 1, 10, 1, "5.00"),
            line(3, 2, 10, 2, "5.00"),
            line(3, 3, 11, 1, "20.00"),
            line(4, 1, 10, 1, "5.00"),
        ],
    )
    rows = {r.product_id: (r.buyers, r.repeat_buyers, r.repeat_rate_pct)
            for r in products.repeat_purchase_products(spark, t).collect()}
    assert rows == {10: (2, 1, D("50.00")), 11: (1, 0, D("0.00"))}
    sizes = {r.basket_size: r.orders for r in products.basket_size_distribution(spark, t).collect()}
    assert sizes == {1: 2, 2: 1}
