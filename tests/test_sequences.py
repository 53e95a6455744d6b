from __future__ import annotations

import pytest

from tests.builders import build, line, order
from tests.oracle import duck
from tillroll.plans.common_sql import WITH_LINES
from tillroll.plans.sequences import purchase_sequences

DAYS_SQL = f"{WITH_LINES} SELECT DISTINCT customer_id, CAST(order_date AS DATE), product_id FROM done_lines"


def follows(days, sequence):
    at = None
    for product in sequence:
        at = min((d for d in days.get(product, ()) if at is None or d > at), default=None)
        if at is None:
            return False
    return True


def counted(rows, least_pct):
    """Every sequence of two and more products, grown without any shortcut."""
    bought = {}
    for customer, day, product in rows:
        bought.setdefault(customer, {}).setdefault(product, set()).add(day)
    least = least_pct * len(bought) / 100
    products = [p for p in {p for _, _, p in rows} if sum(p in days for days in bought.values()) >= least]
    found, grown = {}, [(p,) for p in products]
    while grown:
        sizes = {s: sum(follows(days, s) for days in bought.values()) for s in (g + (p,) for g in grown for p in products if p not in g)}
        grown = [s for s, n in sizes.items() if n >= least]
        found.update({s: sizes[s] for s in grown})
    return {(">".join(map(str, s)), len(s), n, round(100 * n / len(bought), 2)) for s, n in found.items()}


@pytest.mark.parametrize("folder, share", [("sf_small", 5), ("odd_dir", 5), ("sf_small", 12)])
def test_sequences_match_a_full_count(spark, request, folder, share):
    path = request.getfixturevalue(folder)
    expected = counted(duck(path).execute(DAYS_SQL).fetchall(), share)
    found = purchase_sequences(spark, path, share).collect()
    assert {(r.products, r.length, r.customers) for r in found} == {e[:3] for e in expected} and len(found) == len(expected)
    assert {r.products: float(r.share_pct) for r in found} == pytest.approx({e[0]: e[3] for e in expected}, abs=0.0101)


def test_same_day_and_repeated_products_make_no_sequence(spark):
    # Made-up customers: both buy 1, then 2, then 3; one buys 2 and 3 on one day only.
    plan = {1: [(1, [1]), (2, [2, 1]), (3, [3])], 2: [(1, [1]), (2, [2, 3])]}
    orders, lines = [], []
    for number, (customer, (day, products)) in enumerate((c, visit) for c, visits in plan.items() for visit in visits):
        orders.append(order(number, customer, 1, f"2024-01-0{day} 10:00:00"))
        lines += [line(number, n, p, 1, "1.00") for n, p in enumerate(products)]
    t = build(spark, shop_orders=orders, order_items=lines)
    assert {r.products for r in purchase_sequences(spark, t, 100).collect()} == {"1>2", "1>3"}
    assert {r.products for r in purchase_sequences(spark, t, 50).collect()} == {"1>2", "1>3", "2>3", "1>2>3"}
    assert purchase_sequences(spark, build(spark), 5).isEmpty()
