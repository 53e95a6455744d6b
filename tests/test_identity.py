from __future__ import annotations

import random

from tests.builders import build, day
from tillroll.operators.groups import linked_groups
from tillroll.plans.identity import duplicate_customers


def made_up_customers(seed=5):
    """Made-up people, some with a second account that differs a little."""
    rng = random.Random(seed)
    parts = ["ba", "ko", "li", "mer", "nu", "so", "ta", "vin", "ze", "dor", "fa", "gri", "hol", "ja", "pu"]

    def word(n):
        return "".join(rng.choice(parts) for _ in range(n)).capitalize()

    given, cities = [word(2) for _ in range(120)], [word(3) for _ in range(80)]
    rows, same = [], []
    for i in range(2000):
        first, last = rng.choice(given), word(3)
        rows.append([i, first, last, f"{first}.{last}{rng.randrange(999)}@example.com".lower(), rng.choice(cities), None, None, day("2020-01-01")])
    for i in range(150):
        twin = list(rows[i])
        twin[0] = 5000 + i
        if i % 3 == 0:  # another spelling and address, same city
            at = rng.randrange(1, len(twin[2]))
            twin[2], twin[3] = f" {twin[2][:at]}x{twin[2][at + 1:]}", f"other{i}@example.org"
        elif i % 3 == 1:  # moved, same address in capitals
            twin[4], twin[3] = "Elsewhere", twin[3].upper() + " "
        else:  # no city, and an accent
            twin[4], twin[2] = None, twin[2].replace("o", "ó").replace("e", "é")
        rows.append(twin)
        same.append((i, 5000 + i))
    for i in range(200, 260):  # families share an address, a name and a city
        rows.append([6000 + i, rng.choice([g for g in given if g[:2] != rows[i][1][:2]]), *rows[i][2:]])
    return [tuple(r) for r in rows], same


def test_second_accounts_are_found_and_families_are_not(spark):
    rows, same = made_up_customers()
    found = duplicate_customers(spark, build(spark, customers=rows)).collect()
    person = {r.customer_id: r.person_id for r in found}
    caught = sum(person.get(b) == a for a, b in same)
    assert caught >= 0.9 * len(same)
    right = {i for pair in same for i in pair}
    assert len(person.keys() - right) <= 4
    assert all(r.accounts == sum(p == r.person_id for p in person.values()) >= 2 for r in found)


def test_missing_names_and_no_customers(spark):
    odd = [(1, None, None, "a@example.com", None, None, None, day("2020-01-01")), (2, "", "", " A@example.com", None, None, None, day("2020-01-01"))]
    assert duplicate_customers(spark, build(spark, customers=odd)).isEmpty()
    assert duplicate_customers(spark, build(spark, customers=[])).isEmpty()


def test_groups_follow_chains_of_links(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 35)]
    found = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, 30: 30, 35: 30, 40: 30}
