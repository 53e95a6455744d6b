"""Pair counting checked against a brute-force count over small made-up groups."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tests.oracle import assert_matches_sql
from tillroll.operators.pairs import co_occurrence_counts
from tillroll.plans import products


def _groups() -> dict[int, set[int]]:
    rng = random.Random(7)
    groups = {g: set(rng.sample(range(1, 30), rng.randint(1, 5))) for g in range(1, 60)}
    groups[900] = set(range(1, 41))  # one group holding every item and more
    groups[901] = set(range(5, 30, 2))  # a mid-sized group
    groups[902] = {3}  # a group with one item has no pairs
    return groups


def _brute(groups: dict[int, set[int]], min_count: int) -> Counter:
    counts: Counter = Counter()
    for items in groups.values():
        counts.update(itertools.combinations(sorted(items), 2))
    return Counter({p: n for p, n in counts.items() if n >= min_count})


@pytest.mark.parametrize("split_above", [1, 4, 6, 1000])
@pytest.mark.parametrize("min_count", [1, 3])
def test_co_occurrence_matches_brute_force(spark, split_above, min_count):
    groups = _groups()
    members = spark.createDataFrame(
        [(g, i) for g, items in groups.items() for i in items], "grp long, item long"
    )
    rows = co_occurrence_counts(members, "grp", "item", min_count, split_above).collect()
    got = Counter({(r.item_a, r.item_b): r.together for r in rows})
    assert len(rows) == len(got)
    assert got == _brute(groups, min_count)


def test_split_path_gives_same_product_pairs(spark, sf_small):
    # Every basket with more than two frequent products takes the sliced path.
    assert_matches_sql(
        products.product_pair_counts(spark, sf_small, split_above=2), sf_small, products.PRODUCT_PAIR_COUNTS_SQL
    )
