"""Hard negatives against a full sort of all scores, on rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, anchors, positives, negatives):
    best = {}
    for i, v, label, _ in rows:
        if i is not None and v and label is not None and None not in v and np.isfinite(v).all():
            best[i] = min(best.get(i, (str(label), v)), (str(label), v))
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, (label, v) in best.items()}
    found = set()
    for a in filter(anchors, whole):
        label, x = whole[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i) for i, (_, y) in whole.items() if i != a and len(x) == len(y))
        for p, i in [(-s, i) for s, i in scored if whole[i][0] == label][:positives]:
            near = [(-s, j) for s, j in scored if whole[j][0] != label and 30 * p <= -100 * s <= 90 * p]
            found |= {(a, i, r, j, p, n) for r, (n, j) in enumerate(near[:negatives], 1)}
    return found


def made_up_rows():
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        v = rng.normal(size=6) + 2 * (rng.random() < 0.5)
        rows.append((i, [float(x) for x in v], int(rng.integers(3)), "x"))
    rows += [(400 + i, rows[i % 3][1], i % 3, "x") for i in range(40)]  # copies tie
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [1.0, 1.5], [-5.0] * 6, [1e12] * 6, [1e12] * 6]
    rows += [(500 + i, v, i % 2, "x") for i, v in enumerate(odd)]
    return rows + [(600, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), rows[5], (7, rows[9][1], 2, "x")]


@pytest.mark.parametrize("block", [64, hard_negatives.BLOCK])
def test_hard_negatives_match_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
    rows = made_up_rows()
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 4, 6).collect()
    wanted = {r for r in expected(rows, lambda i: i % 5 == 0, 4, 6)}
    assert len(found) == len(wanted) > 500
    assert {tuple(r) for r in found} == {(a, i, r, j, p, n) for a, i, r, j, p, n in wanted}


def test_no_anchors_or_rows_give_no_hard_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
    assert hard_negatives.hard_negatives(spark.createDataFrame(made_up_rows(), SCHEMA), F.lit(False)).isEmpty()
    lonely = [(1, [1.0], 1, "x"), (2, [0.5], 2, "x")]
    assert hard_negatives.hard_negatives(spark.createDataFrame(lonely, SCHEMA), F.lit(True)).isEmpty()
