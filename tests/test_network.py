from __future__ import annotations

import numpy as np

from tests.oracle import duck
from tillroll.plans.common_sql import WITH_LINES
from tillroll.plans.network import product_centrality, standings

BASKETS_SQL = f"{WITH_LINES} SELECT DISTINCT order_id, product_id FROM done_lines WHERE product_id IN (SELECT product_id FROM products)"


def test_centrality_solves_its_equations(spark, sf_small):
    con = duck(sf_small)
    products = [r[0] for r in con.execute("SELECT product_id FROM products ORDER BY 1").fetchall()]
    place = {p: i for i, p in enumerate(products)}
    orders = {}
    for order, product in con.execute(BASKETS_SQL).fetchall():
        orders.setdefault(order, []).append(place[product])
    together = np.zeros((len(products),) * 2)
    for basket in orders.values():
        together[np.ix_(basket, basket)] += 1
    held = together.diagonal().copy()
    np.fill_diagonal(together, 0)
    like = together / np.sqrt(np.outer(held, held), where=together > 0, out=np.ones_like(together))
    like[together == 0] = 0
    shares = like / np.maximum(like.sum(axis=1, keepdims=True), 1e-300)
    exact = np.linalg.solve(np.eye(len(products)) - 0.85 * shares.T, np.full(len(products), 0.15))
    exact /= exact.mean()
    found = product_centrality(spark, sf_small).collect()
    assert len(found) == len(products)
    for r in found:
        assert abs(r.centrality - exact[place[r.product_id]]) < 1e-3
        assert r.partners == (like[place[r.product_id]] > 0).sum()
    assert sum(r.dependents for r in found) == (together.sum(axis=1) > 0).sum()
    assert min(found, key=lambda r: r["rank"]).centrality == max(r.centrality for r in found)


def test_the_middle_of_a_star_stands_highest(spark):
    links = [(1, n, 1.0) for n in range(2, 6)] + [(n, 1, 1.0) for n in range(2, 6)]
    nodes = spark.createDataFrame([(n,) for n in range(1, 7)], "node long")
    found = {r.node: r.standing for r in standings(spark.createDataFrame(links, "node long, other long, weight double"), nodes).collect()}
    assert found[1] > 2 * found[2] > 2 * found[6] and abs(sum(found.values()) - 6) < 1e-9
