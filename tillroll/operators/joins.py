"""Joining a large fact table to a growing dimension with hot keys.

One customer (a walk-in guest account) can hold a large share of all
orders. In a sort-merge join every row of that key lands in one task. This
join finds the hot keys first: a partially aggregated count per key, keeping
only keys above ``hot_share`` of all rows, so at most ``1 / hot_share``
keys. Their dimension rows, one per key, are broadcast to the fact rows that
carry them. All other rows take the ordinary shuffled join, where no single
key is large any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, hot_share: float, fraction: float = 1.0, seed: int = 17) -> list:
    """Keys holding at least ``hot_share`` of ``rows`` (at most 1/hot_share).

    With ``fraction`` < 1 the shares are estimated on a random sample. The
    choice of keys only decides which join path a row takes, never the
    result, so a missed or extra key costs time, not correctness.
    """
    seen = rows.sample(fraction=fraction, seed=seed) if fraction < 1.0 else rows
    counts = seen.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = seen.agg(F.count(F.lit(1))).scalar()
    hot = counts.where(F.col("_n") >= total * F.lit(hot_share)).select(key)
    # Bounded by construction: no more than 1 / hot_share keys can qualify.
    return [r[0] for r in hot.limit(int(1 / hot_share) + 1).collect()]


def skew_aware_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float = 0.01,
    *,
    detect_from: "DataFrame | None" = None,
    fraction: float = 1.0,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the hot keys of ``fact`` joined by broadcast.

    ``dim`` must hold at most one row per key, so the broadcast part holds
    at most ``1 / hot_share`` rows. ``how`` is "inner" or "left". Hot keys
    are found in ``detect_from`` (default: ``fact``), which can be a cheap
    stand-in with the same key distribution, such as the raw table the fact
    rows come from, sampled with ``fraction``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    source = fact if detect_from is None else detect_from
    hot = hot_keys(source.select(key), key, hot_share, fraction)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_rows = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_rows = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_rows.unionByName(cold_rows)
