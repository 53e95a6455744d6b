"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of a vector are cut into segments. Each segment ranks the
candidates by its own part of the score:

1. Every block of candidates gathers each segment's best entries and scores
   them in full. The k-th best full score found anywhere is a safe cutoff: the
   true k-th best is no lower.
2. The cutoff goes to all blocks. A candidate that reaches it must reach an
   equal share of it in at least one segment; only such entries are collected.
3. The collected entries are scored in full, and the best k remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

K = 5
SCALE = 256
SEGMENTS = 2
#: Queries and candidates that meet in one task.
QUERY_BLOCK, BLOCK = 1024, 8192
#: Components of paired vectors that are multiplied at once.
COMPONENTS = 1 << 24
_LONG = (1 << 63) - 1


def _whole(values: pd.Series) -> np.ndarray:
    """Vectors as a matrix of whole numbers held in doubles."""
    return np.floor(SCALE * np.stack([np.asarray(v, np.float64) for v in values]))


def _scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, exact: whole numbers below 2**53 add
    without rounding, larger ones as Python integers, held at 64 bits."""
    if x.size and np.abs(x).max() * np.abs(y).max() * x.shape[1] >= 2.0**53:
        exact = [sum(int(a) * int(b) for a, b in zip(p, q)) for p, q in zip(x, y)]
        return np.array([max(-_LONG - 1, min(_LONG, s)) for s in exact], np.int64)
    return np.einsum("ij,ij->i", x, y).astype(np.int64)


def _segments(width: int) -> list[slice]:
    edges = np.linspace(0, width, SEGMENTS + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _cells(rows: pd.DataFrame):
    """Queries and candidates of one width at a time."""
    for _, same in rows.groupby(rows["embedding"].map(len)):
        asks, has = same[same["asks"]], same[~same["asks"]]
        if len(asks) and len(has):
            yield asks, has, _whole(asks["embedding"]), _whole(has["embedding"])


def _best(ask: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest scores of each query, ties to the smaller id."""
    found = pd.DataFrame({"query_id": ask, "vec_id": vec, "score": score}).drop_duplicates(["query_id", "vec_id"])
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found.groupby("query_id").head(k)


def _gather(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phase 1: full scores of each segment's best entries."""
    parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    for asks, has, x, y in _cells(rows):
        ids, own = has["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
        for part in _segments(x.shape[1]):
            local = x[:, part] @ y[:, part].T
            n = min(len(ids), k + 1)  # one of them may be the query itself
            j = np.argpartition(local, -n, axis=1)[:, -n:].ravel()
            i = np.repeat(np.arange(len(own)), n)
            i, j = (z[own[i] != ids[j]] for z in (i, j))
            parts.append(_best(own[i], ids[j], _scores(x[i], y[j]), k))
    found = pd.concat(parts)
    return _best(found["query_id"], found["vec_id"], found["score"], k)


def _collect(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phases 2 and 3: entries that reach the cutoff's share in a segment,
    scored in full."""
    parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    for asks, has, x, y in _cells(rows):
        ids, own = has["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
        cutoff = asks["cutoff"].fillna(-np.inf).to_numpy(np.float64)
        # Doubles round sums of very large parts; the margin covers that.
        share = (cutoff - np.abs(cutoff) * 1e-9) / SEGMENTS
        reach = np.zeros((len(own), len(ids)), bool)
        for part in _segments(x.shape[1]):
            reach |= x[:, part] @ y[:, part].T >= share[:, None]
        i, j = np.nonzero(reach)
        step = max(1, COMPONENTS // x.shape[1])
        for at in range(0, len(i), step):
            a, b = i[at : at + step], j[at : at + step]
            a, b = (z[own[a] != ids[b]] for z in (a, b))
            parts.append(_best(own[a], ids[b], _scores(x[a], y[b]), k))
    found = pd.concat(parts)
    return _best(found["query_id"], found["vec_id"], found["score"], k)


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k highest integer inner products of every query row.

    Components become ``floor(256 * x)``. ``is_query`` marks the rows of
    ``vectors(vec_id, embedding)`` that ask; the candidates are all rows but
    the query's own. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller vec_id, and fewer than k candidates are
    all returned. Scores beyond 64 bits are held at the limit.

    Vectors that are null, empty, or hold null or non-finite components take
    no part, nor do rows without a vec_id. Vectors of different widths have no
    score. Rows that repeat a vec_id count once, with their highest score.
    An empty table or no queries give an empty result.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = scratch.keep(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    )
    row = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asks")).first()
    across, down = -(-row["n"] // BLOCK) or 1, -(-row["asks"] // QUERY_BLOCK) or 1
    own = F.xxhash64("vec_id", "embedding")

    def dealt(cutoffs: DataFrame | None) -> DataFrame:
        """Every block of queries beside every block of candidates."""
        has = usable.select("vec_id", "embedding", F.lit(False).alias("asks"), F.pmod(own, F.lit(across)).alias("x"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("y"), F.lit(None).cast("long").alias("cutoff"))
        asks = usable.where("asks").select("vec_id", "embedding", "asks", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("x"), F.pmod(own, F.lit(down)).alias("y"))
        asks = asks.withColumn("cutoff", F.lit(None).cast("long")) if cutoffs is None else asks.join(cutoffs, "vec_id", "left")
        return has.unionByName(asks).groupBy("x", "y")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, vec_id long, score long"
    lists = dealt(None).applyInPandas(lambda rows: _gather(rows, k), schema).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    cutoffs = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    entries = dealt(scratch.keep(cutoffs)).applyInPandas(lambda rows: _collect(rows, k), schema)
    entries = entries.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
