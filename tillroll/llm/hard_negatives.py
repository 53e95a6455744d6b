"""Hard negatives for contrastive training, by slots between score limits.

A hard negative of an anchor and one of its positives has another label and
scores close below the positive. Every positive has such a window of scores, and
the windows of one anchor overlap. So each candidate is not filed under every
window it fits, but once: the positives' upper limits cut the scores into
disjoint slots. Every block of candidates keeps the best entries of each slot,
the blocks' lists are merged per slot, and a walk from the highest slot's limit
down to the lowest answers all windows: the best entries below a limit are those
of its own slot and of the slots under it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

POSITIVES = 5
NEGATIVES = 10
SCALE = 256
#: Tenths of the positive's score between which a negative's score must lie.
LOW, HIGH = 3, 9
#: Anchors and candidates that meet in one task.
ANCHOR_BLOCK, BLOCK = 1024, 8192
_LONG = (1 << 63) - 1
_FOUND = "anchor_id long, vec_id long, score long"


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of whole numbers, exact. Doubles add
    whole numbers below 2**53 without rounding; larger ones are added as Python
    integers and held at 64 bits."""
    if np.abs(x).max() * np.abs(y).max() * x.shape[1] < 2.0**53:
        return (x @ y.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(x) @ whole(y).T, -_LONG - 1, _LONG).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores in descending order, ties to the first."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _meetings(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray]]:
    """The anchors and candidates of a task that have the same width, the
    candidates by id."""
    for _, same in rows.groupby(rows["embedding"].map(len)):
        anchors, others = same[same["asks"]], same[~same["asks"]].sort_values("vec_id")
        if len(anchors) and len(others):
            yield anchors, others, np.stack(anchors["embedding"]), np.stack(others["embedding"])


def _frame(parts: list[tuple], schema: str) -> pd.DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = zip(*parts) if parts else [[np.empty(0, np.int64)]] * len(names)
    return pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, columns)})


def _nearest_of_label(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each anchor's best candidates of its own label."""
    parts = []
    for anchors, others, x, y in _meetings(rows):
        labels = others["label"].to_numpy()
        for label, own in anchors.groupby(anchors["label"].to_numpy()).indices.items():
            alike = np.flatnonzero(labels == label)
            if not len(alike):
                continue
            ids = others["vec_id"].to_numpy()[alike]
            for anchor, scores in zip(anchors["vec_id"].to_numpy()[own], _products(x[own], y[alike])):
                other = np.flatnonzero(ids != anchor)
                best = other[_best(scores[other], k)]
                parts.append((np.full(len(best), anchor), ids[best], scores[best]))
    return _frame(parts, _FOUND)


def _best_per_slot(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each anchor's best candidates of other labels in every slot.

    Slot i lies between the i-th highest upper limit and the next one. Scores
    above all limits, or below the lowest window, are left out.
    """
    parts = []
    for anchors, others, x, y in _meetings(rows):
        ids, labels, scores = others["vec_id"].to_numpy(), others["label"].to_numpy(), _products(x, y)
        for anchor, label, limits, lowest, own in zip(anchors["vec_id"], anchors["label"], anchors["limits"], anchors["lowest"], scores):
            fits = (own <= limits[0]) & (own >= lowest) & (labels != label)
            for slot, high in enumerate(limits):
                low = limits[slot + 1] if slot + 1 < len(limits) else -_LONG - 1
                inside = np.flatnonzero(fits & (own <= high) & ((own > low) | (slot + 1 == len(limits))))
                best = inside[_best(own[inside], k)]
                parts.append((np.full(len(best), anchor), ids[best], own[best], np.full(len(best), slot)))
    return _frame(parts, _FOUND + ", slot long")


def _tenths(score: str, tenths: int, up: bool) -> Column:
    """A share of a 64-bit score, rounded up or down, without overflow."""
    rest = F.pmod(F.col(score), F.lit(10))
    whole = F.expr(f"({score} - pmod({score}, 10)) div 10") * tenths
    return (whole + (F.ceil(rest * tenths / 10) if up else F.floor(rest * tenths / 10))).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The best-scoring rows of other labels near each positive of each anchor.

    Takes ``vectors(vec_id, embedding, label)``; components become
    ``floor(256 * x)`` and a score is the inner product of two rows.
    ``is_anchor`` marks the anchors. An anchor's positives are its ``positives``
    best other rows of the same label. Each positive gets the ``negatives`` best
    rows of other labels whose score is 0.3 to 0.9 times its own, so a positive
    with a score below zero gets none. Ties go to the smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, an empty vector, or null or non-finite components take no part.
    Vectors of different widths have no score. Rows that repeat a vec_id count
    once, the smallest by label and vector. Other columns are not read. Empty
    tables, or no anchors, give an empty result. Scores beyond 64 bits are held
    at the limit, as are components.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = F.transform("v.embedding", lambda x: F.floor(x * SCALE).cast("double"))
    usable = scratch.keep(
        rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("v")).select("vec_id", "v.label", whole.alias("embedding"), "v.asks")
    )
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors")).first()
    across, down = max(1, -(-size["rows"] // BLOCK)), max(1, -(-size["anchors"] // ANCHOR_BLOCK))
    place = F.xxhash64("vec_id")

    def dealt(anchors: DataFrame):
        """Every block of anchors beside every block of candidates."""
        others = usable.select("vec_id", "label", "embedding", F.lit(False).alias("asks"), F.pmod(place, F.lit(across)).alias("x"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("y"))
        asking = anchors.withColumns({"x": F.explode(F.sequence(F.lit(0), F.lit(across - 1))), "y": F.pmod(place, F.lit(down))})
        return others.unionByName(asking, allowMissingColumns=True).groupBy("x", "y")

    def ranked(frame: DataFrame, *keys: str) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return frame.withColumn("rank", F.row_number().over(best))

    anchors = usable.where("asks")
    near = ranked(dealt(anchors).applyInPandas(lambda rows: _nearest_of_label(rows, positives), _FOUND), "anchor_id").where(F.col("rank") <= positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    near = scratch.keep(near.withColumns({"high": _tenths("positive_score", HIGH, up=False), "low": _tenths("positive_score", LOW, up=True)}).where("low <= high"))

    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("high"), asc=False).alias("limits"), F.min("low").alias("lowest"))
    asking = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    entries = dealt(asking).applyInPandas(lambda rows: _best_per_slot(rows, negatives), _FOUND + ", slot long")
    best = ranked(entries, "anchor_id", "slot").where(F.col("rank") <= negatives)

    # From the lowest slot up: what is best below a limit is best in its slot or
    # below the next limit. Both lists are short.
    slots = best.groupBy("anchor_id", "slot").agg(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score")).alias("entries"))
    slots = slots.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
    none = F.array().cast("array<struct<order: bigint, vec_id: bigint, score: bigint>>")

    def merged(lists: Column, slot: Column) -> Column:
        both = F.concat(F.coalesce(F.get(lists, F.lit(0)), none), F.coalesce(F.try_element_at("slots", slot), none))
        return F.concat(F.array(F.slice(F.sort_array(both), 1, negatives)), lists)

    downwards = F.array(*[F.lit(slot).cast("long") for slot in reversed(range(positives))])
    below = F.aggregate(downwards, F.slice(F.array(none), 1, 0), merged)
    answers = near.join(slots.select("anchor_id", below.alias("below")), "anchor_id")
    fitting = F.filter(F.get("below", F.col("place") - 1), lambda entry: entry["score"] >= F.col("low"))
    return answers.select("anchor_id", "positive_id", "positive_score", F.posexplode(fitting).alias("pos", "found")).select(
        "anchor_id", "positive_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("found.vec_id").alias("negative_id"), "positive_score", F.col("found.score").alias("negative_score")
    )
