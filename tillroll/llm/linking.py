"""Groups of similar rows from shared hash buckets, without listing all pairs.

Rows that share a bucket are candidates. Listing their pairs would grow with
the square of a bucket, so the groups are found in two steps that together
miss no pair of the buckets:

1. Every member is compared with its bucket's smallest id, one pair each.
   In a bucket of near copies this joins almost everything.
2. In buckets whose members are still in different groups, members of
   different groups are compared in blocks of bounded size. A block returns
   just enough links to hold its groups together, at most one a member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import Scratch

#: Members of one side of a comparison block.
BLOCK = 512
EDGES = "a long, b long"


def batches_of(columns: Callable[..., dict], batches: Iterator) -> Iterator:
    """Apply a function of Arrow columns to every record batch."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict(columns(*batch.columns))


def in_blocks(members: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Deal the members of each key to pairs of blocks: adds ``part`` (0 or 1,
    or 2 when both sides are the same block) and ``cell`` (one task's work).

    ``sizes(key, size)`` tells how many blocks a key needs. A cell holds about
    two blocks whatever the size of its key.
    """
    dealt = members.join(sizes, key).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("id", F.lit(7)), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    part = F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1)
    return dealt.select(*members.columns, part.alias("part"), F.xxhash64(key, low, high).alias("cell"))


def sides(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two sides of a cell, and whether they are one and the same block."""
    same = bool((rows["part"] == 2).any())
    return (rows, rows, True) if same else (rows[rows["part"] == 0], rows[rows["part"] == 1], False)


def spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links that connect what ``near`` connects, at most one for each row and
    column: every member points to one right-hand member of its group."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    label = np.arange(len(right))
    while len(right):
        own = np.where(near, label[None, :], len(right)).min(axis=1)
        new = np.minimum(label, np.where(near, own[:, None], len(right)).min(axis=0))
        if (new == label).all():
            return pd.DataFrame({"a": np.concatenate([left, right]), "b": np.concatenate([right[own], right[label]])})
        label = new
    return pd.DataFrame({"a": [], "b": []}, dtype="int64")


def group_by_buckets(
    scratch: Scratch,
    members: DataFrame,
    sketches: DataFrame,
    pairwise: Callable[[np.ndarray, np.ndarray], np.ndarray],
    crosswise: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """``(node, component)`` of all rows linked by a similar pair that shares a
    bucket. Rows without a link are left out.

    ``members(bucket, id)`` are the bucket entries, ``sketches(id, sketch)``
    one binary sketch per id. Both functions take two matrices of sketch bytes
    and mark similar ones: ``pairwise`` row by row, ``crosswise`` every row of
    the one with every row of the other.
    """
    def matrix(column) -> np.ndarray:
        return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)

    shared = scratch.keep(
        members.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").select("bucket", "lead")
    )
    crowd = scratch.keep(members.join(shared, "bucket").select("bucket", "id", "lead").distinct())

    def compare(batches):
        def columns(a, b, x, y) -> dict:
            near = pa.array(pairwise(matrix(x.to_pylist()), matrix(y.to_pylist())))
            return {"a": a.filter(near), "b": b.filter(near)}

        return batches_of(columns, batches)

    left, right = (sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    pairs = scratch.keep(crowd.where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct())
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "sketch_a", "sketch_b")
    links = scratch.keep(both.mapInArrow(compare, EDGES))
    groups = connected_components(scratch, links)

    labelled = scratch.keep(
        crowd.join(groups.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("label"))
    )
    mixed = scratch.keep(
        labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low < high and size > 2").select("bucket", "size")
    )
    cells = in_blocks(labelled, mixed, "bucket").join(sketches, "id").select("cell", "part", "id", "label", "sketch")

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare members of different groups; most share the main one."""
        x, y, _ = sides(rows)
        near = np.zeros((len(x), len(y)), bool)
        if near.size:
            main = rows["label"].mode()[0]
            p, q = matrix(x["sketch"]), matrix(y["sketch"])
            few, rest = (x["label"] != main).to_numpy(), (y["label"] != main).to_numpy()
            near[few] = crosswise(p[few], q)
            near[np.ix_(~few, rest)] = crosswise(p[~few], q[rest])
            near &= x["label"].to_numpy()[:, None] != y["label"].to_numpy()[None, :]
        return spanning_links(near, x["id"].to_numpy(), y["id"].to_numpy())

    more = scratch.keep(cells.groupBy("cell").applyInPandas(across, EDGES).distinct())
    return groups if more.isEmpty() else connected_components(scratch, links.union(more))
