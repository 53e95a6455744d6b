"""Counting pairs of items that occur together in the same group.

Pairs are found by joining a group's items with themselves. The members
arrive partitioned by group, so for ordinary groups (a basket of a few
products) the self-join needs no shuffle at all.

A group with ``k`` items yields ``k * (k - 1) / 2`` pairs, and in the
co-partitioned join every one of them would come out of the single task
holding that group. Groups with more than ``split_above`` items therefore
take a second path: their items are cut into ``ceil(k / split_above)``
slices by a hash of the item, the group's full item list is copied once per
slice, and both sides are shuffled on ``(group, slice)``. Each join task
then emits about ``split_above * k`` pairs of one group, and the slices of a
hot group run on many executors. Every unordered pair is still emitted
exactly once: the left item lives in one slice, the right item in all.

Pair counts are partially aggregated in each task before the shuffle on the
pair, so a pair seen in many groups crosses the network once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence_counts(
    members: DataFrame,
    group: str,
    item: str,
    min_count: int = 1,
    split_above: int = 1000,
) -> DataFrame:
    """``(item_a, item_b, together)`` for unordered pairs with ``item_a < item_b``
    that share at least ``min_count`` groups.

    ``members`` holds distinct ``(group, item)`` rows with non-null items;
    ``together`` is the number of groups holding both items.
    """
    if split_above < 1:
        raise ValueError("split_above must be at least 1")
    members = members.select(group, item)
    # The size of each group, partially aggregated; joined back with the
    # one-row-per-group side buffered, so a large group streams through.
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    sized = members.join(sizes, group, "inner")

    small = sized.where(F.col("_k") <= F.lit(split_above))
    left = small.select(group, F.col(item).alias("item_a"))
    right = small.select(group, F.col(item).alias("item_b"))
    small_pairs = left.join(right, group, "inner").where(F.col("item_a") < F.col("item_b"))

    big = sized.where(F.col("_k") > F.lit(split_above)).withColumn(
        "_slices", F.ceil(F.col("_k") / F.lit(split_above)).cast("int")
    )
    sliced = big.select(
        group,
        F.col(item).alias("item_a"),
        F.pmod(F.xxhash64(F.col(item)), F.col("_slices")).cast("int").alias("_slice"),
    ).repartition(group, "_slice")
    copied = big.select(
        group,
        F.col(item).alias("item_b"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - F.lit(1))).alias("_slice"),
    ).repartition(group, "_slice")
    # The full item list streams; the slice (about split_above rows) is the
    # side buffered per key.
    big_pairs = copied.join(sliced, [group, "_slice"], "inner").where(F.col("item_a") < F.col("item_b"))

    pairs = small_pairs.select("item_a", "item_b").unionByName(big_pairs.select("item_a", "item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    return counts.where(F.col("together") >= F.lit(min_count))


__all__ = ["co_occurrence_counts"]
