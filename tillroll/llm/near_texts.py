"""Near-duplicate documents by min-max hashing.

Each hash function gives two signature values, the smallest and the largest
hash of a document's shingle set, so half the evaluations fill a signature.
Bands of four values put similar documents into shared buckets, where whole
signatures are compared. What they find alike is compared once more on the full
shingle sets, and only this decides a link.

With 64 functions there are 32 bands: a pair of documents that share 75% of
their shingles misses all of them with probability 5e-6.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.linking import BLOCK, EDGES, batches_of, group_by_buckets, sides, spanning_links
from tillroll.llm.shingles import shingle_sets, similar
from tillroll.llm.storage import Scratch

FUNCTIONS = 64
BAND = 4
PERCENT = 75
#: Shingles that take as much room in a comparison block as one more member.
ROOM = 2048

_rng = np.random.default_rng(64)
_FACTOR = (_rng.integers(0, 1 << 31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32)[:, None]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under each function, minima first."""
    low, high = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32), np.zeros(FUNCTIONS, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        values = short[at : at + 2048] * _FACTOR + _SHIFT
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sketches(batches):
    def columns(ids: pa.Array, texts: pa.Array) -> dict:
        sets = list(map(lambda s: (len(s), hashlib.blake2b(s, digest_size=16).digest(), signature(s).tobytes()) if len(s) else (0, None, None), shingle_sets(texts)))
        size, digest, sketch = zip(*sets)
        return {"doc_id": ids, "n_shingles": pa.array(size, pa.int64()), "digest": pa.array(digest, pa.binary()), "sketch": pa.array(sketch, pa.binary())}

    return batches_of(columns, batches)


def _bands(batches):
    """One row per band: a 64-bit hash of its place and its values."""

    def columns(ids: pa.Array, sketches: pa.Array) -> dict:
        values = np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).astype(np.uint64).reshape(len(ids), -1, BAND)
        bucket = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2]).copy()
        for k in range(BAND):
            bucket = (bucket ^ values[:, :, k]) * np.uint64(0x9FB21C651E98DF25)
            bucket ^= bucket >> np.uint64(31)
        return {"bucket": pa.array(bucket.ravel().view(np.int64)), "id": pa.array(np.repeat(ids.to_numpy(zero_copy_only=False), values.shape[1]))}

    return batches_of(columns, batches)


def _agree(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Signatures that agree in at least half their values. At 75% similarity
    fewer agree with probability 1e-10."""
    x, y = x.view(np.uint32), y.view(np.uint32)
    return 2 * (x == y).sum(axis=1) >= x.shape[1]


def _agree_across(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, y = x.view(np.uint32), y.view(np.uint32)
    agree = np.zeros((len(x), len(y)), np.uint8)
    for k in range(x.shape[1]):
        agree += x[:, k, None] == y[None, :, k]
    return agree >= x.shape[1] // 2


def _shingled(batches):
    def columns(ids: pa.Array, texts: pa.Array) -> dict:
        return {"id": ids, "hashes": pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))}

    return batches_of(columns, batches)


def _centres(members: DataFrame) -> DataFrame:
    """``(component, centre)``: the member whose minima agree most with the
    commonest ones of its group. Of edited copies, that is the text edited."""
    minima = F.transform(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1)), lambda k: F.substring("sketch", k * 4 + 1, F.lit(4)))
    places = members.select("component", "id", F.posexplode(minima).alias("place", "value"))
    counts = places.groupBy("component", "place", "value").agg(F.count(F.lit(1)).alias("n"))
    common = counts.groupBy("component", "place").agg(F.max_by("value", F.struct("n", "value")).alias("value"))
    usual = common.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("usual"))
    agreeing = F.size(F.filter(F.zip_with(minima, "usual", lambda own, most: own == most["value"]), lambda same: same))
    return members.join(usual, "component").groupBy("component").agg(F.max_by("id", F.struct(agreeing, -F.col("id"))).alias("centre"))


def _outsider_cells(members: DataFrame) -> DataFrame:
    """Deal each group's outsiders (``part`` 0) and all its members (``part`` 1)
    to cells in which every outsider meets every member once.

    A block holds members of a bounded total size, so long texts lie in smaller
    blocks. Without outsiders a group has no cell.
    """
    room = F.lit(1) + F.col("n_hashes") / ROOM
    totals = members.groupBy("component").agg(F.sum(room).alias("all"), F.sum(F.when(F.col("outside"), room)).alias("out")).where("out > 0")
    blocks = [F.ceil(F.col(total) / BLOCK).cast("int") for total in ("out", "all")]
    dealt = members.join(totals, "component").withColumn("outs", blocks[0]).withColumn("alls", blocks[1])
    sides_of = []
    for part, (own, other) in enumerate([("outs", "alls"), ("alls", "outs")]):
        rows = dealt.where("outside") if part == 0 else dealt
        rows = rows.withColumn("mine", F.pmod(F.xxhash64("id", F.lit(7)), own).cast("int")).withColumn("met", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = ("mine", "met") if part == 0 else ("met", "mine")
        sides_of.append(rows.select("id", F.lit(part).alias("part"), F.xxhash64("component", *pair).alias("cell")))
    return sides_of[0].union(sides_of[1])


def _confirmed(scratch: Scratch, source: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The groups that remain when every link is held against the full sets.

    Each member is compared with the centre of its group. Only members that are
    not similar to it, the outsiders, are compared with all others. So the work
    on a group of copies of one text grows with its size, not with its square.
    """
    members = scratch.keep(groups.withColumnRenamed("node", "id").join(nodes, "id"))
    texts = source.select(F.col("doc_id").alias("id"), "text").join(members.select("id").distinct(), "id").distinct()
    sets = scratch.keep(texts.select("id", "text").mapInArrow(_shingled, "id long, hashes array<long>"))

    central = members.select("component", "id").distinct().join(_centres(members), "component")
    centre = sets.select(F.col("id").alias("centre"), F.col("hashes").alias("central"))
    common = F.size(F.array_intersect("hashes", "central"))
    near = 100 * common >= percent * (F.size("hashes") + F.size("central") - common)
    compared = central.join(sets, "id").join(centre, "centre")
    judged = scratch.keep(compared.select("component", "id", "centre", near.alias("near"), F.size("hashes").alias("n_hashes")))
    placed = judged.groupBy("component", "id").agg((~F.max("near")).alias("outside"), F.max("n_hashes").alias("n_hashes"))
    cells = _outsider_cells(scratch.keep(placed)).join(sets, "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right, _ = sides(rows)
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return spanning_links(similar(list(left["hashes"]), list(right["hashes"]), percent), left["id"].to_numpy(), right["id"].to_numpy())

    more = cells.groupBy("cell").applyInPandas(compare, EDGES)
    return connected_components(scratch, judged.where("near").select(F.col("centre").alias("a"), F.col("id").alias("b")).union(more))


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Class of each document among its near duplicates.

    Two documents link when the intersection of their sets of distinct
    five-word shingles is at least ``percent`` of the union (see
    :mod:`tillroll.llm.shingles`). Returns one row per row of ``documents``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, itself included) and ``kept`` (``doc_id =
    component_id``).

    Null and empty texts, and texts of white space, link with nothing. Rows
    that repeat a doc_id count as one document with several texts. Rows
    without a doc_id link with nothing; their component is null and they are
    kept. An empty table gives an empty result. Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = scratch.keep(source.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, sketch binary"))
    usable = sketches.where("doc_id is not null and digest is not null")

    # Equal sets are one node, named by their smallest doc_id.
    firsts = scratch.keep(usable.groupBy("digest").agg(F.min("doc_id").alias("id")))
    nodes = scratch.keep(usable.join(firsts, "digest").where("doc_id = id").select("id", "sketch").dropDuplicates(["id", "sketch"]))

    alike = group_by_buckets(scratch, nodes.mapInArrow(_bands, "bucket long, id long"), nodes, _agree, _agree_across)
    groups = _confirmed(scratch, source, nodes, alike, percent)
    named = firsts.join(groups.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    classes = scratch.keep(named)
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one document of each class, in all its columns.

    Of rows that repeat a kept doc_id, one stays. Rows without a doc_id stay.
    """
    gone = Scratch(documents.sparkSession).keep(near_duplicates(documents, percent).where("not kept").select("doc_id").distinct())
    slot = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(4096)))
    turn = Window.partitionBy("doc_id", slot).orderBy("text")
    rest = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    return rest.withColumn("__turn", F.row_number().over(turn)).where("__turn = 1 or doc_id is null").drop("__turn")
