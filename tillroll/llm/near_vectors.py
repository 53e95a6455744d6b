"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform, and hashed to the axis it lies closest to. Four such axes name a
bucket of a hash table. Multiprobing also files each vector under its
next-best axes, so a few tables find close pairs. Candidates are confirmed by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import batches_of, group_by_buckets, in_blocks, sides
from tillroll.llm.storage import Scratch

COSINE = 0.95
TABLES = 16
AXES = 4
PROBES = 3


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of each unit vector, ``TABLES * (1 + PROBES)`` a row."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, AXES, 3, width))
    rows, found = np.arange(len(vectors)), []
    for table in range(TABLES):
        best, second, loss = [], [], []
        for axis in range(AXES):
            turned = padded
            for flip in signs[table, axis]:
                turned = _hadamard(turned * flip) / np.sqrt(width)
            size = np.abs(turned)
            top = np.argpartition(size, width - 2, axis=1)[:, -2:]
            order = size[rows[:, None], top].argsort(axis=1, kind="stable")
            near, first = top[rows, order[:, 0]], top[rows, order[:, 1]]
            best.append(2 * first + (turned[rows, first] < 0))
            second.append(2 * near + (turned[rows, near] < 0))
            loss.append(size[rows, first] - size[rows, near])
        best, second = np.stack(best, 1), np.stack(second, 1)
        cheapest = np.stack(loss, 1).argsort(axis=1, kind="stable")
        names = [best]
        for probe in range(PROBES):
            other = best.copy()
            axis = cheapest[:, probe]
            other[rows, axis] = second[rows, axis]
            names.append(other)
        for name in names:
            number = np.full(len(vectors), table + 1, np.uint64)
            for axis in range(AXES):
                number = number * np.uint64(2 * width + 1) + name[:, axis].astype(np.uint64)
            found.append(number)
    return np.stack(found, 1).view(np.int64)


def _unit(values) -> np.ndarray | None:
    """The vector scaled to length 1 in double precision, if it has a direction."""
    if values is None or None in values:
        return None
    x = np.asarray(values, np.float64)
    top = np.abs(x).max(initial=0.0)
    if not np.isfinite(top) or top == 0:
        return None
    x = x / top
    return x / np.sqrt((x * x).sum())


def _units(batches):
    def columns(ids: pa.Array, vectors: pa.Array) -> dict:
        units = [_unit(v) for v in vectors.to_pylist()]
        return {"id": ids, "width": pa.array([0 if u is None else len(u) for u in units], pa.int32()), "sketch": pa.array([u if u is None else u.tobytes() for u in units], pa.binary())}

    return batches_of(columns, batches)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket entries; vectors of different widths never share a bucket."""
    for batch in batches:
        ids, widths = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
        sketches = np.array(batch.column(2).to_pylist(), object)
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            names = buckets(np.frombuffer(b"".join(sketches[own]), np.float64).reshape(len(own), -1)) * 65536 + int(width) % 65536
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(names.ravel()), "id": pa.array(np.repeat(ids[own], names.shape[1]))})


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.float64).reshape(len(sketches), -1)


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    Takes ``vec_id`` and ``embedding``; other columns are not read. Returns
    one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links, itself
    included) and ``kept`` (``vec_id = component_id``).

    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, and neither do vectors of different widths or rows
    without a vec_id (whose component is null; they are kept). Rows that
    repeat a vec_id count as one vector, the first by component order.
    An empty table gives an empty result.
    """
    scratch = Scratch(embeddings.sparkSession)
    source = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    units = scratch.keep(source.mapInArrow(_units, "id long, width int, sketch binary"))
    usable = units.where("id is not null and sketch is not null").groupBy("id").agg(F.min(F.struct("sketch", "width")).alias("v"))

    # Vectors of one direction are one node, with the number of its copies.
    nodes = scratch.keep(usable.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "v.width", "v.sketch", "copies"))
    copies = usable.select("id", "v.sketch").join(nodes.select(F.col("id").alias("node"), "sketch"), "sketch").select("id", "node")

    def pairwise(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x.view(np.float64), y.view(np.float64)) >= cosine

    def crosswise(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x.view(np.float64) @ y.view(np.float64).T >= cosine

    entries = nodes.select("id", "width", "sketch").mapInArrow(_entries, "bucket long, id long").distinct()
    groups = group_by_buckets(scratch, entries, nodes.select("id", "sketch"), pairwise, crosswise)

    # All links of a vector lie inside its group: count them there, in blocks.
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = groups.withColumnRenamed("node", "id")
    cells = in_blocks(members, sizes, "component").join(nodes, "id").select("cell", "part", "id", "sketch", "copies")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        left, right, same = sides(rows)
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": []}, dtype="int64")
        near = _matrix(left["sketch"]) @ _matrix(right["sketch"]).T >= cosine
        if same:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": left["id"], "links": near @ left["copies"].to_numpy()})
        return pd.DataFrame({
            "id": np.concatenate([left["id"], right["id"]]),
            "links": np.concatenate([near @ right["copies"].to_numpy(), near.T @ left["copies"].to_numpy()]),
        })

    links = cells.groupBy("cell").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    known = scratch.keep(nodes.select("id", "copies").join(links, "id", "left").join(members, "id", "left").select(
        F.col("id").alias("node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    found = scratch.keep(copies.join(known, "node").select("id", "links", "component"))
    return units.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
