"""Dropping lines that repeat across documents, with two Bloom filters.

The filter of lines seen once is cut by ranges of line hashes: every task holds
the part of one range, and longer inputs have more ranges. A hash that meets
itself there goes into the filter of lines seen twice, which is small, as most
lines are unique. A second pass looks every line up in it, and only the
suspected repeats are shuffled with their documents. There they are counted
exactly, and the document that keeps the line is chosen. A false suspicion
costs a shuffled row and never changes a result.

In the end only texts that may lose a line are shuffled, to meet what they have
to drop. The others stay where they are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import batches_of
from tillroll.llm.storage import Scratch

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
#: Lines of one hash range at most, about. Its filter takes up to 16 MB.
RANGE_LINES = 1 << 24
#: Least and most bits of a filter that every task gets. The upper bound (128 MB)
#: serves about 100 million entries; with more of them, more lines and texts are
#: suspected and shuffled, and the result is the same.
MIN_BITS, MAX_BITS = 1 << 16, 1 << 30
PROBES = 3
#: Bytes of a filter that travel in one row.
SEGMENT = 1 << 16
#: Line hashes that a task gathers before it passes them on. A line common to
#: many documents leaves the task twice for each such lot, not once a document.
LOT = 1 << 20

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: str | None, least_length: int) -> set[bytes]:
    """Distinct keys of a text's long lines: stripped, A-Z in lower case."""
    if text is None or len(text) < least_length:
        return set()
    stripped = (line.strip(SPACE) for line in text.split("\n"))
    return {line.encode("utf-8", "surrogatepass").lower() for line in stripped if len(line) >= least_length}


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """Filter positions of each hash, one row a hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(k) * step) & np.uint64(size - 1) for k in range(PROBES)], axis=1)


def _holds(bits: np.ndarray, marked: np.ndarray) -> np.ndarray:
    return ((bits[(marked >> np.uint64(3)).astype(np.int64)] >> (marked & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _mark(bits: np.ndarray, marked: np.ndarray) -> None:
    np.bitwise_or.at(bits, (marked >> np.uint64(3)).astype(np.int64).ravel(), np.uint8(1) << (marked & np.uint64(7)).astype(np.uint8).ravel())


def _size(entries: int) -> int:
    """Bits of a filter: a power of two, eight to sixteen for each entry."""
    return max(MIN_BITS, min(MAX_BITS, 1 << (8 * entries).bit_length()))


def _by_range(ranges: int, least_length: int):
    """Line hashes of a task's documents, packed by hash range. A hash that
    several documents of a lot hold is passed on twice."""

    def packed(lot: list[np.ndarray]) -> pa.RecordBatch:
        hashes, documents = np.unique(np.concatenate(lot), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(documents, 2))
        owner = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        found, starts = np.unique(owner, return_index=True)
        parts = [part.tobytes() for part in np.split(hashes, starts[1:])]
        return pa.RecordBatch.from_pydict({"range": pa.array(found.astype(np.int32)), "hashes": pa.array(parts, pa.binary())})

    def run(batches):
        lot, held = [], 0
        for batch in batches:
            lot.append(_hashes(key for text in batch.column(0).to_pylist() for key in line_keys(text, least_length)))
            held += len(lot[-1])
            if held >= LOT:
                yield packed(lot)
                lot, held = [], 0
        if held:
            yield packed(lot)

    return run


def _seen_twice(size: int):
    """Hashes that the filter of lines seen once already holds."""

    def run(batches):
        once = np.zeros(size // 8, np.uint8)
        for batch in batches:
            for packed in batch.column("hashes").to_pylist():
                hashes, times = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
                marked = _bits(hashes, size)
                again = hashes[(times > 1) | _holds(once, marked)]
                _mark(once, marked)
                yield pa.RecordBatch.from_pydict({"hash": pa.array(again.view(np.int64))})

    return run


def _mark_segments(size: int):
    """A filter of the hashes of one task, cut into segments."""

    def run(batches):
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            _mark(bits, _bits(batch.column(0).to_numpy().view(np.uint64), size))
        for at in range(0, size // 8, SEGMENT):
            part = bits[at : at + SEGMENT]
            if part.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([at // SEGMENT], pa.int32()), "bits": [part.tobytes()]})

    return run


def _merge(batches):
    """Join the segments of all tasks."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, bits in zip(*(c.to_pylist() for c in batch.columns)):
            merged[segment] = merged.get(segment, 0) | np.frombuffer(bits, np.uint8)
    for segment, bits in merged.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits.tobytes()]})


def _shared_filter(hashes: DataFrame) -> tuple[int, Broadcast]:
    """Size in bits and content of a filter of all ``hashes(hash)``."""
    size = _size(hashes.count())
    marked = hashes.mapInArrow(_mark_segments(size), "segment int, bits binary")
    bits = bytearray(size // 8)
    for row in marked.repartition("segment").mapInArrow(_merge, "segment int, bits binary").toLocalIterator():
        bits[row["segment"] * SEGMENT : (row["segment"] + 1) * SEGMENT] = row["bits"]
    return size, hashes.sparkSession.sparkContext.broadcast(bytes(bits))


def _suspects(size: int, least_length: int, shared: Broadcast):
    """Digests of the lines that the twice-seen filter holds."""

    def run(batches):
        bits = np.frombuffer(shared.value, np.uint8)

        def columns(ids, texts) -> dict:
            owner, keys = [], []
            for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()):
                own = line_keys(text, least_length)
                owner += [doc_id] * len(own)
                keys += own
            held = np.flatnonzero(_holds(bits, _bits(_hashes(keys), size))).tolist() if keys else []
            return {"doc_id": pa.array([owner[i] for i in held], pa.int64()), "key": pa.array([hashlib.md5(keys[i]).digest() for i in held], pa.binary())}

        yield from batches_of(columns, batches)

    return run


def lines_to_drop(scratch: Scratch, documents: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """``(doc_id, gone)``: hex digests of the lines that a document has to drop.
    Documents that keep all their lines have no row."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    most_lines = (source.agg(F.sum(F.length("text"))).first()[0] or 0) // least_length
    ranges = max(documents.sparkSession.sparkContext.defaultParallelism, most_lines // RANGE_LINES + 1)
    packed = source.select("text").mapInArrow(_by_range(ranges, least_length), "range int, hashes binary")
    twice = packed.repartition(ranges, "range").mapInArrow(_seen_twice(_size(most_lines // ranges)), "hash long")
    size, shared = _shared_filter(scratch.keep(twice))

    suspects = scratch.keep(source.mapInArrow(_suspects(size, least_length, shared), "doc_id long, key binary"))
    holders = suspects.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
    repeats = scratch.keep(holders.where(F.col("n") >= least_documents).select("key", "keeper"))
    pairs = suspects.join(repeats, "key").where("doc_id < keeper")
    return scratch.keep(pairs.groupBy("doc_id").agg(F.collect_set(F.lower(F.hex("key"))).alias("gone")))


def _may_lose(gone: DataFrame) -> Column:
    """Whether a document may have lines to drop, from a filter of their ids."""
    size, shared = _shared_filter(gone.select(F.xxhash64("doc_id").alias("hash")))

    @F.arrow_udf("boolean")
    def held(hashes: pa.Array) -> pa.Array:
        return pa.array(_holds(np.frombuffer(shared.value, np.uint8), _bits(hashes.to_numpy(zero_copy_only=False).view(np.uint64), size)))

    doc_id = F.col("doc_id").cast("long")
    return doc_id.isNotNull() & held(F.xxhash64(doc_id))


def _digest(line: Column) -> Column:
    return F.md5(F.encode(F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER), "UTF-8"))


def drop_repeated_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``documents`` with repeated lines dropped from ``text``.

    Texts are split at ``\\n``. A line's key is the line without ASCII white
    space at its ends, A-Z in lower case. Lines whose key has at least
    ``least_length`` code points and is found in at least ``least_documents``
    documents stay only in the document with the largest doc_id. The columns
    stay, and ``n_lines`` (before dropping) and ``n_dropped`` are added.

    A null text is one empty line and comes back empty. Rows that repeat a
    doc_id count as one document. Rows without a doc_id hold no line for the
    count and keep theirs. An empty table gives an empty result.
    """
    gone = lines_to_drop(Scratch(documents.sparkSession), documents, least_documents, least_length)
    may_lose = _may_lose(gone)
    own = gone.select(F.col("doc_id").alias("__id"), F.col("gone").alias("__gone"))
    losing = documents.where(may_lose)
    losing = losing.join(own.hint("shuffle_hash"), losing["doc_id"].cast("long") == own["__id"], "left").drop("__id")
    joined = losing.union(documents.where(~may_lose).withColumn("__gone", F.lit(None).cast("array<string>")))
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1)
    joined = joined.withColumn("__lines", lines)
    kept = F.filter("__lines", lambda x: ~F.array_contains("__gone", _digest(x)))
    joined = joined.withColumn("__kept", F.when(F.col("__gone").isNotNull(), kept).otherwise(F.col("__lines")))
    values = {"text": F.array_join("__kept", "\n"), "n_lines": F.size("__lines").cast("long"), "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")}
    return joined.select(*(F.col(c) for c in documents.columns if c not in values), *(v.alias(c) for c, v in values.items()))
