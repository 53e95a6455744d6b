"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an Efraimidis-Spirakis key: a uniform number, drawn from a
hash of its id, raised to one over its quality weight. Taken in key order,
documents of high quality come first more often, and any prefix is a weighted
sample. A source's target is filled with complete passes over the source, and
the rest of it with a prefix of the key order.

The prefix is found by radix: sums per key digit locate the digit that the
budget ends in, and only documents of that digit are looked at again. No task
orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

WEIGHTS = (5, 2, 1)
#: Most passes over one source.
PASSES = 3
#: Key digits: 256 values each, three of them before single documents.
DIGIT, DIGITS = 256, 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Weight in (0, 1]: the share of words against words and odd symbols."""
    words, symbols = word_count(text), F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:!?'\"()-]")), F.lit(0))
    return (words + 1) / (words + symbols + 1)


def _place(weight: Column) -> Column:
    """Position of a document in its source's order, in [0, 1)."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(2718)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.least(F.lit(1) - F.pow(uniform, 1 / weight), F.lit(1 - 2.0**-40))


def _targets(scratch: Scratch, sources: DataFrame, weights: tuple[int, ...], passes: int) -> DataFrame:
    """Share the total by weight; a source stops at ``passes`` times its size
    and its excess is shared again by weight, until none is above."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    shares = scratch.keep(sources.withColumn("weight", weight).withColumn("room", F.col("source_size") * passes))
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, None
    while True:
        # Sources whose room is below their share at this rate are full.
        held = F.col("room") <= F.col("weight") * rate
        row = shares.agg(
            F.coalesce(F.sum(F.when(held, F.col("room"))), F.lit(0)).alias("held"),
            F.sum(F.when(~held, F.col("weight"))).alias("open"),
            F.count(F.when(held, 1)).alias("full"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        rate, full = (total - row["held"]) / row["open"], row["full"]
    return shares.withColumn("target", F.least(F.col("weight") * F.lit(rate), F.col("room")).cast("double"))


def _by_source(left: DataFrame, right: DataFrame, *more: Column, how: str = "left") -> DataFrame:
    """Join on the source, null matching null; ``right`` calls it ``of``."""
    return left.join(right, [F.col("source").eqNullSafe(F.col("of")), *more], how).drop("of")


def _cuts(scratch: Scratch, sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: complete passes, and the last ``(place, id)`` of the rest."""
    known = ["source", "source_size", "target", "passes"]
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    cuts = scratch.keep(targets.withColumn("passes", passes).select(*known, rest.alias("rest")))
    inside, of = sized, F.col("source").alias("of")
    for level in range(1, DIGITS + 1):
        # The digit in which the rest of the budget ends, and what is left there.
        digit = F.floor(F.col("place") * DIGIT**level)
        sums = inside.groupBy(of, digit.alias("digit")).agg(F.sum("size").alias("sum"))
        sums = sums.withColumn("upto", F.sum("sum").over(Window.partitionBy("of").orderBy("digit")))
        found = _by_source(cuts.select("source", "rest"), sums, F.col("upto") > F.col("rest"), how="inner")
        ends = found.groupBy(of).agg(F.min(F.struct("digit", (F.col("upto") - F.col("sum")).alias("spent"))).alias("end"))
        cuts = scratch.keep(_by_source(cuts.select(*known, "rest"), ends).select(
            *known, (F.col("rest") - F.coalesce("end.spent", F.lit(0))).alias("rest"), F.coalesce("end.digit", F.lit(DIGIT**level)).alias("digit")))
        inside = _by_source(inside, cuts.select(of, "digit"), F.col("digit") == digit, how="inner").select(*sized.columns)
    # Single documents: one belongs to the mix if at least half of it fits.
    one = inside.groupBy(of, "place", "id").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("place", "id"))
    middles = one.select("of", "place", "id", (upto - F.col("size") / 2).alias("middle"))
    last = _by_source(cuts.select("source", "rest"), middles, F.col("middle") <= F.col("rest"), how="inner").groupBy(of).agg(F.max(F.struct("place", "id")).alias("last"))
    lower = F.struct((F.col("digit") / F.lit(float(DIGIT**DIGITS))).alias("place"), F.lit(-(1 << 63)).cast("long").alias("id"))
    return scratch.keep(_by_source(cuts, last).select(*known, F.coalesce("last", lower).alias("last")))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES, weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the cuts that decide what the mix takes."""
    scratch = Scratch(documents.sparkSession)
    text = F.col("text").cast("string")
    sized = scratch.keep(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(text).alias("size"),
        _place(quality(text) if weight is None else weight).alias("place")).withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long"))))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, _cuts(scratch, sized.drop("doc_id"), _targets(scratch, sources, weights, passes))


def _copies(cuts: DataFrame) -> Column:
    return F.col("passes") + (F.struct("place", "id") <= F.col("last")).cast("int")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES, weight: Column | None = None) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources, in code-point order with null last, get the ``weights`` in turn
    and share a total equal to the size of all documents. No target exceeds
    ``passes`` times its source; the excess is shared again. Size counts the
    runs of characters other than ASCII white space; a null text has size 0.

    Returns one row per row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, and ``taken``, the words taken with repeats
    counted, always a whole number of times the document. A source misses its
    target by at most half of one document. The order depends on ``doc_id``
    and the quality ``weight`` (a column in (0, 1]) alone, so a rerun takes the
    same. Rows that repeat a doc_id are taken together. Rows without a doc_id
    take one place in the order. An empty table gives an empty result.
    """
    sized, cuts = mixing_plan(documents, weights, passes, weight)
    joined = _by_source(sized, cuts.withColumnRenamed("source", "of"), how="inner")
    return joined.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies(cuts)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept.
    Documents without words carry nothing to the mix and follow their place."""
    _, cuts = mixing_plan(documents, weights, passes)
    cuts = cuts.select(F.col("source").alias("__of"), F.struct("passes", "last").alias("__cut"))
    own = F.struct(_place(quality(F.col("text"))).alias("place"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("id"))
    times = F.col("__cut.passes") + (own <= F.col("__cut.last")).cast("int")
    joined = documents.join(cuts, documents["source"].cast("string").eqNullSafe(cuts["__of"]))
    return joined.withColumn("__times", times).where("__times > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*documents.columns)
