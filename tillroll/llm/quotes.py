"""Conversations in reply order, rebuilt from quoted passages.

Messages quote earlier ones in lines that begin with ``>``, one for each level.
What a message wrote itself is indexed by hashes of its normalised text, as a
whole and line by line; what it quotes is looked up there. A text quoted whole
names the message it answers. Of a text quoted in part, lines that only one
message wrote decide before greetings and signatures that repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

MARKS = r"^(?:[ \t]*>)+"
#: What a quote is matched by, the surest first.
WHOLE, SINGLE, REPEATED = 0, 1, 2


def _level(line: Column) -> Column:
    return F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">"))


def _normal(line: Column) -> Column:
    """Without quote marks, in lower case, runs of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Which message each one answers, and its text without quotes.

    Takes ``conv_id``, ``turn`` (order of arrival), ``role`` and ``text``.
    Returns one row per row: ``conv_id``, ``turn``, ``role``, ``reply_to``
    (the turn it answers, null if it quotes none), ``thread`` (the turn that
    the chain of replies starts with), ``depth`` (its distance from there) and
    ``text``. Ordered by ``thread``, ``depth`` and ``turn``, every message
    comes after the one it answers.

    Only earlier turns of the conversation are answered, and the shallowest
    level of quotes found there counts. If its lines together are the whole text
    of earlier turns, the latest of these is answered. Else it is the turn with
    the most text among the quoted lines that one earlier turn alone wrote, or,
    if all were written by several, the latest turn that holds most of them.

    A null text is empty; a text of quotes
    only comes back empty. Rows that repeat a conv_id and turn are one message
    and get the same links. Rows without a conv_id or turn link with nothing.
    An empty table gives an empty result.
    """
    scratch = Scratch(messages.sparkSession)
    source = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = source.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    lines = lines.select("conv_id", "turn", "copy", "at", _level(F.col("line")).alias("level"), _normal(F.col("line")).alias("said")).where("said != ''")
    lines = scratch.keep(lines.select("conv_id", "turn", "copy", "at", "level", F.xxhash64("said").alias("passage"), F.length("said").alias("length")))
    texts = lines.groupBy("conv_id", "turn", "copy", "level").agg(F.array_sort(F.collect_set(F.struct("at", "passage"))).alias("parts"), F.sum("length").alias("length"))
    passages = texts.select("conv_id", "turn", "level", F.xxhash64("parts.passage").alias("passage"), "length", F.lit(True).alias("whole")).union(
        lines.select("conv_id", "turn", "level", "passage", "length", F.lit(False)))

    # The first and the last earlier turn that wrote each quoted passage.
    before = Window.partitionBy("conv_id", "whole", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writer = F.when(F.col("level") == 0, F.col("turn"))
    quoted = passages.select("*", F.min(writer).over(before).alias("first"), F.max(writer).over(before).alias("origin")).where("level > 0 and origin is not null")
    kind = F.when(F.col("whole"), WHOLE).when(F.col("first") == F.col("origin"), SINGLE).otherwise(REPEATED)
    quoted = scratch.keep(quoted.select("conv_id", "turn", "level", kind.alias("kind"), "passage", "length", "origin"))

    most = F.min_by("origin", F.struct(-F.col("length"), -F.col("origin"))).alias("reply_to")
    votes = quoted.groupBy("conv_id", "turn", "level", "kind", "origin").agg(F.sum("length").alias("length"))
    choices = votes.groupBy("conv_id", "turn", "level", "kind").agg(most, F.count(F.lit(1)).alias("choices"))
    best = scratch.keep(choices.groupBy("conv_id", "turn").agg(F.min(F.struct("level", "kind", "reply_to", "choices")).alias("best")).select("conv_id", "turn", "best.*"))

    # Repeated lines last written by different turns: an earlier turn may hold
    # more of them, so all their writers are compared.
    unclear = (F.col("kind") == REPEATED) & (F.col("choices") > 1)
    written = lines.where("level = 0").select("conv_id", "passage", F.col("turn").alias("origin")).distinct()
    compared = quoted.drop("origin").join(best.where(unclear).select("conv_id", "turn", "level", "kind"), ["conv_id", "turn", "level", "kind"])
    compared = compared.join(written, ["conv_id", "passage"]).where("origin < turn").groupBy("conv_id", "turn", "origin").agg(F.sum("length").alias("length"))
    links = scratch.keep(best.where(~unclear).select("conv_id", "turn", "reply_to").union(compared.groupBy("conv_id", "turn").agg(most)))

    # Follow the replies to the start of the thread, twice as far each time.
    # Chains that have reached it are left alone.
    chains = links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    while not chains.where("open").isEmpty():
        up = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more"))
        further = chains.where("open").join(up, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("above", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("open"))
        chains = scratch.keep(chains.where("not open").union(further))
    found = scratch.keep(links.join(chains, ["conv_id", "turn"]).select("conv_id", "turn", "reply_to", "thread", "depth"))

    own = F.array_join(F.filter(F.split("text", "\n", -1), lambda x: ~x.rlike(MARKS)), "\n")
    return source.join(found, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), F.btrim(own, F.lit("\n")).alias("text"))
