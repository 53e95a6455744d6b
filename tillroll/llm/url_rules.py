"""Allow and block rules for URLs, by a sorted range join.

A rule names a host and the start of a path, and covers the host's subdomains.
Written with the host's labels reversed, its prefix becomes an interval of
sorted keys: everything it covers follows it directly. So URLs and rules are
sorted together. Each rule carries the stack of rules it is nested in; a URL
takes the stack of the last rule before it, and the first entry that covers it
is its longest match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

#: Least number of URLs in a slice of one rule host.
SLICE = 100
DEFAULT = "allow"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``rules(host, path, verdict)`` says ``allow`` or ``block`` for URLs on the
    host or its subdomains whose path starts with ``path``. The longest rule
    (host and path together, then host) decides; of equal rules with both
    verdicts, block does. Other URLs get ``default`` and no rule.

    The host is what stands between the first ``://`` and the next ``/``,
    ``?`` or ``#``, A-Z in lower case, as in rules; the path follows up to ``?`` or ``#``.
    Both are empty for a null url or one without ``://``. Rows that repeat are
    judged each. An empty table or no rules are fine.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark)
    host = _lower(_part(F.col("url"), 1))
    parsed = scratch.keep(pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), _part(F.col("url"), 2).alias("path")))
    rules = scratch.keep(rules.where("host is not null and path is not null").withColumn("host", _lower(F.col("host"))).groupBy(_reversed(F.col("host")).alias("top"), "path").agg(F.max("verdict").alias("verdict"), F.first("host").alias("host")))

    # The stack of a rule: itself and the rules whose path its own begins with.
    starts = rules.select("top", F.col("path").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n")).select("top", "inner", F.expr("left(inner, n)").alias("path"))
    entry = F.struct(F.length("path").alias("n"), "path", F.concat("host", "path").alias("rule"), F.length("host").alias("host_n"), "verdict")
    stacks = scratch.keep(starts.join(rules, ["top", "path"]).groupBy("top", "inner").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack")).withColumnRenamed("inner", "path"))

    # A URL is looked up once for each of its parent hosts that has rules.
    deepest = rules.agg(F.max(F.size(F.split("top", r"\.", -1)))).first()[0] or 1
    labels = F.reverse(F.split("host", r"\.", -1))
    tops = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))
    places = parsed.select("host", "path").distinct()
    asked = scratch.keep(places.select("host", "path", F.explode(tops).alias("top")).join(rules.select("top").distinct(), "top", "left_semi"))

    # Busy hosts are cut into slices; each slice is swept with all the host's rules.
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = scratch.keep(asked.groupBy("top").agg(F.least(F.ceil(F.count(F.lit(1)) / SLICE), F.lit(most)).cast("int").alias("slices")))
    urls = asked.join(slices, "top").select("top", F.pmod(F.xxhash64("host", "path"), "slices").cast("int").alias("slice"), "path", F.lit(1).alias("kind"), "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    marks = stacks.join(slices, "top").select("top", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "path", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "stack")
    sweep = Window.partitionBy("top", "slice").orderBy("path", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(marks).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
    longest = F.get(F.filter("stack", lambda x: F.col("path").startswith(x["path"])), F.lit(0))
    matched = swept.withColumn("hit", longest).where("hit is not null").groupBy("host", "path").agg(
        F.max_by("hit", F.struct(F.col("hit.n") + F.col("hit.host_n"), F.col("hit.host_n"))).alias("hit"))
    return parsed.join(scratch.keep(matched), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
