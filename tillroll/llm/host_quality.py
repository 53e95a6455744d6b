"""Quality rules judged by host.

A single document can fail a rule by chance, while a host whose documents keep
failing is bad as a whole. So the failures are counted per host, and each host's
rate is drawn towards that of all hosts: a beta prior, fitted to how much the
hosts differ, weighs like so many further documents. Small hosts then aren't
judged by a handful of documents. The verdict on a host goes back to all of its
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

BLANKS = r"[\x20\x09-\x0D]+"
#: Rules on the counts of one document. A document fails where they hold.
RULES = {
    "few words": "n_words < 50",
    "repeated words": "100 * n_repeat_words > 50 * n_words",
    "word length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "10 * n_dup_lines > 3 * n_text_lines",
}
#: Rules that also decide on the document itself.
BASE = ("few words", "repeated words")
#: A host is bad if it is expected to fail a rule in more than this share.
HOST_LIMIT = 0.5
#: The prior weighs as many documents, at least and at most.
WEIGHT = (2.0, 1000.0)
#: Parts of a host that meet its verdict in tasks of their own.
PARTS = 64


def _repeated(windows: Column) -> Column:
    """Words covered by three-word windows that occur twice or more. Equal
    windows are neighbours once sorted."""
    placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def covered(ordered: Column) -> Column:
        def same(entry: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at - 1)["window"] == entry["window"], F.lit(False)) | F.coalesce(F.get(ordered, at + 1)["window"] == entry["window"], F.lit(False))

        found = F.transform(F.filter(ordered, same), lambda entry: entry["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda at: F.array(at, at + 1, at + 2)))))

    # Transforming an array of one element works its value out once only.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(F.array(placed), covered)[0])


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts of whole texts: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_text_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier one) and ``n_repeat_words``.

    All are 0 for null and blank texts. Keeps ``doc_id`` and ``source``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select(
        "doc_id", "source",
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.filter(F.split(text, BLANKS), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    starts = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    windows = split.withColumn("windows", F.transform(starts, lambda at: F.concat_ws(" ", F.get("words", at), F.get("words", at + 1), F.get("words", at + 2))))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.col("n_symbols"),
        "n_text_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": _repeated(F.col("windows")),
    }
    return windows.select("doc_id", "source", *[count.cast("long").alias(name) for name, count in counts.items()])


def host_rates(counts: DataFrame) -> DataFrame:
    """Per host and rule: ``docs``, ``failed`` and the expected ``rate`` of
    failures after the prior of that rule."""
    failed = [F.struct(F.lit(rule).alias("rule"), F.count_if(F.expr(holds)).alias("failed")) for rule, holds in RULES.items()]
    hosts = counts.where("source is not null").groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.array(*failed).alias("rules"))
    rates = hosts.select("source", "docs", F.explode("rules").alias("r")).select("source", "docs", "r.rule", "r.failed")

    # Hosts' rates differ by chance too: a host of n documents by p (1 - p) / n.
    own = F.col("failed") / F.col("docs")
    prior = rates.groupBy("rule").agg(F.avg(own).alias("mean"), F.var_pop(own).alias("spread"), F.avg(1 / F.col("docs")).alias("chance"))
    even = F.col("mean") * (1 - F.col("mean"))
    apart = F.greatest(F.col("spread") - even * F.col("chance"), F.lit(1e-12))
    weight = F.greatest(F.lit(WEIGHT[0]), F.least(F.lit(WEIGHT[1]), even / apart - 1))
    prior = prior.select("rule", "mean", weight.alias("weight"))
    rate = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("docs") + F.col("weight"))
    return rates.join(prior, "rule").select("source", "rule", "docs", "failed", rate.alias("rate"))


def judge_documents(documents: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """The counts of every document and whether it is kept.

    Takes ``doc_id``, ``text`` and ``source``, the host; other columns are not
    read. A document goes if it fails a rule of :data:`BASE` (``base_failed``),
    or if its host is expected to fail some rule in more than ``limit`` of its
    documents (``host_rule`` names the worst of them). Documents without a
    source have no host and are judged alone. Null and empty texts have no words
    and fail. Rows that repeat a doc_id are judged one by one. An empty table
    gives an empty result.
    """
    counts = Scratch(documents.sparkSession).keep(text_counts(documents))
    bad = host_rates(counts).where(F.col("rate") > limit).groupBy("source").agg(F.max_by("rule", F.struct("rate", "rule")).alias("host_rule"))
    base = F.expr(" or ".join(f"({RULES[rule]})" for rule in BASE))
    # One host may hold a third of all documents.
    parts = bad.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = counts.withColumn("part", F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(PARTS)).cast("int"))
    judged = dealt.join(parts, ["source", "part"], "left").drop("part").withColumn("base_failed", base)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_rule").isNull())
