"""From raw documents to training tokens, in five stages.

Toxic documents go, lines that repeat across documents stay in one of them, one
document of each group of near duplicates stays, the sources are mixed to
their target weights, and the mix is encoded and decoded again.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the Parquet tables. All but the last return
the columns of ``documents``. Between stages the table is written and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, lines, mixing, near_texts, queries, toxicity
from tillroll.llm.storage import Scratch
from tillroll.sources.tables import table_path


def _beside(docs: DataFrame, *names: str) -> DataFrame:
    """Put columns aside whose names an operator uses for its own results."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names})


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(f"_own_{name}" if f"_own_{name}" in docs.columns else name).alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = toxicity.train(docs, labels, ~queries.held_out())
    return _back(toxicity.toxicity(_beside(docs, "score", "predicted"), model).where("predicted = 0"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeated long lines stay in one document; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(_beside(docs, "n_lines", "n_dropped"))
    return _back(kept.withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_texts.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, with a digest of the text
    decoded from them."""
    return bpe.encode_texts(docs, queries.tokenizer_file()).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
