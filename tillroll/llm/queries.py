"""Ready-made jobs over a folder of Parquet tables, with production settings.

Every function takes the session and the folder, reads whole tables and
returns one row per row of its table, with digests where the operator returns
texts or bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, host_quality, lines, mixing, near_texts, near_vectors, top_k, toxicity, url_rules, warc
from tillroll.sources.tables import table_path

#: Rules of the URL check: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file() -> str:
    """The word-end tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the sources by target weights takes of each document."""
    return mixing.mix_sources(_read(spark, folder, "documents")).drop("source")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, rebuild the records and list them,
    with a digest of each whole record."""
    records = warc.archived_pages(_read(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat in five or more of them."""
    kept = lines.drop_repeated_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k.top_k(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text
    decoded from them."""
    coded = bpe.encode_texts(_read(spark, folder, "documents"), tokenizer_file())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 75% or more of their word shingles."""
    return near_texts.near_duplicates(_read(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    documents = _read(spark, folder, "documents")
    model = toxicity.train(documents, _read(spark, folder, "labels"), ~held_out())
    scored = toxicity.toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules in :data:`URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of all documents, and which to keep by their own and
    their host's failures."""
    judged = host_quality.judge_documents(_read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rule")
