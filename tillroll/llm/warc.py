"""A content-addressed archive of web pages in WARC records.

An archive is two tables. ``payloads`` holds each distinct payload once, named
by its SHA-256 digest. ``headers`` holds every record's exact header block, one
row per page. A join on the digest rebuilds the original records. The digest is
computed again from the stored bytes when they are read, so a damaged payload
shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

#: Payloads below this size are always stored as full records.
LEAST_BYTES = 100
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(captured_at: str) -> Column:
    """WARC header lines, a blank line, HTTP header lines, a blank line."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    body = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(CRLF),
        F.lit("WARC-Record-ID: "), _record_id(F.col("page_id")), F.lit(CRLF),
        F.lit(f"WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), url, F.lit(CRLF),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit(CRLF),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: "), _record_id(F.col("refers_to")), F.lit(CRLF))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response" + CRLF),
        F.lit("Content-Length: "), body.cast("string"), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, target: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Archive ``pages(page_id, url, html)`` under the folder ``target``.

    The payload is the html in UTF-8, empty when null. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id gets a response record and the others a revisit record that
    refers to it. Pages that repeat this page_id are responses too; pages
    without a page_id come last. Other columns are not archived. An empty
    table gives an empty archive.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    whole = whole.withColumn("digest", F.sha2("payload", 256))
    whole.groupBy("digest").agg(F.any_value("payload").alias("payload"), F.min("page_id").alias("first_page")).write.option("compression", "zstd").parquet(f"{target}/payloads")
    stored = pages.sparkSession.read.parquet(f"{target}/payloads").select("digest", "first_page")
    rows = whole.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")).join(stored, "digest")
    repeats = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    rows = rows.withColumn("refers_to", F.when(repeats, F.col("first_page")))
    rows.select("digest", _header(captured_at).alias("header")).write.option("compression", "zstd").parquet(f"{target}/headers")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", f"{CRLF}{name}: {pattern}{CRLF}", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """One row per archived page: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` of the stored
    payload, ``intact`` (this digest is the one in the header), ``payload``,
    and ``record``, the exact bytes of the WARC record."""
    stored = spark.read.parquet(f"{target}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    records = spark.read.parquet(f"{target}/headers").join(stored, "digest")
    kind = _field("WARC-Type", r"(\w+)")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select(
        _field("WARC-Record-ID", r"<urn:x-page:(-?\d+)>").cast("long").alias("page_id"),
        _field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        kind.alias("record_type"),
        _field("WARC-Refers-To", r"<urn:x-page:(-?\d+)>").cast("long").alias("refers_to"),
        "payload_bytes", "payload_digest",
        (F.col("payload_digest") == _field("WARC-Payload-Digest", r"sha256:(\w+)")).alias("intact"),
        "payload",
        F.concat(F.encode("header", "UTF-8"), body, F.lit(CRLF.encode() * 2)).alias("record"),
    )


def export_warc(spark: SparkSession, target: str, folder: str) -> None:
    """Write an archive's records as gzipped ``.warc`` text files."""
    ends = CRLF * 2
    text = F.decode("record", "UTF-8")
    read_archive(spark, target).select(F.left(text, F.length(text) - len(ends))).write.option("lineSep", ends).option("compression", "gzip").text(folder)


def only_intact(records: DataFrame) -> DataFrame:
    """The records of an archive; reading a damaged one fails."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    return records.withColumn("record", F.when(F.coalesce("intact", F.lit(False)), F.col("record")).otherwise(damaged.cast("binary")))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages in the session's shared checkpoint folder and rebuild
    every record from it."""
    target = f"{Scratch(pages.sparkSession).root}/archive"
    write_archive(pages, target)
    return only_intact(read_archive(pages.sparkSession, target))
