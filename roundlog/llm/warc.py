"""Content-addressed archive of WARC records.

An archive is a folder with two Parquet tables. ``payloads`` holds every
distinct payload once under its SHA-256; ``headers`` holds the exact header
block of every record. Original records come back through a join of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = "urn:page:"
CRLF = "\r\n"
HEADERS = "page_id long, header string, digest string"
PAYLOADS = "digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every 5 hex digits are 4 base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a NULL value. Line breaks in a value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _read_field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, archived_at: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (``page_id, url, html``) under ``path``, one WARC record per row.

    Among records with the same payload of at least ``min_revisit_bytes`` bytes,
    the one with the largest ``page_id`` is the response and the others revisit
    it; records with smaller payloads are all responses. A NULL html is an
    empty payload; a NULL url or page_id leaves out its header line. Raises if two
    payloads share a SHA-256 but differ in SHA-1 or length.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    key = F.coalesce("page_id", F.lit(-2**63))
    rows = pages.select("page_id", key.alias("key"), "url", payload.alias("payload")).withColumns({
        "digest": F.sha2("payload", 256), "sha1": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    same = rows.groupBy("digest").agg(
        F.max("key").alias("key"),
        ((F.min("sha1") != F.max("sha1")) | (F.min("size") != F.max("size"))).alias("clash"))
    checked = same.select("digest", F.col("key").alias("first_id"), F.when(F.col("clash"), F.raise_error(F.lit("payloads with one digest differ"))).alias("failed"))
    narrow = rows.select("page_id", "key", "url", "digest", "sha1", "size").join(checked, "digest").where(F.col("failed").isNull())
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("key") != F.col("first_id"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), "page_id", F.lit(">"))),
        _field("WARC-Date", F.lit(archived_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), "first_id", F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.when(~revisit, "text/html")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(CRLF))
    narrow.select("page_id", header.alias("header"), "digest").write.option("compression", "zstd").parquet(f"{path}/headers")
    first = rows.select("key", "digest", "payload").join(same.select("key", "digest"), ["key", "digest"], "left_semi")
    first.dropDuplicates(["key", "digest"]).select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: header fields, full payload and the record's exact text.

    Columns: ``page_id, record_type, refers_to, url, payload_bytes,
    payload_digest, payload, record``. Size and digest are computed from the
    stored bytes; a payload that no longer matches its digest raises an error.
    """
    payloads = spark.read.schema(PAYLOADS).parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "payload")
    headers = spark.read.schema(HEADERS).parquet(f"{path}/headers")
    kind = _read_field(F.col("header"), "WARC-Type")
    block = F.when(kind == "response", F.decode("payload", "UTF-8")).otherwise("")
    return headers.join(payloads, "digest").select(
        "page_id", kind.alias("record_type"),
        F.regexp_extract(_read_field(F.col("header"), "WARC-Refers-To"), rf"<{RECORD_ID}(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        _read_field(F.col("header"), "WARC-Target-URI").alias("url"),
        "payload_bytes", "payload_digest", "payload", F.concat("header", block).alias("record"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as plain WARC files that other tools read."""
    records.select("record").write.option("lineSep", CRLF + CRLF).text(path)
