"""A content-addressed archive of web pages in WARC form.

Every page becomes one WARC/1.1 record.  The archive is two tables:

* `headers`: per record its exact header text and the address of its payload;
* `payloads`: every different payload once, under its SHA-256.

Of records with equal payloads, the one with the largest id is the `response`
and the others are `revisit` records that refer to it.  `read_records` joins
the two tables, checks every payload against its address, and gives back the
original records; `write_warc_files` exports them as plain .warc text.

Everything is DataFrame expressions.  Payload bytes are shuffled once when
written; equal payloads are found by their digests alone, which Spark combines
before the shuffle, so a page copied a million times costs no more.

Defined results: a null page is an empty payload.  Rows that repeat both id
and payload are all responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as WARC headers carry it."""
    digits = F.sha1(payload)
    eighths = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), _RADIX_32, _BASE_32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(captured_at: str) -> Column:
    """The record's header text, up to and with the empty line."""
    revisit = F.col("record_type") == "revisit"
    size = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "record_type",
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_id(F.col("keeper")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write the pages (page_id, url, html) as an archive under `folder`.

    Payloads under `min_bytes` bytes are never turned into revisits, though
    they are stored once like all others.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    marked = pages.select(
        "page_id", "url", F.sha2("payload", 256).alias("address"), sha1_base32(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    keepers = marked.groupBy("address").agg(F.max("page_id").alias("keeper"))
    own = F.col("page_id").eqNullSafe(F.col("keeper")) | (F.col("payload_bytes") < min_bytes)
    records = marked.join(keepers, "address").withColumn("record_type", F.when(own, "response").otherwise("revisit"))
    records.select("page_id", "address", _header(captured_at).alias("header")).write.parquet(f"{folder}/headers")
    # The narrow list of keepers picks the rows whose payload is stored.  Repeated rows are dropped by the
    # columns that this join deals them by, so payloads are not shuffled again for it.
    stored = pages.withColumn("address", F.sha2("payload", 256)).join(
        keepers.withColumnRenamed("keeper", "page_id"), ["address", "page_id"], "left_semi").dropDuplicates(["address", "page_id"])
    loose = pages.filter("page_id IS NULL").withColumn("address", F.sha2("payload", 256)).join(
        keepers.filter("keeper IS NULL"), "address", "left_semi").dropDuplicates(["address"])
    stored.unionByName(loose).select("address", "payload").write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, header, payload): every record with its full payload, also for revisits.

    A payload that does not match its address raises an error.
    """
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn(
        "payload", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address"))))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "address", "left").select("page_id", "header", "payload")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Export records as .warc text files, one per task; a revisit carries no payload."""
    payload = F.when(F.col("header").contains("WARC-Type: revisit"), "").otherwise(F.decode("payload", "UTF-8"))
    # Two line ends close a record, which is what the text writer puts after each row.
    records.select(F.concat("header", F.lit(HTTP_HEADER), payload)).write.option("lineSep", "\r\n\r\n").text(folder)


def record_figures(records: DataFrame) -> DataFrame:
    """Per record its type, what it refers to, and size and digest of its full payload."""
    refers = F.regexp_extract("header", "\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>\r\n", 1)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.regexp_extract("header", "\r\nWARC-Type: ([a-z]+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))
