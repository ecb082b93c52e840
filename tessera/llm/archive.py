"""A content-addressed archive of web records in the WARC format.

Payload bytes are stored once per SHA-256 digest, record headers apart from them. A record is put
together again by joining its header with its payload; the digest of the stored bytes is computed
anew on every read and compared with the name they are stored under.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Payloads of fewer bytes are cheaper to repeat than to refer to.
REVISIT_BYTES = 100


# What a revisit record stands for, by the standard's name.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(kind: Column, written: dt.datetime) -> Column:
    """The header block of a record, up to and with the empty line that ends it."""
    breaks = F.col("url").rlike(r"[\r\n]")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        ("WARC-Date", F.lit(written.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        # Line breaks would end the field, so a url that holds some is also kept in a field of its own.
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("Exact-URL-Base64", F.when(breaks, F.regexp_replace(F.base64(F.encode("url", "UTF-8")), r"\s", ""))),
        ("WARC-Profile", F.when(kind == "revisit", SAME_PAYLOAD)),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        ("Content-Length", F.when(kind == "revisit", F.lit(0)).otherwise(F.col("payload_bytes"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str | None = None, written: dt.datetime | None = None) -> str:
    """Archive one record per row of ``pages`` (``page_id, url, html``) and return the folder.

    The payload is the html in UTF-8; null is empty. Of the records with equal payloads of at
    least ``REVISIT_BYTES`` bytes, the one with the smallest ``page_id`` is a response and the
    others are revisits that refer to it. Records of smaller payloads, and repeated rows with
    that smallest id, are all responses. A null url leaves its header field out. Other columns
    are not archived. ``path`` defaults to a new folder below the shared folder, ``written`` (the date
    of all records, in UTC) to now.

    Only digests and ids are shuffled to find the first record of a payload, with a map-side
    minimum, so one payload that most pages share stays cheap; bytes are shuffled once.
    """
    spark = pages.sparkSession
    path = path or f"{shared_dir(spark)}/tessera/archive/{uuid.uuid4().hex}"
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    records.select("payload_digest", "payload").dropDuplicates(["payload_digest"]).write.parquet(f"{path}/payloads")
    first = records.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    repeats = (F.col("page_id") > F.col("first_id")) & (F.col("payload_bytes") >= REVISIT_BYTES)
    kind = F.when(repeats, "revisit").otherwise("response")
    headers = (
        records.drop("payload")
        .join(first, "payload_digest")
        .withColumn("refers_to", F.when(repeats, F.col("first_id")))
        .select("payload_digest", _header(kind, written or dt.datetime.now(dt.timezone.utc)).alias("header"))
    )
    headers.write.parquet(f"{path}/headers")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, header, payload, record``.

    ``payload`` is the full payload also for revisits; ``record`` holds the record's own bytes as
    they stand in a WARC file. Bytes that do not match the digest they are stored under are an
    error. Columns that are not asked for are not read or shuffled: without ``payload`` and
    ``record`` only digests and lengths of the stored bytes meet the headers.
    """
    digest = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(digest == F.col("payload_digest"), digest).otherwise(damaged.cast("string")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "payload_digest")
        .select(
            field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
            F.coalesce(F.decode(F.unbase64(field("Exact-URL-Base64", "([^\r\n]*)")), "UTF-8"), field("WARC-Target-URI", "([^\r\n]*)")).alias("url"),
            field("WARC-Type", "([a-z]+)").alias("record_type"),
            field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
            field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("payload_digest"),
            "payload_bytes",
            "header",
            "payload",
        )
        .withColumn("record", F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n")))
    )
