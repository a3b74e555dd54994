"""Content-addressed web archive: payloads stored once by SHA-256, record headers kept apart.

An archive is a folder of two tables: ``payloads`` holds each distinct payload under its digest,
``records`` the exact header bytes of every WARC record with the digest of its payload. Joining them
gives every record back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import work_path
from txnflow.sources.tables import read_table

# Shorter payloads are not worth a reference to another record.
MIN_REVISIT_BYTES = 100
CAPTURE_DATE = "1970-01-01T00:00:00Z"


def page_records(pages: DataFrame, captured: str = CAPTURE_DATE) -> DataFrame:
    """``header, payload, digest, type``: a WARC record for every row of ``pages (page_id, url, html)``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a response
    and the others are revisits that refer to it; rows repeating that id are responses too. A page
    without an id is a revisit where an equal page has one, else a response. Null html is an empty
    payload, a null url an empty address. ``captured`` is the date written into the records.
    """
    given = pages.select(
        F.col("page_id").cast("string").alias("id"),
        F.col("page_id").alias("number"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    first = given.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("number").alias("first"))
    revisit = F.col("first").isNotNull() & ~F.col("number").eqNullSafe(F.col("first"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    held = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", held.cast("string")),
        F.lit("\r\n"),
        http,
    )
    return given.join(first, "digest", "left").select(F.encode(header, "UTF-8").alias("header"), "digest")


def page_payloads(pages: DataFrame) -> DataFrame:
    """``digest, payload``: each distinct payload of ``pages`` once."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    rows = pages.select(payload).select(F.sha2("payload", 256).alias("digest"), "payload")
    return rows.dropDuplicates(["digest"])


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write the records and payloads of ``pages`` to ``folder``, which must not hold an archive yet."""
    page_payloads(pages).write.parquet(f"{folder}/payloads")
    page_records(pages).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its fields, ``payload``, and ``record``, the WARC record's exact bytes.

    ``payload_digest`` and ``payload_bytes`` are computed from the stored payload. A payload that
    does not have the digest it is stored under, or is missing, ends the read with an error. Columns
    that are not selected are not read or moved.
    """
    found = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(found == F.col("digest"), found)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
        .alias("payload_digest"),
    )
    text = F.decode("header", "UTF-8")
    field = lambda pattern: F.nullif(F.regexp_extract(text, rf"(?dm)^{pattern}\r$", 1), F.lit(""))
    records = spark.read.parquet(f"{folder}/records").select(
        "header",
        "digest",
        field(r"WARC-Record-ID: <urn:page:(-?\d*)>").cast("long").alias("page_id"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    body = F.when(F.col("record_type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    joined = records.join(payloads, "digest", "left")
    whole = F.coalesce("payload_digest", F.raise_error(F.concat(F.lit("missing payload "), "digest")))
    return joined.select(
        "page_id",
        "payload_bytes",
        whole.alias("payload_digest"),
        "record_type",
        "refers_to",
        "payload",
        F.concat("header", body, end).alias("record"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and list every record with the digests of its payload and of itself."""
    path = work_path(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).withColumn("record_sha256", F.sha2("record", 256)).drop("payload", "record")
