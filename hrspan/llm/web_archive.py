"""Web archives (WARC 1.1) in which a payload that several pages share is stored once.

Only headers are shuffled to find equal payloads: page id, SHA-1 and length. Of the pages with one
payload, the one with the largest id becomes the ``response`` record with the payload, and the others
become ``revisit`` records that refer to it. Records are built as text by Spark and written with its
text writer, whose line separator is the end of a record, so that the files are plain WARC files on
any store that Spark writes to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored, since a revisit record is hardly smaller.
MIN_BYTES = 1000
FILE_BYTES = 32 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def find_revisits(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Pages whose payload another page keeps: ``page_id, payload_digest, refers_to``."""
    heads = pages.select("page_id", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= min_bytes)
    kept = heads.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    kept = kept.where("least < refers_to").drop("least")
    found = heads.join(kept, "payload_digest").where("page_id < refers_to")
    return found.select("page_id", "payload_digest", "refers_to").distinct()


def _record_id(page: str):
    """A name-based UUID of a page's record."""
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(F.col(page).cast("string"), F.lit("-"))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to WARC files below ``path``.

    A null html is an empty payload, a null url gives a record without a target. Control characters and
    spaces in an url are written as %20. A row without page_id is stored as a response that nothing
    refers to. Rows that repeat an id and its payload become equal records. ``path`` must not exist.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.sha1(html.cast("binary")).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"),
    )
    records = pages.join(find_revisits(pages, min_bytes), ["page_id", "payload_digest"], "left")
    size = pages.agg(F.avg("payload_bytes")).first()[0] or 0
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(_END))
    stored = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id("page_id")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        optional("WARC-Target-URI", target),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(_PROFILE)), field("WARC-Refers-To", _record_id("refers_to")))).otherwise(""),
        optional("Page-ID", F.col("page_id").cast("string")),
        optional("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), stored, F.lit(_END), http, F.when(revisit, "").otherwise(F.col("html")),
    )
    per_file = max(1, int(FILE_BYTES // (size + 600)))
    records.select(text.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column("content"):
            data, at, rows = file.as_buffer(), 0, []
            raw = data.to_pybytes()
            while at < len(raw):
                head = raw.index(b"\r\n\r\n", at)
                version, *lines = raw[at:head].decode().split("\r\n")
                if version != "WARC/1.1":
                    raise ValueError(f"no WARC record at byte {at}")
                fields = dict(line.split(": ", 1) for line in lines)
                block, at = head + 4, head + 4 + int(fields["Content-Length"])
                payload = raw[raw.index(b"\r\n\r\n", block) + 4 : at]
                at += len(_END)
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't have its digest")
                page, original = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
                rows.append({
                    "page_id": page and int(page), "record_type": kind, "payload_digest": digest,
                    "refers_to": original and int(original), "payload": payload if kind == "response" else None,
                })
            kinds = [("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files that :func:`write_archive` wrote: ``page_id, record_type,
    payload_digest, refers_to, payload`` (null for a revisit). Payloads are checked against their digests."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, "page_id long, record_type string, payload_digest string, refers_to long, payload binary")


def payload_sizes(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` in place of the payload; a revisit has its original's."""
    sizes = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    originals = sizes.where("record_type = 'response' AND page_id IS NOT NULL").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    originals = originals.agg(F.max("payload_bytes").alias("original_bytes"))
    joined = sizes.join(originals, ["refers_to", "payload_digest"], "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
