"""Deduplicated web archives: repeated payloads become revisit records.

Only the records' headers are shuffled by payload digest to find the first record
of each payload. Later ones are written as revisits without the payload, which
refer to that response. Reading follows these references again.

Archives are WARC 1.1 files, compressed as a whole; Spark's text writer commits
them, so a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import save
from eventide.session import run_dir
from eventide.sources.tables import read_table

#: Bytes of payload in an archive file, about; one larger record makes a larger file.
ARCHIVE_BYTES = 64 << 20
#: Bytes of payload that are handed on together when reading.
BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ["record", "uri", "record_type", "digest", "refers_to"]


def payload_digest(payload: Column) -> Column:
    """Bare base 32 SHA-1 of a binary column."""
    value = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(value, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _name(key: Column) -> Column:
    """The record id for a row's id; a null id has one of its own."""
    return F.concat(F.lit("urn:page"), F.coalesce(F.concat(F.lit(":"), F.url_encode(key.cast("string"))), F.lit("")))


def record_key(record: Column) -> Column:
    """The row's id, as text, out of a record id."""
    return F.url_decode(F.regexp_extract(record, "^urn:page:(.*)$", 1))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each row into archives in the new folder `path`.

    Of records with equal payloads of at least `least` bytes, that with the
    smallest id is a response and the others are revisits of it. Rows that share
    this smallest id (or a null id, if there is no other) all stay responses.
    Payloads are text or binary; null counts as empty. Control characters are cut
    out of addresses. Other columns are ignored.
    """
    payload = F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b""))
    key = F.col(f"`{id_column}`")
    records = pages.select(key.alias("key"), _name(key).alias("record"), F.col(f"`{url_column}`").alias("uri"),
                           payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    headers = save(records.select("key", "record", "digest", F.octet_length("payload").alias("bytes")), "headers")
    repeated = save(headers.filter(F.col("bytes") >= least).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").select(
        "digest", _name(F.col("first")).alias("refers_to")), "repeated-payloads")
    revisits = headers.join(repeated, "digest").filter("record <> refers_to").select(
        "record", "digest", "refers_to").distinct()
    size = headers.agg(F.sum("bytes")).first()[0] or 0
    files = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // archive_bytes))
    typed = records.repartition(files, "record", "digest").join(revisits, ["record", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    page = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    kept = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record", F.lit(">")),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"[\x00-\x1F\x7F]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <"), "refers_to", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(page) + F.octet_length(kept)).cast("string")))
    record = F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), page.cast("binary"), kept)
    typed.select(record.cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields[b"content-length"]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows):
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns[:-1]]
                                          + [pa.array(columns[-1], pa.binary())], [*_FIELDS, "payload"])
    for files in batches:
        for content in files.column("content"):
            held = io.BytesIO(content.as_buffer())
            packed = held.read(2) == b"\x1f\x8b"
            held.seek(0)
            rows, size = [], 0
            for fields, block in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=held)) if packed else held):
                text = lambda name: fields[name].decode("utf-8", "replace").strip("<>") if name in fields else None
                kind = text(b"warc-type")
                digest = text(b"warc-payload-digest")
                http = fields.get(b"content-type", b"").startswith(b"application/http")
                payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2] if http else block
                rows.append((text(b"warc-record-id"), text(b"warc-target-uri"), kind,
                             digest and digest.removeprefix("sha1:"), text(b"warc-refers-to"), payload))
                size += len(block)
                if size > BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in `path`: record, uri, record_type, digest, refers_to and payload.

    A revisit has no payload of its own; see `with_originals`.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, ", ".join(f"{name} string" for name in _FIELDS) + ", payload binary")


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """The records, where revisits take `columns` from the response that they refer to.

    A revisit whose response is missing keeps nulls.
    """
    originals = records.filter("record_type = 'response'").select(
        F.col("record").alias("refers_to"), "digest", F.struct(*columns).alias("original")).dropDuplicates(
        ["refers_to", "digest"])
    return records.join(originals, ["refers_to", "digest"], "left").select(
        *[F.coalesce(F.col(c), F.col("original")[c]).alias(c) if c in columns else F.col(c) for c in records.columns])


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    stored = save(read_archives(spark, path).select(
        "record", "record_type", "digest", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest")), "archive-records")
    key = lambda name: record_key(F.col(name)).cast("long")
    return with_originals(stored, ["payload_bytes", "payload_digest"]).select(
        key("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        key("refers_to").alias("refers_to"))
