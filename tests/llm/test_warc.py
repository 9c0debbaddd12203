"""Archives written and read back, against plain grouping of the payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.llm.warc import (page_archive_records, parse_archive, read_archives, record_key, with_originals,
                               write_archives)
from eventide.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, record string, digest int, payload string, refers_to string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected(rows: list, least: int) -> list:
    """(id, payload, type, id of the response) by a loop."""
    first = {}
    for key, payload in rows:
        first[payload] = min(first.get(payload, key), key)
    return sorted((k, p, *(("response", None) if first[p] == k or len(p) < least else ("revisit", first[p])))
                  for k, p in rows)


@pytest.mark.parametrize("least", [0, 3])
def test_round_trip(spark, tmp_path, least):
    texts = [None, "", "a", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "é\n" * 40000, "same", "x\x00y", "\r\n"]
    rows = [(i, "http://a/\r\nb" if i % 3 else None, texts[i % 8 if i % 2 else 5], "", 1, "", "") for i in range(60, 0, -1)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, least=least, archive_bytes=50_000)
    records = with_originals(read_archives(spark, path), ["payload"]).withColumns(
        {"key": record_key(F.col("record")).cast("long"), "first": record_key(F.col("refers_to")).cast("long")}).collect()
    found = sorted((r.key, bytes(r.payload), r.record_type, r.first) for r in records)
    assert found == expected([(r[0], (r[2] or "").encode()) for r in rows], least)
    assert all(r.digest == digest(bytes(r.payload)) for r in records)
    assert {r.uri for r in records} == {None, "http://a/b"}


def test_files_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame([(2, "u", "bb"), (1, "u", "bb")], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"))
    found = []
    for file in Path(tmp_path, "archives").glob("part-*"):
        with gzip.open(file) as stream:
            found += list(parse_archive(stream))
    response, revisit = sorted(found, key=lambda r: r[0][b"warc-type"])
    assert response[1].endswith(b"Content-Length: 2\r\n\r\nbb") and revisit[1].endswith(b"Content-Length: 2\r\n\r\n")
    assert revisit[0][b"warc-refers-to"] == response[0][b"warc-record-id"]


def test_rows_without_id_and_repeated_rows_are_kept(spark, tmp_path):
    rows = [(None, "u", b"\xff\x00"), (None, "u", b"\xff\x00"), (4, "u", b"z"), (4, "u", b"z"), (None, "u", b"z"), (4, "u", b"y")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html binary"), path)
    found = with_originals(read_archives(spark, path), ["payload"]).collect()
    assert sorted((r.record, bytes(r.payload), r.record_type) for r in found) == [
        ("urn:page", b"z", "revisit"), ("urn:page", b"\xff\x00", "response"), ("urn:page", b"\xff\x00", "response"),
        ("urn:page:4", b"y", "response"), ("urn:page:4", b"z", "response"), ("urn:page:4", b"z", "response")]


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).collect() == []


def test_page_report(spark, root):
    rows = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, root, "pages").collect()]
    found = page_archive_records(spark, root)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (k, len(p), digest(p), kind, first) for k, p, kind, first in expected(rows, 0)]
