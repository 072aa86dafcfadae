"""Round trips through the archive bundles."""

from __future__ import annotations

import base64
import hashlib

import zstandard
from pyspark.sql import functions as F

from tillscope.llm.warc import read_records, write_bundles

PAGES = [
    (1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/\nx", ""), (4, "u", "<p>é</p>"),
    (5, "u", "long " * 50_000), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (4, "u", "<p>é</p>"), (None, "u", "only"), (None, "u", ""),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha1 string").repartition(3)
    index = write_bundles(pages, scratch, frame_bytes=4000)
    whole = lambda data: None if data is None else bytes(data)
    found = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest, whole(r.payload) or b"") for r in read_records(index, scratch).collect())
    last, expected = {"<p>é</p>": 4, "": 3}, []
    for number, _, html in PAGES:
        data = (html or "").encode()
        kept = last.get(html or "", number)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        same = kept == number
        expected.append((f"urn:page:{number}", "response" if same else "revisit", "" if same else f"urn:page:{kept}", len(data), digest, data if same else b""))
    assert found == sorted(expected)


def test_single_record_and_plain_zstd(spark, scratch):
    pages = spark.createDataFrame([(k, "u", f"page {k} " * 100) for k in range(50)], "page_id long, url string, html string").coalesce(1)
    index = write_bundles(pages, scratch, frame_bytes=5000)
    assert index.count() > 5
    wanted = index.withColumn("records", F.expr("filter(records, r -> r.record_id = 'urn:page:31')")).filter(F.size("records") > 0)
    (record,) = read_records(wanted, scratch).collect()
    assert bytes(record.payload).decode() == "page 31 " * 100
    (bundle,) = {r.bundle for r in index.collect()}
    with open(f"{scratch.removeprefix('file:')}/{bundle}", "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 50


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_bundles(pages, scratch), scratch).count() == 0
