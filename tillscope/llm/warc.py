"""Web archives in seekable Zstandard bundles.

Every page becomes a WARC record.  Records are grouped into independent Zstandard frames of about
``frame_bytes``; a bundle is a run of frames closed by a skippable frame with the seek table
(compressed and raw size of every frame), so any frame can be read alone and the whole bundle is
still a plain ``.zst`` file.  The index maps every record identifier to its frame and the offset
inside the uncompressed frame.

Of pages with the same payload one is stored in full; the others become ``revisit`` records that
refer to it.

Bundles are written by the tasks through ``pyarrow.fs``, so the folder may be any store it can
open.  File names are new for every attempt and only the index names them: what a lost executor
leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.sources.tables import work_folder

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
NO_DIGEST_URL = "urn:unknown"

INDEX_SCHEMA = (
    "bundle string, frame int, records array<struct<record_id: string, offset: long, length: long>>"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(hex_digest: str) -> str:
    """The bare base32 form that WARC digests use."""
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _header_value(text: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in text)


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record holding an HTTP response; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {_header_value(url) if url else NO_DIGEST_URL}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{refers_to}>")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of :data:`RECORD_SCHEMA` of one record.

    The digest of a stored payload is computed anew and must equal the one in the header.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and sha1_base32(hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    url = fields["WARC-Target-URI"]
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if not stored else None,
        "url": None if url == NO_DIGEST_URL else url,
        "payload_bytes": len(payload) if stored else int(length.split(": ")[1]),
        "payload_digest": digest,
        "payload": payload if stored else None,
    }


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The skippable frame that closes a bundle: sizes of every frame, compressed and raw."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    footer = struct.pack("<IBI", len(sizes), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """``(start, compressed size, raw size)`` of every frame, from the end of a bundle."""
    file.seek(file.size() - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    file.seek(file.size() - 9 - 8 * frames)
    sizes = list(struct.iter_unpack("<II", file.read(8 * frames)))
    starts = [0]
    for size, _ in sizes:
        starts.append(starts[-1] + size)
    return [(start, *size) for start, size in zip(starts, sizes, strict=False)]


class _Bundle:
    """Writes one bundle frame by frame and keeps its index rows."""

    def __init__(self, folder: str, level: int):
        store, path = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.sizes: list[tuple[int, int]] = []
        self.raw, self.held, self.written, self.records = [], 0, 0, []

    def add(self, record_id: str, record: bytes) -> None:
        self.records.append({"record_id": record_id, "offset": self.held, "length": len(record)})
        self.raw.append(record)
        self.held += len(record)

    def end_frame(self) -> dict:
        data = self.compressor.compress(b"".join(self.raw))
        self.file.write(data)
        row = {"bundle": self.name, "frame": len(self.sizes), "records": self.records}
        self.sizes.append((len(data), self.held))
        self.written += len(data)
        self.raw, self.held, self.records = [], 0, []
        return row

    def close(self) -> None:
        self.file.write(seek_table(self.sizes))
        self.file.close()


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Adds ``sha1`` of the payload and ``copy_of``: the largest id with the same payload, null
    where the page is that one.

    Only digests and ids are grouped; a digest that many pages share is one row after the
    map-side maximum, and its pages are joined to it by a join that Spark can split.
    """
    digests = pages.select("id", F.sha1("payload").alias("sha1"))
    copied = digests.groupBy("sha1").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("pages"))
    copied = copied.filter("pages > 1").select("sha1", "kept")
    pages = pages.withColumn("sha1", F.sha1("payload")).join(copied, "sha1", "left")
    return pages.withColumn("copy_of", F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept"))).drop("kept")


def write_bundles(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 28,
    level: int = 3,
) -> DataFrame:
    """Write every row of ``pages`` as a WARC record and return the stored index.

    The record identifier is ``urn:page:<id>``.  The payload is the text in UTF-8; null is an empty
    payload.  Of equal payloads, the one with the largest id is the response and the others are
    revisits.  Rows that repeat the largest id with the same payload are responses too, and so are
    rows without an id unless a page with an id has their payload.  An empty table writes no bundle.
    """
    rows = with_first_copy(
        pages.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(url_col).cast("string").alias("url"),
            F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b"")).alias("payload"),
        )
    )
    # a revisit keeps no payload; only its length is needed
    rows = rows.withColumn("size", F.octet_length("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("bundle", pa.string()), ("frame", pa.int32()), ("records", pa.list_(pa.struct([("record_id", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])))]
        )
        bundle = None
        for batch in batches:
            done = []
            for k in range(batch.num_rows):
                bundle = bundle or _Bundle(folder, level)
                number, url, copy_of, digest = (batch[c][k].as_py() for c in ("id", "url", "copy_of", "sha1"))
                name = f"urn:page:{number}"
                first = None if copy_of is None else f"urn:page:{copy_of}"
                bundle.add(name, warc_record(name, url, batch["payload"][k].as_py(), sha1_base32(digest), first))
                if bundle.held >= frame_bytes:
                    done.append(bundle.end_frame())
                    if bundle.written >= bundle_bytes:
                        bundle.close()
                        bundle = None
            yield pa.RecordBatch.from_pylist(done, schema)
        if bundle:
            last = [bundle.end_frame()] if bundle.records else []
            bundle.close()
            yield pa.RecordBatch.from_pylist(last, schema)

    return tables.stored(tables.map_texts(rows, write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that rows of the index name, read from their frames.

    Filter the index (and its ``records``) to read single records: only their frames are fetched
    and decompressed.  ``payload`` is null for revisits, and for all without ``with_payload``.
    """
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pa.fs.FileSystem.from_uri(folder)
        schema = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string())) for c in columns])
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['bundle']}") as file:
                    start, size, raw = read_seek_table(file)[row["frame"]]
                    file.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(file.read(size), max_output_size=raw)
                found = [parse_record(data[r["offset"] : r["offset"] + r["length"]]) for r in row["records"]]
                yield pa.RecordBatch.from_pylist(found if with_payload else [f | {"payload": None} for f in found], schema)

    spread = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(spread, "bundle", "frame").mapInArrow(read, RECORD_SCHEMA)


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report every record as read back from the bundles."""
    folder = work_folder(spark, "warc")
    index = write_bundles(tables.documents(spark, data_dir, "pages"), folder)
    number = lambda c: F.regexp_extract(c, "([0-9-]+)$", 1).try_cast("long")
    return read_records(index, folder, with_payload=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
