"""Secrets in texts: patterns, and encoded keys confirmed by their structure.

Three patterns find assigned secrets, access key ids and long hexadecimal strings.  Beyond them,
every long base64 or hexadecimal run is decoded and reported only if its content has the structure
of a secret: a private key in DER (tags, nested lengths and versions must fit), an OpenSSH private
key (length-prefixed fields), or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables

#: Letters match in either case, ASCII only.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run is matched whole, so this equals all runs of 24 or more
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# key encodings begin with the tag of a sequence ("M" and one of "A" to "P") or the name of the format
ENCODED = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)(?=[A-Za-z0-9+/_-]{38})")
ENCODED_AFTER = re.compile(r"(?:\A|[^A-Za-z0-9+/_-]|-----|\\[nrt])\Z")
# lines may be parted by real or escaped breaks, indents and the quotes of string literals
PIECE = re.compile(r"""(?>(?:[\s"']|\\+[nrt]?)*)(?!-----)([A-Za-z0-9+/_-]+)""")
ENCODED_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
OPENSSH = b"openssh-key-v1\0"
URL_SAFE = str.maketrans("-_", "+/")

KINDS = ["assign", "access", "hex", "signed_token", "private_key"]
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER items, or None where a length does not fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key: RSA, EC, wrapped (PKCS 8) or OpenSSH."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
            fields += 1
        return fields == 3 and at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16
    if data[:1] != b"\x30":
        return False
    outer = der_items(data)
    if not outer or len(outer) != 1 or not (inner := der_items(outer[0][1])):
        return False
    tags, version = [tag for tag, _ in inner], inner[0][1]
    if tags[0] == 0x30 and len(inner) == 2 and tags[1] == 0x04:  # encrypted: algorithm and content
        return bool((names := der_items(version)) and names[0][0] == 0x06)
    if tags[0] != 0x02 or version not in (b"\0", b"\1"):
        return False
    rsa = len(inner) >= 9 and set(tags[:9]) == {0x02}
    elliptic = version == b"\1" and len(inner) >= 2 and tags[1] == 0x04
    wrapped = len(inner) >= 3 and tags[1:3] == [0x30, 0x04] and bool((names := der_items(inner[1][1])) and names[0][0] == 0x06)
    return rsa or elliptic or wrapped


def is_signed_token(token: str) -> bool:
    """Whether the first of three dotted parts is a JSON header that names an algorithm."""
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(text: str, start: int, size: int) -> tuple[bytes, int]:
    """The first ``size`` bytes encoded in base64 from ``start``, or fewer where the encoding ends
    before, and the end of their last character and its padding."""
    parts, missing, end = [], -(-size * 4 // 3), start
    while missing and (piece := PIECE.match(text, end)):
        part = piece[1][:missing]
        parts.append(part)
        missing, end = missing - len(part), piece.start(1) + len(part)
    run = "".join(parts).translate(URL_SAFE)
    run = run[: len(run) - (len(run) % 4 == 1)]
    while end < len(text) and text[end] == "=":
        end += 1
    return base64.b64decode(run + "=" * (-len(run) % 4))[:size], end


def encoded_key(text: str, start: int) -> int | None:
    """Where the private key encoded in base64 from ``start`` ends, or None if there is none.

    The key itself tells its size, so what follows it does not matter.
    """
    head, _ = _decoded(text, start, 24)
    if head.startswith(OPENSSH):
        size, keys = len(OPENSSH), 1
        for field in range(20):  # cipher, key derivation, its options; up to 16 public keys; the private part
            if field == 3:
                keys = int.from_bytes(_decoded(text, start, size + 4)[0][size:])
                size += 4
            if field == keys + 4:
                break
            size += 4 + int.from_bytes(_decoded(text, start, size + 4)[0][size:])
    else:
        width = head[1] & 0x7F if head[1] & 0x80 else 0
        if width > 4 or head[2 + width] not in (0x02, 0x30):
            return None
        size = 2 + width + (int.from_bytes(head[2 : 2 + width]) if width else head[1])
    data, end = _decoded(text, start, size)
    return end if is_private_key(data) else None


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then kind; ends are exclusive and count code points."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        spans += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    done = 0
    for m in ENCODED.finditer(text):
        if m.start() >= done and ENCODED_AFTER.search(text[max(0, m.start() - 5) : m.start()]) and (end := encoded_key(text, m.start())):
            spans.append((m.start(), 4, end))
            done = end
    for m in ENCODED_HEX.finditer(text):
        if m[0][:2] in ("30", "6f", "6F") and is_private_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            spans.append((m.start(), 4, m.end()))
    return sorted(spans)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span, overlapping ones together, replaced by ``[secret]``."""
    parts, at = [], 0
    for start, _, end in spans:
        if end > at:
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = end
    return "".join([*parts, text[at:]])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Report secrets of every whole text, one row per row of ``docs``.

    ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (digest of the
    spans of these three) and ``spans``: all spans as ``kind:start:end``, joined by commas.  A null
    text is empty and has none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch["text"]]
            base = [[s for s in spans if s[1] < 3] for spans in found]
            columns = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
            digests = pa.array([hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, digests, pa.array(map(_joined, found), pa.string())], names)

    schema = f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return tables.map_texts(docs.select("doc_id", "text"), run, schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all other columns and null texts stay."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            clean = pa.array([t and masked(t, find_secrets(t)) for t in texts], batch.schema.field("text").type)
            yield batch.set_column(place, "text", clean)

    return tables.map_texts(docs, run, docs.schema)


def run_scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets in the whole ``documents`` table."""
    return scan_documents(tables.documents(spark, data_dir))
