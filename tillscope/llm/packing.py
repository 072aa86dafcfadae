"""Packing of tokenised documents into training sequences of fixed size.

Documents longer than a window are first cut into full windows.  What is left of every document is
placed best-fit decreasing: longest piece first, each into the open window with the least room that
still takes it.  A segment tree over the remaining capacities finds that window in a few steps.

A task packs its own documents, block by block, so nothing is shuffled and memory is bounded by a
block.  Gaps of at least ``min_cut`` tokens that no piece fits are filled from the emptiest window,
whose pieces are cut; what is left of the last window is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.llm.byte_pieces import vocabulary

SEPARATOR_ID = 0
BLOCK_TOKENS = 1 << 22

PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows by remaining capacity, with a segment tree over the capacities in use."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, taken out, and its room."""
        node = self.leaves + length
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return window, room


def pack(lengths: np.ndarray, size: int, min_cut: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token of every document once."""
    full = [[(k, at, size)] for k in np.flatnonzero(lengths >= size).tolist() for at in range(0, int(lengths[k]) - size + 1, size)]
    rest = lengths % size
    sequences: list[list[tuple[int, int, int]]] = []
    rooms: list[int] = []
    windows = OpenWindows(size)
    for k in np.argsort(-rest, kind="stable").tolist():
        length = int(rest[k])
        if not length:
            break
        window, room = windows.take(length) or (len(sequences), size)
        if window == len(sequences):
            sequences.append([])
            rooms.append(size)
        sequences[window].append((k, int(lengths[k]) - length, length))
        rooms[window] = room - length
        if rooms[window]:
            windows.put(window, rooms[window])
    return full + _fill_gaps(sequences, rooms, size, min_cut)


def _fill_gaps(sequences: list, rooms: list[int], size: int, min_cut: int) -> list:
    """Dissolve the emptiest windows into gaps of ``min_cut`` or more; cut the last at powers of two."""
    order = sorted((k for k in range(len(sequences)) if rooms[k] >= min_cut), key=lambda k: rooms[k])
    gap, donor = 0, len(order) - 1
    while gap < donor:
        to, pieces = order[gap], sequences[order[donor]]
        k, start, length = pieces.pop()
        moved = min(length, rooms[to])
        sequences[to].append((k, start + length - moved, moved))
        rooms[to] -= moved
        if moved < length:
            pieces.append((k, start, length - moved))
        rooms[order[donor]] += moved
        gap += not rooms[to]
        donor -= not pieces
    done = [s for s in sequences if s]
    if gap == donor and order and sequences[order[gap]]:
        last = sequences[order[gap]]
        done = [s for s in done if s is not last] + _cut_at_powers(last)
    return done


def _cut_at_powers(pieces: list) -> list:
    """The pieces as sequences whose lengths are different powers of two."""
    total, out = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while total:
        want = 1 << (total.bit_length() - 1)
        total -= want
        out.append([])
        while want:
            k, start, length = pieces.pop()
            taken = min(length, want)
            out[-1].append((k, start, taken))
            want -= taken
            if taken < length:
                pieces.append((k, start + taken, length - taken))
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    min_cut: int = 64,
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, one row per piece.

    A document's tokens are the ids of its text followed by id 0; a null text counts as empty, so
    every row has a token.  Each token lies in exactly one piece.  A sequence's pieces have the same
    ``sequence_id`` and gapless offsets; it is padded to ``size`` unless its length is a power of
    two.  ``start`` counts the document's tokens before the piece and ``ids_crc32`` is the CRC-32 of
    its ids as little-endian 32-bit integers.  Rows that repeat an id are packed each on its own; a
    null id stays null.  Sequences never mix the documents of two input partitions.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def sequences(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        found = pack(lengths, size, min_cut)
        rows = [(k, start, n, first + s, n) for s, pieces in enumerate(found) for k, start, n in pieces]
        which, start, length, sequence, _ = (np.array(c, np.int64) for c in zip(*rows, strict=True))
        offset = np.cumsum(length) - length
        new = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        offset -= np.maximum.accumulate(np.where(new, offset, 0))
        crc = [zlib.crc32(tokens[k][a : a + n]) for k, a, n in zip(which, start, length, strict=True)]
        columns = [pa.array([ids[k] for k in which], batch_type[0]), start, length, np.array(crc, np.int64), lengths[which], sequence, offset]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names), first + len(found)

    batch_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer_dir)
        next_id = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in batches:
            batch_type[:] = [batch.schema.field("id").type]
            for name, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                found = pieces.encode(text.as_py() or "", special=True)
                found.append(SEPARATOR_ID)
                ids.append(name)
                tokens.append(np.array(found, "<u4"))
                held += len(found)
                if held >= BLOCK_TOKENS:
                    out, next_id = sequences(ids, tokens, next_id)
                    yield out
                    ids, tokens, held = [], [], 0
        if tokens:
            yield sequences(ids, tokens, next_id)[0]

    return tables.map_texts(docs, run, PIECES.format(id=id_type)).withColumnRenamed("doc_id", id_col)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table with the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(tables.documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
