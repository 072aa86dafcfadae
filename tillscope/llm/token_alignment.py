"""Alignment of two tokenisations of the same bytes, by products of sparse incidence matrices.

Row *t* of a tokenisation's incidence matrix has a one in the column of every byte that token *t*
covers.  The product of one such matrix with the other's transpose counts, for every pair of tokens,
the bytes they share: those are the overlap links.  Places where tokens of both sides end together cut
the text into groups; the product of the two token-by-group matrices links all tokens of a group.

Matrices are kept in compressed sparse row form, built here, and multiplied row by row: the rows of the
second matrix that a row's columns name are gathered and summed (Gustavson's algorithm), for a block
of rows at a time so that memory stays bounded for very long texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import byte_pieces, sentence_pieces, tables

BLOCK_BYTES = 1 << 20  # bytes aligned at once, unless a single text is longer
BROADCAST_PAIRS = 2_000_000  # linked id pairs of at most this many rows (60 MB) go to every task


@dataclass
class Rows:
    """A sparse matrix of ones: row ``r`` has them in columns ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> Rows:
        """Row ``r`` covers the ``lengths[r]`` columns after those of the rows before it."""
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> Rows:
        """Row ``r`` has a single one, in column ``labels[r]``."""
        return cls(np.arange(len(labels) + 1), labels, width)

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if np.any(self.columns[1:] < self.columns[:-1]):
            rows = rows[np.argsort(self.columns, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, rows, len(self.starts) - 1)


def product(a: Rows, b: Rows, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The non-zero entries of ``a @ b`` as ``(row, column, value)`` arrays, sorted, block by block.

    A block is as many rows of ``a`` as need about ``block`` additions, and at least one.
    """
    sizes = np.diff(b.starts)
    work = np.concatenate([[0], np.cumsum(sizes[a.columns])])[a.starts]
    first, rows = 0, len(a.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(work, work[first] + block, "right")) - 1)
        inner = a.columns[a.starts[first] : a.starts[last]]
        outer = np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1]))
        taken = sizes[inner]
        ends = np.cumsum(taken)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[inner] - ends + taken, taken)
        keys = np.repeat(outer, taken) * b.width + b.columns[at]
        if np.any(keys[1:] < keys[:-1]):
            keys.sort()
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
        yield keys[new] // b.width, keys[new] % b.width, np.diff(np.append(new, len(keys)))
        first = last


def overlap_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of tokens that share bytes, and how many: ``(a, b, shared)``.

    The arguments are the byte lengths of the tokens of two tokenisations of the same bytes.
    """
    return product(Rows.of_spans(a_lengths), Rows.of_spans(b_lengths).transposed())


def groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token on both sides; a group ends where tokens of both sides end together."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    ends_a = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, bool)
    ends_a[a_ends] = True
    shared = b_ends[ends_a[b_ends]]
    return np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of tokens in the same group, as ``(a, b, 1)``."""
    width = int(max(a_groups.max(initial=-1), b_groups.max(initial=-1))) + 1
    return product(Rows.of_labels(a_groups, width), Rows.of_labels(b_groups, width).transposed())


def links(a_lengths: np.ndarray, b_lengths: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Linked tokens ``(a, b)``: sharing bytes (``overlap``), a group (``group``) or their last byte (``end``)."""
    if kind == "group":
        found = [(a, b) for a, b, _ in group_links(*groups(a_lengths, b_lengths))]
    elif kind == "overlap":
        found = [(a, b) for a, b, _ in overlap_links(a_lengths, b_lengths)]
    else:
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        found = []
        for a, b, _ in overlap_links(a_lengths, b_lengths):
            together = a_ends[a] == b_ends[b]
            found.append((a[together], b[together]))
    none = np.empty(0, np.int64)
    return tuple(np.concatenate([none, *side]) for side in zip(*found, strict=True)) if found else (none, none)


class _Writer:
    """Writes groups as text: ids joined by commas, ``|`` between the sides, ``;`` between groups."""

    def __init__(self, ids: int):
        self.ids = ids
        self.words = np.array([f"{k}{mark}" for mark in ",|;" for k in range(ids)], object)

    def write(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> np.ndarray:
        """The words of all tokens in the order of the groups, A before B."""
        last = [np.append(side[1:] != side[:-1], True) for side in (a_groups, b_groups)]
        words = np.concatenate([a + self.ids * last[0], b + 2 * self.ids * last[1]])
        return self.words[words[np.argsort(np.concatenate([a_groups * 2, b_groups * 2 + 1]), kind="stable")]]


ALIGNED = "id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, linked array<struct<a: int, b: int, n: int>>"


def align_texts(docs: DataFrame, tokenizer_dir: str, kind: str = "end", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the byte-level (A) and SentencePiece (B) tokens of every text.

    Both sides encode the text with a space before it.  Returns per input row the id column, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2``: ids of A and B in order)
    and ``linked`` (the linked id pairs, each once, with its number of links in this text).  ``kind``
    says which tokens are linked, see :func:`links`.

    A text that is null, empty, or spelled by either side in other bytes (one with U+2581, which stands for a space)
    has no tokens: zeros, an empty string and an empty array.  Repeated rows are aligned each on its
    own; further columns are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ALIGNED.format(id=docs.schema["id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")[:7]]
    model = os.path.join(tokenizer_dir, sentence_pieces.MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = byte_pieces.vocabulary(tokenizer_dir), sentence_pieces.pieces(model)
        a_spelled, b_spelled = a_side.spelled, b_side.spelled
        a_sizes, b_sizes = (np.array([len(x) for x in spelled]) for spelled in (a_spelled, b_spelled))
        writer = _Writer(max(len(a_spelled), len(b_spelled)))

        def aligned(ids: pa.Array, texts: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
            counts = np.array([(len(a), len(b)) for a, b in texts], np.int64)
            a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*texts, strict=True))
            a_groups, b_groups = groups(a_sizes[a], b_sizes[b])
            a_linked, b_linked = links(a_sizes[a], b_sizes[b], kind)
            text_of_a = np.repeat(np.arange(len(texts)), counts[:, 0])
            n_groups = np.bincount(text_of_a[np.append(a_groups[1:] != a_groups[:-1], True)] if len(a) else text_of_a, minlength=len(texts))
            n_links = np.bincount(text_of_a[a_linked], minlength=len(texts))
            words = writer.write(a, b, a_groups, b_groups) if len(a) else []
            ends = np.cumsum(counts.sum(axis=1))
            written = ["".join(words[end - n : end])[:-1] for end, n in zip(ends, counts.sum(axis=1), strict=True)]
            pairs = np.stack([text_of_a[a_linked], a[a_linked], b[b_linked]])
            keys, n = np.unique((pairs[0] * writer.ids + pairs[1]) * writer.ids + pairs[2], return_counts=True)
            offsets = np.searchsorted(keys // writer.ids**2, np.arange(len(texts) + 1)).astype(np.int32)
            fields = [keys // writer.ids % writer.ids, keys % writer.ids, n]
            linked = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in fields], ["a", "b", "n"])
            columns = [counts[:, 0], counts[:, 1], n_groups, n_links]
            return pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns), pa.array(written, pa.string()), pa.ListArray.from_arrays(offsets, linked)], names
            )

        for batch in batches:
            held, size, first = [], 0, 0
            for k, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                spelled = b" " + text.encode()
                a, b = (a_side.encode(" " + text), b_side.encode(text)) if text else ([], [])
                if b"".join([a_spelled[x] for x in a]) != spelled or b"".join([b_spelled[x] for x in b]) != spelled:
                    a, b = [], []
                if held and size + len(spelled) > BLOCK_BYTES:
                    yield aligned(batch["id"].slice(first, k - first), held)
                    held, size, first = [], 0, k
                held.append((a, b))
                size += len(spelled)
            b_side.check()
            if held:
                yield aligned(batch["id"].slice(first), held)

    return tables.map_texts(docs, run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked id pair ``(a, b)`` with its ``count`` of links in all texts, and whether no other
    pair of its B id has more (``best``, true for all of several equal ones)."""
    counts = aligned.select(F.inline("linked")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = tables.stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_with_counts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Alignment digests per document, with how common its linked id pairs are in all documents.

    ``n_best`` counts the document's links whose id pair is the most common one of its B id;
    ``count_sum`` adds up the pairs' counts over all links.  The aligned rows are written once; the
    pairs are then joined back and summed per row, so an id pair that fills a third of all links only
    adds rows that are summed before they are shuffled.
    """
    aligned = align_texts(docs, tokenizer_dir)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    aligned = tables.stored(aligned, "aligned")
    counts = tables.stored(pair_counts(aligned), "pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (
        aligned.select("row", F.inline("linked"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def run_align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of the whole ``documents`` table under the two vocabularies in ``TOKENIZER_DIR``."""
    return align_with_counts(tables.documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
