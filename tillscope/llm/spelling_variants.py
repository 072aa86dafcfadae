"""Grouping of words that are one edit apart, with the usual spelling of each.

Two words one edit apart agree in their first or their last ``m // 2`` characters, ``m`` being the
length of the shorter.  Words that share such a half form a block; no other words need to be compared.

A block's words are sorted and compared in one walk.  The walk keeps, for every prefix of the current
word, the rows of the edit matrices against all words of the block that are still within one edit of
that prefix; only the three cells next to the diagonal matter.  The next word starts from the rows
of the prefix it shares with the one before.  A word more than one edit from a prefix is thereby skipped
for the whole range of words that begin with it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables

#: A run of the letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8 with A-Z lower-cased.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
MISTYPED = 199  # one in so many words of a document loses a letter
HELD_WORDS = 200_000  # different words that a task counts before it passes them on
BLOCK_WORDS = 4096  # larger blocks are compared by several tasks
FAR = 9  # stands for any distance above one


def word_counts(docs: DataFrame, mistyped: int = MISTYPED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``(word, n)``.

    A word is a run of letters with A-Z lower-cased.  One in ``mistyped`` words, chosen by a checksum of
    document id and word, loses a letter, so that the table holds misspellings of known origin;
    ``mistyped=0`` counts the texts as they are.  Null texts have no words; each repeated row counts.
    """
    docs = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for name, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                found = Counter(RUN.findall((text.as_py() or "").encode().lower()))
                if mistyped:
                    start = zlib.crc32(f"{name}:".encode())
                    for run in [run for run in found if not zlib.crc32(run, start) % mistyped]:
                        letters = run.decode()
                        at = zlib.crc32(run, start) % len(letters)
                        total[(letters[:at] + letters[at + 1 :]).encode()] += found.pop(run)
                total.update(found)
                if len(total) > HELD_WORDS:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    return tables.map_texts(docs, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(total: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array(total.keys(), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """The pairs ``(i, j)``, ``i < j``, of a list of distinct words that are one edit apart.

    Any order gives the same pairs; a sorted list shares the most rows.
    """
    lengths = np.array([len(word) for word in words])
    letters = np.array(words, f"U{lengths.max() + 2}").view(np.uint32).reshape(len(words), -1)
    letters = np.concatenate([np.zeros((len(words), 1), np.uint32), letters], axis=1)  # letter k in column k
    beside = np.ascontiguousarray(np.stack([letters[:, :-2], letters[:, 1:-1], letters[:, 2:]], axis=2).transpose(1, 0, 2))
    # Per prefix length, the words still near and the cells beside the diagonal of their matrices' last row.
    rows = [(np.arange(len(words)), np.tile(np.array([FAR, 0, 1], np.int8), (len(words), 1)))]
    before = ""
    for i, word in enumerate(words):
        shared = 0
        while shared < min(len(before), len(word)) and before[shared] == word[shared]:
            shared += 1
        before = word
        del rows[shared + 1 :]
        for depth in range(len(rows), len(word) + 1):
            near, above = rows[-1]
            cells = above + (beside[depth - 1].take(near, axis=0) != letters[i, depth])
            np.minimum(cells[:, :2], above[:, 1:] + 1, out=cells[:, :2])
            np.minimum(cells[:, 1], cells[:, 0] + 1, out=cells[:, 1])
            np.minimum(cells[:, 2], cells[:, 1] + 1, out=cells[:, 2])
            keep = (cells.min(axis=1) <= 1).nonzero()[0]
            rows.append((near.take(keep), cells.take(keep, axis=0)))
            if len(keep) == 1:
                break  # only the word itself
        else:
            near, cells = rows[-1]
            offset = lengths[near] - len(word) + 1
            later = np.flatnonzero((near > i) & (offset >= 0) & (offset <= 2))
            for j in near[later[cells[later, offset[later]] == 1]].tolist():
                yield i, j


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each in both orders: ``(word, near)``.

    ``words`` holds distinct words in column ``word``.  Blocks of more than ``BLOCK_WORDS`` words are dealt into
    parts and every two parts are compared in a task of their own.
    """
    length, word = F.length("word"), F.col("word")
    blocks = []
    for back in (False, True):
        for shorter in (length, length - 1):
            half = F.floor(shorter / 2).cast("int")
            key = F.substring(word, 1, half) if not back else F.substring(F.reverse(word), 1, half)
            blocks.append(F.struct(F.lit(back).alias("back"), shorter.alias("shorter"), key.alias("half")))
    members = words.select("word", F.inline(F.array(*blocks))).filter("shorter > 0")
    members = tables.tiled(members, ["back", "shorter", "half"], "word", BLOCK_WORDS)
    keys = ["back", "shorter", "half", "tile_a", "tile_b"]
    members = members.repartition(*keys).sortWithinPartitions(*keys, "word")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables.runs(batches, keys):
            starts = tables.bounds(table, keys)
            names, parts = table["word"].to_pylist(), table["part"].to_numpy()
            found: list[tuple[str, str]] = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                back, shorter, _, tile_a, tile_b = (table[k][a].as_py() for k in keys)
                half = shorter // 2
                rests = [name[: len(name) - half] if back else name[half:] for name in names[a:b]]
                for i, j in one_edit_pairs(rests):
                    u, v = names[a + i], names[a + j]
                    if min(len(u), len(v)) != shorter or (tile_a != tile_b and parts[a + i] == parts[a + j]):
                        continue  # found in another block or tile
                    if back and u[:half] == v[:half]:
                        continue  # found by the first half
                    found += [(u, v), (v, u)]
            columns = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["word", "near"])

    return members.select(*keys, "part", "word").mapInArrow(compare, "word string, near string")


def with_forms(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """For each of the distinct words in ``counts`` (word, n): its near words and its usual spelling.

    Adds ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent near word, the
    first in code-point order among equals, if it is at least ``ratio`` times as frequent; else null)
    and ``root`` (where following the forms ends, the word itself if it has none).
    """
    counts = tables.stored(counts, "words")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    known = -F.col("best.order") >= ratio * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word",
        F.when(known, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(known, -F.col("best.order")).alias("form_n"),
    )
    found = tables.stored(found, "forms")
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word -> root`` to the end of every chain, doubling the distance each time.

    A form is several times as frequent as its word, so chains are short and have no circles.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        steps = tables.stored(steps, "roots")
        moved = steps.filter("moved").limit(1).count()
        steps = steps.drop("moved")
        if not moved:
            return steps


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, mistyped: int = MISTYPED) -> DataFrame:
    """The words of all texts with at least ``min_length`` characters and ``min_count`` occurrences,
    with their usual spellings; see :func:`word_counts` and :func:`with_forms`."""
    counts = word_counts(docs, mistyped).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    return with_forms(counts).select("word", "form", "root", "n", "n_near", "form_n")


def run_group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of all words in the ``documents`` table."""
    return spelling_variants(tables.documents(spark, data_dir))
