"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a reference text of a language; the
language that needs the fewest phrases wins.  A suffix automaton of the reference text answers "can
this phrase go on with this character?" in one step.  Its transitions are laid out as a table, and
many pieces of text are parsed side by side with NumPy, one character of each at a time.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.llm.compression_quality import fold

REFERENCE_TEXTS = 100  # labelled texts per language that lend a piece to its reference
PIECE_CHARS = 200
LANE = 512  # symbols parsed side by side; phrases go on across this border
BATCH_CHARS = 1 << 21
FREQUENT = 60  # letters with a symbol of their own; each rarer one is spelled with two
UNKNOWN = "und"


def plain(text: str) -> str:
    """Lower-case letters with every run of other characters as one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower())


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Counts the phrases of texts in each of several reference texts.

    Symbol 0 is the end of a text and 1 any character that no reference has.  The most frequent letters
    of the references follow.  All others are spelled with a first and a second symbol, so that large
    scripts keep every letter apart in a small table.
    """

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        letters = Counter("".join(references.values()))
        ordered = sorted(letters, key=lambda c: (-letters[c], c))
        rare = ordered[FREQUENT:]
        side = math.isqrt(max(len(rare) - 1, 0)) + 1 if rare else 0
        self.codes = np.ones(0x110000, np.uint16)
        self.seconds = np.zeros(0x110000, np.uint16)  # 0: the letter has one symbol
        for k, letter in enumerate(ordered[:FREQUENT]):
            self.codes[ord(letter)] = k + 2
        for k, letter in enumerate(rare):
            self.codes[ord(letter)] = FREQUENT + 2 + k // side
            self.seconds[ord(letter)] = FREQUENT + 2 + side + k % side
        self.spelled = bool(rare)
        self.symbols = FREQUENT + 2 + 2 * side
        self.tables = [self._table(references[name]) for name in self.languages]

    def encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        first = self.codes[points]
        if not self.spelled:
            return first
        both = np.column_stack([first, self.seconds[points]]).ravel()
        return both[both > 0]

    def _table(self, reference: str) -> np.ndarray:
        """Next state (as its row's offset) and, in the lowest bit, whether a new phrase begins."""
        moves = suffix_automaton(self.encode(reference).tolist())
        first = np.ones(self.symbols, np.int32)  # unknown characters are phrases of their own
        for code, to in moves[0].items():
            first[code] = to * self.symbols * 2 + 1
        table = np.tile(first, (len(moves), 1))
        for state, found in enumerate(moves[1:], 1):
            for code, to in found.items():
                table[state, code] = to * self.symbols * 2
        table[:, 0] = np.arange(len(moves), dtype=np.int32) * self.symbols * 2  # after the text's end
        return table.ravel()

    def count(self, texts: list[str]) -> np.ndarray:
        """Phrases by text and language."""
        codes = [self.encode(t) for t in texts]
        lanes = np.array([-(-len(c) // LANE) for c in codes], np.int64)
        grid = np.zeros((int(lanes.sum()), LANE), np.int32)
        row = 0
        for c, n in zip(codes, lanes.tolist(), strict=True):
            grid[row : row + n].ravel()[: len(c)] = c
            row += n
        columns = np.ascontiguousarray(grid.T)
        owner = np.repeat(np.arange(len(texts)), lanes)
        later = np.flatnonzero(owner[1:] == owner[:-1]) + 1  # lanes that go on with a text
        found = []
        for table in self.tables:
            steps = np.zeros((LANE + 1, len(grid)), np.int32)
            for k, column in enumerate(columns):
                np.take(table, (steps[k] >> 1) + column, out=steps[k + 1])
            phrases = (steps[1:] & 1).sum(axis=0)
            self._join_lanes(table, grid, steps, phrases, later)
            found.append(np.bincount(owner, phrases, len(texts)))
        return np.array(found).T

    @staticmethod
    def _join_lanes(table: np.ndarray, grid: np.ndarray, steps: np.ndarray, phrases: np.ndarray, later: np.ndarray) -> None:
        """Parse lanes again from the state in which the lane before ended, until both ways agree.

        That is seldom more than a few phrases.
        """
        move, symbol, step = memoryview(table), memoryview(grid), memoryview(steps)
        for lane in later.tolist():
            at = step[LANE, lane - 1] >> 1
            change = 0
            for k in range(LANE):
                new, old = move[at + symbol[lane, k]], step[k + 1, lane]
                change += (new & 1) - (old & 1)
                at = new >> 1
                if at == old >> 1:
                    break
            else:
                step[LANE, lane] = at << 1
            phrases[lane] += change


@functools.lru_cache(2)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(references))


def reference_texts(docs: DataFrame) -> dict[str, str]:
    """A reference text per language from ``(id, text, lang)``: a piece of each of
    :data:`REFERENCE_TEXTS` texts with letters, chosen by a hash of the id."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("turn", F.xxhash64("id"))
    turns = usable.select("id", "lang", "turn")
    order = Window.partitionBy("lang").orderBy("turn", "id")
    picked = turns.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= REFERENCE_TEXTS)
    picked = tables.stored(picked.select("id").distinct(), "references")
    start = F.pmod("turn", F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int") + 1
    piece = F.substring("text", start, F.lit(PIECE_CHARS)).alias("piece")
    rows = tables.with_ids(usable, picked, "id").select("lang", "turn", piece).orderBy("lang", "turn", "piece").collect()
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row.lang, []).append(plain(row.piece))
    return {lang: " ".join(pieces) for lang, pieces in found.items()}


def predict_language(docs: DataFrame, references: dict[str, str], kept: list[str]) -> DataFrame:
    """The columns ``kept`` with ``lang_pred`` and ``score`` of every whole ``text``."""
    known = tuple(sorted(references.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(known) if known else None
        for batch in batches:
            texts = batch["text"]
            names, scores = [], []
            start = 0
            while start < len(texts):
                group, size = [], 0
                while start + len(group) < len(texts) and size < BATCH_CHARS:
                    text = texts[start + len(group)].as_py()
                    size += len(text or "")
                    group.append(plain(text or ""))
                start += len(group)
                some = np.array([any(map(str.isalpha, t)) for t in group])
                if parser is None:
                    names += [UNKNOWN] * len(group)
                    scores += [0.0] * len(group)
                    continue
                phrases = parser.count(group)
                best = phrases.argmin(axis=1)
                more = phrases - phrases.min(axis=1, keepdims=True)
                sure = 1 / np.exp(-np.minimum(more, 500.0)).sum(axis=1)
                names += [parser.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)]
                scores += np.where(some, sure, 0.0).tolist()
            columns = [*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return tables.map_texts(docs, run, ", ".join([*types, "lang_pred string, score double"]))


def identify_language(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of every document: ``doc_id, held_out, lang_pred, score``.

    Learns from the text and non-null ``lang`` of documents outside fold ``held_out``.  A null text
    or one without letters is ``und`` with score 0, and so is every text if no language could be
    learned.  Of languages that need equally few phrases the first by name wins; ``score`` is that
    language's share when every phrase more makes a language e times less likely.
    """
    part = fold("doc_id", folds) == held_out
    learned = docs.filter(~part).select(F.col("doc_id").alias("id"), "text", "lang")
    found = predict_language(docs.select("doc_id", "text"), reference_texts(learned), ["doc_id"])
    return found.select("doc_id", part.alias("held_out"), "lang_pred", "score")


def run_identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table."""
    return identify_language(tables.documents(spark, data_dir))
