"""Encoding and decoding with a SentencePiece vocabulary of the merge (BPE) type.

A text starts as single characters.  An agenda holds every adjacent pair that forms a vocabulary
piece, best score first and leftmost among equals; the best pair is merged, and the pairs that the
new piece forms with its neighbours join the agenda.  Characters that end up outside the vocabulary
become byte pieces.

Merges never cross a place that no piece spans.  Texts are cut there first, and each different
segment passes through the agenda once per task.  After every Arrow batch, the segments that were new
in it are compared with the ``sentencepiece`` library, so a vocabulary that needs more than this (a
normalising one, for example) stops the job instead of giving other ids.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
HELD_SEGMENTS = 1 << 19  # segments whose ids a task keeps
HELD_LENGTH = 64  # longer segments seldom return and are encoded each time
NEVER = float("inf")  # the cost of a pair that is no piece
APART = "\ue000"  # a private character that vocabularies leave out, so that no piece spans it


class Pieces(dict):
    """Piece ids of text segments: ``pieces[segment]`` encodes a segment that it does not hold yet."""

    def __init__(self, path: str):
        super().__init__()
        self.unchecked: list[tuple[str, list[int]]] = []
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        special = [self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k) for k in range(size)]
        self.ids = {name: k for k, name in enumerate(names) if not special[k]}
        self.costs = {name: -self.library.get_score(k) for name, k in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        #: The bytes that each piece stands for.
        self.spelled = [name.replace(SPACE, " ").encode() for name in names]
        for value, k in enumerate(self.bytes):
            self.spelled[k] = bytes([value])
        self.segments = self._segments([name for name in self.ids if len(name) > 1])

    @staticmethod
    def _segments(longer: list[str]) -> re.Pattern[str]:
        """What to cut a text into: no piece spans the places between two matches.

        Characters that no longer piece holds stand alone.  Usually no piece has anything before its
        spaces, and none goes on after a letter with something else, so that words are cut off too.
        """
        held = set("".join(longer)) - {SPACE}
        letters = re.escape("".join(sorted(c for c in held if c.isalpha())))
        others = re.escape("".join(sorted(c for c in held if not c.isalpha())))
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in longer) or not letters or not others:
            return re.compile(f"[{SPACE}{letters}{others}]+|.", re.DOTALL)
        if any(re.search(f"[{letters}][{others}]", name) for name in longer):
            return re.compile(f"{SPACE}*[{letters}{others}]+|{SPACE}+|.", re.DOTALL)
        return re.compile(f"{SPACE}*(?:[{letters}]+|[{others}]+[{letters}]*)|{SPACE}+|.", re.DOTALL)

    def __missing__(self, segment: str) -> list[int]:
        found = self.merge(segment)
        self.unchecked.append((segment, found))
        if len(segment) <= HELD_LENGTH:
            if len(self) >= HELD_SEGMENTS:
                self.clear()
            self[segment] = found
        return found

    def check(self) -> None:
        """Compare the segments encoded since the last check with the library's ids of one joined text."""
        apart, own = self.merge(APART), self.merge(SPACE)
        for _, ids in self.unchecked:
            own += apart
            own += ids
        text = "".join(APART + segment for segment, _ in self.unchecked).replace(SPACE, " ")
        if self.unchecked and self.library.encode(text) != own:
            wrong = next((s for s, ids in self.unchecked if self.library.encode(APART + s) != self.merge(SPACE) + apart + ids), "")
            raise ValueError(f"the sentencepiece library encodes {wrong[:100]!r} in another way")
        self.unchecked.clear()

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment, by the agenda of adjacent pairs."""
        symbols = self._merged(segment) if len(segment) <= HELD_LENGTH else self._merged_long(segment)
        found = list(map(self.ids.get, symbols))
        if None not in found:
            return found
        spelled = [[k] if k is not None else [self.bytes[value] for value in s.encode()] for s, k in zip(symbols, found, strict=True)]
        return list(chain.from_iterable(spelled))

    def _merged(self, segment: str) -> list[str]:
        """The agenda of a short segment is a list in text order: its first least cost is the next pair."""
        symbols, cost = list(segment), self.costs.get
        agenda = [cost(pair, NEVER) for pair in map(add, segment, segment[1:])]
        while agenda:
            least = min(agenda)
            if least == NEVER:
                break
            k = agenda.index(least)
            joined = symbols[k] = symbols[k] + symbols.pop(k + 1)
            del agenda[k]
            if k < len(agenda):
                agenda[k] = cost(joined + symbols[k + 1], NEVER)
            if k:
                agenda[k - 1] = cost(symbols[k - 1] + joined, NEVER)
        return symbols

    def _merged_long(self, segment: str) -> list[str]:
        """The agenda of a long segment is a heap, and merged symbols leave gaps."""
        costs, size = self.costs, len(segment)
        symbols = list(segment)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(costs[pair], k, pair) for k, pair in enumerate(map(add, segment, segment[1:])) if pair in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right == size or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has been merged with another neighbour since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            for first, second in ((before[left], left), (left, after[left])):
                if first >= 0 and second < size:
                    joined = symbols[first] + symbols[second]
                    if joined in costs:
                        heapq.heappush(agenda, (costs[joined], first, joined))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end ids; none for an empty text."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.__getitem__, self.segments.findall(marked))))


@functools.cache
def pieces(path: str) -> Pieces:
    """The vocabulary in the model file ``path``, once per Python process."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the vocabulary ``model`` and decode the ids again.

    Returns one row per input row: the id column, ``ids`` (array of int) and ``decoded``.  A null text
    counts as empty and has no ids.  Repeated rows are encoded each on its own, a null id stays null,
    and further columns are left out, whatever their names.  Raises ``ValueError`` in the task if the
    ``sentencepiece`` library gives a part of a text other ids.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in tables.sliced(batches, 128):
            texts = [text or "" for text in batch["text"].to_pylist()]
            found = [vocabulary.encode(text) for text in texts]
            vocabulary.check()
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(found), np.int32, offsets[-1])
            decoded = vocabulary.library.decode(found, num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(offsets, flat), pa.array(decoded, pa.string())], ["id", "ids", "decoded"]
            )

    return tables.map_texts(docs, run, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table: token counts and digests per document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode_texts(tables.documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
