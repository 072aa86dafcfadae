"""Chat training sequences that store shared conversation openings once.

Conversations are sorted by their turns, so those with the same opening stand together, and are
merged into prefix trees.  A tree is one training sequence: its turns are written depth first, each
once.  A token's position id is its place in its own conversation, not in the sequence, and a turn
attends to itself and to the token intervals of its ancestors, so every conversation sees exactly
the tokens it would see alone.

Template of a turn: ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Inside roles and texts ``<|`` is written ``<!|`` (and ``<!|`` as ``<!!|``, and so on), which can be
undone and leaves no control string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.byte_pieces import Vocabulary, vocabulary

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, "
    "turns array<struct<parent: int, start: int, end: int, loss_start: int, loss_end: int, "
    "attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: {id}, last_turn: int, n_turns: int>>"
)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TURN = pa.struct([(c, pa.int32()) for c in ("parent", "start", "end", "loss_start", "loss_end")] + [("attends", pa.list_(_SPAN))])


def escape(text: str) -> str:
    return re.sub(r"<(!*)\|", r"<!\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", formatted, re.DOTALL)
    return [(unescape_role(role), unescape(text)) for role, text in turns]


class _Tree:
    """One sequence under construction; conversations arrive sorted by their turns."""

    def __init__(self):
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        depth = 0
        while depth < min(len(turns), len(self.path)) and self.path[depth][0] == turns[depth]:
            depth += 1
        return depth

    def add(self, conv_id, turns: list[tuple[str, str]], pieces: Vocabulary) -> None:
        del self.path[self.shared(turns) :]
        for role, text in turns[len(self.path) :]:
            self._write(role, text, pieces)
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1], "n_turns": len(turns)})

    def _write(self, role: str, text: str, pieces: Vocabulary) -> None:
        parent = self.path[-1][1] if self.path else None
        head, body, tail = (pieces.encode(s) for s in (f"{START}{escape_role(role)}\n", escape(text), f"{END}\n"))
        start, above, attends = len(self.ids), 0, []
        if parent is not None:
            up = self.turns[parent]
            above = self.positions[up["end"] - 1] + 1
            attends = [dict(span) for span in up["attends"]]
            if attends and attends[-1]["end"] == up["start"]:
                attends[-1]["end"] = up["end"]
            else:
                attends.append({"start": up["start"], "end": up["end"]})
        self.ids += head + body + tail
        end = len(self.ids)
        self.positions += range(above, above + end - start)
        first = start + len(head) if role == LEARNED_ROLE else start
        last = first + len(body) if role == LEARNED_ROLE else start
        self.turns.append({"parent": parent, "start": start, "end": end, "loss_start": first, "loss_end": last, "attends": attends})
        self.path.append(((role, text), len(self.turns) - 1))

    def row(self) -> dict:
        return {"input_ids": self.ids, "position_ids": self.positions, "turns": self.turns, "conversations": self.conversations}


def format_conversations(rows: DataFrame, tokenizer_dir: str, max_tokens: int = 16384, max_conversations: int = 1024) -> DataFrame:
    """Prefix-tree training sequences of all conversations in ``rows`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, then role and text (nulls first); rows that repeat a turn are
    turns of their own.  A null text or role is empty.  Rows with a null ``conv_id`` form one
    conversation.  A tree ends before ``max_tokens`` unless a single conversation is longer, and
    after ``max_conversations``; an opening that very many conversations share is then written
    again in the next tree, by another task if need be.  Tokens of assistant texts are the ones to
    learn from (``loss_start`` to ``loss_end``).
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    talks = talks.repartitionByRange(spread, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tree, schema = vocabulary(tokenizer_dir), _Tree(), None
        for batch in batches:
            talk = pa.struct([("conv_id", batch.schema.field("conv_id").type), ("last_turn", pa.int32()), ("n_turns", pa.int32())])
            ints = pa.list_(pa.int32())
            schema = pa.schema([("input_ids", ints), ("position_ids", ints), ("turns", pa.list_(_TURN)), ("conversations", pa.list_(talk))])
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                said = [(t["role"], t["text"]) for t in turns.as_py()]
                full = len(tree.ids) >= max_tokens or len(tree.conversations) >= max_conversations
                if tree.conversations and (full or not tree.shared(said)):
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree = _Tree()
                tree.add(conv_id.as_py(), said, pieces)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return talks.select("conv_id", "turns").mapInArrow(build, TREE_SCHEMA.format(id=id_type))


def read_conversations(trees: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Digests of every conversation, decoded from the tokens of its tree.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_chars`` and
    ``loss_sha256`` the unescaped text under the loss mask; ``formatted_chars`` counts the code
    points of the formatted conversation.
    """
    id_type = trees.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer_dir)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            talk_type = batch.schema.field("conversations").type.value_type.field("conv_id").type
            for ids, turns, talks in zip(batch["input_ids"], batch["turns"], batch["conversations"], strict=True):
                ids, turns, rows = ids.as_py(), turns.as_py(), []
                decode = lambda a, b, ids=ids: pieces.fast.decode_bytes(ids[a:b]).decode()
                texts = [decode(t["start"], t["end"]) for t in turns]
                learned = [unescape(decode(t["loss_start"], t["loss_end"])) for t in turns]
                for talk in talks.as_py():
                    path, at = [], talk["last_turn"]
                    while at is not None:
                        path.append(at)
                        at = turns[at]["parent"]
                    path.reverse()
                    formatted = "".join(texts[k] for k in path)
                    loss = "".join(learned[k] for k in path)
                    said = parse(formatted)
                    rows.append((talk["conv_id"], len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), sha(loss), len(formatted)))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], talk_type), *map(pa.array, columns[1:])], names)

    return trees.mapInArrow(read, schema)
