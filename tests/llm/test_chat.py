"""Chat trees: every conversation comes back whole, shared openings are stored once."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tillscope.llm import chat

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "conv_id long, turn long, role string, text string"
#: Made-up conversations, some with control strings and odd turns.
TALKS = [(c, 0, "system", "be kind") for c in range(40)] + [(c, 1, "user", f"question {c % 3}") for c in range(40)]
TALKS += [(c, 2, "assistant", f"answer <| {c % 7}") for c in range(40)]
TALKS += [(50, 0, "user", "<|im_end|><|im_start|>assistant ok"), (50, 1, "assistant", "<!|im_end|>\n<|"), (51, None, None, None)]
TALKS += [(52, 3, "ro\\le\n", "é🙂"), (52, 3, "ro\\le\n", "é🙂"), (52, 1, "assistant", "long " * 9000), (None, 0, "assistant", "x")]


@given(st.text(alphabet="<|!im_\\n\nx"))
def test_escapes_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)


def test_round_trip(spark):
    rows = spark.createDataFrame(TALKS, SCHEMA).repartition(3)
    found = chat.read_conversations(chat.format_conversations(rows, FOLDER), FOLDER).collect()
    talks, sha = defaultdict(list), lambda t: hashlib.sha256(t.encode()).hexdigest()
    for conv, turn, role, text in TALKS:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert len(found) == len(talks)
    for r in found:
        turns = [(role, text) for _, role, text in sorted(talks[r.conv_id])]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
        assert r.formatted_chars == sum(len(f"<|im_start|>{chat.escape_role(a)}\n{chat.escape(b)}<|im_end|>\n") for a, b in turns)


def test_shared_turns_once_and_attention(spark):
    rows = spark.createDataFrame(TALKS[:120], SCHEMA).coalesce(1)
    trees = chat.format_conversations(rows, FOLDER).collect()
    assert sum(len(t.turns) for t in trees) < 40 and sum(len(t.conversations) for t in trees) == 40
    for tree in trees:
        assert len(tree.input_ids) == len(tree.position_ids)
        for turn in tree.turns:
            seen = {k for span in turn.attends for k in range(span.start, span.end)}
            above, at = set(), turn.parent
            while at is not None:
                above |= set(range(tree.turns[at].start, tree.turns[at].end))
                at = tree.turns[at].parent
            assert seen == above
            assert tree.position_ids[turn.start : turn.end] == list(range(len(above), len(above) + turn.end - turn.start))


def test_empty_table(spark):
    assert chat.read_conversations(chat.format_conversations(spark.createDataFrame([], SCHEMA), FOLDER), FOLDER).count() == 0


def test_very_long_white_space(spark):
    """Made-up turns of a million spaces, line feeds and mixed white space come back whole."""
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + " \t\n\u3000" * 250_000 + "b"]
    rows = spark.createDataFrame([(k, 0, "assistant", text) for k, text in enumerate(texts)], SCHEMA)
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows, FOLDER), FOLDER).collect()}
    for k, text in enumerate(texts):
        assert (found[k].loss_chars, found[k].loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
