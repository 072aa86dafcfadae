"""Packing: every token once, little padding, ids as the tokenizers library gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillscope.llm.packing import OpenWindows, pack, pack_documents


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60))
def test_pack_holds_every_token_once(lengths):
    found = pack(np.array(lengths, np.int64), 16, 4)
    seen = sorted((k, t) for s in found for k, start, n in s for t in range(start, start + n))
    assert seen == [(k, t) for k, n in enumerate(lengths) for t in range(n)]
    assert all(0 < sum(p[2] for p in s) <= 16 for s in found)


def test_tightest_window():
    pick, windows, plain = random.Random(3), OpenWindows(40), []
    for step in range(3000):
        if pick.random() < 0.5:
            plain.append(room := pick.randint(1, 40))
            windows.put(step, room)
        else:
            need = pick.randint(1, 40)
            best = min((r for r in plain if r >= need), default=None)
            taken = windows.take(need)
            assert (taken and taken[1]) == best
            if best:
                plain.remove(best)


def test_documents(spark):
    """Made-up texts, with odd ones: null, empty, special strings, very long."""
    pick = random.Random(1)
    texts = [None, "", " ", "<|endoftext|> a", "ß é 漢字 🙂\n\n\tx  y", "a" * 9000, "it's 123 4567!!"]
    texts += [" ".join(pick.choices(["the", "tion", "ing", "über", "1,5", "\n"], k=pick.randint(1, 1500))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(2)
    rows = pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
        total += at
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding < 0.02 * total


def test_very_long_white_space(spark):
    """Texts of a million spaces, line feeds and mixed white space have the ids of ``tokenizers``."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + " \t\n\u3000" * 250_000 + "<|endoftext|>b"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).collect()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = [r for r in rows if r.doc_id == k]
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0
