"""Alignment of two tokenisations, against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillscope.llm.token_alignment import Rows, align_texts, align_with_counts, groups, links, overlap_links, product

COLUMNS = "n_a n_b n_groups n_links n_best count_sum groups_sha256".split()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=5), min_size=1, max_size=8), st.integers(1, 9), st.integers(1, 20))
def test_product(columns, width, block):
    a = np.zeros((len(columns), 5), int)
    for r, ones in enumerate(columns):
        a[r, ones] = 1
    b = np.arange(5 * width).reshape(5, width) % 3 == 0
    sparse = lambda m: Rows(np.concatenate([[0], m.sum(axis=1).cumsum()]), np.nonzero(m)[1], m.shape[1])
    found = np.zeros((len(columns), width), int)
    for r, c, value in product(sparse(a), sparse(b), block):
        found[r, c] += value
    assert (found == a @ b).all()
    back = sparse(a).transposed()
    assert (back.starts == sparse(a.T).starts).all() and (back.columns == sparse(a.T).columns).all()


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_links_by_byte_ranges(a_cuts, b_cuts):
    ranges = [list(zip([0, *sorted(cuts)], [*sorted(cuts), 30], strict=True)) for cuts in (a_cuts, b_cuts)]
    a, b = (np.array([end - start for start, end in side]) for side in ranges)
    shared = {(i, j): min(p[1], q[1]) - max(p[0], q[0]) for i, p in enumerate(ranges[0]) for j, q in enumerate(ranges[1])}
    found = {(int(i), int(j)): int(n) for part in overlap_links(a, b) for i, j, n in zip(*part, strict=True)}
    assert found == {pair: n for pair, n in shared.items() if n > 0}
    as_set = lambda kind: set(zip(*(side.tolist() for side in links(a, b, kind)), strict=True))
    assert as_set("overlap") == set(found)
    assert as_set("end") == {(i, j) for i, j in shared if ranges[0][i][1] == ranges[1][j][1]}
    a_groups, b_groups = groups(a, b)
    assert as_set("group") == {(i, j) for i, j in shared if a_groups[i] == b_groups[j]}
    assert as_set("end") <= as_set("overlap") <= as_set("group")


def plain(texts: dict) -> dict:
    """The digests by sets of byte offsets, with ids from the two libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    linked, cut, sizes = {}, {}, {}
    for name, text in texts.items():
        sides = ([], [])
        if text and "▁" not in text:
            encoded = left.encode(" " + text, add_special_tokens=False)
            spelled = [t.replace("Ġ", " ") for t in encoded.tokens]
            at = 0
            for k, token in zip(encoded.ids, spelled, strict=True):
                at += len(token)  # one character of a byte-level token stands for one byte
                sides[0].append((k, at))
            at = 0
            for k in right.encode(text):
                piece = right.id_to_piece(k)
                at += 1 if right.is_byte(k) else len(piece.replace("▁", " ").encode())
                sides[1].append((k, at))
        ends = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        sizes[name] = [len(sides[0]), len(sides[1]), len(ends)]
        linked[name] = [(a, b) for a, x in sides[0] for b, y in sides[1] if x == y]
        of_side = [defaultdict(list), defaultdict(list)]
        for side, tokens in zip(of_side, sides, strict=True):
            for k, end in tokens:
                side[next(e for e in ends if e >= end)].append(str(k))
        cut[name] = ";".join(",".join(of_side[0][e]) + "|" + ",".join(of_side[1][e]) for e in ends)
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    return {
        name: (*sizes[name], len(linked[name]), sum(counts[p] == highest[p[1]] for p in linked[name]), sum(counts[p] for p in linked[name]), digest(cut[name]))
        for name in texts
    }


def test_documents(spark):
    """Made-up texts, with odd ones: null, empty, blank, the space mark, bytes outside the vocabulary."""
    texts = [None, "", " ", "\n\n", "a▁b", "<|endoftext|> <s>", "漢字 🙂 \u0007\t x", "it's 123,456  units", "units of the unit", "ß" * 50, "é" * 3 + " " * 40]
    texts += [" ".join(["the", "nation", "über", "1,5", "understanding", "\n"][k % n] for k in range(90)) for n in range(1, 7)]
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, n_a int").repartition(3)
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in align_with_counts(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert found == plain(texts)


def test_repeated_rows_and_long_texts(spark):
    """A repeated row counts twice; a text of several blocks is aligned as a whole."""
    folder, text = os.environ["TOKENIZER_DIR"], "some words again and " * 80_000
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, text)], "doc_id long, text string")
    rows = align_with_counts(docs, folder).collect()
    short = [r for r in rows if r.doc_id == 1]
    assert len(rows) == 3 and short[0] == short[1] and short[0].count_sum > 80_000
    overlaps = align_texts(docs, folder, "overlap").collect()
    assert all(r.n_links >= r.n_groups > 0 for r in overlaps)
    assert align_with_counts(docs.limit(0), folder).count() == 0
