"""The similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tillscope.llm import words
from tillscope.llm.ngram_join import _blocks, similar_documents


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, min(len(found), 1)))}


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return sorted((i, len(s), min(r[0] for r, h in zip(rows, group) if h == g)) for (i, _), s, g in zip(rows, sets, group))


def invented_texts():
    """Made-up word salad with copies that have a few words changed, and lines that many share."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(1, 5)))
    line = " ".join(word() for _ in range(14))
    texts = []
    for size in (6, 9, 12, 20, 31, 33, 60, 64, 130, 300):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(6):
                near = list(base)
                for _ in range(pick.randint(0, max(1, size // 20))):
                    near[pick.randrange(size)] = word()
                if pick.random() < 0.3:
                    near = near[: -max(1, size // 10)]
                texts.append(" ".join(near))
            texts.append(" ".join(base) + " " + line)
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\vTwo", "x" * 5000, "a b c d e f", "É é", "é é", line, line.upper()]
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_same_groups_as_all_pairs(spark):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, key string, size int").repartition(5)
    found = similar_documents(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 3), (3, 2, 3), (None, 0, None), (None, 2, 3)]


@pytest.mark.parametrize("lower", [False, True])
def test_word_fingerprints(monkeypatch, lower):
    monkeypatch.setattr(words, "CHUNK", 64)
    texts = ["Aa aa  b", None, "", "b\naa " * 40, "x" * 300 + " b", "Aa"]
    split = [(t or "").encode().lower().split() if lower else (t or "").encode().split() for t in texts]
    found = words.word_prints(texts, lower)
    assert [len(f) for f in found] == [len(s) for s in split]
    seen = {}
    for prints, parts in zip(found, split):
        for value, part in zip(prints.tolist(), parts):
            assert seen.setdefault(part, value) == value
    assert len(set(seen.values())) == len(seen)


def test_unrelated_sets_do_not_meet():
    """Of all pairs of random sets, fewer than 1 in 10,000 share a key, whatever their size."""
    random_sets = np.random.default_rng(4)
    for size in (1, 2, 3, 4, 5, 8, 12, 16, 31, 32, 33, 64, 100, 200, 400, 1000):
        keys = np.concatenate([np.unique(_blocks(random_sets.integers(0, 2**64, size, np.uint64), 80)) for _ in range(1000)])
        _, counts = np.unique(keys, return_counts=True) if len(keys) else (keys, np.zeros(1))
        assert (counts * (counts - 1) // 2).sum() < 50


def test_linked_sets_share_a_key():
    """Random sets at the threshold: as many shingles changed, added or missing as a link allows."""
    pick = np.random.default_rng(6)
    for _ in range(20_000):
        size = int(pick.integers(4, 90))
        base = pick.integers(0, 2**64, 2 * size, np.uint64)
        common = int(pick.integers(-(-4 * size // 5), size + 1))
        more = int(pick.integers(0, max(1, common * 5 // 4 - size + 1)))
        a, b = np.sort(base[:size]), np.sort(np.concatenate([base[:common], base[size : size + more]]))
        if 100 * common >= 80 * (size + more) and len(a) + len(b) > 2 * common:
            assert np.intersect1d(_blocks(a, 80), _blocks(b, 80)).size
