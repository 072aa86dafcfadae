"""Quality rules and the compression classifier."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from tillscope.llm.compression_quality import compression_quality, size_features
from tillscope.llm.quality_rules import COUNTS, binomial_tail, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def invented(count=900, seed=2):
    """Made-up texts; the bad ones are full of symbols."""
    pick, rows, labels = random.Random(seed), [], []
    for k in range(count):
        words = ["".join(pick.choices("etaoinshr", k=pick.randint(2, 8))) for _ in range(pick.randint(60, 160))]
        bad = k % 5 == 0
        rows.append((k, " ".join(w + "%%%" if bad and pick.random() < 0.7 else w for w in words), "en"))
        labels.append((k, int(not bad)))
    return rows, labels


ODD = [(9001, None, None), (9002, "", "en"), (9003, "a\n\na\n a\na", "en"), (9004, "x y z x y z x\v#*$%&|<>", None), (9005, "w" * 200_000, "de")]


def counts(text):
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


@pytest.mark.parametrize("k, n, rate", [(0, 10, 0.1), (3, 50, 0.02), (40, 900, 0.05), (7, 7, 0.3), (200, 1000, 0.22)])
def test_exact_binomial(k, n, rate):
    exact = math.fsum(math.comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1))
    assert binomial_tail(k, n, rate) == pytest.approx(exact, rel=1e-9)


def test_rules(spark):
    rows, labels = invented(4000)
    docs = spark.createDataFrame([(*r, 1) for r in rows + ODD], "doc_id long, text string, lang string, n_words int").repartition(3)
    marks = spark.createDataFrame([*labels[:3600], (1, 1), (9001, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules(docs, marks).collect()}
    assert len(found) == len(rows) + len(ODD)
    for k, text, _ in rows[::40] + ODD:
        assert tuple(found[k][c] for c in COUNTS) == counts(text or "")
    assert all(found[k].base_failed and not found[k].kept for k, *_ in ODD)
    assert not any(found[k].kept for k in range(0, 4000, 5))
    good = [found[k].kept for k in range(4000) if k % 5]
    assert sum(good) >= 0.98 * len(good)
    unlabelled = quality_rules(docs, marks.filter("false")).filter("not base_failed")
    assert unlabelled.filter("not kept").count() == 0


def test_rules_of_small_languages(spark):
    """Some 250 labelled good texts of a language are enough to reject its bad ones."""
    rows, labels = invented(1250)
    docs = spark.createDataFrame([(k, text, "abcd"[k // 5 % 4]) for k, text, _ in rows], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert not any(kept[k] for k, quality in labels if not quality)
    good = [kept[k] for k, quality in labels if quality]
    assert sum(good) >= 0.98 * len(good)


def test_compression_score(spark):
    rows, labels = invented()
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + ODD], "doc_id long, text string, lang string, score double").repartition(2)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r.doc_id: r for r in compression_quality(docs, marks).collect()}
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for k, r in found.items())
    held = [found[k].predicted == quality for k, quality in labels if found[k].held_out]
    assert sum(held) > 0.95 * len(held)
    assert {r.score for r in compression_quality(docs, marks.filter("false")).collect()} == {0.5}
    assert compression_quality(docs.filter("false"), marks).count() == 0


def test_held_out_labels_do_not_matter(spark):
    rows, labels = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    turned = [(k, 1 - quality if zlib.crc32(str(k).encode()) % 5 == 0 else quality) for k, quality in labels]
    one, other = (
        {r.doc_id: r.score for r in compression_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()}
        for marks in (labels, turned)
    )
    assert turned != labels and one == other and len(set(one.values())) > 100


def test_long_texts_are_judged_whole():
    """A text of any length differs as much between the dictionaries as its kind does in short texts."""
    rows, labels = invented(3000)
    good, bad = ([text for (_, text, _), (_, quality) in zip(rows, labels, strict=True) if quality == kind] for kind in (1, 0))
    dictionaries = tuple("\n".join(texts[:200]).encode() for texts in (good, bad))
    for texts in (good[200:], bad[200:]):
        short = sum(size_features(text, dictionaries)[0] for text in texts[:50]) / 50
        long = size_features("\n".join(texts * (3_000_000 // len("".join(texts)) + 1)), dictionaries)[0]
        assert long / short > 0.5
    # only the last tenth is bad
    mixed = "\n".join(good[200:]) * 2
    assert size_features(mixed + "\n".join(bad[200:]), dictionaries)[0] < size_features(mixed, dictionaries)[0]
