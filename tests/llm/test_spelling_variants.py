"""Spelling variants, against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tillscope.llm import spelling_variants
from tillscope.llm.spelling_variants import near_words, one_edit_pairs, spelling_variants as group_spellings, with_forms, word_counts


def one_edit(u: str, v: str) -> bool:
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v, strict=True)) == 1
    return any(v[:k] + v[k + 1 :] == u for k in range(len(v)))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=40))
def test_walk(words):
    words = sorted(words)
    expected = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])}
    found = list(one_edit_pairs(words))
    assert len(found) == len(set(found)) and set(found) == expected


def made_up_words(count: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return sorted({"".join(pick.choices("abcéz", k=pick.randint(1, 9))) for _ in range(count)})


def test_blocks_lose_no_pair(spark, monkeypatch):
    words = made_up_words(900, 1)
    table = spark.createDataFrame([(w,) for w in words], "word string")
    expected = sorted((u, v) for u in words for v in words if one_edit(u, v))
    assert sorted(map(tuple, near_words(table).collect())) == expected
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 5)  # nearly every block is compared in parts
    assert sorted(map(tuple, near_words(table).collect())) == expected


def test_forms_and_roots(spark):
    rows = [("colour", 5), ("colours", 25), ("coloures", 125), ("colourses", 9), ("colou", 25), ("single", 7), ("bolour", 4)]
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in with_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "colour": ("colou", "colou", 3, 25),  # a tie with colours: the first in order
        "colours": ("coloures", "coloures", 2, 125),
        "coloures": (None, "coloures", 2, None),
        "colourses": ("coloures", "coloures", 1, 125),
        "colou": (None, "colou", 1, None),
        "single": (None, "single", 0, None),
        "bolour": (None, "bolour", 1, None),
    }


def test_chains_end_at_their_root(spark):
    chain = [("a" * k, 5**k) for k in range(1, 13)]
    found = with_forms(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {"a" * 12}


def test_documents(spark):
    """Made-up texts with odd rows, against a plain count and a comparison of all pairs."""
    pick = random.Random(4)
    words = ["Straße", "strasse", "CAFÉS", "cafés", "letters", "lettered", "Letter's", "naïve", "naïves", "×÷words", "words12words"]
    texts = [None, "", "...", "Ÿ ſ İ"] + [" ".join(pick.choices(words, k=60)) for _ in range(80)]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(7, texts[7], 0), (None, texts[8], 0)]
    counts: Counter[str] = Counter()
    for k, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{k}:{run}".encode()) if k is not None else zlib.crc32(f"None:{run}".encode())
            counts[run if h % 19 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    assert {r.word: r.n for r in word_counts(docs, 19).collect()} == dict(counts)
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {r.word: r for r in group_spellings(docs, mistyped=19).collect()}
    assert set(found) == set(kept)
    for word, n in kept.items():
        near = [v for v in kept if one_edit(word, v)]
        best = min(near, key=lambda v: (-kept[v], v), default=None)
        form = best if best and kept[best] >= 5 * n else None
        row = found[word]
        assert (row.form, row.n, row.n_near, row.form_n) == (form, n, len(near), kept.get(form))
    assert group_spellings(docs.limit(0)).count() == 0
