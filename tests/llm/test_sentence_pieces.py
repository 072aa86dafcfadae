"""SentencePiece encoding: the same ids and texts as the library, for every kind of text."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillscope.llm.sentence_pieces import MODEL, Pieces, encode_texts, pieces, run_encode_documents


def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("  aehinrst.,'<>/s\n\t▁éß你😀\u0000　", max_size=60)))
def test_ids_of_any_text(text):
    text = text.encode("utf-8", "ignore").decode()
    assert pieces(model()).encode(text) == pieces(model()).library.encode(text)


@pytest.mark.parametrize("unit", [" ", "\n", "a", "ab ", "▁"])
def test_very_long_texts(unit):
    text = unit * (200_000 // len(unit))
    assert pieces(model()).encode(text) == pieces(model()).library.encode(text)


def test_merges_follow_scores_then_places():
    """A tiny vocabulary made up for the test: ``bc`` beats ``ab``, and ``aa`` merges from the left."""
    vocabulary = pieces(model())
    small = Pieces.__new__(Pieces)
    small.ids = {name: k for k, name in enumerate(["a", "b", "c", "bc", "ab", "aa", "abc"])}
    small.costs = {name: float(k) for name, k in small.ids.items()}
    small.bytes = list(range(1000, 1256))
    spelled = lambda segment: [list(small.ids)[k] for k in small.merge(segment)]
    assert spelled("abcab") == ["abc", "ab"]
    assert spelled("aaaaa") == ["aa", "aa", "a"]
    assert small.merge("a?") == [0, 1000 + ord("?")]
    for text in ("abcab" * 3, "aabbcc" * 5, "bcaabcaaa"):
        assert small._merged(text) == small._merged_long(text)


def test_other_ids_than_the_library_are_an_error():
    vocabulary = Pieces(model())
    vocabulary.encode("the cat\n sat▁  here")
    vocabulary.check()
    vocabulary.costs = {name: -cost for name, cost in vocabulary.costs.items()}
    vocabulary.encode("understanding")
    with pytest.raises(ValueError, match="understanding"):
        vocabulary.check()


def test_table(spark):
    """Odd rows: null, empty and blank texts, repeated and null ids, columns named like the results."""
    rows = [(1, "the  cat\n", 0), (1, "the  cat\n", 0), (2, None, 0), (3, "", 0), (None, " ", 0), (4, "a▁b 漢\u0007", 0)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), model()).collect()
    library = pieces(model()).library
    expected = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), model()).count() == 0


def test_digests(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.doc_id: r for r in run_encode_documents(spark, folder).collect()}
    library = pieces(model()).library
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "")
        row = found[doc.doc_id]
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
