"""Text quality from compression against good and bad examples.

Two Zstandard dictionaries hold pieces of labelled good and bad texts.  A text that resembles the
bad examples compresses better with their dictionary.  Long texts are compressed in blocks, each with
the whole dictionary, since a text's own beginning would soon displace it.  The difference of the two compressed sizes,
taken relative to the text's length and to the compressed sizes, is turned into a probability by a
logistic fit on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables

LEVEL = 3
DICTIONARY_BYTES = 256_000
BLOCK_BYTES = 1_000  # by cross-validation outside the held-out fold; with 500, long texts differ less than short ones
PIECE_CHARS = 1_000
DICTIONARY_TEXTS = 400  # labelled texts per class that lend a piece to the dictionaries
CALIBRATION_TEXTS = 4_000  # labelled texts per class, at most, that the scale is fitted on


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


@functools.lru_cache(4)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    found = []
    for data in dictionaries:
        held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False))
    return found


def size_features(text: str | None, dictionaries: tuple[bytes, bytes]) -> list[float]:
    """Size difference (bad minus good) per byte and relative to both sizes, and the mean ratio."""
    data = (text or "").encode()
    blocks = [data[at : at + BLOCK_BYTES] for at in range(0, max(len(data), 1), BLOCK_BYTES)]
    good, bad = (sum(len(c.compress(block)) for block in blocks) for c in _compressors(dictionaries))
    length = max(len(data), 1)
    ratio = (good + bad) / 2 / length
    return [10 * (bad - good) / length, 10 * (bad - good) / (good + bad), min(ratio, 1.0), min(ratio, 1.0) ** 2]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 100) -> np.ndarray:
    """Newton fit of a logistic regression on scaled columns; the last weight is the intercept."""
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    w[:-1] /= scale
    w[-1] -= w[:-1] @ middle
    return w


def _features(docs: DataFrame, dictionaries: tuple[bytes, bytes], kept: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [size_features(t.as_py(), dictionaries) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(rows, pa.list_(pa.float64()))], [*kept, "features"])

    types = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept]
    return tables.map_texts(docs, measure, ", ".join([*types, "features array<double>"]))


def compression_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Learns only from documents whose id falls in folds 1 and up, and from a bounded sample of them
    (:data:`DICTIONARY_TEXTS`, :data:`CALIBRATION_TEXTS`), chosen by a hash of the id.  ``score`` is
    the probability of ``quality`` 1; a null text is scored as an empty one.  Without labelled
    examples of both classes every score is the share of good ones (0.5 without any).  Ids labelled
    more than once count as their lowest label.
    """
    docs = docs.select("doc_id", "text")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.filter(fold("doc_id", folds) != 0).withColumn("turn", F.xxhash64("doc_id"))
    picked = None
    for quality in (1, 0):
        some = known.filter(F.col("quality") == quality).orderBy("turn").limit(DICTIONARY_TEXTS + CALIBRATION_TEXTS)
        picked = some if picked is None else picked.union(some)
    picked = tables.stored(picked, "sample")  # bounded by the two limits
    sample = tables.stored(docs.join(F.broadcast(picked), "doc_id"), "sample-texts")

    start = F.pmod("turn", F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int") + 1
    # stored on their own: a sorted limit would collect the whole texts before cutting them
    cut = sample.filter(F.length("text") > 0).select("quality", "turn", F.substring("text", start, F.lit(PIECE_CHARS)).alias("piece"))
    cut = tables.stored(cut, "pieces")
    pieces: dict[int, bytes] = {}
    edges: dict[int, int] = {}
    for quality in (1, 0):
        rows = cut.filter(F.col("quality") == quality).orderBy("turn").limit(DICTIONARY_TEXTS).collect()
        data, used = [], 0
        for row in rows[: max(1, len(rows) // 2)] if len(rows) < DICTIONARY_TEXTS else rows:
            if used < DICTIONARY_BYTES:
                data.append(row.piece.encode())
                used += len(data[-1])
                edges[quality] = row.turn
        pieces[quality] = b"\n".join(data)
    out = ["doc_id", (fold("doc_id", folds) == 0).alias("held_out")]
    if not (pieces[0] and pieces[1]):
        share = sample.agg(F.avg("quality")).first()[0]
        score = F.lit(0.5 if share is None else float(share))
        return docs.select(*out, score.alias("score"), (score >= threshold).cast("int").alias("predicted"))

    dictionaries = (pieces[1], pieces[0])
    rest = sample.filter(F.when(F.col("quality") == 1, F.col("turn") > edges[1]).otherwise(F.col("turn") > edges[0]))
    fitted = _features(rest, dictionaries, ["quality"]).collect()  # four numbers for each sampled text
    shares = dict(known.groupBy("quality").count().collect())
    weights = np.array([0.0, 0.0, 0.0, 0.0, 0.0])
    if len({r.quality for r in fitted}) == 2:
        y = np.array([r.quality for r in fitted], float)
        weights = fit_logistic(np.array([r.features for r in fitted]), y)
        # the sample holds as many of both classes as it can; the scale is for the true shares
        weights[-1] += np.log(shares[1] / shares[0]) - np.log(y.sum() / (len(y) - y.sum()))
    terms = sum((F.element_at("features", k + 1) * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    scored = _features(docs, dictionaries, ["doc_id"]).select(*out, (1 / (1 + F.exp(-terms))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table, learning from ``labels``."""
    return compression_quality(tables.documents(spark, data_dir), tables.documents(spark, data_dir, "labels"))
