"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules drop very short and very repetitive texts.  For the rest, all measures of a text
get cutoffs together, per stratum (language by default).  How much a single cutoff is worth is
judged by the labelled bad documents it finds for its share of all documents.  Cutoffs worth at
least some value form one joint rule, and lowering that value makes the rule stricter.  A joint rule
is admissible only if labelled good documents prove that it wrongly rejects few of them: with ``k``
of ``n`` good documents rejected, the exact binomial probability of seeing ``k`` or fewer, were the
true rate above the allowance, must stay under the error level.  The order of the rules does not
depend on which documents are labelled good, and the tests go from the mildest rule to the strictest
and stop at the first failure, so the level is divided by the number of strata only.  Among
admissible rules the one that best separates good from bad labelled documents is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.llm.words import windows, word_prints

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Larger is worse.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words / 100",
    "short_words": "n_words / word_chars",
}
GOOD_WEIGHT = 10  # a good document wrongly rejected counts as much as ten bad ones found


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds :data:`COUNTS` of the whole ``text`` and drops the text; null has no words."""
    kept = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.sliced(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            rows = []
            for text, words in zip(texts, word_prints(texts), strict=True):
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                repeated = 0
                if len(words) >= 3:
                    _, which, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
                    again = np.zeros(len(words), bool)
                    at = np.flatnonzero(times[which] > 1)
                    for k in range(3):
                        again[at + k] = True
                    repeated = int(again.sum())
                rows.append(
                    (
                        len(words),
                        len(text) - sum(text.count(s) for s in SPACES),
                        sum(text.count(s) for s in SYMBOLS),
                        len(lines) - len(set(lines)),
                        repeated,
                    )
                )
            counts = np.array(rows, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c) for c in counts.T.copy())], [*kept, *COUNTS])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return tables.map_texts(docs, count, ", ".join([*types, *(f"{c} long" for c in COUNTS)]))


def binomial_tail(k: int, n: int, rate: float) -> float:
    """Probability of ``k`` or fewer hits in ``n`` trials, by the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - rate
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta(b, a, rate)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function by its continued fraction."""
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny, c, d = 1e-300, 1.0, 1 / (1 - (a + b) * x / (a + 1))
    out = d
    for m in range(1, 10_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            out *= c * d
        if abs(c * d - 1) < 1e-13:
            break
    return front * out


def cutoff_worth(bins: DataFrame) -> DataFrame:
    """``(stratum, measure, bin, worth)`` from the counts ``n`` and ``bad`` of every bin.

    A cutoff's worth is the share of bad documents at or above it, one standard deviation less,
    relative to the share of all documents there.  A value is worth the best cutoff that rejects it.
    """
    whole = Window.partitionBy("stratum", "measure")
    above = whole.orderBy(F.desc("bin"))
    tails = bins.select(
        "stratum", "measure", "bin",
        F.sum("n").over(above).alias("n_out"), F.sum("bad").over(above).alias("bad_out"),
        F.sum("n").over(whole).alias("n"), F.sum("bad").over(whole).alias("bad"),
    )
    worth = F.expr("(bad_out - sqrt(bad_out)) / greatest(bad, 1) / (n_out / n)")
    return tails.select("stratum", "measure", "bin", F.max(worth).over(whole.orderBy("bin")).alias("worth"))


def certified_worth(labelled: DataFrame, max_false_rejection: float, error_level: float) -> DataFrame:
    """``(stratum, least)`` from ``(stratum, good, worth)`` of labelled documents.

    Reject documents worth ``least`` or more.  Only counts per stratum and worth are compared.
    """
    levels = labelled.groupBy("stratum", "worth").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    whole = Window.partitionBy("stratum")
    above = whole.orderBy(F.desc("worth"))
    levels = levels.select(
        "stratum", "worth",
        F.sum("good").over(above).alias("good_out"), F.sum("bad").over(above).alias("bad_out"),
        F.sum("good").over(whole).alias("n_good"), F.sum("bad").over(whole).alias("n_bad"),
    )
    level = error_level / max(1, labelled.select("stratum").distinct().count())

    @F.pandas_udf("boolean")
    def admissible(k: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([m > 0 and binomial_tail(int(j), int(m), max_false_rejection) <= level for j, m in zip(k, n, strict=True)])

    gain = F.expr(f"bad_out / greatest(n_bad, 1) - {GOOD_WEIGHT} * good_out / greatest(n_good, 1)")
    return (
        levels.filter(admissible("good_out", "n_good"))
        .withColumn("gain", gain)
        .filter("gain > 0")
        .groupBy("stratum")
        .agg(F.max_by("worth", F.struct("gain", "worth")).alias("least"))
    )


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.02,
    error_level: float = 0.05,
) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).  With probability
    ``1 - error_level`` the certified cutoffs reject at most ``max_false_rejection`` of the good
    documents of every stratum that pass the base rules.  A stratum with too few labelled documents
    keeps all of those.  A null stratum is a stratum.  Null and blank texts have no words and fail
    the base rules.  Returns one row per row of ``docs``.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    counts = tables.stored(text_counts(docs), "counts")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = counts.withColumn("base_failed", failed)
    # a measure's bins grow by an eighth of a doubling, fixed before any label is seen
    bins = F.array(*(F.struct(F.lit(m).alias("measure"), F.floor(8 * F.log2(1 + 100 * F.expr(e))).alias("bin")) for m, e in MEASURES.items()))

    marked = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    passed, keys = judged.filter("not base_failed"), ["stratum", "measure", "bin"]
    labelled = passed.join(marked, "doc_id").select(F.monotonically_increasing_id().alias("row"), "stratum", "good", bins.alias("bins"))
    long = tables.stored(labelled, "labelled").select("row", "stratum", "good", F.inline("bins"))
    bad = long.filter("not good").groupBy(keys).agg(F.count(F.lit(1)).alias("bad"))
    every = passed.select("stratum", F.inline(bins)).groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
    worth = tables.stored(cutoff_worth(every.join(bad, keys, "left").fillna(0, "bad")), "worth")
    rated = long.join(worth, keys).groupBy("row", "stratum", "good").agg(F.max("worth").alias("worth"))
    least = certified_worth(tables.stored(rated, "rated"), max_false_rejection, error_level)
    cutoffs = worth.join(least, "stratum").filter("worth >= least").groupBy("stratum", "measure").agg(F.min("bin").alias("cutoff"))
    cutoffs = tables.stored(cutoffs, "cutoffs")
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    over = F.exists(bins, lambda b: F.coalesce(b.bin >= F.element_at("cutoffs", b.measure), F.lit(False)))
    return judged.join(wide, "stratum", "left").select(
        "doc_id", *COUNTS, "base_failed", F.when(F.col("base_failed"), False).otherwise(~over).alias("kept")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table with cutoffs from ``labels``."""
    return quality_rules(tables.documents(spark, data_dir), tables.documents(spark, data_dir, "labels"))
