"""Mixing documents towards target weights of domains that are only known for some of them.

A classifier trained on the labelled documents gives every document a probability for each domain.
Each document then gets a rate (how often to use it) such that the expected tokens of every domain,
``sum(rate * tokens * probability)``, match the targets.  The rates solve a least-squares problem
that stays close to 1, under ``0 <= rate <= max_rate``: they depend on a document's probabilities
through one price per domain, and every step of the projected gradient is one aggregation that
returns a few sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables

FEATURES = 1 << 15
TRAINING_TEXTS = 6_000  # labelled documents the classifier is fitted on, at most
#: Shares of tokens wanted from clean, low-quality and toxic documents.
TARGETS = {"clean": 0.98, "low_quality": 0.015, "toxic": 0.005}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from the quality and toxicity marks; rows with neither are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).filter("domain is not null")


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``tokens`` (words of the whole text) and ``posterior`` (one probability per name).

    The classifier is a logistic regression on hashed words, fitted on at most
    :data:`TRAINING_TEXTS` labelled documents chosen by a hash of the id.  With labels of one domain
    only, that domain is certain; with none, all are equally likely.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    known = domains.groupBy("doc_id").agg(F.max("domain").alias("domain")).filter(F.col("domain").isin(names))
    picked = tables.stored(known.orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS), "labelled")
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    sample = docs.join(F.broadcast(picked), "doc_id").select(words.alias("words"), number.cast("double").alias("label"))
    sample = tables.stored(hashing.transform(sample).select("label", "features"), "training")
    present = sorted(int(r.label) for r in sample.select("label").distinct().collect())

    tokens = docs.withColumn("words", words).withColumn("tokens", F.size("words").cast("long"))
    if len(present) < 2:
        sure = [1.0 / len(names)] * len(names) if not present else [float(k == present[0]) for k in range(len(names))]
        return tokens.drop("words").withColumn("posterior", F.array(*map(F.lit, sure)))
    model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=25).fit(sample)
    scored = model.transform(hashing.transform(tokens)).withColumn("posterior", vector_to_array("probability"))
    scored = scored.drop("words", "features", "rawPrediction", "probability", "prediction")
    missing = len(names) - model.numClasses  # classes after the last one seen
    return scored.withColumn("posterior", F.concat("posterior", F.array(*[F.lit(0.0)] * missing))) if missing else scored


def _rate(prices: np.ndarray, max_rate: float) -> Column:
    """The rate of a document given the price of every domain."""
    cost = sum((F.element_at("posterior", k + 1) * float(p) for k, p in enumerate(prices)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), 1 - cost))


def fit_prices(scored: DataFrame, weights: np.ndarray, max_rate: float, steps: int = 12) -> np.ndarray:
    """Prices at which the expected tokens per domain match ``weights``.

    The total is what the domain with the largest weight can supply at ``max_rate``, at most all
    tokens; a scarcer domain gives what it has and does not hold back the others.  A step moves against the gap, scaled by the curvature of the documents whose
    rate is between its bounds.
    """
    count = len(weights)
    share = [F.element_at("posterior", k + 1) for k in range(count)]
    sums = lambda rate, free: [F.sum(F.col("tokens") * rate * s) for s in share] + [
        F.sum(F.when(free, F.col("tokens") * share[a] * share[b]).otherwise(0.0)) for a in range(count) for b in range(count)
    ]
    supply = np.array([v or 0.0 for v in scored.agg(*sums(F.lit(1.0), F.lit(True))).first()][:count])
    if not supply.sum():
        return np.zeros(count)
    main = weights.argmax()
    total = min(max_rate * supply[main] / weights[main], supply.sum()) or supply.sum()
    target = np.minimum(weights * total, max_rate * supply)
    prices = np.zeros(count)
    best, best_gap = prices, np.inf
    for _ in range(steps):
        rate = _rate(prices, max_rate)
        found = np.array([v or 0.0 for v in scored.agg(*sums(rate, (rate > 0) & (rate < max_rate) | F.lit(not prices.any()))).first()])
        gap = found[:count] - target
        size = np.abs(gap).sum() / supply.sum()
        if size < best_gap:
            best, best_gap = prices, size
        if size < 1e-3:
            break
        curvature = found[count:].reshape(count, count) + np.diag(supply + 1) * 0.02
        prices = prices + np.clip(np.linalg.solve(curvature, gap), -1, 1)
    return best


def mix_documents(
    docs: DataFrame, domains: DataFrame, targets: dict[str, float], max_rate: float = 1.0
) -> DataFrame:
    """Rate every document so that domains get their target share of tokens.

    ``domains`` has ``(doc_id, domain)`` for some documents.  Returns one row per row of ``docs``:
    ``doc_id``, ``tokens``, ``posterior`` (in the order of ``targets``), ``rate`` and ``copies``, the
    whole number of times to use it: the rate rounded up or down by a hash of the id, so that the
    expectation is the rate.  Texts that are null or blank have no tokens and rate by their
    probabilities alone.  Rows that repeat an id are rated alike if their texts are equal.
    """
    names = list(targets)
    weights = np.array([targets[n] for n in names], float)
    scored = domain_posteriors(docs.select("doc_id", "text"), domains, names)
    scored = tables.stored(scored.select("doc_id", "tokens", "posterior"), "posteriors")
    prices = fit_prices(scored, weights / weights.sum(), max_rate)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return scored.withColumn("rate", _rate(prices, max_rate)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixture_shares(rated: DataFrame, targets: dict[str, float]) -> DataFrame:
    """How far the result of :func:`mix_documents` meets the targets: ``domain, target, available, expected``.

    ``available`` is the domain's share of all tokens, ``expected`` its share at the fitted rates.  A domain
    with fewer tokens than its target asks for stays below it.
    """
    names = list(targets)
    sums = [F.sum(F.col("tokens") * r * F.element_at("posterior", k + 1)) for r in (F.lit(1.0), F.col("rate")) for k in range(len(names))]
    totals = rated.agg(F.array(*sums).alias("sums"), F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("rate")).alias("used"))
    rows = [
        F.struct(
            F.lit(name).alias("domain"),
            F.lit(targets[name] / sum(targets.values())).alias("target"),
            F.try_divide(F.element_at("sums", k + 1), "all").alias("available"),
            F.try_divide(F.element_at("sums", len(names) + k + 1), "used").alias("expected"),
        )
        for k, name in enumerate(names)
    ]
    return totals.select(F.inline(F.array(*rows)))


def run_mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the whole ``documents`` table towards :data:`TARGETS`."""
    domains = labelled_domains(tables.documents(spark, data_dir, "labels"))
    return mix_documents(tables.documents(spark, data_dir), domains, TARGETS)
