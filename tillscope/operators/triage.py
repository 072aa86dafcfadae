"""Ranking undecided fraud alerts by what analysts decided on earlier ones.

A logistic regression learns from the decided alerts how price, amount, hour and customer of a sale
go with fraud.  Only alerts are measured, which are few; sums over all sales (the busiest customers)
and the catalog are aggregated before they meet them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators import cases, fraud
from tillscope.sources.tables import shared_folder

HOURS = 3  # hours of the day that are judged together
SCORE_DIGITS = 6  # sums of doubles differ in later digits from run to run


def _log(value: Column, low: float, high: float) -> Column:
    """Logarithm of ``value`` held between two bounds; 0 if it is missing or NaN."""
    return F.coalesce(F.when(~F.isnan(value), F.log(F.greatest(F.lit(low), F.least(F.lit(high), value)))), F.lit(0.0))


def _yes(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def signals(alerts: DataFrame, tx: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``signals``, numbers that tell frauds from honest sales, to every alert.

    They are never null or NaN: the amount against the catalog's price, whether it exceeds that price
    or no price is known, unit price, quantity, deviation from the usual amount, how many sales the
    customer has, and the time of day.  A product listed with several prices counts with its highest.
    """
    prices = products.filter("price > 0 and not isnan(price)").groupBy("product_id").agg(F.max("price").alias("_price"))
    sales = tx.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("_sales"))
    amount, quantity = F.col("amount"), F.col("quantity").cast("double")
    listed = F.try_divide(amount, F.col("_price") * quantity)
    numbers = [
        _log(listed, 0.2, 20.0),
        _yes(~F.isnan(listed) & (listed > 1.001)),
        _yes(F.col("_price").isNull()),
        _log(F.try_divide(amount, quantity), 1.0, 1e5),
        _log(quantity, 1.0, 100.0),
        _log(F.col("deviation") + 1, 1.0, 100.0),
        _log(F.col("_sales"), 1.0, 1e12),
        *(_yes(F.floor(F.hour("transaction_date") / HOURS) == part) for part in range(24 // HOURS)),
    ]
    joined = alerts.join(prices, "product_id", "left").join(sales, "customer_id", "left")
    return joined.withColumn("signals", F.array(*numbers)).drop("_price", "_sales")


def _probability(model: LogisticRegressionModel) -> Column:
    """What ``model`` says of an alert's ``signals``, as a plain expression, which any executor can be sent."""
    weighted = (F.element_at("signals", k) * float(weight) for k, weight in enumerate(model.coefficients, 1))
    return 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))


def alert_triage(
    tx: DataFrame, products: DataFrame, decisions: DataFrame, cutoff: dt.datetime, k: float = fraud.DEFAULT_K
) -> DataFrame:
    """Alerts without a verdict before ``cutoff``, the likeliest frauds first.

    Learns from verdicts given before ``cutoff`` only.  ``fraud_score`` lies between 0 and 1; it is 0.5
    for all alerts while the verdicts known are not of both kinds.
    """
    shared_folder(tx.sparkSession)
    known = cases.verdicts(decisions.filter(F.col("decided_at") < F.lit(cutoff).cast("timestamp_ntz")))
    alerts = signals(cases.flagged_cases(tx, k), tx, products).join(known, "alert_id", "left")
    alerts = alerts.select(
        "alert_id", "transaction_id", "customer_id", "amount", F.col("fraud_risk").alias("risk_level"), "verdict",
        "signals", array_to_vector("signals").alias("features"),
    ).checkpoint()
    decided = alerts.filter("verdict is not null").select("features", (F.col("verdict") == "fraud").cast("double").alias("label"))
    waiting = alerts.filter("verdict is null")
    if decided.select("label").distinct().count() < 2:
        scored = waiting.withColumn("fraud_score", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.003, maxIter=50).fit(decided)
        scored = waiting.withColumn("fraud_score", F.round(_probability(model), SCORE_DIGITS))
    columns = ["alert_id", "transaction_id", "customer_id", "amount", "risk_level", "fraud_score"]
    return scored.select(columns).orderBy(F.desc("fraud_score"), "alert_id")
