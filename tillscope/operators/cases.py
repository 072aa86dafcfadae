"""Fraud cases and analysts' decisions on them.

A case is one distinct received row.  Its id is the transaction id, ``#`` and the row's number among the
distinct rows received under that transaction id, in order of arrival; rows received later never change
it.  Decisions name single cases, so one version of a sale can be fraud and another legitimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import rules
from tillscope.operators import fraud

VERDICTS = ("fraud", "legitimate")
THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)


def cases(tx: DataFrame) -> DataFrame:
    """The distinct rows of ``tx``, each with its case id as ``alert_id``."""
    others = [c for c in tx.columns if c not in ("transaction_id", "received_at")]
    order = [F.col(c).asc_nulls_first() for c in ("received_at", *others)]
    version = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order))
    return tx.distinct().withColumn("alert_id", F.concat("transaction_id", F.lit("#"), version.cast("string")))


def _verdict() -> Column:
    """The decision's verdict, ASCII case and surrounding control characters and spaces aside."""
    plain = F.regexp_replace("verdict", r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    plain = F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(plain.isin(*VERDICTS), plain)


def verdicts(decisions: DataFrame) -> DataFrame:
    """Per decided case: its latest verdict, null if nobody said fraud or legitimate."""
    said = decisions.withColumn("verdict", _verdict())
    moment = F.when(F.col("verdict").isNotNull(), F.struct("decided_at", "decision_id"))
    return said.groupBy("alert_id").agg(F.max_by("verdict", moment).alias("verdict"))


def flagged_cases(tx: DataFrame, k: float = fraud.DEFAULT_K) -> DataFrame:
    """Every fraud alert: the cases that are flagged, with their case id and score columns.

    The outlier model covers all rows.  Only transaction ids with a flagged row are numbered, so the
    sort is over few rows.
    """
    model = fraud.amount_model(tx)
    flagged = fraud.score(tx, model, k).filter(fraud.is_flagged())
    numbered = cases(tx.join(flagged.select("transaction_id").distinct(), "transaction_id", "left_semi"))
    return fraud.score(numbered, model, k).filter(fraud.is_flagged())


def alert_cases(tx: DataFrame, decisions: DataFrame, k: float = fraud.DEFAULT_K) -> DataFrame:
    """Every fraud alert with its case id, whether it was decided on, and its current verdict."""
    decided = verdicts(decisions).withColumn("reviewed", F.lit(True))
    return flagged_cases(tx, k).join(decided, "alert_id", "left").select(
        "alert_id", "transaction_id", "customer_id", "amount", F.col("fraud_risk").alias("risk_level"),
        F.coalesce("reviewed", F.lit(False)).alias("reviewed"), "verdict",
    )


def rule_backtest(tx: DataFrame, decisions: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """How each fraud rule fares against the verdicts: one row per outlier threshold and risk level.

    All rules are counted in one pass over the cases; precision and recall are null where nothing was
    decided.
    """
    scored = fraud.with_model(cases(tx), fraud.amount_model(tx))
    risk = rules.fraud_risk(F.col("amount"), F.col("quantity"))
    tests = {f"k={k}": fraud.outlier(k) for k in thresholds} | {level: risk == level for level in rules.RISKY_LEVELS}
    judged = scored.join(verdicts(decisions), "alert_id", "left")
    fraudulent, legitimate = (F.coalesce(F.col("verdict") == v, F.lit(False)) for v in VERDICTS)
    counts = judged.agg(
        F.count_if(fraudulent).alias("all_fraud"),
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("rule"),
                    F.count_if(test).alias("flagged"),
                    F.count_if(test & fraudulent).alias("fraud"),
                    F.count_if(test & legitimate).alias("legitimate"),
                )
                for name, test in tests.items()
            )
        ).alias("rules"),
    )
    return counts.select("all_fraud", F.inline("rules")).select(
        "rule", "flagged", "fraud", "legitimate",
        F.try_divide("fraud", F.col("fraud") + F.col("legitimate")).alias("precision"),
        F.try_divide("fraud", "all_fraud").alias("recall"),
    )
