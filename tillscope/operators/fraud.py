"""Fraud screening: statistical outliers, the risk rule and repeated charges.

The outlier model is the mean and sample standard deviation of all usable amounts.  It is a
one-row global aggregate joined back to the rows, so the whole screen is one lazy plan: the
model row is computed by a partial/final aggregate and broadcast (one row, a proven size bound),
and no value is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.functions import rules
from tillscope.operators.bursts import keep_repeated_keys, with_neighbour_times
from tillscope.sources.schemas import TRANSACTION_COLUMNS

DEFAULT_K = 3.0

SCORE_COLUMNS = ("deviation", "is_outlier", "amount_category", "fraud_risk")


def _usable_amount() -> Column:
    a = F.col("amount")
    return F.when(~F.isnan(a), a)


def amount_model(rows: DataFrame) -> DataFrame:
    """One row ``(mu, sigma)``: mean and sample deviation of amounts that are not null or NaN."""
    return rows.agg(
        F.avg(_usable_amount()).alias("mu"), F.stddev_samp(_usable_amount()).alias("sigma")
    )


def with_model(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the one-row model as ``_mu`` and ``_sigma``, and ``deviation``: ``|amount - mu| / sigma``, null for
    a missing or NaN amount and when sigma is null or 0."""
    m = model.select(F.col("mu").alias("_mu"), F.col("sigma").alias("_sigma"))
    # The model is exactly one row; broadcasting it is a bounded nested-loop pairing.
    return rows.join(F.broadcast(m), how="cross").withColumn("deviation", _deviation())


def _deviation() -> Column:
    a = F.col("amount")
    return F.when(~F.isnan(a), F.try_divide(F.abs(a - F.col("_mu")), F.col("_sigma")))


def outlier(k: float) -> Column:
    """Whether a row of :func:`with_model` lies more than ``k`` deviations from the mean: strict, and
    false whenever the deviation is null."""
    if k is None or k < 0:
        raise ValueError("k must be a non-negative number")
    a, mu, far = F.col("amount"), F.col("_mu"), F.lit(float(k)) * F.col("_sigma")
    return F.col("deviation").isNotNull() & F.coalesce((a < mu - far) | (a > mu + far), F.lit(False))


def score(rows: DataFrame, model: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Add deviation, is_outlier, amount_category and fraud_risk using a one-row model; see
    :func:`with_model` and :func:`outlier`."""
    return score_by_row_model(with_model(rows, model), k).drop("_mu", "_sigma")


def score_by_row_model(rows: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Add the four score columns to rows that carry their own model in ``_mu`` and ``_sigma``."""
    a = F.col("amount")
    return (
        rows.withColumn("deviation", _deviation())
        .withColumn("is_outlier", outlier(k))
        .withColumn("amount_category", rules.amount_band(a))
        .withColumn("fraud_risk", rules.fraud_risk(a, F.col("quantity")))
    )


def is_flagged() -> Column:
    return F.col("is_outlier") | F.col("fraud_risk").isin(*rules.RISKY_LEVELS)


def screened(tx: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Every transaction with its four score columns, against the whole-table model."""
    return score(tx, amount_model(tx), k)


def suspicious_transactions(tx: DataFrame, k: float = DEFAULT_K, ordered: bool = True) -> DataFrame:
    """Rows that are amount outliers at ``k`` standard deviations or trip the risk rule."""
    flagged = screened(tx, k).filter(is_flagged()).select(*tx.columns, *SCORE_COLUMNS)
    if not ordered:
        return flagged
    return flagged.orderBy(
        F.col("deviation").desc_nulls_last(), F.col("transaction_id").asc_nulls_first()
    )


def _risk_level_counts() -> list[Column]:
    return [
        F.count_if(F.col("fraud_risk") == F.lit(level)).alias(f"_n{i}")
        for i, level in enumerate(rules.RISK_LEVELS_SORTED)
    ]


def _sorted_levels_from_counts() -> Column:
    """The ascending list of risk labels with repeats, rebuilt from per-label counts."""
    parts = [
        F.array_repeat(F.lit(level), F.col(f"_n{i}").cast("int"))
        for i, level in enumerate(rules.RISK_LEVELS_SORTED)
    ]
    return F.flatten(F.array(*parts))


def fraud_by_customer(tx: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Per customer id (null a group): count, amounts, worst deviation and the sorted list of
    risk labels seen.

    The label list is rebuilt from per-label counts, so the aggregation is fully partial: a hot
    customer never ships its rows, only four counters per task.
    """
    flagged = suspicious_transactions(tx, k, ordered=False)
    return (
        flagged.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("suspicious_count"),
            F.sum("amount").alias("total_suspicious_amount"),
            F.avg("amount").alias("avg_suspicious_amount"),
            F.max("deviation").alias("max_deviation"),
            *_risk_level_counts(),
        )
        .select(
            "customer_id",
            "suspicious_count",
            "total_suspicious_amount",
            "avg_suspicious_amount",
            "max_deviation",
            _sorted_levels_from_counts().alias("risk_levels"),
        )
        .orderBy(F.col("suspicious_count").desc(), F.col("customer_id").asc_nulls_first())
    )


def fraud_by_product(tx: DataFrame, products: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Per known product: flagged row count, flagged amount and average deviation."""
    flagged = suspicious_transactions(tx, k, ordered=False)
    return (
        flagged.join(products.select("product_id", "product_name", "category"), on="product_id")
        .groupBy("product_id", "product_name", "category")
        .agg(
            F.count(F.lit(1)).alias("fraud_count"),
            F.sum("amount").alias("total_fraud_amount"),
            F.avg("deviation").alias("avg_deviation"),
        )
        .orderBy(
            F.col("fraud_count").desc(),
            "product_id",
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
    )


def fraud_statistics(tx: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """One row: totals, flagged count, rate in percent, flagged rows per risk label (labels that
    occur) and flagged amounts.  One conditional aggregate over the scored rows."""
    scored = screened(tx, k).withColumn("_flag", is_flagged())
    flagged_risk = F.when(F.col("_flag"), F.col("fraud_risk"))
    counts = [
        F.count_if(flagged_risk == F.lit(level)).alias(f"_n{i}")
        for i, level in enumerate(rules.RISK_LEVELS_SORTED)
    ]
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("_flag")).alias("suspicious_transactions"),
        F.sum(F.when(F.col("_flag"), F.col("amount"))).alias("total_suspicious_amount"),
        F.avg(F.when(F.col("_flag"), F.col("amount"))).alias("avg_suspicious_amount"),
        *counts,
    )
    level_map = F.map_filter(
        F.map_from_arrays(
            F.array(*[F.lit(level) for level in rules.RISK_LEVELS_SORTED]),
            F.array(*[F.col(f"_n{i}") for i in range(len(rules.RISK_LEVELS_SORTED))]),
        ),
        lambda _k, v: v > 0,
    )
    return agg.select(
        "total_transactions",
        "suspicious_transactions",
        F.try_divide(
            F.col("suspicious_transactions") * F.lit(100.0), F.col("total_transactions")
        ).alias("fraud_rate"),
        level_map.alias("risk_level_counts"),
        "total_suspicious_amount",
        "avg_suspicious_amount",
    )


def fraud_by_region(tx: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Share of flagged rows per sale region (null a group), highest share first."""
    scored = screened(tx, k)
    return (
        scored.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(is_flagged()).alias("suspicious_transactions"),
        )
        .withColumn(
            "suspicious_pct",
            F.try_divide(F.col("suspicious_transactions") * F.lit(100.0), F.col("total_transactions")),
        )
        .orderBy(F.col("suspicious_pct").desc(), F.col("region").asc_nulls_first())
    )


def duplicate_transactions(tx: DataFrame, within: dt.timedelta | None = None) -> DataFrame:
    """Groups of sales repeating customer, product and amount (null and NaN are values).

    Returns groups with more than one row, each with the (date, id) pairs of all its rows sorted
    by date then id, nulls first.  With ``within``, only rows that have another row of the group
    at most that far away in time take part (neighbours are found per key and hour chunk, so a
    hot key is spread over many tasks).
    """
    keys = ["customer_id", "product_id", "amount"]
    rows = tx.select(*keys, "transaction_date", "transaction_id")
    # Pairs are collected only for keys that repeat, not for every (mostly single) key.
    rows = keep_repeated_keys(rows, keys)
    if within is not None:
        gap_us = int(within / dt.timedelta(microseconds=1))
        dated = with_neighbour_times(rows.filter(F.col("transaction_date").isNotNull()), keys)
        near = ((F.col("_t") - F.col("_prev_t")) <= F.lit(gap_us)) | (
            (F.col("_next_t") - F.col("_t")) <= F.lit(gap_us)
        )
        rows = dated.filter(F.coalesce(near, F.lit(False))).select(*rows.columns)
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            F.sort_array(F.collect_list(F.struct("transaction_date", "transaction_id"))).alias(
                "occurrences"
            ),
        )
        .filter(F.col("occurrence_count") > 1)
        .orderBy(
            F.col("occurrence_count").desc(),
            *[F.col(c).asc_nulls_first() for c in keys],
        )
    )


def fraud_screen_new_rows(
    tx: DataFrame, cutoff: L.TimeLike, k: float = DEFAULT_K
) -> DataFrame:
    """Fit the amount model on rows before ``cutoff`` and screen only rows at or after it.

    No history means a null model: no outliers, while the risk rule still flags rows.
    """
    c = L.ts(cutoff)
    history = tx.filter(F.col("transaction_date") < c)
    model = amount_model(history)
    fresh = tx.filter(F.col("transaction_date") >= c)
    m = model.select(F.col("mu").alias("_m_mu"), F.col("sigma").alias("_m_sigma"))
    scored = score(fresh, model, k).filter(is_flagged())
    return scored.join(F.broadcast(m), how="cross").select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
        "transaction_date",
        *SCORE_COLUMNS,
        F.col("_m_mu").alias("mu"),
        F.col("_m_sigma").alias("sigma"),
    )


def customer_profile(tx: DataFrame, customers: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """One row per customer id of the register: spend, activity window, email validity and the
    number of flagged sales.

    Sales are scored and aggregated per customer in one pass before the join (the guest account
    collapses to one row per task), so the join sees at most one row per customer id.
    """
    people = customers.groupBy("customer_id").agg(
        F.min(F.struct("name", "email")).alias("_who"),
        F.bool_or(rules.email_valid(F.col("email"))).alias("email_valid"),
    )
    activity = screened(tx, k).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count_if(is_flagged()).alias("suspicious_count"),
    )
    return (
        people.join(activity, on="customer_id", how="left")
        .select(
            "customer_id",
            F.col("_who.name").alias("name"),
            F.col("_who.email").alias("email"),
            "email_valid",
            F.when(F.col("transaction_count").isNull(), F.lit(0.0))
            .otherwise(F.col("total_spent"))
            .alias("total_spent"),
            F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
            "first_purchase",
            "last_purchase",
            F.coalesce(F.col("suspicious_count"), F.lit(0)).cast("bigint").alias("suspicious_count"),
        )
        .orderBy("customer_id")
    )


RETRY_SUFFIX = "-R"


def retry_chains(tx: DataFrame) -> DataFrame:
    """Each client retry (id ending in ``-R``) next to the transaction it retries.

    The original is the earliest row (by event time, nulls last) with the id minus the suffix,
    reduced to one row per id by a map-side ``min_by`` before the join, so a retry yields one
    row however many copies its original has.  ``same_charge`` tells whether customer, product
    and amount repeat (null-safe), ``both_charged`` whether both amounts are positive, and
    ``minutes_after`` how long after the original the retry happened.  Retries whose original
    is missing keep null original columns.
    """
    is_retry = F.col("transaction_id").endswith(RETRY_SUFFIX)
    base = F.expr(f"substring(transaction_id, 1, length(transaction_id) - {len(RETRY_SUFFIX)})")
    retries = tx.filter(is_retry).select(
        F.col("transaction_id").alias("retry_id"),
        base.alias("original_id"),
        "customer_id",
        "product_id",
        "amount",
        F.col("transaction_date").alias("retry_date"),
    )
    earliest = F.struct(
        F.col("transaction_date").isNull(), "transaction_date", "customer_id", "product_id", "amount"
    )
    originals = (
        tx.filter(~is_retry)
        .groupBy(F.col("transaction_id").alias("original_id"))
        .agg(
            F.min_by(
                F.struct(
                    F.col("transaction_date").alias("original_date"),
                    F.col("customer_id").alias("original_customer"),
                    F.col("product_id").alias("original_product"),
                    F.col("amount").alias("original_amount"),
                    F.lit(True).alias("_found"),
                ),
                earliest,
            ).alias("_o")
        )
        .select("original_id", "_o.*")
    )
    joined = retries.join(originals, on="original_id", how="left")
    minutes = (L.epoch_micros("retry_date") - L.epoch_micros("original_date")) / F.lit(60_000_000.0)
    same = (
        F.col("customer_id").eqNullSafe(F.col("original_customer"))
        & F.col("product_id").eqNullSafe(F.col("original_product"))
        & F.col("amount").eqNullSafe(F.col("original_amount"))
    )
    return joined.select(
        "retry_id",
        "original_id",
        "customer_id",
        "product_id",
        "amount",
        "retry_date",
        "original_date",
        "original_amount",
        minutes.alias("minutes_after"),
        F.when(F.col("_found").isNull(), F.lit(None))
        .otherwise(same)
        .cast("boolean")
        .alias("same_charge"),
        F.coalesce((F.col("amount") > 0) & (F.col("original_amount") > 0), F.lit(False)).alias(
            "both_charged"
        ),
    )


def refund_rate_by_product(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: sale rows, refund rows (negative amount), refund share in percent
    and refunded amount, highest share first."""
    refunds = F.col("amount") < 0
    return (
        tx.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(refunds).alias("refund_rows"),
            F.coalesce(-F.sum(F.when(refunds, F.col("amount"))), F.lit(0.0)).alias("refunded_amount"),
        )
        .join(products.groupBy("product_id", "product_name", "category").agg(F.count(F.lit(1)).alias("_copies")), "product_id")
        .withColumns({c: F.col(c) * F.col("_copies") for c in ("rows", "refund_rows", "refunded_amount")})
        .withColumn("refund_pct", F.col("refund_rows") * F.lit(100.0) / F.col("rows"))
        .select("product_id", "product_name", "category", "rows", "refund_rows", "refund_pct", "refunded_amount")
        .orderBy(
            F.col("refund_pct").desc(),
            "product_id",
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
    )
