"""Cleaning transactions: the standard cleaner, the strict batch cleaner, fill and dead letters.

De-duplication keeps one row per ``transaction_id`` with a window ``row_number``: the shuffle is
keyed by transaction id, which is never a hot key (a handful of copies at most), so the window
partitions stay small however skewed customers or products are.  The kept copy is chosen by a
total order (earliest event, then every other column), so the result does not depend on the
physical order of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


KEY_FIELDS = ("transaction_id", "customer_id", "product_id", "amount")

REASON_MISSING = "missing_field"
REASON_AMOUNT = "bad_amount"
REASON_QUANTITY = "bad_quantity"
REASON_DUPLICATE = "duplicate"


def _survivor_order(columns: list[str]) -> list[Column]:
    """Earliest event first (nulls last), then the remaining columns ascending, nulls first."""
    rest = [c for c in columns if c not in ("transaction_id", "transaction_date")]
    return [F.col("transaction_date").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def keep_first_per_id(df: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the earliest event, ties broken by the other columns."""
    w = Window.partitionBy("transaction_id").orderBy(*_survivor_order(df.columns))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _standard_checks(df: DataFrame) -> tuple[Column, Column, Column]:
    missing = F.lit(False)
    for c in KEY_FIELDS:
        missing = missing | F.col(c).isNull()
    # Spark orders NaN above every number, so a NaN amount passes "amount > 0".
    bad_amount = ~(F.col("amount") > 0)
    bad_quantity = F.col("quantity").isNull() | ~(F.col("quantity") > 0)
    return missing, bad_amount, bad_quantity


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Standard cleaning: drop rows missing a key field or with a non-positive amount or
    quantity, then keep one row per transaction id."""
    missing, bad_amount, bad_quantity = _standard_checks(tx)
    valid = tx.filter(~missing & ~bad_amount & ~bad_quantity)
    return keep_first_per_id(valid)


def clean_strict(tx: DataFrame) -> DataFrame:
    """Strict cleaning of the batch load: drop rows with any null, keep one row per id, *then*
    keep positive amounts.  Quantity is not checked.  Because de-duplication comes first, an id
    whose kept copy has a non-positive amount disappears even if another copy was positive."""
    # Explicit null tests: ``na.drop`` would also drop NaN amounts, which must stay.
    complete = tx.filter(F.greatest(*[F.col(c).isNull() for c in tx.columns]) == F.lit(False))
    return keep_first_per_id(complete).filter(F.col("amount") > 0)


def rejected_transactions(tx: DataFrame) -> DataFrame:
    """Every row the standard cleaning removes, with the first rule it failed.

    Together with ``clean_transactions`` this partitions the input as a multiset.  One pass numbers
    the valid copies of every id in the order that cleaning keeps the first of; rows that already
    failed a rule are spread by their content, so a frequent or null id gathers nowhere.
    """
    missing, bad_amount, bad_quantity = _standard_checks(tx)
    first_reason = (
        F.when(missing, F.lit(REASON_MISSING))
        .when(bad_amount, F.lit(REASON_AMOUNT))
        .when(bad_quantity, F.lit(REASON_QUANTITY))
    )
    scored = tx.withColumn("reason", first_reason)
    failed = F.col("reason").isNotNull()
    group = [F.when(~failed, F.col("transaction_id")), F.when(failed, F.xxhash64(*tx.columns))]
    copies = Window.partitionBy(*group).orderBy(*_survivor_order(tx.columns))
    return (
        scored.withColumn("_copy", F.row_number().over(copies))
        .filter(failed | (F.col("_copy") > 1))
        .withColumn("reason", F.coalesce("reason", F.lit(REASON_DUPLICATE)))
        .drop("_copy")
    )


def fill_missing(tx: DataFrame) -> DataFrame:
    """Null or NaN amount becomes 0.0 and null quantity 0; everything else is unchanged."""
    amount = F.when(F.col("amount").isNull() | F.isnan("amount"), F.lit(0.0)).otherwise(
        F.col("amount")
    )
    quantity = F.coalesce(F.col("quantity"), F.lit(0))
    return tx.withColumns({"amount": amount, "quantity": quantity.cast("int")}).select(
        *tx.columns
    )


def cleaning_summary(tx: DataFrame, clean: DataFrame | None = None, sample: int = 10) -> DataFrame:
    """One row: original, clean and removed counts and up to ``sample`` clean ids.

    Standard cleaning keeps one row per valid id, so without ``clean`` both counts are one
    aggregate of ``tx``; the id sample is bounded by ``sample``.
    """
    if clean is None:
        missing, bad_amount, bad_quantity = _standard_checks(tx)
        valid = F.when(~missing & ~bad_amount & ~bad_quantity, F.col("transaction_id"))
        counts = tx.agg(F.count(F.lit(1)).alias("original_count"), F.count_distinct(valid).alias("clean_count"))
        clean = tx.select(valid.alias("transaction_id")).filter("transaction_id is not null").distinct()
    else:
        kept = clean.agg(F.count(F.lit(1)).alias("clean_count"))
        counts = tx.agg(F.count(F.lit(1)).alias("original_count")).crossJoin(kept)
    # A top-k of at most ``sample`` ids, then one tiny aggregate: never an unbounded list.
    ids = clean.select("transaction_id").orderBy("transaction_id").limit(sample).agg(
        F.sort_array(F.collect_list("transaction_id")).alias("sample_ids")
    )
    # Both inputs are single rows.
    return (
        counts.crossJoin(ids)
        .select(
            "original_count",
            "clean_count",
            (F.col("original_count") - F.col("clean_count")).alias("removed_count"),
            F.coalesce(F.col("sample_ids"), F.array().cast("array<string>")).alias("sample_ids"),
        )
    )

