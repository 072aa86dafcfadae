"""Screening sales on the night they arrive, without reading earlier sales again.

Each arrival day leaves one row of moments: how many usable amounts came in, their mean and the sum of
their squared deviations from it.  Moments of several days merge exactly, so the mean and deviation of
all earlier amounts come from these rows alone.  A sale is judged by what was known before its day began,
which also makes a screen of past sales free of hindsight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators import fraud
from tillscope.plans.storage import overwrite_partitions, read_store, spread_by

MOMENTS = "amounts bigint, mean double, squares double, arrival_date date"


def arrival_moments(tx: DataFrame) -> DataFrame:
    """Per arrival date: the number of amounts that are not null or NaN, their mean, and the sum of their
    squared deviations from it.  Rows without an arrival time are left out."""
    usable = F.when(~F.isnan("amount"), F.col("amount"))
    return (
        tx.filter("received_at is not null")
        .groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(
            F.count(usable).alias("amounts"),
            F.coalesce(F.avg(usable), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(usable) * F.count(usable), F.lit(0.0)).alias("squares"),
        )
    )


def models_before(moments: DataFrame) -> DataFrame:
    """For each arrival date, mean ``mu`` and sample deviation ``sigma`` of all amounts of earlier dates.

    The windows run over one row per calendar day.  A day adds its own squared deviations and what the
    distance of its mean from the mean so far contributes; no large sums are subtracted from each other, so
    amounts that are large and vary little lose no digits.
    """
    earlier = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    n, n_before = F.col("amounts"), F.col("_n")
    before = moments.withColumns(
        {
            "_n": F.coalesce(F.sum(n).over(earlier), F.lit(0)),
            "mu": F.try_divide(F.sum(n * F.col("mean")).over(earlier), F.sum(n).over(earlier)),
        }
    )
    distance = F.coalesce(F.col("mean") - F.col("mu"), F.lit(0.0))
    between = F.coalesce(F.try_divide(distance * distance * n_before * n, n_before + n), F.lit(0.0))
    squares = F.sum(F.col("squares") + between).over(earlier)
    return before.select(
        "arrival_date", "mu", F.when(n_before > 1, F.sqrt(squares / (n_before - 1))).alias("sigma")
    )


def read_moments(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, MOMENTS)


def screen_arrivals(arrived: DataFrame, moments_path: str, k: float = fraud.DEFAULT_K) -> DataFrame:
    """Flag the sales in ``arrived`` that are outliers among all amounts of earlier arrival days, or trip
    the risk rule; ``mu`` and ``sigma`` show the model that judged them.

    ``arrived`` holds every sale of one or more arrival days.  Their moments are stored at
    ``moments_path``, replacing those of the same days, so a repeated night changes nothing.  On the first
    day there is no model yet: only the risk rule flags.  The same holds for rows without an arrival time.
    """
    overwrite_partitions(spread_by(arrival_moments(arrived), "arrival_date"), moments_path, "arrival_date")
    models = models_before(read_moments(arrived.sparkSession, moments_path)).select(
        "arrival_date", F.col("mu").alias("_mu"), F.col("sigma").alias("_sigma")
    )
    # One row per calendar day reaches every task.
    dated = arrived.withColumn("arrival_date", F.to_date("received_at"))
    judged = fraud.score_by_row_model(dated.join(F.broadcast(models), "arrival_date", "left"), k)
    return judged.filter(fraud.is_flagged()).select(
        *arrived.columns, *fraud.SCORE_COLUMNS, F.col("_mu").alias("mu"), F.col("_sigma").alias("sigma")
    )
