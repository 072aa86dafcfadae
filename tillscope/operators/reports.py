"""The daily KPI report.

One plan answers any number of dates: requested dates are a small DataFrame, the day
aggregates and the day winners are computed only for rows whose event date is among them, and
the dates are left-joined to both so a day without sales still gets a row of zeros.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.operators.fraud import DEFAULT_K, suspicious_transactions
from tillscope.operators.ranking import daily_top_sellers, top_sellers_of

NOT_AVAILABLE = "N/A"


def date_frame(spark: SparkSession, dates: Iterable[L.TimeLike]) -> DataFrame:
    """A one-column ``report_date`` DataFrame of distinct dates."""
    values = sorted({L.as_date(d) for d in dates})
    return spark.createDataFrame([(d,) for d in values], "report_date date")


def date_span(spark: SparkSession, start: L.TimeLike, end: L.TimeLike) -> DataFrame:
    """Every calendar date from ``start`` to ``end`` inclusive, generated inside Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(L.day(start), L.day(end), F.expr("interval 1 day"))).alias(
            "report_date"
        )
    )


def stored_alert_count(tx: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """One row: the number of alerts the alert store keeps for ``tx`` (distinct flagged rows)."""
    flagged = suspicious_transactions(tx, k, ordered=False).select(*tx.columns).distinct()
    return flagged.agg(F.count(F.lit(1)).alias("fraud_alerts_count"))


def daily_report(
    tx: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    alert_count: DataFrame | None = None,
    k: float = DEFAULT_K,
) -> DataFrame:
    """KPIs for each date in ``dates`` (a ``report_date`` column).

    Sales, transactions, distinct customers and average ticket come from that day's raw rows;
    the winners from ``daily_top_sellers``; ``fraud_alerts_count`` is the number of alerts the
    store keeps over the whole table (the same value on every row).  ``alert_count`` gives it instead:
    one row, or one per ``report_date``.
    """
    wanted = dates.select("report_date").distinct()
    alerts = stored_alert_count(tx, k) if alert_count is None else alert_count
    # The first and last requested day are literals, so the scan skips everything outside them.
    first, last = wanted.agg(F.min("report_date"), F.max("report_date")).first()
    if first is not None:
        tx = tx.filter(F.col("transaction_date").between(L.ts(f"{first} 00:00:00"), L.ts(f"{last} 23:59:59.999999")))
    day = F.to_date("transaction_date")
    dated = tx.filter(F.col("transaction_date").isNotNull()).withColumn("report_date", day)
    # Only rows on requested days reach the aggregates (a semi join on the small date list).
    day_rows = dated.join(wanted, on="report_date", how="left_semi")
    measures = day_rows.groupBy("report_date").agg(
        F.sum("amount").alias("total_sales"),
        F.count("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg("amount").alias("avg_ticket"),
        F.lit(True).alias("_has_rows"),
    )
    winners = daily_top_sellers(day_rows.drop("report_date"), products)
    return _report_rows(wanted, measures, winners, alerts)


def report_from_sums(
    per_product: DataFrame, customers: DataFrame, products: DataFrame, alert_count: DataFrame
) -> DataFrame:
    """The same KPIs from sums kept per date, without reading the sales again.

    ``per_product`` holds ``report_date``, ``product_id``, ``sale_rows``, ``transactions`` (ids that are not null),
    ``amounts`` (amounts that are not null) and ``sales`` (their sum); ``customers`` one row per
    ``report_date`` and distinct customer.
    """
    per_day = per_product.groupBy("report_date").agg(
        F.sum("sales").alias("total_sales"), F.sum("transactions").alias("total_transactions"), F.sum("amounts").alias("amounts")
    )
    buyers = customers.groupBy("report_date").agg(F.count(F.lit(1)).alias("unique_customers"))
    average = F.when(F.col("amounts") > 0, F.col("total_sales") / F.col("amounts"))
    measures = per_day.withColumn("avg_ticket", average).drop("amounts").withColumn("_has_rows", F.lit(True))
    counts = per_product.select("report_date", "product_id", F.col("sale_rows").alias("_rows"))
    winners = top_sellers_of(counts, products)
    return _report_rows(per_day.select("report_date"), measures.join(buyers, "report_date", "left"), winners, alert_count)


def _report_rows(wanted: DataFrame, measures: DataFrame, winners: DataFrame, alerts: DataFrame) -> DataFrame:
    found = wanted.join(measures, on="report_date", how="left").join(winners, on="report_date", how="left")
    per_date = "report_date" in alerts.columns
    return (
        (found.join(alerts, on="report_date", how="left") if per_date else found.crossJoin(alerts))
        .select(
            "report_date",
            F.when(F.col("_has_rows").isNull(), F.lit(0.0))
            .otherwise(F.col("total_sales"))
            .alias("total_sales"),
            F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
            F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
            F.when(F.col("_has_rows").isNull(), F.lit(0.0))
            .otherwise(F.col("avg_ticket"))
            .alias("avg_ticket"),
            F.coalesce(F.col("top_category"), F.lit(NOT_AVAILABLE)).alias("top_category"),
            F.coalesce(F.col("top_product"), F.lit(NOT_AVAILABLE)).alias("top_product"),
            F.col("fraud_alerts_count").cast("bigint").alias("fraud_alerts_count"),
        )
        .orderBy("report_date")
    )

