"""Versions of daily reports: what was published first, and what late sales made of it.

A date's report is published the next morning from the sales received until then.  When more sales of
the date are known, a new version is stored beside the old ones, which never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import reports
from tillscope.plans.storage import append, read_store

PUBLISHED_AFTER = dt.timedelta(days=1, hours=3)
VERSION_COLUMNS = (
    "report_date", "version", "total_sales", "total_transactions", "unique_customers", "avg_ticket", "top_category", "top_product",
)
_STORED = (
    "report_date date, version int, total_sales double, total_transactions bigint, unique_customers bigint, "
    "avg_ticket double, top_category string, top_product string, sale_rows bigint"
)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, _STORED).select(*VERSION_COLUMNS)


def restate_reports(
    tx: DataFrame, products: DataFrame, dates: DataFrame, path: str, published_after: dt.timedelta = PUBLISHED_AFTER
) -> DataFrame:
    """Store the missing versions of the reports of ``dates`` (``report_date``); returns all of theirs.

    Version 1 covers the sales received before the date's start plus ``published_after``.  A further version is stored
    for every date of which more sales are known than its last version covers; it holds all of them.
    Only those dates are computed, and a run without new sales stores nothing.
    """
    spark = tx.sparkSession
    dates = dates.select("report_date").distinct()
    dated = tx.filter("transaction_date is not null").withColumn("report_date", F.to_date("transaction_date"))
    on_time = dated.filter(F.col("received_at") < F.col("report_date").cast("timestamp_ntz") + F.lit(published_after))

    first = dates.join(read_versions(spark, path), "report_date", "left_anti").withColumn("version", F.lit(1))
    _store(on_time, products, first, path)

    last = read_store(spark, path, _STORED).groupBy("report_date")
    last = last.agg(F.max("version").alias("version"), F.max("sale_rows").alias("covered"))
    known = dated.groupBy("report_date").agg(F.count(F.lit(1)).alias("known"))
    changed = dates.join(last, "report_date").join(known, "report_date").filter("known > covered")
    _store(dated, products, changed.select("report_date", (F.col("version") + 1).alias("version")), path)
    return read_versions(spark, path).join(dates, "report_date", "left_semi")


def _store(dated: DataFrame, products: DataFrame, versions: DataFrame, path: str) -> None:
    versions = versions.persist()
    try:
        if not versions.limit(1).count():
            return
        none = dated.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("fraud_alerts_count"))
        found = reports.daily_report(dated.drop("report_date"), products, versions, alert_count=none)
        covered = dated.groupBy("report_date").agg(F.count(F.lit(1)).alias("sale_rows"))
        rows: Column = F.coalesce("sale_rows", F.lit(0).cast("long")).alias("sale_rows")
        stored = found.join(versions, "report_date").join(covered, "report_date", "left").select(*VERSION_COLUMNS, rows)
        # One row per date: a single file, but the joins before it stay spread over all tasks.
        append(stored.repartition(1), path)
    finally:
        versions.unpersist()
