"""Result-table stores: daily reports, fraud alerts and their reviews, sales reports, product
performance snapshots, low-stock alerts and the cleaning quarantine.

Every store function computes its rows with one lazy plan, writes them with executors (never
through the driver), and returns the stored rows read back from Parquet, which also cuts the
lineage for whatever reads them next.  Writes are idempotent:

* daily reports and alerts: new keys are anti-joined against the store before an append, so a
  rerun adds nothing and an existing row is never changed;
* sales reports, performance snapshots, low-stock alerts and quarantine batches: the slice a
  run recomputes (dates, snapshot time, day, batch) is replaced by dynamic partition overwrite.

A returned DataFrame reads the files present when it was created; after a later write to the
same store, read the store again rather than reusing it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillscope.functions import literals as L
from tillscope.operators import cleaning, fraud, ranking, reports, sales
from tillscope.operators.joins import join_products, product_sales
from tillscope.plans.storage import (
    append,
    overwrite_partitions,
    overwrite_slice,
    read_partitions,
    read_store,
    row_fingerprint,
    spread_by,
    with_fields,
)
from tillscope.sources import schemas as S
from tillscope.sources.tables import shared_folder

# ---------------------------------------------------------------------------- daily reports

_DAILY_STORE_SCHEMA = with_fields(S.DAILY_REPORTS, StructField("report_month", StringType()))


def read_daily_reports(spark, path: str) -> DataFrame:
    return read_store(spark, path, _DAILY_STORE_SCHEMA).drop("report_month")


def store_daily_reports(
    tx: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    as_of: L.TimeLike,
    path: str,
    k: float = fraud.DEFAULT_K,
    alert_count: DataFrame | None = None,
) -> DataFrame:
    """Compute and store the daily report of every requested date that has none yet.

    ``alert_count`` (one row, ``fraud_alerts_count``) takes the number of alerts from the alert
    store, see :func:`stored_alert_total`; without it the whole table is screened for it.

    ``dates`` has a ``report_date`` column.  Dates already stored keep their row unchanged
    (first ``generated_at`` included); the others are computed by ``daily_report`` and appended,
    partitioned by month.  Returns the stored rows of all requested dates.
    """
    spark = tx.sparkSession
    wanted = dates.select("report_date").distinct()
    stored = read_daily_reports(spark, path)
    missing = wanted.join(stored.select("report_date"), on="report_date", how="left_anti")
    fresh = reports.daily_report(tx, products, missing, alert_count, k=k).withColumn(
        "generated_at", L.ts(as_of)
    )
    append(
        fresh.withColumn("report_month", F.date_format("report_date", "yyyy-MM")),
        path,
        "report_month",
    )
    return read_daily_reports(spark, path).join(wanted, on="report_date", how="left_semi")


# ---------------------------------------------------------------------------- fraud alerts


@dataclass
class AlertRun:
    alerts: DataFrame  # stored alerts for the rows flagged by this run
    stored_count: int  # alerts this run added


def read_alerts(spark, path: str) -> DataFrame:
    return read_store(spark, path, S.FRAUD_ALERTS)


def stored_alert_total(spark, path: str) -> DataFrame:
    """The number of stored alerts as the one-row input of a daily report."""
    return read_alerts(spark, path).agg(F.count(F.lit(1)).alias("fraud_alerts_count"))


def flagged_alerts(tx: DataFrame, as_of: L.TimeLike, k: float = fraud.DEFAULT_K) -> DataFrame:
    """One alert row per distinct flagged transaction row, keyed by a fingerprint of the row."""
    return _as_alerts(fraud.suspicious_transactions(tx, k, ordered=False), as_of)


def _as_alerts(flagged: DataFrame, as_of: L.TimeLike) -> DataFrame:
    return (
        flagged.withColumn("alert_id", row_fingerprint(list(S.TRANSACTION_COLUMNS)))
        .dropDuplicates(["alert_id"])
        .select(
            "alert_id",
            "transaction_id",
            "customer_id",
            "product_id",
            "amount",
            F.col("quantity").cast("bigint").alias("quantity"),
            "transaction_date",
            "region",
            F.col("fraud_risk").alias("risk_level"),
            "amount_category",
            F.col("deviation").alias("deviation_from_mean"),
            "is_outlier",
            L.ts(as_of).alias("created_at"),
            F.lit(False).alias("reviewed"),
        )
    )


def store_fraud_alerts(
    tx: DataFrame, path: str, as_of: L.TimeLike, k: float = fraud.DEFAULT_K
) -> AlertRun:
    """Append an unreviewed alert for every flagged row not yet stored; returns the stored
    alerts of this run's flagged rows and how many were added.

    The alert id fingerprints the whole transaction row, so exact copies share one alert and a
    rerun, whatever its ``as_of``, adds nothing.
    """
    return _append_alerts(flagged_alerts(tx, as_of, k), path)


def _append_alerts(alerts: DataFrame, path: str) -> AlertRun:
    spark = alerts.sparkSession
    # The flagged rows feed both the append and the returned alerts; checkpointing them (a few
    # percent of the input) runs the screen once and fixes the set if an executor is lost.
    shared_folder(spark)
    candidates = alerts.checkpoint(eager=True)
    stored = read_alerts(spark, path)
    new = candidates.join(stored.select("alert_id"), on="alert_id", how="left_anti")
    counter = Observation("fraud_alerts")
    append(new.observe(counter, F.count(F.lit(1)).alias("added")), path)
    added = int(counter.get.get("added", 0))
    current = read_alerts(spark, path).join(
        candidates.select("alert_id"), on="alert_id", how="left_semi"
    )
    return AlertRun(current, added)


def close_days(
    tx: DataFrame,
    products: DataFrame,
    start: L.TimeLike,
    end: L.TimeLike,
    alerts_path: str,
    reports_path: str,
    k: float = fraud.DEFAULT_K,
) -> DataFrame:
    """Close every date from ``start`` to ``end``: store its new alerts, then its daily report.

    Sales of the period are screened against the amounts before ``start``.  A report counts the
    stored alerts on sales up to its own date, as if the dates were closed one after another; all of
    them are computed in one pass.  A rerun adds nothing and returns the same reports.
    """
    spark = tx.sparkSession
    first, after = L.as_datetime(start), L.as_datetime(end) + dt.timedelta(days=1)
    period = tx.filter((F.col("transaction_date") >= L.ts(first)) & (F.col("transaction_date") < L.ts(after)))
    model = fraud.amount_model(tx.filter(F.col("transaction_date") < L.ts(first)))
    _append_alerts(_as_alerts(fraud.score(period, model, k).filter(fraud.is_flagged()), after), alerts_path)

    dates = reports.date_span(spark, start, end)
    per_day = read_alerts(spark, alerts_path).groupBy(F.to_date("transaction_date").alias("report_date")).count()
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar date
    counts = dates.join(per_day, "report_date", "full").select(
        "report_date", F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("fraud_alerts_count")
    )
    return store_daily_reports(period, products, dates, after, reports_path, k, counts)


_REVIEWS_SCHEMA = S.ALERT_REVIEWS


def record_reviews(reviews: DataFrame, path: str) -> DataFrame:
    """Append analysts' review actions to the side table (each review id once)."""
    spark = reviews.sparkSession
    stored = read_store(spark, path, _REVIEWS_SCHEMA)
    new = reviews.select(*_REVIEWS_SCHEMA.fieldNames()).join(
        stored.select("review_id"), on="review_id", how="left_anti"
    )
    append(new.dropDuplicates(["review_id"]), path)
    return read_store(spark, path, _REVIEWS_SCHEMA)


def alerts_with_reviews(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Alerts with ``reviewed`` derived from the review side table: true exactly when some
    review names the alert's transaction id.  Reviews of unknown transactions add nothing."""
    reviewed_ids = (
        reviews.select("transaction_id").distinct().withColumn("_reviewed", F.lit(True))
    )
    return alerts.join(reviewed_ids, on="transaction_id", how="left").withColumn(
        "reviewed", F.col("reviewed") | F.coalesce(F.col("_reviewed"), F.lit(False))
    ).drop("_reviewed")


# ---------------------------------------------------------------------------- sales reports

_SALES_STORE_SCHEMA = S.SALES_REPORTS


def sales_report_rows(tx: DataFrame, products: DataFrame, as_of: L.TimeLike) -> DataFrame:
    """Per date, category and region of known-product sales with a date."""
    return (
        join_products(tx, products)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("report_date"), "category", "region")
        .agg(
            F.sum("amount").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count("transaction_id").alias("transaction_count"),
            F.avg("amount").alias("avg_ticket"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("created_at", L.ts(as_of))
    )


def store_sales_reports(
    tx: DataFrame, products: DataFrame, as_of: L.TimeLike, path: str
) -> DataFrame:
    """Write the sales reports partitioned by ``report_date``, replacing only the dates this run
    recomputes; a date of ``tx`` that has no known sale left loses its stored rows.  Returns the
    whole store read back."""
    rows = sales_report_rows(tx, products, as_of)
    before = read_sales_reports(tx.sparkSession, path).select("report_date").distinct()
    covered = tx.select(F.to_date("transaction_date").alias("report_date")).distinct()
    emptied = before.join(covered, "report_date").join(rows, "report_date", "left_anti")
    emptied = [r.report_date for r in emptied.collect()]  # at most one row per calendar day
    # Aggregated rows are few per date: one file per date, many dates written in parallel.
    overwrite_partitions(spread_by(rows, "report_date"), path, "report_date")
    for date in emptied:
        overwrite_slice(rows.limit(0), path, "report_date", date)
    return read_sales_reports(tx.sparkSession, path)


def read_sales_reports(spark, path: str) -> DataFrame:
    return read_store(spark, path, _SALES_STORE_SCHEMA).select(*_SALES_STORE_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------- performance

_PERF_STORE_SCHEMA = with_fields(S.PRODUCT_PERFORMANCE, StructField("snapshot", StringType()))


def performance_rows(tx: DataFrame, products: DataFrame, as_of: L.TimeLike) -> DataFrame:
    """Per-product measures with revenue ranks overall and within category.

    Both ranks are exact row numbers computed in parallel by ``distributed_row_number``, so a
    catalog of any size is never ranked in a single task.
    """
    customers = F.count_distinct("customer_id").alias("unique_customers")
    per_product = product_sales(tx, products, "product_name", "category", extra=(customers,)).select(
        "product_id",
        "product_name",
        "category",
        F.col("total_sales").alias("total_revenue"),
        "total_quantity",
        "transaction_count",
        F.try_divide("total_sales", "amount_count").alias("avg_ticket"),
        "unique_customers",
    )
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    ranked = ranking.distributed_row_number(per_product, order, name="rank_overall")
    ranked = ranking.distributed_row_number(
        ranked, order, partition_by=["category"], name="rank_in_category"
    )
    stamp = L.ts(as_of)
    return ranked.select(
        *[c for c in S.PRODUCT_PERFORMANCE.fieldNames() if c not in ("analysis_date", "created_at")],
        stamp.alias("analysis_date"),
        stamp.alias("created_at"),
    )


def store_product_performance(
    tx: DataFrame, products: DataFrame, as_of: L.TimeLike, path: str
) -> DataFrame:
    """Append a performance snapshot stamped ``as_of``; rerunning the same ``as_of`` replaces
    that snapshot with identical rows, so it adds nothing.  Returns every stored snapshot."""
    snapshot = L.iso_timestamp(as_of).replace(" ", "T").replace(":", "-")
    rows = performance_rows(tx, products, as_of).withColumn("snapshot", F.lit(snapshot))
    overwrite_partitions(rows, path, "snapshot")
    return read_performance(tx.sparkSession, path)


def read_performance(spark, path: str) -> DataFrame:
    return read_store(spark, path, _PERF_STORE_SCHEMA).select(*S.PRODUCT_PERFORMANCE.fieldNames())


# ---------------------------------------------------------------------------- low stock, quarantine


def store_low_stock_alerts(
    tx: DataFrame, products: DataFrame, day: L.TimeLike, path: str, threshold: int = 50
) -> DataFrame:
    """Store the low-stock alerts of ``day`` (replacing that day's earlier alerts) and return
    them read back."""
    d = L.iso_date(day)
    rows = sales.low_stock_alerts(tx, products, day, threshold)
    schema = with_fields(rows.schema, StructField("alert_day", StringType()))
    overwrite_slice(rows.withColumn("alert_day", F.lit(d)), path, "alert_day", d)
    stored = read_partitions(tx.sparkSession, path, schema, "alert_day", [d])
    return stored.select("product_id", "product_name", "category", "stock", "units_sold").orderBy(
        "stock", "product_id", F.col("product_name").asc_nulls_first(), F.col("category").asc_nulls_first()
    )


def quarantine_rejected(tx: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write the rows standard cleaning rejects, with their reason, as quarantine batch
    ``batch_id`` (a rerun replaces the batch) and return that batch read back."""
    rows = cleaning.rejected_transactions(tx).withColumn("batch_id", F.lit(batch_id))
    overwrite_slice(rows, path, "batch_id", batch_id)
    schema = with_fields(
        S.TRANSACTIONS, StructField("reason", StringType()), StructField("batch_id", StringType())
    )
    return read_partitions(tx.sparkSession, path, schema, "batch_id", [batch_id]).drop("batch_id")
