"""Queries over stored result tables and the load-run history.

These read the stores written by ``tillscope.plans`` (or any table with the same columns, for
example one read over JDBC) and are plain filters, sorts, limits and small aggregates.  Limits
are always applied inside the plan, so a "latest n" is a distributed top-k, never a full sort
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.functions.rules import RISK_HIGH

ALERT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "risk_level",
    "is_outlier",
    "created_at",
    "reviewed",
)


# ---------------------------------------------------------------------------- fraud alerts


def alerts_search(
    alerts: DataFrame,
    risk_level: str | None = None,
    reviewed: bool | None = None,
    customer_id: str | None = None,
    is_outlier: bool | None = None,
) -> DataFrame:
    """Alerts equal to every given value (exact; null never matches); all alerts otherwise."""
    cond: Column = F.lit(True)
    for column, value in (
        ("risk_level", risk_level),
        ("reviewed", reviewed),
        ("customer_id", customer_id),
        ("is_outlier", is_outlier),
    ):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return alerts.filter(cond).select(*ALERT_COLUMNS)


def alerts_high_risk(alerts: DataFrame) -> DataFrame:
    """Unreviewed ALTO_RIESGO alerts, newest first."""
    return (
        alerts.filter(~F.col("reviewed") & (F.col("risk_level") == F.lit(RISK_HIGH)))
        .select(*ALERT_COLUMNS)
        .orderBy(F.col("created_at").desc(), F.col("transaction_id").asc_nulls_first())
    )


def alerts_by_risk(alerts: DataFrame) -> DataFrame:
    """Unreviewed alerts per risk level."""
    return (
        alerts.filter(~F.col("reviewed"))
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy("risk_level")
    )


def alerts_top_customers(alerts: DataFrame) -> DataFrame:
    """All alerts per customer (null a group), most first."""
    return (
        alerts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.col("alert_count").desc(), F.col("customer_id").asc_nulls_first())
    )


# ---------------------------------------------------------------------------- sales reports


def sales_reports_search(
    reports: DataFrame,
    report_date: L.TimeLike | None = None,
    start: L.TimeLike | None = None,
    end: L.TimeLike | None = None,
    category: str | None = None,
    region: str | None = None,
    as_of: L.TimeLike | None = None,
    days: int = 30,
) -> DataFrame:
    """Reports of one date, of an inclusive date range, of a category (optionally within a
    range, newest first) or of a region.

    With no form given, the range defaults to ``as_of - days`` .. ``as_of`` (``as_of`` must be
    passed explicitly; nothing reads the clock).
    """
    d = F.col("report_date")
    if report_date is not None:
        return reports.filter(d == L.day(report_date))
    if region is not None:
        return reports.filter(F.col("region") == F.lit(region))
    if category is not None:
        out = reports.filter(F.col("category") == F.lit(category))
        if start is not None and end is not None:
            out = out.filter(d.between(L.day(start), L.day(end)))
        return out.orderBy(d.desc(), F.col("region").asc_nulls_first())
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give a search form, or as_of for the default range")
        end = L.as_date(as_of)
        start = F.date_sub(L.day(end), int(days))
        return reports.filter((d >= start) & (d <= L.day(end)))
    return reports.filter(d.between(L.day(start), L.day(end)))


def sales_reports_top(reports: DataFrame, n: int = 10) -> DataFrame:
    """The n reports with the highest sales."""
    return reports.orderBy(
        F.col("total_sales").desc(),
        F.col("report_date").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
    ).limit(int(n))


# ---------------------------------------------------------------------------- performance


def performance_search(
    snapshots: DataFrame,
    product_id: str | None = None,
    category: str | None = None,
    start: L.TimeLike | None = None,
    end: L.TimeLike | None = None,
) -> DataFrame:
    """Snapshot rows of a product, of a category, or with analysis time in a range."""
    if product_id is not None:
        return snapshots.filter(F.col("product_id") == F.lit(product_id))
    if category is not None:
        return snapshots.filter(F.col("category") == F.lit(category))
    if start is not None and end is not None:
        return snapshots.filter(F.col("analysis_date").between(L.ts(start), L.ts(end)))
    return snapshots


def performance_top_revenue(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Top n rows by revenue across all snapshots (a product can appear once per snapshot)."""
    return (
        snapshots.orderBy(
            F.col("total_revenue").desc(),
            F.col("product_id").asc_nulls_first(),
            F.col("analysis_date").desc(),
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
        .limit(int(n))
        .select("product_id", "product_name", "category", "total_revenue", "analysis_date", "rank_overall")
    )


def performance_by_rank(snapshots: DataFrame, category: str | None = None) -> DataFrame:
    """All rows by overall rank, or one category's rows by category rank (nulls last)."""
    cols = ("product_id", "product_name", "category", "total_revenue", "rank_overall", "rank_in_category", "analysis_date")
    if category is None:
        rows, rank = snapshots, "rank_overall"
    else:
        rows, rank = snapshots.filter(F.col("category") == F.lit(category)), "rank_in_category"
    return rows.select(*cols).orderBy(
        F.col(rank).asc_nulls_last(), "analysis_date", "product_id",
        F.col("product_name").asc_nulls_first(), F.col("category").asc_nulls_first(),
    )


def performance_latest(snapshots: DataFrame, product_id: str | None = None) -> DataFrame:
    """Each product's row from its newest snapshot (smallest name, then category, on ties).

    A ``min_by`` aggregate per product (newest first is the smallest negated time), computed
    map-side instead of a ranking window.
    """
    rows = snapshots
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == F.lit(product_id))
    cols = ("product_id", "product_name", "category", "total_revenue", "transaction_count", "rank_overall", "analysis_date")
    # Ascending order wanted: newest time, then name and category with nulls first.
    order = F.struct(
        (-L.epoch_micros("analysis_date")).alias("_newest"),
        F.col("product_name").isNotNull().alias("_n"),
        F.col("product_name"),
        F.col("category").isNotNull().alias("_c"),
        F.col("category"),
    )
    return (
        rows.groupBy("product_id")
        .agg(F.min_by(F.struct(*cols), order).alias("_row"))
        .select("_row.*")
        .orderBy("product_id")
    )


# ---------------------------------------------------------------------------- daily reports


def daily_reports_search(
    reports: DataFrame,
    report_date: L.TimeLike | None = None,
    start: L.TimeLike | None = None,
    end: L.TimeLike | None = None,
    latest: int = 30,
) -> DataFrame:
    """One date, an inclusive range, or the ``latest`` newest reports; newest first."""
    d = F.col("report_date")
    if report_date is not None:
        rows = reports.filter(d == L.day(report_date))
    elif start is not None and end is not None:
        rows = reports.filter(d.between(L.day(start), L.day(end)))
    else:
        return reports.orderBy(d.desc()).limit(int(latest))
    return rows.orderBy(d.desc())


def period_totals(reports: DataFrame, start: L.TimeLike, end: L.TimeLike) -> DataFrame:
    """Sums over stored reports in range, with the plain (unweighted) average of avg_ticket."""
    return reports.filter(F.col("report_date").between(L.day(start), L.day(end))).agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
        F.avg("avg_ticket").alias("avg_ticket"),
    )


def report_retention(reports: DataFrame, days: int, as_of: L.TimeLike) -> DataFrame:
    """Stored reports within the retention period: ``report_date >= as_of - days``."""
    return reports.filter(F.col("report_date") >= F.date_sub(L.day(as_of), int(days)))


# ---------------------------------------------------------------------------- load runs


def _newest_first() -> list[Column]:
    return [F.col("start_time").desc(), F.col("run_id").desc()]


def runs_search(
    runs: DataFrame,
    job_name: str | None = None,
    status: str | None = None,
    start: L.TimeLike | None = None,
    end: L.TimeLike | None = None,
    latest: int = 10,
) -> DataFrame:
    """Runs of a job (wins over status), of a status, or started in a range; else the latest."""
    if job_name is not None:
        rows = runs.filter(F.col("job_name") == F.lit(job_name))
    elif status is not None:
        rows = runs.filter(F.col("status") == F.lit(status))
    elif start is not None and end is not None:
        rows = runs.filter(F.col("start_time").between(L.ts(start), L.ts(end)))
    else:
        return runs.orderBy(*_newest_first()).limit(int(latest))
    return rows.orderBy(*_newest_first())


def runs_latest(runs: DataFrame, status: str, job_name: str | None = None) -> DataFrame:
    """Per job, its run with the given status and the latest end time (null end last, ties by
    the larger run id).

    A ``max_by`` aggregate rather than a ranking window: there are only a few job names, and
    the aggregate is computed map-side, so no single task has to sort a whole job's history.
    """
    rows = runs.filter(F.col("status") == F.lit(status))
    if job_name is not None:
        rows = rows.filter(F.col("job_name") == F.lit(job_name))
    newest = F.struct(
        F.col("end_time").isNotNull().alias("_has_end"), F.col("end_time"), F.col("run_id")
    )
    return (
        rows.groupBy("job_name")
        .agg(F.max_by(F.struct(*runs.columns), newest).alias("_run"))
        .select("_run.*")
        .orderBy("job_name")
    )


def runs_by_status(runs: DataFrame) -> DataFrame:
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("run_count")).orderBy("status")


def run_metrics(runs: DataFrame, job_name: str) -> DataFrame:
    """Average duration, records processed and count of a job's successful runs; one row
    always (0.0, 0 and 0 when it never succeeded)."""
    ok = runs.filter((F.col("job_name") == F.lit(job_name)) & (F.col("status") == F.lit("SUCCESS")))
    return ok.agg(
        F.coalesce(F.avg("duration_ms"), F.lit(0.0)).alias("avg_duration_ms"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("total_records_processed"),
        F.count(F.lit(1)).alias("successful_executions"),
    ).select(F.lit(job_name).alias("job_name"), "*")


def run_dashboard(runs: DataFrame, reports: DataFrame, recent_runs: int = 10, recent_reports: int = 30) -> DataFrame:
    """One row: latest runs, runs per status, latest daily reports and both table sizes.

    Every part is a one-row aggregate over a bounded input (a top-k or a per-status count), so
    the cross joins pair single rows and the collected lists hold at most ``recent_*`` items.
    """
    latest_runs = runs.orderBy(*_newest_first()).limit(int(recent_runs)).agg(
        F.sort_array(
            F.collect_list(F.struct("start_time", "run_id", "job_name", "status")), asc=False
        ).alias("_runs")
    ).select(
        F.transform(
            F.coalesce(F.col("_runs"), F.array()),
            lambda r: F.struct(
                r["run_id"].alias("run_id"),
                r["job_name"].alias("job_name"),
                r["status"].alias("status"),
                r["start_time"].alias("start_time"),
            ),
        ).alias("recent_runs")
    )
    per_status = runs.groupBy("status").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("status", "n")))).alias(
            "status_counts"
        )
    )
    latest_reports = reports.orderBy(F.col("report_date").desc()).limit(int(recent_reports)).agg(
        F.sort_array(F.collect_list(F.struct("report_date", "total_sales")), asc=False).alias(
            "recent_reports"
        )
    )
    sizes = runs.agg(F.count(F.lit(1)).alias("total_runs")).crossJoin(
        reports.agg(F.count(F.lit(1)).alias("total_reports"))
    )
    return (
        latest_runs.crossJoin(per_status)
        .crossJoin(latest_reports)
        .crossJoin(sizes)
        .select("recent_runs", "status_counts", "recent_reports", "total_runs", "total_reports")
    )


def result_table_counts(sales_reports: DataFrame, alerts: DataFrame, performance: DataFrame) -> DataFrame:
    """Sizes of the stored result tables, as one row of one-row aggregates."""
    a = alerts.agg(
        F.count(F.lit(1)).alias("fraud_alerts"),
        F.count_if(~F.col("reviewed")).alias("unreviewed_alerts"),
        F.count_if(F.col("risk_level") == F.lit(RISK_HIGH)).alias("high_risk_alerts"),
    )
    return (
        sales_reports.agg(F.count(F.lit(1)).alias("sales_reports"))
        .crossJoin(a)
        .crossJoin(performance.agg(F.count(F.lit(1)).alias("product_performance")))
        .select("sales_reports", "fraud_alerts", "unreviewed_alerts", "high_risk_alerts", "product_performance")
    )
