"""Report, store and load jobs over the input folder.

Jobs that store results write into a fresh folder under the session's shared folder (see
``tillscope.sources.tables.work_folder``) and return what they stored, read back from Parquet.
The ``_SQL`` constants restate the job in plain SQL over views named after the input tables;
the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.jobs.fraud import _SCORED_SQL
from tillscope.operators import cleaning, history, joins, reports, sales
from tillscope.plans import changed_dates, daily_customers, loads, restatement, stores
from tillscope.sources import buckets, files
from tillscope.sources import schemas as S
from tillscope.sources import tables as T

K = 3.0
AS_OF = "2025-01-01 00:00:00"
REPORT_SPAN = ("2023-01-01", "2024-12-31")
SEARCH_SPAN = ("2024-11-01", "2024-12-31")
PERIOD = ("2024-11-01", "2024-11-30")
RETENTION_DAYS, RETENTION_AS_OF = 365, "2024-12-31"
MID_SNAPSHOT = "2024-07-01 00:00:00"
SINCE = "2024-12-01 00:00:00"
PERFORMANCE_CATEGORY = "Audio"
RUN_STATUS = "SUCCESS"
METRICS_JOB = "ETL_DAILY_PIPELINE"


# ---------------------------------------------------------------------------- daily reports


def run_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI report for every date of 2023 and 2024."""
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    return reports.daily_report(tx, products, reports.date_span(spark, *REPORT_SPAN), k=K)


DAILY_REPORT_SQL = _SCORED_SQL + f"""
, days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(DATE '{REPORT_SPAN[0]}', DATE '{REPORT_SPAN[1]}', INTERVAL 1 DAY) g(d)
), dm AS (
  SELECT CAST(transaction_date AS DATE) AS report_date, SUM(amount) AS total_sales,
         COUNT(transaction_id) AS total_transactions, COUNT(DISTINCT customer_id) AS unique_customers,
         AVG(amount) AS avg_ticket
  FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1
), j AS (
  SELECT CAST(t.transaction_date AS DATE) AS report_date, p.category, p.product_name
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  WHERE t.transaction_date IS NOT NULL
), c AS (
  SELECT report_date, category FROM (
    SELECT report_date, category, row_number() OVER (PARTITION BY report_date
      ORDER BY n DESC, category ASC NULLS FIRST) AS r
    FROM (SELECT report_date, category, COUNT(*) AS n FROM j GROUP BY 1, 2)) WHERE r = 1
), pn AS (
  SELECT report_date, product_name FROM (
    SELECT report_date, product_name, row_number() OVER (PARTITION BY report_date
      ORDER BY n DESC, product_name ASC NULLS FIRST) AS r
    FROM (SELECT report_date, product_name, COUNT(*) AS n FROM j GROUP BY 1, 2)) WHERE r = 1
), a AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT transaction_id, customer_id, product_id, quantity,
    amount, transaction_date, payment_method, region, received_at FROM flagged)
)
SELECT days.report_date,
       CASE WHEN dm.report_date IS NULL THEN 0.0 ELSE dm.total_sales END AS total_sales,
       COALESCE(dm.total_transactions, 0) AS total_transactions,
       COALESCE(dm.unique_customers, 0) AS unique_customers,
       CASE WHEN dm.report_date IS NULL THEN 0.0 ELSE dm.avg_ticket END AS avg_ticket,
       COALESCE(c.category, 'N/A') AS top_category,
       COALESCE(pn.product_name, 'N/A') AS top_product,
       (SELECT n FROM a) AS fraud_alerts_count
FROM days LEFT JOIN dm USING (report_date) LEFT JOIN c USING (report_date)
LEFT JOIN pn USING (report_date)
ORDER BY report_date
"""


def _stored_reports(spark: SparkSession, data_dir: str, span: tuple[str, str]) -> DataFrame:
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    path = T.work_folder(spark, "daily_reports")
    return stores.store_daily_reports(
        tx, products, reports.date_span(spark, *span), AS_OF, path, K
    )


def run_daily_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily reports of 2023 and 2024 in an empty store and return them."""
    return _stored_reports(spark, data_dir, REPORT_SPAN)


DAILY_REPORT_STORE_SQL = DAILY_REPORT_SQL.replace(
    "AS fraud_alerts_count\n", f"AS fraud_alerts_count, TIMESTAMP '{AS_OF}' AS generated_at\n"
)


def run_report_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reports of 2023-2024 kept by a 365-day retention as of 2024-12-31."""
    stored = _stored_reports(spark, data_dir, REPORT_SPAN)
    return history.report_retention(stored, RETENTION_DAYS, RETENTION_AS_OF)


REPORT_RETENTION_SQL = (
    "WITH r AS (" + DAILY_REPORT_STORE_SQL.replace("ORDER BY report_date\n", "")
    + f") SELECT * FROM r WHERE report_date >= DATE '{RETENTION_AS_OF}' - INTERVAL {RETENTION_DAYS} DAY"
)


def run_daily_reports_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 30 of the reports stored for November and December 2024."""
    return history.daily_reports_search(_stored_reports(spark, data_dir, SEARCH_SPAN))


def run_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the stored reports of November 2024."""
    return history.period_totals(_stored_reports(spark, data_dir, SEARCH_SPAN), *PERIOD)


def run_run_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations dashboard over the run history and the stored Nov-Dec 2024 reports."""
    return history.run_dashboard(
        T.job_runs(spark, data_dir), _stored_reports(spark, data_dir, SEARCH_SPAN)
    )


# ---------------------------------------------------------------------------- fraud alerts


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    path = T.work_folder(spark, "fraud_alerts")
    return stores.store_fraud_alerts(T.transactions(spark, data_dir), path, AS_OF, K).alerts


def run_fraud_alerts_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct flagged row once as an unreviewed alert; return the alerts."""
    return _alerts(spark, data_dir).drop("alert_id")


FRAUD_ALERTS_STORE_SQL = _SCORED_SQL + f"""
SELECT transaction_id, customer_id, product_id, amount, CAST(quantity AS BIGINT) AS quantity,
       transaction_date, region, fraud_risk AS risk_level, amount_category,
       deviation AS deviation_from_mean, is_outlier, TIMESTAMP '{AS_OF}' AS created_at,
       FALSE AS reviewed
FROM (SELECT DISTINCT * FROM flagged)
"""


def _reviewed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = _alerts(spark, data_dir)
    side = stores.record_reviews(
        T.alert_reviews(spark, data_dir), T.work_folder(spark, "alert_reviews")
    )
    return stores.alerts_with_reviews(alerts, side)


def run_alert_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert with its reviewed flag after applying the analysts' reviews."""
    return _reviewed_alerts(spark, data_dir).select(*history.ALERT_COLUMNS)


_ALERTS_SQL = _SCORED_SQL + f"""
, alerts AS (
  SELECT a.transaction_id, a.customer_id, a.amount, a.fraud_risk AS risk_level, a.is_outlier,
         TIMESTAMP '{AS_OF}' AS created_at,
         a.transaction_id IN (SELECT transaction_id FROM alert_reviews) AS reviewed
  FROM (SELECT DISTINCT * FROM flagged) a
)
"""

ALERT_REVIEW_SQL = _ALERTS_SQL + "SELECT * FROM alerts"


def run_alerts_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored alerts (no search parameter given)."""
    return history.alerts_search(_reviewed_alerts(spark, data_dir))


ALERTS_SEARCH_SQL = ALERT_REVIEW_SQL


def run_alerts_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed high-risk alerts, newest first."""
    return history.alerts_high_risk(_reviewed_alerts(spark, data_dir))


ALERTS_HIGH_RISK_SQL = _ALERTS_SQL + """
SELECT * FROM alerts WHERE NOT reviewed AND risk_level = 'ALTO_RIESGO'
ORDER BY created_at DESC, transaction_id
"""


def run_alerts_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed alerts per risk level."""
    return history.alerts_by_risk(_reviewed_alerts(spark, data_dir))


ALERTS_BY_RISK_SQL = _ALERTS_SQL + """
SELECT risk_level, COUNT(*) AS alert_count FROM alerts WHERE NOT reviewed GROUP BY 1 ORDER BY 1
"""


def run_alerts_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per customer, most first."""
    return history.alerts_top_customers(_reviewed_alerts(spark, data_dir))


ALERTS_TOP_CUSTOMERS_SQL = _ALERTS_SQL + """
SELECT customer_id, COUNT(*) AS alert_count FROM alerts GROUP BY 1
ORDER BY alert_count DESC, customer_id NULLS FIRST
"""


# ---------------------------------------------------------------------------- sales reports


def _sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    return stores.store_sales_reports(tx, products, AS_OF, T.work_folder(spark, "sales_reports"))


def run_sales_reports_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-date, category and region sales reports and return them."""
    return _sales_reports(spark, data_dir)


SALES_REPORTS_STORE_SQL = f"""
SELECT CAST(t.transaction_date AS DATE) AS report_date, p.category, t.region,
       SUM(t.amount) AS total_sales, SUM(t.quantity) AS total_quantity,
       COUNT(t.transaction_id) AS transaction_count, AVG(t.amount) AS avg_ticket,
       COUNT(DISTINCT t.customer_id) AS unique_customers, TIMESTAMP '{AS_OF}' AS created_at
FROM transactions t JOIN products p ON t.product_id = p.product_id
WHERE t.transaction_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def run_sales_reports_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales reports of the 30 days up to the store's as-of date (the default form)."""
    return history.sales_reports_search(_sales_reports(spark, data_dir), as_of=AS_OF)


SALES_REPORTS_SEARCH_SQL = (
    "WITH r AS (" + SALES_REPORTS_STORE_SQL + ") SELECT * FROM r WHERE report_date BETWEEN "
    f"DATE '{AS_OF[:10]}' - INTERVAL 30 DAY AND DATE '{AS_OF[:10]}'"
)


def run_sales_reports_search_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales reports of one category in the last two months of 2024, newest first."""
    reports = _sales_reports(spark, data_dir)
    return history.sales_reports_search(reports, category="Computing", start="2024-11-01", end="2024-12-31")


SALES_REPORTS_SEARCH_BY_CATEGORY_SQL = (
    "WITH r AS (" + SALES_REPORTS_STORE_SQL + ") SELECT * FROM r WHERE category = 'Computing' "
    "AND report_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31' ORDER BY report_date DESC, region NULLS FIRST"
)


def run_sales_reports_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored sales reports with the highest sales."""
    return history.sales_reports_top(_sales_reports(spark, data_dir), 10)


SALES_REPORTS_TOP_SQL = (
    "WITH r AS (" + SALES_REPORTS_STORE_SQL + ") SELECT * FROM r ORDER BY total_sales DESC, "
    "report_date NULLS FIRST, category NULLS FIRST, region NULLS FIRST LIMIT 10"
)


# ---------------------------------------------------------------------------- performance


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    path = T.work_folder(spark, "product_performance")
    earlier = tx.filter(F.col("transaction_date") < L.ts(MID_SNAPSHOT))
    stores.store_product_performance(earlier, products, MID_SNAPSHOT, path)
    return stores.store_product_performance(tx, products, AS_OF, path)


def run_product_performance_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a performance snapshot as of 2025-01-01 in an empty store and return it."""
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    path = T.work_folder(spark, "product_performance")
    return stores.store_product_performance(tx, products, AS_OF, path)


def _performance_sql(as_of: str, where: str = "") -> str:
    return f"""
SELECT product_id, product_name, category, total_revenue, total_quantity, transaction_count,
       avg_ticket, unique_customers,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST,
            product_name NULLS FIRST, category NULLS FIRST) AS INTEGER) AS rank_overall,
       CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST,
            product_id NULLS FIRST, product_name NULLS FIRST) AS INTEGER) AS rank_in_category,
       TIMESTAMP '{as_of}' AS analysis_date, TIMESTAMP '{as_of}' AS created_at
FROM (
  SELECT p.product_id, p.product_name, p.category, SUM(t.amount) AS total_revenue,
         SUM(t.quantity) AS total_quantity, COUNT(t.transaction_id) AS transaction_count,
         AVG(t.amount) AS avg_ticket, COUNT(DISTINCT t.customer_id) AS unique_customers
  FROM transactions t JOIN products p ON t.product_id = p.product_id {where}
  GROUP BY 1, 2, 3
)"""


PRODUCT_PERFORMANCE_STORE_SQL = _performance_sql(AS_OF)

_SNAPSHOTS_SQL = (
    "WITH s AS ("
    + _performance_sql(MID_SNAPSHOT, f"WHERE t.transaction_date < TIMESTAMP '{MID_SNAPSHOT}'")
    + " UNION ALL "
    + _performance_sql(AS_OF)
    + ")\n"
)


def run_performance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both snapshots for the Audio category."""
    return history.performance_search(_snapshots(spark, data_dir), category=PERFORMANCE_CATEGORY)


PERFORMANCE_SEARCH_SQL = _SNAPSHOTS_SQL + f"SELECT * FROM s WHERE category = '{PERFORMANCE_CATEGORY}'"


def run_performance_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten snapshot rows by revenue across both snapshots."""
    return history.performance_top_revenue(_snapshots(spark, data_dir), 10)


PERFORMANCE_TOP_REVENUE_SQL = _SNAPSHOTS_SQL + """
SELECT product_id, product_name, category, total_revenue, analysis_date, rank_overall FROM s
ORDER BY total_revenue DESC, product_id NULLS FIRST, analysis_date DESC, product_name NULLS FIRST,
         category NULLS FIRST
LIMIT 10
"""


def run_performance_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot rows in overall rank order."""
    return history.performance_by_rank(_snapshots(spark, data_dir))


PERFORMANCE_BY_RANK_SQL = _SNAPSHOTS_SQL + """
SELECT product_id, product_name, category, total_revenue, rank_overall, rank_in_category,
       analysis_date FROM s
ORDER BY rank_overall NULLS LAST, analysis_date, product_id, product_name NULLS FIRST, category NULLS FIRST
"""


def run_performance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's row of its newest snapshot."""
    return history.performance_latest(_snapshots(spark, data_dir))


PERFORMANCE_LATEST_SQL = _SNAPSHOTS_SQL + """
SELECT product_id, product_name, category, total_revenue, transaction_count, rank_overall,
       analysis_date
FROM s QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY analysis_date DESC,
                                  product_name NULLS FIRST, category NULLS FIRST) = 1
ORDER BY product_id
"""


def run_result_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the stored sales reports, alerts and performance snapshots."""
    return history.result_table_counts(
        _sales_reports(spark, data_dir), _reviewed_alerts(spark, data_dir), _snapshots(spark, data_dir)
    )


# ---------------------------------------------------------------------------- run history


def run_runs_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently started load runs."""
    return history.runs_search(T.job_runs(spark, data_dir))


RUNS_SEARCH_SQL = "SELECT * FROM job_runs ORDER BY start_time DESC, run_id DESC LIMIT 10"


def run_runs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's latest successful run."""
    return history.runs_latest(T.job_runs(spark, data_dir), RUN_STATUS)


RUNS_LATEST_SQL = f"""
SELECT * FROM job_runs WHERE status = '{RUN_STATUS}'
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY end_time DESC NULLS LAST, run_id DESC) = 1
ORDER BY job_name
"""


def run_runs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of runs per status."""
    return history.runs_by_status(T.job_runs(spark, data_dir))


RUNS_BY_STATUS_SQL = "SELECT status, COUNT(*) AS run_count FROM job_runs GROUP BY 1 ORDER BY 1"


def run_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success metrics of the nightly ETL job."""
    return history.run_metrics(T.job_runs(spark, data_dir), METRICS_JOB)


RUN_METRICS_SQL = f"""
SELECT '{METRICS_JOB}' AS job_name, COALESCE(AVG(duration_ms), 0.0) AS avg_duration_ms,
       COALESCE(SUM(records_processed), 0) AS total_records_processed,
       COUNT(*) AS successful_executions
FROM job_runs WHERE job_name = '{METRICS_JOB}' AND status = 'SUCCESS'
"""


# ---------------------------------------------------------------------------- loads


def run_etl_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals of the strictly cleaned, product-enriched transactions."""
    clean = cleaning.clean_strict(T.transactions(spark, data_dir))
    return sales.category_totals(joins.left_join_products(clean, T.products(spark, data_dir)))


_STRICT_SQL = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date ASC NULLS LAST,
      customer_id, product_id, quantity, amount, payment_method, region, received_at) AS rn
    FROM transactions
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
      AND payment_method IS NOT NULL AND region IS NOT NULL AND received_at IS NOT NULL
  ) WHERE rn = 1 AND amount > 0
), e AS (
  SELECT c.*, p.product_name, p.category, p.price
  FROM c LEFT JOIN products p ON c.product_id = p.product_id
)
"""

ETL_CATEGORY_TOTALS_SQL = _STRICT_SQL + """
SELECT category, SUM(amount) AS total_sales, COUNT(*) AS transaction_count, AVG(amount) AS avg_amount
FROM e GROUP BY category
"""


def _tables(data_dir: str) -> tuple[str, str]:
    return f"{data_dir}/transactions.parquet", f"{data_dir}/products.parquet"


def run_etl_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load once into an empty warehouse and return the stored totals."""
    tx_path, products_path = _tables(data_dir)
    warehouse = T.work_folder(spark, "warehouse")
    return loads.etl_daily_load(spark, tx_path, products_path, warehouse, "etl-nightly").rows


ETL_DAILY_LOAD_SQL = _STRICT_SQL + """
SELECT category, SUM(amount) AS total_sales, COUNT(*) AS transaction_count,
       SUM(amount) / COUNT(*) AS avg_amount, 'etl-nightly' AS run_id
FROM e GROUP BY category
"""


def run_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched clean rows as snapshot ``enriched_transactions`` of one run id and
    return the snapshot read back."""
    clean = cleaning.clean_strict(T.transactions(spark, data_dir))
    enriched = joins.left_join_products(clean, T.products(spark, data_dir))
    root = T.work_folder(spark, "snapshots")
    folder = files.write_snapshot(enriched, root, "enriched_transactions", "etl-nightly")
    columns = S.TRANSACTIONS.fieldNames()
    return spark.read.parquet(folder).select(*columns, "product_name", "category", "price")


PARQUET_SNAPSHOT_SQL = _STRICT_SQL + "SELECT * FROM e"


def run_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily reports of 2023 and 2024: as first published, and with late sales."""
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    path = T.work_folder(spark, "report_versions")
    return restatement.restate_reports(tx, products, reports.date_span(spark, *REPORT_SPAN), path)


REPORT_RESTATEMENT_SQL = f"""
WITH t AS (
  SELECT *, CAST(transaction_date AS DATE) AS report_date,
         received_at >= CAST(transaction_date AS DATE) + INTERVAL 27 HOUR AS late
  FROM transactions WHERE transaction_date IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS report_date, 1 AS version
  FROM generate_series(DATE '{REPORT_SPAN[0]}', DATE '{REPORT_SPAN[1]}', INTERVAL 1 DAY) g(d)
  UNION ALL
  SELECT DISTINCT report_date, 2 FROM t
  WHERE late AND report_date BETWEEN DATE '{REPORT_SPAN[0]}' AND DATE '{REPORT_SPAN[1]}'
), v AS (
  SELECT t.*, version FROM t JOIN days USING (report_date) WHERE version = 2 OR NOT late
), j AS (
  SELECT v.report_date, v.version, p.category, p.product_name FROM v JOIN products p USING (product_id)
), c AS (
  SELECT report_date, version, category FROM j GROUP BY report_date, version, category
  QUALIFY row_number() OVER (PARTITION BY report_date, version ORDER BY COUNT(*) DESC, category NULLS FIRST) = 1
), n AS (
  SELECT report_date, version, product_name FROM j GROUP BY report_date, version, product_name
  QUALIFY row_number() OVER (PARTITION BY report_date, version ORDER BY COUNT(*) DESC, product_name NULLS FIRST) = 1
), m AS (
  SELECT report_date, version, SUM(amount) AS total_sales, COUNT(transaction_id) AS total_transactions,
         COUNT(DISTINCT customer_id) AS unique_customers, AVG(amount) AS avg_ticket, TRUE AS found
  FROM v GROUP BY ALL
)
SELECT report_date, version, CASE WHEN found THEN total_sales ELSE 0 END AS total_sales,
       COALESCE(total_transactions, 0) AS total_transactions, COALESCE(unique_customers, 0) AS unique_customers,
       CASE WHEN found THEN avg_ticket ELSE 0 END AS avg_ticket,
       COALESCE(category, 'N/A') AS top_category, COALESCE(product_name, 'N/A') AS top_product
FROM days LEFT JOIN m USING (report_date, version) LEFT JOIN c USING (report_date, version) LEFT JOIN n USING (report_date, version)
"""


def run_period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers of every month of 2023 and 2024, of both years and of all, from
    one stored summary per day."""
    path = T.work_folder(spark, "daily_customers")
    daily_customers.add_daily_customers(T.transactions(spark, data_dir), path)
    starts = F.explode(F.sequence(L.day(REPORT_SPAN[0]), L.day(REPORT_SPAN[1]), F.expr("interval 1 month")))
    months = spark.range(1).select(starts.alias("start_date")).withColumn("end_date", F.last_day("start_date"))
    years = spark.createDataFrame([("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-12-31"), REPORT_SPAN], "a string, b string")
    years = years.select(F.to_date("a").alias("start_date"), F.to_date("b").alias("end_date"))
    return daily_customers.period_customers(spark, path, months.unionByName(years))


def run_sales_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reports stored in July 2024 and brought up to date at the end of the year: only dates with sales
    received since then are computed again, which their ``created_at`` shows."""
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    path = T.work_folder(spark, "sales_reports")
    changed_dates.refresh_sales_reports(tx.filter(F.col("received_at") < L.ts(MID_SNAPSHOT)), products, MID_SNAPSHOT, path)
    return changed_dates.refresh_sales_reports(tx, products, AS_OF, path)


SALES_REPORTS_REFRESH_SQL = f"""
WITH t AS (
  SELECT *, CAST(transaction_date AS DATE) AS report_date FROM transactions WHERE transaction_date IS NOT NULL
), days AS (
  SELECT report_date, CASE WHEN bool_or(received_at >= TIMESTAMP '{MID_SNAPSHOT}') THEN TIMESTAMP '{AS_OF}'
                           ELSE TIMESTAMP '{MID_SNAPSHOT}' END AS created_at
  FROM t GROUP BY report_date
)
SELECT report_date, p.category, t.region, SUM(t.amount) AS total_sales, SUM(t.quantity) AS total_quantity,
       COUNT(t.transaction_id) AS transaction_count, AVG(t.amount) AS avg_ticket,
       COUNT(DISTINCT t.customer_id) AS unique_customers, created_at
FROM t JOIN products p ON t.product_id = p.product_id JOIN days USING (report_date)
GROUP BY report_date, p.category, t.region, created_at
"""


PRODUCT_BUCKETS = 8


def run_monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sale rows per known product and calendar month.

    Sales (by month) and catalog are stored in buckets of ``product_id`` first; the join and the sums
    then work bucket by bucket.  Catalog rows that repeat an id count each on its own.
    """
    folder = T.work_folder(spark, "buckets")
    name = folder.rsplit("-", 1)[-1]
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    count = buckets.bucket_count(tx, PRODUCT_BUCKETS)
    sold = buckets.write_bucketed(tx, f"sales_{name}", f"{folder}/sales", "product_id", count, "transaction_date")
    catalog = buckets.write_bucketed(products, f"catalog_{name}", f"{folder}/catalog", "product_id", count)
    return sales.monthly_product_sales(sold, catalog)


MONTHLY_PRODUCT_SALES_SQL = """
SELECT product_id, p.product_name, p.category, strftime(transaction_date, '%Y-%m') AS export_month,
       SUM(amount) AS total_sales, COUNT(*) AS transaction_count
FROM transactions t JOIN products p USING (product_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
"""


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows newer than 2024-12-01 into an empty incremental table; return them."""
    tx_path, _ = _tables(data_dir)
    warehouse = T.work_folder(spark, "warehouse")
    return loads.incremental_load(spark, tx_path, warehouse, SINCE, "incremental-1").rows


INCREMENTAL_LOAD_SQL = f"SELECT * FROM transactions WHERE transaction_date > TIMESTAMP '{SINCE}'"


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load and the nightly load once each and return their audit rows."""
    tx_path, products_path = _tables(data_dir)
    warehouse = T.work_folder(spark, "warehouse")
    loads.incremental_load(spark, tx_path, warehouse, SINCE, "incremental-1")
    loads.etl_daily_load(spark, tx_path, products_path, warehouse, "etl-nightly")
    return loads.read_audit(spark, f"{warehouse}/job_runs").select(
        "job_name",
        "status",
        "start_time",
        "end_time",
        "duration_ms",
        "records_processed",
        "records_failed",
        "error_message",
        "execution_params",
    )


def run_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transactions partitioned by event month and return the export read back."""
    path = T.work_folder(spark, "export")
    files.export_by_month(T.transactions(spark, data_dir), path)
    return files.read_export(spark, path, S.TRANSACTIONS)


PARTITIONED_EXPORT_SQL = "SELECT *, strftime(transaction_date, '%Y-%m') AS export_month FROM transactions"


CLOSE_START, CLOSE_END = "2024-11-01", "2024-12-31"


def run_nightly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close November and December 2024 day by day: alerts first, then the report that counts them."""
    root = T.work_folder(spark, "close")
    stored = stores.close_days(
        T.transactions(spark, data_dir), T.products(spark, data_dir), CLOSE_START, CLOSE_END, f"{root}/alerts", f"{root}/reports"
    )
    return stored.drop("generated_at")
