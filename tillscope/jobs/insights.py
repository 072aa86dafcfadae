"""Jobs on customer loyalty, product affinity, stock and sales not loaded yet.

As in the other job modules, a constant ending in ``_SQL`` states the result of its job in plain SQL
over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.cleaning import CLEAN_TRANSACTIONS_SQL as _CLEAN
from tillscope.operators import insights
from tillscope.plans import loads
from tillscope.sources import tables as T

FORECAST_START = "2024-10-01"


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who bought in every later month."""
    return insights.cohort_retention(T.transactions(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH visits AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month
  FROM ({_CLEAN}) WHERE transaction_date IS NOT NULL
), firsts AS (
  SELECT customer_id, min(month) AS cohort FROM visits GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort
)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_since,
       any_value(size) AS cohort_size, count(*) AS active_customers, count(*) / any_value(size) AS retention
FROM visits JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
"""


def run_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least one in a hundred buyers bought both."""
    return insights.product_affinity(T.transactions(spark, data_dir))


PRODUCT_AFFINITY_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({_CLEAN})),
n AS (SELECT count(DISTINCT customer_id) AS buyers FROM bought),
sold AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, a.customers, b.customers, customers_both,
       CAST(customers_both AS DOUBLE) * buyers / (CAST(a.customers AS DOUBLE) * b.customers) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b CROSS JOIN n
WHERE 100 * customers_both >= buyers
"""


def run_stock_out_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product is expected to sell in the 30 days from 2024-10-01, against its stock."""
    return insights.stock_out_forecast(T.transactions(spark, data_dir), T.products(spark, data_dir), FORECAST_START)


def run_unloaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that no successful incremental load in the run history has picked up."""
    return loads.unloaded_transactions(T.transactions(spark, data_dir), T.job_runs(spark, data_dir))


UNLOADED_TRANSACTIONS_SQL = r"""
WITH loads AS (
  SELECT TRY_CAST(substr(execution_params, 7) AS TIMESTAMP) AS since, start_time FROM job_runs
  WHERE job_name = 'INCREMENTAL_PROCESSING' AND status = 'SUCCESS'
    AND regexp_full_match(execution_params, 'since=\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
)
SELECT * FROM transactions t WHERE NOT EXISTS (
  SELECT 1 FROM loads l WHERE t.transaction_date > l.since AND t.received_at <= l.start_time
)
"""
