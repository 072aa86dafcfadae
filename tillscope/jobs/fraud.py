"""Fraud screening jobs over the input folder.

The ``_SQL`` constants restate each job in plain SQL over views named after the input tables;
the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import fraud
from tillscope.plans import arrival_screen
from tillscope.sources import tables as T

K = 3.0
NEW_ROWS_CUTOFF = "2024-07-01 00:00:00"


def run_suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions that are 3-sigma amount outliers or trip the risk rule."""
    return fraud.suspicious_transactions(T.transactions(spark, data_dir), K)


_SCORED_SQL = f"""
WITH m AS (
  SELECT AVG(amount) FILTER (WHERE NOT isnan(amount)) AS mu,
         STDDEV_SAMP(amount) FILTER (WHERE NOT isnan(amount)) AS sigma
  FROM transactions
), s AS (
  SELECT t.*,
    CASE WHEN isnan(t.amount) THEN NULL ELSE abs(t.amount - m.mu) / NULLIF(m.sigma, 0) END AS deviation,
    m.mu, m.sigma
  FROM transactions t CROSS JOIN m
), f AS (
  SELECT s.* EXCLUDE (mu, sigma),
    COALESCE(deviation IS NOT NULL AND (amount < mu - {K} * sigma OR amount > mu + {K} * sigma), FALSE)
      AS is_outlier,
    CASE WHEN amount IS NULL THEN 'DESCONOCIDO' WHEN amount < 50 THEN 'BAJO'
      WHEN amount < 200 THEN 'MEDIO' WHEN amount < 500 THEN 'ALTO' ELSE 'MUY_ALTO' END
      AS amount_category,
    CASE WHEN amount IS NULL OR quantity IS NULL THEN 'DESCONOCIDO'
      WHEN NOT isnan(amount) AND amount > 1000 AND quantity > 10 THEN 'ALTO_RIESGO'
      WHEN (NOT isnan(amount) AND amount > 1000) OR quantity > 10 THEN 'MEDIO_RIESGO'
      ELSE 'BAJO_RIESGO' END AS fraud_risk
  FROM s
), flagged AS (
  SELECT * FROM f WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO')
)
"""

SUSPICIOUS_TRANSACTIONS_SQL = (
    _SCORED_SQL + "SELECT * FROM flagged ORDER BY deviation DESC NULLS LAST, transaction_id"
)


def run_fraud_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged-row patterns per customer id."""
    return fraud.fraud_by_customer(T.transactions(spark, data_dir), K)


FRAUD_BY_CUSTOMER_SQL = _SCORED_SQL + """
SELECT customer_id, COUNT(*) AS suspicious_count, SUM(amount) AS total_suspicious_amount,
       AVG(amount) AS avg_suspicious_amount, MAX(deviation) AS max_deviation,
       list_sort(list(fraud_risk)) AS risk_levels
FROM flagged GROUP BY customer_id
ORDER BY suspicious_count DESC, customer_id NULLS FIRST
"""


def run_fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged-row patterns per known product."""
    return fraud.fraud_by_product(T.transactions(spark, data_dir), T.products(spark, data_dir), K)


FRAUD_BY_PRODUCT_SQL = _SCORED_SQL + """
SELECT p.product_id, p.product_name, p.category, COUNT(*) AS fraud_count,
       SUM(f.amount) AS total_fraud_amount, AVG(f.deviation) AS avg_deviation
FROM flagged f JOIN products p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
ORDER BY fraud_count DESC, product_id, product_name NULLS FIRST, category NULLS FIRST
"""


def run_fraud_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the fraud screen."""
    return fraud.fraud_statistics(T.transactions(spark, data_dir), K)


FRAUD_STATISTICS_SQL = _SCORED_SQL + """
, counts AS (SELECT fraud_risk, COUNT(*) AS n FROM flagged GROUP BY fraud_risk)
SELECT (SELECT COUNT(*) FROM transactions) AS total_transactions,
       (SELECT COUNT(*) FROM flagged) AS suspicious_transactions,
       100.0 * (SELECT COUNT(*) FROM flagged) / NULLIF((SELECT COUNT(*) FROM transactions), 0)
         AS fraud_rate,
       (SELECT map_from_entries(list((fraud_risk, n) ORDER BY fraud_risk)) FROM counts)
         AS risk_level_counts,
       (SELECT SUM(amount) FROM flagged) AS total_suspicious_amount,
       (SELECT AVG(amount) FROM flagged) AS avg_suspicious_amount
"""


def run_fraud_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged rows per sale region."""
    return fraud.fraud_by_region(T.transactions(spark, data_dir), K)


FRAUD_BY_REGION_SQL = _SCORED_SQL + """
SELECT region, COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO'))
         AS suspicious_transactions,
       100.0 * COUNT(*) FILTER (WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO'))
         / COUNT(*) AS suspicious_pct
FROM f GROUP BY region ORDER BY suspicious_pct DESC, region NULLS FIRST
"""


def run_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw sales repeating customer, product and amount, with no time limit."""
    return fraud.duplicate_transactions(T.transactions(spark, data_dir))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT customer_id, product_id, amount, COUNT(*) AS occurrence_count,
       list({'transaction_date': transaction_date, 'transaction_id': transaction_id}
            ORDER BY transaction_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST) AS occurrences
FROM transactions GROUP BY customer_id, product_id, amount HAVING COUNT(*) > 1
ORDER BY occurrence_count DESC, customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST
"""


def run_fraud_screen_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen rows from 2024-07-01 against the amount model fitted on earlier rows."""
    return fraud.fraud_screen_new_rows(T.transactions(spark, data_dir), NEW_ROWS_CUTOFF, K)


FRAUD_SCREEN_NEW_ROWS_SQL = f"""
WITH m AS (
  SELECT AVG(amount) FILTER (WHERE NOT isnan(amount)) AS mu,
         STDDEV_SAMP(amount) FILTER (WHERE NOT isnan(amount)) AS sigma
  FROM transactions WHERE transaction_date < TIMESTAMP '{NEW_ROWS_CUTOFF}'
), s AS (
  SELECT t.transaction_id, t.customer_id, t.product_id, t.quantity, t.amount, t.transaction_date,
    CASE WHEN isnan(t.amount) THEN NULL ELSE abs(t.amount - m.mu) / NULLIF(m.sigma, 0) END AS deviation,
    m.mu, m.sigma
  FROM transactions t CROSS JOIN m
  WHERE t.transaction_date >= TIMESTAMP '{NEW_ROWS_CUTOFF}'
), f AS (
  SELECT transaction_id, customer_id, product_id, quantity, amount, transaction_date, deviation,
    COALESCE(deviation IS NOT NULL AND (amount < mu - {K} * sigma OR amount > mu + {K} * sigma), FALSE)
      AS is_outlier,
    CASE WHEN amount IS NULL THEN 'DESCONOCIDO' WHEN amount < 50 THEN 'BAJO'
      WHEN amount < 200 THEN 'MEDIO' WHEN amount < 500 THEN 'ALTO' ELSE 'MUY_ALTO' END
      AS amount_category,
    CASE WHEN amount IS NULL OR quantity IS NULL THEN 'DESCONOCIDO'
      WHEN NOT isnan(amount) AND amount > 1000 AND quantity > 10 THEN 'ALTO_RIESGO'
      WHEN (NOT isnan(amount) AND amount > 1000) OR quantity > 10 THEN 'MEDIO_RIESGO'
      ELSE 'BAJO_RIESGO' END AS fraud_risk,
    mu, sigma
  FROM s
)
SELECT * FROM f WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO')
"""


def run_arrival_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale that looked suspicious on the day it arrived, judged by the amounts of earlier days only."""
    return arrival_screen.screen_arrivals(T.transactions(spark, data_dir), T.work_folder(spark, "amount_moments"), K)


ARRIVAL_SCREEN_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST(received_at AS DATE) AS day FROM transactions
), m AS (
  SELECT day, AVG(amount) AS mu, STDDEV_SAMP(amount) AS sigma
  FROM days JOIN transactions ON CAST(received_at AS DATE) < day AND NOT isnan(amount)
  GROUP BY day
), s AS (
  SELECT t.*,
    CASE WHEN isnan(t.amount) THEN NULL ELSE abs(t.amount - m.mu) / NULLIF(m.sigma, 0) END AS deviation,
    m.mu, m.sigma
  FROM transactions t LEFT JOIN m ON CAST(t.received_at AS DATE) = m.day
), f AS (
  SELECT s.* EXCLUDE (mu, sigma),
    COALESCE(deviation IS NOT NULL AND (amount < mu - {K} * sigma OR amount > mu + {K} * sigma), FALSE)
      AS is_outlier,
    CASE WHEN amount IS NULL THEN 'DESCONOCIDO' WHEN amount < 50 THEN 'BAJO'
      WHEN amount < 200 THEN 'MEDIO' WHEN amount < 500 THEN 'ALTO' ELSE 'MUY_ALTO' END
      AS amount_category,
    CASE WHEN amount IS NULL OR quantity IS NULL THEN 'DESCONOCIDO'
      WHEN NOT isnan(amount) AND amount > 1000 AND quantity > 10 THEN 'ALTO_RIESGO'
      WHEN (NOT isnan(amount) AND amount > 1000) OR quantity > 10 THEN 'MEDIO_RIESGO'
      ELSE 'BAJO_RIESGO' END AS fraud_risk,
    mu, sigma
  FROM s
)
SELECT * FROM f WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO')
"""


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per registered customer id."""
    return fraud.customer_profile(T.transactions(spark, data_dir), T.customers(spark, data_dir), K)


def run_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client retry next to the transaction it retries."""
    return fraud.retry_chains(T.transactions(spark, data_dir))


RETRY_CHAINS_SQL = """
WITH o AS (
  SELECT transaction_id AS original_id,
         arg_min({'d': transaction_date, 'c': customer_id, 'p': product_id, 'a': amount},
                 {'n': transaction_date IS NULL, 'd': transaction_date}) AS v
  FROM transactions WHERE NOT suffix(transaction_id, '-R') GROUP BY transaction_id
)
SELECT r.transaction_id AS retry_id, left(r.transaction_id, length(r.transaction_id) - 2) AS original_id,
       r.customer_id, r.product_id, r.amount, r.transaction_date AS retry_date,
       o.v.d AS original_date, o.v.a AS original_amount,
       epoch_us(r.transaction_date - o.v.d) / 60000000.0 AS minutes_after,
       CASE WHEN o.original_id IS NULL THEN NULL
            ELSE r.customer_id IS NOT DISTINCT FROM o.v.c AND r.product_id IS NOT DISTINCT FROM o.v.p
                 AND r.amount IS NOT DISTINCT FROM o.v.a END AS same_charge,
       COALESCE(r.amount > 0 AND o.v.a > 0, FALSE) AS both_charged
FROM transactions r LEFT JOIN o ON left(r.transaction_id, length(r.transaction_id) - 2) = o.original_id
WHERE suffix(r.transaction_id, '-R')
"""


def run_refund_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund share and refunded amount per known product."""
    return fraud.refund_rate_by_product(T.transactions(spark, data_dir), T.products(spark, data_dir))


REFUND_RATE_BY_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, p.category, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE t.amount < 0) AS refund_rows,
       100.0 * COUNT(*) FILTER (WHERE t.amount < 0) / COUNT(*) AS refund_pct,
       COALESCE(-SUM(t.amount) FILTER (WHERE t.amount < 0), 0.0) AS refunded_amount
FROM transactions t JOIN products p ON t.product_id = p.product_id
GROUP BY 1, 2, 3
"""
