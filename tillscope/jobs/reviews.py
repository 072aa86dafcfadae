"""Jobs on fraud cases and the analysts' decisions on them.

As in the other job modules, a constant ending in ``_SQL`` states the result of its job in plain SQL
over views named after the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.fraud import _SCORED_SQL
from tillscope.operators import cases, triage
from tillscope.sources import tables as T

TRIAGE_CUTOFF = dt.datetime(2024, 7, 1)

_CASES_SQL = _SCORED_SQL + r"""
, numbered AS (
  SELECT *, transaction_id || '#' || row_number() OVER (PARTITION BY transaction_id ORDER BY
      received_at NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
      amount NULLS FIRST, transaction_date NULLS FIRST, payment_method NULLS FIRST, region NULLS FIRST) AS alert_id
  FROM (SELECT DISTINCT * FROM f)
), said AS (
  SELECT alert_id, decided_at, decision_id,
         lower(regexp_replace(verdict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS verdict
  FROM alert_decisions
), decided AS (
  SELECT alert_id, arg_max(verdict, (decided_at, decision_id)) FILTER (WHERE verdict IN ('fraud', 'legitimate')) AS verdict
  FROM said GROUP BY alert_id
)
"""


def run_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud alert with a stable id of its own, its review state and its current verdict."""
    return cases.alert_cases(T.transactions(spark, data_dir), T.read_table(spark, data_dir, "alert_decisions"))


ALERT_CASES_SQL = _CASES_SQL + """
SELECT n.alert_id, transaction_id, customer_id, amount, fraud_risk AS risk_level,
       d.alert_id IS NOT NULL AS reviewed, d.verdict
FROM numbered n LEFT JOIN decided d ON n.alert_id = d.alert_id
WHERE is_outlier OR fraud_risk IN ('MEDIO_RIESGO', 'ALTO_RIESGO')
"""


def run_fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each outlier threshold and risk level against the analysts' verdicts."""
    return cases.rule_backtest(T.transactions(spark, data_dir), T.read_table(spark, data_dir, "alert_decisions"))


FRAUD_RULE_BACKTEST_SQL = _CASES_SQL + """
, judged AS (
  SELECT n.*, d.verdict, m.mu, m.sigma FROM numbered n LEFT JOIN decided d ON n.alert_id = d.alert_id CROSS JOIN m
), hits AS (
  SELECT 'k=' || k AS rule, deviation IS NOT NULL AND (amount < mu - k * sigma OR amount > mu + k * sigma) AS hit, verdict
  FROM judged CROSS JOIN (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0]) AS k)
  UNION ALL
  SELECT risk, fraud_risk = risk, verdict FROM judged CROSS JOIN (SELECT unnest(['MEDIO_RIESGO', 'ALTO_RIESGO']) AS risk)
)
SELECT rule, COUNT(*) FILTER (WHERE hit) AS flagged, COUNT(*) FILTER (WHERE hit AND verdict = 'fraud') AS fraud,
       COUNT(*) FILTER (WHERE hit AND verdict = 'legitimate') AS legitimate,
       COUNT(*) FILTER (WHERE hit AND verdict = 'fraud') / NULLIF(COUNT(*) FILTER (WHERE hit AND verdict IS NOT NULL), 0) AS precision,
       COUNT(*) FILTER (WHERE hit AND verdict = 'fraud') / NULLIF(COUNT(*) FILTER (WHERE verdict = 'fraud'), 0) AS recall
FROM hits GROUP BY rule
"""


def run_alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts still undecided in July 2024, ranked by what the verdicts until then say of fraud."""
    tx, products = T.transactions(spark, data_dir), T.products(spark, data_dir)
    return triage.alert_triage(tx, products, T.read_table(spark, data_dir, "alert_decisions"), TRIAGE_CUTOFF)
