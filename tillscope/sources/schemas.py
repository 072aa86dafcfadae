"""Declared schemas of the input tables and of the stored result tables.

Inputs are never read with schema inference: every reader passes one of these schemas, so a
file whose types drift fails loudly instead of silently changing the meaning of a rule.
Event times are wall-clock ``timestamp_ntz`` values; no time-zone shift is ever applied.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("amount", DoubleType()),
    ("transaction_date", TimestampNTZType()),
    ("payment_method", StringType()),
    ("region", StringType()),
    ("received_at", TimestampNTZType()),
)

#: A sale as the shop exports it: without the time of arrival.
SHOP_SALES = StructType([f for f in TRANSACTIONS.fields if f.name != "received_at"])

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock", IntegerType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("region", StringType()),
    ("age", IntegerType()),
    ("registration_date", DateType()),
)

JOB_RUNS = _schema(
    ("run_id", LongType()),
    ("job_name", StringType()),
    ("status", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("duration_ms", LongType()),
    ("records_processed", LongType()),
    ("records_failed", LongType()),
    ("error_message", StringType()),
    ("execution_params", StringType()),
    ("created_at", TimestampNTZType()),
)

ALERT_REVIEWS = _schema(
    ("review_id", LongType()),
    ("transaction_id", StringType()),
    ("reviewer", StringType()),
    ("reviewed_at", TimestampNTZType()),
    ("note", StringType()),
)

ALERT_DECISIONS = _schema(
    ("decision_id", LongType()),
    ("alert_id", StringType()),
    ("reviewer", StringType()),
    ("decided_at", TimestampNTZType()),
    ("verdict", StringType()),
)

INPUTS: dict[str, StructType] = {
    "transactions": TRANSACTIONS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "job_runs": JOB_RUNS,
    "alert_reviews": ALERT_REVIEWS,
    "alert_decisions": ALERT_DECISIONS,
}

TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()

# Result tables written by the stores in tillscope.plans.

DAILY_REPORTS = _schema(
    ("report_date", DateType()),
    ("total_sales", DoubleType()),
    ("total_transactions", LongType()),
    ("unique_customers", LongType()),
    ("avg_ticket", DoubleType()),
    ("top_category", StringType()),
    ("top_product", StringType()),
    ("fraud_alerts_count", LongType()),
    ("generated_at", TimestampNTZType()),
)

FRAUD_ALERTS = _schema(
    ("alert_id", StringType()),
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("amount", DoubleType()),
    ("quantity", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("region", StringType()),
    ("risk_level", StringType()),
    ("amount_category", StringType()),
    ("deviation_from_mean", DoubleType()),
    ("is_outlier", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("reviewed", BooleanType()),
)

SALES_REPORTS = _schema(
    ("report_date", DateType()),
    ("category", StringType()),
    ("region", StringType()),
    ("total_sales", DoubleType()),
    ("total_quantity", LongType()),
    ("transaction_count", LongType()),
    ("avg_ticket", DoubleType()),
    ("unique_customers", LongType()),
    ("created_at", TimestampNTZType()),
)

PRODUCT_PERFORMANCE = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("total_revenue", DoubleType()),
    ("total_quantity", LongType()),
    ("transaction_count", LongType()),
    ("avg_ticket", DoubleType()),
    ("unique_customers", LongType()),
    ("rank_overall", IntegerType()),
    ("rank_in_category", IntegerType()),
    ("analysis_date", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
)

SALES_AGGREGATED = _schema(
    ("category", StringType()),
    ("total_sales", DoubleType()),
    ("transaction_count", LongType()),
    ("avg_amount", DoubleType()),
    ("run_id", StringType()),
)

STRING_ARRAY = ArrayType(StringType())
