"""Filtering, cleaning and rule jobs over the input folder.

The ``_SQL`` constants restate each job in plain SQL over views named after the input tables;
the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions import rules
from tillscope.operators import cleaning, filters
from tillscope.sources import tables as T

# Parameters of the ready-to-run jobs.
RANGE_START, RANGE_END = "2024-03-01", "2024-03-31"
SINCE = "2024-12-01 00:00:00"
DAY = "2024-11-29"
EQUALS_PRODUCT_ID = "PROD00000012"
CALENDAR_MONTH = 11
NORMALIZED_COLUMNS = ("payment_method", "region")

TX_COLUMNS = (
    "transaction_id, customer_id, product_id, quantity, amount, transaction_date, "
    "payment_method, region, received_at"
)


def run_filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions from 2024-03-01 00:00 to 2024-03-31 00:00 inclusive (a bare end date means
    its midnight)."""
    return filters.filter_date_range(T.transactions(spark, data_dir), RANGE_START, RANGE_END)


FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM transactions
WHERE transaction_date BETWEEN TIMESTAMP '{RANGE_START} 00:00:00' AND TIMESTAMP '{RANGE_END} 00:00:00'
"""


def run_filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions strictly after 2024-12-01 00:00."""
    return filters.filter_since(T.transactions(spark, data_dir), SINCE)


FILTER_SINCE_SQL = f"SELECT * FROM transactions WHERE transaction_date > TIMESTAMP '{SINCE}'"


def run_filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of 2024-11-29."""
    return filters.filter_day(T.transactions(spark, data_dir), DAY)


FILTER_DAY_SQL = f"""
SELECT * FROM transactions
WHERE transaction_date >= TIMESTAMP '{DAY} 00:00:00'
  AND transaction_date < TIMESTAMP '{DAY} 00:00:00' + INTERVAL 1 DAY
"""


def run_filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of one product id, compared exactly."""
    return filters.filter_equals(T.transactions(spark, data_dir), "product_id", EQUALS_PRODUCT_ID)


FILTER_EQUALS_SQL = f"SELECT * FROM transactions WHERE product_id = '{EQUALS_PRODUCT_ID}'"


def run_filter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of November in any year."""
    return filters.filter_calendar(T.transactions(spark, data_dir), month=CALENDAR_MONTH)


FILTER_CALENDAR_SQL = f"SELECT * FROM transactions WHERE month(transaction_date) = {CALENDAR_MONTH}"


_SURVIVOR_ORDER = (
    "transaction_date ASC NULLS LAST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, "
    "quantity ASC NULLS FIRST, amount ASC NULLS FIRST, payment_method ASC NULLS FIRST, "
    "region ASC NULLS FIRST, received_at ASC NULLS FIRST"
)


def run_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard cleaning of the raw transactions."""
    return cleaning.clean_transactions(T.transactions(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = f"""
SELECT {TX_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND amount IS NOT NULL AND amount > 0 AND quantity > 0
) WHERE rn = 1
"""


def run_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict cleaning of the raw transactions, as the nightly load does it."""
    return cleaning.clean_strict(T.transactions(spark, data_dir))


CLEAN_STRICT_SQL = f"""
SELECT {TX_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
    AND payment_method IS NOT NULL AND region IS NOT NULL AND received_at IS NOT NULL
) WHERE rn = 1 AND amount > 0
"""


def run_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after standard cleaning, with ten clean ids."""
    return cleaning.cleaning_summary(T.transactions(spark, data_dir))


def run_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows standard cleaning removes, with their reason, appended to a quarantine table
    and read back."""
    from tillscope.plans import stores

    return stores.quarantine_rejected(
        T.transactions(spark, data_dir), T.work_folder(spark, "quarantine"), batch_id="rejected"
    )


REJECTED_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT *, CASE
      WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR amount IS NULL
        THEN 'missing_field'
      WHEN NOT (amount > 0) THEN 'bad_amount'
      WHEN quantity IS NULL OR NOT (quantity > 0) THEN 'bad_quantity'
    END AS reason
  FROM transactions
)
SELECT {TX_COLUMNS}, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT {TX_COLUMNS}, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM r WHERE reason IS NULL
) WHERE rn > 1
"""


def run_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with missing amounts and quantities replaced by zero."""
    return cleaning.fill_missing(T.transactions(spark, data_dir))


FILL_MISSING_SQL = """
SELECT transaction_id, customer_id, product_id, CAST(COALESCE(quantity, 0) AS INTEGER) AS quantity,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
       transaction_date, payment_method, region, received_at
FROM transactions
"""


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = T.transactions(spark, data_dir)
    pct = rules.discount_pct("amount")
    return tx.withColumns(
        {
            "amount_category": rules.amount_band("amount"),
            "fraud_risk": rules.fraud_risk("amount", "quantity"),
            "discount_pct": pct,
            "amount_with_discount": rules.amount_with_discount("amount", pct),
        }
    )


def run_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with amount band, risk level, discount and discounted amount."""
    return _enriched(spark, data_dir)


_BAND_SQL = """CASE WHEN amount IS NULL THEN 'DESCONOCIDO' WHEN amount < 50 THEN 'BAJO'
  WHEN amount < 200 THEN 'MEDIO' WHEN amount < 500 THEN 'ALTO' ELSE 'MUY_ALTO' END"""
_RISK_SQL = """CASE WHEN amount IS NULL OR quantity IS NULL THEN 'DESCONOCIDO'
  WHEN NOT isnan(amount) AND amount > 1000 AND quantity > 10 THEN 'ALTO_RIESGO'
  WHEN (NOT isnan(amount) AND amount > 1000) OR quantity > 10 THEN 'MEDIO_RIESGO'
  ELSE 'BAJO_RIESGO' END"""
_DISCOUNT_SQL = """CASE WHEN amount IS NULL THEN 0.0 WHEN amount < 50 THEN 0.0
  WHEN amount < 200 THEN 5.0 WHEN amount < 500 THEN 10.0 ELSE 15.0 END"""

ENRICH_TRANSACTIONS_SQL = f"""
SELECT *, {_BAND_SQL} AS amount_category, {_RISK_SQL} AS fraud_risk,
       {_DISCOUNT_SQL} AS discount_pct, amount - amount * ({_DISCOUNT_SQL}) / 100 AS amount_with_discount
FROM transactions
"""


def run_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's amount band."""
    return T.transactions(spark, data_dir).select(
        "transaction_id", "amount", rules.amount_band("amount").alias("amount_category")
    )


AMOUNT_BANDS_SQL = f"SELECT transaction_id, amount, {_BAND_SQL} AS amount_category FROM transactions"


def run_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's rule-based risk level."""
    return T.transactions(spark, data_dir).select(
        "transaction_id",
        "amount",
        "quantity",
        rules.fraud_risk("amount", "quantity").alias("fraud_risk"),
    )


RISK_LEVELS_SQL = f"SELECT transaction_id, amount, quantity, {_RISK_SQL} AS fraud_risk FROM transactions"


def run_discount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's discount percentage."""
    return T.transactions(spark, data_dir).select(
        "transaction_id", "amount", rules.discount_pct("amount").alias("discount_pct")
    )


DISCOUNT_TIERS_SQL = f"SELECT transaction_id, amount, {_DISCOUNT_SQL} AS discount_pct FROM transactions"


def run_customer_email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with a flag for a well-formed email address."""
    return T.customers(spark, data_dir).select(
        "customer_id", "email", rules.email_valid("email").alias("email_valid")
    )


CUSTOMER_EMAIL_AUDIT_SQL = r"""
SELECT customer_id, email,
       COALESCE(regexp_full_match(
         regexp_replace(email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
         '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), FALSE) AS email_valid
FROM customers
"""


def run_normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with payment method and region stripped and upper-cased."""
    tx = T.transactions(spark, data_dir)
    return tx.withColumns({c: rules.normalize_text(c) for c in NORMALIZED_COLUMNS})


def run_rules_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the five rules as SQL functions and calls three of them from SQL."""
    rules.register_sql_functions(spark)
    T.transactions(spark, data_dir).createOrReplaceTempView("transactions")
    return spark.sql(
        "SELECT transaction_id, categorize_amount(amount) AS amount_category, "
        "detect_fraud(amount, quantity) AS fraud_risk, "
        "calculate_discount(amount) AS discount_pct FROM transactions"
    )


RULES_IN_SQL_SQL = f"""
SELECT transaction_id, {_BAND_SQL} AS amount_category, {_RISK_SQL} AS fraud_risk,
       {_DISCOUNT_SQL} AS discount_pct FROM transactions
"""


def run_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten transactions in key order, each with the table's row count."""
    from tillscope.sources import files

    return files.table_preview(T.transactions(spark, data_dir), "transaction_id", 10)


TABLE_PREVIEW_SQL = f"""
SELECT t.*, (SELECT COUNT(*) FROM transactions) AS row_count FROM transactions t
ORDER BY transaction_id, customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
         amount NULLS FIRST, transaction_date NULLS FIRST, payment_method NULLS FIRST,
         region NULLS FIRST, received_at NULLS FIRST
LIMIT 10
"""
