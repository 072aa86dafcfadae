"""The five business rules, as native Spark expressions.

Each rule is a Column builder, so it stays inside whole-stage code generation; none needs a
Python UDF.  ``register_sql_functions`` installs the same rules as SQL functions so that SQL over
the tables can call them by name.

Rule values that downstream reports and stored alerts depend on:

* amount bands (upper edges exclusive): below 50 BAJO, below 200 MEDIO, below 500 ALTO,
  otherwise MUY_ALTO; a missing amount is DESCONOCIDO.  NaN falls in the top band.
* discount per band: BAJO 0 %, MEDIO 5 %, ALTO 10 %, MUY_ALTO 15 %; a missing amount 0 %.
* risk: amount over 1000 and quantity over 10 (both strict) is ALTO_RIESGO, exactly one of the
  two MEDIO_RIESGO, neither BAJO_RIESGO, a missing input DESCONOCIDO.  NaN is not over 1000.
* email: after stripping U+0000..U+0020 from both ends the whole value must match
  ``[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}``; null or blank is invalid.
* normalisation: strip U+0000..U+0020 from both ends, upper-case, null becomes "".
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Amount band labels, lowest to highest, and the label for a missing amount.
BAND_LOW, BAND_MEDIUM, BAND_HIGH, BAND_VERY_HIGH = "BAJO", "MEDIO", "ALTO", "MUY_ALTO"
BAND_UNKNOWN = "DESCONOCIDO"
# Upper edges (exclusive) of the three lower bands.
BAND_EDGES = (50.0, 200.0, 500.0)
# Discount percentage per band, lowest band first.
BAND_DISCOUNTS = (0.0, 5.0, 10.0, 15.0)

# Risk labels and the strict thresholds of the amount-and-quantity rule.
RISK_HIGH, RISK_MEDIUM, RISK_LOW, RISK_UNKNOWN = (
    "ALTO_RIESGO",
    "MEDIO_RIESGO",
    "BAJO_RIESGO",
    "DESCONOCIDO",
)
RISK_AMOUNT_LIMIT = 1000.0
RISK_QUANTITY_LIMIT = 10
# All risk labels in ascending text order (used to rebuild sorted label lists from counts).
RISK_LEVELS_SORTED = tuple(sorted((RISK_HIGH, RISK_MEDIUM, RISK_LOW, RISK_UNKNOWN)))
# Labels that put a row on the suspicious list regardless of the outlier test.
RISKY_LEVELS = (RISK_MEDIUM, RISK_HIGH)

# Well-formed email address, matched against the whole stripped value.
EMAIL_PATTERN = r"[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Characters U+0000..U+0020 at either end of a value (Java's notion of trimmable white space).
EDGE_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_band(amount: str | Column, edges: tuple[float, float, float] = BAND_EDGES) -> Column:
    """BAJO / MEDIO / ALTO / MUY_ALTO by amount; DESCONOCIDO when missing."""
    a = _col(amount)
    low, mid, high = edges
    return (
        F.when(a.isNull(), F.lit(BAND_UNKNOWN))
        .when(a < low, F.lit(BAND_LOW))
        .when(a < mid, F.lit(BAND_MEDIUM))
        .when(a < high, F.lit(BAND_HIGH))
        .otherwise(F.lit(BAND_VERY_HIGH))
    )


def discount_pct(
    amount: str | Column,
    edges: tuple[float, float, float] = BAND_EDGES,
    discounts: tuple[float, float, float, float] = BAND_DISCOUNTS,
) -> Column:
    """Discount percentage of the amount's band; 0.0 when the amount is missing."""
    a = _col(amount)
    low, mid, high = edges
    d_low, d_mid, d_high, d_top = (float(d) for d in discounts)
    return (
        F.when(a.isNull(), F.lit(0.0))
        .when(a < low, F.lit(d_low))
        .when(a < mid, F.lit(d_mid))
        .when(a < high, F.lit(d_high))
        .otherwise(F.lit(d_top))
    )


def fraud_risk(
    amount: str | Column,
    quantity: str | Column,
    amount_limit: float = RISK_AMOUNT_LIMIT,
    quantity_limit: int = RISK_QUANTITY_LIMIT,
) -> Column:
    """Risk label from the strict amount and quantity thresholds."""
    a, q = _col(amount), _col(quantity)
    big_amount = (~F.isnan(a)) & (a > F.lit(amount_limit))
    big_quantity = q > F.lit(quantity_limit)
    return (
        F.when(a.isNull() | q.isNull(), F.lit(RISK_UNKNOWN))
        .when(big_amount & big_quantity, F.lit(RISK_HIGH))
        .when(big_amount | big_quantity, F.lit(RISK_MEDIUM))
        .otherwise(F.lit(RISK_LOW))
    )


def strip_edges(text: str | Column) -> Column:
    """Remove U+0000..U+0020 from both ends (tabs, newlines and spaces included)."""
    return F.regexp_replace(_col(text), EDGE_CONTROL_PATTERN, "")


def email_valid(email: str | Column) -> Column:
    """True when the stripped value is one well-formed address; null or blank is false."""
    whole = r"\A" + EMAIL_PATTERN + r"\z"
    return F.coalesce(strip_edges(email).rlike(whole), F.lit(False))


def normalize_text(text: str | Column) -> Column:
    """Stripped and upper-cased (full Unicode rules); null becomes the empty string."""
    return F.coalesce(F.upper(strip_edges(text)), F.lit(""))


def amount_with_discount(amount: str | Column, pct: str | Column) -> Column:
    a = _col(amount)
    return a - a * _col(pct) / F.lit(100.0)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_function_definitions(
    edges: tuple[float, float, float] = BAND_EDGES,
    discounts: tuple[float, float, float, float] = BAND_DISCOUNTS,
    amount_limit: float = RISK_AMOUNT_LIMIT,
    quantity_limit: int = RISK_QUANTITY_LIMIT,
) -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements for the five rules, keyed by function name.

    They are SQL functions with a ``RETURN`` body, which Spark inlines into the calling plan,
    so calling them from SQL costs the same as writing the expression out.
    """
    low, mid, high = edges
    d_low, d_mid, d_high, d_top = (float(d) for d in discounts)
    strip = (
        "regexp_replace({x}, " + _sql_string(EDGE_CONTROL_PATTERN) + ", '')"
    )
    whole = _sql_string(r"\A" + EMAIL_PATTERN + r"\z")
    return {
        "categorize_amount": (
            "CREATE OR REPLACE TEMPORARY FUNCTION categorize_amount(amount DOUBLE) "
            "RETURNS STRING RETURN CASE "
            f"WHEN amount IS NULL THEN '{BAND_UNKNOWN}' "
            f"WHEN amount < {low} THEN '{BAND_LOW}' "
            f"WHEN amount < {mid} THEN '{BAND_MEDIUM}' "
            f"WHEN amount < {high} THEN '{BAND_HIGH}' "
            f"ELSE '{BAND_VERY_HIGH}' END"
        ),
        "calculate_discount": (
            "CREATE OR REPLACE TEMPORARY FUNCTION calculate_discount(amount DOUBLE) "
            "RETURNS DOUBLE RETURN CASE "
            "WHEN amount IS NULL THEN 0.0D "
            f"WHEN amount < {low} THEN {d_low}D "
            f"WHEN amount < {mid} THEN {d_mid}D "
            f"WHEN amount < {high} THEN {d_high}D "
            f"ELSE {d_top}D END"
        ),
        "detect_fraud": (
            "CREATE OR REPLACE TEMPORARY FUNCTION detect_fraud(amount DOUBLE, quantity INT) "
            "RETURNS STRING RETURN CASE "
            f"WHEN amount IS NULL OR quantity IS NULL THEN '{RISK_UNKNOWN}' "
            f"WHEN NOT isnan(amount) AND amount > {amount_limit} AND quantity > {quantity_limit} "
            f"THEN '{RISK_HIGH}' "
            f"WHEN (NOT isnan(amount) AND amount > {amount_limit}) OR quantity > {quantity_limit} "
            f"THEN '{RISK_MEDIUM}' "
            f"ELSE '{RISK_LOW}' END"
        ),
        "validate_email": (
            "CREATE OR REPLACE TEMPORARY FUNCTION validate_email(email STRING) "
            "RETURNS BOOLEAN RETURN coalesce("
            + strip.format(x="email")
            + f" RLIKE {whole}, false)"
        ),
        "normalize_string": (
            "CREATE OR REPLACE TEMPORARY FUNCTION normalize_string(text STRING) "
            "RETURNS STRING RETURN coalesce(upper(" + strip.format(x="text") + "), '')"
        ),
    }


def register_sql_functions(spark: SparkSession, **thresholds) -> list[str]:
    """Make the five rules callable by name from ``spark.sql``; returns the names."""
    definitions = sql_function_definitions(**thresholds)
    for statement in definitions.values():
        spark.sql(statement)
    return list(definitions)
