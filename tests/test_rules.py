"""Business rules at their edges, and the SQL functions agreeing with the Column rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillscope.functions import rules

NAN = float("nan")


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize(
    "amount,band,pct",
    [
        (None, "DESCONOCIDO", 0.0),
        (-5.0, "BAJO", 0.0),
        (0.0, "BAJO", 0.0),
        (49.99, "BAJO", 0.0),
        (50.0, "MEDIO", 5.0),
        (199.99, "MEDIO", 5.0),
        (200.0, "ALTO", 10.0),
        (499.99, "ALTO", 10.0),
        (500.0, "MUY_ALTO", 15.0),
        (NAN, "MUY_ALTO", 15.0),
    ],
)
def test_band_and_discount_edges(spark, amount, band, pct):
    row = _one_col(spark, [amount], "double").select(
        rules.amount_band("x").alias("b"), rules.discount_pct("x").alias("p")
    ).first()
    assert (row.b, row.p) == (band, pct)


@pytest.mark.parametrize(
    "amount,qty,risk",
    [
        (1000.0, 10, "BAJO_RIESGO"),
        (1000.01, 10, "MEDIO_RIESGO"),
        (1000.0, 11, "MEDIO_RIESGO"),
        (1000.01, 11, "ALTO_RIESGO"),
        (None, 11, "DESCONOCIDO"),
        (5000.0, None, "DESCONOCIDO"),
        (NAN, 5, "BAJO_RIESGO"),
        (NAN, 11, "MEDIO_RIESGO"),
    ],
)
def test_risk_edges(spark, amount, qty, risk):
    df = spark.createDataFrame([(amount, qty)], "a double, q int")
    assert df.select(rules.fraud_risk("a", "q")).first()[0] == risk


@pytest.mark.parametrize(
    "email,valid",
    [
        (None, False),
        ("", False),
        ("   ", False),
        ("ana@mail.example", True),
        ("  ana@mail.example \t\n", True),
        ("ANA@MAIL.EXAMPLE", True),
        ("ana.mail.example", False),
        ("ana@mail.e", False),
        ("ana@mail.example ", False),
        ("straße@mail.example", False),
        ("a b@mail.example", False),
    ],
)
def test_email_validity(spark, email, valid):
    # Addresses here are made up for the test.
    assert _one_col(spark, [email], "string").select(rules.email_valid("x")).first()[0] is valid


def test_normalize_is_idempotent_and_folds_spellings(spark):
    df = _one_col(spark, [" north ", "North", "\tNORTH\n", None, "straße", "a  b "], "string")
    once = df.select(rules.normalize_text("x").alias("x"))
    twice = once.select(rules.normalize_text("x").alias("x"))
    values = [r.x for r in once.collect()]
    assert values == ["NORTH", "NORTH", "NORTH", "", "STRASSE", "A  B"]
    assert [r.x for r in twice.collect()] == values


def test_sql_functions_equal_column_rules(spark):
    rules.register_sql_functions(spark)
    amounts = [None, -1.0, 0.0, 49.99, 50.0, 199.99, 200.0, 500.0, 1000.0, 1000.01, NAN]
    qtys = [None, 0, 10, 11]
    rows = [(a, q, e) for a in amounts for q in qtys for e in (None, " x@y.io ", "x@y.i", "x@y.io ")]
    df = spark.createDataFrame(rows, "amount double, quantity int, email string")
    df.createOrReplaceTempView("rule_cases")
    via_sql = spark.sql(
        "SELECT categorize_amount(amount) b, calculate_discount(amount) p, "
        "detect_fraud(amount, quantity) r, validate_email(email) v, normalize_string(email) n "
        "FROM rule_cases"
    ).collect()
    via_cols = df.select(
        rules.amount_band("amount").alias("b"),
        rules.discount_pct("amount").alias("p"),
        rules.fraud_risk("amount", "quantity").alias("r"),
        rules.email_valid("email").alias("v"),
        rules.normalize_text("email").alias("n"),
    ).collect()
    assert via_sql == via_cols


def test_discounted_amount_keeps_nan_and_null(spark):
    df = _one_col(spark, [None, NAN, 100.0], "double")
    out = [r[0] for r in df.select(rules.amount_with_discount("x", rules.discount_pct("x"))).collect()]
    assert out[0] is None and math.isnan(out[1]) and out[2] == pytest.approx(95.0)
