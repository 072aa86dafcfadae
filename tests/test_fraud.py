"""Fraud screening: model edge cases, the k law, per-key summaries and duplicates."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.support import ts, tx_frame
from tillscope.operators import fraud

NAN = float("nan")
T = ts("2024-05-01 12:00:00")


def _amounts(spark, amounts, qty=1):
    return tx_frame(spark, [(f"T{i}", "C1", "P1", qty, a, T) for i, a in enumerate(amounts)])


def test_empty_and_single_row_have_no_outliers(spark):
    assert fraud.suspicious_transactions(_amounts(spark, [])).count() == 0
    one = fraud.screened(_amounts(spark, [5000.0])).first()
    assert one.deviation is None and one.is_outlier is False


def test_equal_amounts_give_null_deviation(spark):
    rows = fraud.screened(_amounts(spark, [10.0, 10.0, 10.0])).collect()
    assert all(r.deviation is None and r.is_outlier is False for r in rows)


def test_outlier_bound_is_strict_and_low_outliers_count(spark):
    # mean 0, sample sd 1 for [-1, 1] repeated; k = 1 puts both exactly on the bound.
    df = _amounts(spark, [-1.0, 1.0, -1.0, 1.0])
    sd = math.sqrt(4 / 3)
    rows = fraud.screened(df, k=1 / sd).collect()
    assert all(not r.is_outlier for r in rows)
    rows = fraud.screened(df, k=0.5).collect()
    assert all(r.is_outlier for r in rows)


def test_nan_and_null_amounts_are_never_outliers(spark):
    df = _amounts(spark, [1.0, 2.0, 3.0, NAN, None, 1e6])
    by_id = {r.transaction_id: r for r in fraud.screened(df, k=0.1).collect()}
    assert by_id["T3"].deviation is None and not by_id["T3"].is_outlier
    assert by_id["T4"].deviation is None and not by_id["T4"].is_outlier
    assert by_id["T5"].is_outlier


@pytest.mark.parametrize("k", [0.5, 1.0, 2.0, 3.0])
def test_raising_k_never_adds_rows(spark, k):
    df = _amounts(spark, [1.0, 5.0, 9.0, 50.0, 120.0, 400.0, 2000.0, NAN, None])
    low = {r.transaction_id for r in fraud.suspicious_transactions(df, k).collect()}
    high = {r.transaction_id for r in fraud.suspicious_transactions(df, k + 0.5).collect()}
    assert high <= low


def test_customer_summary_rebuilds_sorted_levels(spark):
    df = tx_frame(
        spark,
        [
            ("A", "C1", "P1", 11, 5.0, T),  # MEDIO (quantity)
            ("B", "C1", "P1", 11, 2000.0, T),  # ALTO
            ("C", "C1", "P1", 11, 6.0, T),  # MEDIO
            ("D", None, "P1", 1, 1500.0, T),  # MEDIO (amount), null customer
        ],
    )
    rows = {r.customer_id: r for r in fraud.fraud_by_customer(df, k=100.0).collect()}
    assert rows["C1"].suspicious_count == 3
    assert rows["C1"].risk_levels == ["ALTO_RIESGO", "MEDIO_RIESGO", "MEDIO_RIESGO"]
    assert rows[None].risk_levels == ["MEDIO_RIESGO"]


def test_statistics_map_and_empty_flags(spark):
    df = tx_frame(spark, [("A", "C1", "P1", 11, 5.0, T), ("B", "C1", "P1", 1, 5.0, T)])
    row = fraud.fraud_statistics(df, k=100.0).first()
    assert (row.total_transactions, row.suspicious_transactions) == (2, 1)
    assert row.fraud_rate == pytest.approx(50.0)
    assert row.risk_level_counts == {"MEDIO_RIESGO": 1}
    none = fraud.fraud_statistics(tx_frame(spark, [("A", "C1", "P1", 1, 5.0, T)]), k=100.0).first()
    assert none.total_suspicious_amount is None and none.risk_level_counts == {}
    empty = fraud.fraud_statistics(tx_frame(spark, []), k=3.0).first()
    assert empty.total_transactions == 0 and empty.fraud_rate is None


def test_duplicates_treat_null_and_nan_as_values(spark):
    t0 = ts("2024-01-01 10:00:00")
    df = tx_frame(
        spark,
        [
            ("A", None, "P1", 1, NAN, t0),
            ("B", None, "P1", 1, NAN, None),
            ("C", "C1", "P1", 1, 5.0, t0),
            ("D", "C1", "P1", 1, 5.0, t0 + dt.timedelta(days=3)),
            ("E", "C1", "P1", 1, 6.0, t0),
        ],
    )
    rows = fraud.duplicate_transactions(df).collect()
    assert len(rows) == 2
    null_group = [r for r in rows if r.customer_id is None][0]
    assert [o.transaction_id for o in null_group.occurrences] == ["B", "A"]  # null date first
    near = fraud.duplicate_transactions(df, within=dt.timedelta(hours=1)).collect()
    assert near == []


def test_new_rows_screen_uses_history_only(spark):
    cutoff = ts("2024-06-01 00:00:00")
    hist = [(f"H{i}", "C", "P", 1, 10.0 + i % 3, ts("2024-01-01 00:00:00")) for i in range(30)]
    new = [("N1", "C", "P", 1, 500.0, cutoff), ("N2", "C", "P", 1, 11.0, cutoff)]
    out = fraud.fraud_screen_new_rows(tx_frame(spark, hist + new), cutoff).collect()
    assert [r.transaction_id for r in out] == ["N1"]
    assert out[0].mu == pytest.approx(11.0)
    nothing = fraud.fraud_screen_new_rows(tx_frame(spark, new), cutoff).collect()
    assert nothing == []


def test_retry_chains_link_each_retry_once(spark):
    t0 = ts("2024-02-01 10:00:00")
    df = tx_frame(
        spark,
        [
            ("X1", "C1", "P1", 1, 20.0, t0),
            ("X1", "C1", "P1", 1, 20.0, t0),  # exact copy of the original
            ("X1", "C1", "P1", 1, -20.0, t0 - dt.timedelta(minutes=1)),  # earlier corrected copy
            ("X1-R", "C1", "P1", 1, 20.0, t0 + dt.timedelta(minutes=5)),
            ("X2-R", "C2", "P2", 1, 9.0, t0),  # original never received
        ],
    )
    rows = {r.retry_id: r for r in fraud.retry_chains(df).collect()}
    assert set(rows) == {"X1-R", "X2-R"}
    one = rows["X1-R"]
    # The earliest original copy is the corrected one, a minute before the first charge.
    assert one.original_amount == -20.0 and one.minutes_after == pytest.approx(6.0)
    assert one.same_charge is False and one.both_charged is False
    none = rows["X2-R"]
    assert none.original_date is None and none.same_charge is None and none.both_charged is False


def test_refund_rate(spark):
    t0 = ts("2024-02-01 10:00:00")
    df = tx_frame(spark, [("A", "C", "P1", 1, 10.0, t0), ("B", "C", "P1", 1, -4.0, t0), ("C", "C", "P9", 1, -1.0, t0)])
    products = spark.createDataFrame([("P1", "Lamp", "Home", 1.0, 1)], "product_id string, product_name string, category string, price double, stock int")
    row = fraud.refund_rate_by_product(df, products).first()
    assert (row.rows, row.refund_rows, row.refund_pct, row.refunded_amount) == (2, 1, 50.0, 4.0)
