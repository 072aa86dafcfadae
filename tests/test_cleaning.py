"""Cleaning: rule order, survivor choice, NaN handling and the dead-letter law."""

from __future__ import annotations

from collections import Counter

from tests.support import rows_of, ts, tx_frame
from tillscope.operators import cleaning

NAN = float("nan")
T1, T2 = ts("2024-01-01 10:00:00"), ts("2024-01-01 09:59:00")


def _dirty(spark):
    return tx_frame(
        spark,
        [
            ("A", "C1", "P1", 1, 10.0, T1, "cash", "North", T1),
            ("A", "C1", "P1", 1, 10.0, T1, "cash", "North", T1),  # exact copy
            ("B", "C1", "P1", 1, 20.0, T1, "cash", "North", T1),
            ("B", "C1", "P1", 1, -20.0, T2, "cash", "North", T1),  # negated, one minute earlier
            ("C", None, "P1", 1, 5.0, T1, "cash", "North", T1),  # missing customer
            ("D", "C1", "P1", 0, 5.0, T1, "cash", "North", T1),  # zero quantity
            ("E", "C1", "P1", 2, 5.0, T1, None, "North", T1),  # missing payment method
            ("F", "C1", "P1", None, 5.0, T1, "cash", "North", T1),  # missing quantity
            ("G", "C1", "P1", 1, NAN, T1, "cash", "North", T1),  # NaN passes amount > 0
            ("H", "C1", "P1", 1, 0.0, T1, "cash", "North", T1),  # zero amount
            ("I", "C1", "P1", 1, 7.0, None, "cash", "North", T1),  # no event time
        ],
    )


def _ids(df):
    return sorted(r.transaction_id for r in df.collect())


def test_standard_cleaning(spark):
    clean = cleaning.clean_transactions(_dirty(spark))
    assert _ids(clean) == ["A", "B", "E", "G", "I"]
    # B keeps its positive copy: the negated copy was removed before de-duplication.
    assert [r.amount for r in clean.filter("transaction_id = 'B'").collect()] == [20.0]


def test_strict_cleaning_order_loses_ids(spark):
    strict = cleaning.clean_strict(_dirty(spark))
    # B: the kept copy is the earliest (negated) one, so the id disappears after de-duplication.
    assert _ids(strict) == ["A", "D", "G"]


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_transactions(_dirty(spark))
    assert Counter(rows_of(cleaning.clean_transactions(once))) == Counter(rows_of(once))


def test_rejected_and_clean_partition_the_input(spark):
    df = _dirty(spark)
    clean = rows_of(cleaning.clean_transactions(df))
    rejected = cleaning.rejected_transactions(df)
    reasons = {r.transaction_id: r.reason for r in rejected.collect() if r.transaction_id != "A"}
    assert reasons == {
        "B": "bad_amount",
        "C": "missing_field",
        "D": "bad_quantity",
        "F": "bad_quantity",
        "H": "bad_amount",
    }
    assert [r.reason for r in rejected.filter("transaction_id = 'A'").collect()] == ["duplicate"]
    back = Counter(clean) + Counter(rows_of(rejected.drop("reason")))
    assert back == Counter(rows_of(df))


def test_fill_missing(spark):
    out = cleaning.fill_missing(_dirty(spark)).filter("transaction_id in ('F', 'G')").orderBy("transaction_id")
    assert [(r.quantity, r.amount) for r in out.collect()] == [(0, 5.0), (1, 0.0)]


def test_cleaning_summary(spark):
    row = cleaning.cleaning_summary(_dirty(spark)).first()
    assert (row.original_count, row.clean_count, row.removed_count) == (11, 5, 6)
    assert row.sample_ids == ["A", "B", "E", "G", "I"]


def test_summary_of_empty_table(spark):
    row = cleaning.cleaning_summary(tx_frame(spark, [])).first()
    assert (row.original_count, row.clean_count, row.removed_count, row.sample_ids) == (0, 0, 0, [])
