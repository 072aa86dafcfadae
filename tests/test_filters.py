"""Date filters: bounds, midnight ends and pushdown to the Parquet scan."""

from __future__ import annotations

from tests.support import ts, tx_frame
from tillscope.operators import filters


def _ids(df):
    return sorted(r.transaction_id for r in df.collect())


def _rows(spark):
    return tx_frame(
        spark,
        [
            ("A", "C1", "P1", 1, 10.0, ts("2024-03-01 00:00:00")),
            ("B", "C1", "P1", 1, 10.0, ts("2024-03-31 00:00:00")),
            ("C", "C1", "P1", 1, 10.0, ts("2024-03-31 00:00:01")),
            ("D", "C1", "P1", 1, 10.0, None),
            ("E", "C1", "P1", 1, 10.0, ts("2024-02-29 23:59:59.999999")),
        ],
    )


def test_range_end_means_midnight_unless_whole_day(spark):
    df = _rows(spark)
    assert _ids(filters.filter_date_range(df, "2024-03-01", "2024-03-31")) == ["A", "B"]
    assert _ids(filters.filter_date_range(df, "2024-03-01", "2024-03-31", whole_end_day=True)) == ["A", "B", "C"]


def test_single_bound_is_ignored_and_keeps_null_dates(spark):
    df = _rows(spark)
    assert _ids(filters.filter_date_range(df, "2024-03-01", None)) == ["A", "B", "C", "D", "E"]


def test_since_is_strict(spark):
    assert _ids(filters.filter_since(_rows(spark), "2024-03-31 00:00:00")) == ["C"]


def test_day_and_calendar(spark):
    df = _rows(spark)
    assert _ids(filters.filter_day(df, "2024-03-31")) == ["B", "C"]
    assert _ids(filters.filter_calendar(df, month=2)) == ["E"]
    assert _ids(filters.filter_calendar(df, last_days=1, as_of="2024-03-01")) == ["A", "B", "C", "E"]


def test_equals_is_exact(spark):
    df = tx_frame(spark, [("A", "C", "PROD1"), ("B", "C", "prod1"), ("C", "C", "PROD1 "), ("D", "C", None)])
    assert _ids(filters.filter_equals(df, "product_id", "PROD1")) == ["A"]


def test_date_filter_reaches_the_scan(spark, sf0001):
    from tillscope.sources import tables

    from tests.support import plan_text

    plan = plan_text(filters.filter_day(tables.transactions(spark, sf0001), "2024-11-29"))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
