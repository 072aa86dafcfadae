"""Laws that hold for any input: generated rows with nulls, NaN, repeats and shared ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import rows_of, same_rows, tx_frame
from tillscope.operators import cleaning, fraud, sales

T0 = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.sampled_from(["T1", "T2", "T3", "T4"]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from([None, -1, 0, 1, 2, 11]),
    st.sampled_from([None, float("nan"), -5.0, 0.0, 12.5, 49.99, 500.0, 2000.0]),
    st.one_of(st.none(), st.integers(0, 5000).map(lambda m: T0 + dt.timedelta(minutes=m))),
    st.sampled_from(["cash", None]),
    st.sampled_from(["North", " north", None]),
    st.integers(0, 3).map(lambda h: T0 + dt.timedelta(hours=h)),
)
rows_strategy = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_cleaning_laws(spark, rows):
    df = tx_frame(spark, rows)
    clean = rows_of(cleaning.clean_transactions(df))
    assert len({r[0] for r in clean}) == len(clean)  # one row per id
    again = rows_of(cleaning.clean_transactions(cleaning.clean_transactions(df)))
    assert Counter(again) == Counter(clean)
    rejected = rows_of(cleaning.rejected_transactions(df).drop("reason"))
    assert Counter(clean) + Counter(rejected) == Counter(rows_of(df))


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = tx_frame(spark, rows)
    spread = df.repartition(parts)
    for job in (
        cleaning.clean_strict,
        sales.sales_statistics,
        sales.daily_summary,
        fraud.fraud_statistics,
        fraud.duplicate_transactions,
    ):
        assert same_rows(rows_of(job(df)), rows_of(job(spread))), job.__name__


@SETTINGS
@given(rows=rows_strategy, k=st.floats(0.0, 3.0))
def test_raising_k_never_adds_alerts(spark, rows, k):
    df = tx_frame(spark, rows)
    low = Counter(rows_of(fraud.suspicious_transactions(df, k, ordered=False).select("transaction_id", "amount")))
    high = Counter(rows_of(fraud.suspicious_transactions(df, k + 1.0, ordered=False).select("transaction_id", "amount")))
    assert not (high - low)
