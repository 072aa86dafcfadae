"""Screening by stored moments: equal to fitting on the earlier sales, night by night or in one go."""

from __future__ import annotations

import math
import statistics

import pytest

from tests.support import rows_of, same_rows, ts, tx_frame
from tillscope.plans import arrival_screen

AMOUNTS = {
    "2024-03-01": [1e9 + 1, 1e9 + 2, None],
    "2024-03-02": [1e9 + 4, float("nan")],
    "2024-03-03": [None],
    "2024-03-05": [1e9 + 2, 1e9 + 9000, 5.0],
}


def sale(i, day, amount, qty=1):
    return (f"T{i}", "C1", "P1", qty, amount, ts("2024-01-01 08:00:00"), "cash", "North", day and ts(f"{day} 23:59:59"))


@pytest.fixture(scope="module")
def sales():
    rows = [(day, a) for day, amounts in AMOUNTS.items() for a in amounts]
    return [sale(i, day, a) for i, (day, a) in enumerate(rows)]


def test_models_equal_a_fit_on_all_earlier_amounts(spark, sales):
    got = {str(r.arrival_date): r for r in arrival_screen.models_before(arrival_screen.arrival_moments(tx_frame(spark, sales))).collect()}
    assert set(got) == set(AMOUNTS)
    assert got["2024-03-01"].mu is None and got["2024-03-01"].sigma is None
    for day in ("2024-03-02", "2024-03-03", "2024-03-05"):
        earlier = [a for d, some in AMOUNTS.items() if d < day for a in some if a is not None and not math.isnan(a)]
        assert math.isclose(got[day].mu, statistics.mean(earlier), rel_tol=1e-12)
        assert math.isclose(got[day].sigma, statistics.stdev(earlier), rel_tol=1e-6)


def test_nights_one_by_one_equal_one_pass_and_can_be_repeated(spark, sales, scratch):
    everything = rows_of(arrival_screen.screen_arrivals(tx_frame(spark, sales), f"{scratch}/once", k=1.0))
    nights = []
    for day in AMOUNTS:
        arrived = tx_frame(spark, [s for s in sales if s[-1].date().isoformat() == day])
        arrival_screen.screen_arrivals(arrived, f"{scratch}/nightly", k=1.0)
        nights += rows_of(arrival_screen.screen_arrivals(arrived, f"{scratch}/nightly", k=1.0))
    assert len(everything) >= 2 and same_rows(everything, nights)


def test_first_day_and_rows_without_arrival_follow_the_risk_rule_only(spark, scratch):
    rows = [sale(1, "2024-03-01", 5000.0, 11), sale(2, "2024-03-01", 10.0), sale(3, None, 5000.0, 11), sale(4, None, 10.0)]
    got = arrival_screen.screen_arrivals(tx_frame(spark, rows), f"{scratch}/m").collect()
    assert sorted((r.transaction_id, r.is_outlier, r.mu) for r in got) == [("T1", False, None), ("T3", False, None)]
    assert arrival_screen.screen_arrivals(tx_frame(spark, []), f"{scratch}/none").count() == 0
