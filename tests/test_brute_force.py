"""Jobs without an exact SQL statement, checked against plain Python over the odd sample
(nulls, repeats, padded and non-ASCII text) or against exact counts."""

from __future__ import annotations

import math
import os
import re

import pytest

from tillscope.jobs import cleaning, fraud, sales
from tillscope.sources import tables as T

EMAIL = re.compile(r"[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def _strip(text: str) -> str:
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", text)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd sample")
    return folder


def test_email_audit_matches_python(spark, odd):
    got = [(r.customer_id, r.email, r.email_valid) for r in cleaning.run_customer_email_audit(spark, odd).collect()]
    for _, email, valid in got:
        want = email is not None and EMAIL.fullmatch(_strip(email)) is not None
        assert valid is want, repr(email)


def test_normalize_matches_python(spark, odd):
    from collections import Counter

    got = Counter(
        (r.payment_method, r.region)
        for r in cleaning.run_normalize_columns(spark, odd).select("payment_method", "region").collect()
    )

    def norm(v):
        return "" if v is None else _strip(v).upper()

    raw = T.transactions(spark, odd).select("payment_method", "region").collect()
    assert got == Counter((norm(r.payment_method), norm(r.region)) for r in raw)
    assert {region for _, region in got} <= {"", "NORTH", "SOUTH", "EAST", "WEST"}


def test_approximate_customers_within_bounds(spark, sf001):
    approx = {r.date: r.approx_customers for r in sales.run_approx_daily_customers(spark, sf001).collect()}
    exact = {r.date: r.unique_customers for r in sales.run_daily_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 20:
            assert abs(approx[day] - n) <= 1, day
        else:
            assert abs(approx[day] - n) <= 0.15 * n, day


def test_cleaning_summary_counts(spark, odd):
    row = cleaning.run_cleaning_summary(spark, odd).first()
    clean = cleaning.run_clean_transactions(spark, odd)
    assert row.original_count == T.transactions(spark, odd).count()
    assert row.clean_count == clean.count() == clean.select("transaction_id").distinct().count()
    assert row.removed_count == row.original_count - row.clean_count
    assert len(row.sample_ids) == 10 and set(row.sample_ids) <= {r[0] for r in clean.select("transaction_id").collect()}


def test_customer_profile_matches_python(spark, odd):
    profile = {r.customer_id: r for r in fraud.run_customer_profile(spark, odd).collect()}
    tx = T.transactions(spark, odd).collect()
    people = T.customers(spark, odd).collect()
    assert set(profile) == {p.customer_id for p in people}
    flagged = {}
    for r in fraud.run_suspicious_transactions(spark, odd).collect():
        flagged[r.customer_id] = flagged.get(r.customer_id, 0) + 1
    by_customer = {}
    for r in tx:
        by_customer.setdefault(r.customer_id, []).append(r)
    for cid, p in profile.items():
        mine = by_customer.get(cid, [])
        assert p.transaction_count == len(mine)
        amounts = [r.amount for r in mine if r.amount is not None]
        if not mine:
            assert p.total_spent == 0.0
        elif any(math.isnan(a) for a in amounts):
            assert math.isnan(p.total_spent)
        elif amounts:
            assert math.isclose(p.total_spent, sum(amounts), rel_tol=1e-9, abs_tol=1e-6)
        dates = [r.transaction_date for r in mine if r.transaction_date is not None]
        assert p.first_purchase == (min(dates) if dates else None)
        assert p.suspicious_count == flagged.get(cid, 0)
        emails = [x.email for x in people if x.customer_id == cid]
        assert p.email_valid == any(e is not None and EMAIL.fullmatch(_strip(e)) is not None for e in emails)
