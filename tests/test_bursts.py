"""Bursts and time neighbours against a brute-force Python version."""

from __future__ import annotations

import datetime as dt
import random

from tests.support import plan_text, rows_of, same_rows, tx_frame
from tillscope.functions.literals import epoch_micros
from tillscope.operators import bursts, fraud


def _brute_bursts(rows, gap):
    by_key = {}
    for r in rows:
        if None in (r[1], r[2], r[4], r[5]):
            continue
        by_key.setdefault((r[1], r[2], r[4]), []).append((r[5], r[0]))
    out = []
    for key, items in by_key.items():
        items.sort()
        run = [items[0]]
        for item in items[1:]:
            if item[0] - run[-1][0] <= gap:
                run.append(item)
            else:
                out.append((key, run))
                run = [item]
        out.append((key, run))
    return [
        (*k, run[0][0].isoformat(), run[-1][0].isoformat(), len(run), tuple(sorted(i for _, i in run)))
        for k, run in out
        if len(run) >= 2
    ]


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 9, 22, 0)
    rows = []
    for i in range(n):
        hot = rng.random() < 0.6  # one hot key holds most rows
        cust = "C0" if hot else rng.choice(["C1", "C2", None])
        when = start + dt.timedelta(seconds=rng.randint(0, 6 * 3600))
        rows.append((f"T{i:04d}", cust, "P1", 1, 9.99 if hot else rng.choice([1.0, 2.0]), when))
    rows.extend(rows[: n // 5])  # exact repeats count each time
    return rows


def test_bursts_match_brute_force_across_chunks(spark):
    rows = _random_rows(3)
    got = rows_of(bursts.duplicate_bursts(tx_frame(spark, rows), chunk=dt.timedelta(minutes=15)))
    want = _brute_bursts(rows, dt.timedelta(minutes=10))
    assert same_rows(got, want)
    assert same_rows(rows_of(bursts.duplicate_bursts(tx_frame(spark, rows))), want)


def test_rows_are_shuffled_once(spark, scratch):
    """All rows meet once per day; later exchanges only move the few that may belong to a burst."""
    tx_frame(spark, _random_rows(4)).write.parquet(scratch)
    plan = plan_text(bursts.duplicate_bursts(spark.read.parquet(scratch)))
    assert "Join" not in plan and plan.count("\nArguments: hashpartitioning") <= 4, plan


def test_gap_is_inclusive(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("A", "C", "P", 1, 1.0, t), ("B", "C", "P", 1, 1.0, t + dt.timedelta(minutes=10)),
            ("C", "C", "P", 1, 1.0, t + dt.timedelta(minutes=20, microseconds=1))]
    got = bursts.duplicate_bursts(tx_frame(spark, rows)).collect()
    assert [(r.occurrence_count, r.transaction_ids) for r in got] == [(2, ["A", "B"])]


def test_within_keeps_rows_near_another(spark):
    rows = _random_rows(5, 200)
    within = dt.timedelta(minutes=3)
    got = {
        (r.customer_id, r.product_id, r.amount): r.occurrence_count
        for r in fraud.duplicate_transactions(tx_frame(spark, rows), within).collect()
    }
    by_key = {}
    for r in rows:
        by_key.setdefault((r[1], r[2], r[4]), []).append(r[5])
    want = {}
    for key, times in by_key.items():
        near = [
            t for i, t in enumerate(times)
            if any(abs((t - u).total_seconds()) <= 180 for j, u in enumerate(times) if j != i)
        ]
        if len(near) > 1:
            want[key] = len(near)
    assert got == want


def test_epoch_micros_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = tx_frame(spark, [("A", None, None, None, None, dt.datetime(2024, 3, 10, 1, 30, 0, 5)),
                              ("B", None, None, None, None, dt.datetime(2024, 3, 10, 3, 30, 0, 5))])
        micros = [r[0] for r in df.select(epoch_micros("transaction_date")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros[1] - micros[0] == 2 * 3600 * 1_000_000
    assert micros[0] == int((dt.datetime(2024, 3, 10, 1, 30, 0, 5) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
