"""Fraud cases, verdicts, report versions and period customers on made-up rows."""

from __future__ import annotations

import datetime as dt

from tests.support import plan_text, products_frame, rows_of, same_rows, ts, tx_frame
from tillscope.operators import cases, reports, triage
from tillscope.plans import daily_customers, restatement
from tillscope.sources import schemas as S


def sale(name, amount, received, quantity=20, date="2024-01-01 10:00:00", customer="C1", product="P1"):
    return (name, customer, product, quantity, amount, date and ts(date), "cash", "North", ts(received))


def test_decisions_name_single_cases(spark):
    first, corrected = sale("T1", 10.0, "2024-01-01 11:00:00"), sale("T1", 12.0, "2024-01-02 11:00:00")
    tx = tx_frame(spark, [first, first, corrected, sale("T2", 5.0, "2024-01-01 11:00:00", 1)])
    at = ts("2024-02-01 00:00:00")
    decisions = [(1, "T1#2", "a", at, " FRAUD\t"), (2, "T1#2", "b", at, "Legitimate"), (3, "T1#2", "b", at, "unsure"), (4, "T1#3", "a", at, "fraud")]
    decisions = spark.createDataFrame(decisions, S.ALERT_DECISIONS)
    found = {r.alert_id: (r.amount, r.reviewed, r.verdict) for r in cases.alert_cases(tx, decisions).collect()}
    assert found == {"T1#1": (10.0, False, None), "T1#2": (12.0, True, "legitimate")}
    later = cases.cases(tx.union(tx_frame(spark, [sale("T1", 1.0, "2024-03-01 00:00:00")])))
    assert {r.alert_id: r.amount for r in later.collect()} == {"T1#1": 10.0, "T1#2": 12.0, "T1#3": 1.0, "T2#1": 5.0}


def test_backtest(spark):
    tx = tx_frame(spark, [sale(f"T{k}", 10.0 + k % 3, "2024-01-01 11:00:00", 1) for k in range(60)] + [sale("BIG", 5000.0, "2024-01-01 11:00:00", 1)])
    at = ts("2024-02-01 00:00:00")
    decisions = spark.createDataFrame([(1, "BIG#1", "a", at, "fraud"), (2, "T1#1", "a", at, "fraud")], S.ALERT_DECISIONS)
    found = {r.rule: tuple(r)[1:] for r in cases.rule_backtest(tx, decisions).collect()}
    assert len(found) == 7 and found["k=3.0"] == (1, 1, 0, 1.0, 0.5) == found["MEDIO_RIESGO"]
    assert found["ALTO_RIESGO"] == (0, 0, 0, None, 0.0)


def test_triage_learns_from_earlier_verdicts(spark):
    """Made-up alerts: frauds cost more than the catalog says.  Later verdicts change nothing."""
    products = products_frame(spark, [("P1", "Lamp", "Home", 100.0, 3), ("P1", "Lamp", "Home", 90.0, 3), ("P2", None, None, None, None)])
    price = lambda k: 2500.0 if k % 3 == 0 else 2000.0
    rows = [sale(f"T{k:03}", price(k), "2024-01-01 11:00:00") for k in range(120)]
    rows += [sale("T900", None, "2024-01-01 11:00:00", date=None, customer=None, product=None), sale("T901", 3000.0, "2024-01-01 11:00:00", product="P2")]
    tx, cutoff = tx_frame(spark, rows), ts("2024-03-01 00:00:00")
    said = [(k, f"T{k:03}#1", "a", ts("2024-02-01 00:00:00"), "legitimate" if k % 3 else "fraud") for k in range(60)]
    later = [(100 + k, f"T{k:03}#1", "a", cutoff, "fraud") for k in range(50, 90)]
    ranked = lambda rows: triage.alert_triage(tx, products, spark.createDataFrame(rows, S.ALERT_DECISIONS), cutoff)
    run = lambda rows: ranked(rows).collect()
    assert "UDF" not in plan_text(ranked(said))  # scores need no function object sent to the executors
    found = run(said)
    waiting = {r.alert_id for r in cases.flagged_cases(tx).collect()} - {d[1] for d in said}
    assert len(found) == len(waiting) and {r.alert_id for r in found} == waiting
    assert all(0 <= r.fraud_score <= 1 for r in found)
    assert found == sorted(found, key=lambda r: (-r.fraud_score, r.alert_id))
    score = {r.alert_id: r.fraud_score for r in found}
    assert min(score[f"T{k:03}#1"] for k in range(60, 120, 3)) > max(score[f"T{k:03}#1"] for k in range(61, 120, 3))
    assert run(said + later) == found
    assert {r.fraud_score for r in run([d for d in said if d[4] == "fraud"])} == {0.5}


def test_versions_are_computed_by_all_tasks(spark, scratch, monkeypatch):
    """Only the finished rows, one per date, meet in one task; the joins that make them do not."""
    plans = []
    monkeypatch.setattr(restatement, "append", lambda df, path: plans.append(plan_text(df)))
    versions = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "report_date date, version int")
    dated = tx_frame(spark, [sale("T1", 1.0, "2024-01-01 11:00:00")]).withColumn("report_date", restatement.F.to_date("transaction_date"))
    restatement._store(dated, products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3)]), versions, scratch)
    assert len(plans) == 1 and ") Coalesce\n" not in plans[0]


def test_versions_are_kept(spark, scratch):
    products = products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3)])
    on_time, late = sale("T1", 10.0, "2024-01-02 02:59:59"), sale("T2", 5.0, "2024-01-02 03:00:00")
    dates = reports.date_frame(spark, ["2024-01-01", "2024-01-02"])
    run = lambda rows: restatement.restate_reports(tx_frame(spark, rows), products, dates, f"{scratch}/versions")
    sold = lambda df: sorted((str(r.report_date), r.version, r.total_sales, r.top_category) for r in df.collect())
    first = [("2024-01-01", 1, 10.0, "Home"), ("2024-01-01", 2, 15.0, "Home"), ("2024-01-02", 1, 0.0, "N/A")]
    assert sold(run([on_time, late])) == first
    assert sold(run([on_time, late])) == first
    later = sale("T3", 1.0, "2024-05-01 00:00:00", date="2024-01-02 09:00:00")
    assert sold(run([on_time, late, later])) == [*first, ("2024-01-02", 2, 1.0, "Home")]


def test_period_customers(spark, scratch):
    """3,000 customers who all buy on two days, and a few on a third; late and repeated loads."""
    day = lambda k: f"2024-01-0{k} 10:00:00"
    rows = [sale("T", 1.0, "2024-02-01 00:00:00", date=day(k), customer=f"C{c}") for k in (1, 2) for c in range(3000)]
    rows += [sale("T", 1.0, "2024-02-01 00:00:00", date=day(3), customer=c) for c in ("C1", "c1", None)]
    tx = tx_frame(spark, rows).repartition(3)
    path = f"{scratch}/customers"
    for part in (tx.filter("customer_id < 'C2'"), tx, tx.limit(0)):
        daily_customers.add_daily_customers(part, path)
    periods = [(1, 2), (1, 1), (3, 3), (3, 3), (4, 9), (1, 3)]
    periods = [tuple(dt.date(2024, 1, d) for d in p) for p in periods]
    found = daily_customers.period_customers(spark, path, spark.createDataFrame(periods, "start_date date, end_date date"))
    found = {(r.start_date.day, r.end_date.day): r.approx_customers for r in found.collect()}
    assert len(found) == 5 and found[3, 3] == 2 and found[4, 9] == 0
    assert all(abs(found[p] - 3000) <= 150 for p in ((1, 1), (1, 2), (1, 3)))
    empty = daily_customers.period_customers(spark, f"{scratch}/never", spark.createDataFrame(periods, "start_date date, end_date date"))
    assert {r.approx_customers for r in empty.collect()} == {0}
