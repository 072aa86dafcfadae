"""Stores and loads: reruns change nothing, first reports are kept, failures are audited."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import products_frame, rows_of, ts, tx_frame
from tillscope.operators import reports
from tillscope.plans import loads, stores
from tillscope.sources import schemas as S


def _tx(spark):
    t = ts("2024-03-10 10:00:00")
    return tx_frame(
        spark,
        [
            ("A", "C1", "P1", 1, 10.0, t, "cash", "North", t),
            ("A", "C1", "P1", 1, 10.0, t, "cash", "North", t),
            ("B", "C2", "P2", 12, 5000.0, t, "cash", "South", t),
            ("C", "C3", "P9", 1, 20.0, ts("2024-03-11 09:00:00"), "cash", "South", t),
            ("D", None, "P1", 20, 15.0, None, None, None, t),
        ],
    )


def _products(spark):
    return products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3), ("P2", "Desk", "Office", 50.0, 80)])


def test_empty_day_reports_zeros(spark):
    dates = reports.date_frame(spark, ["2024-03-10", "2024-03-12"])
    rows = {r.report_date.isoformat(): r for r in reports.daily_report(_tx(spark), _products(spark), dates).collect()}
    empty = rows["2024-03-12"]
    assert (empty.total_sales, empty.total_transactions, empty.unique_customers, empty.avg_ticket) == (0.0, 0, 0, 0.0)
    assert (empty.top_category, empty.top_product) == ("N/A", "N/A")
    assert rows["2024-03-10"].fraud_alerts_count == empty.fraud_alerts_count == 2


def test_daily_report_store_keeps_first_report(spark, scratch):
    dates = reports.date_frame(spark, ["2024-03-10", "2024-03-11"])
    first = stores.store_daily_reports(_tx(spark), _products(spark), dates, "2024-04-01 00:00:00", scratch)
    again = stores.store_daily_reports(
        _tx(spark).limit(1), _products(spark), reports.date_frame(spark, ["2024-03-10"]), "2024-05-01 00:00:00", scratch
    )
    assert rows_of(again) == [r for r in rows_of(first) if r[0] == "2024-03-10"]
    assert stores.read_daily_reports(spark, scratch).count() == 2


def test_alert_store_rerun_adds_nothing(spark, scratch):
    run = stores.store_fraud_alerts(_tx(spark), scratch, "2024-04-01 00:00:00")
    assert run.stored_count == 2  # B (risk) and D (quantity over 10); exact copies share one alert
    rerun = stores.store_fraud_alerts(_tx(spark), scratch, "2024-06-01 00:00:00")
    assert rerun.stored_count == 0
    assert {r.created_at for r in rerun.alerts.collect()} == {ts("2024-04-01 00:00:00")}


def test_reviews_mark_alerts_once(spark, scratch):
    alerts = stores.store_fraud_alerts(_tx(spark), f"{scratch}/alerts", "2024-04-01 00:00:00").alerts
    # Reviewer handles and notes are made up for the test.
    reviews = spark.createDataFrame(
        [(1, "B", "ana", ts("2024-04-02 00:00:00"), None), (2, "B", "bo", ts("2024-04-03 00:00:00"), "ok"),
         (3, "ZZ", "bo", ts("2024-04-03 00:00:00"), None)],
        S.ALERT_REVIEWS,
    )
    side = stores.record_reviews(reviews, f"{scratch}/reviews")
    stores.record_reviews(reviews, f"{scratch}/reviews")
    assert side.count() == 3
    flags = {r.transaction_id: r.reviewed for r in stores.alerts_with_reviews(alerts, side).collect()}
    assert flags == {"B": True, "D": False}


def test_sales_reports_replace_recomputed_dates(spark, scratch):
    stores.store_sales_reports(_tx(spark), _products(spark), "2024-04-01 00:00:00", scratch)
    only_tenth = _tx(spark).filter(F.col("transaction_date") < F.lit("2024-03-11").cast("timestamp_ntz"))
    out = stores.store_sales_reports(only_tenth, _products(spark), "2024-05-01 00:00:00", scratch)
    by_date = {(r.report_date.isoformat(), r.category): r.created_at for r in out.collect()}
    assert by_date == {("2024-03-10", "Home"): ts("2024-05-01 00:00:00"), ("2024-03-10", "Office"): ts("2024-05-01 00:00:00")}


def test_performance_snapshot_is_idempotent_per_as_of(spark, scratch):
    a = stores.store_product_performance(_tx(spark), _products(spark), "2024-04-01 00:00:00", scratch)
    first = a.collect()
    n = len(first)
    b = stores.store_product_performance(_tx(spark), _products(spark), "2024-04-01 00:00:00", scratch)
    assert b.count() == n
    c = stores.store_product_performance(_tx(spark), _products(spark), "2024-05-01 00:00:00", scratch)
    assert c.count() == 2 * n
    ranks = sorted((r.product_id, r.rank_overall, r.rank_in_category) for r in first)
    assert ranks == [("P1", 2, 1), ("P2", 1, 1)]


def _write_inputs(spark, folder):
    _tx(spark).write.parquet(f"{folder}/transactions.parquet")
    _products(spark).write.parquet(f"{folder}/products.parquet")
    return f"{folder}/transactions.parquet", f"{folder}/products.parquet"


def test_incremental_load_skips_loaded_ids(spark, scratch):
    tx_path, _ = _write_inputs(spark, scratch)
    first = loads.incremental_load(spark, tx_path, f"{scratch}/wh", "2024-03-10 00:00:00", "r1")
    assert first.records_processed == 4 and first.rows.count() == 4  # repeated rows included
    again = loads.incremental_load(spark, tx_path, f"{scratch}/wh", "2024-03-10 00:00:00", "r2")
    assert again.records_processed == 0 and again.rows.count() == 0
    audit = loads.read_audit(spark, f"{scratch}/wh/job_runs").orderBy("start_time").collect()
    assert [(r.status, r.records_processed, r.execution_params) for r in audit] == [
        ("SUCCESS", 4, "since=2024-03-10T00:00:00"),
        ("SUCCESS", 0, "since=2024-03-10T00:00:00"),
    ]


def test_etl_rerun_is_idempotent_and_counts_rejects(spark, scratch):
    tx_path, products_path = _write_inputs(spark, scratch)
    run = loads.etl_daily_load(spark, tx_path, products_path, f"{scratch}/wh", "n1")
    totals = sorted(rows_of(run.rows), key=repr)
    assert (run.records_processed, run.records_failed) == (3, 2)
    rerun = loads.etl_daily_load(spark, tx_path, products_path, f"{scratch}/wh", "n1")
    assert sorted(rows_of(rerun.rows), key=repr) == totals
    assert loads.read_snapshot(spark, f"{scratch}/wh", "n1").count() == 3


def test_failed_load_leaves_audit_row(spark, scratch):
    with pytest.raises(Exception):
        loads.etl_daily_load(spark, f"{scratch}/missing.parquet", f"{scratch}/missing2.parquet", f"{scratch}/wh", "bad")
    row = loads.read_audit(spark, f"{scratch}/wh/job_runs").first()
    assert row.status == "FAILED" and row.job_name == "ETL_DAILY_PIPELINE"
    assert 0 < len(row.error_message) <= 2000 and row.end_time >= row.start_time
