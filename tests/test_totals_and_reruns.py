"""Plain totals, slices that become empty, CSV column pruning and ties: small tables by hand."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tests.support import plan_text, products_frame, ts, tx_frame
from tillscope.operators import cleaning, fraud, history, ranking, reports, sales
from tillscope.plans import stores
from tillscope.sources import csv
from tillscope.sources import schemas as S

DAY = ts("2024-03-10 10:00:00")


def _sale(key, product, amount, customer="C1", date=DAY, region="North"):
    return (key, customer, product, 1, amount, date, "cash", region, DAY)


def _products(spark):
    return products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3), ("P1", "Lamp", "Home", 9.0, 3), ("P2", "Desk", "Home", 5.0, 80)])


def test_tiny_and_huge_amounts_are_summed_plainly(spark):
    tx = tx_frame(spark, [_sale(f"T{k}", "P2", 0.00004) for k in range(5)] + [_sale("B", "P1", 1e15)])
    top = {r.product_id: r.total_sales for r in ranking.top_products(tx, _products(spark)).collect()}
    assert abs(top["P2"] - 0.0002) < 1e-12 and top["P1"] == 2e15  # P1 is listed twice
    (row,) = sales.sales_by_category(tx, _products(spark)).collect()
    assert (row.total_quantity, row.transaction_count) == (7, 7) and abs(row.avg_amount - row.total_sales / 7) < 1
    assert [r.product_id for r in sales.products_by_category(tx, _products(spark), "Home").collect()] == ["P1", "P2"]


def test_sales_report_of_a_date_without_sales_left(spark, scratch):
    both = tx_frame(spark, [_sale("A", "P1", 1.0), _sale("B", "P2", 1.0, date=ts("2024-03-11 10:00:00"))])
    assert stores.store_sales_reports(both, _products(spark), "2024-04-01 00:00:00", scratch).count() == 2
    unknown = tx_frame(spark, [_sale("A", "P9", 1.0)])
    left = stores.store_sales_reports(unknown, _products(spark), "2024-04-02 00:00:00", scratch).collect()
    assert [str(r.report_date) for r in left] == ["2024-03-11"]


def test_low_stock_and_quarantine_can_be_empty(spark, scratch):
    tx, full = tx_frame(spark, [_sale("A", "P1", 1.0)]), products_frame(spark, [("P1", "Lamp", "Home", 9.0, 90)])
    assert stores.store_low_stock_alerts(tx, full, "2024-03-10", f"{scratch}/low").count() == 0
    assert stores.store_low_stock_alerts(tx, _products(spark), "2024-03-10", f"{scratch}/low").count() > 0
    assert stores.store_low_stock_alerts(tx, full, "2024-03-10", f"{scratch}/low").count() == 0
    bad = tx_frame(spark, [_sale("A", None, 1.0)])
    assert stores.quarantine_rejected(bad, f"{scratch}/q", "b1").count() == 1
    assert stores.quarantine_rejected(tx, f"{scratch}/q", "b1").count() == 0


def test_rejected_csv_rows_stay_out_of_every_query(spark, scratch):
    """A made-up export with plain timestamps, without the arrival column, and one broken row."""
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/sales.csv", "w", encoding="utf-8") as file:
        file.write("transaction_id,customer_id,product_id,quantity,amount,transaction_date,payment_method,region\n")
        file.write("T1,C,P,1,2.5,2024-01-15 10:30:00,cash,North\nT2,C,P,many,7.5,2024-01-15 10:30:00,cash,North\n")
    found = csv.read_csv(spark, f"{scratch}/sales.csv", S.TRANSACTIONS, "yyyy-MM-dd HH:mm:ss", absent=("received_at",))
    assert found.rows.count() == 1 and found.rows.agg(F.sum("amount")).first()[0] == 2.5
    assert [r[0] for r in found.rows.select("transaction_id").collect()] == ["T1"]
    assert found.rows.first().transaction_date == ts("2024-01-15 10:30:00") and found.rejected.count() == 1


def test_retry_of_tied_originals(spark):
    rows = [_sale("T1", "P1", 2.0), _sale("T1", "P1", 1.0), _sale("T1-R", "P1", 1.0), _sale("T2", None, 3.0, None, None), _sale("T2-R", None, 3.0, None)]
    for order in (rows, rows[::-1]):
        found = {r.retry_id: (r.original_amount, r.same_charge) for r in fraud.retry_chains(tx_frame(spark, order)).collect()}
        assert found == {"T1-R": (1.0, True), "T2-R": (3.0, True)}


def test_cleaning_in_one_scan(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/transactions.parquet")
    assert len(re.findall(r"\n\(\d+\) Scan parquet", plan_text(cleaning.rejected_transactions(tx)))) == 1
    clean, gone = cleaning.clean_transactions(tx), cleaning.rejected_transactions(tx).drop("reason")
    assert clean.unionAll(gone).exceptAll(tx).count() == 0 and clean.count() + gone.count() == tx.count()
    summary, checked = cleaning.cleaning_summary(tx).first(), cleaning.cleaning_summary(tx, clean).first()
    assert summary == checked


def test_report_reads_only_its_days(spark, sf0001):
    tx, products = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("transactions", "products"))
    count = spark.range(1).select(F.lit(7).alias("fraud_alerts_count"))
    report = reports.daily_report(tx, products, reports.date_frame(spark, ["2024-03-10"]), count)
    text = plan_text(report)
    assert "GreaterThanOrEqual(transaction_date,2024-03-10" in text and "LessThanOrEqual(transaction_date,2024-03-10" in text
    assert report.first().fraud_alerts_count == 7


def test_report_searches(spark, scratch):
    tx = tx_frame(spark, [_sale("A", "P1", 1.0), _sale("B", "P2", 4.0, date=ts("2024-03-12 10:00:00"), region=None)])
    dates = reports.date_span(spark, "2024-03-10", "2024-03-12")
    daily = stores.store_daily_reports(tx, _products(spark), dates, "2024-04-01 00:00:00", f"{scratch}/daily")
    days = lambda df: [str(r.report_date) for r in df.collect()]
    assert days(history.daily_reports_search(daily)) == ["2024-03-12", "2024-03-11", "2024-03-10"]
    assert history.period_totals(daily, "2024-03-10", "2024-03-11").count() == 1
    by_category = history.sales_reports_search
    stored = stores.store_sales_reports(tx, _products(spark), "2024-04-01 00:00:00", f"{scratch}/sales")
    assert days(by_category(stored, category="Home", start="2024-03-10", end="2024-03-12")) == ["2024-03-12", "2024-03-10"]
    assert days(by_category(stored, category="home")) == [] == days(by_category(stored, category="Home", start="2024-03-12", end="2024-03-10"))
    assert days(by_category(stored, region="North")) == days(by_category(stored, report_date="2024-03-10")) == ["2024-03-10"]
