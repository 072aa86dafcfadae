"""Stock forecasts, sales missed by loads, and how busy dates and undated rows are written."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tests.support import products_frame, rows_of, same_rows, ts, tx_frame
from tillscope.operators import insights
from tillscope.plans import loads
from tillscope.sources import files, tables
from tillscope.sources import schemas as S

CUTOFF = ts("2024-10-01 00:00:00")


def _sale(i, product="P1", when=CUTOFF, qty=1, arrived=None):
    return (f"T{i}", "C1", product, qty, 5.0, when, "cash", "North", arrived or when)


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tx = tables.transactions(spark, folder)
    forecast = insights.stock_out_forecast(tx, tables.products(spark, folder), CUTOFF)
    day = F.datediff("transaction_date", F.lit(CUTOFF.date()))
    units = insights.clean_transactions(tx).groupBy("product_id").agg(
        F.sum(F.when(day.between(0, 29), F.col("quantity")).otherwise(0)).alias("real"),
        F.sum(F.when(day.between(-30, -1), F.col("quantity")).otherwise(0)).alias("last"),
    )
    wrong, naive = (
        forecast.dropDuplicates(["product_id"]).join(units, "product_id")
        .agg(F.sum(F.abs(F.col("forecast_units") - F.col("real"))), F.sum(F.abs(F.col("last") - F.col("real")))).first()
    )
    assert wrong <= 0.9 * naive
    past = insights.stock_out_forecast(tx.filter(F.col("transaction_date") < F.lit(CUTOFF)), tables.products(spark, folder), CUTOFF)
    assert same_rows(rows_of(past), rows_of(forecast))


def test_forecast_without_sales_or_stock(spark):
    products = products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3), ("P2", "Desk", "Home", 9.0, None)])
    got = rows_of(insights.stock_out_forecast(tx_frame(spark, [_sale(1)]), products, CUTOFF))
    assert sorted(got) == [("P1", "Lamp", 3, 0.0, False), ("P2", "Desk", None, 0.0, None)]


def test_unloaded_rows_by_date_arrival_and_run(spark):
    hour = dt.timedelta(hours=1)

    def run(i, since, started, status="SUCCESS", job=loads.INCREMENTAL_JOB):
        return (i, job, status, started, None, None, None, None, None, since, started)

    runs = spark.createDataFrame(
        [
            run(1, "since=2024-10-01T12:00:00", CUTOFF + 48 * hour),
            run(2, "since=2024-09-01T00:00:00", CUTOFF + 90 * hour, status="FAILED"),
            run(3, "since=2024-13-01T00:00:00", CUTOFF + 90 * hour),
            run(4, "since=2024-09-01", CUTOFF + 90 * hour),
        ],
        S.JOB_RUNS,
    )
    tx = tx_frame(
        spark,
        [
            _sale(1, when=CUTOFF + 12 * hour),  # not after the load's bound
            _sale(2, when=CUTOFF + 13 * hour),  # loaded, same date as the bound
            _sale(3, when=CUTOFF + 40 * hour),  # loaded, later date
            _sale(4, when=CUTOFF + 40 * hour, arrived=CUTOFF + 49 * hour),  # arrived after the load
            ("T5", "C1", "P1", 1, 5.0, None, "cash", "North", CUTOFF),
        ],
    )
    assert sorted(r.transaction_id for r in loads.unloaded_transactions(tx, runs).collect()) == ["T1", "T4", "T5"]
    assert loads.unloaded_transactions(tx, runs.limit(0)).count() == 5


def test_undated_rows_are_exported_by_several_tasks(spark, scratch):
    rows = tx_frame(spark, [(f"T{i}", "C1", "P1", 1, 5.0, None, "cash", "North", CUTOFF) for i in range(400)])
    files.export_by_month(rows, f"{scratch}/export")
    assert len(glob.glob(f"{scratch}/export/export_month=__HIVE_DEFAULT_PARTITION__/*.parquet")) > 1
