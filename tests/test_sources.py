"""Sources and sinks: CSV round trips, snapshots, month exports, previews and partitioning."""

from __future__ import annotations

import math

from tests.support import plan_text, rows_of, same_rows, ts, tx_frame
from tillscope.operators import joins
from tillscope.sources import csv, files
from tillscope.sources import schemas as S

NAN = float("nan")


def _awkward(spark):
    # Made-up rows with the kinds of text an export can hold.
    return tx_frame(
        spark,
        [
            ("T1", " padded ", "P1", 1, 1.5, ts("2024-01-01 10:00:00.123456"), "cash", "North", ts("2024-01-01 10:00:01")),
            ("T2", "tab\there", "P2", None, NAN, None, "", "Sü̈d", ts("2024-01-02 00:00:00")),
            ("T3", 'quote"inside', "P3", 2, None, ts("2024-01-03 00:00:00"), "line\nbreak", 'ends in "', ts("2024-01-03 00:00:00")),
            ("T4", "comma,here", None, -3, 0.0, ts("2024-01-04 00:00:00"), None, None, ts("2024-01-04 00:00:00")),
        ],
    )


def test_csv_files_stay_small_enough_for_one_task(spark, scratch):
    """One task writes all rows here, but no reader has to take them all."""
    rows = spark.range(0, 2 * csv.ROWS_PER_FILE + 1, 1, 1)
    csv.write_csv(rows, f"{scratch}/csv")
    back = spark.read.option("header", "true").csv(f"{scratch}/csv")
    assert back.count() == rows.count() and len(back.inputFiles()) == 3


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = _awkward(spark)
    csv.write_csv(df, f"{scratch}/csv")
    back = csv.read_csv(spark, f"{scratch}/csv", S.TRANSACTIONS)
    got = {r.transaction_id: r for r in back.rows.collect()}
    assert same_rows(rows_of(back.rows), rows_of(df))
    assert got["T2"].payment_method == "" and math.isnan(got["T2"].amount)
    assert got["T4"].payment_method is None


def test_csv_sets_aside_unparsable_rows(spark, scratch):
    path = f"{scratch}/bad.csv"
    import os

    os.makedirs(scratch, exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("transaction_id,customer_id,product_id,quantity,amount,transaction_date,payment_method,region,received_at\n")
        fh.write("T1,C,P,1,2.5,2024-01-01T00:00:00.000000,cash,North,2024-01-01T00:00:00.000000\n")
        fh.write("T2,C,P,many,2.5,2024-01-01T00:00:00.000000,cash,North,2024-01-01T00:00:00.000000\n")
    got = csv.ingest_csv(spark, path, S.TRANSACTIONS, f"{scratch}/rejects")
    assert [r.transaction_id for r in got.rows.collect()] == ["T1"]
    bad = got.rejected.collect()
    assert len(bad) == 1 and bad[0].raw_line.startswith("T2,C,P,many")


def test_snapshot_rerun_replaces_its_folder(spark, scratch):
    df = _awkward(spark)
    files.write_snapshot(df, scratch, "enriched", "r1")
    folder = files.write_snapshot(df, scratch, "enriched", "r1")
    files.write_snapshot(df.limit(1), scratch, "enriched", "r2")
    assert spark.read.parquet(folder).count() == 4


def test_month_export_replaces_only_written_months(spark, scratch):
    df = _awkward(spark)
    files.export_by_month(df, f"{scratch}/x")
    files.export_by_month(df.filter("transaction_id = 'T1'"), f"{scratch}/x")
    back = files.read_export(spark, f"{scratch}/x", S.TRANSACTIONS)
    # January now holds only T1; the null-date partition (T2) was not rewritten.
    assert sorted((r.transaction_id, r.export_month or "") for r in back.collect()) == [
        ("T1", "2024-01"),
        ("T2", ""),
    ]


def test_preview_and_partition_stats(spark):
    df = _awkward(spark)
    preview = files.table_preview(df, "transaction_id", 2).collect()
    assert [(r.transaction_id, r.row_count) for r in preview] == [("T1", 4), ("T2", 4)]
    stats = files.partition_stats(files.repartition_by_key(df, "customer_id", 3)).collect()
    assert sum(r.row_count for r in stats) == 4


def test_checked_broadcast_join(spark):
    tx = tx_frame(spark, [("A", "C", "P1", 1, 1.0, ts("2024-01-01 00:00:00"))])
    products = spark.createDataFrame([("P1", "Lamp", "Home", 1.0, 2)], S.PRODUCTS)
    assert "BroadcastHashJoin" in plan_text(joins.broadcast_join_products(tx, products))
    fallback = joins.broadcast_join_products(tx, products, max_rows=0)
    assert fallback.count() == 1
