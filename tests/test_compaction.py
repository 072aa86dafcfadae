"""Merging the files of closed months, also when a run breaks off at any step."""

from __future__ import annotations

import pytest

from tests.support import rows_of, same_rows, ts, tx_frame
from tillscope.sources import compaction
from tillscope.sources import schemas as S
from tillscope.sources.files import F


def weekly_loads(spark, path):
    """Made-up sales of three months and of no date, each load leaving one file a month."""
    date = lambda k: None if k % 10 == 0 else ts(f"2024-0{k % 3 + 1}-01 10:00:00")
    tx = tx_frame(spark, [(f"T{k}", "C", "P", 1, float(k), date(k), "cash", "North", ts("2024-04-01 00:00:00")) for k in range(300)])
    tx = tx.union(tx.limit(20))
    for load in range(3):
        part = tx.filter(F.crc32("transaction_id") % 3 == load).withColumn("export_month", F.date_format("transaction_date", "yyyy-MM"))
        part.coalesce(1).write.mode("append").partitionBy("export_month").parquet(path)
    return rows_of(tx)


def state(spark, path):
    return {m.month: len(m.sizes) for m in compaction.month_files(spark, path)}


def stored(spark, path):
    return rows_of(compaction.read_months(spark, path, S.TRANSACTIONS).drop("export_month"))


def test_closed_months_are_merged_once(spark, scratch):
    path = f"{scratch}/export"
    rows = weekly_loads(spark, path)
    assert state(spark, path) == {"2024-01": 3, "2024-02": 3, "2024-03": 3, None: 3}
    merged = compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03")
    assert {m.month for m in merged} == {"2024-01", "2024-02", None}
    assert state(spark, path) == {"2024-01": 1, "2024-02": 1, "2024-03": 3, None: 1}
    assert same_rows(stored(spark, path), rows)
    assert compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03") == []


def test_every_month_is_merged_by_a_task_of_its_own(spark, scratch):
    """Two large months in one task would double the memory it needs."""
    path = f"{scratch}/export"
    rows = [(f"T{k}", "C", "P", 1, 1.0, ts(f"2023-{k % 12 + 1:02}-01 10:00:00"), "cash", "North", ts("2024-04-01 00:00:00")) for k in range(240)]
    tx = tx_frame(spark, rows).withColumn("export_month", F.date_format("transaction_date", "yyyy-MM"))
    for _ in range(2):
        tx.coalesce(1).write.mode("append").partitionBy("export_month").parquet(path)
    assert len(compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03")) == 12
    merged = spark.read.parquet(path).select(F.element_at(F.split(F.input_file_name(), "/"), -1).substr(1, 10)).distinct()
    assert merged.count() == 12  # file names begin with the number of the task


def test_large_months_keep_several_files(spark, scratch):
    path = f"{scratch}/export"
    rows = weekly_loads(spark, path)
    compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03", small_bytes=3_000)
    assert all(sum(s < 3_000 for s in m.sizes) <= 1 for m in compaction.month_files(spark, path) if m.month != "2024-03")
    assert same_rows(stored(spark, path), rows)


@pytest.mark.parametrize("step", range(6))
def test_every_row_once_after_breaking_off(spark, scratch, monkeypatch, step):
    path = f"{scratch}/export"
    rows = weekly_loads(spark, path)
    rename, done = compaction._Folders.rename, []

    def break_off(self, source, target):
        if len(done) == step:
            raise KeyboardInterrupt
        done.append(source)
        rename(self, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(compaction._Folders, "rename", break_off)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03")
    assert same_rows(stored(spark, path), rows)
    compaction.compact_months(spark, path, S.TRANSACTIONS, "2024-03")
    assert state(spark, path) == {"2024-01": 1, "2024-02": 1, "2024-03": 3, None: 1}
    assert same_rows(stored(spark, path), rows)
