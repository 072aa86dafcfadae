"""The nightly load from CSV exports: files, broken lines, empty fields, reruns and the audit."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import rows_of, same_rows
from tillscope.plans import loads
from tillscope.plans.storage import read_store
from tillscope.sources import csv
from tillscope.sources import schemas as S

HEADER = "transaction_id,customer_id,product_id,quantity,amount,transaction_date,payment_method,region"
#: Made-up sales lines; the last three do not parse.
GOOD = [f"T{k},C{k % 5},P{k % 4},{k % 3 + 1},{k}.5,2024-01-{k % 9 + 1:02} 10:30:00,cash,North" for k in range(40)]
GOOD += ['T3,C1,P1,1,7.5,2023-12-31 08:00:00,"say ""hi"", twice",South', "T90,,P1,1,7.5,2024-01-01 08:00:00,cash,South"]
GOOD += ['T91,C1,P1,1,7.5,2024-01-01 08:00:00,"",South', "T92,C1,P77,1,NaN,2024-01-01 08:00:00,cash, South ", "T93,C1,P1,1,-5,2024-01-01 08:00:00,cash,x"]
BROKEN = ["T94,C1,P1,many,1000000,2024-01-01 08:00:00,cash,South", "T95,C1,P1,1,1000000,yesterday,cash,South", "T96,C1,P1"]


def write(folder: str, header: str, lines: list[str], files: int) -> str:
    os.makedirs(folder)
    for k in range(files):
        with open(os.path.join(folder, f"part-{k}.csv"), "w", encoding="utf-8") as file:
            file.write("\n".join([header, *lines[k::files]]) + "\n")
    return folder


def load(spark, folder: str, files: int, **options):
    tx = write(f"{folder}/tx{files}", HEADER, GOOD + BROKEN, files)
    catalog = ["P0,Lamp,Home,9.5,3", "P1,\"Desk, \"\"oak\"\"\",Home,99,1", "P1,Desk,Home,98,1", "P2,Pen,,1,5", "P3,Ink,Office,cheap,5"]
    products = write(f"{folder}/products{files}", "product_id,product_name,category,price,stock", catalog, 1)
    return loads.csv_daily_load(spark, tx, products, f"{folder}/warehouse{files}", "night-1", **options)


def test_files_and_broken_lines(spark, scratch):
    one, seven = load(spark, scratch, 1), load(spark, scratch, 7)
    assert same_rows(rows_of(one.rows), rows_of(seven.rows))
    found = {r.transaction_id: r for r in one.rows.collect()}
    assert set(found) == {f"T{k}" for k in range(40)} | {"T92"}
    assert found["T3"].payment_method == 'say "hi", twice' and found["T92"].region == " South "
    assert found["T2"].category is None and found["T92"].product_name is None
    assert (one.records_processed, one.records_failed) == (41, 4 + 3 + 1)
    rejected = loads.read_rejected_lines(spark, f"{scratch}/warehouse7", "night-1").collect()
    assert sorted(r.raw_line for r in rejected if r.source == "transactions") == sorted(BROKEN)
    assert [r.raw_line for r in rejected if r.source == "products"] == ["P3,Ink,Office,cheap,5"]
    totals = read_store(spark, f"{scratch}/warehouse7/sales_aggregated", S.SALES_AGGREGATED).collect()
    assert sum(t.transaction_count for t in totals) == one.rows.count()
    assert max(t.total_sales for t in totals if t.category) < 1_000_000


def test_rerun_and_audit(spark, scratch):
    first = rows_of(load(spark, scratch, 2, multi_line=False).rows)
    warehouse = f"{scratch}/warehouse2"
    again = loads.csv_daily_load(spark, f"{scratch}/tx2", f"{scratch}/products2", warehouse, "night-1")
    assert same_rows(first, rows_of(again.rows))
    totals = read_store(spark, f"{warehouse}/sales_aggregated", S.SALES_AGGREGATED)
    assert totals.select("category").distinct().count() == totals.count()
    with pytest.raises(AnalysisException, match="nowhere"):
        loads.csv_daily_load(spark, f"{scratch}/nowhere", f"{scratch}/products2", warehouse, "night-2")
    audit = loads.read_audit(spark, f"{warehouse}/job_runs").orderBy("start_time").collect()
    assert [r.status for r in audit] == ["SUCCESS", "SUCCESS", "FAILED"]


@pytest.fixture()
def small_splits(spark, monkeypatch):
    """Files of a few lines count as large and are split wherever Spark may split them."""
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 100)
    spark.conf.set(size, "500")
    yield
    spark.conf.set(size, before)


def test_one_large_export_is_read_by_many_tasks(spark, scratch, small_splits):
    path = write(f"{scratch}/large", HEADER, GOOD + BROKEN, 1)
    found = csv.read_csv(spark, path, S.SHOP_SALES, loads.SHOP_TIMES)
    whole = csv.read_csv(spark, path, S.SHOP_SALES, loads.SHOP_TIMES, multi_line=True)
    assert found.rows.select(F.input_file_name()).distinct().count() > 3
    assert whole.rows.select(F.input_file_name()).distinct().count() == 1
    assert same_rows(rows_of(found.rows), rows_of(whole.rows))
    assert same_rows(rows_of(found.rejected), rows_of(whole.rejected))


#: Made-up line ends inside fields, open quotes, blank lines and carriage returns.
SPANNING = ['"a\nb"', '"a ""b""\n,c"', 'x"y,"z', '"a"b', "a\rb", '"a\r\nb"', "a\n \nb", "a\n\nb"]


@pytest.mark.parametrize("region", SPANNING)
def test_large_exports_keep_fields_that_span_lines(spark, scratch, small_splits, region):
    lines = [*GOOD[:20], f"T80,C1,P1,1,7.5,2024-01-01 08:00:00,cash,{region}", *GOOD[20:]]
    path = write(f"{scratch}/spanning", HEADER, lines, 1)
    assert csv.needs_multi_line(spark, path)
    found = csv.read_csv(spark, path, S.SHOP_SALES, loads.SHOP_TIMES)
    whole = csv.read_csv(spark, path, S.SHOP_SALES, loads.SHOP_TIMES, multi_line=True)
    assert same_rows(rows_of(found.rows), rows_of(whole.rows))


def test_long_quoted_fields_are_single_lines(spark):
    long = spark.range(1).select(F.concat(F.lit('T1,"'), F.repeat(F.lit('""x'), 500_000), F.lit('",,é "q",""')).alias("value"))
    assert long.filter(F.col("value").rlike(csv.RECORD_LINE)).count() == 1
