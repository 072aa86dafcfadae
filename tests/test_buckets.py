"""Bucketed tables: the same rows, joins without a shuffle, months replaced on their own."""

from __future__ import annotations

import uuid

import pytest

from tests.support import plan_text, products_frame, rows_of, same_rows, ts, tx_frame
from tillscope.operators import sales
from tillscope.sources import buckets
from tillscope.sources import schemas as S


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, previous)


def made_up_sales(spark):
    """Half of all sales are of one product."""
    date = lambda k: None if k % 50 == 0 else ts(f"2024-0{k % 3 + 1}-01 10:00:00")
    return tx_frame(
        spark, [(f"T{k}", "C", "P0" if k % 2 else f"P{k % 30}", 1, float(k), date(k), "cash", "North", ts("2024-04-01 00:00:00")) for k in range(400)]
    )


def test_buckets_grow_with_the_table(spark):
    assert [buckets.bucket_count(spark.range(n), least=8, rows_per_bucket=100) for n in (0, 800, 801, 5000)] == [8, 8, 9, 50]


def test_join_without_exchange(spark, scratch, no_broadcast):
    tx = made_up_sales(spark)
    products = products_frame(spark, [(f"P{k}", f"name {k}", "Home", 1.0, 1) for k in range(25)])
    name = uuid.uuid4().hex[:8]
    sold = buckets.write_bucketed(tx, f"sold_{name}", f"{scratch}/sold", "product_id", 4, "transaction_date")
    catalog = buckets.write_bucketed(products, f"catalog_{name}", f"{scratch}/catalog", "product_id", 4)
    assert same_rows(rows_of(sold.drop(buckets.MONTH)), rows_of(tx))
    joined = sales.monthly_product_sales(sold, catalog)
    assert "Exchange" not in plan_text(joined)
    plain = tx.withColumn(buckets.MONTH, sales.F.date_format("transaction_date", "yyyy-MM"))
    expected = sales.monthly_product_sales(plain, products)
    assert "Exchange" in plan_text(expected)
    assert same_rows(rows_of(joined), rows_of(expected))


def test_months_are_replaced_on_their_own(spark, scratch):
    tx, name = made_up_sales(spark), uuid.uuid4().hex[:8]
    write = lambda rows: buckets.write_bucketed(rows, f"sold_{name}", f"{scratch}/sold", "product_id", 4, "transaction_date")
    write(tx)
    january = tx.filter("month(transaction_date) = 1")
    stored = write(january.limit(3))
    assert stored.filter("export_month = '2024-01'").count() == 3
    assert stored.count() == tx.count() - january.count() + 3
    opened = buckets.open_bucketed(spark, f"again_{name}", f"{scratch}/sold", S.TRANSACTIONS, "product_id", 4, by_month=True)
    assert same_rows(rows_of(opened), rows_of(stored))
