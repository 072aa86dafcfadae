"""Rankings: the parallel row number against a plain window, top-k ties and day winners."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import plan_text, products_frame, ts, tx_frame
from tillscope.operators import ranking


@pytest.mark.parametrize("groups,rows,partitions", [(1, 1, 4), (3, 50, 4), (5, 400, 7), (1, 300, 16)])
def test_distributed_row_number_equals_window(spark, groups, rows, partitions):
    rng = random.Random(rows * 31 + groups)
    data = [
        (rng.choice([None] + [f"g{i}" for i in range(groups)]), f"k{i:04d}", float(rng.randint(0, 20)))
        for i in range(rows)
    ]
    df = spark.createDataFrame(data, "grp string, key string, v double")
    order = [F.col("v").desc(), F.col("key").asc()]
    got = ranking.distributed_row_number(df, order, ["grp"], "rn", partitions)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    overall = ranking.distributed_row_number(df, order, (), "rn", partitions)
    want_all = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(overall.collect(), key=repr) == sorted(want_all.collect(), key=repr)


def _sales(spark):
    t = ts("2024-01-01 10:00:00")
    tx = tx_frame(
        spark,
        [
            ("1", "C", "P1", 1, 100.0, t),
            ("2", "C", "P2", 1, 100.0, t),
            ("3", "C", "P3", 1, 50.0, t),
            ("4", "C", "P4", 2, 50.0, t),
            ("5", "C", "PX", 1, 999.0, t),
        ],
    )
    products = products_frame(
        spark,
        [
            ("P1", "Lamp", "Home", 1.0, 5),
            ("P2", "Lamp", "Home", 1.0, 5),
            ("P3", "Desk", None, 1.0, 5),
            ("P4", "Pen", "Office", 1.0, 5),
        ],
    )
    return tx, products


def test_top_products_breaks_ties_by_id(spark):
    tx, products = _sales(spark)
    rows = ranking.top_products(tx, products, n=3).collect()
    assert [(r.product_id, r.rank) for r in rows] == [("P1", 1), ("P2", 2), ("P3", 3)]


def test_top_products_per_category_tie_rules(spark):
    tx, products = _sales(spark)
    by_method = {
        m: sorted((r.category or "", r.product_id, r.rank) for r in ranking.top_products_per_category(tx, products, 1, m).collect())
        for m in ("row_number", "rank", "dense_rank")
    }
    assert by_method["row_number"] == [("", "P3", 1), ("Home", "P1", 1), ("Office", "P4", 1)]
    assert by_method["rank"] == [("", "P3", 1), ("Home", "P1", 1), ("Home", "P2", 1), ("Office", "P4", 1)]


def test_per_category_top_k_limits_before_the_shuffle(spark):
    tx, products = _sales(spark)
    plan = plan_text(ranking.top_products_per_category(tx, products, 2))
    assert "WindowGroupLimit" in plan


def test_daily_winners_count_names_and_report_null(spark):
    tx, products = _sales(spark)
    row = ranking.daily_top_sellers(tx, products).first()
    # Two rows named "Lamp" beat one of each other name; "Home" (2 rows) wins the category.
    assert (row.top_category, row.top_product) == ("Home", "Lamp")
    only_null = ranking.daily_top_sellers(tx.filter("product_id = 'P3'"), products).first()
    assert only_null.top_category == "N/A"


def test_sales_trend_windows(spark):
    rows = [("a", "C", "P", 1, float(v), ts(f"2024-01-0{d} 10:00:00")) for d, v in [(1, 1), (2, 2), (4, 4)]]
    out = ranking.sales_trend(tx_frame(spark, rows), days=2).collect()
    assert [r.running_total for r in out] == [1.0, 3.0, 7.0]
    assert [r.moving_avg for r in out] == [1.0, 1.5, 3.0]
    assert [r.prev_sales for r in out] == [None, 1.0, 2.0]
    assert [r.next_sales for r in out] == [2.0, 4.0, None]
