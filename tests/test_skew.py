"""A customer holding a third of all sales: the joins stay correct and adaptive execution
splits the hot partition instead of giving it to one task."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from tests.support import plan_text
from tillscope.operators import fraud, joins, sales
from tillscope.sources import schemas as S

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _skewed(spark, n=30000):
    # Made-up sales: every third row belongs to one guest account "HOT".
    tx = spark.range(n).select(
        F.concat(F.lit("T"), F.col("id")).alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("C"), F.col("id") % 500))
        .alias("customer_id"),
        F.concat(F.lit("P"), F.col("id") % 50).alias("product_id"),
        F.lit(1).alias("quantity"),
        (F.col("id") % 97).cast("double").alias("amount"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("transaction_date"),
        F.lit("cash").alias("payment_method"),
        F.lit("North").alias("region"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"),
    )
    products = spark.range(50).select(
        F.concat(F.lit("P"), F.col("id")).alias("product_id"),
        F.lit("n").alias("product_name"),
        F.lit("c").alias("category"),
        F.lit(1.0).alias("price"),
        F.lit(1).alias("stock"),
    )
    customers = spark.range(500).select(
        F.concat(F.lit("C"), F.col("id")).alias("customer_id"),
        F.lit("x").alias("name"),
        F.lit("e").alias("email"),
        F.lit("p").alias("phone"),
        F.lit("r").alias("region"),
        F.lit(1).alias("age"),
        F.lit(None).cast("date").alias("registration_date"),
    ).unionByName(spark.createDataFrame([("HOT", "guest", "e", "p", "r", 1, None)], S.CUSTOMERS))
    return tx, products, customers


def test_hot_customer_join_is_split_and_correct(spark):
    with settings(spark, SKEW_CONF):
        tx, products, customers = _skewed(spark)
        full = joins.transactions_full(tx, products, customers)
        rows = full.collect()
        plan = plan_text(full)
    assert len(rows) == 30000
    assert sum(1 for r in rows if r.customer_id == "HOT") == 10000
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_customer_aggregates_are_partial(spark):
    tx, _, customers = _skewed(spark)
    plan = plan_text(sales.vip_customers(tx, customers, 0.0))
    assert "partial_sum" in plan
    top = fraud.fraud_by_customer(tx, k=0.5).filter("customer_id = 'HOT'").first()
    assert top.suspicious_count == len(top.risk_levels)
