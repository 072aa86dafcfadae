"""Distinct customers of any period, estimated from one small summary per day.

A day's summary is a HyperLogLog sketch of its customer ids: at most some 16 KB however many customers
bought.  Sketches of several days merge without counting a customer twice, so a period is answered from
its days' summaries alone, and late sales are merged into a stored summary without its earlier sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.storage import overwrite_partitions, read_partitions, read_store, spread_by

PRECISION = 14  # 2**14 registers: a standard error of about 0.8 %
SUMMARIES = "customers binary, event_date date"


def add_daily_customers(tx: DataFrame, path: str) -> None:
    """Merge the customers of ``tx`` into the summaries of their event dates at ``path``.

    Merging the same sales again changes nothing, so a repeated load is safe.  Rows without a date are
    left out, and null customer ids are not counted.
    """
    spark = tx.sparkSession
    dated = tx.filter("transaction_date is not null").withColumn("event_date", F.to_date("transaction_date"))
    fresh = dated.groupBy("event_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers")).persist()
    try:
        days = [r.event_date for r in fresh.select("event_date").collect()]  # one per calendar day
        stored = read_partitions(spark, path, SUMMARIES, "event_date", days)
        merged = fresh.unionByName(stored).groupBy("event_date").agg(F.hll_union_agg("customers").alias("customers"))
        if days:
            overwrite_partitions(spread_by(merged, "event_date"), path, "event_date")
    finally:
        fresh.unpersist()


def period_customers(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """Estimated distinct customers of each distinct period ``(start_date, end_date)``, both included."""
    periods = periods.select("start_date", "end_date").distinct()
    days = periods.filter("start_date <= end_date").select(
        "*", F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("event_date")
    )
    found = (
        days.join(read_store(spark, path, SUMMARIES), "event_date")
        .groupBy("start_date", "end_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
    )
    joined = periods.join(found, ["start_date", "end_date"], "left")
    return joined.withColumn("approx_customers", F.coalesce("approx_customers", F.lit(0).cast("long")))
