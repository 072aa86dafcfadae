"""Customer loyalty, product affinity and stock forecasts over cleaned sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.operators.cleaning import clean_transactions
from tillscope.sources.tables import shared_folder

AFFINITY_PERCENT = 1
FORECAST_DAYS = 30


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its customers bought in each later month.

    Every customer is reduced to the set of months with a purchase (bounded by the calendar), so a
    customer with very many sales weighs no more than others after the map-side aggregation.
    """
    visits = (
        clean_transactions(tx)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("transaction_date", "month")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    active = visits.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))
    apart = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return active.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        apart.cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def product_affinity(tx: DataFrame, percent: int = AFFINITY_PERCENT) -> DataFrame:
    """Pairs of products that at least ``percent`` in 100 buyers bought both, with their lift.

    Both products of such a pair have that many buyers themselves.  Only those are paired: at most
    ``100 / percent`` times the products of an average customer, however large the catalog or the
    purchases of one customer.
    """
    shared_folder(tx.sparkSession)
    bought = clean_transactions(tx).select("customer_id", "product_id").distinct().checkpoint()
    buyers = bought.agg(F.count_distinct("customer_id").alias("buyers"))
    popular = (
        bought.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("customers"))
        .crossJoin(F.broadcast(buyers))  # one row
        .filter(100 * F.col("customers") >= percent * F.col("buyers"))
    )
    baskets = bought.join(popular.select("product_id"), "product_id", "left_semi")
    left, right = (baskets.select("customer_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    both = (
        left.join(right, "customer_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("customers_both"))
    )
    a = popular.select(F.col("product_id").alias("product_a"), F.col("customers").alias("customers_a"), "buyers")
    b = popular.select(F.col("product_id").alias("product_b"), F.col("customers").alias("customers_b"))
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        both.join(a, "product_a")
        .filter(100 * F.col("customers_both") >= percent * F.col("buyers"))
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "customers_a",
            "customers_b",
            "customers_both",
            (F.col("customers_both").cast("double") * F.col("buyers") / expected).alias("lift"),
        )
    )


def stock_out_forecast(tx: DataFrame, products: DataFrame, cutoff: L.TimeLike, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected units sold per catalog product in the ``days`` from ``cutoff``, and whether its stock
    runs out.

    A single product sells too few units a month for its latest month to tell much, so its share of
    all units sold in the year before ``cutoff`` is applied to the level of all sales in the last 90
    days.  Only sales before ``cutoff`` are read; products without any get 0.
    """
    start = L.as_datetime(cutoff)
    year = tx.filter((F.col("transaction_date") < L.ts(start)) & (F.col("transaction_date") >= L.ts(start - dt.timedelta(days=365))))
    latest = F.when(F.col("transaction_date") >= L.ts(start - dt.timedelta(days=90)), F.col("quantity"))
    sold = clean_transactions(year).groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum(latest).alias("latest"))
    level = sold.agg((F.coalesce(F.sum("latest"), F.lit(0)) / F.sum("units") * days / 90).alias("level"))
    forecast = sold.crossJoin(F.broadcast(level)).select("product_id", (F.col("units") * F.col("level")).alias("expected"))
    units = F.coalesce("expected", F.lit(0.0))
    return products.join(forecast, "product_id", "left").select(
        "product_id", "product_name", "stock", units.alias("forecast_units"), (units > F.col("stock")).alias("runs_out")
    )
