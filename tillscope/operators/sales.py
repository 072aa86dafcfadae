"""Sales reports: totals by category, region, day, month and product.

All measures are declarative aggregates, so Spark plans a partial (map-side) aggregate before
every shuffle: a hot product or the guest customer contributes one partial row per task, not its
millions of sales.  Exact distinct customer counts are planned by Spark as a two-level aggregate
keyed by (group, customer), which spreads a hot group over many tasks.

Measure conventions: ``count(transaction_id)`` skips null ids, sums and averages skip nulls and
NaN propagates (Spark orders NaN above every number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.operators.filters import filter_date_range, filter_day
from tillscope.operators.joins import product_sales


def _count_ids() -> Column:
    return F.count("transaction_id")


def _distinct_customers() -> Column:
    return F.count_distinct("customer_id")


def sales_by_category(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, average ticket and transaction count per category of known products."""
    return (
        product_sales(tx, products, "category")
        .groupBy("category")
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_quantity").alias("total_quantity"),
            F.try_divide(F.sum("total_sales"), F.sum("amount_count")).alias("avg_amount"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .orderBy(F.col("total_sales").desc(), F.col("category").asc_nulls_first())
    )


def sales_statistics(tx: DataFrame) -> DataFrame:
    """One row of whole-table statistics; an empty table gives nulls and zero counts."""
    return tx.agg(
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_ticket"),
        F.max("amount").alias("max_transaction"),
        F.min("amount").alias("min_transaction"),
        _count_ids().alias("total_transactions"),
        _distinct_customers().alias("unique_customers"),
    )


def daily_summary(
    tx: DataFrame, start: L.TimeLike | None = None, end: L.TimeLike | None = None
) -> DataFrame:
    """Sales per calendar day, optionally within an inclusive range (both bounds or neither).
    Days without sales are absent; without bounds, null dates form one row."""
    return (
        filter_date_range(tx, start, end)
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(
            F.sum("amount").alias("total_sales"),
            _count_ids().alias("transaction_count"),
            F.avg("amount").alias("avg_ticket"),
            _distinct_customers().alias("unique_customers"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def approx_daily_customers(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Daily sales with a HyperLogLog++ estimate of distinct customers.

    The sketch is a fixed-size partial aggregate per day, so very long periods cost no more
    shuffle than the day count; ``rsd`` is the relative standard error (at most 0.05).
    """
    if not 0 < rsd <= 0.05:
        raise ValueError("rsd must be in (0, 0.05]")
    return (
        tx.groupBy(F.to_date("transaction_date").alias("date"))
        .agg(
            F.sum("amount").alias("total_sales"),
            _count_ids().alias("transaction_count"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def sales_by_region(
    tx: DataFrame, start: L.TimeLike | None = None, end: L.TimeLike | None = None
) -> DataFrame:
    """Per sale region (spellings compared exactly, null a group) within an optional range."""
    return (
        filter_date_range(tx, start, end)
        .groupBy("region")
        .agg(
            F.sum("amount").alias("total_sales"),
            _distinct_customers().alias("customer_count"),
            _count_ids().alias("transaction_count"),
            F.avg("amount").alias("avg_ticket"),
        )
        .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_first())
    )


def product_analytics(tx: DataFrame, products: DataFrame, product_id: str) -> DataFrame:
    """Catalog attributes and sales measures of one product; always answers.

    The measures are one global aggregate over that product's sales (pushed down to the scan as
    an equality filter), right-joined to the product's catalog rows: an unknown id still yields
    one row, with null product columns, zero counts and null sums.
    """
    sales = tx.filter(F.col("product_id") == F.lit(product_id)).agg(
        F.sum("amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _count_ids().alias("transaction_count"),
        F.avg("amount").alias("avg_ticket"),
        _distinct_customers().alias("unique_customers"),
    )
    catalog = products.filter(F.col("product_id") == F.lit(product_id)).select(
        "product_id", "product_name", "category", "price", "stock"
    )
    # ``sales`` is exactly one row, so this join pairs it with each catalog row (or with none).
    return catalog.join(sales, how="right").select(
        "product_id",
        "product_name",
        "category",
        "price",
        "stock",
        "total_revenue",
        "total_quantity",
        "transaction_count",
        "avg_ticket",
        "unique_customers",
    )


def products_by_category(tx: DataFrame, products: DataFrame, category: str) -> DataFrame:
    """Per product of one category (exact label): sales of known, sold products, best first."""
    listed = products.filter(F.col("category") == F.lit(category))
    return (
        product_sales(tx, listed, "product_name", "category", "price")
        .select("product_id", "product_name", "category", "price", "total_sales", "total_quantity", "transaction_count")
        .orderBy(
            F.col("total_sales").desc(),
            F.col("product_id").asc(),
            F.col("product_name").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
        )
    )


def category_totals(enriched: DataFrame) -> DataFrame:
    """Totals per category of already enriched rows; unknown products form the null group."""
    return enriched.groupBy("category").agg(
        F.sum("amount").alias("total_sales"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("amount").alias("avg_amount"),
    )


def monthly_sales(tx: DataFrame) -> DataFrame:
    """Sales per calendar year and month of dated rows (future dates form their own months)."""
    return (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
        )
        .agg(
            F.sum("amount").alias("total_sales"),
            _count_ids().alias("transaction_count"),
            F.avg("amount").alias("avg_ticket"),
        )
        .orderBy("year", "month")
    )


def sales_per_customer(tx: DataFrame) -> DataFrame:
    """Revenue per distinct customer in each sale region; null when a region has no customer."""
    return (
        tx.groupBy("region")
        .agg(F.sum("amount").alias("total_sales"), _distinct_customers().alias("customers"))
        .withColumn(
            "sales_per_customer",
            F.try_divide(F.col("total_sales"), F.col("customers").cast("double")),
        )
        .orderBy(F.col("sales_per_customer").desc_nulls_last(), F.col("region").asc_nulls_first())
    )


def vip_customers(tx: DataFrame, customers: DataFrame, min_spend: float = 500.0) -> DataFrame:
    """Customers whose total spend is strictly above ``min_spend``, with name and email."""
    spend = (
        tx.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spent"))
        .filter(F.col("total_spent") > F.lit(float(min_spend)))
    )
    return (
        spend.join(customers.select("customer_id", "name", "email"), on="customer_id")
        .select("customer_id", "name", "email", "total_spent")
        .orderBy(
            F.col("total_spent").desc(),
            "customer_id",
            F.col("name").asc_nulls_first(),
            F.col("email").asc_nulls_first(),
        )
    )


def low_stock_alerts(
    tx: DataFrame, products: DataFrame, day: L.TimeLike, threshold: int = 50
) -> DataFrame:
    """Catalog rows with stock below ``threshold`` and the units each sold on ``day``.

    The day's sales are aggregated per product before the join, so the join sees one row per
    sold product id.
    """
    sold = (
        filter_day(tx, day)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    low = products.filter(F.col("stock") < F.lit(int(threshold))).select(
        "product_id", "product_name", "category", "stock"
    )
    return (
        low.join(sold, on="product_id", how="left")
        .withColumn("units_sold", F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint")))
        .select("product_id", "product_name", "category", "stock", "units_sold")
        .orderBy(
            "stock",
            "product_id",
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
    )


def repeat_customers(tx: DataFrame, min_days: int = 2) -> DataFrame:
    """Customers who bought on at least ``min_days`` distinct calendar days: number of purchase
    days, first and last purchase, and the average number of days between purchase days.

    Distinct days per customer are counted as a two-level aggregate keyed by (customer, day),
    so the guest account's rows are spread over many tasks.
    """
    dated = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.count_distinct(F.to_date("transaction_date")).alias("purchase_days"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )
    span = F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase"))
    return (
        per_customer.filter(F.col("purchase_days") >= F.lit(int(min_days)))
        .withColumn(
            "avg_days_between",
            F.when(F.col("purchase_days") > 1, span / (F.col("purchase_days") - 1)),
        )
        .orderBy(F.col("purchase_days").desc(), "customer_id")
    )


def monthly_product_sales(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sale rows per known product and ``export_month``; undated sales are left out.

    On two tables bucketed by ``product_id`` neither the join nor the sums move a row.
    """
    return (
        sold.filter("export_month is not null")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .groupBy("product_id", "product_name", "category", "export_month")
        .agg(F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("transaction_count"))
    )
