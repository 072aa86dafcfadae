"""Joins of the sales fact table with its product and customer dimensions.

The plain joins leave the strategy to Catalyst and AQE: a catalog under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast automatically, a larger one is joined with
a sort-merge join whose hot product or customer partitions AQE splits at run time
(``spark.sql.adaptive.skewJoin.enabled``).  The dimension grows with the data, so nothing here
forces a broadcast without first checking the dimension's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.sources.schemas import TRANSACTION_COLUMNS

PRODUCT_ATTRS = ("product_name", "category", "price", "stock")

# Largest catalog (rows) that the explicit broadcast join ships to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def join_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on exact ``product_id``: unknown and null ids drop out, a catalog id listed
    twice yields two rows per sale."""
    return tx.join(products, on="product_id", how="inner").select(
        *TRANSACTION_COLUMNS, *PRODUCT_ATTRS
    )


def product_sales(tx: DataFrame, products: DataFrame, *attributes: str, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Sales measures of every known, sold product, one row per id and catalog ``attributes``.

    Sales are summed per product id before the join, so a hot product is one row when it meets the
    catalog, and catalog rows that share an id have exactly the same totals.  A catalog row that is
    listed several times counts its sales that often.  ``extra`` are further aggregates per id,
    taken over as they are.
    """
    sold = tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("amount").alias("total_sales"),
        F.count("amount").alias("amount_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count("transaction_id").alias("transaction_count"),
        *extra,
    )
    catalog = products.groupBy("product_id", *attributes).agg(F.count(F.lit(1)).alias("_copies"))
    measures = ("total_sales", "amount_count", "total_quantity", "transaction_count")
    return (
        sold.join(catalog, "product_id")
        .withColumns({m: F.col(m) * F.col("_copies") for m in measures})
        .drop("_copies")
    )


def left_join_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale with product name, category and price (null when unknown); no stock."""
    return tx.join(
        products.select("product_id", "product_name", "category", "price"),
        on="product_id",
        how="left",
    ).select(*tx.columns, "product_name", "category", "price")


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded action: it reads at most ``max_rows + 1`` rows, and on Parquet input with no
    filter the count comes from file footers.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_join_products(
    tx: DataFrame, products: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Inner join with the catalog shipped whole to every executor when its size allows.

    The catalog's row count is checked first; above ``max_rows`` the join falls back to the
    regular shuffle join, which gives the same rows.
    """
    right = F.broadcast(products) if fits_broadcast(products, max_rows) else products
    return tx.join(right, on="product_id", how="inner").select(*TRANSACTION_COLUMNS, *PRODUCT_ATTRS)


def transactions_full(tx: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales of known products and known customers with product attributes and the customer's
    name.  The sale's own region is kept; repeated dimension ids multiply rows."""
    prod = products.select("product_id", "product_name", "category", "price")
    cust = customers.select("customer_id", F.col("name").alias("customer_name"))
    return (
        tx.join(prod, on="product_id", how="inner")
        .join(cust, on="customer_id", how="inner")
        .select(*TRANSACTION_COLUMNS, "product_name", "category", "price", "customer_name")
    )


def catalog_coverage(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog against sales in both directions.

    Sales are aggregated per product id first (partial aggregation absorbs hot products), so the
    full outer join sees one row per sold id and cannot be skewed.  Unsold catalog rows get 0 and
    0.0; sold ids missing from the catalog, the null id included, get null name and category.
    """
    sold = tx.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_sales"),
        # Marks the single null-id group so it can be told apart after the outer join.
        F.lit(True).alias("_sold"),
    )
    cat = products.select(
        F.col("product_id").alias("_cat_id"), "product_name", "category", F.lit(True).alias("_cat")
    )
    joined = cat.join(sold, on=cat["_cat_id"] == sold["product_id"], how="full")
    in_catalog = F.coalesce(F.col("_cat"), F.lit(False))
    return joined.select(
        F.when(in_catalog, F.col("_cat_id")).otherwise(F.col("product_id")).alias("product_id"),
        "product_name",
        "category",
        in_catalog.alias("in_catalog"),
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
        F.when(F.col("_sold").isNull(), F.lit(0.0)).otherwise(F.col("total_sales")).alias(
            "total_sales"
        ),
    )
