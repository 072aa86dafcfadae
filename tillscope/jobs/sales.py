"""Sales report jobs over the input folder.

Each ``run_*`` function reads the input tables from ``data_dir`` and returns the report as a
lazy DataFrame.  The constants ending in ``_SQL`` state the same report in plain SQL over views
named after the input tables; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import joins, sales
from tillscope.sources import tables as T

# Parameters of the ready-to-run jobs.
DEMO_PRODUCT_ID = "PROD00000001"
DEMO_CATEGORY = "Audio"
VIP_MIN_SPEND = 500.0
LOW_STOCK_DAY = "2024-11-29"
LOW_STOCK_THRESHOLD = 50


def run_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, average ticket and count per category, over all raw sales of known
    products."""
    return sales.sales_by_category(T.transactions(spark, data_dir), T.products(spark, data_dir))


SALES_BY_CATEGORY_SQL = """
SELECT p.category, SUM(t.amount) AS total_sales, SUM(t.quantity) AS total_quantity,
       AVG(t.amount) AS avg_amount, COUNT(t.transaction_id) AS transaction_count
FROM transactions t JOIN products p ON t.product_id = p.product_id
GROUP BY p.category
ORDER BY total_sales DESC, category ASC NULLS FIRST
"""


def run_sales_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table revenue, average, extremes, transaction and distinct customer counts."""
    return sales.sales_statistics(T.transactions(spark, data_dir))


SALES_STATISTICS_SQL = """
SELECT SUM(amount) AS total_revenue, AVG(amount) AS avg_ticket, MAX(amount) AS max_transaction,
       MIN(amount) AS min_transaction, COUNT(transaction_id) AS total_transactions,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM transactions
"""


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar day over the whole table (no date bounds)."""
    return sales.daily_summary(T.transactions(spark, data_dir))


DAILY_SUMMARY_SQL = """
SELECT CAST(transaction_date AS DATE) AS date, SUM(amount) AS total_sales,
       COUNT(transaction_id) AS transaction_count, AVG(amount) AS avg_ticket,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def run_approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with an approximate distinct-customer count (HyperLogLog++)."""
    return sales.approx_daily_customers(T.transactions(spark, data_dir))


def run_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per sale region over the whole table."""
    return sales.sales_by_region(T.transactions(spark, data_dir))


SALES_BY_REGION_SQL = """
SELECT region, SUM(amount) AS total_sales, COUNT(DISTINCT customer_id) AS customer_count,
       COUNT(transaction_id) AS transaction_count, AVG(amount) AS avg_ticket
FROM transactions GROUP BY region
ORDER BY total_sales DESC, region ASC NULLS FIRST
"""


def run_product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog attributes and sales measures of product ``DEMO_PRODUCT_ID``."""
    return sales.product_analytics(
        T.transactions(spark, data_dir), T.products(spark, data_dir), DEMO_PRODUCT_ID
    )


PRODUCT_ANALYTICS_SQL = f"""
WITH m AS (
  SELECT SUM(amount) AS total_revenue, SUM(quantity) AS total_quantity,
         COUNT(transaction_id) AS transaction_count, AVG(amount) AS avg_ticket,
         COUNT(DISTINCT customer_id) AS unique_customers
  FROM transactions WHERE product_id = '{DEMO_PRODUCT_ID}'
), p AS (
  SELECT product_id, product_name, category, price, stock FROM products
  WHERE product_id = '{DEMO_PRODUCT_ID}'
)
SELECT p.product_id, p.product_name, p.category, p.price, p.stock, m.*
FROM m LEFT JOIN p ON TRUE
"""


def run_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product sales within category ``DEMO_CATEGORY``."""
    return sales.products_by_category(
        T.transactions(spark, data_dir), T.products(spark, data_dir), DEMO_CATEGORY
    )


PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.price, SUM(t.amount) AS total_sales,
       SUM(t.quantity) AS total_quantity, COUNT(t.transaction_id) AS transaction_count
FROM transactions t JOIN products p ON t.product_id = p.product_id
WHERE p.category = '{DEMO_CATEGORY}'
GROUP BY 1, 2, 3, 4
ORDER BY total_sales DESC, product_id, product_name NULLS FIRST, price NULLS FIRST
"""


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar year and month."""
    return sales.monthly_sales(T.transactions(spark, data_dir))


MONTHLY_SALES_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       SUM(amount) AS total_sales, COUNT(transaction_id) AS transaction_count,
       AVG(amount) AS avg_ticket
FROM transactions WHERE transaction_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def run_sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per distinct customer in each sale region."""
    return sales.sales_per_customer(T.transactions(spark, data_dir))


SALES_PER_CUSTOMER_SQL = """
SELECT region, SUM(amount) AS total_sales, COUNT(DISTINCT customer_id) AS customers,
       SUM(amount) / NULLIF(COUNT(DISTINCT customer_id), 0) AS sales_per_customer
FROM transactions GROUP BY region
ORDER BY sales_per_customer DESC NULLS LAST, region NULLS FIRST
"""


def run_vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who spent more than ``VIP_MIN_SPEND`` in total."""
    return sales.vip_customers(
        T.transactions(spark, data_dir), T.customers(spark, data_dir), VIP_MIN_SPEND
    )


VIP_CUSTOMERS_SQL = f"""
WITH s AS (
  SELECT customer_id, SUM(amount) AS total_spent FROM transactions
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING SUM(amount) > {VIP_MIN_SPEND}
)
SELECT s.customer_id, c.name, c.email, s.total_spent
FROM s JOIN customers c ON s.customer_id = c.customer_id
ORDER BY total_spent DESC, customer_id, name NULLS FIRST, email NULLS FIRST
"""


def run_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with stock under ``LOW_STOCK_THRESHOLD`` and their units sold on
    ``LOW_STOCK_DAY``, stored for that day and read back."""
    from tillscope.plans import stores

    return stores.store_low_stock_alerts(
        T.transactions(spark, data_dir),
        T.products(spark, data_dir),
        LOW_STOCK_DAY,
        T.work_folder(spark, "low_stock_alerts"),
        LOW_STOCK_THRESHOLD,
    )


LOW_STOCK_ALERTS_SQL = f"""
WITH sold AS (
  SELECT product_id, SUM(quantity) AS units_sold FROM transactions
  WHERE transaction_date >= TIMESTAMP '{LOW_STOCK_DAY} 00:00:00'
    AND transaction_date < TIMESTAMP '{LOW_STOCK_DAY} 00:00:00' + INTERVAL 1 DAY
  GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, p.stock,
       CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units_sold
FROM products p LEFT JOIN sold s ON p.product_id = s.product_id
WHERE p.stock < {LOW_STOCK_THRESHOLD}
ORDER BY stock, product_id, product_name NULLS FIRST, category NULLS FIRST
"""


def run_join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of a known product with its catalog attributes."""
    return joins.join_products(T.transactions(spark, data_dir), T.products(spark, data_dir))


JOIN_PRODUCTS_SQL = """
SELECT t.*, p.product_name, p.category, p.price, p.stock
FROM transactions t JOIN products p ON t.product_id = p.product_id
"""


def run_left_join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with product name, category and price when the product is known."""
    return joins.left_join_products(T.transactions(spark, data_dir), T.products(spark, data_dir))


LEFT_JOIN_PRODUCTS_SQL = """
SELECT t.*, p.product_name, p.category, p.price
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
"""


def run_broadcast_join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner product join with the catalog broadcast after a size check."""
    return joins.broadcast_join_products(
        T.transactions(spark, data_dir), T.products(spark, data_dir)
    )


def run_transactions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of known products and customers with product attributes and customer name."""
    return joins.transactions_full(
        T.transactions(spark, data_dir), T.products(spark, data_dir), T.customers(spark, data_dir)
    )


TRANSACTIONS_FULL_SQL = """
SELECT t.*, p.product_name, p.category, p.price, c.name AS customer_name
FROM transactions t JOIN products p ON t.product_id = p.product_id
JOIN customers c ON t.customer_id = c.customer_id
"""


def run_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products with their sales, plus sold ids missing from the catalog."""
    return joins.catalog_coverage(T.transactions(spark, data_dir), T.products(spark, data_dir))


CATALOG_COVERAGE_SQL = """
WITH sold AS (
  SELECT product_id, COUNT(*) AS transaction_count, SUM(amount) AS total_sales
  FROM transactions GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, TRUE AS in_catalog,
       COALESCE(s.transaction_count, 0) AS transaction_count,
       CASE WHEN s.transaction_count IS NULL THEN 0.0 ELSE s.total_sales END AS total_sales
FROM products p LEFT JOIN sold s ON p.product_id = s.product_id
UNION ALL
SELECT s.product_id, NULL, NULL, FALSE, s.transaction_count, s.total_sales
FROM sold s WHERE s.product_id IS NULL
   OR s.product_id NOT IN (SELECT product_id FROM products)
"""

# The broadcast join returns exactly the rows of the plain inner join.
BROADCAST_JOIN_PRODUCTS_SQL = JOIN_PRODUCTS_SQL


def run_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought on at least two distinct days, with their purchase rhythm."""
    return sales.repeat_customers(T.transactions(spark, data_dir), 2)


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT CAST(transaction_date AS DATE)) AS purchase_days,
       MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase,
       CASE WHEN COUNT(DISTINCT CAST(transaction_date AS DATE)) > 1 THEN
         date_diff('day', CAST(MIN(transaction_date) AS DATE), CAST(MAX(transaction_date) AS DATE))
         / (COUNT(DISTINCT CAST(transaction_date AS DATE)) - 1) END AS avg_days_between
FROM transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT CAST(transaction_date AS DATE)) >= 2
ORDER BY purchase_days DESC, customer_id
"""
