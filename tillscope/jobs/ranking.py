"""Ranking and trend jobs over the input folder.

The ``_SQL`` constants restate each job in plain SQL over views named after the input tables;
the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import ranking
from tillscope.sources import tables as T

TOP_N = 10
PER_CATEGORY_N = 3
PER_CATEGORY_METHOD = "row_number"
TREND_DAYS = 7


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known products with the highest revenue."""
    return ranking.top_products(T.transactions(spark, data_dir), T.products(spark, data_dir), TOP_N)


TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, total_sales, quantity,
       CAST(row_number() OVER (ORDER BY total_sales DESC, product_id, product_name NULLS FIRST,
                                        category NULLS FIRST) AS INTEGER) AS rank
FROM (
  SELECT p.product_id, p.product_name, p.category, SUM(t.amount) AS total_sales,
         SUM(t.quantity) AS quantity
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  GROUP BY 1, 2, 3
) QUALIFY rank <= {TOP_N} ORDER BY rank
"""


def run_daily_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's most frequent category and product name among sales of known products."""
    return ranking.daily_top_sellers(T.transactions(spark, data_dir), T.products(spark, data_dir))


_DAILY_WINNER_SQL = """
  SELECT report_date, COALESCE({key}, 'N/A') AS {out} FROM (
    SELECT report_date, {key}, row_number() OVER (
      PARTITION BY report_date ORDER BY n DESC, {key} ASC NULLS FIRST) AS r
    FROM (SELECT report_date, {key}, COUNT(*) AS n FROM j GROUP BY 1, 2)
  ) WHERE r = 1
"""

DAILY_TOP_SELLERS_SQL = (
    """
WITH j AS (
  SELECT CAST(t.transaction_date AS DATE) AS report_date, p.category, p.product_name
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  WHERE t.transaction_date IS NOT NULL
), c AS ("""
    + _DAILY_WINNER_SQL.format(key="category", out="top_category")
    + "), n AS ("
    + _DAILY_WINNER_SQL.format(key="product_name", out="top_product")
    + """)
SELECT c.report_date, c.top_category, n.top_product FROM c JOIN n USING (report_date)
ORDER BY report_date
"""
)


def run_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling known products of each category (row-number ties)."""
    return ranking.top_products_per_category(
        T.transactions(spark, data_dir),
        T.products(spark, data_dir),
        PER_CATEGORY_N,
        PER_CATEGORY_METHOD,
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, product_id, product_name, total_sales, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY total_sales DESC, product_id, product_name NULLS FIRST) AS rank
  FROM (
    SELECT p.category, p.product_id, p.product_name, SUM(t.amount) AS total_sales
    FROM transactions t JOIN products p ON t.product_id = p.product_id GROUP BY 1, 2, 3
  )
) WHERE rank <= {PER_CATEGORY_N}
ORDER BY category NULLS FIRST, rank, product_id
"""


def run_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with running total, 7-row moving average and neighbours."""
    return ranking.sales_trend(T.transactions(spark, data_dir), TREND_DAYS)


SALES_TREND_SQL = f"""
SELECT date, daily_sales,
  SUM(daily_sales) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  AVG(daily_sales) OVER (ORDER BY date ROWS BETWEEN {TREND_DAYS - 1} PRECEDING AND CURRENT ROW) AS moving_avg,
  LAG(daily_sales) OVER (ORDER BY date) AS prev_sales,
  LEAD(daily_sales) OVER (ORDER BY date) AS next_sales
FROM (
  SELECT CAST(transaction_date AS DATE) AS date, SUM(amount) AS daily_sales
  FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1
) ORDER BY date
"""
