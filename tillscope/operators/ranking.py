"""Rankings, top-k and running windows.

* Top-k over the whole table uses ``orderBy(...).limit(n)``, which Spark plans as
  ``TakeOrderedAndProject``: every task keeps only its own best n rows.
* Top-k per group filters a ranking window on ``rank <= n``; Spark then inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each task ships at most n rows per group.
* A full ranking of every row (``distributed_row_number``) avoids the single-task window Spark
  would use for an unpartitioned ``row_number``: rows are range-partitioned on the sort key,
  numbered inside each partition, and shifted by the row counts of the earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.joins import product_sales
from tillscope.sources.tables import shared_folder

_PARTITION_BITS = 33  # monotonically_increasing_id() puts the partition index above bit 33


def distributed_row_number(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact ``row_number()`` over ``partition_by`` ordered by ``order``, computed in parallel.

    ``order`` must be a total order of the rows that matter (add key columns as tie-breakers).
    Rows are range-partitioned on (partition_by, order) and sorted inside each partition; a
    row's position inside its partition comes from ``monotonically_increasing_id``.  A small
    table of row counts per (partition, group) gives each partition's offset within its group.
    """
    part_cols = [F.col(c).asc_nulls_first() for c in partition_by]
    sort_cols = part_cols + list(order)
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    positioned = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_BITS))
    )
    # Positions come from a nondeterministic id and are read twice below (counts and rows), so
    # they are materialised once with a reliable checkpoint in the shared folder; a lost
    # executor then cannot renumber rows between the two reads.
    shared_folder(df.sparkSession)
    positioned = positioned.checkpoint(eager=True)
    # One row per (partition, group): at most partitions + groups - 1 rows, because each range
    # partition holds a contiguous run of groups.
    counts = positioned.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*partition_by).orderBy("_pid") if partition_by else Window.orderBy("_pid")
    renamed = {c: f"_o{i}" for i, c in enumerate(partition_by)}
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        *[F.col(c).alias(alias) for c, alias in renamed.items()],
        F.coalesce(
            F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        "_first",
    )
    cond = F.col("_pid") == F.col("_opid")
    for c, alias in renamed.items():
        cond = cond & F.col(c).eqNullSafe(F.col(alias))
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return positioned.join(offsets, on=cond, how="inner").select(*df.columns, rank.alias(name))


def top_products(tx: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n known products with the highest revenue, numbered 1..n."""
    order = [
        F.col("total_sales").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    top = (
        product_sales(tx, products, "product_name", "category")
        .select("product_id", "product_name", "category", "total_sales", F.col("total_quantity").alias("quantity"))
        .orderBy(*order)
        .limit(int(n))
    )
    # The window sees at most n rows: the limit above is applied first.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(
        "rank"
    )


def _top_value_per_day(rows: DataFrame, key: str, out: str) -> DataFrame:
    counts = rows.groupBy("report_date", key).agg(F.sum("_rows").alias("_n"))
    w = Window.partitionBy("report_date").orderBy(F.col("_n").desc(), F.col(key).asc_nulls_first())
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("report_date", F.coalesce(F.col(key), F.lit("N/A")).alias(out))
    )


def daily_top_sellers(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per day, the category and the product name with the most joined sale rows.

    Ties go to the smallest value with null first; a winning null is reported as 'N/A'.  Sales
    are counted once per day and product; both winners come from those counts.
    """
    counts = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("report_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return top_sellers_of(counts, products)


def top_sellers_of(counts: DataFrame, products: DataFrame) -> DataFrame:
    """As :func:`daily_top_sellers`, from the number of sale ``_rows`` per report date and product."""
    rows = counts.join(products.select("product_id", "category", "product_name"), "product_id")
    cats = _top_value_per_day(rows, "category", "top_category")
    names = _top_value_per_day(rows, "product_name", "top_product")
    return cats.join(names, on="report_date", how="inner").orderBy("report_date")


RANK_METHODS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_products_per_category(
    tx: DataFrame, products: DataFrame, n: int = 3, method: str = "row_number"
) -> DataFrame:
    """The top n products by revenue within each category, with a chosen tie rule."""
    if method not in RANK_METHODS:
        raise ValueError(f"method must be one of {sorted(RANK_METHODS)}")
    per_product = product_sales(tx, products, "product_name", "category")
    order = [F.col("total_sales").desc()]
    if method == "row_number":
        order += [F.col("product_id").asc(), F.col("product_name").asc_nulls_first()]
    w = Window.partitionBy("category").orderBy(*order)
    return (
        per_product.withColumn("rank", RANK_METHODS[method]().over(w).cast("int"))
        .filter(F.col("rank") <= F.lit(int(n)))
        .select("category", "product_id", "product_name", "total_sales", "rank")
        .orderBy(F.col("category").asc_nulls_first(), "rank", "product_id")
    )


def sales_trend(tx: DataFrame, days: int = 7) -> DataFrame:
    """Daily sales with running total, moving average over ``days`` rows, previous and next.

    The window runs over one row per calendar day, so its size is bounded by the covered time
    span rather than by the number of sales.
    """
    daily = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(F.sum("amount").alias("daily_sales"))
    )
    by_date = Window.orderBy("date")
    return daily.select(
        "date",
        "daily_sales",
        F.sum("daily_sales")
        .over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("running_total"),
        F.avg("daily_sales")
        .over(by_date.rowsBetween(-(int(days) - 1), Window.currentRow))
        .alias("moving_avg"),
        F.lag("daily_sales").over(by_date).alias("prev_sales"),
        F.lead("daily_sales").over(by_date).alias("next_sales"),
    ).orderBy("date")
