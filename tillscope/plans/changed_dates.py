"""Sales reports that recompute only the dates whose input changed.

Beside the stored reports lies one checksum per date, taken over the sales it was computed from.  It does
not depend on row order or on how files are cut, and it notices added, removed, repeated and corrected
rows.  The catalog has a checksum too: when it changes, every date is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import literals as L
from tillscope.plans.storage import overwrite_slice, read_store
from tillscope.plans.stores import read_sales_reports, store_sales_reports

SALE_FIELDS = ("transaction_id", "customer_id", "product_id", "quantity", "amount", "transaction_date", "region")
CATALOG_FIELDS = ("product_id", "category")
CHECKSUMS = "report_date date, sales struct<n:bigint,a:decimal(38,0),b:decimal(38,0)>, catalog struct<n:bigint,a:decimal(38,0),b:decimal(38,0)>"


def rows_checksum(columns: tuple[str, ...]) -> Column:
    """An aggregate over whole rows: their number and the sums of two independent 64-bit hashes of each.

    A sum counts repeated rows, which an exclusive-or would cancel.  Null flags are hashed along, since the
    hash function passes over nulls and would take ``(null, 'x')`` for ``('x', null)``.
    """
    nulls = [F.col(c).isNull() for c in columns]

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(20,0)")).cast("decimal(38,0)")

    return F.struct(F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b"))


def input_checksums(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per date of ``tx``: the checksum of its sales and that of the whole catalog."""
    per_date = (
        tx.filter("transaction_date is not null")
        .groupBy(F.to_date("transaction_date").alias("report_date"))
        .agg(rows_checksum(SALE_FIELDS).alias("sales"))
    )
    # The catalog's checksum is one row.
    return per_date.crossJoin(F.broadcast(products.agg(rows_checksum(CATALOG_FIELDS).alias("catalog"))))


def refresh_sales_reports(tx: DataFrame, products: DataFrame, as_of: L.TimeLike, path: str) -> DataFrame:
    """Bring the sales reports at ``path`` up to date with ``tx``, which holds all sales; returns the store.

    Dates whose sales and catalog are as they were keep their rows, ``created_at`` included.  Dates that
    no longer have sales lose theirs.  The checksums lie in ``<path>-checksums`` and are written last, so a
    run that breaks off is made up for by the next one.
    """
    spark = tx.sparkSession
    now = input_checksums(tx, products).persist()
    try:
        before = read_checksums(spark, path)
        same = now["sales"].eqNullSafe(before["sales"]) & now["catalog"].eqNullSafe(before["catalog"])
        due = now.join(before, "report_date", "full").filter(~same)
        due = due.select("report_date", now["sales"].isNull().alias("gone")).collect()  # one per calendar day
        changed = [r.report_date for r in due if not r.gone]
        if changed:
            dates = spark.createDataFrame([(d,) for d in changed], "_date date")
            again = tx.join(F.broadcast(dates), F.to_date("transaction_date") == F.col("_date"), "left_semi")
            store_sales_reports(again, products, as_of, path)
        for row in due:
            if row.gone:
                overwrite_slice(read_sales_reports(spark, path).limit(0), path, "report_date", row.report_date)
        if due:
            _store_checksums(now, path)
    finally:
        now.unpersist()
    return read_sales_reports(spark, path)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, _checksum_path(path), CHECKSUMS)


def _checksum_path(path: str) -> str:
    return f"{path.rstrip('/')}-checksums"


def _store_checksums(checksums: DataFrame, path: str) -> None:
    # The rows are computed from the sales, not read from the table that they replace.
    checksums.coalesce(1).write.mode("overwrite").parquet(_checksum_path(path))
