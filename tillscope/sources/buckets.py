"""Tables bucketed by a key, so that joins and aggregations on the key need no shuffle.

A bucketed table lives in the session's catalog; its files stay where ``path`` says.  Two tables with
the same number of buckets are joined bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = "export_month"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


ROWS_PER_BUCKET = 1_000_000


def bucket_count(df: DataFrame, least: int = 8, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of the size of ``df``: a bucket is read by one task, so more rows need more of them."""
    return max(least, -(-df.count() // rows_per_bucket))


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    buckets: int,
    date_column: str | None = None,
    files_per_bucket: int = 4,
) -> DataFrame:
    """Store ``df`` as the catalog table ``table`` at ``path`` in ``buckets`` buckets of ``key``.

    With ``date_column`` the table is also partitioned by ``export_month`` (``yyyy-MM``, null dates in
    the null partition), and writing to an existing table replaces only the months present in ``df``.
    Without it, the whole table is replaced.  A bucket's rows are dealt over ``files_per_bucket`` tasks by
    a hash of the row, so that a key holding a large share of all rows is not written by one task.
    """
    spark = df.sparkSession
    out = df if date_column is None else df.withColumn(MONTH, F.date_format(date_column, "yyyy-MM"))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
    out = out.repartition(buckets * files_per_bucket, F.pmod(F.hash(key), F.lit(buckets)), share)
    if date_column is not None and spark.catalog.tableExists(table):
        previous = spark.conf.get(_OVERWRITE_MODE)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            out.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(_OVERWRITE_MODE, previous)
    else:
        writer = out.write.format("parquet").mode("overwrite").option("path", path).bucketBy(buckets, key)
        (writer.partitionBy(MONTH) if date_column is not None else writer).saveAsTable(table)
    return spark.table(table)


def open_bucketed(
    spark: SparkSession, table: str, path: str, schema: StructType, key: str, buckets: int, by_month: bool = False
) -> DataFrame:
    """Register a table that an earlier session wrote with :func:`write_bucketed`."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    month = (f", {MONTH} string", f"PARTITIONED BY ({MONTH})") if by_month else ("", "")
    spark.sql(
        f"CREATE TABLE {table} ({columns}{month[0]}) USING parquet {month[1]} "
        f"CLUSTERED BY (`{key}`) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    if by_month:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)
