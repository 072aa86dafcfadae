"""Small helpers shared by the result-table stores.

Stores are plain Parquet folders with one writer each.  Idempotence comes from the write
pattern, not from a table format: new rows are anti-joined against what is stored before an
append, and recomputed slices are replaced with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_fields(schema: StructType, *extra: StructField) -> StructType:
    return StructType([*schema.fields, *extra])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with its declared schema; a store never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by ``columns`` over the session's full parallelism before a partitioned
    write: each output partition is written by one task, and many partitions are written by
    many tasks at once.  The explicit count keeps adaptive execution from coalescing a small
    result into a single task that would then write every partition one after another."""
    spark = df.sparkSession
    n = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
    )
    return df.repartition(n, *columns)


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Partitioned writes inside keep up to ``open_files`` files open per task instead of sorting its rows.

    For tasks with many rows of few partitions: what they hold in memory no longer grows with the rows.
    """
    previous = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, previous)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, column: str, values
) -> DataFrame:
    """Read only the partition folders ``<path>/<column>=<value>`` for ``values``.

    Only those folders are listed, so the cost does not grow with the number of partitions the
    table has accumulated (listing is the slow part on object stores).  Missing folders are
    skipped; with none present the result is empty.
    """
    folders = [f"{path.rstrip('/')}/{column}={value}" for value in values]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_slice(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the one partition ``column=value`` by ``df``, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def append(df: DataFrame, path: str, *partition_cols: str) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def row_fingerprint(columns: list[str]) -> F.Column:
    """A SHA-256 over all values of a row, nulls and NaN included, microsecond times exact.

    Used as a stable id for rows that have no reliable key of their own.
    """
    as_json = F.to_json(
        F.struct(*columns),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"},
    )
    return F.sha2(as_json, 256)
