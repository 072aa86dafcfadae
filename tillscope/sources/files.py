"""File sinks, previews, caching and partitioning helpers.

Writes that must be repeatable replace exactly what they own: a snapshot replaces its own
run folder, and partitioned exports use dynamic partition overwrite so only the partitions
present in the new rows are replaced.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by ``key`` and then every other column (nulls first), each
    with ``row_count`` of the whole table.

    The order-and-limit is a distributed top-k; the count is a one-row aggregate.
    """
    order = [F.col(key).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c != key
    ]
    head = df.orderBy(*order).limit(int(n))
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    return head.crossJoin(total).orderBy(*order)


def describe_columns(df: DataFrame) -> list[str]:
    """``name: type`` for every column."""
    return [f"{name}: {dtype}" for name, dtype in df.dtypes]


def repartition_by_key(df: DataFrame, column: str, partitions: int) -> DataFrame:
    """Hash-partition ``df`` on ``column`` into ``partitions`` partitions (a later join or
    aggregation on that key then needs no further shuffle)."""
    return df.repartition(int(partitions), column)


def partition_stats(df: DataFrame) -> DataFrame:
    """Row count per non-empty partition of ``df``, without leaving the JVM."""
    return (
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("partition_id")
    )


def cache_tables(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Pin the given inputs in memory, spilling to disk, and fill the cache with one count each.

    Returns the persisted frames; ``release_tables`` unpins them.
    """
    pinned = {}
    for name, df in frames.items():
        persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.count()
        pinned[name] = persisted
    return pinned


def cache_info(frames: dict[str, DataFrame]) -> list[tuple[str, bool, str]]:
    """(name, is cached, storage level) for each frame."""
    return [(name, df.is_cached, str(df.storageLevel)) for name, df in frames.items()]


def cache_report(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per frame: name, cached flag, storage level and row count (counted from the
    cache when the frame is pinned)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(df.is_cached).alias("is_cached"),
            F.lit(str(df.storageLevel)).alias("storage_level"),
            "row_count",
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def release_tables(frames: dict[str, DataFrame]) -> None:
    for df in frames.values():
        df.unpersist()


def write_snapshot(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Write ``df`` as Parquet under ``<root>/<name>/run_id=<run_id>``, replacing that folder on
    a rerun of the same run id and leaving other runs untouched.  Returns the folder."""
    if not run_id or "/" in run_id:
        raise ValueError("run_id must be a non-empty name without '/'")
    folder = f"{root.rstrip('/')}/{name}/run_id={run_id}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def export_by_month(
    df: DataFrame,
    path: str,
    date_column: str = "transaction_date",
    cluster_column: str | None = None,
    tasks_per_month: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``export_month`` (``yyyy-MM`` of the date, null dates in the
    null partition), replacing only the months present in ``df``.

    The rows of a month, or those without a date, are dealt over ``tasks_per_month`` tasks by a hash
    of the row, so no month is written by one task and the input is read once.  By default a month
    gets a sixteenth of the shuffle partitions, and at least four.  With ``cluster_column`` the rows
    inside each file are sorted by that key, so Parquet min/max statistics let readers that filter
    or join on it skip row groups.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(tasks_per_month or max(4, partitions // 16)))
    month = F.date_format(F.col(date_column), "yyyy-MM")
    out = df.withColumn("export_month", month).repartition(partitions, "export_month", share)
    if cluster_column:
        out = out.sortWithinPartitions("export_month", cluster_column)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_month")
        .parquet(path)
    )


def read_export(spark, path: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned export back; ``export_month`` is kept as text."""
    full = StructType([*schema.fields, StructField("export_month", StringType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(path)
