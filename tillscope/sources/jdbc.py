"""Result tables over JDBC: writing them to a relational database and reading them back.

Writes go straight from the executors (one connection per partition, batched inserts); the
driver never sees the rows.  Reads are split into ranges of a numeric column so that many
executors read in parallel; Spark builds one ``WHERE lower <= col < upper`` query per range
(the first and last ranges are open-ended, so no row is missed at the edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``; append by default, or any Spark save mode the caller picks.

    ``partitions`` caps the number of concurrent connections the write opens.
    """
    out = df.coalesce(partitions) if partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url=url, table=table, mode=mode, properties=props)


def with_row_number(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """Add a dense 1..n numeric column to use as the split column of a parallel read.

    ``order`` must identify rows uniquely.  The numbering is computed in parallel (see
    ``distributed_row_number``), never in a single task.
    """
    from tillscope.operators.ranking import distributed_row_number

    numbered = distributed_row_number(df, [F.col(c).asc_nulls_first() for c in order], name=name)
    return numbered.withColumn(name, F.col(name).cast("bigint"))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    push_down_predicate: bool = True,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_column`` between ``lower``
    and ``upper`` (the bounds only shape the ranges; rows outside them are still read)."""
    props = dict(properties or {})
    props["pushDownPredicate"] = "true" if push_down_predicate else "false"
    return spark.read.jdbc(
        url=url,
        table=table,
        column=split_column,
        lowerBound=int(lower),
        upperBound=int(upper),
        numPartitions=int(partitions),
        properties=props,
    )
