"""Intermediate tables, connected components and tiled groups shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.sources.tables import work_folder

BATCH_ROWS = 1_000
BROADCAST_ROWS = 4_000_000  # ids of at most this many rows (32 MB) are sent to every task


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later reads then neither repeat the work nor depend on the executors that did it.
    """
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of the wide table ``df`` whose ``column`` is in ``ids`` (with ``left_anti``, is not), a
    stored table of distinct values: few ids go to every task, else both sides are shuffled."""
    few = ids.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(ids) if few else ids, column, how)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: ``(node, component)`` for every linked node,
    the component being its smallest node.

    Every round gives a node the smallest label among its neighbours and then that label's own
    label, so long chains shrink geometrically.  Labels are stored after each round; only the
    number of changes reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    nodes = both.select("a", F.col("a").alias("b"))
    edges = stored(both.union(nodes).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (
            edges.join(labels, edges.b == labels.node)
            .groupBy("a")
            .agg(
                F.min("component").alias("least"),
                F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("old"),
            )
        )
        jumped = near.join(labels, near.least == labels.node).select(
            F.col("a").alias("node"), "component", (F.col("component") != F.col("old")).alias("moved")
        )
        jumped = stored(jumped, "labels")
        labels = jumped.select("node", "component")
        if not jumped.filter("moved").limit(1).count():
            return labels


def tiled(members: DataFrame, keys: Sequence[str], member: str, size: int = 1024) -> DataFrame:
    """Split large groups so that all pairs of a group can be compared by many tasks.

    A group of up to ``size`` rows stays one tile.  A larger one is dealt into parts by a hash of
    ``member``, and every two parts meet in a tile of their own.  Adds ``part`` (the row's part)
    and ``tile_a <= tile_b`` (the parts that meet); no pair of rows is emitted.
    """
    large = (
        members.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > size)
        .select(*keys, F.ceil(F.col("rows") / size).cast("int").alias("parts"))
    )
    dealt = members.join(large, list(keys), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member, F.lit("tile")), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return (
        dealt.select("*", other)
        .withColumn("tile_a", F.least("part", "other"))
        .withColumn("tile_b", F.greatest("part", "other"))
        .drop("other", "parts")
    )


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` in batches of at most :data:`BATCH_ROWS` rows.

    Rows hold whole texts, so the default of 10,000 rows a batch would take tens of megabytes in
    every buffer on the way to Python and back.  The session keeps the smaller batch size, because
    Spark reads it when the plan runs.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return df.mapInArrow(function, schema)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what is derived from their texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Groups of equal ``keys`` from sorted batches, joined where a batch ends inside a group.

    Yields tables of whole groups, many small ones together; see :func:`bounds`.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        start = bounds(pa.Table.from_batches([batch]), keys)
        if held and all(held[-1][k][-1] == batch[k][0] for k in keys):
            first = start[1]
        else:
            first = 0
        if first < batch.num_rows:
            if held or first:
                yield pa.Table.from_batches([*held, batch.slice(0, first)] if first else held)
            last = start[-2]
            if last > first:
                yield pa.Table.from_batches([batch.slice(first, last - first)])
            held = [batch.slice(max(first, last))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal keys starts in a sorted table, and its length at the end."""
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for k in keys:
        values = table[k].to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]]).astype(np.int64)
