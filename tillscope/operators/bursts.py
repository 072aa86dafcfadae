"""Bursts of identical charges: the same customer, product and amount repeated close in time.

A burst is a maximal run of rows of one (customer, product, amount) key in which each row is
at most ``gap`` after the previous one.  This is a gap-and-island computation, done so that a
hot key never lands in one task and every row is shuffled once:

1. rows meet per (key, time chunk) (a day by default), where neighbours within ``gap`` form runs; a row
   without one is dropped, unless a neighbour could lie beyond the chunk's edge;
2. runs near an edge, at most two per key and chunk, meet per key and are joined across edges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.literals import epoch_micros

BURST_KEYS = ("customer_id", "product_id", "amount")
DEFAULT_GAP = dt.timedelta(minutes=10)
DEFAULT_CHUNK = dt.timedelta(hours=1)
BURST_CHUNK = dt.timedelta(days=1)


def _us(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def keep_repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs more than once (null and NaN key values match themselves).

    A map-side count per key finds the repeated keys; a semi join keeps their rows.  Most keys
    of a sales table occur once, so later per-key work (windows, collected lists) runs over a
    small fraction of the rows.
    """
    keys = list(keys)
    repeated = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)])
    )
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_r{i}"))
    return rows.join(repeated, on=same_key, how="left_semi")


def with_neighbour_times(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str = "transaction_date",
    tie_col: str = "transaction_id",
    chunk: dt.timedelta = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``_t`` (epoch microseconds), ``_prev_t`` and ``_next_t``: the times of the previous
    and next row of the same key in time order, across chunk edges.  Rows need a time."""
    keys = list(keys)
    chunk_us = _us(chunk)
    timed = rows.withColumn("_t", epoch_micros(time_col)).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk_us)).cast("bigint")
    )
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_t", tie_col)
    local = timed.withColumns(
        {"_lag": F.lag("_t").over(inside), "_lead": F.lead("_t").over(inside)}
    )
    edges = local.groupBy(*keys, "_chunk").agg(
        F.min("_t").alias("_c_min"), F.max("_t").alias("_c_max")
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    renamed = {k: f"_e{i}" for i, k in enumerate(keys)}
    edges = edges.select(
        *[F.col(k).alias(alias) for k, alias in renamed.items()],
        F.col("_chunk").alias("_e_chunk"),
        F.lag("_c_max").over(by_chunk).alias("_before"),
        F.lead("_c_min").over(by_chunk).alias("_after"),
    )
    # Null is a key value here (a missing customer groups with other missing customers).
    cond = F.col("_chunk") == F.col("_e_chunk")
    for k, alias in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(alias))
    return local.join(edges, on=cond, how="inner").select(
        *rows.columns,
        "_t",
        "_chunk",
        F.coalesce("_lag", "_before").alias("_prev_t"),
        F.coalesce("_lead", "_after").alias("_next_t"),
    )


def complete_charges(tx: DataFrame) -> DataFrame:
    """What bursts are made of: the rows with a full key and a date, without other columns."""
    needed = [*BURST_KEYS, "transaction_date"]
    return tx.filter(" and ".join(f"{c} is not null" for c in needed)).select(*needed, "transaction_id")


def chunk_of(time: Column, chunk: dt.timedelta = BURST_CHUNK) -> Column:
    """Number of the time chunk that a time in epoch microseconds lies in."""
    return F.floor(time / F.lit(_us(chunk))).cast("bigint")


def duplicate_bursts(
    tx: DataFrame, gap: dt.timedelta = DEFAULT_GAP, chunk: dt.timedelta = BURST_CHUNK
) -> DataFrame:
    """One row per burst with at least two rows: keys, first and last time, row count and the
    sorted ids (repeats kept).  Rows missing a key or a date are ignored."""
    return bursts_in_chunks(complete_charges(tx).withColumn("_chunk", chunk_of(epoch_micros("transaction_date"), chunk)), gap, chunk)


def bursts_in_chunks(charges: DataFrame, gap: dt.timedelta, chunk: dt.timedelta) -> DataFrame:
    """As :func:`duplicate_bursts`, from complete charges with the ``_chunk`` of their time."""
    keys, near = list(BURST_KEYS), F.lit(_us(gap))
    opens, closes = F.col("_chunk") * F.lit(_us(chunk)), (F.col("_chunk") + 1) * F.lit(_us(chunk))

    def numbered(rows: DataFrame, part: str, first: str, last: str, out: str) -> DataFrame:
        """Number the runs of each (key, ``part``): a new one starts more than ``gap`` after the last."""
        order = Window.partitionBy(*keys, part).orderBy(first)
        new = F.coalesce(F.col(first) - F.lag(last).over(order) > near, F.lit(True)).cast("int")
        return rows.withColumn("_new", new).withColumn(
            out, F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )

    order = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    rows = charges.withColumn("_t", epoch_micros("transaction_date"))
    rows = rows.withColumns({"_before": F.lag("_t").over(order), "_after": F.lead("_t").over(order)}).filter(
        (F.col("_t") - F.col("_before") <= near) | (F.col("_after") - F.col("_t") <= near)
        | (F.col("_t") - near < opens) | (F.col("_t") + near >= closes)
    )
    runs = numbered(rows, "_chunk", "_t", "_t", "_run").groupBy(*keys, "_chunk", "_run").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.min("transaction_date").alias("burst_start"),
        F.max("transaction_date").alias("burst_end"),
        F.count(F.lit(1)).alias("_rows"),
        F.collect_list("transaction_id").alias("_ids"),
    )
    # Only runs near an edge are ordered together; any other is a burst of its own.
    inner = (F.col("_first") - near >= opens) & (F.col("_last") + near < closes)
    runs = runs.withColumn("_alone", F.when(inner, F.col("_first"))).drop("_chunk", "_run")
    return (
        numbered(runs, "_alone", "_first", "_last", "_burst")
        .groupBy(*keys, "_alone", "_burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("_rows").alias("occurrence_count"),
            F.sort_array(F.flatten(F.collect_list("_ids"))).alias("transaction_ids"),
        )
        .filter(F.col("occurrence_count") >= 2)
        .select(*keys, "burst_start", "burst_end", "occurrence_count", "transaction_ids")
    )
