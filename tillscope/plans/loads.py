"""Batch loads: the nightly ETL and the incremental load, each audited.

Every load appends one row to an audit table (same columns as ``job_runs``): RUNNING is never
left behind, a success records processed and rejected row counts, and a failure records the
error cut to 2,000 characters before the exception is re-raised, so the FAILED row survives.
Row counts are taken with ``DataFrame.observe`` during the write itself, not by extra passes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillscope.functions import literals as L
from tillscope.operators import cleaning, filters, joins, sales
from tillscope.plans.storage import (
    append,
    overwrite_partitions,
    overwrite_slice,
    path_exists,
    read_partitions,
    read_store,
    with_fields,
)
from tillscope.sources import csv, files
from tillscope.sources import schemas as S

ETL_JOB = "ETL_DAILY_PIPELINE"
INCREMENTAL_JOB = "INCREMENTAL_PROCESSING"
ERROR_LIMIT = 2000
BROADCAST_IDS = 1_000_000  # at most this many new ids (some tens of MB) are sent to every task

_INCREMENTAL_SCHEMA = with_fields(
    S.TRANSACTIONS, StructField("run_id", StringType()), StructField("load_id", StringType())
)


@dataclass
class LoadResult:
    rows: DataFrame
    records_processed: int
    records_failed: int


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def write_audit_row(
    spark: SparkSession,
    path: str,
    job_name: str,
    status: str,
    start: dt.datetime,
    end: dt.datetime | None,
    processed: int | None,
    failed: int | None,
    error: str | None,
    params: str | None,
) -> None:
    """Append one audit row; the run id is the start time in microseconds."""
    run_id = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    duration = None if end is None else int((end - start) / dt.timedelta(milliseconds=1))
    row = (
        run_id,
        job_name,
        status,
        start,
        end,
        duration,
        processed,
        failed,
        None if error is None else error[:ERROR_LIMIT],
        params,
        start,
    )
    audit = spark.createDataFrame([row], S.JOB_RUNS)
    append(audit.coalesce(1), path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, S.JOB_RUNS)


def _audited(spark, audit_path, job_name, params, body):
    start = _now()
    try:
        result = body()
    except Exception as err:
        write_audit_row(
            spark, audit_path, job_name, "FAILED", start, _now(), None, None,
            f"{type(err).__name__}: {err}", params,
        )
        raise
    write_audit_row(
        spark, audit_path, job_name, "SUCCESS", start, _now(),
        result.records_processed, result.records_failed, None, params,
    )
    return result


# ---------------------------------------------------------------------------- nightly ETL


def etl_daily_load(
    spark: SparkSession,
    transactions_path: str,
    products_path: str,
    warehouse: str,
    run_id: str,
) -> LoadResult:
    """Clean strictly, enrich with product attributes, store per-category totals and an
    enriched snapshot under ``run_id``, and audit the run.

    The enriched rows are written once as the snapshot; the totals are then aggregated from
    the snapshot's two needed columns, so cleaning runs once and nothing is cached.  Both
    writes replace only this run id's slice, so rerunning a run id changes nothing.
    """
    if not run_id or "/" in run_id:
        raise ValueError("run_id must be a non-empty name without '/'")
    root = warehouse.rstrip("/")
    audit_path = f"{root}/job_runs"

    def body() -> LoadResult:
        tx = spark.read.schema(S.TRANSACTIONS).parquet(transactions_path)
        products = spark.read.schema(S.PRODUCTS).parquet(products_path)
        processed, failed = _store_night(spark, tx, products, root, run_id)
        stored = read_store(spark, f"{root}/sales_aggregated", S.SALES_AGGREGATED).filter(
            F.col("run_id") == F.lit(run_id)
        )
        return LoadResult(stored, processed, failed)

    return _audited(spark, audit_path, ETL_JOB, f"run_id={run_id}", body)


def _store_night(spark: SparkSession, tx: DataFrame, products: DataFrame, root: str, run_id: str) -> tuple[int, int]:
    """Store the enriched clean rows and their category totals under ``run_id``; returns how many
    sales were kept and how many cleaning removed."""
    seen, kept = Observation("etl_input"), Observation("etl_clean")
    observed_tx = tx.observe(seen, F.count(F.lit(1)).alias("rows"))
    clean = cleaning.clean_strict(observed_tx).observe(kept, F.count(F.lit(1)).alias("rows"))
    enriched = joins.left_join_products(clean, products)
    folder = files.write_snapshot(enriched, root, "enriched_transactions", run_id)
    total_in, total_clean = int(seen.get["rows"]), int(kept.get["rows"])
    totals = sales.category_totals(spark.read.parquet(folder)).withColumn("run_id", F.lit(run_id))
    overwrite_partitions(totals.coalesce(1), f"{root}/sales_aggregated", "run_id")
    return total_clean, total_in - total_clean


SHOP_TIMES = "yyyy-MM-dd HH:mm:ss"
REJECTED_LINES = "source string, raw_line string, run_id string"


def csv_daily_load(
    spark: SparkSession,
    transactions_csv: str,
    products_csv: str,
    warehouse: str,
    run_id: str,
    timestamp_format: str = SHOP_TIMES,
    multi_line: bool | None = None,
) -> LoadResult:
    """The nightly load straight from the shop's CSV exports: every file below the two paths.

    The files have a header, the columns of ``transactions`` without ``received_at``, and those of
    ``products``.  They may be few and large; ``multi_line`` is as in :func:`tillscope.sources.csv.read_csv`.
    An empty field, quoted or not, is null.  Lines that do not parse are set aside before
    anything is counted: they are stored under ``run_id`` in ``rejected_lines``, with the file kind
    they came from, and count as failed records in the audit row.  The rest is cleaned, enriched and
    stored as in :func:`etl_daily_load`; the result's ``rows`` are the enriched sales.
    """
    if not run_id or "/" in run_id:
        raise ValueError("run_id must be a non-empty name without '/'")
    root = warehouse.rstrip("/")

    def read(path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
        found = csv.read_csv(spark, path, schema, timestamp_format, multi_line=multi_line)
        texts = {f.name: F.nullif(f.name, F.lit("")) for f in schema.fields if f.dataType == StringType()}
        return found.rows.withColumns(texts), found.rejected.select("raw_line")

    def body() -> LoadResult:
        tx, bad_sales = read(transactions_csv, S.SHOP_SALES)
        products, bad_products = read(products_csv, S.PRODUCTS)
        rejected = bad_sales.select(F.lit("transactions").alias("source"), "raw_line").unionByName(
            bad_products.select(F.lit("products").alias("source"), "raw_line")
        )
        overwrite_slice(rejected.withColumn("run_id", F.lit(run_id)), f"{root}/rejected_lines", "run_id", run_id)
        unparsed = read_rejected_lines(spark, root, run_id).count()
        processed, failed = _store_night(spark, tx, products, root, run_id)
        return LoadResult(read_snapshot(spark, root, run_id), processed, failed + unparsed)

    return _audited(spark, f"{root}/job_runs", ETL_JOB, f"run_id={run_id}", body)


def read_rejected_lines(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    """The lines that :func:`csv_daily_load` set aside in one run: ``source`` and ``raw_line``."""
    folder = f"{warehouse.rstrip('/')}/rejected_lines"
    return read_partitions(spark, folder, REJECTED_LINES, "run_id", [run_id]).drop("run_id")


def read_snapshot(spark: SparkSession, warehouse: str, run_id: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse.rstrip('/')}/enriched_transactions/run_id={run_id}")


# ---------------------------------------------------------------------------- incremental


def incremental_load(
    spark: SparkSession,
    transactions_path: str,
    warehouse: str,
    since: L.TimeLike,
    run_id: str,
) -> LoadResult:
    """Append raw rows newer than ``since`` to ``incremental_transactions``, skipping ids the
    target already holds, and audit the run.

    ``since`` is required: the caller decides what "new" means, so late rows and missed runs are
    the caller's to cover.  Each call writes its rows under a fresh ``load_id`` partition and
    returns exactly those rows; when no row qualifies nothing is written.
    """
    if since is None:
        raise ValueError("since is required")
    root = warehouse.rstrip("/")
    target = f"{root}/incremental_transactions"
    since_text = L.as_datetime(since).strftime("%Y-%m-%dT%H:%M:%S")

    def body() -> LoadResult:
        tx = spark.read.schema(S.TRANSACTIONS).parquet(transactions_path)
        new = filters.filter_since(tx, since)
        if path_exists(spark, target):
            loaded = read_store(spark, target, _INCREMENTAL_SCHEMA).select("transaction_id")
            # The few new ids go to every task, so that the many loaded ones are not shuffled.
            ids = new.select("transaction_id")
            ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
            known = loaded.join(ids, on="transaction_id", how="left_semi")
            new = new.join(known, on="transaction_id", how="left_anti")
        load_id = f"{run_id}-{uuid.uuid4().hex[:8]}"
        counter = Observation("incremental")
        out = new.withColumns({"run_id": F.lit(run_id), "load_id": F.lit(load_id)})
        # One pass: rows go under a fresh load_id partition, and a partitioned write of no rows
        # creates no partition, so nothing is stored when nothing qualifies.
        append(out.observe(counter, F.count(F.lit(1)).alias("rows")), target, "load_id")
        appended = int(counter.get.get("rows", 0))
        if appended == 0:
            return LoadResult(spark.createDataFrame([], S.TRANSACTIONS), 0, 0)
        rows = read_partitions(spark, target, _INCREMENTAL_SCHEMA, "load_id", [load_id]).select(
            *S.TRANSACTION_COLUMNS
        )
        return LoadResult(rows, appended, 0)

    return _audited(spark, f"{root}/job_runs", INCREMENTAL_JOB, f"since={since_text}", body)


def unloaded_transactions(tx: DataFrame, runs: DataFrame) -> DataFrame:
    """Sales that no successful incremental load has picked up, repeated rows kept.

    A load picks up the rows dated after its ``since`` that had arrived when it started.  Rows meet
    loads through a calendar with one row per date: the latest start among loads since an earlier
    date, and the loads since that very date.  Runs of other jobs, failed runs and runs whose
    parameters are not exactly ``since=<time>`` load nothing; rows without a date are never loaded.
    """
    since = F.when(
        F.col("execution_params").rlike(r"\Asince=\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"),
        F.substring("execution_params", 7, 19).try_cast("timestamp_ntz"),
    )
    done = (F.col("job_name") == INCREMENTAL_JOB) & (F.col("status") == "SUCCESS")
    per_day = (
        runs.filter(done)
        .select(since.alias("since"), F.col("start_time").cast("timestamp_ntz").alias("started"))
        .filter("since is not null and started is not null")
        .groupBy("since")
        .agg(F.max("started").alias("started"))
        .groupBy(F.to_date("since").alias("_day"))
        .agg(F.max("started").alias("latest"), F.collect_list(F.struct("since", "started")).alias("_loads"))
    )
    days = tx.select(F.to_date("transaction_date").alias("_day")).filter("_day is not null").distinct()
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = days.join(per_day, "_day", "full").select("_day", "_loads", F.max("latest").over(before).alias("_earlier"))
    same_day = F.exists("_loads", lambda r: (r["since"] < F.col("transaction_date")) & (r["started"] >= F.col("received_at")))
    loaded = F.coalesce(F.col("received_at") <= F.col("_earlier"), F.lit(False)) | F.coalesce(same_day, F.lit(False))
    dated = tx.withColumn("_day", F.to_date("transaction_date"))
    return dated.join(calendar, "_day", "left").filter(~loaded).select(*tx.columns)
