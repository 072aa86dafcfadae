"""Reading the input tables and choosing where written tables live.

``read_table`` always passes a declared schema, so Parquet only reads the projected columns
and pushes filters down to the scan; nothing is inferred.

``work_folder`` picks a fresh folder for the tables a job writes.  On a cluster that folder must
be shared by every executor, so it is taken from the session's ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private temporary folder (used by tests and demos).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def alert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_reviews")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is set and
    the session runs in local mode, a temporary folder is created and registered as the
    checkpoint dir; a cluster session without the setting is refused, because a machine-local
    folder would not be visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tillscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job's written tables."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
