"""Session settings the library is designed around.

Jobs never depend on these settings for correctness (every rule is ANSI-safe and time-zone
free), but the plans they produce assume adaptive execution: AQE coalesces shuffle partitions,
splits skewed join partitions and turns small joins into broadcasts at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local-mode tuning: listing a few thousand small folders is faster on the driver than as a
# Spark job of one task per folder (on a cluster against an object store keep the default).
LOCAL_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillscope") -> SparkSession:
    """A local session for tests, demos and timing runs (cluster jobs get theirs from the
    launcher and should set ``spark.checkpoint.dir`` to a shared folder)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **LOCAL_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings sized for a cluster job over ``input_bytes`` of Parquet.

    Shuffles start with roughly one partition per ``target_partition_bytes`` of input, so a
    partition fits comfortably in an executor's memory; AQE then coalesces small partitions
    towards the same target and splits skewed ones above five times the median.  Scan splits
    use the same size.
    """
    partitions = max(200, -(-int(input_bytes) // int(target_partition_bytes)))
    size = str(int(target_partition_bytes))
    return {
        **{k: v for k, v in RECOMMENDED_CONF.items() if k != "spark.ui.showConsoleProgress"},
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }
