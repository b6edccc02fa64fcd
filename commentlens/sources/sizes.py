"""Estimate DataFrame input size and parallelism from file metadata, without triggering a Spark job."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from commentlens.sources import files


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``. Spark reports a very large value if the size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the whole input of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        input_bytes(df) <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def max_partition_bytes(spark: SparkSession) -> int:
    """How much of a file one task should read: ``spark.sql.files.maxPartitionBytes``."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def split_count(df: DataFrame) -> int:
    return math.ceil(input_bytes(df) / max_partition_bytes(df.sparkSession))


def scan_uses_all_cores(df: DataFrame) -> bool:
    """Estimate whether a scan gives every core a non-empty task, using row group counts for medium-sized inputs."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = input_bytes(df) / n_cores
    if bytes_per_core >= max_partition_bytes(spark):
        return True
    if bytes_per_core < _get_sql_conf(spark).filesOpenCostInBytes():
        return False
    paths = df.inputFiles()
    is_parquet = paths and paths[0].endswith(".parquet")
    return (
        len(paths)
        * (files.row_group_count(spark, unquote(paths[0])) if is_parquet else 1)
        >= n_cores
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def task_count(df: DataFrame) -> int:
    """Return the task count for expensive per-row work: one per core, up to the shuffle partitions for large inputs."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        min(split_count(df), shuffle_partitions(spark)),
    )


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
