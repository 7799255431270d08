"""Partitioning and broadcast heuristics based on DataFrame size. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame

_MIN_TASK_BYTES = 64 * 1024
_MAX_TASK_BYTES = 64 * 1024 * 1024
_SMALL_BYTES_PER_CORE = 8 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, and typically an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the rows stay within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def core_count(df: DataFrame) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, fraction: float = 1.0) -> int:
    """Estimate the task count for a fraction of the input: two if tiny, scaling up to one per core, more if large."""
    size_bytes = estimate_size_bytes(df) * fraction
    return max(
        min(core_count(df), math.ceil(size_bytes / _MIN_TASK_BYTES)),
        math.ceil(size_bytes / _MAX_TASK_BYTES),
        2,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. A large input is never shuffled."""
    is_small_input = estimate_size_bytes(df) < core_count(df) * _SMALL_BYTES_PER_CORE
    return df.repartition(estimate_task_count(df)) if is_small_input else df


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition an input of any size evenly by a unique key, for work that costs far more than a shuffle.

    Spark splits scans by compressed size, which causes skew: partitions that compress well contain many more rows.
    """
    num_cores = core_count(df)
    num_partitions = estimate_task_count(df)
    if num_partitions > num_cores:
        num_partitions = num_cores * math.ceil(
            min(num_partitions, shuffle_partitions(df)) / num_cores
        )
    return df.repartition(num_partitions, key)
