"""Repartitioning helpers for cases where Spark's default partitioning spreads work unevenly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from epitally.session import shuffle_width

# Number of rows, at a few hundred bytes each, that one task can sort or group without spilling.
ROWS_PER_TASK = 500_000


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan or micro-batch only if it has too few inputs to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_inputs = len(df.inputFiles()) or df.rdd.getNumPartitions()
    return (
        df.repartition(parallelism, *partition_cols) if num_inputs < parallelism else df
    )


def rebalance_before_explode(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition joined lines evenly before exploding each into one row per day.

    A join leaves all lines of a hot key in one partition. It may be too small in bytes for adaptive
    query execution (AQE) to split, yet still account for a third of the downstream work.
    """
    return lines.repartition(shuffle_width(lines.sparkSession), *partition_cols)


def estimate_shuffle_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a shuffle partition count that scales with ``num_rows`` to bound the rows per task.

    AQE sizes partitions by compressed bytes, which are a poor estimate for repetitive rows.
    """
    return max(shuffle_width(spark), math.ceil(num_rows / rows_per_task))
