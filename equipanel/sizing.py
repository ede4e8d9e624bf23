"""Partition sizing that keeps the work per task constant regardless of table size.

Spark sizes tasks by compressed bytes. An observation takes a few bytes on disk and over a hundred
in memory, so a default-sized task may have to hold tens of millions of rows or groups.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from equipanel.session import (
    configured,
    new_scratch_path,
    get_shuffle_partitions,
    get_conf_bytes,
    materialize_to_parquet,
)

_ROWS_PER_TASK = 1_000_000
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ADVISORY_PARTITION_BYTES = 16 << 20

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_PER_TASK = 32
# Each open file buffers one row group, and readers cannot split a row group across tasks.
_ROW_GROUP_BYTES = 4 << 20


def estimate_num_tasks(n_rows: float) -> int:
    """Estimate the number of tasks needed to process `n_rows` rows."""
    return max(math.ceil(n_rows / _ROWS_PER_TASK), 1)


def get_scan_conf(spark: SparkSession, n_tasks: int) -> dict[str, int]:
    """Return config that scans files with `n_tasks` tasks, or the current minimum if higher."""
    current_min = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return {_MIN_PARTITIONS_KEY: max(n_tasks, int(current_min))}


def scaled_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Count `df` and return a context that scales scan and shuffle parallelism to its row count."""
    spark = df.sparkSession
    n_tasks = estimate_num_tasks(df.count())
    shuffle_conf = {
        "spark.sql.shuffle.partitions": max(n_tasks, get_shuffle_partitions(spark)),
        _ADVISORY_SIZE_KEY: min(
            get_conf_bytes(spark, _ADVISORY_SIZE_KEY), _ADVISORY_PARTITION_BYTES
        ),
    }
    return configured(spark, get_scan_conf(spark, n_tasks) | shuffle_conf)


def materialize_in_small_tasks(
    aggregated_df: DataFrame, input_df: DataFrame
) -> DataFrame:
    """Materialize an aggregation, which may have as many rows as `input_df`, to shared storage.

    Shuffling the input first would also keep tasks small, but would send all rows of a hot key
    to a single task.
    """
    if input_df.isStreaming:
        return aggregated_df
    with scaled_parallelism(input_df):
        return materialize_to_parquet(
            aggregated_df, new_scratch_path(input_df.sparkSession, "groups")
        )


def concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks write output partitions concurrently instead of sorting.

    A task that exceeds the open writer limit falls back to sorting its remaining rows.
    """
    max_writers = int(spark.conf.get(_MAX_WRITERS_KEY)) or _MAX_WRITERS_PER_TASK
    return configured(
        spark, {_MAX_WRITERS_KEY: max_writers, "parquet.block.size": _ROW_GROUP_BYTES}
    )
