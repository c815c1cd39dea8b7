"""Partition sizing: target rows per task, task counts and row count estimates."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.ordinal.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Fewer rows than this do not justify the overhead of a separate task.
MIN_ROWS_PER_TASK = 2_000

# Bounds every per-range list that is collected or embedded in a plan. It also keeps partition IDs
# within five digits, so that part file names sort in partition order.
MAX_TASKS = 65_536

# Maximum number of input tasks when a single task merges a sketch or short list from each of them.
MAX_PARTIAL_RESULTS = 8_192

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The optimizer's size estimate for a row with no columns.
_EMPTY_ROW_BYTES = 8
_MAX_CREDIBLE_ROWS = 10**15


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps each task near `rows_per_task` and, given enough rows, uses every core."""
    n_cores = spark.sparkContext.defaultParallelism
    tasks_for_memory = ceil(n_rows / rows_per_task(spark))
    tasks_for_parallelism = min(
        n_cores * ceil(tasks_for_memory / n_cores), ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return min(MAX_TASKS, max(1, tasks_for_memory, tasks_for_parallelism))


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count from the optimizer's file size statistics, which may be far off. Falls back to a count."""
    statistics = df.select()._jdf.queryExecution().optimizedPlan().stats()
    estimate = int(str(statistics.sizeInBytes())) // _EMPTY_ROW_BYTES
    return estimate if estimate <= _MAX_CREDIBLE_ROWS else df.count()
