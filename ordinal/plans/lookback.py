"""Partition a sequence with overlap, so that each sliding window can be computed within one task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from ordinal.functions.sql import constant_array, quote_all
from ordinal.plans.ranges import RANGE, Ranges, plan_ranges
from ordinal.plans.sizing import task_count

TASK = "_task"
IS_OWN = "_is_own"

_N_FINE_RANGES = 4_096


def plan_fine_ranges(seq: DataFrame) -> Ranges:
    """Plan position ranges much smaller than a task, so that replicating whole ranges is cheap."""
    return plan_ranges(seq, "idx", at_least=_N_FINE_RANGES)


def distribute_with_lookback(
    seq: DataFrame, ranges: Ranges, row_counts: Sequence[int], lookback: int
) -> DataFrame:
    """Assign consecutive ranges to each task, along with copies of at least the `lookback` preceding rows.

    `row_counts` holds the size of each range. Adds the columns TASK and IS_OWN, which is false for copied rows.
    """
    n_tasks = min(ranges.count, task_count(seq.sparkSession, sum(row_counts)))
    offsets = [0, *accumulate(row_counts)]
    owner_tasks = [
        range_id * n_tasks // ranges.count for range_id in range(ranges.count)
    ]
    last_tasks = [
        owner_tasks[
            bisect_left(
                offsets, offsets[range_id + 1] + lookback, range_id + 1, ranges.count
            )
            - 1
        ]
        for range_id in range(ranges.count)
    ]
    owner_task, last_task = (
        f"{constant_array(tasks, 'int')}[{RANGE}]"
        for tasks in (owner_tasks, last_tasks)
    )
    return (
        ranges.label(seq)
        .selectExpr(
            "*", f"posexplode(sequence({owner_task}, {last_task})) AS (_copy, {TASK})"
        )
        .selectExpr(*quote_all(seq.columns), TASK, f"_copy = 0 AS {IS_OWN}")
        .repartitionById(n_tasks, TASK)
        .sortWithinPartitions("idx")
    )
