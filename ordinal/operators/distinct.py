"""Exact distinct counts over a sequence, computed from the previous and next occurrence of each value.

A row adds its value to a sliding window if the previous occurrence is outside the window, and removes it on exit if
the next occurrence is not in the window. The distinct count is therefore the difference of two running counts, so no
set of values is stored and the cost does not grow with the window width. For a range of any length, the distinct
count is the number of rows whose value has no previous occurrence in that range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from ordinal.functions.sql import constant_array, named_columns, quote
from ordinal.operators.aggregates import Count, Next, Position, Previous, Sum
from ordinal.operators.scan import scan
from ordinal.operators.wavelet import range_statistics
from ordinal.plans.lookback import (
    IS_OWN,
    TASK,
    distribute_with_lookback,
    plan_fine_ranges,
)
from ordinal.plans.ranges import RANGE
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.spans import BOUND_COLUMNS
from ordinal.plans.staging import materialize


def moving_distinct(seq: DataFrame, width: int) -> DataFrame:
    """Count distinct values per `idx`, over the last `width` rows (`n_distinct`) and cumulatively (`n_distinct_so_far`).

    Nulls occupy a row in the window but are not counted as values. Gaps in `idx` are ignored.
    """
    if width < 1:
        raise ValueError(f"the width must be at least 1, not {width}")
    count_fn = (
        _moving_distinct_small_window
        if width <= rows_per_task(seq.sparkSession)
        else _moving_distinct_large_window
    )
    return count_fn(seq.select("idx", "val"), width)


def range_distinct(
    seq: DataFrame, lookups_df: DataFrame, key_col: str = "lookup_id"
) -> DataFrame:
    """Count the non-null (`n`) and distinct (`n_distinct`) values in [`start_idx`, `stop_idx`) per unique `key_col`.

    Values may be of any orderable type. Empty or reversed ranges return zeros, and a null bound returns nulls.
    """
    lagged_df = scan(
        seq.select("idx", "val").where("val IS NOT NULL"),
        by=["val"],
        before=Previous("idx"),
    )
    previous_idx_df = materialize(
        lagged_df.selectExpr("idx", "coalesce(before, -1L) AS val")
    )
    queries_df = lookups_df.selectExpr(
        quote(key_col), *BOUND_COLUMNS, "greatest(start_idx, 0L) AS probe"
    )
    return range_statistics(previous_idx_df, queries_df, key_col).withColumnRenamed(
        "n_below", "n_distinct"
    )


def _moving_distinct_small_window(seq: DataFrame, width: int) -> DataFrame:
    """Count within each task after one shuffle colocates each window's rows. Marker rows flag first occurrences."""
    markers_df = materialize(
        seq.where("val IS NOT NULL")
        .groupBy("val")
        .agg(*named_columns(idx="min(idx)"))
        .select("idx")
    )
    ranges = plan_fine_ranges(seq)
    labeled_df = ranges.label(
        seq.selectExpr("*", "false AS is_marker").union(
            markers_df.selectExpr("idx", "NULL", "true")
        )
    )
    range_counts = ranges.summarise(
        labeled_df, n_rows="count_if(NOT is_marker)", n_firsts="count_if(is_marker)"
    )
    row_counts, marker_counts = (
        [counts[name] if counts else 0 for counts in range_counts]
        for name in ("n_rows", "n_firsts")
    )
    labeled_df = labeled_df.selectExpr(
        "*",
        f"{constant_array(accumulate([0, *marker_counts]), 'bigint')}[{RANGE}] AS opening",
    )

    task_window = f"PARTITION BY {TASK} ORDER BY idx"
    over_value = f"OVER (PARTITION BY {TASK}, val ORDER BY idx)"
    over_running = f"OVER ({task_window} ROWS UNBOUNDED PRECEDING)"
    return (
        distribute_with_lookback(labeled_df, ranges, row_counts, width - 1)
        .selectExpr(
            "*",
            f"min(opening) OVER ({task_window}) + count_if(is_marker) OVER ({task_window}) AS n_distinct_so_far",
        )
        .where("NOT is_marker")
        .selectExpr("*", f"bigint(row_number() OVER ({task_window})) AS place")
        .selectExpr(
            "*",
            f"lag(place) {over_value} AS before",
            f"lead(place) {over_value} AS after",
        )
        .selectExpr(
            "*",
            *(
                f"count_if({event}) {over_running} AS {name}"
                for name, event in _events(width).items()
            ),
        )
        .selectExpr(
            "*", f"enters - lag(leaves, {width}, 0) OVER ({task_window}) AS n_distinct"
        )
        .where(IS_OWN)
        .select("idx", "n_distinct", "n_distinct_so_far")
    )


def _moving_distinct_large_window(seq: DataFrame, width: int) -> DataFrame:
    """Handle windows too large to replicate: find adjacent occurrences by value, then sum the entry and exit events."""
    indexed_df = materialize(scan(seq, place=Position()))
    occurrences_df = scan(
        indexed_df, "place", by=["val"], before=Previous("place"), after=Next("place")
    )
    events = _events(width)
    entry_exprs = (
        f"place, idx, int({events['enters']}), val IS NOT NULL AND before IS NULL"
    )
    exit_exprs = f"place + {width}, NULL, -int({events['leaves']}), false"
    deltas_df = (
        occurrences_df.selectExpr(
            f"stack(2, {entry_exprs}, {exit_exprs}) AS (place, idx, step, is_first)"
        )
        .where("idx IS NOT NULL OR step != 0")
        .groupBy("place")
        .agg(*named_columns(idx="max(idx)", step="sum(step)", is_first="max(is_first)"))
    )
    counts_df = scan(
        materialize(deltas_df),
        "place",
        n_distinct=Sum("step"),
        n_distinct_so_far=Count("is_first"),
    )
    return counts_df.where("idx IS NOT NULL").select(
        "idx", "n_distinct", "n_distinct_so_far"
    )


def _events(width: int) -> dict[str, str]:
    """Return SQL predicates for whether a row adds a distinct value on entering the window and removes one on exit."""
    gaps = {"enters": "place - before", "leaves": "after - place"}
    return {
        name: f"val IS NOT NULL AND ({gap} < {width}) IS NOT TRUE"
        for name, gap in gaps.items()
    }
