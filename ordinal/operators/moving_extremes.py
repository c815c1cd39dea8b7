"""Sliding-window minimum and maximum, at a cost independent of the window width.

Spark's built-in sliding frame re-aggregates the window for every row. Here the rows are split into blocks of the
window's width (van Herk, 1992; Gil and Werman, 1993). Each window is then a suffix of one block plus a prefix of the
next, and one running min/max in each direction covers both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.numbers import normalize_negative_zero
from ordinal.functions.sql import named_columns
from ordinal.operators.range_extremes import range_extremes
from ordinal.operators.scan import number_rows
from ordinal.plans.lookback import (
    IS_OWN,
    TASK,
    distribute_with_lookback,
    plan_fine_ranges,
)
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import materialize


def moving_extremes(seq: DataFrame, width: int) -> DataFrame:
    """Return `min_val` and `max_val` over the last `width` rows for each `idx`, or nulls if the window has no values.

    Null values count toward the window width but are otherwise ignored. Gaps in `idx` do not count toward it.
    """
    if width < 1:
        raise ValueError(f"the width must be at least 1, not {width}")
    strategy = (
        _moving_extremes_small_window
        if width <= rows_per_task(seq.sparkSession)
        else _moving_extremes_large_window
    )
    return strategy(
        seq.select(
            "idx", *named_columns(val=normalize_negative_zero(seq.schema["val"]))
        ),
        width,
    )


def _moving_extremes_small_window(seq: DataFrame, width: int) -> DataFrame:
    """Shuffle once so that every window lies within one task, then split each task's rows into blocks."""
    ranges = plan_fine_ranges(seq)
    range_sizes = [
        summary.n_rows if summary else 0
        for summary in ranges.summarise(seq, n_rows="count(1)")
    ]
    over_task = f"OVER (PARTITION BY {TASK} ORDER BY idx)"

    def running_extreme_exprs(prefix: str, direction: str) -> list[str]:
        frame = f"PARTITION BY {TASK}, block ORDER BY idx {direction} ROWS UNBOUNDED PRECEDING"
        return [
            f"{agg}(val) OVER ({frame}) AS {prefix}_{agg}" for agg in ("min", "max")
        ]

    extremes = named_columns(
        min_val=f"least(head_min, lag(tail_min, {width - 1}) {over_task})",
        max_val=f"greatest(head_max, lag(tail_max, {width - 1}) {over_task})",
    )
    return (
        distribute_with_lookback(seq, ranges, range_sizes, width - 1)
        .selectExpr("*", f"row_number() {over_task} div {width} AS block")
        .selectExpr(
            "*",
            *running_extreme_exprs("head", "ASC"),
            *running_extreme_exprs("tail", "DESC"),
        )
        .select("idx", IS_OWN, *extremes)
        .where(IS_OWN)
        .drop(IS_OWN)
    )


def _moving_extremes_large_window(seq: DataFrame, width: int) -> DataFrame:
    """Evaluate windows too wide to replicate across tasks as range queries over row numbers."""
    numbered = materialize(number_rows(seq, "idx", "place"))
    windows = numbered.selectExpr(
        "idx", f"place + 1 - {width} AS start_idx", "place + 1 AS stop_idx"
    )
    return range_extremes(
        numbered.selectExpr("place AS idx", "val"), windows, key="idx"
    )
