"""Operators built on running aggregates: moving sums, range sums, drawdown, run-length encoding and forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.numbers import checked_bigint
from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.operators.aggregates import (
    Count,
    Latest,
    Max,
    Next,
    Position,
    Previous,
    Sum,
)
from ordinal.operators.scan import Scan, scan, extend_scan
from ordinal.plans.lookback import (
    IS_OWN,
    TASK,
    distribute_with_lookback,
    plan_fine_ranges,
)
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.sizing import rows_per_task


def moving_sum(seq: DataFrame, width: int) -> DataFrame:
    """Compute `n_values`, `moving_sum` and `moving_mean` of an integer sequence over a trailing `width`-row window.

    Each window sum is the difference of two prefix sums, so the cost does not grow with the width.
    """
    if width < 1:
        raise ValueError(f"the width must be at least 1, not {width}")
    compute_sums = (
        _moving_sum_small_window
        if width <= rows_per_task(seq.sparkSession)
        else _moving_sum_large_window
    )
    window_sum = f"if(n_values = 0, NULL, {checked_bigint('(total - coalesce(earlier_total, 0))')})"
    return (
        compute_sums(seq.select("idx", "val"), width)
        .selectExpr(
            "idx",
            "known - coalesce(earlier_known, 0) AS n_values",
            f"{window_sum} AS moving_sum",
        )
        .selectExpr("*", "try_divide(moving_sum, n_values) AS moving_mean")
    )


def _moving_sum_small_window(seq: DataFrame, width: int) -> DataFrame:
    """Compute both prefix sums of each window in the same task, using one shuffle that replicates lookback rows."""
    ranges = plan_fine_ranges(seq)
    stats_scan = Scan(seq, ranges, rows=Position(), total=Sum("val"))
    sizes = [row_count or 0 for row_count in stats_scan.summaries["rows"]]
    window = f"PARTITION BY {TASK} ORDER BY idx"
    return (
        distribute_with_lookback(seq, ranges, sizes, width - 1)
        .selectExpr(
            "*",
            f"count(val) OVER ({window} ROWS UNBOUNDED PRECEDING) AS known",
            f"sum({stats_scan.aggregates['total'].operand}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS total",
        )
        .selectExpr(
            "*",
            f"lag(known, {width}) OVER ({window}) AS earlier_known",
            f"lag(total, {width}) OVER ({window}) AS earlier_total",
        )
        .where(IS_OWN)
    )


def _moving_sum_large_window(seq: DataFrame, width: int) -> DataFrame:
    """Self-join the prefix sums at an offset of `width` rows, for windows too large to replicate."""
    sums = scan(
        seq,
        place=Position(),
        known=Count("val IS NOT NULL"),
        total=Sum("val", may_widen=True),
    )
    lagged = sums.selectExpr(
        f"place + {width} AS place", "known AS earlier_known", "total AS earlier_total"
    )
    return sums.join(lagged, "place", "left")


def range_sums(seq: DataFrame, lookups: DataFrame, key: str = "lookup_id") -> DataFrame:
    """Compute each lookup's row count `n` and integer `range_sum` over the positions in `[start_idx, stop_idx)`.

    Range endpoints are sorted together with the elements to read the prefix sums at those positions,
    so the cost is independent of range length. A reversed range is empty; a null bound gives nulls.
    """
    endpoints = "named_struct('idx', start_idx, 'sign', -1), named_struct('idx', greatest(start_idx, stop_idx), 'sign', 1)"
    has_bounds = "start_idx IS NOT NULL AND stop_idx IS NOT NULL"
    markers = lookups.where(has_bounds).selectExpr(
        quote(key), f"inline(array({endpoints}))"
    )
    # Elements have a null key, so they sort after markers at the same position.
    combined = markers.unionByName(seq.select("idx", "val"), allowMissingColumns=True)
    totals = scan(
        combined,
        ["idx", key],
        rows=Count("sign IS NULL"),
        total=Sum("coalesce(val, 0)", may_widen=True),
    )
    results = (
        totals.where("sign IS NOT NULL")
        .groupBy(quote(key))
        .agg(
            *named_columns(
                n="sum(sign * rows)", range_sum=checked_bigint("sum(sign * total)")
            )
        )
    )
    return results.unionByName(
        lookups.where(f"NOT ({has_bounds})").select(quote(key)),
        allowMissingColumns=True,
    )


def drawdown(seq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the running `balance` starting at 0, its running maximum `peak`, and the `drawdown` from that peak."""
    ranges = plan_ranges(seq, "idx", by)
    balances = Scan(seq, ranges, balance=Sum("coalesce(val, 0)")).apply(
        ranges.distribute(seq)
    )
    peaks = extend_scan(balances, ranges, peak=Max("greatest(balance, 0)"))
    return peaks.selectExpr(
        *quote_all(seq.columns), "balance", "peak", "peak - balance AS drawdown"
    )


def run_length_encode(seq: DataFrame) -> DataFrame:
    """Return `run_no`, `first_idx`, `run_length` and `val` for each run of equal values, using null-safe equality."""
    ranges = plan_ranges(seq, "idx")
    position_scan = Scan(seq, ranges, start=Position(), before=Previous("val"))
    rows = position_scan.apply(ranges.distribute(seq))
    run_starts = rows.where("start = 0 OR NOT (val <=> before)").select(
        RANGE, "idx", "val", "start"
    )
    runs = extend_scan(run_starts, ranges, run_no=Position(), stop=Next("start"))
    length = f"coalesce(stop, {position_scan.total('start') or 0}) - start"
    return runs.selectExpr(
        "run_no", "idx AS first_idx", f"{length} AS run_length", "val"
    )


def forward_fill(seq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `filled_val`, the most recent non-null value, and `filled_from`, its source position."""
    return scan(
        seq,
        "idx",
        by,
        filled_val=Latest("val"),
        filled_from=Max("if(val IS NULL, NULL, idx)"),
    )
