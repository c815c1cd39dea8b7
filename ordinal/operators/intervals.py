"""Interval coverage computed with a sweep line over the endpoints. The cost is independent of interval length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Count, Next, Sum
from ordinal.operators.scan import Scan, extend_scan
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.staging import materialize


def range_coverage(intervals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximal segments [`start_idx`, `stop_idx`) covered by a constant number of intervals.

    `depth` is that number, and `merged_no` is the zero-based index of the merged interval within its group. Adjacent
    intervals are merged. Empty and reversed intervals, and those with a null endpoint, are ignored.
    """
    endpoints_df = intervals_df.where("start_idx < stop_idx").selectExpr(
        *quote_all(by), "stack(2, start_idx, 1, stop_idx, -1) AS (idx, step)"
    )
    deltas_df = materialize(
        endpoints_df.groupBy(*quote_all(by), "idx")
        .agg(*named_columns(step="sum(step)"))
        .where("step != 0")
    )
    ranges = plan_ranges(deltas_df, "idx", by)
    depths_df = Scan(deltas_df, ranges, depth=Sum("step"), stop_idx=Next("idx")).apply(
        ranges.distribute(deltas_df)
    )
    segments_df = extend_scan(depths_df, ranges, n_areas=Count("depth = step")).where(
        "depth > 0"
    )
    return segments_df.selectExpr(
        *quote_all(by),
        "idx AS start_idx",
        "stop_idx",
        "depth",
        "n_areas - 1 AS merged_no",
    )
