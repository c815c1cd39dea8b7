"""Split index intervals at the block boundaries of a sequence, so that cost is independent of interval length.

An interval has at most two *ends*, the parts that lie in its first and last block, and a *middle* of whole blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import LONG_MAX, LONG_MIN
from ordinal.functions.sql import quote_all
from ordinal.plans.ranges import RANGE, Ranges, plan_ranges

BOUND_COLUMNS = ("start_idx", "stop_idx")


@dataclass(frozen=True)
class SplitIntervals:
    """Intervals split by block. `ends` has a RANGE column. The bounds of `middles` are block IDs, not positions."""

    blocks: Ranges
    ends: DataFrame
    middles: DataFrame

    @classmethod
    def of(cls, sequence_df: DataFrame, intervals_df: DataFrame) -> SplitIntervals:
        """Split the half-open intervals [`start_idx`, `stop_idx`), keeping other columns and dropping empty intervals.

        Blocks are narrower where elements or bounds are dense, so each holds about one task's worth of both combined.
        """
        intervals_df = intervals_df.where("start_idx < stop_idx")
        positions_df = sequence_df.select("idx").union(
            intervals_df.selectExpr("stack(2, start_idx, stop_idx - 1)")
        )
        blocks = plan_ranges(positions_df, "idx", has_repeats=True)

        other_columns = quote_all(
            name for name in intervals_df.columns if name not in BOUND_COLUMNS
        )
        assigned_df = intervals_df
        for position_sql, name in (("start_idx", "_first"), ("stop_idx - 1", "_last")):
            labelled_df = blocks.label(
                assigned_df.selectExpr("*", f"{position_sql} AS idx")
            )
            assigned_df = labelled_df.drop("idx").withColumnRenamed(RANGE, name)
        first_end_sql = (
            f"_first, bigint(start_idx), if(_first = _last, stop_idx, {LONG_MAX}L)"
        )
        last_end_sql = f"nullif(_last, _first), {LONG_MIN}L, bigint(stop_idx)"
        ends_df = assigned_df.selectExpr(
            f"stack(2, {first_end_sql}, {last_end_sql}) AS ({RANGE}, start_idx, stop_idx)",
            *other_columns,
        )
        middles_df = assigned_df.selectExpr(
            "_first + 1L AS start_idx", "bigint(_last) AS stop_idx", *other_columns
        )
        return cls(
            blocks,
            ends_df.where(f"{RANGE} IS NOT NULL"),
            middles_df.where("start_idx < stop_idx"),
        )


def interval_row_bounds(
    elements: pa.Table, intervals: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each interval's start and exclusive stop row offsets in `elements`, which must be sorted by `idx`."""
    positions = elements["idx"].to_numpy()
    start, stop = (
        np.searchsorted(positions, intervals[bound].to_numpy())
        for bound in BOUND_COLUMNS
    )
    return start, stop


def floor_log2(lengths: np.ndarray) -> np.ndarray:
    """Return the sparse table level at which two overlapping `2**level`-row windows cover each length, or -1 for 0."""
    return np.frexp(lengths)[1] - 1
