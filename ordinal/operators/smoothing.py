"""Exponential smoothing, implemented as a parallel prefix scan.

The recurrence is linear: a segment of rows multiplies the incoming level by its `decay` and adds its
`gain`, the level it would reach starting from zero. Two adjacent segments compose into one of the same form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ordinal.functions.numbers import is_finite
from ordinal.functions.sql import double, quote_all
from ordinal.operators.aggregates import Aggregate, WindowFrames
from ordinal.operators.scan import extend_scan
from ordinal.plans.ranges import Ranges, plan_ranges


def exponential_smoothing(
    seq: DataFrame, weight: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add `smoothed`, the exponential moving average of each group with smoothing factor `weight`.

    The average starts at the group's first value and is null before it. Null and non-finite values leave it unchanged.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"the weight must lie above 0 and be at most 1, not {weight}")

    def compute_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        level = 0.0
        for batch in filter(len, batches):
            values, is_first = (
                column.to_numpy(zero_copy_only=False) for column in batch.flatten()
            )
            decay = np.where(np.isnan(values), 1, 1 - weight) * ~is_first
            gain = weight * np.nan_to_num(values)
            for offset in (1 << bit for bit in range((len(values) - 1).bit_length())):
                gain[offset:] += decay[offset:] * gain[:-offset]
                decay[offset:] = decay[offset:] * decay[:-offset]
            gain += decay * level
            level = gain[-1]
            yield pa.array(gain)

    ranges = plan_ranges(seq, "idx", by)
    value_expr = f"if({is_finite('double(val)')}, double(val), NULL)"
    flagged_df = ranges.distribute(seq).withColumn(
        "_is_first", expr(f"row_number() {WindowFrames(ranges).ordered} = 1")
    )
    # The UDF is stateful, so mark it nondeterministic to keep it directly after the window's sort in the plan.
    gain = arrow_udf(compute_gains, "double").asNondeterministic()(
        expr(f"struct({value_expr}, _is_first)")
    )
    smoothed_df = extend_scan(
        flagged_df.withColumn("_gain", gain),
        ranges,
        smoothed=_SmoothingAggregate(value_expr, 1 - weight),
    )
    return smoothed_df.select(
        *quote_all(name for name in seq.columns if name != "smoothed"), "smoothed"
    )


@dataclass(frozen=True)
class _SmoothingAggregate(Aggregate):
    """Scan aggregate with state `[decay, gain, first value]`. A group's first value initializes its level."""

    retention: float

    def summary(self, ranges: Ranges) -> str:
        first_value = f"min_by({self.term}, if({self.term} IS NULL, NULL, idx))"
        return f"array(pow({double(self.retention)}, count({self.term})), max_by(_gain, idx), {first_value})"

    def merge(self, earlier: list, later: list) -> list:
        return [
            earlier[0] * later[0],
            earlier[1] * later[0] + later[1],
            later[2] if earlier[2] is None else earlier[2],
        ]

    def local(self, frames: WindowFrames) -> str:
        decay = f"pow({double(self.retention)}, count({self.term}) {frames.so_far})"
        return f"array({decay}, _gain, first({self.term}, true) {frames.so_far})"

    def combine(self, local: str, carry: str) -> str:
        incoming_level = f"coalesce({carry}[0] * {carry}[2] + {carry}[1], {local}[2])"
        return f"{local}[0] * {incoming_level} + {local}[1]"
