"""Batch range minimum and maximum queries, using two levels of sparse tables.

Unlike sums, min and max are not invertible, so they cannot be derived from two prefix aggregates. The ends of a range
are queried within their blocks. Its middle is queried the same way against a short sequence of per-block extremes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import normalize_negative_zero
from ordinal.functions.sql import named_columns, quote
from ordinal.plans.ranges import RANGE
from ordinal.plans.skew import plan_lookup_salting
from ordinal.plans.spans import (
    BOUND_COLUMNS,
    SplitIntervals,
    interval_row_bounds,
    floor_log2,
)

_UPPER_LEVEL = -1


def range_extremes(
    seq: DataFrame, lookups: DataFrame, key: str = "lookup_id"
) -> DataFrame:
    """Return `min_val` and `max_val` over the positions [`start_idx`, `stop_idx`) for each unique `key`.

    Both are null if the range has a null bound or contains no values.
    """
    values = seq.where("val IS NOT NULL").select(
        "idx", *named_columns(val=normalize_negative_zero(seq.schema["val"]))
    )
    lookups = lookups.selectExpr(f"{quote(key)} AS lookup", *BOUND_COLUMNS)
    intervals = SplitIntervals.of(values, lookups)
    elements = intervals.blocks.label(values).select(RANGE, "idx", "val")
    block_extremes = elements.groupBy(RANGE).agg(
        *named_columns(both="array(min(val), max(val))")
    )
    elements = elements.union(
        block_extremes.selectExpr(f"{_UPPER_LEVEL}", RANGE, "explode(`both`)")
    )
    pieces = intervals.ends.union(intervals.middles.selectExpr(f"{_UPPER_LEVEL}", "*"))

    value_type = values.schema["val"].dataType.simpleString()
    null_results = lookups.selectExpr(
        "lookup",
        *(f"CAST(NULL AS {value_type}) AS {name}" for name in ("min_val", "max_val")),
    )
    cogrouped = plan_lookup_salting(pieces, [RANGE]).cogroup(
        pieces, elements, intervals.blocks.count
    )
    partials = cogrouped.applyInArrow(_query_block_extremes, null_results.schema).union(
        null_results
    )
    return partials.groupBy(*named_columns(**{key: "lookup"})).agg(
        *named_columns(min_val="min(min_val)", max_val="max(max_val)")
    )


def _query_block_extremes(pieces: pa.Table, elements: pa.Table) -> pa.Table:
    """Answer one block's range queries, holding only one level of the sparse table in memory at a time.

    `fmin` and `maximum` both treat NaN as greater than any number.
    """
    elements = elements.sort_by("idx")
    start, stop = interval_row_bounds(elements, pieces)
    levels = floor_log2(stop - start)
    results = {"lookup": pieces["lookup"]}
    for name, combine in (("min_val", np.fmin), ("max_val", np.maximum)):
        table = elements["val"].to_numpy()
        results[name] = np.zeros(len(pieces), table.dtype)
        for level in range(levels.max(initial=-1) + 1):
            size, at_level = 1 << level, levels == level
            results[name][at_level] = combine(
                table[start[at_level]], table[stop[at_level] - size]
            )
            table = combine(table[:-size], table[size:])
    return pa.table(results).filter(levels >= 0)
