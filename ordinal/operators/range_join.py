"""Range join that matches positions to their covering ranges without materializing element-range pairs.

The blocks that a range fully covers are split into dyadic intervals, at most two per power of two. Ranges that share
an interval are reduced to the best match before the shuffle, and only that match is expanded to the blocks. The
sequence is therefore shuffled once, and the cost is independent of range length and overlap depth.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ordinal.functions.numbers import LONG_MAX, LONG_MIN, checked_bigint
from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.plans.ranges import RANGE
from ordinal.plans.spans import (
    BOUND_COLUMNS,
    SplitIntervals,
    interval_row_bounds,
    floor_log2,
)


def narrowest_covering_range(
    seq: DataFrame, intervals: DataFrame, key: str = "lookup_id"
) -> DataFrame:
    """Add to each element the `key` and `width` of the narrowest range with `start_idx <= idx < stop_idx`.

    Ties are broken by the smallest key, which must not be null. Both columns are null if no range covers the element.
    Empty, reversed and null-bounded ranges are ignored. A returned width that overflows 64 bits raises an error.
    """
    match_expr = f"struct(CAST(stop_idx AS decimal(20,0)) - start_idx AS width, {quote(key)} AS key) AS _best"
    split = SplitIntervals.of(seq, intervals.selectExpr(*BOUND_COLUMNS, match_expr))
    full_blocks = _reduce_best_matches(
        _dyadic_intervals(_reduce_best_matches(split.middles), split.blocks.count)
    ).selectExpr(
        f"explode(sequence(int(start_idx), int(stop_idx) - 1)) AS {RANGE}",
        f"{LONG_MIN}L",
        f"{LONG_MAX}L",
        "_best",
    )
    elements = split.blocks.label(seq)
    pieces = _reduce_best_matches(split.ends.union(full_blocks))

    schema = StructType(
        [*elements.schema, StructField("_best", pieces.schema["_best"].dataType)]
    )
    left, right = (
        side.repartitionById(split.blocks.count, RANGE).groupBy(RANGE)
        for side in (elements, pieces)
    )
    match_cols = named_columns(
        **{key: "_best.key", "width": checked_bigint("_best.width")}
    )
    return (
        left.cogroup(right)
        .applyInArrow(_match_block, schema)
        .select(*quote_all(seq.columns), *match_cols)
    )


def _reduce_best_matches(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*pieces.columns[:-1]).agg(*named_columns(_best="min(_best)"))


def _dyadic_intervals(block_spans: DataFrame, n_blocks: int) -> DataFrame:
    """Decompose block spans into maximal dyadic intervals.

    For each size, emit the first and last aligned interval that fits, unless it is half of a larger one that fits.
    """
    sizes = ", ".join(str(1 << level) for level in range(n_blocks.bit_length()))
    return (
        block_spans.selectExpr("*", f"explode(array({sizes})) AS size")
        .selectExpr(
            "_best",
            "size",
            "(start_idx + size - 1) div size AS low",
            "stop_idx div size AS high",
        )
        .where("low < high")
        .selectExpr(
            "*",
            "stack(2, if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)) AS number",
        )
        .where("number IS NOT NULL")
        .selectExpr(
            "number * size AS start_idx", "(number + 1) * size AS stop_idx", "_best"
        )
    )


def _match_block(elements: pa.Table, pieces: pa.Table) -> pa.Table:
    """Find the best covering interval for each element of a block, using a reverse sparse table.

    Each interval updates two segments of power-of-two length. Level by level, each segment then propagates its best
    match to its two halves.
    """
    elements = elements.sort_by("idx")
    pieces = pieces.sort_by("_best")
    start, stop = interval_row_bounds(elements, pieces)
    levels = floor_log2(stop - start)
    best_idx = np.full(len(elements), len(pieces))
    for level in range(levels.max(initial=-1), -1, -1):
        size = 1 << level
        piece_indices = np.flatnonzero(levels == level)
        best_idx[size:] = np.minimum(best_idx[size:], best_idx[:-size])
        np.minimum.at(best_idx, start[piece_indices], piece_indices)
        np.minimum.at(best_idx, stop[piece_indices] - size, piece_indices)
    return elements.append_column(
        "_best", pieces["_best"].take(pa.array(best_idx, mask=best_idx == len(pieces)))
    )
