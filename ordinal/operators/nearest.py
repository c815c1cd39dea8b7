"""All nearest greater values (Berkman, Schieber and Vishkin, "Optimal Doubly Logarithmic Parallel Algorithms
Based on Finding All Nearest Smaller Values", 1993).

The sequence is split into blocks, and most elements are resolved within their own block. For the rest, the block
maxima identify the block that holds the answer, which must be one of that block's prefix or suffix maxima. A scan
in descending value order selects it, so any number of elements can query the same block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.operators.aggregates import Max
from ordinal.operators.scan import scan
from ordinal.plans.pieces import pieces
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import materialize


def nearest_greater(seq: DataFrame) -> DataFrame:
    """Find each element's previous and next greater element. Values are cast to double; nulls and NaNs are dropped.

    Returns `idx`, `val`, `prev_idx` and `next_idx`. The last two are null where no such element exists.
    """
    values = seq.selectExpr("bigint(idx) AS idx", "double(val) AS val").where(
        "val <= double('inf')"
    )
    ranges = plan_ranges(values, "idx")
    # Bound both the block size and the collected block list by the larger of rows per task and sqrt(row count).
    block_rows = max(rows_per_task(seq.sparkSession), isqrt(ranges.approx_rows))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pieces(batches, block_rows):
            idx = block["idx"].to_numpy()
            val = block["val"].to_numpy()
            prev_idx, next_idx = _find_nearest_greater(
                idx, val, np.arange(len(val)), val
            )
            block_id = np.full(len(idx), idx[0])
            yield pa.record_batch(
                {
                    "idx": idx,
                    "val": val,
                    "prev_idx": prev_idx,
                    "next_idx": next_idx,
                    "block": block_id,
                }
            )

    schema = "idx bigint, val double, prev_idx bigint, next_idx bigint, block bigint"
    local_results = materialize(
        ranges.distribute(values).mapInArrow(search_blocks, schema)
    )
    is_unresolved = "prev_idx IS NULL OR next_idx IS NULL"
    unresolved = local_results.where(is_unresolved)
    maxima = (
        unresolved.groupBy("block")
        .agg(*named_columns(val="max(val)"))
        .toArrow()
        .sort_by("block")
    )
    block_ids = maxima["block"].to_numpy()
    block_maxima = maxima["val"].to_numpy()

    def find_target_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, block_rows):
            block_positions = np.searchsorted(block_ids, rows["block"].to_numpy())
            prev_block, next_block = _find_nearest_greater(
                block_ids, block_maxima, block_positions, rows["val"].to_numpy()
            )
            yield from rows.append_column("prev_block", prev_block).append_column(
                "next_block", next_block
            ).to_batches()

    # `sign` negates positions so that the search for the smallest later position can also use a maximum.
    stack_expr = """stack(4,
        1, if(prev_idx IS NULL, prev_block, NULL), false, 1, if(next_idx IS NULL, block, NULL), true,
        -1, if(next_idx IS NULL, next_block, NULL), false, -1, if(prev_idx IS NULL, block, NULL), true
    ) AS (sign, target, is_offer)"""
    routed = unresolved.mapInArrow(
        find_target_blocks, f"{schema}, prev_block bigint, next_block bigint"
    )
    queries_and_candidates = materialize(
        routed.selectExpr("idx", "val", stack_expr).where("target IS NOT NULL")
    )
    with_sort_key = queries_and_candidates.selectExpr("*", "0 - val AS depth")
    scanned = scan(
        with_sort_key,
        ["depth", "is_offer", "idx"],
        ["sign", "target"],
        best=Max("if(is_offer, sign * idx, NULL)"),
    )
    neighbour_cols = named_columns(
        prev_idx="if(sign = 1, best, NULL)", next_idx="if(sign = 1, NULL, -best)"
    )
    cross_block_results = scanned.where("NOT is_offer").select(
        "idx", "val", *neighbour_cols
    )
    merge_aggs = named_columns(
        val="first(val)", prev_idx="max(prev_idx)", next_idx="max(next_idx)"
    )
    resolved = (
        unresolved.drop("block")
        .union(cross_block_results)
        .groupBy("idx")
        .agg(*merge_aggs)
    )
    return local_results.where(f"NOT ({is_unresolved})").drop("block").union(resolved)


def _find_nearest_greater(
    ids: np.ndarray, values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> list[pa.Array]:
    """Return the IDs of the nearest values before and after each of `positions` that exceed its threshold."""
    before = _find_previous_greater(values, positions, thresholds)
    after = _find_previous_greater(
        values[::-1], len(values) - 1 - positions, thresholds
    )
    return [
        pa.array(ids[before], mask=before < 0),
        pa.array(ids[::-1][after], mask=after < 0),
    ]


def _find_previous_greater(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest value before each of `positions` that exceeds its threshold, or -1 if none does.

    Walks up a max segment tree to the nearest left subtree whose maximum exceeds the threshold, then descends it.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.maximum(levels[-1][:-1:2], levels[-1][1::2]))
    node = np.full(len(positions), -1)
    height = np.zeros(len(positions), int)
    for level, maxima in enumerate(levels):
        pending = np.flatnonzero((node < 0) & (positions >> level & 1 == 1))
        matched = pending[
            maxima[(positions[pending] >> level) - 1] > thresholds[pending]
        ]
        node[matched], height[matched] = (positions[matched] >> level) - 1, level
    for level in reversed(range(len(levels) - 1)):
        active = np.flatnonzero(height > level)
        node[active] = 2 * node[active] + (
            levels[level][2 * node[active] + 1] > thresholds[active]
        )
    return node
