"""Count the inversions (out-of-order pairs) of a sequence without enumerating pairs.

Elements are ranked by value, and the ranks are split into *bands* that each fit in one task. An inversion
within a band is counted by that band's task. Any other inversion is counted at the most significant digit,
in a fixed base, at which its two band numbers differ. For each digit, the elements that share all higher
digits are sorted by position and split into *segments* (the `stretch` column). The pair then lies either

* within one segment, where that segment's task counts it, or
* across two segments, where it is derived from the per-segment digit histograms.

No task holds more than one band or segment, and the intermediate row count is linear in the input size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import WIDE_INTEGER_TYPE, checked_bigint
from ordinal.operators.aggregates import Position
from ordinal.operators.scan import Scan
from ordinal.plans.pieces import pieces
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import materialize

BASE = 4_096


def count_inversions(seq: DataFrame) -> DataFrame:
    """Return one row with the count `n` of non-null values, and their `n_inversions` and `n_tied_pairs`."""
    values = seq.where("val IS NOT NULL").select("idx", "val")
    rank_scan = Scan(values, plan_ranges(values, ["val", "idx"]), rank=Position())
    n_rows = rank_scan.total("rank") or 1
    band_size = min(
        rows_per_task(seq.sparkSession), ceil(n_rows / rank_scan.ranges.count)
    )
    ranked = materialize(rank_scan.apply(values).select("idx", "rank"))

    bands = ranked.selectExpr("*", f"rank div {band_size} AS band")
    counts = bands.groupBy("band").applyInArrow(_count_band_inversions, "pairs bigint")
    n_bands, place_value = ceil(n_rows / band_size), 1
    while place_value < n_bands:
        digits = bands.selectExpr(
            f"band div {place_value * BASE} AS prefix",
            "idx",
            f"band div {place_value} % {BASE} AS digit",
        )
        preceding_window = "PARTITION BY prefix, digit ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        cross_segment_pairs = f"CAST(n AS {WIDE_INTEGER_TYPE}) * coalesce(sum(n_greater) OVER ({preceding_window}), 0)"
        counts = counts.union(
            digit_grid(digits, min(BASE, ceil(n_bands / place_value))).selectExpr(
                f"pairs + {cross_segment_pairs}"
            )
        )
        place_value *= BASE

    value_counts = values.groupBy("val").count().selectExpr("count AS copies")
    tied_pairs = f"sum(if(copies > 1, CAST(copies AS {WIDE_INTEGER_TYPE}) * (copies - 1), NULL)) / 2"
    return value_counts.unionByName(counts, allowMissingColumns=True).selectExpr(
        "coalesce(sum(copies), 0) AS n",
        f"coalesce({checked_bigint('sum(pairs)')}, 0) AS n_inversions",
        f"coalesce({checked_bigint(tied_pairs)}, 0) AS n_tied_pairs",
    )


def digit_grid(digits: DataFrame, n_digits: int) -> DataFrame:
    """Count the elements with an equal (`n`) and a greater (`n_greater`) digit per `prefix`, `stretch` and `digit`.

    `stretch` identifies a segment by its first position. The row for digit 0 holds the number of inversions
    within the segment in `pairs`.
    """
    sorted_digits = (
        plan_ranges(digits, ["prefix", "idx"])
        .distribute(digits)
        .sortWithinPartitions("prefix", "idx")
    )
    count_partition = partial(
        _count_segment_inversions,
        n_rows=rows_per_task(digits.sparkSession),
        n_digits=n_digits,
    )
    schema = "prefix bigint, stretch bigint, digit bigint, n bigint, n_greater bigint, pairs bigint"
    return sorted_digits.selectExpr("prefix", "bigint(idx) AS idx", "digit").mapInArrow(
        count_partition, schema
    )


def _count_band_inversions(rows: pa.Table) -> pa.Table:
    ranks = rows["rank"].to_numpy()[np.argsort(rows["idx"].to_numpy())]
    return pa.table({"pairs": [_inversions(ranks - ranks.min())]})


def _count_segment_inversions(
    batches: Iterator[pa.RecordBatch], n_rows: int, n_digits: int
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, n_rows):
        rows = np.column_stack([column.to_numpy() for column in chunk.columns])
        for segment in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
            prefix, idx, digit = segment.T
            digit_counts = np.bincount(digit, minlength=n_digits)
            pairs = np.zeros_like(digit_counts)
            pairs[0] = _inversions(np.argsort(digit, kind="stable"))
            yield pa.record_batch(
                {
                    "prefix": np.full(n_digits, prefix[0]),
                    "stretch": np.full(n_digits, idx[0]),
                    "digit": np.arange(n_digits),
                    "n": digit_counts,
                    "n_greater": len(digit) - digit_counts.cumsum(),
                    "pairs": pairs,
                }
            )


def _inversions(permutation: np.ndarray) -> int:
    """Count the inversions of a permutation, each at the most significant bit in which its two values differ."""
    n_bits = (len(permutation) - 1).bit_length()
    values = np.arange(1 << n_bits, dtype=np.int32)
    values[: len(permutation)] = permutation
    total = 0
    for half in (1 << bit for bit in reversed(range(n_bits))):
        # Values that share all higher bits now form blocks of 2 * half, each still in its original order.
        # A low value's offset in its block, minus its rank among the low values, counts the high values before it.
        is_high = values & half > 0
        low = np.flatnonzero(~is_high)
        high = np.flatnonzero(is_high)
        total += int((low & (2 * half - 1)).sum()) - len(low) * (half - 1) // 2
        values = np.concatenate([values[low], values[high]])
    return total
