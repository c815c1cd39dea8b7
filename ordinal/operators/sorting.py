"""Sorting and merging with explicit positions.

A merge is implemented as a sort by value, run and original position. The sort within each range detects
presorted runs automatically, and the result is correct even if an input run is not sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ordinal.functions.numbers import exact_product, normalize_negative_zero
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Position, Previous
from ordinal.operators.scan import Scan, cumulative_weights, scan
from ordinal.operators.sequence import to_sequence
from ordinal.plans.fanout import repeat_rows
from ordinal.plans.ordering import SortKey, desc
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.staging import materialize

_TOP_K_RANGES = 64


def sort_sequence(
    seq: DataFrame, by: Sequence[str] = (), *, descending: bool = False
) -> DataFrame:
    """Stable-sort by value, nulls last. `idx` is the new position and `src_idx` the original one."""
    return to_sequence(
        seq.withColumn("src_idx", col("idx")),
        [SortKey("val", descending), "src_idx"],
        by,
    )


def sort_values(seq: DataFrame, *, descending: bool = False) -> DataFrame:
    """Sort only the values, keeping duplicates. Uses a counting sort, so only distinct values are shuffled."""
    counts_df = cumulative_weights(seq, SortKey("val", descending), n="1").select(
        "val", "n", "n_through"
    )
    return repeat_rows(counts_df, "n", "copy").selectExpr(
        "n_through - n + copy AS idx", "val"
    )


def sort_distinct(seq: DataFrame, *, descending: bool = False) -> DataFrame:
    """Deduplicate and sort the values, assigning consecutive indices. Null counts as one value and sorts last."""
    distinct_df = materialize(
        seq.select(
            *named_columns(val=normalize_negative_zero(seq.schema["val"]))
        ).distinct()
    )
    return to_sequence(distinct_df, SortKey("val", descending)).select("idx", "val")


def merge_runs(
    runs: DataFrame, run_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge the sorted runs identified by `run_cols`. Ties are broken by run, then by original position."""
    return to_sequence(
        runs.withColumn("src_idx", col("idx")), ["val", *run_cols, "src_idx"], by
    )


def merge_sorted(*sequences: DataFrame) -> DataFrame:
    """Merge sorted sequences into one. `side` is the index of each element's source sequence."""
    tagged_dfs = (
        seq.withColumn("side", lit(side)) for side, seq in enumerate(sequences)
    )
    return merge_runs(reduce(DataFrame.unionByName, tagged_dfs), ["side"])


def audit_runs(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each run's row count, missing index count, and the count and first index of its out-of-order values."""
    # Comparing structs distinguishes a missing previous row from a null value, and sorts nulls last.
    sort_key = "named_struct('is_null', val IS NULL, 'val', val)"
    lagged_df = scan(
        runs, "idx", by, _before=Previous("val"), _was_null=Previous("val IS NULL")
    )
    is_descent = f"{sort_key} < named_struct('is_null', _was_null, 'val', _before)"
    return lagged_df.groupBy(*quote_all(by)).agg(
        *named_columns(
            n="count(1)",
            n_missing="coalesce(max(idx) + 1, 0) - count(1)",
            n_descents=f"count_if({is_descent})",
            first_descent_idx=f"min(if({is_descent}, idx, NULL))",
        )
    )


def top_k(seq: DataFrame, k: int | Fraction) -> DataFrame:
    """Return the k largest non-null elements with their 1-based rank in `place`. Ties are broken by position.

    A Fraction selects that proportion of the elements, rounded up. Only ranges that overlap the top k
    are shuffled, and each is ranked in its own task, so k may be as large as the table.
    """
    non_null_df = seq.where("val IS NOT NULL")
    ranges = plan_ranges(non_null_df, [desc("val"), "idx"], at_least=_TOP_K_RANGES)
    rank_scan = Scan(non_null_df, ranges, place=Position())
    *range_offsets, n_rows = (count or 0 for count in rank_scan.running("place"))
    if isinstance(k, Fraction):
        k = ceil(k * n_rows)
    candidates_df = rank_scan.apply(
        ranges.distribute(non_null_df, first=max(1, bisect_left(range_offsets, k)))
    )
    return (
        candidates_df.where(f"place < {k:d}")
        .withColumn("place", expr("place + 1"))
        .drop(RANGE)
    )


def equi_depth_buckets(seq: DataFrame, n_buckets: int) -> DataFrame:
    """Assign each non-null element a `bucket_no` by value, so that bucket sizes differ by at most one."""
    non_null_df = seq.where("val IS NOT NULL")
    rank_scan = Scan(
        non_null_df, plan_ranges(non_null_df, ["val", "idx"]), _rank=Position()
    )
    n_rows = rank_scan.total("_rank") or 1
    bucket_expr = f"int({exact_product('_rank', n_buckets, n_rows)} div {n_rows})"
    return rank_scan.apply(non_null_df).selectExpr(
        *quote_all(seq.columns), f"{bucket_expr} AS bucket_no"
    )
