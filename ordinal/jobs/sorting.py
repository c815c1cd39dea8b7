"""Jobs that write sorted sequences, and k-th value selection validated against its input."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.jobs.checks import find_first_invalid_position
from ordinal.jobs.errors import ValidationError
from ordinal.operators.selection import Distribution, resolve_rank
from ordinal.operators.sorting import equi_depth_buckets, sort_distinct, sort_sequence
from ordinal.plans.staging import store_table


def stable_sort(seq: DataFrame, output: str) -> DataFrame:
    """Overwrite `output/sorted` with the sorted rows `idx, src_idx, val`. File name order matches sort order."""
    return store_table(
        sort_sequence(seq).select("idx", "src_idx", "val"), output, "sorted"
    )


def distinct_sort(seq: DataFrame, output: str) -> DataFrame:
    """Overwrite `output/distinct` with the distinct values in ascending order, then validate the written table."""
    written_df = store_table(sort_distinct(seq), output, "distinct")
    validate_distinct_sort(written_df, seq)
    return written_df


def validate_distinct_sort(result_df: DataFrame, seq: DataFrame) -> None:
    """Raise ValidationError unless `result_df` has no gaps, strictly increases and has exactly the values of `seq`."""
    invalid_position = find_first_invalid_position(
        result_df, "val", "idx = 0 OR coalesce(val > before, before IS NOT NULL)"
    )
    if invalid_position is not None:
        raise ValidationError(
            f"a gap, a repeat or a value out of order at position {invalid_position}"
        )
    combined_df = result_df.selectExpr("val", "true AS is_placed").union(
        seq.selectExpr("val", "false")
    )
    comparison_df = combined_df.groupBy("val").agg(
        *named_columns(is_on_one_side="min(is_placed) = max(is_placed)")
    )
    n_unmatched = comparison_df.where("is_on_one_side").count()
    if n_unmatched:
        raise ValidationError(f"{n_unmatched} values are missing or foreign")


def write_buckets(seq: DataFrame, n_buckets: int, output: str) -> DataFrame:
    """Store equally large buckets by value as the folders `output/buckets/bucket_no=<n>`. A rerun replaces them."""
    buckets_df = equi_depth_buckets(seq.select("idx", "val"), n_buckets)
    return store_table(buckets_df, output, "buckets", folders=["bucket_no"])


def select_and_validate_kth(
    seq: DataFrame, k: int | Fraction = Fraction(1, 2)
) -> DataFrame:
    """Select the k-th smallest value (the lower median by default) and validate its rank against the full input.

    Returns one row with `n`, `k`, `val`, `n_below` and `n_equal`. Evaluating it fails unless the counts
    confirm the rank. Raises ValueError if k is outside [1, n].
    """
    distribution = Distribution(seq.where("val IS NOT NULL"))
    k = resolve_rank(k, distribution.total)
    is_valid_rank = (
        f"in_all = {distribution.total} AND below < {k} AND {k} <= below + equal"
    )
    validated_val = (
        f"if({is_valid_rank}, val, raise_error('the value has another rank'))"
    )
    return distribution.recount(k).select(
        *named_columns(
            n="in_all", k=f"{k}L", val=validated_val, n_below="below", n_equal="equal"
        )
    )
