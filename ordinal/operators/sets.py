"""Intersections and differences, as exact multiset operations or as cardinality estimates from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.numbers import normalize_negative_zero
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Position
from ordinal.operators.scan import scan
from ordinal.plans.staging import materialize


def reconcile_runs(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match the m-th occurrence of each value on `side` 0 with its m-th occurrence on side 1, ordered by position.

    Returns one row per matched pair or unmatched element. `found_in` is both, left or right, `idx` is the position in
    value order within that category, and `left_idx` and `right_idx` are the source positions. Matching is null-safe,
    and the runs need not be sorted. Unlike `INTERSECT ALL`, this preserves positions and spreads skewed values over
    many tasks.
    """
    group_cols = quote_all(by)
    values = runs.select(
        *group_cols,
        "side",
        "idx",
        *named_columns(val=normalize_negative_zero(runs.schema["val"])),
    )
    pairs = (
        scan(values, "idx", [*by, "val", "side"], _copy=Position())
        .groupBy(*group_cols, "val", "_copy")
        .agg(
            *named_columns(
                left_idx="max(if(side = 0, idx, NULL))",
                right_idx="max(if(side = 1, idx, NULL))",
            )
        )
        .selectExpr(
            "*",
            "if(left_idx IS NULL, 'right', if(right_idx IS NULL, 'left', 'both')) AS found_in",
        )
    )
    indexed = scan(
        materialize(pairs), ["val", "_copy"], [*by, "found_in"], idx=Position()
    )
    return indexed.select(
        *group_cols, "found_in", "idx", "val", "left_idx", "right_idx"
    )


def value_sketches(
    df: DataFrame, by: Sequence[str] = (), precision: int = 12
) -> DataFrame:
    """Build a theta `sketch` of each group's distinct non-null values (Dasgupta, Lang, Rhodes and Thaler, 2016).

    A sketch retains about `2**precision` hashes regardless of cardinality, and is built map-side before the shuffle.
    """
    return df.groupBy(*quote_all(by)).agg(
        *named_columns(sketch=f"theta_sketch_agg(val, {precision:d})")
    )


def sketch_overlap(
    left: DataFrame, right: DataFrame, by: Sequence[str] = (), precision: int = 12
) -> DataFrame:
    """Estimate `n_both`, `n_left_only`, `n_right_only` and `jaccard` per group from two `value_sketches` tables.

    Sketches are merged within each group, so stored sketches can be compared at any coarser grain. A missing group is
    treated as empty, and `jaccard` is null for two empty sets. Counts are exact for sets of up to `2**precision`
    values. Beyond that, their standard error is at most about `2**(-precision / 2)` of the union's size.
    """
    group_cols = quote_all(by)
    combined = left.selectExpr(*group_cols, "sketch", "0 AS side").union(
        right.selectExpr(*group_cols, "sketch", "1")
    )
    merge_exprs = {
        name: f"theta_union_agg(if(side = {i}, sketch, NULL), {precision:d})"
        for i, name in enumerate("ab")
    }
    set_ops = {
        "n_both": "intersection(a, b)",
        "n_left_only": "difference(a, b)",
        "n_right_only": "difference(b, a)",
    }
    return (
        combined.groupBy(*group_cols)
        .agg(*named_columns(**merge_exprs))
        .selectExpr(
            *group_cols,
            *(
                f"theta_sketch_estimate(theta_{op}) AS {name}"
                for name, op in set_ops.items()
            ),
        )
        .selectExpr(
            "*", "try_divide(n_both, n_both + n_left_only + n_right_only) AS jaccard"
        )
    )
