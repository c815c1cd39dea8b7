"""Exact rank-based statistics that are robust to heavy tails."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import exact_product, is_finite
from ordinal.functions.sql import double
from ordinal.operators.ranking import Ranking
from ordinal.operators.scan import cumulative_weights
from ordinal.operators.selection import Distribution, median
from ordinal.operators.sequence import zip_sequences
from ordinal.plans.lookback import (
    IS_OWN,
    TASK,
    distribute_with_lookback,
    plan_fine_ranges,
)
from ordinal.plans.pieces import pieces
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import materialize


def robust_outliers(seq: DataFrame, threshold: float = 5) -> DataFrame:
    """Return the finite elements more than `threshold` median absolute deviations (`mad`) from `median_val`."""
    finite_df = seq.where(is_finite("val"))
    median_val = double(median(finite_df) or 0)
    deviation = f"abs(val - {median_val})"
    mad = double(median(finite_df.selectExpr(f"{deviation} AS val")) or 0)
    outliers_df = finite_df.where(f"{deviation} > {double(threshold)} * {mad}")
    return outliers_df.selectExpr("*", f"{median_val} AS median_val", f"{mad} AS mad")


def trimmed_mean(
    seq: DataFrame, trim_fraction: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Compute the trimmed and winsorized means of the `n` finite values, with `trim_fraction` in each tail.

    `trimmed_mean` excludes the tails, and `clamped_mean` clamps them to `low_val` and `high_val`, the
    smallest and largest retained values.
    """
    if not 0 <= trim_fraction < Fraction(1, 2):
        raise ValueError(
            f"the share cut at each end must be under one half, not {trim_fraction}"
        )
    finite_df = seq.where(is_finite("val"))
    distribution = Distribution(finite_df, n_targets=2)
    n = distribution.total
    n_trimmed = floor(trim_fraction * distribution.total)
    if n == 0:
        null_columns = (
            f"double(NULL) AS {name}"
            for name in ("low_val", "high_val", "trimmed_mean", "clamped_mean")
        )
        return finite_df.selectExpr("count(1) AS n", *null_columns)

    low, high = sorted(
        distribution.locate({0: n_trimmed + 1, 1: n - n_trimmed}).collect()
    )
    n_low = low.weight_through
    n_high = n - max(n_low, high.weight_through - high.weight)

    def build_mean_expr(n_excluded: int) -> str:
        # Divide before summing to avoid overflow on very large values.
        n_included = n - 2 * n_excluded
        boundary_term = low.val * ((n_low - n_excluded) / n_included) + high.val * (
            (n_high - n_excluded) / n_included
        )
        is_interior = f"val > {double(low.val)} AND val < {double(high.val)}"
        return f"sum(if({is_interior}, val / {n_included}, 0)) + {double(low.val if low.val == high.val else boundary_term)}"

    return finite_df.selectExpr(
        "count(1) AS n",
        f"{double(low.val)} AS low_val",
        f"{double(high.val)} AS high_val",
        f"{build_mean_expr(n_trimmed)} AS trimmed_mean",
        f"{build_mean_expr(0)} AS clamped_mean",
    )


def moving_median(seq: DataFrame, width: int) -> DataFrame:
    """Compute `moving_median`, the lower median of each finite element and the `width - 1` finite elements before it.

    A window function would re-sort every frame. Instead, each task maintains one sorted sliding window
    and processes its rows in bounded chunks.
    """
    if width < 1:
        raise ValueError(f"the width must be at least 1, not {width}")
    finite_df = seq.where(is_finite("val")).selectExpr("idx", "double(val) AS val")
    ranges = plan_fine_ranges(finite_df)
    range_sizes = [
        summary.n if summary else 0
        for summary in ranges.summarise(finite_df, n="count(1)")
    ]
    chunk_size = max(width, rows_per_task(seq.sparkSession))

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty(0)
        for chunk in pieces(batches, chunk_size):
            buffer = np.concatenate(
                [buffer[max(0, len(buffer) - width + 1) :], chunk["val"].to_numpy()]
            )
            medians = (
                pd.Series(buffer)
                .rolling(width, min_periods=1)
                .quantile(0.5, interpolation="lower")
            )
            chunk = chunk.append_column(
                "moving_median", pa.array(medians.to_numpy()[-len(chunk) :])
            )
            yield from chunk.filter(chunk[IS_OWN]).drop_columns(IS_OWN).to_batches()

    partitioned_df = distribute_with_lookback(
        finite_df, ranges, range_sizes, width - 1
    ).drop(TASK)
    return partitioned_df.mapInArrow(
        compute_medians, "idx bigint, val double, moving_median double"
    )


def rank_correlation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute Spearman's `rho` over the `n` positions where both sequences are non-null. Ties get their mean rank."""
    pairs_df = materialize(
        zip_sequences(left, right, ("x", "y")).where("x IS NOT NULL AND y IS NOT NULL")
    )
    ranked_df = pairs_df
    for column, other_column in (("x", "y"), ("y", "x")):
        ranking = Ranking(pairs_df, column)
        # Twice the deviation from the mean rank is an integer, and centres the products below.
        centred_rank = f"double(n_below + n_through - {ranking.n_rows})"
        ranked_df = ranking.apply(ranked_df).selectExpr(
            "idx", other_column, f"{centred_rank} AS {column}"
        )
    rho = "try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))"
    return ranked_df.selectExpr(
        "count(1) AS n", f"if(abs({rho}) > 1, sign({rho}), {rho}) AS rho"
    )


def distribution_drift(seq: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance `max_gap` between the first and second half of the non-null values.

    `at_val` is the smallest value at which that distance is reached.
    """
    non_null_df = seq.where("val IS NOT NULL")
    positions = Distribution(non_null_df, "idx")
    n_early = positions.total // 2
    n_late = positions.total - n_early
    split_idx = max(
        (row.idx for row in positions.locate({0: n_early}).collect()), default=-1
    )

    counts_df = cumulative_weights(
        non_null_df,
        "val",
        early=f"int(idx <= {split_idx})",
        late=f"int(idx > {split_idx})",
    )
    # Use a common denominator so that the CDF differences compare exactly.
    gap_expr = f"abs({exact_product('early_through', n_late, n_early)} - {exact_product('late_through', n_early, n_late)})"
    max_gap_df = counts_df.selectExpr(f"min(struct(-{gap_expr} AS gap, val)) AS widest")
    return max_gap_df.selectExpr(
        f"{n_early}L AS n_early",
        f"{n_late}L AS n_late",
        f"try_divide(double(-widest.gap), {double(n_early * n_late)}) AS max_gap",
        f"if({n_early} = 0, NULL, widest.val) AS at_val",
    )
