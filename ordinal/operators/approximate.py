"""Approximate percentiles and ranks with bounded rank error, computed in one pass without shuffling the rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from ordinal.functions.numbers import exact_product
from ordinal.functions.sql import constant_array, quote, quote_all
from ordinal.plans.ordering import search_sorted
from ordinal.plans.sizing import MAX_PARTIAL_RESULTS


def approx_percentiles(
    seq: DataFrame, percentiles: Sequence[int] = range(1, 100), error: float = 0.001
) -> DataFrame:
    """For each percentile `p`, return one of the `n` values whose rank is within `error * n` of the exact rank."""
    sketch_expr = _approx_percentile_expr([p / 100 for p in percentiles], error / 2)
    valid_df = seq.where("val IS NOT NULL AND NOT isnan(val)").coalesce(
        MAX_PARTIAL_RESULTS
    )
    summary_df = valid_df.selectExpr("count(1) AS n", f"{sketch_expr} AS found")
    return summary_df.selectExpr("n", "posexplode(found) AS (place, val)").selectExpr(
        f"{constant_array(percentiles, 'int')}[place] AS p", "n", "val"
    )


def approx_rank_against(
    probes_df: DataFrame,
    base_df: DataFrame,
    probe_col: str = "val",
    error: float = 0.002,
) -> DataFrame:
    """Add `est_below`, each non-null probe's rank among the `n` non-null values of `base_df`, within `error * n`.

    `base_df` is reduced to a grid of evenly spaced quantiles whose size depends only on `error`.
    Half of the error budget covers the grid spacing, and the rest covers the quantile sketch.
    """
    n_steps = ceil(2 / error)
    grid_expr = _approx_percentile_expr(
        [step / n_steps for step in range(1, n_steps + 1)], error / 4
    )
    n, n_nan, quantiles = (
        base_df.coalesce(MAX_PARTIAL_RESULTS)
        .selectExpr("count(val)", "count_if(isnan(val))", grid_expr)
        .first()
    )
    n_valid = n - n_nan

    non_null_df = probes_df.where(f"{quote(probe_col)} IS NOT NULL").selectExpr(
        "*", f"double({quote(probe_col)}) AS _probe"
    )
    bucketed_df = search_sorted(
        non_null_df,
        "_probe",
        [json.dumps({"k0": float(value)}) for value in quantiles or ()],
        "_steps",
    )
    rank_expr = f"{exact_product('_steps', n_valid, n_steps)} div {n_steps}"
    return bucketed_df.selectExpr(
        *quote_all(probes_df.columns), f"{n}L AS n", f"{rank_expr} AS est_below"
    )


def _approx_percentile_expr(probabilities: Sequence[float], error: float) -> str:
    return f"percentile_approx(if(isnan(val), NULL, val), {constant_array(probabilities, 'double')}, {ceil(1 / error)})"
