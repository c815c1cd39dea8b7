"""Precomputed indexes and statistics over a sequence. A rerun overwrites previous or partial output."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from ordinal.operators.autocorrelation import autocorrelation
from ordinal.operators.suffixes import suffix_array
from ordinal.operators.wavelet import range_statistics
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.staging import store_table


def write_range_statistics(
    seq: DataFrame, lookups: DataFrame, output: str
) -> DataFrame:
    """Write `n`, `min_val`, the lower `median_val`, `max_val` and `n_below` for each lookup to `output/statistics`."""
    quantiles = {
        "min_val": Fraction(0),
        "median_val": Fraction(1, 2),
        "max_val": Fraction(1),
    }
    return store_table(
        range_statistics(seq, lookups, **quantiles), output, "statistics"
    )


def write_suffix_array(seq: DataFrame, output: str) -> DataFrame:
    """Write `idx, src_idx, n_shared` for every suffix to `output/suffixes`. File name order matches sort order."""
    suffixes = suffix_array(seq)
    return store_table(
        plan_ranges(suffixes, "idx").distribute(suffixes).drop(RANGE),
        output,
        "suffixes",
    )


def write_autocorrelation(seq: DataFrame, output: str) -> DataFrame:
    """Write the autocorrelation (`acf`) at every `lag` to `output/correlations`."""
    return store_table(autocorrelation(seq), output, "correlations")
