"""Gram and covariance matrices of a tall matrix, with a sampling-based approximation of the Gram matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.sql import double, pushdown_barrier, named_columns
from ordinal.operators.sparse import filter_complete_rows

_PARTIAL_MOMENTS_SCHEMA = "col_a int, col_b int, n bigint, mean_a double, mean_b double, gram double, scatter double"
_FAILURE_PROBABILITY = 1e-9


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (sums of products of deviations from the means)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray


def column_moments(rows: DataFrame, width: int) -> DataFrame:
    """Compute `n`, `mean_a`, the `gram` sum and the centred `scatter` sum per column pair. Rows must be complete.

    Each task centres its rows on its own means, so a large offset does not lose precision. The partial
    aggregates are merged as in Chan, Golub and LeVeque, "Updating Formulae and a Pairwise Algorithm for
    Computing Sample Variances" (1979).
    """
    pair_window = "OVER (PARTITION BY col_a, col_b)"
    partial_moments = _compute_partial_moments(rows, width).selectExpr(
        "*",
        *(
            f"sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS centre_{side}"
            for side in "ab"
        ),
    )
    scatter_expr = "sum(scatter + n * ((mean_a - centre_a) * (mean_b - centre_b)))"
    return partial_moments.groupBy("col_a", "col_b").agg(
        *named_columns(
            n="sum(n)", mean_a="max(centre_a)", gram="sum(gram)", scatter=scatter_expr
        )
    )


def collect_moments(rows: DataFrame, width: int) -> Moments:
    """Collect the moments of the complete rows to the driver, as arrays whose size depends only on `width`."""
    n = 0
    mean = np.zeros(width)
    scatter = np.zeros((width, width))
    for cell in column_moments(filter_complete_rows(rows, width), width).collect():
        n, mean[cell.col_a], scatter[cell.col_a, cell.col_b] = (
            cell.n,
            cell.mean_a,
            cell.scatter,
        )
    return Moments(n, mean, scatter)


def covariance_matrix(rows: DataFrame, width: int) -> DataFrame:
    """Return the `gram` sum and sample `covariance` per column pair. Empty if fewer than two rows are complete."""
    moments = column_moments(filter_complete_rows(rows, width), width).where("n >= 2")
    return moments.selectExpr(
        "col_a", "col_b", "gram", "scatter / (n - 1) AS covariance"
    )


def approx_gram_matrix(
    rows: DataFrame, width: int, error: float = 0.05, seed: int = 0
) -> DataFrame:
    """Estimate each Gram cell G[a, b] to within `error * sqrt(G[a, a] * G[b, b])`, with the complete row count `n`.

    Uses importance sampling so that a few very large rows cannot be missed: each row is sampled in proportion
    to its largest share of any column's sum of squares, then rescaled to keep the estimate unbiased. The sample
    size follows from Bernstein's inequality and does not grow with the table. Sampling hashes the row index `i`.
    This takes two passes, so the exact `covariance_matrix` is cheaper for a narrow matrix.
    """
    complete_rows = filter_complete_rows(rows, width)
    n, *sum_squares = complete_rows.selectExpr(
        "count(1)", *(f"sum(vals[{c}] * vals[{c}])" for c in range(width))
    ).first()
    oversampling = (
        (2 + 2 * error / 3) * log(2 * width**2 / _FAILURE_PROBABILITY) / error**2
    )
    magnitudes = ", ".join(
        f"abs(get(vals, {c})) * {double((total or 1) ** -0.5)}"
        for c, total in enumerate(sum_squares)
    )
    sample_prob = f"least(1, {double(oversampling)} * pow(greatest({magnitudes}, {double(max(n, 1) ** -0.5)}), 2))"
    uniform_hash = f"shiftrightunsigned(xxhash64({seed:d}L, i), 11) / {double(2**53)}"
    sample = complete_rows.selectExpr(
        "i", "vals", f"{pushdown_barrier(sample_prob)} AS chance"
    ).where(f"{uniform_hash} < chance")
    scaled = sample.selectExpr("transform(vals, x -> x / sqrt(chance)) AS vals")
    return (
        _compute_partial_moments(scaled, width)
        .groupBy("col_a", "col_b")
        .agg(*named_columns(n=f"{n}L", est_gram="sum(gram)"))
    )


def _compute_partial_moments(rows: DataFrame, width: int) -> DataFrame:
    return rows.selectExpr("CAST(vals AS array<double>) AS vals").mapInArrow(
        partial(_aggregate_partition_moments, width=width), _PARTIAL_MOMENTS_SCHEMA
    )


def _aggregate_partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    n = 0
    mean = np.zeros(width)
    gram = np.zeros((width, width))
    scatter = np.zeros((width, width))
    for batch in filter(len, batches):
        block = batch["vals"].flatten().to_numpy().reshape(-1, width)
        block_mean = block.mean(axis=0)
        n_total = n + len(block)
        centred = block - block_mean
        mean_delta = block_mean - mean
        gram += block.T @ block
        scatter += centred.T @ centred + np.outer(mean_delta, mean_delta) * (
            n * len(block) / n_total
        )
        n = n_total
        mean = mean + mean_delta * (len(block) / n_total)
    if n:
        col_a, col_b = np.indices((width, width), dtype=np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "col_a": col_a,
                "col_b": col_b,
                "n": np.full(len(col_a), n),
                "mean_a": mean[col_a],
                "mean_b": mean[col_b],
                "gram": gram.ravel(),
                "scatter": scatter.ravel(),
            }
        )
