"""Non-negative factorization of a sparse matrix using alternating non-negative least squares.

The loss covers every cell, treating missing cells as zero, but only stored cells are read: with one
factor fixed, each row of the other depends only on that row of a sparse product and a rank-by-rank Gram
matrix (Kim and Park, "Nonnegative Matrix Factorization Based on Alternating Nonnegativity Constrained
Least Squares and Active Set Method", 2008). Both factors stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.operators.matrix import transpose
from ordinal.operators.sparse import (
    CachedMatrix,
    resident,
    sum_entries,
    weighted_row_sum,
)
from ordinal.plans.sessions import bind_to_session
from ordinal.plans.staging import LoopStages, materialize_with

# Coordinate descent stops when a sweep improves a row by less than this fraction of its explained sum of squares.
_SWEEP_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Factorization:
    """Two factors with columns `i, vals`. The dot product of `left` row i and `right` row j estimates cell (i, j)."""

    left: DataFrame
    right: DataFrame
    relative_error: float
    n_iterations: int


@dataclass(frozen=True)
class _Factor:
    rows: DataFrame
    gram: np.ndarray
    overlap: float


def factorize(
    entries: DataFrame,
    rank: int,
    max_iterations: int = 1_001,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Factorization:
    """Factorize the matrix of positive entries, stopping when the relative error improves by less than `tolerance`.

    The relative error is the Frobenius norm of the residual divided by that of the matrix. It starts below 1
    and never increases, so the default `max_iterations` is never reached. Reaching a lower limit raises RuntimeError.
    """
    if rank < 1 or max_iterations < 1:
        raise ValueError("the rank and the number of iterations must be at least 1")
    cells, metrics = materialize_with(
        sum_entries(entries.where("v > 0")), energy="coalesce(sum(v * v), 0)"
    )
    squared_norm = metrics["energy"]
    error = inf
    stages = LoopStages(keep=2)

    with resident(cells) as matrix, resident(transpose(cells)) as transposed:
        random_exprs = (
            f"pmod(xxhash64({seed:d}L, {c}, j), 1000) / 1000 + 0.001D"
            for c in range(rank)
        )
        initial = (
            matrix.cells.select("j")
            .distinct()
            .selectExpr("j AS i", f"array({', '.join(random_exprs)}) AS vals")
        )
        right = _materialize_factor(
            initial.selectExpr("*", "0D AS overlap"), rank, stages
        )
        for iteration in range(1, max_iterations + 1):
            left = _solve_factor(matrix, right, stages)
            right = _solve_factor(transposed, left, stages)
            squared_error = max(
                0.0,
                squared_norm
                - 2 * right.overlap
                + float(np.sum(left.gram * right.gram)),
            )
            prev_error, error = error, sqrt(squared_error / (squared_norm or 1))
            if prev_error - error < tolerance:
                factors = (
                    bind_to_session(entries.sparkSession, factor.rows)
                    for factor in (left, right)
                )
                return Factorization(*factors, error, iteration)
    raise RuntimeError(
        f"the factorization did not converge in {max_iterations} iterations"
    )


def _solve_factor(
    matrix: CachedMatrix, fixed_factor: _Factor, stages: LoopStages
) -> _Factor:
    rank = len(fixed_factor.gram)
    products = matrix.times(fixed_factor.rows, vals=weighted_row_sum(rank))
    solve = partial(_solve_rows, gram=fixed_factor.gram)
    return _materialize_factor(
        products.mapInArrow(solve, "i bigint, vals array<double>, overlap double"),
        rank,
        stages,
    )


def _materialize_factor(rows: DataFrame, rank: int, stages: LoopStages) -> _Factor:
    """Materialize a factor, computing its Gram matrix and `overlap` (inner product with the data) in the same pass."""
    upper_indices = np.triu_indices(rank)
    gram_exprs = ", ".join(
        f"coalesce(sum(vals[{a}] * vals[{b}]), 0)" for a, b in zip(*upper_indices)
    )
    staged, metrics = stages.materialize_with(
        rows, gram=f"array({gram_exprs})", overlap="coalesce(sum(overlap), 0)"
    )
    gram = np.zeros((rank, rank))
    gram[upper_indices] = gram.T[upper_indices] = metrics["gram"]
    return _Factor(staged.select("i", "vals"), gram, metrics["overlap"])


def _solve_rows(
    batches: Iterator[pa.RecordBatch], gram: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Solve non-negative least squares per row by coordinate descent from the clipped unconstrained solution."""
    rank = len(gram)
    gram_pinv = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    for batch in batches:
        products = batch["vals"].flatten().to_numpy().reshape(-1, rank)
        rows = np.maximum(products @ gram_pinv, 0)
        unconverged = np.arange(len(rows))
        while len(unconverged):
            active_rows = rows[unconverged]
            rhs = products[unconverged]
            improvement = np.zeros(len(unconverged))
            for c in np.flatnonzero(gram.diagonal()):
                step = np.maximum(
                    (rhs[:, c] - active_rows @ gram[c]) / gram[c, c], -active_rows[:, c]
                )
                active_rows[:, c] += step
                improvement += gram[c, c] * step**2
            rows[unconverged] = active_rows
            unconverged = unconverged[
                improvement > _SWEEP_TOLERANCE * np.sum(active_rows * rhs, axis=1)
            ]
        vals = pa.FixedSizeListArray.from_arrays(rows.ravel(), rank).cast(
            pa.list_(pa.float64())
        )
        yield pa.record_batch(
            {"i": batch["i"], "vals": vals, "overlap": np.sum(rows * products, axis=1)}
        )
