"""Truncated singular value decomposition (SVD) of a sparse matrix S that is large in both dimensions.

The right singular vectors are the leading eigenvectors of S^T S, which is never formed. They are computed by a block
Davidson method with locally optimal restarts (Stathopoulos, 2007): each iteration extracts the Ritz vectors of the
search subspace and expands it with the residuals of those that have not converged. Only the new columns are multiplied,
shuffled and written. All vectors stay distributed; only the small R factors of their QR decompositions are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.sql import double, named_columns
from ordinal.operators.sparse import sparse_dense_product, sum_entries
from ordinal.operators.strips import (
    StripMatrix,
    StagedVectors,
    align_partitions,
    piece_to_block,
    in_strips,
    map_pieces,
)
from ordinal.operators.tall import block_to_lists, tall_qr, triangular_factor
from ordinal.plans.packed import unpack_rows
from ordinal.plans.sessions import bind_to_session
from ordinal.plans.staging import cached, materialize, materialize_with

# Vectors tracked beyond those requested, so that clustered singular values do not slow convergence.
_EXTRA_VECTORS = 14
# Number of extra vectors that get their own search directions. The rest are the next-best Ritz vectors.
_EXTRA_DIRECTIONS = 2
# Restart when the search subspace exceeds this many columns per vector.
_COLUMNS_PER_VECTOR = 6
# New directions whose linearly independent component is below this threshold are mostly rounding error.
_INDEPENDENCE_TOLERANCE = 1e-6
# A column that is a linear combination of the others to within this relative tolerance is not stored.
_ROUNDING_TOLERANCE = 1e-13
# A small random perturbation keeps the left vectors well defined for zero singular values.
_NOISE_LEVEL = 1e-9


@dataclass(frozen=True)
class TruncatedSvd:
    """Singular `values` in descending order, and `left` and `right` vectors with one `i, vals` row per index."""

    values: np.ndarray
    left: DataFrame
    right: DataFrame

    def worst_residual(self, entries: DataFrame) -> float:
        """Return the maximum norm of all S r - sigma l and S^T l - sigma r, relative to the largest singular value."""
        n = len(self.values)
        sigma_max = self.values[0] or 1.0
        norms = []
        for matrix, source, target in (
            (entries, self.right, self.left),
            (_transpose(entries), self.left, self.right),
        ):
            joined = target.join(
                sparse_dense_product(matrix, source, n).toDF("i", "product"),
                "i",
                "left",
            )
            residuals = (
                f"coalesce(product[{c}], 0) - {double(value)} * vals[{c}]"
                for c, value in enumerate(self.values)
            )
            norms += joined.selectExpr(
                *(
                    f"sqrt(sum(pow(({expr}) / {double(sigma_max)}, 2)))"
                    for expr in residuals
                )
            ).first()
        return float(np.max(norms))


def truncated_svd(
    entries: DataFrame,
    n_components: int,
    tolerance: float = 2e-5,
    max_iterations: int = 200,
    seed: int = 0,
) -> TruncatedSvd:
    """Compute up to `n_components` leading singular values and their vectors.

    The matrix is treated as square, over all indices that have a finite entry in their row or column. Iteration
    stops when all residuals, relative to the largest singular value, are within `tolerance`. Raises RuntimeError
    if that takes more than `max_iterations` iterations.
    """
    if n_components < 1:
        raise ValueError(f"there must be at least one component, not {n_components}")
    cells, cell_metrics = materialize_with(
        sum_entries(entries.selectExpr("i", "j", "double(v) AS v")), scale="max(abs(v))"
    )
    indices, index_metrics = materialize_with(
        cells.selectExpr("stack(2, i, j) AS i").distinct(), n="count(1)"
    )
    n, width = (
        min(requested, index_metrics["n"])
        for requested in (n_components, n_components + _EXTRA_DIRECTIONS)
    )
    if not n:
        return TruncatedSvd(np.empty(0), *[_add_random_vectors(indices, 1, seed)] * 2)

    # Scale the cells to a magnitude of at most 1 so that squaring cannot overflow.
    cells = cells.selectExpr(
        "i", "j", f"v / {double(cell_metrics['scale'] or 1.0)} AS v"
    )
    with in_strips(cells, indices, n + _EXTRA_VECTORS) as matrix:
        # float32 halves the data moved. Fall back to float64 if the values are too far apart to reach the tolerance.
        for dtype in (np.float32, np.float64):
            initial = matrix.pack(_add_random_vectors(indices, width, seed), dtype)
            vectors = _leading_eigenvectors(
                matrix,
                initial,
                _SearchSubspace(n, width, tolerance, dtype),
                max_iterations,
            )
            if vectors is not None:
                break
        else:
            raise RuntimeError(
                f"the singular vectors have not converged: doubles cannot reach {tolerance}"
            )
        right = materialize(
            bind_to_session(entries.sparkSession, matrix.unpack(vectors))
        )
        images = bind_to_session(
            entries.sparkSession,
            matrix.unpack(align_partitions(matrix.times(vectors, np.asarray))),
        )
        norm_exprs = {f"length{c}": f"sqrt(sum(pow(vals[{c}], 2)))" for c in range(n)}
        images, norms = materialize_with(images, **norm_exprs)
    values = np.minimum.accumulate([norms[name] for name in norm_exprs])
    noise_scale = double(
        _NOISE_LEVEL * (values[0] or 1.0) / np.sqrt(index_metrics["n"])
    )
    perturbed_expr = f"array({', '.join(f'{noise_scale} * vals[{c}] + image[{c}]' for c in range(n))}) AS vals"
    left, _ = tall_qr(
        _add_random_vectors(images.toDF("i", "image"), n, seed + 1).selectExpr(
            "i", perturbed_expr
        ),
        n,
    )
    return TruncatedSvd(values * cell_metrics["scale"], left, right)


def _leading_eigenvectors(
    matrix: StripMatrix,
    initial: DataFrame,
    subspace: _SearchSubspace,
    max_iterations: int,
) -> DataFrame | None:
    """Return the eigenvectors as packed float64 blocks, or None if the subspace's precision is too low to converge."""
    with StagedVectors() as vectors:
        vectors.add(initial)
        for _ in range(max_iterations):
            images = matrix.gram_times(
                vectors.table,
                partial(_linear_combination, subspace.newest, subspace.dtype),
            )
            with cached(align_partitions(images)) as images:
                combined = vectors.beside(images)
                subspace.take_in(
                    _compute_r_factor(combined, sum(subspace.newest.shape))
                )
                if subspace.has_converged:
                    return align_partitions(
                        materialize(
                            map_pieces(
                                combined,
                                partial(
                                    _linear_combination, subspace.wanted, np.float64
                                ),
                            )
                        )
                    )
                if subspace.has_stalled:
                    return None
                restart = vectors.is_full or subspace.is_full
                if (weights := subspace.further_columns(restart)).size:
                    vectors.add(
                        map_pieces(
                            combined,
                            partial(_linear_combination, weights, subspace.dtype),
                        ),
                        replace=restart,
                    )
    raise RuntimeError(
        f"the singular vectors have not converged in {max_iterations} steps"
    )


class _SearchSubspace:
    """Driver-side state of the block Davidson iteration.

    Tracks the search `directions`, their `images` under S^T S, the Ritz vectors (`best`) and the directions not yet
    multiplied (`newest`). All are stored as weights over the columns of a distributed table. The columns of its
    R factor (`triangle`) have the same inner products, so they can be used in place of the table's columns.
    """

    def __init__(self, n: int, width: int, tolerance: float, dtype: type) -> None:
        self.n = n
        self.width = width
        self.tolerance = tolerance
        self.dtype = dtype
        self.directions = self.images = self.best = np.empty((width, 0))
        self.newest = np.eye(width)

    @property
    def wanted(self) -> np.ndarray:
        return self.best[:, : self.n]

    @property
    def is_full(self) -> bool:
        return len(self.triangle) > _COLUMNS_PER_VECTOR * (self.n + _EXTRA_VECTORS)

    def take_in(self, r_factor: np.ndarray) -> None:
        """Run a Rayleigh-Ritz step, given the R factor of the stored columns followed by the images of `newest`."""
        self.n_stored = len(self.newest)
        old, new = np.hsplit(np.eye(len(r_factor)), [self.n_stored])
        directions = old @ np.hstack([self.directions, self.newest])
        images = np.hstack([old @ self.images, new])
        basis, basis_r = np.linalg.qr(r_factor @ directions)
        self.directions, self.images = (
            np.linalg.solve(basis_r.T, x.T).T for x in (directions, images)
        )

        projected = basis.T @ r_factor @ self.images
        eigenvalues, eigenvectors = (
            x[..., ::-1] for x in np.linalg.eigh((projected + projected.T) / 2)
        )
        prev_ritz = basis.T @ r_factor @ old @ self.best
        self.triangle, self.kept = (
            r_factor,
            np.linalg.qr(
                np.hstack([eigenvectors[:, : self.n + _EXTRA_VECTORS], prev_ritz])
            )[0],
        )
        eigenvalues = eigenvalues[: self.width]
        eigenvectors = eigenvectors[:, : self.width]
        self.best = self.directions @ eigenvectors
        residuals = self.images @ eigenvectors - self.best * eigenvalues

        # An eigenpair residual of S^T S equals the singular triplet's residual times its singular value.
        values = np.sqrt(np.maximum(eigenvalues, 0))
        residual_norms = np.linalg.norm(r_factor @ residuals, axis=0)
        thresholds = (
            self.tolerance * values[0] * np.maximum(values, self.tolerance * values[0])
        )
        rounding_error = 2 * float(np.finfo(self.dtype).eps) * values[0] ** 2
        is_active = residual_norms > np.maximum(thresholds, rounding_error)
        residuals = residuals[:, is_active] / residual_norms[is_active]
        residuals -= self.directions @ (basis.T @ r_factor @ residuals)
        self.newest = self._orthonormal(residuals, _INDEPENDENCE_TOLERANCE)
        self.has_converged = (np.maximum(residual_norms, rounding_error) <= thresholds)[
            : self.n
        ].all()
        self.has_stalled = not (is_active[: self.n].any() and self.newest.size)

    def further_columns(self, restart: bool) -> np.ndarray:
        """Return weights for orthonormal columns that replace the images, or all columns on a restart."""
        columns = np.eye(len(self.triangle))
        n_retained = 0 if restart else self.n_stored
        retained, required = np.hsplit(columns, [n_retained])
        if restart:
            self.directions, self.images = (
                self.directions @ self.kept,
                self.images @ self.kept,
            )
            required = np.hstack([self.directions, self.images])
        norms = np.linalg.norm(self.triangle @ required, axis=0)
        required = required[:, norms > 0] / norms[norms > 0]
        new_columns = self._orthonormal(
            required - retained @ self._in_terms_of(retained, required),
            _ROUNDING_TOLERANCE,
        )
        self.directions, self.images, self.best, self.newest = (
            self._in_terms_of(np.hstack([retained, new_columns]), weights)
            for weights in (self.directions, self.images, self.best, self.newest)
        )
        return new_columns

    def _orthonormal(self, weights: np.ndarray, cutoff: float) -> np.ndarray:
        _, singular_values, vt = np.linalg.svd(
            self.triangle @ weights, full_matrices=False
        )
        return (
            weights
            @ vt[singular_values > cutoff].T
            / singular_values[singular_values > cutoff]
        )

    def _in_terms_of(self, basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(self.triangle @ basis, self.triangle @ weights)[0]


def _compute_r_factor(vectors: DataFrame, width: int) -> np.ndarray:
    def compute_local_r_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in unpack_rows(batch):
                yield pa.record_batch(
                    {
                        "vals": block_to_lists(
                            np.linalg.qr(
                                piece_to_block(piece).astype(np.float64), mode="r"
                            )
                        )
                    }
                )

    return triangular_factor(
        vectors.mapInArrow(compute_local_r_factors, "vals array<double>"), width
    )


def _linear_combination(
    weights: np.ndarray, dtype: type, block: np.ndarray
) -> np.ndarray:
    return (block @ weights).astype(dtype)


def _add_random_vectors(rows: DataFrame, width: int, seed: int) -> DataFrame:
    random_exprs = (f"xxhash64(i, {c + 1}, {seed:d}L) / 1e19D" for c in range(width))
    return rows.select("*", *named_columns(vals=f"array({', '.join(random_exprs)})"))


def _transpose(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("j AS i", "i AS j", "v")
