"""Inverses and Moore-Penrose pseudoinverses of full-rank matrices.

Each matrix is scaled to a maximum absolute value of 1, and transposed if it is wide. A matrix that fits in one task
is inverted there by SVD. A larger one stays tiled: a Cholesky factorization gives an approximate inverse, which
Newton-Schulz iterations refine. The same acceptance criteria apply to both methods.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordinal.functions.numbers import is_finite
from ordinal.functions.sql import double, named_columns, quote_all
from ordinal.operators.blocks import ROW_STRIDE, Block, classical_product
from ordinal.operators.products import matmul
from ordinal.operators.tiles import TiledMatrices
from ordinal.plans.fanout import repeat_rows
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import LoopStages, materialize, materialize_with

# Above this condition number, a double-precision inverse has too few accurate digits, regardless of matrix size.
_SINGULAR_CONDITION_NUMBER = 1e10
# A step scale of 2 would map the largest singular value to 0 and lose its precision.
_MAX_STEP_SCALE = 1.9
# Adding this fraction of the trace to the diagonal keeps a Gram matrix positive definite for any rank or rounding.
_DIAGONAL_SHIFT = 1e-12
# An unscaled step squares the residual, so below this tolerance a single step gives nine accurate digits.
_FINAL_STEP_TOLERANCE = 3e-5


@dataclass(frozen=True)
class InverseResult:
    """All cells of the accepted inverses, and a `report` with each matrix's shape and rejection `reason`, if any."""

    cells: DataFrame
    report: DataFrame
    by: tuple[str, ...]

    def errors(self, m: DataFrame) -> DataFrame:
        """Return each accepted matrix's `error`: the maximum deviation of X M or M X (the smaller) from the identity."""
        keys = quote_all(self.by)
        accepted = self.report.where("reason IS NULL").select(
            *keys, "is_wide", "short_side"
        )
        operands = (
            _zero_non_finite(m, self.by)
            .selectExpr("*", "false AS is_inverse")
            .union(self.cells.selectExpr("*", "true"))
        )
        operands = lookup_join(operands, accepted, self.by)
        product = matmul(
            operands.where("is_inverse != is_wide"),
            operands.where("is_inverse = is_wide"),
            self.by,
        )
        residuals = product.groupBy(*keys).agg(
            *named_columns(worst="max(abs(v - int(i = j)))", n_ones="count_if(i = j)")
        )
        return accepted.join(residuals, list(self.by), "left").selectExpr(
            *keys, "if(n_ones = short_side, worst, greatest(worst, 1D)) AS error"
        )


def pseudoinverse(
    m: DataFrame, by: Sequence[str], max_condition: float = 1e5
) -> InverseResult:
    """Invert each matrix identified by the non-null keys `by`. Null, NaN and infinite cells are treated as 0.

    A matrix is accepted if the product of its Frobenius norm and that of its inverse is at most `max_condition` times
    its smaller dimension, and if that product or the equivalent from `_schatten_4_norms` is at most 1e10. This accepts
    every matrix whose condition number (largest over smallest singular value) is at most `max_condition`, up to a
    smaller dimension of (1e10 / `max_condition`) ** 2, and rejects every matrix whose condition number exceeds 1e10.
    """
    if not by or max_condition < 1:
        raise ValueError(
            "by must name at least one column, and max_condition must be at least 1"
        )
    keys = quote_all(by)
    cells = _zero_non_finite(m, by)
    fits_in_task = f"double(long_side) * short_side <= {rows_per_task(m.sparkSession)}"
    may_have_full_rank = "n_nonzero >= short_side"
    condition_limit = f"{double(max_condition)} * short_side"
    shapes, counts = materialize_with(
        cells.groupBy(*keys).agg(
            *named_columns(
                long_side="max(greatest(i, j)) + 1",
                short_side="least(max(i), max(j)) + 1",
                is_wide="max(j) > max(i)",
                scale="max(abs(v))",
                n_nonzero="count_if(v != 0)",
            )
        ),
        n_large=f"count_if({may_have_full_rank} AND NOT {fits_in_task})",
        n_in_doubt=f"count_if({may_have_full_rank} AND {condition_limit} > {double(_SINGULAR_CONDITION_NUMBER)})",
    )
    # Applying the same scaling and transposition to the inverse undoes both.
    normalize_exprs = (
        *keys,
        "if(is_wide, j, i) AS i",
        "if(is_wide, i, j) AS j",
        "v / scale AS v",
    )
    tall = lookup_join(cells.where("v != 0"), shapes.where(may_have_full_rank), by)
    tall = materialize(tall.selectExpr(*normalize_exprs, "long_side", "short_side"))
    norms = tall.groupBy(*keys).agg(*named_columns(squares="sum(v * v)"))

    inverses = (
        tall.where(fits_in_task)
        .groupBy(*keys)
        .applyInArrow(_invert_by_svd, tall.drop("long_side", "short_side").schema)
    )
    if counts["n_large"]:
        large_shapes = shapes.where(f"NOT {fits_in_task}").join(norms, list(by))
        inverses = inverses.union(
            _invert_iteratively(
                tall.where(f"NOT {fits_in_task}"),
                materialize(large_shapes),
                by,
                max_condition,
            )
        )
    inverses = materialize(inverses)

    inverse_norms = inverses.groupBy(*keys).agg(
        *named_columns(inverse_squares="sum(v * v)", largest="max(abs(v))")
    )
    report = shapes.join(norms, list(by), "left").join(inverse_norms, list(by), "left")
    frobenius = condition_bound = "sqrt(squares * inverse_squares)"
    if counts["n_in_doubt"]:
        for name, matrices in (
            ("norm", tall),
            ("inverse_norm", _transpose_cells(inverses, by)),
        ):
            report = report.join(
                _schatten_4_norms(matrices, by, name), list(by), "left"
            )
        condition_bound = "norm * inverse_norm"
    is_well_conditioned = f"{frobenius} <= {condition_limit} AND {condition_bound} <= {double(_SINGULAR_CONDITION_NUMBER)}"
    reason = f"""CASE
        WHEN n_nonzero = 0 THEN 'all cells are zero'
        WHEN ({is_well_conditioned}) IS NOT TRUE THEN 'singular or nearly singular'
        WHEN largest / scale = double('inf') THEN 'the inverse is too large for doubles'
    END AS reason"""
    report = materialize(report.selectExpr(*quote_all(shapes.columns), reason))
    return InverseResult(
        lookup_join(inverses, report.where("reason IS NULL"), by).selectExpr(
            *normalize_exprs
        ),
        report,
        tuple(by),
    )


def _zero_non_finite(m: DataFrame, by: Sequence[str]) -> DataFrame:
    return m.selectExpr(
        *quote_all(by),
        "bigint(i) AS i",
        "bigint(j) AS j",
        f"if({is_finite('v')}, double(v), 0D) AS v",
    )


def _schatten_4_norms(tall: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Compute each matrix's Schatten 4-norm: the square root of the Frobenius norm of its Gram matrix.

    Like the Frobenius norm, it is an upper bound on the largest singular value. It overestimates by at most the
    fourth root of the rank rather than the square root, which justifies the extra product when the rank is very large.
    """
    gram = matmul(_transpose_cells(tall, by), tall, by)
    return gram.groupBy(*quote_all(by)).agg(
        *named_columns(**{output_col: "sqrt(sqrt(sum(v * v)))"})
    )


def _transpose_cells(m: DataFrame, by: Sequence[str]) -> DataFrame:
    return m.selectExpr(*quote_all(by), "j AS i", "i AS j", "v")


def _invert_by_svd(cells: pa.Table) -> pa.Table:
    """Invert one matrix by SVD and return the cells of the inverse, or no rows if the matrix is singular."""
    dense = np.zeros((cells["long_side"][0].as_py(), cells["short_side"][0].as_py()))
    dense[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy()
    u, singular_values, vt = np.linalg.svd(dense, full_matrices=False)
    cells = cells.drop_columns(["long_side", "short_side"])
    if singular_values[0] > singular_values[-1] * _SINGULAR_CONDITION_NUMBER:
        return cells[:0]
    inverse = vt.T / singular_values @ u.T
    keys = cells.drop_columns(["i", "j", "v"]).take(np.zeros(inverse.size, np.int64))
    return pa.table(
        [*keys.columns, *np.indices(inverse.shape).reshape(2, -1), inverse.ravel()],
        cells.column_names,
    )


def _invert_iteratively(
    tall: DataFrame, shapes: DataFrame, by: Sequence[str], max_condition: float
) -> DataFrame:
    """Return the cells of the inverses X of large matrices M, omitting those where X M does not converge to I.

    X starts as (M^T M + s I)^-1 M^T for a tiny shift s. The eigenvalues of X M then lie between 0 and 1, and are very
    close to 1 unless M is nearly singular. Each step multiplies X by b (2 I - b X M) for a step scale b, which drives
    them to 1 (Pan and Schreiber 1991). The initial residual of X M determines the number of steps.
    """
    keys, stages = quote_all(by), LoopStages(keep=2)
    tile_size = min(ROW_STRIDE, isqrt(rows_per_task(tall.sparkSession)))
    matrix = TiledMatrices.pack(
        tall,
        by,
        tile_size,
        tuple(shapes.selectExpr("max(long_side)", "max(short_side)").first()),
    )
    matrix = matrix.materialized()

    def materialize_tiles(tiles: TiledMatrices) -> TiledMatrices:
        return replace(tiles, rows=stages.materialize(tiles.rows))

    inverse_factor = _inverse_cholesky_factor(matrix, shapes)
    inverse = materialize_tiles(
        inverse_factor.transposed().times(
            materialize_tiles(inverse_factor.times(matrix.transposed()))
        )
    )
    product = materialize_tiles(inverse.times(matrix))
    residuals = (
        product.cells()
        .groupBy(*keys)
        .agg(*named_columns(gap="sqrt(sum(pow(v - int(i = j), 2)))"))
    )
    (max_residual,) = residuals.selectExpr("max(gap)").first()
    min_accepted_eigenvalue = 1 / (
        1
        + _DIAGONAL_SHIFT
        * min(max_condition * matrix.extent[1], _SINGULAR_CONDITION_NUMBER) ** 2
    )
    scales = (
        [1.0]
        if max_residual <= _FINAL_STEP_TOLERANCE
        else _step_scales(max(min_accepted_eigenvalue, 1 - max_residual))
    )

    on_diagonal = f"tile_i = tile_j AND place div {ROW_STRIDE} = place % {ROW_STRIDE}"
    for step, scale in enumerate(map(double, scales)):
        if step:
            product = materialize_tiles(inverse.times(matrix))
        correction = f"zip_with(offsets, values, (place, v) -> {scale} * (if({on_diagonal}, 2, 0) - {scale} * v))"
        inverse = materialize_tiles(
            replace(
                product, rows=product.rows.withColumn("values", expr(correction))
            ).times(inverse)
        )

    traces = (
        product.cells()
        .where("i = j")
        .groupBy(*keys)
        .agg(*named_columns(trace="sum(v)"))
    )
    full_rank_shapes = shapes.join(traces, list(by)).where("trace > short_side - 0.5")
    return inverse.dense_cells(
        full_rank_shapes.selectExpr(
            *keys, "short_side AS n_rows", "long_side AS n_cols"
        )
    )


def _inverse_cholesky_factor(matrix: TiledMatrices, shapes: DataFrame) -> TiledMatrices:
    """Compute L^-1 for the lower triangular L with L L^T = M^T M + s I.

    Block elimination reduces that sum to L^T and an augmented identity to L^-1. Both share one tile grid, with L^T
    above the diagonal. Each row of tiles is computed from the rows above it and written once.
    """
    by = matrix.by
    tile_size = matrix.size
    n_cols = matrix.extent[1]
    diagonal = repeat_rows(
        shapes.select(*quote_all(by), "short_side", "squares"), "short_side", "i"
    )
    identity, shift = (
        TiledMatrices.pack(
            diagonal.selectExpr(*quote_all(by), "i", "i AS j", f"{value} AS v"),
            by,
            tile_size,
            (n_cols, n_cols),
        )
        for value in ("1D", f"{double(_DIAGONAL_SHIFT)} * squares")
    )
    grid = None
    for k in range((n_cols - 1) // tile_size + 1):
        in_pivot_row = f"tile_i = {k}"
        in_pivot_column = f"tile_j = {k}"
        terms = [
            matrix.where(in_pivot_column)
            .transposed()
            .times(matrix.where(f"tile_j >= {k}"))
        ]
        if grid:
            previous_rows = grid.where(f"tile_j <= tile_i OR tile_j >= {k}")
            terms.append(
                grid.where(in_pivot_column)
                .transposed()
                .times(previous_rows, _negated_product)
            )
        row = shift.where(in_pivot_row).plus(*terms).materialized()
        right_hand_side = row.where(f"NOT {in_pivot_column}").union(
            identity.where(in_pivot_row)
        )
        row = (
            row.where(in_pivot_column)
            .times(right_hand_side, _solve_cholesky_block)
            .materialized()
        )
        grid = grid.union(row) if grid else row
    return grid.where("tile_j <= tile_i")


def _negated_product(a: Block, b: Block) -> Block:
    return classical_product(Block(-a.values, a.stored), b)


def _solve_cholesky_block(pivot: Block, other: Block) -> Block:
    lower = np.linalg.cholesky(pivot.values[0])
    values = np.linalg.solve(
        lower, np.pad(other.values[0], [(0, len(lower) - len(other.stored)), (0, 0)])
    )
    return Block(values[np.newaxis], values != 0)


def _step_scales(min_eigenvalue: float) -> Iterator[float]:
    """Yield step scales that drive every eigenvalue between `min_eigenvalue` and 1 to 1, within rounding error."""
    while 1 - min_eigenvalue > 1e-8:
        scale = min(2 / (1 + min_eigenvalue), _MAX_STEP_SCALE)
        yield scale
        min_eigenvalue = scale * min_eigenvalue * (2 - scale * min_eigenvalue)
    yield 1.0
