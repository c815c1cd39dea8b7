"""Smooths a label over a weighted graph by solving the sparse system (I + L) x = y, where L is the graph Laplacian.

The solver is Jacobi-preconditioned conjugate gradient (CG), arranged so that each iteration needs one matrix-vector
product and one aggregation (Chronopoulos and Gear, "s-Step Iterative Methods for Symmetric Linear Systems",
1989). Each row of the inverse of I + L sums to 1, so the largest residual bounds the error of every element.

Each iteration materializes only its product. Tasks recompute the other vectors from the last few products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ordinal.functions.numbers import is_finite
from ordinal.functions.sql import double
from ordinal.operators.sparse import matrix_vector_product, sum_entries
from ordinal.operators.strips import (
    StagedVectors,
    piece_to_block,
    in_strips,
    map_pieces,
)
from ordinal.plans.packed import map_packed
from ordinal.plans.sessions import bind_to_session
from ordinal.plans.staging import materialize, materialize_with

# Five solver state columns plus the matrix-vector products stored alongside them.
_MAX_COLUMNS = 16

_CgSteps = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class SmoothingSystem:
    """The linear system: the `cells` of I + L, one `i, diagonal, y` row per equation, and `scale`, the maximum |y|."""

    cells: DataFrame
    equations: DataFrame
    scale: float

    @classmethod
    def of(cls, entries: DataFrame, labels: DataFrame) -> SmoothingSystem:
        """Build the system with positive off-diagonal entries as edges. Non-finite labels `i, y` are treated as 0."""
        edges = entries.where(f"v > 0 AND {is_finite('v')} AND i != j").selectExpr(
            "i", "j", "double(v) AS w"
        )
        laplacian = edges.selectExpr(
            "stack(4, i, j, -w, j, i, -w, i, i, w, j, j, w)"
        ).toDF("i", "j", "v")
        summed = sum_entries(laplacian.union(labels.selectExpr("i", "i", "0D")))
        cells = materialize(summed.selectExpr("i", "j", "v + int(i = j) AS v"))
        labelled = cells.where("i = j").join(labels.select("i", "y"), "i", "left")
        equations = labelled.selectExpr(
            "i", "v AS diagonal", f"if({is_finite('y')}, double(y), 0) AS y"
        )
        equations, metrics = materialize_with(equations, scale="max(abs(y))")
        return cls(cells, equations, metrics["scale"] or 1.0)

    def solve(self, tolerance: float, max_iterations: int) -> DataFrame:
        """Return rows `i, x` with all relative residuals within `tolerance`. Raise RuntimeError on non-convergence."""
        spark = self.cells.sparkSession
        scale = double(self.scale)
        if self.equations.isEmpty():
            return self.equations.selectExpr("i", "y AS x")
        initial_state = self.equations.selectExpr(
            "i", f"array(diagonal, 0D, y / {scale}, 0D, 0D) AS vals"
        )
        moves, alpha, prev_rho = (), 1.0, float("inf")
        with in_strips(
            self.cells, self.equations, _MAX_COLUMNS
        ) as matrix, StagedVectors() as vectors:
            vectors.add(matrix.pack(initial_state))
            for _ in range(max_iterations):
                if vectors.is_full:
                    vectors.add(
                        map_pieces(vectors.table, partial(_replay_cg_steps, moves)),
                        replace=True,
                    )
                    moves = ()
                vectors.add(
                    matrix.times(
                        vectors.table, partial(_preconditioned_residual, moves)
                    )
                )
                stats = map_packed(
                    vectors.table,
                    partial(_residual_statistics, moves),
                    "worst double, energy double, curvature double",
                )
                max_residual, rho, curvature = stats.selectExpr(
                    "max(worst)", "sum(energy)", "sum(curvature)"
                ).first()
                if max_residual <= tolerance:
                    solution = matrix.unpack(
                        vectors.table, partial(_replay_cg_steps, moves)
                    )
                    index_expr = f"CAST(i AS {self.equations.schema['i'].dataType.simpleString()}) AS i"
                    return materialize(
                        bind_to_session(
                            spark,
                            solution.selectExpr(index_expr, f"vals[1] * {scale} AS x"),
                        )
                    )
                beta, prev_rho = rho / prev_rho, rho
                alpha = rho / (curvature - beta * rho / alpha)
                moves += ((beta, alpha),)
        raise RuntimeError(
            f"the solver did not converge in {max_iterations} iterations"
        )

    def worst_residual(self, solution: DataFrame) -> float:
        """Return the solution's maximum absolute residual over all equations, relative to `scale`."""
        joined = (
            matrix_vector_product(self.cells, solution)
            .selectExpr("i", "y AS reached")
            .join(self.equations, "i")
        )
        return (
            joined.selectExpr("coalesce(max(abs(reached - y)), 0)").first()[0]
            / self.scale
        )


def _replay_cg_steps(moves: _CgSteps, block: np.ndarray) -> np.ndarray:
    """Apply the `(beta, alpha)` CG steps in `moves` and return the updated state columns `diagonal, x, r, p, q`.

    `block` holds the state columns before those steps, followed by one matrix-vector product per step.
    """
    diagonal, x, r, p, q, *products = np.ascontiguousarray(block.T)
    for (beta, alpha), w in zip(moves, products):
        # p is the search direction and q is the system matrix times p.
        p, q = r / diagonal + beta * p, w + beta * q
        x, r = x + alpha * p, r - alpha * q
    return np.column_stack([diagonal, x, r, p, q])


def _preconditioned_residual(moves: _CgSteps, block: np.ndarray) -> np.ndarray:
    diagonal, _, r, _, _ = _replay_cg_steps(moves, block).T
    return (r / diagonal)[:, None]


def _residual_statistics(
    moves: _CgSteps, piece: dict[str, Any]
) -> list[tuple[float, float, float]]:
    block = piece_to_block(piece)
    diagonal, _, r, _, _ = _replay_cg_steps(moves, block).T
    return [
        (abs(r).max(), (r * r / diagonal).sum(), (block[:, -1] * r / diagonal).sum())
    ]
