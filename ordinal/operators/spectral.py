"""Dominant eigenvectors of a sparse matrix of positive weights, computed by repeated matrix-vector products.

Several products run as one Spark query, with one shuffle each. The vector is then written to the
shared checkpoint directory, so losing an executor requires recomputing at most a few products.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ordinal.functions.numbers import is_finite, linear_form
from ordinal.functions.sql import double, named_columns
from ordinal.operators.matrix import transpose
from ordinal.operators.sparse import resident, sum_entries
from ordinal.plans.sessions import bind_to_session
from ordinal.plans.skew import plan_lookup_salting
from ordinal.plans.staging import LoopStages, materialize, materialize_with

_PRODUCTS_PER_SCALING = 10
_MIN_SAFE_SCALE = 1e-100

_PRODUCTS_PER_SWEEP = 6
_SWEEP_HISTORY_SIZE = 5

# Anderson acceleration is faster but not guaranteed to converge, so fall back to plain sweeps after this many.
_ACCELERATED_SWEEPS = 25


def power_iteration(entries: DataFrame, iterations: int = 20) -> DataFrame:
    """Approximate the dominant eigenvector from an all-ones start, normalized so that its maximum element is 1.

    Returns one row per index `i` of the positive entries, with the vector element `x` and the last
    iteration's `growth` factor, which estimates the eigenvalue.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    weights = _positive_weights(entries)
    # Explicit zeros on the diagonal ensure that every index appears in every product.
    diagonal = weights.selectExpr("explode(array(i, j)) AS i").selectExpr(
        "i", "i AS j", "0D AS v"
    )
    cells, metrics = materialize_with(
        sum_entries(weights.union(diagonal)), heaviest="max(v)"
    )
    vector = cells.where("i = j").selectExpr("i", "1D AS x")
    growth = 1.0
    max_weight = metrics["heaviest"]

    with resident(cells) as matrix:
        remaining, max_steps, stages = (
            iterations,
            _PRODUCTS_PER_SCALING,
            LoopStages(keep=2),
        )
        while remaining and growth and max_weight:
            # Scaling commutes with the product, so only the last iteration needs a normalized input vector.
            # Before that, scaling weights to at most 1 prevents overflow. Near underflow, retry one step at a time.
            steps = max(1, min(max_steps, remaining - 1))
            product = vector.selectExpr("i", f"x / {double(growth)} AS x")
            for _ in range(steps):
                product = matrix.times(
                    product,
                    x=(
                        "sum(v * x)"
                        if steps == 1
                        else f"sum(v / {double(max_weight)} * x)"
                    ),
                )
            product, metrics = stages.materialize_with(product, greatest="max(x)")
            if steps > 1 and metrics["greatest"] < _MIN_SAFE_SCALE:
                max_steps = 1
            else:
                vector, growth, remaining = (
                    product,
                    metrics["greatest"],
                    remaining - steps,
                )
    normalized_df = vector.selectExpr(
        "i", f"x / {double(growth or 1)} AS x", f"{double(growth)} AS growth"
    )
    return bind_to_session(entries.sparkSession, normalized_df)


def stationary_distribution(
    entries: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_sweeps: int = 200,
) -> DataFrame:
    """Compute the stationary `probability` of each state `i` in a random walk with restarts (PageRank).

    With probability `damping` the walk follows a positive entry of its row, in proportion to the
    weights. Otherwise, and always from an empty row, it jumps to a random state. The distribution is the
    solution of `x = 1 + damping * P'x`, normalized to sum to 1. The system is solved by Jacobi sweeps
    with Anderson acceleration (Anderson, "Iterative Procedures for Nonlinear Integral Equations",
    1965), until a sweep changes no element by more than the relative `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"the damping must lie from 0 up to but not including 1, not {damping}"
        )
    states, cells = _build_random_walk_system(_positive_weights(entries), damping)
    empty_array = "CAST(array() AS array<double>)"
    history = states.select(
        "i", *named_columns(start="stays", ends=empty_array, moves=empty_array)
    )
    stages = LoopStages()

    with resident(cells) as matrix:
        for sweep in range(max_sweeps):
            vector = history.selectExpr("i", "start AS x")
            for _ in range(_PRODUCTS_PER_SWEEP):
                vector = matrix.times(vector, x="sum(stays) * (1 + sum(v * x))")

            depth = (
                min(sweep + 1, _SWEEP_HISTORY_SIZE)
                if sweep < _ACCELERATED_SWEEPS
                else 1
            )
            history, metrics = _record_sweep(history, vector, depth, stages)
            if metrics["change"] <= tolerance:
                probabilities_df = history.selectExpr(
                    "i", f"x / {double(metrics['total'])} AS probability"
                )
                return bind_to_session(entries.sparkSession, probabilities_df)
            start_expr = linear_form("ends", _anderson_weights(metrics["gram"], depth))
            history = history.selectExpr("i", "ends", "moves", f"{start_expr} AS start")
    raise RuntimeError(f"the walk did not converge in {max_sweeps} sweeps")


def _positive_weights(entries: DataFrame) -> DataFrame:
    return entries.where(f"v > 0 AND {is_finite('v')}").selectExpr(
        "i", "j", "double(v) AS v"
    )


def _build_random_walk_system(
    weights: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the states and the cells of `damping * P'`, with self-loops eliminated algebraically.

    A self-loop only prolongs a visit, so the diagonal instead stores the expected steps per visit in `stays`.
    """
    endpoints_expr = "inline(array(struct(i, v AS sent, if(i = j, v, 0) AS kept), struct(j AS i, 0D AS sent, 0D AS kept)))"
    visit_length = (
        f"1 / (1 - {double(damping)} * coalesce(try_divide(sum(kept), sum(sent)), 0))"
    )
    states = materialize(
        weights.selectExpr(endpoints_expr)
        .groupBy("i")
        .agg(*named_columns(sent="sum(sent)", stays=visit_length))
    )

    in_edges = transpose(weights.where("i != j"))
    joined_df = plan_lookup_salting(in_edges, ["j"]).join(
        sum_entries(in_edges), states.selectExpr("i AS j", "sent")
    )
    transitions = joined_df.selectExpr(
        "i", "j", f"{double(damping)} * (v / sent) AS v", "0D AS stays"
    )
    return states, materialize(
        transitions.union(states.selectExpr("i", "i AS j", "0D AS v", "stays"))
    )


def _record_sweep(
    history: DataFrame, vector: DataFrame, depth: int, stages: LoopStages
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the last `depth` iterates (`ends`) and residuals (`moves`), newest first, with convergence metrics."""
    updated_history = vector.join(history, "i").selectExpr(
        "i",
        "x",
        f"slice(array_prepend(ends, x), 1, {depth}) AS ends",
        f"slice(array_prepend(moves, x - start), 1, {depth}) AS moves",
    )
    gram_exprs = (
        f"sum(moves[{a}] * moves[{b}] / greatest(x * x, 1))"
        for a, b in zip(*np.tril_indices(depth))
    )
    return stages.materialize_with(
        updated_history,
        total="coalesce(sum(x), 1)",
        change="coalesce(max(abs(moves[0]) / greatest(x, 1)), 0)",
        gram=f"array({', '.join(gram_exprs)})",
    )


def _anderson_weights(lower_triangle: Sequence[float], size: int) -> list[float]:
    """Return the weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    gram = np.zeros((size, size))
    gram[np.tril_indices(size)] = lower_triangle
    gram += np.tril(gram, -1).T
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(gram / np.outer(norms, norms) + 1e-12 * np.eye(size), 1 / norms)
        / norms
    )
    return (weights / weights.sum()).tolist()
