"""Jobs on a sparse weight matrix. A rerun overwrites any previous or partial output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.jobs.errors import ValidationError
from ordinal.models.graph_smoothing import SmoothingSystem
from ordinal.operators.similarity import similar_columns
from ordinal.plans.staging import store_table


def write_similar_columns(
    entries: DataFrame, n_neighbours: int, output: str
) -> DataFrame:
    """Write each column's most similar columns to `output/neighbours`."""
    return store_table(similar_columns(entries, n_neighbours), output, "neighbours")


def smooth_labels(
    entries: DataFrame,
    labels: DataFrame,
    output: str,
    tolerance: float = 5e-7,
    max_iterations: int = 5_000,
) -> DataFrame:
    """Smooth labels `i, y` over the weighted graph, validate every residual, and write `output/solution`."""
    system = SmoothingSystem.of(entries, labels)
    solution = system.solve(tolerance, max_iterations)
    # The solver updates its residuals by recurrence, so rounding error makes them drift slightly from the true values.
    if not (residual := system.worst_residual(solution)) <= 2 * tolerance:
        raise ValidationError(
            f"the solution misses an equation by {residual:.3g} of the largest label"
        )
    return store_table(solution, output, "solution")
