"""Matrix factorizations, validated against their input before being written. A rerun overwrites previous output."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ordinal.functions.sql import constant_array
from ordinal.jobs.errors import ValidationError
from ordinal.models.svd import TruncatedSvd, truncated_svd
from ordinal.operators.sparse import filter_complete_rows
from ordinal.operators.tall import map_row_blocks, tall_qr, triangular_factor
from ordinal.plans.staging import store_table


def write_qr(
    rows: DataFrame, width: int, output: str, max_condition: float = 1e7
) -> DataFrame:
    """Write the QR factors of the complete rows to `output/q` and `output/r` as `i, vals`, and return their cells.

    Both factors are empty if there are too few rows, or if the condition number is not below `max_condition`.
    """
    rows = filter_complete_rows(rows, width).selectExpr(
        "bigint(i) AS i", "CAST(vals AS array<double>) AS vals"
    )
    q, r = tall_qr(rows, width, max_condition) or (rows.limit(0), np.empty((0, width)))
    if len(r):
        validate_qr(rows, q, r)
    r = rows.sparkSession.createDataFrame(
        list(enumerate(r.tolist())), rows.schema
    ).coalesce(1)
    factors_df = (
        store_table(q, output, "q")
        .selectExpr("'Q' AS factor", "*")
        .union(store_table(r, output, "r").selectExpr("'R'", "*"))
    )
    return factors_df.selectExpr("factor", "i", "posexplode(vals) AS (j, v)")


def validate_qr(
    rows: DataFrame, q: DataFrame, r: np.ndarray, tolerance: float = 1e-10
) -> None:
    """Raise ValidationError unless Q is orthonormal and QR matches each cell within `tolerance` of its column norm."""
    width = len(r)
    column_norms = np.hypot.reduce(r, axis=0)
    validate_orthonormal(q, width, tolerance)
    nan_row = f"array_repeat(double('nan'), {2 * width})"
    joined_df = rows.join(q.toDF("i", "q"), "i", "full").selectExpr(
        "i", f"coalesce(concat(q, vals), {nan_row}) AS vals"
    )
    errors_df = map_row_blocks(
        joined_df,
        lambda block: (abs(block[:, :width] @ r - block[:, width:]) / column_norms).max(
            1, keepdims=True
        ),
    )
    if not (max_error := errors_df.selectExpr("max(vals[0])").first()[0]) <= tolerance:
        raise ValidationError(
            f"the product of the factors misses a cell by {max_error:.3g} of its column's length"
        )


def write_svd(
    entries: DataFrame, n_components: int, output: str, max_iterations: int = 200
) -> DataFrame:
    """Write a truncated SVD under `output`: `values` by 1-based `component`, and `left` and `right` as `i, vals`.

    Returns one row per component and index, with its `singular_value`, `left_val` and `right_val`.
    """
    svd = truncated_svd(entries, n_components, max_iterations=max_iterations)
    if len(svd.values):
        validate_svd(entries, svd)
    value_rows = list(enumerate(svd.values.tolist(), 1))
    store_table(
        entries.sparkSession.createDataFrame(
            value_rows, "component int, singular_value double"
        ),
        output,
        "values",
    )
    left, right = (
        store_table(getattr(svd, side), output, side).toDF("i", f"{side}_val")
        for side in ("left", "right")
    )
    singular_value_expr = (
        f"{constant_array(svd.values.tolist(), 'double')}[c] AS singular_value"
    )
    cells = left.join(right, "i").selectExpr(
        "i", "posexplode(arrays_zip(left_val, right_val)) AS (c, cell)"
    )
    return cells.selectExpr("c + 1 AS component", "i", singular_value_expr, "cell.*")


def validate_svd(
    entries: DataFrame, svd: TruncatedSvd, tolerance: float = 1e-4
) -> None:
    """Raise ValidationError unless the singular vectors are orthonormal and all residuals are within `tolerance`."""
    for vectors in (svd.left, svd.right):
        validate_orthonormal(vectors, len(svd.values), tolerance**2)
    if not (residual := svd.worst_residual(entries)) <= tolerance:
        raise ValidationError(
            f"a component misses the matrix by {residual:.3g} of the largest singular value"
        )


def validate_orthonormal(rows: DataFrame, width: int, tolerance: float) -> None:
    r = triangular_factor(rows, width)
    if not (max_error := abs(r.T @ r - np.eye(width)).max()) <= tolerance:
        raise ValidationError(
            f"the columns are not orthonormal: an inner product is off by {max_error:.3g}"
        )
