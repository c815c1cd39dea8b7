"""Dense linear algebra on a tall-and-skinny matrix `i, vals`. The driver only collects `width` x `width` matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.plans.sizing import MAX_TASKS

_FAN_IN = 256


def map_row_blocks(
    rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `transform` to each block of rows without a shuffle. It must preserve the row count."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "i": batch["i"],
                    "vals": block_to_lists(transform(lists_to_block(batch["vals"]))),
                }
            )

    return rows.selectExpr("bigint(i) AS i", "vals").mapInArrow(
        transform_batches, "i bigint, vals array<double>"
    )


def triangular_factor(rows: DataFrame, width: int) -> np.ndarray:
    """Return the R factor of the matrix's QR factorization, with a non-negative diagonal.

    Uses TSQR (Demmel, Grigori, Hoemmen and Langou, 2012): each task computes a local R factor by Householder
    reflections, and the factors are stacked and combined in a tree reduction. Unlike forming the Gram matrix, this
    does not square the condition number.
    """
    reduce_partition = partial(_reduce_to_r_factor, width)
    r_factors = rows.selectExpr("CAST(vals AS array<double>) AS vals").coalesce(
        MAX_TASKS
    )
    for _ in range(2):
        r_factors = r_factors.mapInArrow(reduce_partition, "vals array<double>")
        r_factors = r_factors.selectExpr(
            "vals", f"spark_partition_id() div {_FAN_IN} AS parent"
        ).repartition("parent")
    collected = r_factors.mapInArrow(reduce_partition, "vals array<double>").toArrow()
    return _compute_r_factor(width, collected.to_batches())


def tall_qr(
    rows: DataFrame, width: int, max_condition: float = np.inf
) -> tuple[DataFrame, np.ndarray] | None:
    """Return Q, with orthonormal columns, and R, with a positive diagonal.

    Returns None unless the condition number is below `max_condition`. Computing Q by a triangular solve with R loses
    orthogonality in proportion to the condition number, so a second pass reorthogonalizes it.
    """
    r1 = triangular_factor(rows, width)
    if not (
        np.isfinite(r1).all()
        and r1.diagonal().all()
        and np.linalg.cond(r1) < max_condition
    ):
        return None
    r2 = triangular_factor(
        map_row_blocks(rows, partial(_solve_triangular_factors, [r1])), width
    )
    return map_row_blocks(rows, partial(_solve_triangular_factors, [r1, r2])), np.triu(
        r2 @ r1
    )


def _solve_triangular_factors(
    triangles: list[np.ndarray], block: np.ndarray
) -> np.ndarray:
    """Solve `X @ R = block` for each R in turn. Substitution is row-wise stable, unlike multiplying by an inverse."""
    columns = block.T.astype(np.float64, order="C")
    for r_factor in triangles:
        for j in range(len(r_factor)):
            columns[j] = (columns[j] - r_factor[:j, j] @ columns[:j]) / r_factor[j, j]
    return columns.T


def _reduce_to_r_factor(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    r_factor = _compute_r_factor(width, batches)
    yield pa.record_batch({"vals": block_to_lists(r_factor[r_factor.any(axis=1)])})


def _compute_r_factor(width: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    r_factor = np.zeros((width, width))
    for batch in filter(len, batches):
        r_factor = np.linalg.qr(
            np.vstack([r_factor, lists_to_block(batch["vals"])]), mode="r"
        )
    return r_factor * np.where(r_factor.diagonal() < 0, -1, 1)[:, None]


def lists_to_block(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def block_to_lists(block: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(block) + 1, dtype=np.int32) * block.shape[1], block.ravel()
    )
