"""Exact top-k cosine similarity between the columns of a sparse matrix of positive weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.operators.matrix import transpose
from ordinal.operators.sparse import sparse_matmul, sum_entries
from ordinal.plans.skew import plan_lookup_salting
from ordinal.plans.staging import materialize

# Similarities equal to this many decimal places are tied, so floating-point summation order does not affect ranks.
_DECIMALS = 9


def similar_columns(entries: DataFrame, n_neighbours: int) -> DataFrame:
    """For each column `j`, return the columns `other_j` with the highest cosine `similarity`, ranked by `place` from 1.

    Only columns that share a row are compared, skewed rows are split over many tasks, and each task emits at most
    `n_neighbours` candidates per column. Ties are broken by the lower column index.
    """
    if n_neighbours < 1:
        raise ValueError(f"at least one neighbour is needed, not {n_neighbours}")
    cells = materialize(
        sum_entries(entries.where("v > 0").selectExpr("i", "j", "double(v) AS v"))
    )
    salting = plan_lookup_salting(cells, ["j"])
    # Scale by the maximum weight before L2 normalization so that squaring does not overflow or underflow.
    for norm_expr in ("max(v)", "sqrt(sum(v * v))"):
        norms = cells.groupBy("j").agg(*named_columns(size=norm_expr))
        cells = materialize(
            salting.join(cells, norms).selectExpr("i", "j", "v / size AS v")
        )
    rank_expr = f"row_number() OVER (PARTITION BY i ORDER BY round(v, {_DECIMALS}) DESC, j) AS place"
    ranked = (
        sparse_matmul(transpose(cells), cells)
        .where("i != j AND v > 0")
        .selectExpr("i", rank_expr, "j", "v")
    )
    return ranked.where(f"place <= {n_neighbours:d}").toDF(
        "j", "place", "other_j", "similarity"
    )
