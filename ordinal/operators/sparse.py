"""Sparse matrices in coordinate (COO) format. Duplicate entries are summed and non-finite entries are ignored."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordinal.functions.numbers import all_finite, is_finite, overflow_safe_expr
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.ranking import Ranking
from ordinal.plans.sessions import bind_to_session, create_sized_session
from ordinal.plans.sizing import rows_per_task, shuffle_partitions
from ordinal.plans.skew import (
    SaltingPlan,
    lookup_join,
    plan_lookup_salting,
    plan_many_to_many_salting,
)
from ordinal.plans.staging import cached, materialize


def sum_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the finite entries at each coordinate into one cell, keeping cells that sum to zero."""
    sum_expr = overflow_safe_expr("sum({})", entries.schema["v"])
    return (
        entries.where(is_finite("v"))
        .groupBy(*quote_all(by), "i", "j")
        .agg(*named_columns(v=sum_expr))
    )


def filter_complete_rows(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows of a tall matrix whose `vals` array contains exactly `width` finite numbers."""
    return rows.where(f"size(vals) = {width:d} AND {all_finite('vals')}")


def to_csr(entries: DataFrame) -> DataFrame:
    """Convert to CSR layout: each cell gets its row-major position `idx` and its row's `row_start` and `row_length`."""
    cells = materialize(sum_entries(entries))
    ranked_df = Ranking(cells, "i", tie_breaker="j").apply(cells)
    return ranked_df.select(
        "i",
        "j",
        "v",
        *named_columns(
            idx="position", row_start="n_below", row_length="n_through - n_below"
        ),
    )


def sparse_matmul(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Multiply sparse matrices by joining on the inner index. Cost scales with the number of scalar multiplications.

    Integer and decimal values stay exact. Skewed columns of `a` and rows of `b` are salted across tasks.
    """
    spark, keys = a.sparkSession, quote_all(by)
    a_cells = materialize(sum_entries(a, by))
    b_cells = a_cells if b is a else materialize(sum_entries(b, by))
    left = a_cells.selectExpr(*keys, "i", "j AS k", "v")
    right = b_cells.selectExpr(*keys, "i AS k", "j", "v AS other")
    salting = plan_many_to_many_salting(left, right, [*by, "k"], rows_per_task(spark))
    # Fix the partition count: AQE would size tasks by the join's input, which is much smaller than its output.
    salted_left = salting.left(left).repartition(
        shuffle_partitions(spark), *quote_all(salting.keys)
    )
    sum_expr = overflow_safe_expr(
        "sum({} * {})", left.schema["v"], right.schema["other"]
    )
    return (
        salted_left.join(salting.right(right), salting.keys)
        .groupBy(*keys, "i", "j")
        .agg(*named_columns(v=sum_expr))
    )


def sparse_dense_product(entries: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Multiply by a tall dense matrix, returning rows `i, vals`. Entries with no matching complete row are ignored."""
    lookup_df = filter_complete_rows(rows, width).selectExpr("i AS j", "vals")
    joined_df = lookup_join(
        entries.where(is_finite("v")).select("i", "j", "v"), lookup_df, ["j"]
    )
    return joined_df.groupBy("i").agg(*named_columns(vals=weighted_row_sum(width)))


def matrix_vector_product(entries: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply by a vector `i, x`, returning `n_entries` and the product `y` per row `i`. Missing elements are zero."""
    lookup_df = vector.selectExpr("i AS j", "x")
    joined_df = lookup_join(
        entries.where(is_finite("v")).select("i", "j", "v"), lookup_df, ["j"], "left"
    )
    return joined_df.groupBy("i").agg(
        *named_columns(n_entries="count(1)", y="sum(v * coalesce(x, 0))")
    )


def weighted_row_sum(width: int) -> str:
    """Build SQL that sums `vals` arrays weighted by `v`, using scalar sums so Spark can apply partial aggregation."""
    return f"array({', '.join(f'sum(v * vals[{column}])' for column in range(width))})"


@dataclass(frozen=True)
class CachedMatrix:
    """A cached matrix partitioned by column, so that each subsequent product shuffles only its own result."""

    cells: DataFrame
    salting: SaltingPlan

    def times(self, factor: DataFrame, **aggregates: str) -> DataFrame:
        """Join the cells to `factor` on `cells.j = factor.i` and compute `aggregates` per matrix row."""
        salted_factor = self.salting.right(factor.withColumnRenamed("i", "j")).hint(
            "shuffle_hash"
        )
        return (
            self.cells.join(salted_factor, self.salting.keys)
            .groupBy("i")
            .agg(*named_columns(**aggregates))
        )


@contextmanager
def resident(cells: DataFrame) -> Iterator[CachedMatrix]:
    """Cache a materialized matrix for repeated products within a `with` block, salting its skewed columns.

    The products run in a dedicated session whose shuffle partitioning matches the cached cells.
    """
    session = create_sized_session(cells.sparkSession, cells.count())
    salting = plan_lookup_salting(cells, ["j"])
    salted_df = bind_to_session(session, salting.left(cells))
    with cached(
        salted_df.repartition(shuffle_partitions(session), *salting.keys)
    ) as cached_df:
        yield CachedMatrix(cached_df, salting)
