"""Matrix shapes, blocks and element-wise arithmetic. Missing cells are zero, and the keys `by` must not be null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ordinal.functions.numbers import (
    is_finite,
    overflow_safe_expr,
    next_power_of_two,
    floor_power_of_two,
)
from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.operators.scan import prefix_sum
from ordinal.operators.tiles import Extent, TiledMatrices
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize


def to_matrix(
    rows: DataFrame, row: str = "i", values: str = "vals", by: Sequence[str] = ()
) -> DataFrame:
    """Explode indexed rows with an array column into matrix cells."""
    cells = rows.selectExpr(
        *quote_all(by), f"{quote(row)} AS i", f"posexplode({quote(values)}) AS (j, v)"
    )
    return cells.selectExpr(*quote_all(by), "bigint(i) AS i", "bigint(j) AS j", "v")


def shape(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each matrix's `n_rows`, `n_cols`, `n_cells` and `is_dense`, inferred from its stored cells."""
    size_aggs = named_columns(
        n_rows="coalesce(max(i) + 1, 0)",
        n_cols="coalesce(max(j) + 1, 0)",
        n_cells="count(1)",
    )
    return (
        m.groupBy(*quote_all(by))
        .agg(*size_aggs)
        .selectExpr("*", "try_multiply(n_rows, n_cols) <=> n_cells AS is_dense")
    )


def offset(m: DataFrame, rows: int, cols: int) -> DataFrame:
    """Subtract offsets from the coordinates. Negative offsets shift the cells down and right."""
    return m.withColumns({"i": expr(f"i - {rows:d}"), "j": expr(f"j - {cols:d}")})


def transpose(m: DataFrame) -> DataFrame:
    return m.withColumns({"i": col("j"), "j": col("i")})


def block(m: DataFrame, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """Return the submatrix given by two half-open ranges `(start, stop)`, rebased to the origin."""
    in_bounds = (
        f"i >= {rows[0]:d} AND i < {rows[1]:d} AND j >= {cols[0]:d} AND j < {cols[1]:d}"
    )
    return offset(m.where(in_bounds), rows[0], cols[0])


def split_quadrants(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each matrix's smallest enclosing power-of-two square into `quadrant` 11, 12, 21 and 22, each rebased."""
    half_sizes = m.groupBy(*quote_all(by)).agg(
        *named_columns(half=floor_power_of_two("max(greatest(i, j))"))
    )
    return join_summary(m, half_sizes, by).selectExpr(
        *quote_all(by),
        "int(11 + 10 * (i div half) + j div half) AS quadrant",
        "i % half AS i",
        "j % half AS j",
        "v",
    )


def assemble_blocks(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine cells labelled `block_i` and `block_j` into one matrix. All blocks take the size of the largest."""
    with_shape = join_summary(blocks, shape(blocks, by).drop("n_cells", "is_dense"), by)
    return with_shape.selectExpr(
        *quote_all(by), "block_i * n_rows + i AS i", "block_j * n_cols + j AS j", "v"
    )


def assemble(
    grid: Sequence[Sequence[DataFrame]],
    by: Sequence[str] = (),
    *,
    block_shape: Extent | None = None,
) -> DataFrame:
    """Build one matrix from rows of blocks, such as `[[a, b], [c, d]]`. Pass `block_shape` to skip shape inference."""
    labelled = (
        m.selectExpr(
            *quote_all(by),
            "i",
            "j",
            "v",
            f"{block_i}L AS block_i",
            f"{block_j}L AS block_j",
        )
        for block_i, row in enumerate(grid)
        for block_j, m in enumerate(row)
    )
    blocks = reduce(DataFrame.union, labelled)
    if block_shape is None:
        return assemble_blocks(blocks, by)
    height, width = block_shape
    return blocks.selectExpr(
        *quote_all(by),
        f"block_i * {height:d} + i AS i",
        f"block_j * {width:d} + j AS j",
        "v",
    )


def fill_zeros(m: DataFrame, shapes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Densify each matrix to its `n_rows` and `n_cols` in `shapes`, filling missing and null cells with zero."""
    return TiledMatrices.pack(m, by).dense_cells(shapes)


def pad(
    m: DataFrame,
    by: Sequence[str] = (),
    *,
    common: Sequence[str] = (),
    to: Extent | None = None,
) -> DataFrame:
    """Pad each matrix with explicit zeros to the shape `to`, or by default to a power-of-two square.

    Matrices that share the keys `common`, such as the operands of one product, are padded to the same square.
    Each such group is expected to be small.
    """
    max_indices = m.groupBy(*quote_all(by)).agg(
        *named_columns(reach="max(greatest(i, j))")
    )
    if common:
        max_indices = max_indices.withColumn(
            "reach",
            expr(f"max(reach) OVER (PARTITION BY {', '.join(quote_all(common))})"),
        )
    n_rows, n_cols = to or [next_power_of_two("reach")] * 2
    return fill_zeros(
        m,
        max_indices.selectExpr(
            "*", f"bigint({n_rows}) AS n_rows", f"bigint({n_cols}) AS n_cols"
        ),
        by,
    )


def add(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the element-wise sum for every cell stored in either operand. Nulls are treated as zero."""
    cell_keys = [*quote_all(by), "i", "j"]
    combined = a.select(*cell_keys, "v").union(b.select(*cell_keys, "v"))
    return combined.groupBy(*cell_keys).agg(
        *named_columns(
            v=overflow_safe_expr("sum(coalesce({}, 0))", combined.schema["v"])
        )
    )


def subtract(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the element-wise difference for every cell stored in either operand. Nulls are treated as zero."""
    return add(a, b.withColumn("v", expr(overflow_safe_expr("-{}", b.schema["v"]))), by)


def hadamard(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the element-wise product for the cells stored in both operands."""
    cell_keys = [*quote_all(by), "i", "j"]
    joined = a.select(*cell_keys, "v").join(
        b.selectExpr(*cell_keys, "v AS other"), [*by, "i", "j"]
    )
    return joined.select(
        *cell_keys,
        *named_columns(
            v=overflow_safe_expr("{} * {}", joined.schema["v"], joined.schema["other"])
        ),
    )


def summed_area_table(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `area_sum`, the 2D prefix sum of the finite values, for every cell within each matrix's shape."""
    (tiles,) = TiledMatrices.of(
        m.withColumn("v", expr(f"if({is_finite('v')}, v, NULL)")), by=by
    )
    sums = tiles.dense_cells(shape(m, by))
    for partition_col, order_col, max_length in (
        ("i", "j", tiles.extent[1]),
        ("j", "i", tiles.extent[0]),
    ):
        if max_length <= rows_per_task(m.sparkSession):
            window = f"PARTITION BY {', '.join([*quote_all(by), partition_col])} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
            sums = sums.withColumn("v", expr(f"sum(v) OVER ({window})"))
        else:
            sums = prefix_sum(
                materialize(sums), "v", order_col, [*by, partition_col], into="v"
            )
    return sums.withColumnRenamed("v", "area_sum")


def join_summary(m: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Inner join each row to its matrix's single row in `summary`."""
    if by:
        return lookup_join(m, summary, by)
    summary_row = summary.selectExpr("struct(*)").scalar()
    return (
        m.withColumn("_summary", summary_row)
        .where("_summary IS NOT NULL")
        .select(*quote_all(m.columns), "_summary.*")
    )
