"""Jobs that import and multiply matrix text files and invert matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.sql import named_columns
from ordinal.jobs.errors import ValidationError
from ordinal.operators.inverse import pseudoinverse
from ordinal.operators.products import matmul
from ordinal.operators.strassen import strassen_matmul
from ordinal.operators.tiles import TiledMatrices, get_extents, choose_tile_size
from ordinal.plans.staging import materialize, store_table
from ordinal.sources.matrix_text import read_matrix, read_matrix_files, write_matrix

_PAIR_REASON = """CASE
    WHEN pair_id IS NULL THEN min(reason)
    WHEN NOT any(side = 0) THEN 'missing left file'
    WHEN NOT any(side = 1) THEN 'missing right file'
    WHEN count(reason) > 0 THEN min(if(side = 0, 'left', 'right') || ' file: ' || reason)
    WHEN max(if(side = 0, n_cols, NULL)) != max(if(side = 1, n_rows, NULL)) THEN format_string(
        'shapes do not fit: %d columns on the left, %d rows on the right',
        max(if(side = 0, n_cols, NULL)), max(if(side = 1, n_rows, NULL)))
END"""


def import_matrices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the cells of every well-formed file to `output/cells`, and list malformed files in `output/rejected`."""
    files = read_matrix_files(spark, source)
    store_table(
        files.report.where("reason IS NOT NULL").select(*files.by, "reason"),
        output,
        "rejected",
    )
    return store_table(
        files.cells(files.report.where("reason IS NULL").select(*files.by)),
        output,
        "cells",
    )


def multiply_pair(
    spark: SparkSession, left: str, right: str, output: str, strassen_depth: int = 0
) -> DataFrame:
    """Write the product of two matrix files as text to `output/product`. Invalid files or shapes raise ValueError."""
    a = read_matrix(spark, left)
    b = read_matrix(spark, right)
    shapes = tuple(get_extents(a, b))
    if strassen_depth:
        product = materialize(
            strassen_matmul(a, b, depth=strassen_depth, shapes=shapes)
        )
    else:
        product = materialize(matmul(a, b, shapes=shapes))
    write_matrix(product, f"{output}/product", mode="overwrite")
    return product


def multiply_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the product of every valid pair to `output/products`, and list invalid pairs in `output/rejected`.

    A rerun overwrites both tables, whether or not the previous run completed.
    """
    files = read_matrix_files(spark, source)
    dimension_aggs = named_columns(
        down="max(if(side = 0, n_rows, 0))", inner="max(if(side = 0, n_cols, 0))"
    )
    dimension_aggs += named_columns(across="max(if(side = 1, n_cols, 0))")
    pairs_df = files.report.groupBy("pair_id").agg(
        *named_columns(reason=_PAIR_REASON), *dimension_aggs
    )
    store_table(
        pairs_df.where("reason IS NOT NULL").select("pair_id", "reason"),
        output,
        "rejected",
    )

    valid_df = pairs_df.where("reason IS NULL")
    n_rows, n_inner, n_cols = valid_df.selectExpr(
        *(f"coalesce(max(`{dim}`), 0)" for dim in pairs_df.columns[2:])
    ).first()
    rows = files.rows(valid_df.select("pair_id"))
    shapes = [(n_rows, n_inner), (n_inner, n_cols)]
    left, right = (
        TiledMatrices.from_rows(
            rows.where(f"side = {side}"),
            ["pair_id"],
            choose_tile_size(spark, *shapes),
            shape,
        )
        for side, shape in enumerate(shapes)
    )
    return store_table(left.times(right).cells(), output, "products")


def invert_matrices(
    cells: DataFrame, output: str, max_condition: float = 1e5, tolerance: float = 1e-6
) -> DataFrame:
    """Write each operand's inverse or pseudoinverse to `output/inverses`, or list the operand in `output/rejected`.

    Nothing is written unless each inverse times its matrix is within `tolerance` of the identity in every cell.
    A rerun overwrites both tables, whether or not the previous run completed.
    """
    inverses = pseudoinverse(cells, ("pair_id", "side"), max_condition)
    (max_error_row,) = (
        inverses.errors(cells).selectExpr("max(struct(error, pair_id, side))").first()
    )
    if max_error_row and not max_error_row.error <= tolerance:
        raise ValidationError(
            f"the inverse of pair {max_error_row.pair_id}, side {max_error_row.side} is off by {max_error_row.error:.3g}"
        )
    store_table(
        inverses.report.where("reason IS NOT NULL").select(*inverses.by, "reason"),
        output,
        "rejected",
    )
    return store_table(inverses.cells, output, "inverses")
