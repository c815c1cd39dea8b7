"""Matrix multiplication from seven half-size products (Strassen, "Gaussian Elimination Is Not Optimal", 1969).

A cell's quadrant is determined by the parity of its coordinates. This is the usual split with rows
and columns permuted, and it colocates matching parts of all four quadrants in every tile. Quadrant
sums therefore need no shuffle and the recursion needs no Spark jobs: each pair of tiles computes its
contribution to the seven products, and Spark sums the partial results as in any other tiled product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ordinal.functions.numbers import is_finite, floor_power_of_two
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.blocks import Block, zero_padded_product
from ordinal.operators.matrix import join_summary
from ordinal.operators.products import check_inner_dimensions
from ordinal.operators.tiles import Extent, TiledMatrices, choose_tile_size
from ordinal.plans.staging import materialize_with

# Strassen's products 1 to 7: the quadrants of A, and of B, that are summed and then multiplied.
# A negative number means the quadrant is subtracted.
PRODUCTS = {
    1: ((11, 22), (11, 22)),
    2: ((21, 22), (11,)),
    3: ((11,), (12, -22)),
    4: ((22,), (21, -11)),
    5: ((11, 12), (22,)),
    6: ((21, -11), (11, 12)),
    7: ((12, -22), (21, 22)),
}

# The products that sum to each quadrant of the result.
QUADRANTS = {
    11: (1, 4, -5, 7),
    12: (3, 5),
    21: (2, 4),
    22: (1, -2, 3, 6),
}


def strassen_matmul(
    a: DataFrame,
    b: DataFrame,
    by: Sequence[str] = (),
    depth: int = 1,
    shapes: tuple[Extent, Extent] | None = None,
) -> DataFrame:
    """Return the dense product of each pair of matrices of any shape, using `7 ** depth` smaller products.

    Null, NaN and infinite cells count as zero. If given, `shapes` is validated and determines the result's shape.

    This uses doubles and adds cells of different quadrants before multiplying, so the rounding error is
    relative to the largest cells: a 1 added to a 1e17 is lost. `matmul` does not have this precision loss.
    """
    check_inner_dimensions(shapes)
    left, right = TiledMatrices.of(
        a.where(is_finite("v")), b.where(is_finite("v")), by=by
    )
    n_rows, n_cols = (
        (shapes[0][0], shapes[1][1])
        if shapes
        else ("max(left_i) + 1", "max(right_j) + 1")
    )
    product_shapes = _aggregate_per_pair(
        a, b, by, n_rows=f"bigint({n_rows})", n_cols=f"bigint({n_cols})"
    )
    return left.times(right, partial(_multiply_blocks, depth=depth)).dense_cells(
        product_shapes
    )


def strassen_products(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the intermediate results of one Strassen level, with each pair padded to a power-of-two square.

    The output has one row per cell `i, j` of a quadrant, containing that cell of the seven products,
    `m1` to `m7`, and of the result's quadrants, `c11`, `c12`, `c21` and `c22`.
    """
    keys = quote_all(by)
    half_size_expr = floor_power_of_two(
        "max(greatest(left_i, left_j, right_i, right_j))"
    )
    half_sizes, metrics = materialize_with(
        _aggregate_per_pair(a, b, by, half=half_size_expr),
        side="2 * coalesce(max(half), 1)",
    )
    extent = (metrics["side"], metrics["side"])
    half_tile_size = max(1, choose_tile_size(a.sparkSession, extent) // 2)

    def interleave_quadrants(matrix: DataFrame) -> TiledMatrices:
        joined_df = join_summary(
            matrix.where(is_finite("v")).select(*keys, "i", "j", "v"), half_sizes, by
        )
        cells = joined_df.selectExpr(
            *keys,
            "i % half * 2 + i div half AS i",
            "j % half * 2 + j div half AS j",
            "v",
        )
        return TiledMatrices.pack(cells, by, 2 * half_tile_size, extent)

    product_tiles = interleave_quadrants(a).times(
        interleave_quadrants(b), _seven_products_block
    )
    products = replace(
        product_tiles,
        size=half_tile_size,
        columns=tuple(f"m{product_id}" for product_id in PRODUCTS),
    )
    quadrant_exprs = {
        f"c{quadrant}": " ".join(
            f"{'+' if term > 0 else '-'} m{abs(term)}" for term in terms
        )
        for quadrant, terms in QUADRANTS.items()
    }
    cells = products.dense_cells(
        half_sizes.selectExpr(*keys, "half AS n_rows", "half AS n_cols")
    )
    return cells.select("*", *named_columns(**quadrant_exprs))


def _aggregate_per_pair(
    a: DataFrame, b: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate over the coordinates of each matrix pair, dropping pairs in which either matrix is empty."""
    left = a.selectExpr(*quote_all(by), "i AS left_i", "j AS left_j")
    right = b.selectExpr(*quote_all(by), "i AS right_i", "j AS right_j")
    pairs = left.unionByName(right, allowMissingColumns=True).groupBy(*quote_all(by))
    has_both = "count(left_i) > 0 AND count(right_i) > 0"
    return (
        pairs.agg(*named_columns(**aggregates, _has_both=has_both))
        .where("_has_both")
        .drop("_has_both")
    )


def _multiply_blocks(a: Block, b: Block, depth: int) -> Block:
    return _dense_block([_product(a.values[0], b.values[0], depth)])


def _seven_products_block(a: Block, b: Block) -> Block:
    return _dense_block([*_seven_products(a.values[0], b.values[0], 1).values()])


def _dense_block(layers: Sequence[np.ndarray]) -> Block:
    return Block(np.stack(layers), np.ones(layers[0].shape, bool))


def _product(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if depth <= 0 or a.size == b.size == 1:
        return zero_padded_product(a, b)
    products = _seven_products(a, b, depth)
    result = np.empty([2 * dim for dim in products[1].shape])
    for quadrant, terms in QUADRANTS.items():
        _get_quadrant(result, quadrant)[:] = _signed_sum(products, terms)
    return result[: a.shape[0], : b.shape[1]]


def _seven_products(a: np.ndarray, b: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    a_quadrants = _split_quadrants(a)
    b_quadrants = _split_quadrants(b)
    return {
        product_id: _product(
            _signed_sum(a_quadrants, a_terms),
            _signed_sum(b_quadrants, b_terms),
            depth - 1,
        )
        for product_id, (a_terms, b_terms) in PRODUCTS.items()
    }


def _split_quadrants(matrix: np.ndarray) -> dict[int, np.ndarray]:
    padded = np.zeros([dim + dim % 2 for dim in matrix.shape])
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return {quadrant: _get_quadrant(padded, quadrant) for quadrant in QUADRANTS}


def _get_quadrant(matrix: np.ndarray, quadrant: int) -> np.ndarray:
    row, column = divmod(quadrant, 10)
    return matrix[row - 1 :: 2, column - 1 :: 2]


def _signed_sum(operands: Mapping[int, np.ndarray], terms: Sequence[int]) -> np.ndarray:
    return sum(operands[term] if term > 0 else -operands[-term] for term in terms)
