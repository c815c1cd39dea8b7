"""Test matrix operators against NumPy, using tiles small enough that every matrix spans several."""

import numpy as np
import pytest

from ordinal.operators import matrix as ops
from ordinal.operators import sparse
from ordinal.operators.products import matmul, matrix_power
from ordinal.operators.strassen import strassen_matmul, strassen_products
from ordinal.operators.tiles import TiledMatrices
from ordinal.plans.sizing import ROWS_PER_TASK
from tests.brute_force import compute_strassen_products
from tests.event_log import EventLog
from tests.support import (
    CELL_SCHEMA,
    INF,
    NAN,
    assert_rows_equal,
    array_to_cells,
    make_matrix_df,
    table,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")

WIDE = [[3, 4, 5], [7, 8, 9]]
TALL = [[2, 3], [3, 8], [8, 3]]
MATMUL_METHODS = [matmul, strassen_matmul, sparse.sparse_matmul]


def make_integer_matrix(*shape, seed=0):
    return np.random.default_rng(seed).integers(-5, 6, shape)


def make_keyed_matrices_df(spark, arrays):
    rows = [
        (key, *cell) for key, array in arrays.items() for cell in array_to_cells(array)
    ]
    return table(spark, rows, f"key int, {CELL_SCHEMA}")


def test_to_matrix_explodes_rows_into_cells(spark):
    rows_df = table(
        spark, [(4, [0.0, None, NAN]), (5, []), (6, None)], "i int, vals array<double>"
    )
    assert_rows_equal(ops.to_matrix(rows_df), [(4, 0, 0.0), (4, 1, None), (4, 2, NAN)])


def test_shape(spark):
    assert_rows_equal(ops.shape(make_matrix_df(spark, WIDE)), [(2, 3, 6, True)])
    assert_rows_equal(
        ops.shape(table(spark, [(2**40, 2**40, None)], CELL_SCHEMA)),
        [(2**40 + 1, 2**40 + 1, 1, False)],
    )
    assert_rows_equal(ops.shape(table(spark, [], CELL_SCHEMA)), [(0, 0, 0, True)])


def test_offset_transpose_and_block(spark):
    matrix_df = make_matrix_df(spark, WIDE)
    assert_rows_equal(
        ops.offset(matrix_df, -3, -5),
        [(i + 3, j + 5, v) for i, j, v in array_to_cells(WIDE)],
    )
    assert_rows_equal(ops.transpose(matrix_df), array_to_cells(np.transpose(WIDE)))
    assert_rows_equal(ops.block(matrix_df, (1, 2), (1, 3)), array_to_cells([[8, 9]]))


def test_split_quadrants_and_assemble_round_trip(spark):
    array = make_integer_matrix(7, 5)
    quadrants_df = ops.split_quadrants(make_matrix_df(spark, array))
    assert_rows_equal(
        quadrants_df.where("quadrant = 12").drop("quadrant"),
        array_to_cells(array[:4, 4:]),
    )
    grid = [
        [quadrants_df.where(f"quadrant = {10 * row + column}") for column in (1, 2)]
        for row in (1, 2)
    ]
    assert_rows_equal(ops.assemble(grid), array_to_cells(array))
    assert_rows_equal(ops.assemble(grid, block_shape=(4, 4)), array_to_cells(array))


def test_pad(spark):
    assert_rows_equal(
        ops.pad(make_matrix_df(spark, WIDE)),
        array_to_cells(np.pad(WIDE, ((0, 2), (0, 1)))),
    )
    assert_rows_equal(ops.pad(make_matrix_df(spark, [[2]])), array_to_cells([[2]]))
    edge_case_df = table(spark, [(0, 0, None), (1, 1, NAN), (0, 2, -INF)], CELL_SCHEMA)
    assert_rows_equal(
        ops.pad(edge_case_df, to=(2, 5)),
        array_to_cells([[0, 0, -INF, 0, 0], [0, NAN, 0, 0, 0]]),
    )


def test_missing_cells_are_zero_in_sums_and_omitted_from_hadamard_product(spark):
    a = table(spark, [(0, 0, 1.0), (1, 1, 2.0), (2, 2, None), (3, 3, INF)], CELL_SCHEMA)
    b = table(spark, [(1, 1, 2.0), (2, 2, 4.0), (3, 3, INF), (4, 4, 5.0)], CELL_SCHEMA)
    assert_rows_equal(
        ops.add(a, b), [(0, 0, 1.0), (1, 1, 4.0), (2, 2, 4.0), (3, 3, INF), (4, 4, 5.0)]
    )
    assert_rows_equal(
        ops.subtract(a, b),
        [(0, 0, 1.0), (1, 1, 0.0), (2, 2, -4.0), (3, 3, NAN), (4, 4, -5.0)],
    )
    assert_rows_equal(ops.hadamard(a, b), [(1, 1, 4.0), (2, 2, None), (3, 3, INF)])


@pytest.mark.parametrize("shape", [(5, 7), (2, 40), (30, 1)])
def test_summed_area_table(spark, shape):
    array = make_integer_matrix(*shape)
    array[-1, -1] = 0
    sparse_cells = [
        *(cell for cell in array_to_cells(array) if cell[2]),
        (shape[0] - 1, shape[1] - 1, NAN),
    ]
    assert_rows_equal(
        ops.summed_area_table(table(spark, sparse_cells, CELL_SCHEMA)),
        array_to_cells(array.cumsum(axis=0).cumsum(axis=1)),
    )


@pytest.mark.parametrize("multiply", MATMUL_METHODS)
def test_matmul_small_and_empty_matrices(spark, multiply):
    assert_rows_equal(
        multiply(make_matrix_df(spark, WIDE), make_matrix_df(spark, TALL)),
        array_to_cells([[58, 56], [110, 112]]),
    )
    assert_rows_equal(
        multiply(make_matrix_df(spark, WIDE), table(spark, [], CELL_SCHEMA)), []
    )


@pytest.mark.parametrize("multiply", MATMUL_METHODS)
def test_matmul_by_key_with_mixed_shapes(spark, multiply):
    shapes = [(1, 1, 1), (1, 2, 2), (5, 1, 7), (4, 4, 4), (2, 130, 2), (31, 7, 29)]
    left = {
        key: make_integer_matrix(n_rows, n_inner, seed=key)
        for key, (n_rows, n_inner, _) in enumerate(shapes)
    }
    right = {
        key: make_integer_matrix(n_inner, n_cols, seed=key + 50)
        for key, (_, n_inner, n_cols) in enumerate(shapes)
    }
    result = multiply(
        make_keyed_matrices_df(spark, left | {98: WIDE}),
        make_keyed_matrices_df(spark, right | {99: TALL}),
        by=["key"],
    )
    assert_rows_equal(
        result,
        [
            (key, *cell)
            for key in left
            for cell in array_to_cells(left[key] @ right[key])
        ],
    )


@pytest.mark.parametrize("multiply", [matmul, sparse.sparse_matmul])
def test_matmul_omits_cells_without_matching_inner_index(spark, multiply):
    large_idx = 10**6
    a = [
        (0, 0, 0.0),
        (0, 1, NAN),
        (1, 1, 2.0),
        (2, 2, 1.0),
        (large_idx, large_idx, 3.0),
        (1, 7, 1.0),
    ]
    b = [(0, 0, 5.0), (1, 1, 4.0), (1, 2, None), (2, 0, INF), (large_idx, 1, 2.0)]
    assert_rows_equal(
        multiply(table(spark, a, CELL_SCHEMA), table(spark, b, CELL_SCHEMA)),
        [(0, 0, 0.0), (1, 1, 8.0), (large_idx, 1, 6.0)],
    )


@pytest.mark.parametrize("multiply", [matmul, strassen_matmul])
def test_matmul_with_missing_tiles_and_broadcast_routing(
    spark, configure, scalable_plans, multiply
):
    configure(ROWS_PER_TASK, 900)
    a = make_integer_matrix(280, 70)
    b = make_integer_matrix(70, 250, seed=1)
    a[:150, :30] = b[30:60, 100:] = 0
    left, right = (
        table(spark, [cell for cell in array_to_cells(array) if cell[2]], CELL_SCHEMA)
        for array in (a, b)
    )
    assert_rows_equal(multiply(left, right), array_to_cells(a @ b))


def test_tile_is_shuffled_once_per_target_panel(spark, configure):
    configure(ROWS_PER_TASK, 10_000)
    array = make_integer_matrix(32, 32)
    tiles = TiledMatrices.pack(
        make_matrix_df(spark, array), (), 2, array.shape
    ).materialized()
    log = EventLog(spark)
    product = tiles.times(tiles)
    n_routing_records = log.total("Shuffle Write Metrics", "Shuffle Records Written")
    assert_rows_equal(product.cells(), array_to_cells(array @ array))
    n_tiles, panels_per_tile = 2 * 16 * 16, 4
    assert n_routing_records <= n_tiles
    assert (
        log.total("Shuffle Write Metrics", "Shuffle Records Written")
        - n_routing_records
        == n_tiles * panels_per_tile
    )


@pytest.mark.parametrize("multiply", [matmul, strassen_matmul])
def test_matmul_rejects_incompatible_declared_shapes(spark, multiply):
    with pytest.raises(ValueError, match="cannot be multiplied"):
        multiply(
            make_matrix_df(spark, WIDE),
            make_matrix_df(spark, WIDE),
            shapes=((2, 3), (2, 3)),
        )


def test_strassen_matmul_recurses_to_single_cells(spark):
    a = make_integer_matrix(7, 5)
    b = make_integer_matrix(5, 6, seed=1)
    assert_rows_equal(
        strassen_matmul(make_matrix_df(spark, a), make_matrix_df(spark, b), depth=3),
        array_to_cells(a @ b),
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([[3]], [[4]]),
        ([[3]], [[4, 1], [5, 2]]),
        (make_integer_matrix(5, 9), make_integer_matrix(7, 3, seed=1)),
    ],
)
def test_strassen_products_match_brute_force(spark, a, b):
    assert_rows_equal(
        strassen_products(make_matrix_df(spark, a), make_matrix_df(spark, b)),
        compute_strassen_products(array_to_cells(a), array_to_cells(b)),
    )


def test_strassen_products_with_large_inner_dimension(spark):
    a = make_integer_matrix(2, 70)
    b = make_integer_matrix(70, 2, seed=1)
    assert_rows_equal(
        strassen_products(make_matrix_df(spark, a), make_matrix_df(spark, b)),
        compute_strassen_products(array_to_cells(a), array_to_cells(b)),
    )


@pytest.mark.parametrize("exponent", [1, 4, 5])
def test_matrix_power_pads_to_square(spark, exponent):
    array = make_integer_matrix(4, 6)
    matrix_df = table(spark, [*array_to_cells(array), (6, 0, NAN)], CELL_SCHEMA)
    expected = np.linalg.matrix_power(np.pad(array, ((0, 3), (0, 1))), exponent)
    assert_rows_equal(matrix_power(matrix_df, exponent), array_to_cells(expected))


def test_matrix_power_of_nilpotent_matrix_is_zero(spark):
    assert_rows_equal(
        matrix_power(table(spark, [(0, 1, 5.0)], CELL_SCHEMA), 4),
        array_to_cells(np.zeros((2, 2))),
    )


def test_duplicate_sparse_entries_are_summed(spark):
    entries = [
        *[(0, 1, 1.0)] * 20,
        (0, 2, NAN),
        (3, 0, 2.0),
        (3, 0, -2.0),
        (3, 5, 1.0),
        (4, 4, None),
    ]
    entries = table(spark, entries, CELL_SCHEMA)
    assert_rows_equal(
        sparse.to_csr(entries),
        [(0, 1, 20.0, 0, 0, 1), (3, 0, 0.0, 1, 1, 2), (3, 5, 1.0, 2, 1, 2)],
    )

    dense_rows = [(0, [1.0, 1.0]), (1, [0.5, -1.0]), (2, [1.0, 1.0]), (5, [1.0, None])]
    product = sparse.sparse_dense_product(
        entries, table(spark, dense_rows, "i bigint, vals array<double>"), 2
    )
    assert_rows_equal(product, [(0, [10.0, -20.0]), (3, [0.0, 0.0])])
    vector = table(spark, [(1, 0.5)], "i bigint, x double")
    assert_rows_equal(
        sparse.matrix_vector_product(entries, vector), [(0, 20, 10.0), (3, 3, 0.0)]
    )
