"""Tests for single-task and tiled matrix inversion, using NumPy as the reference."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from ordinal.cli import main
from ordinal.jobs import matrices as jobs
from ordinal.jobs.errors import ValidationError
from ordinal.operators.inverse import pseudoinverse
from ordinal.plans.sizing import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK
from ordinal.queries.matrices import matrix_inverse_job
from ordinal.sources.tables import load_table
from tests.event_log import EventLog
from tests.support import (
    CELL_SCHEMA,
    INF,
    NAN,
    assert_rows_equal,
    array_to_cells,
    table,
)

OPERAND_SCHEMA = f"pair_id bigint, side int, {CELL_SCHEMA}"


def make_conditioned_matrix(height, width, condition_number):
    rng = np.random.default_rng(height * width)
    rank = min(height, width)
    left, right = (
        np.linalg.qr(rng.normal(size=(dim, rank)))[0] for dim in (height, width)
    )
    return left * np.geomspace(1, 1 / condition_number, rank) @ right.T


def make_operands_df(spark, matrices):
    return table(
        spark,
        [(n, 0, *cell) for n, cells in enumerate(matrices) for cell in cells],
        OPERAND_SCHEMA,
    )


def collect_arrays(df):
    cells_by_key = defaultdict(list)
    for pair_id, side, i, j, v in df.select("pair_id", "side", "i", "j", "v").collect():
        cells_by_key[pair_id, side].append(
            (i, j, v if v is not None and np.isfinite(v) else 0)
        )
    arrays = {}
    for key, cells in cells_by_key.items():
        i, j, v = zip(*cells)
        arrays[key] = np.zeros((max(i) + 1, max(j) + 1))
        arrays[key][i, j] = v
    return arrays


def assert_inverts(inverses, cells):
    actual = collect_arrays(inverses)
    assert inverses.count() == sum(inverse.size for inverse in actual.values())
    for key, array in collect_arrays(cells).items():
        if key in actual:
            expected = np.linalg.pinv(array)
            assert np.linalg.cond(array) <= 1e10
            np.testing.assert_allclose(
                actual[key], expected, rtol=0, atol=1e-8 * np.abs(expected).max()
            )
        else:
            assert np.linalg.cond(array) > 1e5


@pytest.mark.parametrize("task_size", [DEFAULT_ROWS_PER_TASK, 9])
def test_inverts_same_matrices_regardless_of_task_size(
    spark, configure, scalable_plans, tmp_path, task_size
):
    configure(ROWS_PER_TASK, task_size)
    full_rank = [
        *(
            array_to_cells(make_conditioned_matrix(*shape, 1e5))
            for shape in [(7, 7), (8, 4), (4, 8)]
        ),
        *(
            array_to_cells(make_conditioned_matrix(4, 4, 10) * scale)
            for scale in (1e200, 1e-200)
        ),
        [(0, 0, -4.0)],
        [(11, 0, 2.0)],
        [
            (0, 3, 1.0),
            (1, 2, 2.0),
            (2, 1, 3.0),
            (3, 0, 4.0),
            (0, 0, NAN),
            (1, 1, INF),
            (4, 3, None),
        ],
    ]
    singular = [
        array_to_cells(make_conditioned_matrix(6, 5, 1e7)),
        array_to_cells(make_conditioned_matrix(5, 6, 1e11)),
        array_to_cells(np.ones((4, 4))),
    ]
    singular += [
        [(5, 5, 1.0)],
        array_to_cells(make_conditioned_matrix(4, 4, 10) * [1, 0, 1, 1]),
    ]
    cells = make_operands_df(
        spark, [*full_rank, *singular, [(0, 0, 0.0), (1, 1, None)]]
    )

    assert_inverts(jobs.invert_matrices(cells, str(tmp_path)), cells)
    reasons = [*["singular or nearly singular"] * len(singular), "all cells are zero"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected").drop("side"),
        enumerate(reasons, len(full_rank)),
    )


def test_tiled_inversion_has_bounded_write_amplification(spark, configure):
    configure(ROWS_PER_TASK, 50**2)
    matrix = make_conditioned_matrix(120, 100, 100)
    cells = make_operands_df(spark, [array_to_cells(matrix)])
    log = EventLog(spark)
    result = pseudoinverse(cells, ["pair_id", "side"])
    assert log.total("Output Metrics", "Bytes Written") < 25 * matrix.nbytes
    assert result.cells.count() == matrix.size
    assert_inverts(result.cells, cells)


def test_high_rank_does_not_cause_false_rejection(spark):
    """The Frobenius bound exceeds 1e10 for all three matrices, but the condition number does only for the last."""
    spectra = [[1.0] * 32 + [1e-9] * 32, [1.0] * 63 + [5e-10], [1.0] * 63 + [5e-11]]
    cells = make_operands_df(
        spark,
        [[(n, 63 - n, value) for n, value in enumerate(values)] for values in spectra],
    )
    result = pseudoinverse(cells, ["pair_id", "side"], max_condition=2e9)
    assert_rows_equal(
        result.report.select("pair_id", "reason"),
        [(0, None), (1, None), (2, "singular or nearly singular")],
    )
    arrays = collect_arrays(cells)
    for key, inverse in collect_arrays(result.cells).items():
        np.testing.assert_allclose(inverse @ arrays[key], np.eye(64), rtol=0, atol=1e-6)


def test_incorrect_inverse_fails_job(spark, tmp_path, monkeypatch):
    def truncated_pseudoinverse(*args):
        result = pseudoinverse(*args)
        return replace(result, cells=result.cells.where("i = 0"))

    monkeypatch.setattr(jobs, "pseudoinverse", truncated_pseudoinverse)
    with pytest.raises(ValidationError, match="pair 0, side 0"):
        jobs.invert_matrices(
            make_operands_df(spark, [array_to_cells([[1, 2], [3, 4]])]), str(tmp_path)
        )
    assert not (tmp_path / "inverses").exists()


def test_invert_command_overwrites_existing_output(spark, tmp_path):
    make_operands_df(
        spark, [[(0, 0, 4.0)], [(0, 0, 5e-324)], [(10**12, 10**12, 1.0)]]
    ).write.parquet(f"{tmp_path}/cells")
    make_operands_df(spark, [[(3, 3, 3.0)]]).write.parquet(f"{tmp_path}/out/inverses")
    main(["invert", f"{tmp_path}/cells", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/inverses"), [(0, 0, 0, 0, 0.25)]
    )
    rejected = [
        (1, 0, "the inverse is too large for doubles"),
        (2, 0, "singular or nearly singular"),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/rejected"), rejected)


def test_inverse_query_matches_numpy(spark, dataset, scalable_plans):
    cells = load_table(spark, dataset, "matrix_cells")
    inverses = matrix_inverse_job(spark, dataset)
    assert inverses.dtypes == cells.dtypes
    assert_inverts(inverses, cells)
