"""Tests for the QR and singular value decompositions, using NumPy as the reference."""

import numpy as np
import pytest

from ordinal.jobs.errors import ValidationError
from ordinal.jobs.factors import validate_qr, validate_svd, write_qr, write_svd
from ordinal.models.svd import TruncatedSvd
from ordinal.plans.sizing import ROWS_PER_TASK
from ordinal.queries import learning, sparse
from ordinal.sources.tables import load_table
from tests import brute_force
from tests.event_log import EventLog
from tests.support import CELL_SCHEMA, NAN, array_to_cells, collect_sorted_rows, table


def make_tall_matrix_df(spark, data):
    return table(spark, enumerate(data.tolist()), "i bigint, vals array<double>")


def make_conditioned_matrix(condition_number, n_rows=300, width=6):
    left, _, right = np.linalg.svd(
        np.random.default_rng(0).normal(size=(n_rows, width)), full_matrices=False
    )
    return left * np.geomspace(1, 1 / condition_number, width) @ right


def assert_is_qr(cells, data):
    q, r = np.linalg.qr(data)
    q = q * np.sign(r.diagonal())
    r = r * np.sign(r.diagonal())[:, None]
    actual = np.array([row[-1] for row in collect_sorted_rows(cells)]).reshape(
        -1, data.shape[1]
    )
    assert abs(actual[: len(data)] - q).max() < 1e-8
    assert (abs(actual[len(data) :] - r) <= 1e-8 * np.hypot.reduce(r, axis=0)).all()


def assert_is_svd(cells, matrix, n_components):
    _, _, singular_values, left, right = (
        np.array(collect_sorted_rows(cells)).reshape(n_components, len(matrix), 5).T
    )
    expected = np.linalg.svd(matrix, compute_uv=False)[:n_components]
    scale = expected[0] or 1
    assert abs(singular_values - expected).max() <= 1e-4 * scale
    for operator, source, target in ((matrix, right, left), (matrix.T, left, right)):
        assert (
            np.linalg.norm(
                (operator @ source - singular_values * target) / scale, axis=0
            ).max()
            <= 1e-4
        )
        assert abs(source.T @ source - np.eye(n_components)).max() < 1e-8


@pytest.mark.parametrize("scale", [1, 1e200])
def test_qr_of_ill_conditioned_matrix(spark, scalable_plans, tmp_path, scale):
    data = make_conditioned_matrix(1e6) * scale
    assert_is_qr(write_qr(make_tall_matrix_df(spark, data), 6, str(tmp_path)), data)


def test_qr_is_empty_for_singular_or_wide_matrix(spark, tmp_path):
    for data in (
        make_conditioned_matrix(1e13),
        make_conditioned_matrix(1)[:5],
        np.zeros((9, 6)),
        np.empty((0, 6)),
    ):
        assert (
            write_qr(make_tall_matrix_df(spark, data), 6, str(tmp_path)).collect() == []
        )


def test_incorrect_factors_fail_validation(spark):
    identity = make_tall_matrix_df(spark, np.eye(2))
    with pytest.raises(ValidationError, match="misses a cell"):
        validate_qr(identity, identity, np.array([[1, 1e-6], [0, 1]]))
    with pytest.raises(ValidationError, match="not orthonormal"):
        validate_qr(identity, make_tall_matrix_df(spark, np.eye(2) / 2), 2 * np.eye(2))
    entries = table(spark, array_to_cells([[2, 0], [0.01, 1]]), CELL_SCHEMA)
    with pytest.raises(ValidationError, match="misses the matrix"):
        validate_svd(entries, TruncatedSvd(np.array([2, 1]), identity, identity))


def test_qr_query_matches_numpy(spark, dataset):
    rows = sorted(
        brute_force.filter_complete_rows(
            load_table(spark, dataset, "matrix_rows").collect(), 24
        )
    )
    assert_is_qr(
        learning.tall_qr_job(spark, dataset), np.array([row.vals for row in rows])
    )


@pytest.mark.parametrize(
    "matrix",
    [
        np.outer(np.arange(40.0), np.cos(np.arange(40))) * 1e200,
        np.roll(np.eye(30), 1, 0),
        np.zeros((3, 3)),
    ],
    ids=["rank one", "all values equal", "zero"],
)
def test_svd_of_degenerate_matrices(spark, tmp_path, matrix):
    entries = table(
        spark, [*array_to_cells(matrix), (0, 0, NAN), (99, 99, None)], CELL_SCHEMA
    )
    assert_is_svd(write_svd(entries, 4, str(tmp_path)), matrix, min(4, len(matrix)))


def test_svd_writes_only_new_columns_per_iteration(
    spark, configure, scalable_plans, tmp_path
):
    """The input has one dense row that is split across tasks, and half of its rows are empty."""
    configure(ROWS_PER_TASK, 100)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 600))
    matrix[1:] *= rng.random((599, 600)) < 0.005
    matrix[300:] = 0
    entries = table(
        spark, [cell for cell in array_to_cells(matrix) if cell[2]], CELL_SCHEMA
    )
    log = EventLog(spark)
    assert_is_svd(write_svd(entries, 4, str(tmp_path)), matrix, 4)
    assert log.total("Output Metrics", "Bytes Written") < 400 * matrix[0].nbytes


def test_svd_raises_when_not_converged(spark, tmp_path):
    entries = table(
        spark,
        array_to_cells(np.random.default_rng(0).normal(size=(60, 60))),
        CELL_SCHEMA,
    )
    with pytest.raises(RuntimeError, match="not converged"):
        write_svd(entries, 2, str(tmp_path), max_iterations=1)
    assert not list(tmp_path.iterdir())


def test_svd_query_matches_numpy(spark, dataset, scalable_plans):
    entries = (
        load_table(spark, dataset, "sparse_entries")
        .where("abs(v) < double('inf')")
        .toPandas()
    )
    indices, positions = np.unique(entries[["i", "j"]].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(indices), len(indices)))
    np.add.at(matrix, tuple(positions.reshape(-1, 2).T), entries.v)
    assert_is_svd(sparse.truncated_svd_job(spark, dataset), matrix, 10)
