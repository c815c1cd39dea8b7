"""Test that models match single-machine reference implementations and ignore incomplete rows."""

import numpy as np
import pytest

from ordinal.jobs.training import train_components, train_ridge
from ordinal.models.factorization import factorize
from ordinal.models.isotonic import calibrate, fit_isotonic
from ordinal.models.moments import approx_gram_matrix, covariance_matrix
from ordinal.models.thresholds import find_best_thresholds
from ordinal.plans.sizing import ROWS_PER_TASK
from tests import brute_force
from tests.support import (
    CELL_SCHEMA,
    INF,
    NAN,
    assert_rows_equal,
    array_to_cells,
    collect_sorted_rows,
    table,
)

TRAINING_SCHEMA = "i bigint, vals array<double>, response double, outcome boolean"
INCOMPLETE_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0] * 4,
    [1.0, None, 1.0],
    [NAN, 1.0, 1.0],
    [1.0, 1.0, -INF],
    [INF, 1.0, 1.0],
]


def make_training_df(spark, data, responses=(), outcomes=()):
    labels = zip([*responses, *[None] * len(data)], [*outcomes, *[None] * len(data)])
    rows = [
        *((vals, *label) for vals, label in zip(data.tolist(), labels)),
        *((v, 1.0, True) for v in INCOMPLETE_VECTORS),
    ]
    return table(spark, [(i, *row) for i, row in enumerate(rows)], TRAINING_SCHEMA)


@pytest.fixture
def data():
    return np.random.default_rng(0).normal(size=(60, 3)) @ [
        [3, 1, 0],
        [0, 1, 1],
        [0, 0, 0.2],
    ]


def test_covariance_is_numerically_stable_with_large_mean(spark, configure, data):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    shifted = data + 1e8
    actual = np.array(
        collect_sorted_rows(covariance_matrix(make_training_df(spark, shifted), 3))
    )
    np.testing.assert_allclose(actual[:, 2], (shifted.T @ shifted).ravel())
    np.testing.assert_allclose(actual[:, 3], np.cov(data.T).ravel(), atol=1e-6)
    assert_rows_equal(covariance_matrix(make_training_df(spark, data[:1]), 3), [])


def test_approx_gram_matrix_samples_outlier_row(spark):
    data = np.random.default_rng(1).normal(size=(30_000, 3))
    data[17, 0], data[:, 2] = 1e6, 0
    training_df = make_training_df(spark, data)
    gram = data.T @ data
    actual = np.array(
        collect_sorted_rows(approx_gram_matrix(training_df, 3, error=0.2))
    )
    estimate = actual[:, 3].reshape(3, 3)
    assert set(actual[:, 2]) == {len(data)}
    assert np.all(
        np.abs(estimate - gram)
        <= 0.2 * np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    )
    assert not np.allclose(estimate, gram)
    np.testing.assert_allclose(
        collect_sorted_rows(
            approx_gram_matrix(training_df.repartition(3), 3, error=0.2)
        ),
        actual,
    )


def test_train_ridge_saves_model_and_predicts_unlabelled_rows(spark, tmp_path, data):
    responses = 5 + data @ [1, -2, 0.5]
    training_df = make_training_df(spark, data, [*responses[:45], NAN, INF])
    expected = brute_force.fit_ridge(training_df.collect(), 3, 0.01)
    assert_rows_equal(
        train_ridge(training_df, 3, str(tmp_path), penalty=0.01),
        enumerate(expected, start=-1),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/predictions"),
        enumerate(expected[0] + data @ expected[1:]),
    )


def test_train_components_saves_model_and_centred_projections(spark, tmp_path, data):
    training_df = make_training_df(spark, data + 10)
    expected = brute_force.compute_principal_components(training_df.collect(), 3, 2)
    assert_rows_equal(train_components(training_df, 3, str(tmp_path), 2), expected)
    projections = [
        row[1]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/projections"))
    ]
    np.testing.assert_allclose(
        projections,
        (data - data.mean(axis=0)) @ np.array(expected)[:, 2].reshape(2, 3).T,
    )


@pytest.mark.parametrize("train", [train_ridge, train_components])
def test_insufficient_training_data_returns_empty_model(spark, tmp_path, data, train):
    assert_rows_equal(train(make_training_df(spark, data[:1]), 3, str(tmp_path)), [])


def test_best_thresholds_match_exhaustive_search(spark, tiny_tasks, data):
    data, outcomes = data.round(), (data[:55, 0] < data[:55, 1]).tolist()
    expected = []
    for j, column in enumerate(data[:55].T):
        n_errors, threshold, flipped = min(
            (sum(((column > threshold) != flipped) != outcomes), threshold, flipped)
            for threshold in column
            for flipped in (False, True)
        )
        expected.append((j, threshold, not flipped, n_errors))
    assert_rows_equal(
        find_best_thresholds(make_training_df(spark, data, outcomes=outcomes), 3),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [4, 1_000])
def test_isotonic_fit_is_independent_of_partitioning(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    rng = np.random.default_rng(2)
    scores = [*rng.normal(size=200).round(2).tolist(), *[0.0, -0.0] * 30]
    points = [(score, bool(rng.normal() < score)) for score in scores]
    training_df = table(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "i bigint, score double, outcome boolean",
    )
    reference_fit = brute_force.isotonic(points) | {99.0: 1.0}

    scores_df = table(spark, enumerate([*scores, 99.0]), "i bigint, score double")
    expected = [
        (i, score, reference_fit[score]) for i, score in enumerate([*scores, 99.0])
    ]
    assert_rows_equal(calibrate(scores_df, fit_isotonic(training_df)), expected)


def test_factorization_recovers_held_out_cells_of_synthetic_block_matrix(spark):
    rng = np.random.default_rng(3)
    left, right = (
        np.eye(3)[np.arange(n) % 3] * rng.uniform(1, 2, (n, 1)) for n in (90, 75)
    )
    ground_truth = left @ right.T
    held_out = (rng.random(ground_truth.shape) < 0.05) & (ground_truth > 0)
    observed = np.where(held_out, 0, ground_truth)
    entries = [(i, j, v / 2) for i, j, v in array_to_cells(observed) if v] * 2 + [
        (0, 1, NAN),
        (0, 2, -4.0),
        (1, 0, None),
    ]

    model = factorize(table(spark, entries, CELL_SCHEMA), rank=3)
    w, h = (
        np.array([row[1] for row in collect_sorted_rows(factor)])
        for factor in (model.left, model.right)
    )
    assert w.min() >= 0 and h.min() >= 0
    assert model.relative_error == pytest.approx(
        np.linalg.norm(observed - w @ h.T) / np.linalg.norm(observed)
    )
    assert np.linalg.norm((ground_truth - w @ h.T)[held_out]) < 0.2 * np.linalg.norm(
        ground_truth[held_out]
    )
    with pytest.raises(RuntimeError, match="did not converge in 1 iterations"):
        factorize(table(spark, entries, CELL_SCHEMA), rank=3, max_iterations=1)
