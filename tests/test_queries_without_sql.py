"""Test built-in queries that have no SQL equivalent against brute-force results on the same tables."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from ordinal.queries import (
    learning,
    matrices,
    ordering,
    sequences,
    sparse,
    statistics,
    streams,
    totals,
)
from ordinal.sources.tables import load_table
from tests import brute_force
from tests.support import assert_rows_equal, rank_of, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture
def rows(spark, dataset):
    return (
        lambda table_name, *columns: load_table(spark, dataset, table_name)
        .select(*columns or "*")
        .collect()
    )


def assert_near_rank(sorted_values, value, rank, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    assert (
        min_rank - (relative_error * len(sorted_values) + 1)
        <= rank
        <= max_rank + relative_error * len(sorted_values) + 1
    )


def test_sample_one(spark, dataset, rows):
    candidates = defaultdict(dict)
    for idx, series, val in rows("float_sequence"):
        if val is not None:
            candidates[series][idx] = rank_of(val)
    samples = sequences.sample_one(spark, dataset).collect()
    assert {row.series_id: row.n for row in samples} == {
        series: len(values) for series, values in candidates.items()
    }
    assert all(
        candidates[row.series_id][row.idx] == rank_of(row.val) for row in samples
    )


def test_inversion_count(spark, dataset, rows):
    seen, inversions, ties = [], 0, 0
    for _, val in sorted(rows("float_sequence", "idx", "val")):
        if val is not None:
            insert_pos = bisect_right(seen, rank_of(val))
            inversions += len(seen) - insert_pos
            ties += insert_pos - bisect_left(seen, rank_of(val))
            seen.insert(insert_pos, rank_of(val))
    assert_rows_equal(
        ordering.inversion_count(spark, dataset), [(len(seen), inversions, ties)]
    )


def test_approx_percentiles(spark, dataset, rows):
    sorted_values = sorted(
        val
        for (val,) in rows("float_sequence", "val")
        if val is not None and val == val
    )
    actual = collect_sorted_rows(statistics.approx_percentiles(spark, dataset))
    assert [row[:2] for row in actual] == [
        (p, len(sorted_values)) for p in range(1, 100)
    ]
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    for p, n, val in actual:
        assert_near_rank(sorted_values, val, p * n / 100, 0.001)


def test_approx_rank_against(spark, dataset, rows):
    base = sorted(
        rank_of(val) for (val,) in rows("float_sequence", "val") if val is not None
    )
    probes = {
        key: rank_of(probe)
        for key, probe in rows("lookups", "lookup_id", "probe")
        if probe is not None
    }
    actual = sorted(
        statistics.approx_rank_against(spark, dataset).collect(),
        key=lambda row: probes[row.lookup_id],
    )
    assert sorted(row.lookup_id for row in actual) == sorted(probes)
    assert [row.est_below for row in actual] == sorted(row.est_below for row in actual)
    for key, n, estimate in actual:
        assert (
            n == len(base)
            and abs(estimate - bisect_left(base, probes[key])) <= 0.002 * n + 1
        )


def test_stream_approx_percentiles(spark, dataset, rows):
    values_by_day = defaultdict(list)
    for _, event_at, val in set(rows("element_feed", "element_id", "event_at", "val")):
        if event_at is not None and val is not None:
            values_by_day[event_at.date()].append(val)
    actual = collect_sorted_rows(streams.stream_approx_percentiles(spark, dataset))
    assert [row[:3] for row in actual] == [
        (day, p, len(values_by_day[day]))
        for day in sorted(values_by_day)
        for p in (50, 90, 99)
    ]
    for day, p, n, val in actual:
        assert_near_rank(sorted(values_by_day[day]), val, p * n / 100, 0.01)


def test_strassen_square(spark, dataset, rows):
    pairs = defaultdict(lambda: ([], []))
    for pair, side, *cell in rows("matrix_cells"):
        pairs[pair][side].append(cell)
    expected = [
        (pair, *row)
        for pair, (a, b) in pairs.items()
        if a and b
        for row in brute_force.compute_strassen_products(a, b)
    ]
    assert_rows_equal(matrices.strassen_square(spark, dataset), expected)


def test_list_ranking(spark, dataset, rows):
    assert_rows_equal(
        sparse.list_ranking(spark, dataset),
        brute_force.rank_linked_lists(dict(rows("index_map"))),
    )


def test_power_iteration(spark, dataset, rows):
    expected = brute_force.run_power_iteration(
        rows("sparse_entries", "i", "j", "v"), 20
    )
    assert_rows_equal(sparse.power_iteration(spark, dataset), expected)


def test_stationary_distribution(spark, dataset, rows):
    expected = brute_force.solve_stationary_distribution(
        rows("sparse_entries", "i", "j", "v"), 0.85
    )
    assert dict(
        sparse.stationary_distribution(spark, dataset).collect()
    ) == pytest.approx(expected, rel=1e-9)


def test_approx_gram_matrix(spark, dataset, rows):
    data = np.array(
        [row.vals for row in brute_force.filter_complete_rows(rows("matrix_rows"), 24)]
    )
    gram = data.T @ data
    actual = collect_sorted_rows(learning.approx_gram_matrix(spark, dataset))
    assert [row[:3] for row in actual] == [
        (a, b, len(data)) for a, b in np.ndindex(24, 24)
    ]
    assert all(
        abs(value - gram[a, b]) <= 0.05 * np.sqrt(gram[a, a] * gram[b, b])
        for a, b, _, value in actual
    )


def test_ridge_regression(spark, dataset, rows):
    expected = brute_force.fit_ridge(rows("matrix_rows"), 24, 1.0)
    assert_rows_equal(
        learning.ridge_regression(spark, dataset), enumerate(expected, start=-1)
    )


def test_principal_components(spark, dataset, rows):
    assert_rows_equal(
        learning.principal_components(spark, dataset),
        brute_force.compute_principal_components(rows("matrix_rows"), 24, 3),
    )


def test_isotonic_calibration(spark, dataset, rows):
    labelled = [
        row for row in rows("matrix_rows") if row.vals and row.outcome is not None
    ]
    labelled = [row for row in labelled if brute_force.is_finite(row.vals[0])]
    reference_fit = brute_force.isotonic(
        [(row.vals[0], row.outcome) for row in labelled]
    )
    expected = [(row.i, row.vals[0], reference_fit[row.vals[0]]) for row in labelled]
    assert_rows_equal(learning.isotonic_calibration(spark, dataset), expected)


def test_nonnegative_factorization_error_is_close_to_truncated_svd(
    spark, dataset, rows
):
    indices, weights = brute_force.build_positive_weight_matrix(
        rows("sparse_entries", "i", "j", "v")
    )
    factors = {side: np.zeros((len(indices), 8)) for side in ("left", "right")}
    actual = learning.nonnegative_factorization(spark, dataset).collect()
    for row in actual:
        assert row.weight >= 0
        factors[row.factor][bisect_left(indices, row.idx), row.component] = row.weight
    error = np.linalg.norm(
        weights - factors["left"] @ factors["right"].T
    ) / np.linalg.norm(weights)
    svd_error = np.linalg.norm(
        np.linalg.svd(weights, compute_uv=False)[8:]
    ) / np.linalg.norm(weights)
    assert actual[0].relative_error == pytest.approx(error)
    assert 1 - error**2 >= 0.9 * (1 - svd_error**2)


def test_exponential_smoothing(spark, dataset, rows):
    levels, expected = {}, []
    for idx, series, val in sorted(rows("int_sequence")):
        if val is not None:
            levels[series] = 0.99 * levels.get(series, val) + 0.01 * val
        expected.append((idx, series, levels.get(series)))
    assert_rows_equal(totals.exponential_smoothing(spark, dataset), expected)


def test_nearest_greater(spark, dataset, rows):
    def find_previous_greater(elements):
        stack = []
        for idx, val in elements:
            while stack and stack[-1][1] <= val:
                stack.pop()
            yield stack[-1][0] if stack else None
            stack.append((idx, val))

    valid_rows = sorted(
        row
        for row in rows("float_sequence", "idx", "val")
        if row.val is not None and row.val == row.val
    )
    expected = zip(
        *zip(*valid_rows),
        find_previous_greater(valid_rows),
        reversed([*find_previous_greater(reversed(valid_rows))])
    )
    assert_rows_equal(ordering.nearest_greater(spark, dataset), expected)


def test_sparse_solve_job(spark, dataset, rows):
    edges = [
        (i, j, v)
        for i, j, v in rows("sparse_entries", "i", "j", "v")
        if i != j and 0 < (v or 0) < np.inf
    ]
    labels = {
        i: y if np.isfinite(y or np.nan) else 0
        for i, y in rows("matrix_rows", "i", "response")
    }
    indices = sorted({*labels, *(index for edge in edges for index in edge[:2])})
    system = np.eye(len(indices))
    y = np.array([labels.get(index, 0) for index in indices])
    for i, j, v in edges:
        endpoints = np.searchsorted(indices, [i, j])
        system[np.ix_(endpoints, endpoints)] += [[v, -v], [-v, v]]
    actual = np.array(collect_sorted_rows(sparse.sparse_solve_job(spark, dataset)))
    assert actual[:, 0].tolist() == indices
    assert (
        np.abs(actual[:, 1] - np.linalg.solve(system, y)).max()
        <= 1e-6 * np.abs(y).max()
    )
