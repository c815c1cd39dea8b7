"""Tests that order statistics match reference values computed from a sorted list."""

import math
import random
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest

from ordinal.jobs.sorting import select_and_validate_kth
from ordinal.operators import approximate, selection, statistics
from tests.support import (
    NAN,
    assert_rows_equal,
    make_edge_case_floats,
    make_edge_case_integers,
    rank_of,
    sequence,
    table,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")

VALUES = make_edge_case_floats(90)
SORTED_VALUES = sorted((value for value in VALUES if value is not None), key=rank_of)
FINITE_VALUES = [value for value in SORTED_VALUES if math.isfinite(value)]


@pytest.mark.parametrize("k", [1, 30, 60, len(SORTED_VALUES)])
def test_kth_value_and_kth_by_sort_in_both_directions(spark, k):
    seq = sequence(spark, VALUES)
    for descending, expected in (
        (False, SORTED_VALUES[k - 1]),
        (True, SORTED_VALUES[-k]),
    ):
        assert_rows_equal(
            selection.kth_value(seq, k, descending=descending),
            [(len(SORTED_VALUES), k, expected)],
        )
        assert_rows_equal(
            selection.kth_by_sort(seq, k, descending=descending), [(k, expected)]
        )


def test_duplicates_are_counted_separately(spark):
    assert_rows_equal(
        selection.kth_value(sequence(spark, [1, 1, 2], "int"), 2), [(3, 2, 1)]
    )
    assert selection.median(sequence(spark, list("ordinal"), "string")) == "l"


@pytest.mark.parametrize(
    ("values", "k"), [([30.0, 10.0, 20.0], 0), ([1.0, None], 2), ([], Fraction(1, 2))]
)
def test_kth_value_rejects_out_of_range_rank(spark, values, k):
    with pytest.raises(ValueError, match="must lie from 1"):
        selection.kth_value(sequence(spark, values), k)


@pytest.mark.parametrize("k", [1, 30, len(SORTED_VALUES)])
def test_select_and_validate_kth_returns_value_and_counts(spark, k):
    sort_keys = [rank_of(value) for value in SORTED_VALUES]
    expected = (
        len(SORTED_VALUES),
        k,
        SORTED_VALUES[k - 1],
        sort_keys.index(sort_keys[k - 1]),
        sort_keys.count(sort_keys[k - 1]),
    )
    assert_rows_equal(select_and_validate_kth(sequence(spark, VALUES), k), [expected])


@pytest.mark.parametrize("values", [VALUES, [4.0], [None]])
def test_percentiles(spark, values):
    ordered = sorted((value for value in values if value is not None), key=rank_of)
    ranks = {
        p: max(1, math.ceil(Fraction(p * len(ordered), 100)))
        for p in range(101)
        if ordered
    }
    assert_rows_equal(
        selection.percentiles(sequence(spark, values)),
        [(p, k, ordered[k - 1]) for p, k in ranks.items()],
    )


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark):
    rows = list(zip(VALUES, make_edge_case_integers(90)))
    expanded = sorted(
        (
            value
            for value, weight in rows
            if value is not None
            for _ in range(weight or 0)
        ),
        key=rank_of,
    )
    deciles = {
        decile: expanded[math.ceil(Fraction(decile * len(expanded), 10)) - 1]
        for decile in range(1, 10)
    }
    expected = [
        (decile, value, bisect_right(expanded, rank_of(value), key=rank_of))
        for decile, value in deciles.items()
    ]
    assert_rows_equal(
        selection.weighted_quantiles(
            table(spark, rows, "val double, w bigint"), "w", 10
        ),
        expected,
    )


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    rows = [
        (idx, rng.choice([None, 1, 1, 2, idx % 9]), value)
        for idx, value in enumerate(VALUES)
    ]
    rows.append((99, 50, None))
    by_key = {
        key: sorted(
            (v for _, row_key, v in rows if row_key == key and v is not None),
            key=rank_of,
        )
        for _, key, _ in rows
    }
    return table(spark, rows, "idx bigint, key int, val double"), by_key


def test_quantiles_by_group(series):
    seq, by_key = series
    quantiles = {
        "least": Fraction(0),
        "q1": Fraction(1, 4),
        "q2": Fraction(1, 2),
        "most": Fraction(1),
    }
    expected = [
        (
            key,
            len(values),
            *(
                values[max(1, math.ceil(q * len(values))) - 1] if values else None
                for q in quantiles.values()
            ),
        )
        for key, values in by_key.items()
    ]
    assert_rows_equal(selection.quantiles_by(seq, ["key"], **quantiles), expected)


def test_kth_per_lookup(spark, series):
    seq, by_key = series
    ranks = (None, -1, 0, 1, 1, 1, 9, 20, len(by_key[1]), 2**40)
    lookups = [(key, k) for key in (None, 1, 2, 50, 404) for k in ranks]
    expected = []
    for key, k in lookups:
        values = [] if key is None else by_key.get(key, [])
        is_valid = k is not None and 1 <= k <= len(values)
        expected.append(
            (key, k, len(values), is_valid, values[k - 1] if is_valid else None)
        )
    assert_rows_equal(
        selection.kth_per_lookup(
            seq, table(spark, lookups, "key int, k bigint"), ["key"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values", [VALUES, [*map(float, range(30)), 500.0, NAN], [None]]
)
def test_robust_outliers(spark, values):
    finite = [
        (idx, value)
        for idx, value in enumerate(values)
        if value is not None and math.isfinite(value)
    ]
    expected = []
    if finite:
        median = sorted(value for _, value in finite)[(len(finite) - 1) // 2]
        mad = sorted(abs(value - median) for _, value in finite)[(len(finite) - 1) // 2]
        expected = [
            (idx, value, median, mad)
            for idx, value in finite
            if abs(value - median) > 5 * mad
        ]
    assert_rows_equal(statistics.robust_outliers(sequence(spark, values)), expected)


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 20), Fraction(1, 4), Fraction(49, 100)]
)
def test_trimmed_mean_splits_ties_at_cutoff(spark, share):
    n_trimmed = math.floor(share * len(FINITE_VALUES))
    retained = FINITE_VALUES[n_trimmed : len(FINITE_VALUES) - n_trimmed]
    expected = (
        len(FINITE_VALUES),
        retained[0],
        retained[-1],
        np.mean(retained),
        np.clip(FINITE_VALUES, retained[0], retained[-1]).mean(),
    )
    assert_rows_equal(
        statistics.trimmed_mean(sequence(spark, VALUES), share), [expected]
    )


def test_trimmed_mean_without_finite_values(spark):
    assert_rows_equal(
        statistics.trimmed_mean(sequence(spark, [NAN, None])),
        [(0, None, None, None, None)],
    )


@pytest.mark.parametrize(("width", "step"), [(1, 1), (6, 1), (25, 1000), (500, 1)])
def test_moving_median(spark, width, step):
    finite = [
        (n * step, value) for n, value in enumerate(VALUES) if value in FINITE_VALUES
    ]
    frames = [
        sorted(value for _, value in finite[max(0, n - width + 1) : n + 1])
        for n in range(len(finite))
    ]
    expected = [
        (*element, frame[(len(frame) - 1) // 2])
        for element, frame in zip(finite, frames)
    ]
    assert_rows_equal(
        statistics.moving_median(sequence(spark, VALUES, step=step), width), expected
    )


def test_rank_correlation_uses_mean_ranks(spark):
    amounts = make_edge_case_integers(90)
    pairs = [
        (rank_of(x), rank_of(y))
        for x, y in zip(VALUES, amounts)
        if x is not None and y is not None
    ]
    ranks = [
        [
            bisect_left(sorted(side), key) + bisect_right(sorted(side), key)
            for key in side
        ]
        for side in zip(*pairs)
    ]
    seq = sequence(spark, VALUES)
    result = statistics.rank_correlation(seq, sequence(spark, amounts, "bigint"))
    assert_rows_equal(result, [(len(pairs), np.corrcoef(ranks)[0, 1])])
    assert_rows_equal(
        statistics.rank_correlation(seq, sequence(spark, [7.0] * 90)),
        [(len(SORTED_VALUES), None)],
    )


def test_distribution_drift(spark):
    sort_keys = [rank_of(value) for value in VALUES if value is not None]
    halves = sorted(sort_keys[: len(sort_keys) // 2]), sorted(
        sort_keys[len(sort_keys) // 2 :]
    )

    def cdf_distance(value):
        first_cdf, second_cdf = (
            Fraction(bisect_right(half, rank_of(value)), len(half)) for half in halves
        )
        return abs(first_cdf - second_cdf)

    ks_location = max(SORTED_VALUES, key=cdf_distance)
    expected = (*map(len, halves), float(cdf_distance(ks_location)), ks_location)
    assert_rows_equal(
        statistics.distribution_drift(sequence(spark, VALUES)), [expected]
    )
    assert_rows_equal(
        statistics.distribution_drift(sequence(spark, [1.0])), [(0, 1, None, None)]
    )


def test_approximations_stay_within_error_bounds(spark):
    values = make_edge_case_floats(20_000, seed=7)
    sort_keys = sorted(rank_of(value) for value in values if value is not None)
    numbers = [value for kind, value in sort_keys if kind == 0]
    base = sequence(spark, values)

    percentile_rows = sorted(approximate.approx_percentiles(base, error=0.01).collect())
    assert [(row.p, row.n) for row in percentile_rows] == [
        (p, len(numbers)) for p in range(1, 100)
    ]
    for p, n, value in percentile_rows:
        assert (
            bisect_left(numbers, value) - 0.01 * n
            <= p * n / 100
            <= bisect_right(numbers, value) + 0.01 * n + 1
        )

    ranked_rows = approximate.approx_rank_against(
        sequence(spark, VALUES), base, error=0.01
    ).collect()
    assert len(ranked_rows) == len(SORTED_VALUES)
    for row in ranked_rows:
        assert row.n == len(sort_keys)
        assert (
            abs(row.est_below - bisect_left(sort_keys, rank_of(row.val)))
            <= 0.01 * row.n + 1
        )


def test_approximations_with_only_null_and_nan(spark):
    base = sequence(spark, [None, NAN])
    assert_rows_equal(approximate.approx_percentiles(base), [])
    assert_rows_equal(
        approximate.approx_rank_against(sequence(spark, [1.0, NAN]), base),
        [(0, 1.0, 1, 0), (1, NAN, 1, 0)],
    )
