"""Tests that sorting, merging and ranking match a Python reference on data with ties and edge-case values."""

from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import combinations

import pytest

from ordinal.operators import ranking, sorting
from ordinal.operators.inversions import count_inversions
from tests.support import (
    NAN,
    assert_rows_equal,
    assert_sequence,
    make_edge_case_floats,
    rank_of,
    sequence,
    table,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")

VALUES = make_edge_case_floats(80)
NON_NULL_ROWS = [(idx, value) for idx, value in enumerate(VALUES) if value is not None]
SORTED_KEYS = sorted(rank_of(value) for _, value in NON_NULL_ROWS)


@pytest.mark.parametrize("values", [VALUES, [2.0] * 40, [3.0, 1.0, 4.0, 1.0, 5.0], []])
def test_sort_is_stable(spark, values):
    order = sorted(range(len(values)), key=lambda idx: rank_of(values[idx]))
    result = sorting.sort_sequence(sequence(spark, values)).select(
        "idx", "src_idx", "val"
    )
    assert_rows_equal(
        result, [(new_idx, idx, values[idx]) for new_idx, idx in enumerate(order)]
    )


def test_descending_sort_is_stable_with_nulls_last(spark):
    order = [
        idx
        for idx, _ in sorted(
            NON_NULL_ROWS, key=lambda element: rank_of(element[1]), reverse=True
        )
    ]
    order += [idx for idx, value in enumerate(VALUES) if value is None]
    assert_sequence(
        sorting.sort_sequence(sequence(spark, VALUES), descending=True),
        order,
        "src_idx",
    )


def test_counting_sort_and_distinct_sort(spark):
    seq = sequence(spark, VALUES)
    assert_sequence(sorting.sort_values(seq), sorted(VALUES, key=rank_of))
    assert_sequence(sorting.sort_distinct(seq), sorted(set(VALUES), key=rank_of))
    assert str(sorting.sort_distinct(sequence(spark, [-0.0])).first().val) == "0.0"


def test_merge_orders_left_input_first_on_ties(spark):
    merged = sorting.merge_sorted(
        sequence(spark, [1.0, 2.0, 2.0, None]), sequence(spark, [0.0, 2.0, NAN])
    )
    expected = [
        (0, 1, 0),
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 2),
        (4, 1, 1),
        (5, 1, 2),
        (6, 0, 3),
    ]
    assert_rows_equal(merged.select("idx", "side", "src_idx"), expected)


def test_audit_detects_out_of_order_rows_across_partitions(spark):
    runs = {
        0: sorted(VALUES, key=rank_of),
        1: VALUES,
        2: [None, NAN],
        3: [0.0, -0.0],
        4: [1.0],
    }
    expected = []
    for run, values in runs.items():
        descents = [
            2 * n
            for n in range(1, len(values))
            if rank_of(values[n]) < rank_of(values[n - 1])
        ]
        expected.append(
            (
                run,
                len(values),
                len(values) - 1,
                len(descents),
                min(descents, default=None),
            )
        )
    rows = [
        (run, 2 * n, value)
        for run, values in runs.items()
        for n, value in enumerate(values)
    ]
    assert_rows_equal(
        sorting.audit_runs(
            table(spark, rows, "run int, idx bigint, val double"), ["run"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("k", "n_rows"),
    [(0, 0), (45, 45), (1_000, len(NON_NULL_ROWS)), (Fraction(1, 100), 1)],
)
def test_top_k(spark, k, n_rows):
    top_rows = sorted(
        NON_NULL_ROWS, key=lambda element: rank_of(element[1]), reverse=True
    )[:n_rows]
    assert_rows_equal(
        sorting.top_k(sequence(spark, VALUES), k),
        [(*element, n + 1) for n, element in enumerate(top_rows)],
    )


def test_equi_depth_buckets_split_ties_across_buckets(spark):
    ordered = sorted(NON_NULL_ROWS, key=lambda element: rank_of(element[1]))
    expected = [(*element, 10 * n // len(ordered)) for n, element in enumerate(ordered)]
    assert_rows_equal(sorting.equi_depth_buckets(sequence(spark, VALUES), 10), expected)


def test_tie_aware_ranks(spark):
    expected = []
    for idx, value in NON_NULL_ROWS:
        n_below = bisect_left(SORTED_KEYS, rank_of(value))
        max_rank = bisect_right(SORTED_KEYS, rank_of(value))
        expected.append(
            (
                idx,
                value,
                n_below + 1,
                max_rank,
                len(set(SORTED_KEYS[:n_below])) + 1,
                max_rank / len(SORTED_KEYS),
            )
        )
    assert_rows_equal(ranking.tie_aware_ranks(sequence(spark, VALUES)), expected)


@pytest.mark.parametrize("base", [make_edge_case_floats(60, seed=5), []])
def test_rank_against(spark, base):
    sort_keys = sorted(map(rank_of, base))
    expected = [
        (idx, value, bisect_left(sort_keys, rank_of(value)))
        for idx, value in NON_NULL_ROWS
    ]
    assert_rows_equal(
        ranking.rank_against(sequence(spark, VALUES), sequence(spark, base)), expected
    )


@pytest.mark.parametrize(
    "values", [VALUES, [float(-n) for n in range(50)], [1.0] * 30, [None, 1.0], []]
)
def test_count_inversions_matches_brute_force(spark, values):
    sort_keys = [rank_of(value) for value in values if value is not None]
    pairs = list(combinations(sort_keys, 2))
    expected = (
        len(sort_keys),
        sum(a > b for a, b in pairs),
        sum(a == b for a, b in pairs),
    )
    assert_rows_equal(count_inversions(sequence(spark, values, step=1000)), [expected])
