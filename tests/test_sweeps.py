"""Test as-of joins, smoothing, nearest greater values and range coverage against Python loops, across many ranges."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest

from ordinal import asof_join
from ordinal.operators.intervals import range_coverage
from ordinal.operators.nearest import nearest_greater
from ordinal.operators.smoothing import exponential_smoothing
from tests.support import assert_rows_equal, make_edge_case_floats, sequence, table

pytestmark = pytest.mark.usefixtures("tiny_tasks")

SERIES_SCHEMA = "idx bigint, series_id int, val double"


def make_series_rows(values, seed):
    rng = random.Random(seed)
    indices = sorted(rng.sample(range(2 * len(values)), len(values)))
    return [
        (idx, rng.choice([1, 1, 1, None, rng.randrange(9)]), val)
        for idx, val in zip(indices, values)
    ]


def test_asof_join(spark):
    left = make_series_rows(make_edge_case_floats(120), 0)
    right = make_series_rows(make_edge_case_floats(30, 1), 1)

    def find_latest_match(idx, key):
        matches = [
            (right_idx, val)
            for right_idx, right_key, val in right
            if right_idx <= idx and key is not None and key == right_key
        ]
        return matches[-1] if matches else (None, None)

    joined_df = asof_join(
        table(spark, left, SERIES_SCHEMA),
        table(spark, right, SERIES_SCHEMA),
        by=["series_id"],
    )
    assert_rows_equal(joined_df, [(*row, *find_latest_match(*row[:2])) for row in left])


@pytest.mark.parametrize("weight", [0.05, 1])
def test_exponential_smoothing(spark, configure, weight):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rows = make_series_rows(
        [None] * 30 + [val for val in make_edge_case_floats(90) if val != 1e300], 2
    )
    levels = {}
    expected = []
    for idx, key, val in rows:
        if val is not None and math.isfinite(val):
            levels[key] = (1 - weight) * levels.get(key, val) + weight * val
        expected.append((idx, key, val, levels.get(key)))
    assert_rows_equal(
        exponential_smoothing(
            table(spark, rows, SERIES_SCHEMA), weight, by=["series_id"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values", [make_edge_case_floats(150), [99.0, *map(float, range(60)), 99.0], []]
)
def test_nearest_greater(spark, values):
    valid_rows = [
        (3 * n, val) for n, val in enumerate(values) if val is not None and val == val
    ]
    expected = []
    for idx, val in valid_rows:
        greater_indices = [
            other_idx for other_idx, other_val in valid_rows if other_val > val
        ]
        preceding = [i for i in greater_indices if i < idx]
        following = [i for i in greater_indices if i > idx]
        expected.append(
            (idx, val, max(preceding, default=None), min(following, default=None))
        )
    assert_rows_equal(nearest_greater(sequence(spark, values, step=3)), expected)


def test_range_coverage(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, None]),
            start := rng.randrange(200),
            start + rng.randint(-2, 9),
        )
        for _ in range(70)
    ]
    rows += [(2, 0, 5), (2, 5, 9), (2, 20, 30), (2, 20, 30), (2, None, 4), (2, 3, None)]
    expected = []
    for key in (1, 2, None):
        depths = Counter(
            idx
            for row_key, *bounds in rows
            if row_key == key and None not in bounds
            for idx in range(*bounds)
        )
        island_id = -1
        for depth, segment in groupby(range(250), depths.__getitem__):
            indices = list(segment)
            island_id += bool(depth) and not depths[indices[0] - 1]
            expected += [(key, indices[0], indices[-1] + 1, depth, island_id)] * bool(
                depth
            )
    intervals_df = table(
        spark, rows, "series_id int, start_idx bigint, stop_idx bigint"
    )
    assert_rows_equal(range_coverage(intervals_df, by=["series_id"]), expected)
