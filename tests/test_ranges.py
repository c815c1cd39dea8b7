"""Test range query operators against a brute-force scan of each range."""

import random
from fractions import Fraction
from math import ceil

import pytest

from ordinal.operators.distinct import moving_distinct, range_distinct
from ordinal.operators.moving_extremes import moving_extremes
from ordinal.operators.overlaps import range_overlaps
from ordinal.operators.range_extremes import range_extremes
from ordinal.operators.range_join import narrowest_covering_range
from ordinal.operators.wavelet import range_statistics
from tests.event_log import EventLog
from tests.support import (
    assert_rows_equal,
    make_edge_case_floats,
    make_edge_case_integers,
    rank_of,
    sequence,
    table,
)

LOOKUP_SCHEMA = "lookup_id bigint, start_idx bigint, stop_idx bigint, probe double"
QUANTILE_FRACTIONS = {
    "least": Fraction(0),
    "third": Fraction(1, 3),
    "greatest": Fraction(1),
}


def make_edge_case_lookups(n, extent):
    """Return lookup rows with short, long, empty, reversed, duplicate and unbounded ranges; about a third start at 0."""
    rng, rows = random.Random(n), []
    for lookup_id, probe in enumerate(make_edge_case_floats(n, seed=1)):
        start = rng.choice(
            [0, rng.randrange(-5, extent), rng.randrange(extent // 2, extent)]
        )
        rows.append(
            (
                lookup_id,
                start,
                start + rng.choice([-3, 0, 1, 7, 7, 40, rng.randrange(extent)]),
                probe,
            )
        )
    return rows + [
        (-1, None, 5, 0.5),
        (-2, 5, None, 0.5),
        (-3, 10 * extent, 2**63 - 1, 0.5),
    ]


def get_sorted_values_in_range(values, step, start, stop):
    if None in (start, stop):
        return []
    return sorted(
        (
            val
            for n, val in enumerate(values)
            if val is not None and start <= n * step < stop
        ),
        key=rank_of,
    )


@pytest.mark.parametrize("n_lookups", [12, 150])
def test_narrowest_covering_range(spark, tiny_tasks, scalable_plans, n_lookups):
    values = make_edge_case_integers(200)
    lookups = make_edge_case_lookups(n_lookups, 500)
    expected = []
    for idx, val in zip(range(0, 600, 3), values):
        covering = [
            (b - a, lookup_id)
            for lookup_id, a, b, _ in lookups
            if None not in (a, b) and a <= idx < b
        ]
        expected.append((idx, val, *min(covering, default=(None, None))[::-1]))
    actual = narrowest_covering_range(
        sequence(spark, values, "bigint", step=3), table(spark, lookups, LOOKUP_SCHEMA)
    )
    assert_rows_equal(actual, expected)


def test_width_overflow_raises_only_when_range_is_selected(spark):
    lookups = table(
        spark, [(1, -(2**63), 2**63 - 1, None), (2, 0, 2, None)], LOOKUP_SCHEMA
    )
    assert_rows_equal(
        narrowest_covering_range(sequence(spark, [5.0]), lookups), [(0, 5.0, 2, 2)]
    )
    with pytest.raises(Exception, match="overflow"):
        narrowest_covering_range(sequence(spark, [5.0] * 3), lookups).collect()


def test_range_statistics_returns_quantiles_and_ranks(
    spark, tiny_tasks, scalable_plans
):
    values = make_edge_case_floats(200)
    lookups = make_edge_case_lookups(40, 600)
    expected = []
    for lookup_id, start, stop, probe in lookups:
        in_range = get_sorted_values_in_range(values, 3, start, stop)
        quantiles = [
            in_range[max(1, ceil(fraction * len(in_range))) - 1] if in_range else None
            for fraction in QUANTILE_FRACTIONS.values()
        ]
        n_below = (
            None
            if probe is None
            else sum(rank_of(val) < rank_of(probe) for val in in_range)
        )
        expected.append(
            (lookup_id, *[None] * 5)
            if None in (start, stop)
            else (lookup_id, len(in_range), *quantiles, n_below)
        )
    assert_rows_equal(
        range_statistics(
            sequence(spark, values, step=3),
            table(spark, lookups, LOOKUP_SCHEMA),
            **QUANTILE_FRACTIONS,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", make_edge_case_floats(150)),
        ("bigint", make_edge_case_integers(149) + [2**63 - 1]),
    ],
)
def test_range_extremes(spark, tiny_tasks, scalable_plans, kind, values):
    lookups = make_edge_case_lookups(60, 450)
    values_by_lookup = {
        lookup_id: get_sorted_values_in_range(values, 3, start, stop) or [None]
        for lookup_id, start, stop, _ in lookups
    }
    actual = range_extremes(
        sequence(spark, values, kind, step=3), table(spark, lookups, LOOKUP_SCHEMA)
    )
    assert_rows_equal(
        actual,
        [
            (lookup_id, in_range[0], in_range[-1])
            for lookup_id, in_range in values_by_lookup.items()
        ],
    )


@pytest.mark.parametrize(
    ("operator", "passes"),
    [(narrowest_covering_range, 1), (range_extremes, 1), (range_statistics, 2)],
)
def test_long_ranges_shuffle_bounded_rows_per_range(spark, operator, passes):
    seq = spark.range(100_000).selectExpr("id AS idx", "double(id % 3) AS val")
    lookups = spark.range(2_000).selectExpr(
        "id AS lookup_id", "0L AS start_idx", "99000 - id AS stop_idx", "1D probe"
    )
    log = EventLog(spark)
    operator(seq, lookups).write.format("noop").mode("append").save()
    assert (
        log.total("Shuffle Write Metrics", "Shuffle Records Written")
        < passes * 100_000 + 12 * 2_000
    )


@pytest.mark.parametrize("width", [1, 8, 30, 1_000])
def test_moving_distinct_counts(spark, tiny_tasks, scalable_plans, width):
    values = [
        None,
        None,
        *make_edge_case_floats(60),
        *[0.5] * 40,
        *make_edge_case_floats(30, seed=2),
    ]

    def count_distinct(window):
        return len({rank_of(val) for val in window if val is not None})

    window_pairs = (
        (values[max(0, n + 1 - width) : n + 1], values[: n + 1])
        for n in range(len(values))
    )
    expected = [
        (5 * n, *map(count_distinct, pair)) for n, pair in enumerate(window_pairs)
    ]
    assert_rows_equal(moving_distinct(sequence(spark, values, step=5), width), expected)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", make_edge_case_floats(120)),
        ("string", [*"mississippi", "", None] * 4),
    ],
)
def test_range_distinct_counts(spark, tiny_tasks, scalable_plans, kind, values):
    lookups = [
        *make_edge_case_lookups(40, 3 * len(values)),
        (-4, -(2**63), 2**63 - 1, None),
    ]
    expected = []
    for lookup_id, start, stop, _ in lookups:
        in_range = get_sorted_values_in_range(values, 3, start, stop)
        counts = (
            (None, None)
            if None in (start, stop)
            else (len(in_range), len({*map(rank_of, in_range)}))
        )
        expected.append((lookup_id, *counts))
    assert_rows_equal(
        range_distinct(
            sequence(spark, values, kind, step=3), table(spark, lookups, LOOKUP_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("width", [1, 2, 9, 30, 1_000])
def test_moving_extremes(spark, tiny_tasks, scalable_plans, width):
    values = [
        None,
        *make_edge_case_floats(60),
        *[None] * 12,
        *map(float, range(20)),
        *map(float, range(20, 0, -1)),
    ]
    windows = (
        get_sorted_values_in_range(values, 1, n + 1 - width, n + 1) or [None]
        for n in range(len(values))
    )
    expected = [(5 * n, window[0], window[-1]) for n, window in enumerate(windows)]
    assert_rows_equal(moving_extremes(sequence(spark, values, step=5), width), expected)


def test_moving_extremes_shuffles_input_once(spark):
    seq = spark.range(100_000).selectExpr("id AS idx", "id % 977 AS val")
    log = EventLog(spark)
    moving_extremes(seq, 100).write.format("noop").mode("append").save()
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 2 * 100_000


@pytest.mark.parametrize("by", [[], ["event"]])
def test_range_overlaps_counts_overlapping_and_nested_ranges(
    spark, tiny_tasks, scalable_plans, by
):
    rng = random.Random(0)
    bounds = (
        [row[1:3] for row in make_edge_case_lookups(60, 30)]
        + [(4, 9)] * 12
        + [(-(2**63), 2**63 - 1)]
    )
    rows = [
        (f"r{n}", rng.choice([None, 1, 1, 2]), *pair) for n, pair in enumerate(bounds)
    ]
    valid_rows = [row for row in rows if None not in row[2:] and row[2] < row[3]]
    expected = [(row[0], None, None, None) for row in rows if row not in valid_rows]
    for name, group, start, stop in valid_rows:
        other_ranges = [
            (a, b)
            for other_name, other_group, a, b in valid_rows
            if other_name != name and (not by or other_group == group)
        ]
        relations = [
            (a < stop and start < b, start <= a and b <= stop, a <= start and stop <= b)
            for a, b in other_ranges
        ]
        expected.append(
            (name, *(sum(relation[n] for relation in relations) for n in range(3)))
        )
    intervals = table(
        spark, rows, "name string, event int, start_idx bigint, stop_idx bigint"
    )
    assert_rows_equal(range_overlaps(intervals, by, key="name"), expected)


def test_fully_nested_ranges_shuffle_bounded_rows_per_range(spark):
    n, log = 20_000, EventLog(spark)
    nested = spark.range(n).selectExpr(
        "id AS lookup_id", "id AS start_idx", f"{2 * n} - id AS stop_idx"
    )
    assert_rows_equal(
        range_overlaps(nested), [(k, n - 1, n - 1 - k, k) for k in range(n)]
    )
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 30 * n


def test_range_operators_handle_empty_inputs(spark):
    empty_seq = sequence(spark, [])
    lookups = table(spark, [(1, 0, 9, 0.5)], LOOKUP_SCHEMA)
    assert_rows_equal(
        range_statistics(empty_seq, lookups, **QUANTILE_FRACTIONS),
        [(1, 0, None, None, None, 0)],
    )
    assert_rows_equal(range_extremes(empty_seq, lookups), [(1, None, None)])
    assert_rows_equal(narrowest_covering_range(empty_seq, lookups), [])
    assert_rows_equal(
        narrowest_covering_range(sequence(spark, [2.0]), lookups.limit(0)),
        [(0, 2.0, None, None)],
    )
    assert_rows_equal(moving_distinct(empty_seq, 3), [])
    assert_rows_equal(moving_extremes(empty_seq, 3), [])
    assert_rows_equal(range_distinct(empty_seq, lookups), [(1, 0, 0)])
    assert_rows_equal(range_overlaps(lookups), [(1, 0, 0, 0)])
    assert_rows_equal(range_overlaps(lookups.limit(0)), [])
