"""Tests that running aggregates match a plain Python reference regardless of partitioning."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordinal import (
    Count,
    Latest,
    Max,
    Min,
    Next,
    Position,
    Previous,
    Sum,
    Total,
    prefix_count,
    prefix_sum,
    scan,
)
from ordinal.operators import allocation, running
from ordinal.plans.ordering import desc
from ordinal.plans.sizing import ROWS_PER_TASK
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    assert_sequence,
    make_edge_case_floats,
    make_edge_case_integers,
    rank_of,
    sequence,
    table,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")

LONG_MAX = 2**63 - 1
LOOKUP_SCHEMA = "lookup_id int, start_idx bigint, stop_idx bigint"


def drop_nulls(values):
    return [value for value in values if value is not None]


def sum_or_none(values):
    return sum(drop_nulls(values)) if drop_nulls(values) else None


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], []),
        ([5], [5]),
        ([1, 2, 3], [1, 3, 6]),
        ([1] * 6, [1, 2, 3, 4, 5, 6]),
        ([None, 2, None], [None, 2, 2]),
    ],
)
def test_prefix_sum_returns_one_row_per_element(spark, values, expected):
    assert_sequence(
        prefix_sum(sequence(spark, values, "bigint")), expected, "running_sum"
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.integers(0, LONG_MAX),
        st.none() | st.integers(-(10**12), 10**12),
        min_size=12,
        max_size=60,
    )
)
def test_prefix_sum_handles_sparse_indices(spark, elements):
    values = [elements[idx] for idx in sorted(elements)]
    expected = [
        (idx, values[n], sum_or_none(values[: n + 1]))
        for n, idx in enumerate(sorted(elements))
    ]
    assert_rows_equal(
        prefix_sum(table(spark, elements.items(), "idx bigint, val bigint")), expected
    )


@pytest.mark.parametrize(
    ("rows_per_task", "adaptive"), [(1, True), (9, False), (1_000, True)]
)
def test_aggregates_reset_for_each_group(spark, configure, rows_per_task, adaptive):
    configure(ROWS_PER_TASK, rows_per_task)
    configure("spark.sql.adaptive.enabled", adaptive)
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 5, 5, rng.randint(0, 12)]), idx, val)
        for idx, val in enumerate(make_edge_case_integers(90))
    ]

    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        for n, row in enumerate(group_rows):
            prefix = drop_nulls(values[: n + 1])
            min_max_latest = (
                (min(prefix), max(prefix), prefix[-1]) if prefix else (None, None, None)
            )
            lag_lead = ([None, *values][n], [*values, None][n + 1])
            expected.append(
                (
                    *row,
                    n,
                    prefix.count(7),
                    sum_or_none(prefix),
                    sum_or_none(values),
                    *min_max_latest,
                    *lag_lead,
                )
            )

    aggregates = {
        agg_cls.__name__: agg_cls("val")
        for agg_cls in (Sum, Total, Min, Max, Latest, Previous, Next)
    }
    df = table(spark, rows, "series int, idx bigint, val bigint")
    assert_rows_equal(
        scan(
            df, by=["series"], place=Position(), sevens=Count("val = 7"), **aggregates
        ),
        expected,
    )


def test_nan_and_infinity_propagate_across_partitions(spark):
    values = [*[0.25] * 12, INF, *[1.0] * 12, NAN, *[-INF] * 12]
    result = scan(sequence(spark, values), total=Sum("val"), top=Max("val"))
    assert_sequence(result, accumulate(values), "total")
    assert_sequence(
        result, accumulate(values, lambda a, b: max(a, b, key=rank_of)), "top"
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_prefix_sum_raises_on_bigint_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="overflow"):
        prefix_sum(sequence(spark, [LONG_MAX, *[0] * 20, 1], "bigint")).collect()


def test_partial_sums_may_exceed_bigint_range(spark, configure):
    configure(ROWS_PER_TASK, 3)
    values = [-LONG_MAX, *[LONG_MAX, LONG_MAX, -LONG_MAX, -LONG_MAX] * 5]
    result = prefix_sum(sequence(spark, values, "bigint"))
    assert dict(result.dtypes)["running_sum"] == "bigint"
    assert_sequence(result, accumulate(values), "running_sum")


def test_decimal_sums_preserve_precision(spark):
    values = [10**35 + n for n in range(30)]
    result = prefix_sum(sequence(spark, map(Decimal, values), "decimal(38,0)"))
    assert_sequence(result, accumulate(values), "running_sum")


def test_prefix_count_accepts_sql_string_or_column(spark):
    seq = sequence(spark, [3, 1, 4, None, 1, 5], "int")
    for condition in ("val < 4", seq.val < 4):
        assert_sequence(
            prefix_count(seq, condition), [1, 2, 2, 2, 3, 3], "running_count"
        )


def test_previous_supports_custom_order_with_position_expression(spark):
    seq = sequence(spark, [n % 4 for n in range(30)], "int")
    position = "struct(-val, idx)"
    result = scan(seq, [desc("val"), "idx"], before=Previous("idx", position)).select(
        "idx", "before"
    )
    order = sorted(range(30), key=lambda idx: (-(idx % 4), idx))
    assert_rows_equal(result, zip(order, [None, *order]))


def test_previous_requires_single_ascending_sort_column(spark):
    with pytest.raises(ValueError, match="one ascending column"):
        scan(sequence(spark, [1.0]), ["val", "idx"], before=Previous("val"))


@pytest.mark.parametrize(
    ("width", "step"), [(1, 1), (4, 1), (9, 1), (9, 1000), (25, 1), (500, 2)]
)
def test_moving_sum(spark, width, step):
    values = make_edge_case_integers(70)
    frames = [
        drop_nulls(values[max(0, n - width + 1) : n + 1]) for n in range(len(values))
    ]
    expected = [
        (n * step, len(f), sum_or_none(f), sum(f) / len(f) if f else None)
        for n, f in enumerate(frames)
    ]
    assert_rows_equal(
        running.moving_sum(sequence(spark, values, "bigint", step), width), expected
    )


def test_moving_and_range_sums_succeed_when_total_overflows(spark):
    seq = sequence(spark, [LONG_MAX // 2] * 20, "bigint")
    assert_sequence(
        running.moving_sum(seq, 2), [LONG_MAX // 2, *[LONG_MAX - 1] * 19], "moving_sum"
    )
    lookups = table(spark, [(1, 15, 17)], LOOKUP_SCHEMA)
    assert_rows_equal(running.range_sums(seq, lookups), [(1, 2, LONG_MAX - 1)])


def test_range_sums(spark):
    values = make_edge_case_integers(40)
    bounds = [
        (None, 4),
        (4, None),
        (9, 9),
        (30, 2),
        (-5, 1000),
        *((0, n) for n in range(30)),
        (7, 23),
        (200, 300),
    ]
    expected = []
    for n, (start, stop) in enumerate(bounds):
        if start is None or stop is None:
            expected.append((n, None, None))
        else:
            in_range = [
                value for k, value in enumerate(values) if start <= 2 * k < stop
            ]
            expected.append((n, len(in_range), sum(drop_nulls(in_range))))
    lookups = table(spark, [(n, *pair) for n, pair in enumerate(bounds)], LOOKUP_SCHEMA)
    assert_rows_equal(
        running.range_sums(sequence(spark, values, "bigint", step=2), lookups), expected
    )


def test_drawdown(spark):
    values = [-3, *make_edge_case_integers(60)]
    balances = list(accumulate(value or 0 for value in values))
    peaks = list(accumulate(balances, max, initial=0))[1:]
    expected = [
        (n, values[n], balances[n], peaks[n], peaks[n] - balances[n])
        for n in range(len(values))
    ]
    assert_rows_equal(running.drawdown(sequence(spark, values, "bigint")), expected)


def test_run_length_encode_merges_runs_across_partitions(spark):
    values = [*make_edge_case_integers(30), *[4] * 35, None, *[4] * 20]
    runs = [
        list(run)
        for _, run in groupby(enumerate(values), key=lambda element: element[1])
    ]
    expected = [(n, 2 * run[0][0], len(run), run[0][1]) for n, run in enumerate(runs)]
    assert_rows_equal(
        running.run_length_encode(sequence(spark, values, "bigint", step=2)), expected
    )


def test_forward_fill_spans_all_null_partitions(spark):
    values = [None, *make_edge_case_floats(20), NAN, *[None] * 30, 2.0]
    filled = accumulate(values, lambda last, value: last if value is None else value)
    assert_sequence(running.forward_fill(sequence(spark, values)), filled, "filled_val")


@pytest.mark.parametrize(
    "values",
    [
        [*make_edge_case_integers(50), 900, *make_edge_case_integers(20), 0, None],
        [0, None, 0],
        [],
    ],
)
def test_balanced_chunks(spark, values):
    weights = [abs(value or 0) for value in values]
    chunk_ids = [
        min(7, 8 * sum(weights[:n]) // (sum(weights) or 1)) for n in range(len(values))
    ]
    chunks = [
        (chunk_id, list(rows))
        for chunk_id, rows in groupby(range(len(values)), key=chunk_ids.__getitem__)
    ]
    expected = [
        (chunk_id, rows[0], rows[-1], len(rows), sum(weights[n] for n in rows))
        for chunk_id, rows in chunks
    ]
    assert_rows_equal(
        allocation.balanced_chunks(sequence(spark, values, "bigint"), 8), expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [*make_edge_case_integers(60), 300],
        [LONG_MAX, 5, LONG_MAX, LONG_MAX],
        [None, -1, 0],
    ],
)
def test_systematic_sample(spark, values):
    sums = list(accumulate(max(value or 0, 0) for value in values))
    draws = range(25 if sums[-1] else 0)
    sampled_indices = [
        next(
            n for n, total in enumerate(sums) if 50 * total > (2 * draw + 1) * sums[-1]
        )
        for draw in draws
    ]
    result = allocation.systematic_sample(sequence(spark, values, "bigint"), 25)
    assert_rows_equal(
        result, [(draw, n, values[n]) for draw, n in enumerate(sampled_indices)]
    )


def test_fifo_allocation_matches_per_unit_reference(spark):
    rng = random.Random(2)
    rows = [
        (idx, rng.choice([None, 1, 1, 2]), rng.choice([None, *range(-4, 5), 30]))
        for idx in range(120)
    ]
    rows += [(200, 3, 5), (201, 4, -5)]
    expected = []
    for series in (None, 1, 2, 3, 4):
        received, issued = (
            [
                idx
                for idx, row_series, val in rows
                if row_series == series
                for _ in range(sign * (val or 0))
            ]
            for sign in (1, -1)
        )
        expected += [
            (*pair, series, len(list(units)))
            for pair, units in groupby(zip(received, issued))
        ]
    df = table(spark, rows, "idx bigint, series int, val bigint")
    assert_rows_equal(allocation.fifo_allocation(df, by=["series"]), expected)
