"""Tests that operators behave the same below and above their size thresholds, and with ANSI mode on and off."""

from datetime import date, timedelta
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

import ordinal as od
from ordinal.models import isotonic
from ordinal.operators import inversions, statistics
from ordinal.operators.links import rank_links
from ordinal.operators.matrix import hadamard
from ordinal.operators.selection import kth_by_sort
from ordinal.operators.sequence import block_sum
from ordinal.plans import sizing
from ordinal.plans.pieces import pieces
from tests import brute_force
from tests.support import assert_rows_equal, assert_sequence, sequence, table

LONG_MAX = 2**63 - 1
INTEGER_CELL_SCHEMA = "i bigint, j bigint, v bigint"


@pytest.fixture
def overfull_tasks(configure, monkeypatch):
    """Cap the task count at two, so each task far exceeds the limit of ten rows held in Python memory at once."""
    configure(sizing.ROWS_PER_TASK, 10)
    monkeypatch.setattr(sizing, "MAX_TASKS", 2)


def with_size_limit(limit, kernel):
    def wrapper(rows):
        if len(rows) > limit:
            raise MemoryError(f"{len(rows)} rows at once")
        return kernel(rows)

    return wrapper


@pytest.mark.parametrize("n_others", [0, 3_000])
def test_rank_links_rejects_branching_at_any_input_size(spark, n_others):
    links = [(0, 1), (1, 2), (2, 1), *((n, n + 1) for n in range(10, 10 + n_others))]
    with pytest.raises(Exception, match="two links start or end at position 1"):
        rank_links(table(spark, links, "idx bigint, new_idx bigint"))


@pytest.mark.parametrize("n_rows", [100, 10_000])
def test_running_min_and_max_of_strings_and_dates(spark, n_rows):
    numbers = np.random.default_rng(0).integers(10**5, size=n_rows).tolist()
    words = [f"{'é$'[n % 2]}'\"\\{n}" for n in numbers]
    days = [date(1900, 1, 1) + timedelta(n) for n in numbers]
    df = table(
        spark, zip(range(n_rows), words, days), "idx bigint, word string, day date"
    )
    result = od.scan(
        df, a=od.Max("word"), b=od.Min("word"), c=od.Max("day"), d=od.Min("day")
    )
    expected = (
        accumulate(values, agg_fn) for values in (words, days) for agg_fn in (max, min)
    )
    assert_rows_equal(result.drop("word", "day"), zip(range(n_rows), *expected))


@pytest.mark.parametrize("k", [0, 11, 1_000, 1_001])
def test_kth_by_sort_raises_same_error_for_any_out_of_range_k(spark, k):
    with pytest.raises(
        ValueError, match=f"k is {k}, but must lie from 1 to the number of values, 10$"
    ):
        kth_by_sort(sequence(spark, [*map(float, range(10)), None]), k)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_overflow_raises_instead_of_wrapping(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    max_df, min_df = (
        table(spark, [(0, 0, v)], INTEGER_CELL_SCHEMA)
        for v in (LONG_MAX, -LONG_MAX - 1)
    )
    overflowing = [
        od.add(max_df, max_df),
        od.subtract(max_df, min_df),
        hadamard(max_df, max_df),
        od.matmul(max_df, max_df),
    ]
    for result in [block_sum(sequence(spark, [LONG_MAX] * 2, "bigint")), *overflowing]:
        with pytest.raises(Exception, match="integer overflow"):
            result.collect()
    assert_sequence(
        block_sum(sequence(spark, [LONG_MAX, LONG_MAX, -LONG_MAX], "bigint"), 3),
        [LONG_MAX],
    )


def test_integer_products_are_exact(spark):
    m = table(spark, [(0, 0, 94_906_267)], INTEGER_CELL_SCHEMA)
    assert od.matmul(m, m).first().v == 94_906_267**2


def test_rebatching_preserves_order_and_respects_size_limit():
    batches = [
        pa.record_batch({"n": pa.array(values, pa.int64())})
        for values in ([0], [], range(1, 9), [9])
    ]
    assert [chunk["n"].to_pylist() for chunk in pieces(batches, 3)] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
        [9],
    ]


def test_inversions_with_oversized_partitions(spark, overfull_tasks, monkeypatch):
    monkeypatch.setattr(inversions, "BASE", 3)
    monkeypatch.setattr(
        inversions, "_inversions", with_size_limit(10, inversions._inversions)
    )
    values = np.random.default_rng(1).integers(40, size=200).tolist()
    pairs = list(combinations(values, 2))
    expected = (200, sum(a > b for a, b in pairs), sum(a == b for a, b in pairs))
    assert_rows_equal(
        inversions.count_inversions(sequence(spark, values, "int")), [expected]
    )

    digits = spark.range(3_000).selectExpr(
        "0L AS prefix", "id AS idx", "id % 3 AS digit"
    )
    assert inversions.digit_grid(digits, 3).count() <= 3 * (3_000 // 10 + 2)


def test_moving_median_with_oversized_partitions(spark, overfull_tasks):
    values = np.random.default_rng(2).random(100).tolist()
    frames = [sorted(values[max(0, n - 3) : n + 1]) for n in range(100)]
    expected = [frame[(len(frame) - 1) // 2] for frame in frames]
    assert_sequence(
        statistics.moving_median(sequence(spark, values), 4), expected, "moving_median"
    )


def test_isotonic_fit_with_oversized_partitions(spark, overfull_tasks, monkeypatch):
    monkeypatch.setattr(isotonic, "_pool", with_size_limit(30, isotonic._pool))
    rng = np.random.default_rng(3)
    points = [
        (score, bool(rng.normal() < score)) for score in rng.normal(size=300).tolist()
    ]
    df = table(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "i bigint, score double, outcome boolean",
    )
    calibrated = isotonic.calibrate(df.drop("outcome"), isotonic.fit_isotonic(df))
    assert_rows_equal(calibrated.drop("i"), brute_force.isotonic(points).items())
