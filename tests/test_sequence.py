"""Tests for index-based sequence operators."""

from collections import Counter

import pytest

from ordinal import desc
from ordinal.operators import sequence as ops
from tests.support import (
    NAN,
    assert_rows_equal,
    assert_sequence,
    collect_sorted_rows,
    sequence,
    table,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def digits(spark):
    return sequence(spark, [3, 1, 4, 1, 5], "bigint")


def test_to_sequence_puts_nulls_last_in_both_directions(spark):
    names = table(spark, [("b",), (None,), ("a",)], "val string")
    assert_sequence(ops.to_sequence(names, "val"), ["a", "b", None])
    assert_sequence(ops.to_sequence(names, desc("val")), ["b", "a", None])


def test_length_reports_index_gaps(spark):
    assert_rows_equal(
        ops.length(sequence(spark, [1.0, None, 2.0], step=5)), [(3, 11, 8)]
    )
    assert_rows_equal(ops.length(sequence(spark, [])), [(0, 0, 0)])


def test_slices_are_reindexed_from_zero(digits):
    assert_sequence(ops.slice_sequence(digits, 1, 3), [1, 4])
    assert_sequence(ops.slice_sequence(digits, 3), [1, 5])
    assert_rows_equal(
        ops.split_at(digits, 2), [(0, 3, 0), (1, 1, 0), (0, 4, 1), (1, 1, 1), (2, 5, 1)]
    )


def test_lookups_distinguish_null_value_from_missing_index(spark):
    seq = sequence(spark, [1.5, None], step=2)
    assert_rows_equal(ops.value_at(seq, 2), [(2, None)])
    assert_rows_equal(ops.value_at(seq, 1), [])
    lookups = table(spark, [*[(0,)] * 20, (1,), (2,), (None,)], "at bigint")
    expected = [
        *[(0, True, 1.5)] * 20,
        (1, False, None),
        (2, True, None),
        (None, False, None),
    ]
    assert_rows_equal(ops.values_at(seq, lookups, "at"), expected)


def test_sample_one_is_uniform_and_deterministic(spark):
    seq = spark.range(10_000).selectExpr(
        "id AS idx", "nullif(id div 5, 0) AS series", "nullif(id % 5, 4) AS val"
    )
    samples = collect_sorted_rows(ops.sample_one(seq, 42, by=["series"]))
    assert len(samples) == 2_000
    assert all(
        n == 4 and divmod(idx, 5) == (series or 0, val)
        for series, n, idx, val in samples
    )
    assert all(
        420 < count < 580 for count in Counter(row[3] for row in samples).values()
    )
    assert (
        collect_sorted_rows(ops.sample_one(seq.repartition(13), 42, by=["series"]))
        == samples
    )
    assert collect_sorted_rows(ops.sample_one(seq, 43, by=["series"])) != samples
    assert_rows_equal(ops.sample_one(sequence(spark, [None]), 42), [])


def test_flag_and_compact(digits):
    assert_sequence(ops.flag(digits, small="val < 4"), [1, 1, 0, 1, 0], "small")
    assert_rows_equal(
        ops.compact(digits, digits.val < 4).select("idx", "src_idx", "val"),
        [(0, 0, 3), (1, 1, 1), (2, 3, 1)],
    )


def test_pivot_split_preserves_duplicates_and_order(spark):
    seq = sequence(spark, [3.0, 1.0, NAN, None, 1.0, 3.0, 5.0])
    expected = [(-1, 0, 1), (-1, 1, 4), (0, 0, 0), (0, 1, 5), (1, 0, 2), (1, 1, 6)]
    assert_rows_equal(
        ops.pivot_split(seq, 3).select("side", "idx", "src_idx"), expected
    )
    assert_rows_equal(ops.count_below(seq, 3), [(2, 2, 2, 1)])


def test_block_sum_includes_final_partial_block(digits):
    assert_sequence(ops.block_sum(digits), [4, 5, 5])
    assert_sequence(ops.block_sum(digits, 3), [8, 6])
    with pytest.raises(ValueError, match="width"):
        ops.block_sum(digits, 0)


def test_zip_and_scatter_drop_unmatched_rows(spark, digits):
    assert_rows_equal(
        ops.zip_sequences(digits, sequence(spark, [0.5, None, 9.0], step=3)),
        [(0, 3, 0.5), (3, 1, None)],
    )
    index_mapping = table(
        spark, [(0, 7), (2, 2), (99, 0)], "idx bigint, new_idx bigint"
    )
    assert_rows_equal(ops.scatter(digits, index_mapping), [(7, 3, 0), (2, 4, 2)])


def test_concat_offsets_indices_by_preceding_extents(spark, digits):
    assert_sequence(ops.concat(digits, digits.limit(0), digits), [3, 1, 4, 1, 5] * 2)
    rows = [
        *((1, n) for n in range(20)),
        (2, 3),
        (None, 0),
        *((key, 0) for key in range(3, 23)),
    ]
    result = ops.concat_groups(table(spark, rows, "key int, idx bigint"), ["key"])
    assert_rows_equal(
        result,
        [
            *((1, n) for n in range(20)),
            *((key, key + 21) for key in range(2, 23)),
            (None, 44),
        ],
    )
