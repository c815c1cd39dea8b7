"""Test suffix arrays and autocorrelation against brute-force reference implementations."""

from functools import cmp_to_key
from itertools import pairwise

import numpy as np
import pytest

from ordinal.jobs.indexes import write_suffix_array
from ordinal.operators import suffixes
from ordinal.operators.autocorrelation import autocorrelation
from ordinal.plans.sizing import ROWS_PER_TASK
from ordinal.queries import ordering, statistics
from ordinal.sources.tables import load_table
from tests.event_log import EventLog
from tests.support import (
    assert_rows_equal,
    make_edge_case_integers,
    rank_of,
    collect_sorted_rows,
    sequence,
    table,
)


def reference_suffix_array(positions, values):
    codes = {value: code for code, value in enumerate(sorted(set(values), key=rank_of))}
    text = np.array([*(codes[value] for value in values), -1])

    def compute_lcp(a, b):
        length = len(text) - max(a, b)
        return int((text[a : a + length] != text[b : b + length]).argmax())

    starts = sorted(
        range(len(values)),
        key=cmp_to_key(lambda a, b: text[a + (n := compute_lcp(a, b))] - text[b + n]),
    )
    lcp_array = [0, *(compute_lcp(a, b) for a, b in pairwise(starts))]
    return [(idx, positions[start], lcp_array[idx]) for idx, start in enumerate(starts)]


def assert_autocorrelation(actual, values):
    non_null_values = [value for value in values if value is not None]
    total = sum(non_null_values)
    n = len(non_null_values)
    deviations = np.array(
        [0 if value is None else (value * n - total) / n for value in values]
    )
    lagged_sums = np.correlate(deviations, deviations, "full")[len(values) - 1 :]
    lags, acf = np.array(collect_sorted_rows(actual)).T
    assert (
        lags.tolist() == list(range(len(values)))
        and abs(acf - lagged_sums / lagged_sums[0]).max() < 1e-12
    )


@pytest.fixture(scope="module")
def amounts(spark, dataset):
    return list(
        zip(
            *collect_sorted_rows(
                load_table(spark, dataset, "int_sequence").select("idx", "val")
            )
        )
    )


def test_suffix_array_with_long_runs_and_repeats_is_written_sorted(
    spark, configure, scalable_plans, monkeypatch, tmp_path
):
    configure(ROWS_PER_TASK, 100)
    monkeypatch.setattr(suffixes, "_CHAIN_LENGTH", 20)
    values = [
        *make_edge_case_integers(150),
        -(2**63),
        *make_edge_case_integers(150),
        *[1, 2, 1] * 30,
        2**63 - 1,
        *[7] * 140,
    ]
    write_suffix_array(sequence(spark, values, "bigint", step=3), str(tmp_path))
    rows_per_file = [
        spark.read.parquet(str(part_file)).collect()
        for part_file in sorted(tmp_path.glob("suffixes/part-*"))
    ]
    assert sum(rows_per_file, []) == reference_suffix_array(
        range(0, 3 * len(values), 3), values
    )


def test_single_repeat_does_not_reshuffle_all_suffixes(spark):
    values = np.random.default_rng(0).integers(-200, 200, 20_000).tolist()
    values += values[5_000:5_040]
    log = EventLog(spark)
    actual = collect_sorted_rows(
        suffixes.suffix_array(sequence(spark, values, "bigint"))
    )
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 4 * len(
        values
    )
    assert actual == reference_suffix_array(range(len(values)), values)


def test_long_repeat_does_not_repeatedly_scan_all_suffixes(spark, tmp_path):
    values = np.random.default_rng(1).integers(-200, 200, 12_000).tolist()
    values[9_000:9_270] = values[5_000:5_270]
    log = EventLog(spark)
    written_df = write_suffix_array(sequence(spark, values, "bigint"), str(tmp_path))
    assert log.total("Input Metrics", "Records Read") < 18 * len(values)
    assert collect_sorted_rows(written_df) == reference_suffix_array(
        range(len(values)), values
    )


def test_suffix_array_handles_duplicate_rows_null_index_and_null_runs(spark):
    rows = [
        row
        for row in enumerate([3, *[None] * 20, 1, 3, *[None] * 12])
        for _ in range(2)
    ] + [(None, 5)]
    actual = suffixes.suffix_array(table(spark, rows, "idx bigint, val bigint"))
    assert_rows_equal(actual, reference_suffix_array(*zip(*rows)))


ALL_BIT_WIDTH_VALUES = [
    None,
    *range(-130, 130),
    *(n for bits in range(64) for n in (2**bits - 1, -(2**bits), 2**bits // 2)),
]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        ALL_BIT_WIDTH_VALUES + ALL_BIT_WIDTH_VALUES[::-1] + ALL_BIT_WIDTH_VALUES[-9:],
    ],
)
def test_suffix_array_handles_all_bit_widths(spark, configure, values):
    configure(ROWS_PER_TASK, 200)
    actual = suffixes.suffix_array(sequence(spark, values, "bigint"))
    assert_rows_equal(actual, reference_suffix_array(range(len(values)), values))


def test_suffix_array_job(spark, dataset, amounts):
    assert_rows_equal(
        ordering.suffix_array_job(spark, dataset), reference_suffix_array(*amounts)
    )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2],
        make_edge_case_integers(64),
        make_edge_case_integers(65),
        [2**62 + n % 5 for n in range(131)],
    ],
)
def test_autocorrelation_at_every_lag(spark, tiny_tasks, scalable_plans, values):
    assert_autocorrelation(
        autocorrelation(sequence(spark, values, "bigint", step=7)), values
    )


@pytest.mark.parametrize("values", [[], [None, None], [4, None, 4]])
def test_autocorrelation_of_constant_sequence_is_null(spark, values):
    assert_rows_equal(
        autocorrelation(sequence(spark, values, "bigint")),
        [(lag, None) for lag in range(len(values))],
    )


def test_autocorrelation_job(spark, dataset, amounts):
    assert_autocorrelation(statistics.autocorrelation_job(spark, dataset), amounts[1])
