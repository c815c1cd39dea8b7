import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import zip_longest

import pytest

from ordinal.operators.rollup import rollup_statistics
from ordinal.operators.sets import reconcile_runs, sketch_overlap, value_sketches
from ordinal.queries import ordering
from ordinal.sources.tables import SCHEMAS, load_table
from tests.support import (
    assert_rows_equal,
    make_edge_case_floats,
    make_edge_case_integers,
    rank_of,
    table,
)


def test_reconcile_runs_pairs_duplicates_in_index_order(
    spark, tiny_tasks, scalable_plans
):
    sizes = {(1, 0): 60, (1, 1): 45, (2, 1): 5}
    rows = [
        (*run, 2 * n, val)
        for run, size in sizes.items()
        for n, val in enumerate(make_edge_case_floats(size, seed=size))
    ]
    indices_by_key = defaultdict(lambda: ([], []))
    value_by_sort_key = {rank_of(row[3]): row[3] for row in rows}
    for merge_id, side, idx, val in rows:
        indices_by_key[merge_id, rank_of(val)][side].append(idx)
    expected, group_counts = [], Counter()
    for (merge_id, sort_key), sides in sorted(indices_by_key.items()):
        for left, right in zip_longest(*sides):
            group = merge_id, (
                "right" if left is None else "left" if right is None else "both"
            )
            expected.append(
                (*group, group_counts[group], value_by_sort_key[sort_key], left, right)
            )
            group_counts[group] += 1
    assert_rows_equal(
        reconcile_runs(table(spark, rows, SCHEMAS["sorted_runs"]), ["merge_id"]),
        expected,
    )


def test_overlap_is_exact_for_small_sets(spark, dataset, scalable_plans):
    sets = defaultdict(lambda: (set(), set()))
    for side, name in enumerate(["int_sequence", "element_feed"]):
        for series_id, val in (
            load_table(spark, dataset, name).select("series_id", "val").collect()
        ):
            sets[series_id][side].update({val} - {None})
    expected = [
        (
            series_id,
            len(a & b),
            len(a - b),
            len(b - a),
            len(a & b) / len(a | b) if a | b else None,
        )
        for series_id, (a, b) in sets.items()
    ]
    assert_rows_equal(ordering.series_overlap(spark, dataset), expected)


def test_large_set_sketches_merge_within_error_bounds(spark):
    input_dfs = (
        spark.range(*bounds).selectExpr("id % 7 AS day", "id AS val")
        for bounds in [(300_000,), (200_000, 400_000)]
    )
    left, right = (value_sketches(df, ["day"]) for df in input_dfs)
    assert left.selectExpr("max(length(sketch))").first()[0] < 70_000
    *counts, jaccard = sketch_overlap(left, right).first()
    assert counts == pytest.approx([100_000, 200_000, 100_000], abs=3 * 400_000 / 64)
    assert jaccard == pytest.approx(0.25, abs=0.03)


def test_rollup_computes_exact_median_at_every_level(spark, tiny_tasks, scalable_plans):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a", "a", "b"]), rng.choice([None, 1, 2]), val)
        for val in make_edge_case_integers(100)
    ]
    rows += [("empty", 1, None), *[("huge", 1, 2**62), ("huge", 1, -(2**62))] * 3]
    groups = defaultdict(list)
    for *keys, val in rows:
        for level in range(3):
            groups[level, *keys[:level], *[None] * (2 - level)].append(val)
    expected = []
    for key, values in groups.items():
        non_null = sorted(val for val in values if val is not None)
        expected.append(
            (
                *key,
                len(values),
                sum(non_null),
                non_null[(len(non_null) - 1) // 2] if non_null else None,
            )
        )
    df = table(spark, rows, "site string, day int, val bigint")
    assert_rows_equal(
        rollup_statistics(df, ["site", "day"], median=Fraction(1, 2)), expected
    )


def test_rollup_raises_on_subtotal_overflow(spark):
    with pytest.raises(Exception, match="overflow"):
        rollup_statistics(
            table(spark, [(1, 2**62), (2, 2**62)], "day int, val bigint"), ["day"]
        ).collect()
