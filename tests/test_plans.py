"""Test range partitioning, skew handling and staging, which determine whether operators scale."""

import datetime
import json
from bisect import bisect_left
from decimal import Decimal
from pathlib import Path

import pytest

from ordinal.operators.selection import kth_value
from ordinal.plans.fanout import repeat_rows
from ordinal.plans.ordering import desc, search_sorted
from ordinal.plans.ranges import RANGE, EqualWidthRanges, SampledRanges, plan_ranges
from ordinal.plans.sessions import bind_to_session, create_sized_session
from ordinal.plans.sizing import (
    MAX_TASKS,
    ROWS_PER_TASK,
    shuffle_partitions,
    task_count,
)
from ordinal.plans.skew import (
    lookup_join,
    plan_lookup_salting,
    plan_many_to_many_salting,
)
from ordinal.plans.staging import (
    LoopStages,
    materialize,
    materialize_with,
    temporary_stages,
)
from tests.event_log import EventLog
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    rank_of,
    collect_sorted_rows,
    table,
)


def get_max_partition_size(df):
    return (
        df.selectExpr("spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_task_count_scales_with_row_count_up_to_max_tasks(spark):
    assert task_count(spark, 0) == 1
    assert task_count(spark, 10**9) >= 1_000
    assert task_count(spark, 10**13) == MAX_TASKS


def test_sized_session_isolates_shuffle_partitions(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.builder.config("spark.executor.memory", "2g").getOrCreate()
    original_partitions = shuffle_partitions(spark)
    session = create_sized_session(spark, 10)
    assert (shuffle_partitions(spark), shuffle_partitions(session)) == (
        original_partitions,
        1,
    )
    bound_df = bind_to_session(session, spark.range(3))
    assert bound_df.sparkSession is session
    assert_rows_equal(
        bound_df.selectExpr("id", "current_timezone()"),
        [(n, "Asia/Tokyo") for n in range(3)],
    )


@pytest.mark.parametrize(
    "query",
    ["SELECT rank() OVER (ORDER BY id) FROM range(9)", "FROM range(2), range(2) t(n)"],
)
def test_scalability_check_covers_materialized_plans(spark, query):
    log = EventLog(spark)
    materialize(spark.sql(query)).collect()
    with pytest.raises(AssertionError):
        log.assert_plans_scale()


def test_plan_ranges_scans_input_once(spark):
    staged_df = materialize(
        spark.range(50_000).selectExpr("id AS idx", "rand(0) AS val")
    )
    log = EventLog(spark)
    assert plan_ranges(staged_df, ["val", "idx"]).approx_rows == pytest.approx(
        50_000, rel=0.15
    )
    assert log.total("Input Metrics", "Records Read") == 50_000


@pytest.mark.parametrize("estimate", [0, 10**12])
def test_ranges_are_balanced_despite_inaccurate_row_estimate(
    spark, configure, monkeypatch, estimate
):
    configure(ROWS_PER_TASK, 5_000)
    monkeypatch.setattr("ordinal.plans.ranges.estimated_rows", lambda df: estimate)
    for df in (
        spark.range(60_000, numPartitions=1),
        spark.range(60_000).orderBy(desc("id").column),
    ):
        ranges = plan_ranges(df, desc("id"))
        assert get_max_partition_size(ranges.distribute(df)) < 7_000


def test_kth_value_skips_files_outside_target_range(spark):
    staged_df = materialize(
        spark.range(0, 80_000, numPartitions=8).selectExpr("double(id) AS val")
    )
    kth_df = kth_value(staged_df, 35_000)
    log = EventLog(spark)
    assert kth_df.first().val == 34_999
    assert log.total("Input Metrics", "Records Read") <= 30_000


@pytest.mark.parametrize("n_points", [0, 1, 5, 16, MAX_TASKS - 1])
def test_search_sorted_matches_bisect(spark, n_points):
    points = [n // 2 * 3 for n in range(n_points)]
    keys = [*range(-1, 30), 50_000, 50_001, 10**6]
    df = table(spark, [(key,) for key in [*keys, None]], "key bigint")
    actual = search_sorted(
        df, "key", [json.dumps({"k0": point}) for point in points], "n"
    ).where("n >= 0")
    assert_rows_equal(
        actual, [*((key, bisect_left(points, key)) for key in keys), (None, n_points)]
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", [-INF, -1e300, 5e-324, 0.1, INF, NAN]),
        ("string", ["", "${env:HOME}", "a'b", 'a"b', "a\\", "a\nb", "é"]),
        ("decimal(38,2)", [Decimal(f"1{'0' * 34}.0{n}") for n in range(6)]),
        (
            "timestamp_ntz",
            [datetime.datetime(2025, 3, 9, 2, 30, 0, micros) for micros in range(6)],
        ),
        ("date", [datetime.date(1990 + n, 1, 1) for n in range(6)]),
    ],
)
def test_ranges_preserve_sort_order_across_key_types(spark, tiny_tasks, kind, values):
    rows = [(value, n) for value in [*values, None] for n in range(8)]
    df = table(spark, rows, f"`odd name` {kind}, n int")
    labelled = plan_ranges(df, ["odd name", desc("n")]).label(df).collect()
    range_ids = [
        row[RANGE]
        for row in sorted(labelled, key=lambda row: (rank_of(row[0]), -row.n))
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, range_ids)) <= 10


def test_skewed_group_is_partitioned_evenly(spark, configure):
    configure(ROWS_PER_TASK, 3_000)
    df = spark.range(90_000).selectExpr(
        "id AS idx", "if(id % 3 = 0, NULL, id % 1000) AS series"
    )
    assert (
        get_max_partition_size(plan_ranges(df, "idx", by=["series"]).distribute(df))
        < 6_000
    )


def test_equal_width_ranges_are_used_only_for_dense_indices(spark, configure):
    configure(ROWS_PER_TASK, 3_000)
    dense = spark.range(30_000).selectExpr("id + 500 AS idx")
    assert isinstance(plan_ranges(dense, "idx"), EqualWidthRanges)

    with_outlier = dense.union(spark.range(2**62, 2**62 + 1))
    ranges = plan_ranges(with_outlier, "idx")
    assert isinstance(ranges, SampledRanges)
    assert get_max_partition_size(ranges.distribute(with_outlier)) < 6_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_unsalted_join(spark, tiny_tasks, how):
    facts = table(
        spark,
        [(key, n % 2) for n in range(20) for key in (1, 1, None, 404, n)],
        "key int, n int",
    )
    lookup = table(
        spark,
        [(None, "none"), *((key, str(key)) for key in range(10))],
        "key int, name string",
    )
    assert collect_sorted_rows(
        lookup_join(facts, lookup, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_only_hot_keys_are_salted(spark, configure):
    configure(ROWS_PER_TASK, 16_000)
    facts = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    salting = plan_lookup_salting(facts, ["key"])
    assert [row[0] for row in salting.hot.collect()] == [7]
    assert (
        salting.left(facts)
        .groupBy(salting.keys)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 3_000
    )
    assert plan_lookup_salting(facts, ["id"]).hot is None


def test_many_to_many_hot_key_is_salted_on_both_sides(spark):
    left = spark.range(120).selectExpr("id AS a", "if(id < 100, 0, id) AS key")
    right = spark.range(120).selectExpr("id AS b", "if(id < 60, 0, id) AS key")
    salting = plan_many_to_many_salting(left, right, ["key"], 100)
    assert collect_sorted_rows(salting.join(left, right)) == collect_sorted_rows(
        left.join(right, "key")
    )
    bucket_counts = (
        salting.left(left)
        .join(salting.right(right), salting.keys)
        .groupBy(salting.keys)
        .count()
    )
    assert bucket_counts.selectExpr("max(count)").first()[0] < 400


def test_salts_ignore_columns_that_may_change_on_retry(spark, tiny_tasks):
    original_df = spark.range(200).selectExpr(
        "0 AS key", "id", "0.1D + 0.2D AS total", "array(1, 2) AS collected"
    )
    retried_df = original_df.selectExpr(
        "key", "id", "0.3D AS total", "array(2, 1) AS collected"
    )
    salting = plan_lookup_salting(original_df, ["key"])
    original_salts, retried_salts = (
        collect_sorted_rows(salting.left(df).select("id", *salting.keys))
        for df in (original_df, retried_df)
    )
    assert original_salts == retried_salts


def test_repeat_rows_distributes_high_fanout_row_across_partitions(spark, tiny_tasks):
    copies = repeat_rows(table(spark, [(0,), (1,), (900,)], "n bigint"), "n", "copy")
    assert_rows_equal(copies, [(1, 0), *((900, copy) for copy in range(900))])
    assert get_max_partition_size(copies) < 450


def test_materialize_writes_to_checkpoint_dir(spark):
    staged_df = materialize(spark.range(10))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert materialize_with(staged_df, total="sum(id)")[1] == {"total": 45}


def test_loop_stages_retain_only_latest_stages(spark):
    stages, staged_df, files = LoopStages(keep=2), spark.range(1, numPartitions=1), []
    for _ in range(4):
        staged_df = stages.materialize(staged_df.selectExpr("id + 1 AS id"))
        files += staged_df.inputFiles()
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]
    assert_rows_equal(staged_df, [(4,)])


def test_temporary_stages_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(1))
    with temporary_stages(spark):
        files = materialize(retained_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert_rows_equal(retained_df, [(0,)])
