"""Tests that streaming jobs match batch results despite duplicates, out-of-order data, empty batches and a crash."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ordinal.cli import main
from ordinal.plans.sizing import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK
from ordinal.queries import streams
from ordinal.sources.batch_tables import SnapshotTable, TieredTable
from ordinal.sources.tables import SCHEMAS
from ordinal.streaming.products import MatrixVectorProduct
from ordinal.streaming.sequences import AppendSequence, SortedSequence
from ordinal.streaming.sessions import Sessions
from ordinal.streaming.summaries import DailyPercentiles, HourlyMedian, RunningTotal
from ordinal.streaming.upserts import UpsertSequence
from tests.event_log import EventLog
from tests.support import NAN, assert_matches_sql, assert_rows_equal, table

# Daylight saving time starts on this date in America/Los_Angeles: 02:00 jumps to 03:00.
START = datetime(2025, 3, 9, 1)


def timestamp_at_minute(n):
    return None if n is None else START + timedelta(minutes=n, microseconds=n % 7)


def make_feed_rows():
    rng = random.Random(0)
    ids = rng.sample(range(1_000), 60)
    return [
        (
            ids[n],
            1,
            rng.choice([None, 5, 5, -3, 2**40, n]),
            timestamp_at_minute(rng.choice([None, 0, 61, 61, 5 * n])),
            arrived_at,
        )
        for n, arrived_at in enumerate(
            timestamp_at_minute(n // 2 * 10) for n in range(60)
        )
    ]


@pytest.fixture
def run(spark, configure, tmp_path):
    """Return a runner that streams batches to a job and crashes it once, after batch 1 is written but before Spark commits it."""
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.session.timeZone", "America/Los_Angeles")

    def run_batches(make_job, table_name, batches):
        source_path = f"{tmp_path}/{table_name}.parquet"
        for batch_id, rows in enumerate(batches):
            table(spark, rows, SCHEMAS[table_name]).coalesce(1).write.mode(
                "append"
            ).parquet(source_path)
            stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(source_path)
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    inject_crashes(make_job(spark, f"{tmp_path}/job")).start(
                        stream
                    ).awaitTermination()
            job = make_job(spark, f"{tmp_path}/job")
            job.start(stream).awaitTermination()
        return job

    return run_batches


def inject_crashes(job):
    process_batch = job.absorb

    def process_batch_and_crash(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.absorb = process_batch_and_crash
    return job


def make_shuffled_batches():
    rows = make_feed_rows()
    random.Random(1).shuffle(rows)
    return [rows[:25] + rows[:3], rows[20:45], rows[:5], rows[40:]]


def test_append_sequence(run, tmp_path):
    rows = make_feed_rows()
    batches = [rows[:20] + rows[:2], rows[10:40], rows[:39], rows[40:] + rows[7:9]]
    job = run(AppendSequence, "element_feed", batches)
    assert_matches_sql(job.result(), streams.STREAM_APPEND_SEQUENCE_SQL, tmp_path)


def test_append_sequence_keeps_new_elements_from_late_files(run):
    batches = [
        [(element_id, 1, 5, None, timestamp_at_minute(minute))]
        for element_id, minute in enumerate([5_000, 9_000, 0])
    ]
    assert_rows_equal(
        run(AppendSequence, "element_feed", batches).result(),
        [(0, 0, 5), (1, 1, 10), (2, 2, 15)],
    )


def test_sorted_sequence(run, tmp_path):
    job = run(SortedSequence, "element_feed", make_shuffled_batches())
    assert_matches_sql(job.result(), streams.STREAM_SORTED_MERGE_SQL, tmp_path)


def test_running_total(run, tmp_path):
    job = run(RunningTotal, "element_feed", make_shuffled_batches())
    assert_matches_sql(job.result(), streams.STREAM_RUNNING_TOTAL_SQL, tmp_path)
    assert_rows_equal(
        job.undated.read(), [row for row in make_feed_rows() if row[3] is None]
    )


def test_hourly_median(run, tmp_path):
    job = run(HourlyMedian, "element_feed", make_shuffled_batches())
    assert_matches_sql(job.result(), streams.STREAM_HOURLY_MEDIAN_SQL, tmp_path)
    non_null_rows = [row for row in make_feed_rows() if None not in row]
    late_rows = [
        row
        for row in non_null_rows
        if row[4] >= row[3].replace(minute=0, microsecond=0) + timedelta(hours=2)
    ]
    assert_rows_equal(job.late.read(), late_rows)


def test_hourly_median_batch_reads_only_affected_hours(spark, tmp_path):
    def make_batch(hours, rows_per_hour):
        """Build a batch with rows for each hour, plus one row whose event time is fixed a year in the future."""
        events = [
            (timestamp_at_minute(60 * hour), n)
            for hour in hours
            for n in range(rows_per_hour)
        ] + [(timestamp_at_minute(525_600), 0)]
        return table(
            spark,
            [(0, 1, val, ts, min(ts, timestamp_at_minute(0))) for ts, val in events],
            SCHEMAS["element_feed"],
        )

    job = HourlyMedian(spark, str(tmp_path))
    job.absorb(make_batch(range(200), 500), 0)
    job.absorb(make_batch([200], 5), 1)
    latest_batch = make_batch([200, 201], 7)
    log = EventLog(spark)
    job.absorb(latest_batch, 2)
    assert log.total("Input Metrics", "Records Read") < 25_000
    assert_rows_equal(
        job.result().where("n_on_time < 500").drop("hour_start"),
        [(12, 0, 2), (7, 0, 3), (3, 0, 0)],
    )


def test_daily_percentiles(run):
    values = sorted(row[2] for row in make_feed_rows() if None not in row)
    expected = [
        (START.date(), p, len(values), values[(p * len(values) - 1) // 100])
        for p in (50, 90, 99)
    ]
    assert_rows_equal(
        run(DailyPercentiles, "element_feed", make_shuffled_batches()).result(),
        expected,
    )


def test_upsert_ignores_stale_changes_that_arrive_late(spark, run):
    def make_change(change_id, idx, val, at):
        return change_id, idx, None, val, val == 0, timestamp_at_minute(at), START

    base = table(spark, [(idx, 1, 10) for idx in range(4)], SCHEMAS["int_sequence"])
    batches = [
        [
            make_change(1, 0, 0, at=9),
            make_change(2, 1, 21, at=9),
            make_change(4, 2, 22, at=5),
            make_change(5, 8, 0, at=1),
        ],
        [
            make_change(6, 0, 30, at=2),
            make_change(7, 1, 0, at=2),
            make_change(3, 2, 32, at=5),
            make_change(8, 9, None, at=1),
        ],
        [make_change(6, 0, 30, at=2), make_change(9, 8, 48, at=3)],
    ]
    job = run(
        lambda spark, path: UpsertSequence(spark, path).load(base),
        "sequence_changes",
        batches,
    )
    assert_rows_equal(
        job.result(),
        [(1, None, 21), (2, None, 22), (3, 1, 10), (8, None, 48), (9, None, None)],
    )


def make_changes_df(spark, *indices):
    rows = [(idx, idx, 2, -idx, False, START, START) for idx in indices]
    return table(spark, rows, SCHEMAS["sequence_changes"]).drop("arrived_at")


def test_upsert_rewrites_only_affected_partitions(spark, configure, tmp_path):
    configure(ROWS_PER_TASK, 1_000)
    job = UpsertSequence(spark, str(tmp_path)).load(
        spark.range(8_000).selectExpr("id idx", "1 series_id", "id val")
    )
    configure(ROWS_PER_TASK, 77)
    job.absorb(make_changes_df(spark, 3, 50_000), 0)
    assert_rows_equal(job.superseded(), [])

    log = EventLog(spark)
    job.absorb(make_changes_df(spark, 4), 1)
    assert log.total("Input Metrics", "Records Read") < 1_100
    assert log.total("Output Metrics", "Records Written") == 1_000
    assert_rows_equal(job.superseded(), [(0, 0)])

    log, changed = EventLog(spark), (3, 4, 50_000)
    assert_rows_equal(
        job.result(),
        [
            *((n, 1, n) for n in range(8_000) if n not in changed),
            *((n, 2, -n) for n in changed),
        ],
    )
    assert log.total("Input Metrics", "Records Read") < 8_100
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 100


def test_upsert_supports_empty_initial_load(spark, tmp_path):
    job = UpsertSequence(spark, str(tmp_path)).load(
        table(spark, [], SCHEMAS["int_sequence"])
    )
    job.absorb(make_changes_df(spark), 0)
    assert_rows_equal(job.result(), [])
    job.absorb(make_changes_df(spark, 1, 2**62), 1)
    assert_rows_equal(job.result(), [(1, 2, -1), (2**62, 2, -(2**62))])


def test_partition_sizes_stay_bounded_with_outlier_index(spark, tmp_path):
    indices = spark.range(DEFAULT_ROWS_PER_TASK + 5).union(
        spark.range(10**12, 10**12 + 1)
    )
    UpsertSequence(spark, str(tmp_path)).load(
        indices.selectExpr("id idx", "1 series_id", "0 val")
    )
    partition_sizes = spark.read.parquet(f"{tmp_path}/sequence").groupBy("part").count()
    assert_rows_equal(
        partition_sizes.select("count"), [(1,), (5,), (DEFAULT_ROWS_PER_TASK,)]
    )


def test_sessions_merge_close_on_inactivity_and_account_for_all_rows(run, tmp_path):
    def make_row(element_id, series_id, val, event_minute, arrival_minute):
        return (
            element_id,
            series_id,
            val,
            *(
                minute and START + timedelta(minutes=minute)
                for minute in (event_minute, arrival_minute)
            ),
        )

    idle_id, active_id = 2**53 + 1, 1
    quarantined = [
        make_row(1, active_id, 7, None, 10),
        make_row(2, active_id, 7, 2, 62),
        make_row(3, idle_id, 7, 6, 700),
    ]
    first_batch = [
        make_row(4, idle_id, 3, 5, 5),
        make_row(5, active_id, 2**62, 1, 5),
        make_row(6, active_id, 2**62, 59, 60),
        quarantined[0],
    ]
    first_batch += [
        make_row(7, None, None, 10, 20),
        make_row(8, None, 1, 40, 50),
        make_row(9, None, 2, 9_000, 55),
    ]
    second_batch = [
        make_row(10, active_id, -5, 30, 89),
        quarantined[1],
        *first_batch[:4],
        make_row(11, active_id, -1, 400, 400),
    ]
    job = run(
        Sessions,
        "element_feed",
        [
            first_batch,
            second_batch,
            [make_row(12, active_id, -2, 371, 430), quarantined[2], *quarantined],
        ],
    )

    assert_matches_sql(job.result(), streams.STREAM_SESSIONS_SQL, tmp_path)
    assert_rows_equal(job.set_aside.read(), quarantined)
    assert_rows_equal(job.overtaken.read(), [])
    closed_df, open_df = (
        sessions.read().select("series_id", "session_no", "n")
        for sessions in (job.closed, job.open)
    )
    assert_rows_equal(
        closed_df, [(idle_id, 0, 1), (active_id, 0, 3), (None, 0, 1), (None, 1, 1)]
    )
    assert_rows_equal(open_df, [(active_id, 1, 2), (None, 2, 1)])


def test_sessions_close_independently_for_each_series_in_a_cohort(run, tmp_path):
    def make_row(element_id, series_id, event_minute, arrival_minute):
        return (
            element_id,
            series_id,
            element_id,
            timestamp_at_minute(event_minute),
            timestamp_at_minute(arrival_minute),
        )

    idle_id = 0
    active_id = 1
    future_id = 2
    edge_case_ids = [-(2**63), -1, 2**63 - 1, None]
    initial_rows = [
        make_row(n, series_id, 0, 0)
        for n, series_id in enumerate([idle_id, active_id, *edge_case_ids])
    ]
    batches = [
        [*initial_rows, make_row(10, future_id, 2_100, 0)],
        [make_row(11, active_id, 700, 700)],
        [make_row(12, active_id, 721, 721)],
    ]
    job = run(Sessions, "element_feed", batches)

    assert_matches_sql(job.result(), streams.STREAM_SESSIONS_SQL, tmp_path)
    closed_df, open_df = (
        sessions.read().select("series_id", "session_no", "n")
        for sessions in (job.closed, job.open)
    )
    assert_rows_equal(
        closed_df,
        [(series_id, 0, 1) for series_id in [idle_id, active_id, *edge_case_ids]],
    )
    assert_rows_equal(open_df, [(active_id, 1, 2), (future_id, 0, 1)])


def test_sessions_lose_no_rows_when_files_arrive_out_of_order(run):
    def make_row(element_id, series_id, minute):
        return (
            element_id,
            series_id,
            element_id,
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
        )

    job = run(
        Sessions,
        "element_feed",
        [
            [make_row(1, 1, 0), make_row(2, 1, 700)],
            [make_row(3, 1, 7), make_row(4, 2, 7)],
        ],
    )
    assert_rows_equal(
        job.result().select("series_id", "session_no", "running_sum"),
        [(1, 0, 1), (1, 1, 3), (2, 0, 4)],
    )
    assert_rows_equal(
        job.overtaken.read().select("series_id", "first_at", "n", "session_sum"),
        [(1, timestamp_at_minute(7), 1, 3)],
    )


def test_matrix_vector_product_counts_duplicate_entries(spark, run):
    vector = table(spark, [(0, 2.0), (1, -1.0)], "i bigint, x double")
    entries = [
        (0, 0, 1.5, START),
        (0, 1, 1.0, START),
        (1, 7, 4.0, START),
        (2, 0, NAN, START),
    ]
    job = run(
        lambda spark, path: MatrixVectorProduct(spark, path, vector),
        "sparse_entries",
        [entries] * 3,
    )
    assert_rows_equal(job.result(), [(0, 6, 6.0), (1, 3, 0.0)])


def test_cli_follow_feed_runs_append_job(spark, tmp_path):
    table(spark, make_feed_rows(), SCHEMAS["element_feed"]).write.parquet(
        f"{tmp_path}/element_feed.parquet"
    )
    main(
        [
            "follow-feed",
            f"{tmp_path}/element_feed.parquet",
            f"{tmp_path}/job",
            "--job",
            "append",
        ]
    )
    assert_matches_sql(
        AppendSequence(spark, f"{tmp_path}/job").result(),
        streams.STREAM_APPEND_SEQUENCE_SQL,
        tmp_path,
    )


def test_tiered_table_compacts_batch_directories(spark, tmp_path):
    tiered_table = TieredTable(
        spark, str(tmp_path), "id bigint", lambda df: df.coalesce(1)
    )
    for batch_id in range(7):
        tiered_table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(tiered_table.read(), [(n,) for n in range(7)])
    assert sorted(path.split("/")[-2] for path in tiered_table.read().inputFiles()) == [
        "batch-3",
        "batch-5",
        "batch-6",
    ]
    assert tiered_table.superseded() == [f"{tmp_path}/batch-{n}" for n in (0, 1, 2, 4)]


def test_readers_do_not_see_uncommitted_batch(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(snapshots.read(), [])
    snapshots.write(0, spark.range(1))
    with pytest.raises(Exception, match="power cut"):
        snapshots.write(
            1,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('power cut')) AS id"),
        )
    assert_rows_equal(snapshots.read(), [(0,)])
