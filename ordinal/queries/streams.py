"""Streaming jobs replayed over recorded feeds. Each returns its output table after the final micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import is_finite
from ordinal.plans.staging import create_scratch_folder
from ordinal.queries.totals import CHANGED_SEQUENCE_SQL
from ordinal.sources.tables import load_table
from ordinal.streaming.job import replay_as_stream
from ordinal.streaming.products import MatrixVectorProduct
from ordinal.streaming.sequences import AppendSequence, SortedSequence
from ordinal.streaming.sessions import Sessions
from ordinal.streaming.summaries import DailyPercentiles, HourlyMedian, RunningTotal
from ordinal.streaming.upserts import UpsertSequence


def stream_append_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each element an index and running total in arrival order, with exactly-once semantics."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        AppendSequence(spark, create_scratch_folder(spark, "stream")),
    )


STREAM_APPEND_SEQUENCE_SQL = """
SELECT element_id, row_number() OVER w - 1 AS idx, (sum(val) OVER w)::BIGINT AS running_sum
FROM (SELECT DISTINCT * FROM element_feed) WINDOW w AS (ORDER BY arrived_at, element_id)
"""


def stream_running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running total per event-time minute, updating it as late data arrives."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        RunningTotal(spark, create_scratch_folder(spark, "stream")),
    )


STREAM_RUNNING_TOTAL_SQL = """
SELECT *, (sum(minute_sum) OVER (ORDER BY minute_start))::BIGINT AS running_sum
FROM (SELECT date_trunc('minute', event_at) AS minute_start, count(*) AS n, coalesce(sum(val), 0)::BIGINT AS minute_sum
      FROM (SELECT DISTINCT * FROM element_feed) WHERE event_at IS NOT NULL GROUP BY 1)
"""


def stream_sequence_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change stream's upserts and deletes to the amounts and return the final state."""
    job = UpsertSequence(spark, create_scratch_folder(spark, "stream")).load(
        load_table(spark, sf_dir, "int_sequence")
    )
    return replay_as_stream(load_table(spark, sf_dir, "sequence_changes"), job)


STREAM_SEQUENCE_UPSERT_SQL = CHANGED_SEQUENCE_SQL


def stream_sorted_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each element's exact rank by value among all elements received."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        SortedSequence(spark, create_scratch_folder(spark, "stream")),
    )


STREAM_SORTED_MERGE_SQL = """
SELECT element_id, row_number() OVER (ORDER BY val NULLS LAST, element_id) - 1 AS idx, val
FROM (SELECT DISTINCT * FROM element_feed)
"""


def stream_hourly_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median per event-time hour with a one-hour grace period, and count late elements."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        HourlyMedian(spark, create_scratch_folder(spark, "stream")),
    )


STREAM_HOURLY_MEDIAN_SQL = """
WITH elements AS (
    SELECT DISTINCT *, date_trunc('hour', event_at) AS hour_start, arrived_at < hour_start + INTERVAL 2 HOURS AS on_time
    FROM element_feed WHERE val IS NOT NULL AND event_at IS NOT NULL)
SELECT hour_start, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
       (list(val ORDER BY val) FILTER (on_time))[(n_on_time + 1) // 2] AS median_val
FROM elements GROUP BY hour_start
"""


def stream_matrix_vector_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the streamed sparse matrix by the first column of the tall dense matrix."""
    vector = (
        load_table(spark, sf_dir, "matrix_rows")
        .selectExpr("i", "get(vals, 0) AS x")
        .where(is_finite("x"))
    )
    job = MatrixVectorProduct(spark, create_scratch_folder(spark, "stream"), vector)
    return replay_as_stream(load_table(spark, sf_dir, "sparse_entries"), job)


STREAM_MATRIX_VECTOR_PRODUCT_SQL = """
SELECT e.i, count(*) AS n_entries, sum(v * if(isfinite(vals[1]), vals[1], 0)) AS y
FROM sparse_entries e LEFT JOIN matrix_rows r ON r.i = e.j WHERE isfinite(v) GROUP BY 1
"""


def stream_approx_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles per event-time day."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        DailyPercentiles(spark, create_scratch_folder(spark, "stream")),
    )


def stream_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each series with a 30-minute inactivity gap, dropping elements that arrive an hour or more late."""
    return replay_as_stream(
        load_table(spark, sf_dir, "element_feed"),
        Sessions(spark, create_scratch_folder(spark, "stream")),
    )


STREAM_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(event_at >= lag(event_at) OVER w + INTERVAL 30 MINUTES, false) AS follows_gap
    FROM (SELECT DISTINCT * FROM element_feed) WHERE arrived_at < event_at + INTERVAL 1 HOUR
    WINDOW w AS (PARTITION BY series_id ORDER BY event_at)),
sessions AS (
    SELECT series_id, session_no, min(event_at) AS first_at, max(event_at) AS last_at, count(*) AS n,
           coalesce(sum(val), 0)::BIGINT AS session_sum
    FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY series_id ORDER BY event_at) AS session_no
          FROM marked)
    GROUP BY ALL)
SELECT *, (sum(session_sum) OVER (PARTITION BY series_id ORDER BY session_no))::BIGINT AS running_sum FROM sessions
"""
