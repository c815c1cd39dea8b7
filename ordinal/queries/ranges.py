"""Index range queries whose cost is independent of range length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs.indexes import write_range_statistics
from ordinal.operators import distinct, overlaps, range_join
from ordinal.operators import moving_extremes as sliding
from ordinal.operators import range_extremes as extremes
from ordinal.plans.staging import create_scratch_folder
from ordinal.sources.tables import load_table


def narrowest_covering_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each amount to the narrowest lookup range that contains its index."""
    amounts = load_table(spark, sf_dir, "int_sequence").select("idx", "val")
    return range_join.narrowest_covering_range(
        amounts, load_table(spark, sf_dir, "lookups")
    )


NARROWEST_COVERING_RANGE_SQL = """
WITH matches AS (
    SELECT idx, min({'width': stop_idx::HUGEINT - start_idx, 'lookup_id': lookup_id}) AS best
    FROM int_sequence JOIN lookups ON start_idx <= idx AND idx < stop_idx GROUP BY idx)
SELECT idx, val, best.lookup_id AS lookup_id, best.width::BIGINT AS width
FROM int_sequence LEFT JOIN matches USING (idx)
"""


def range_statistics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the count, min, median and max of the measurements in each lookup range, and the probe's rank in it."""
    measurements, lookups = (
        load_table(spark, sf_dir, name) for name in ("float_sequence", "lookups")
    )
    return write_range_statistics(
        measurements, lookups, create_scratch_folder(spark, "output")
    )


RANGE_STATISTICS_JOB_SQL = """
SELECT lookup_id, if(is_bounded, count(val), NULL) AS n, min(val) + 0 AS min_val,
       quantile_disc(val, 0.5) + 0 AS median_val, max(val) + 0 AS max_val,
       if(is_bounded AND probe IS NOT NULL, count(*) FILTER (val < probe), NULL) AS n_below
FROM (SELECT *, start_idx IS NOT NULL AND stop_idx IS NOT NULL AS is_bounded FROM lookups)
LEFT JOIN float_sequence ON start_idx <= idx AND idx < stop_idx GROUP BY lookup_id, is_bounded, probe
"""


def range_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum amount in each lookup range."""
    return extremes.range_extremes(
        load_table(spark, sf_dir, "int_sequence"), load_table(spark, sf_dir, "lookups")
    )


RANGE_EXTREMES_SQL = """
SELECT lookup_id, min(val) AS min_val, max(val) AS max_val
FROM lookups LEFT JOIN int_sequence ON start_idx <= idx AND idx < stop_idx GROUP BY lookup_id
"""


def moving_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct amounts over a trailing 1,000-row window and cumulatively."""
    return distinct.moving_distinct(
        load_table(spark, sf_dir, "int_sequence"), width=1_000
    )


MOVING_DISTINCT_SQL = """
SELECT idx, count(DISTINCT val) OVER (ORDER BY idx ROWS 999 PRECEDING) AS n_distinct,
       count(DISTINCT val) OVER (ORDER BY idx ROWS UNBOUNDED PRECEDING) AS n_distinct_so_far
FROM int_sequence
"""


def range_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and exact distinct count of the amounts in each lookup range."""
    amounts, lookups = (
        load_table(spark, sf_dir, name) for name in ("int_sequence", "lookups")
    )
    return distinct.range_distinct(amounts, lookups)


RANGE_DISTINCT_SQL = """
SELECT lookup_id, if(is_bounded, count(val), NULL) AS n, if(is_bounded, count(DISTINCT val), NULL) AS n_distinct
FROM (SELECT *, start_idx IS NOT NULL AND stop_idx IS NOT NULL AS is_bounded FROM lookups)
LEFT JOIN int_sequence ON start_idx <= idx AND idx < stop_idx GROUP BY lookup_id, is_bounded
"""


def range_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each lookup range, count the other ranges in its series that overlap it, lie within it or contain it."""
    return overlaps.range_overlaps(
        load_table(spark, sf_dir, "lookups"), by=["series_id"]
    )


RANGE_OVERLAPS_SQL = """
WITH ranges AS (SELECT * FROM lookups WHERE start_idx < stop_idx),
counts AS (
    SELECT a.lookup_id, count(*) - 1 AS n_overlapping,
           count(*) FILTER (a.start_idx <= b.start_idx AND b.stop_idx <= a.stop_idx) - 1 AS n_inside,
           count(*) FILTER (b.start_idx <= a.start_idx AND a.stop_idx <= b.stop_idx) - 1 AS n_around
    FROM ranges a JOIN ranges b
      ON a.series_id IS NOT DISTINCT FROM b.series_id AND a.start_idx < b.stop_idx AND b.start_idx < a.stop_idx
    GROUP BY a.lookup_id)
SELECT lookup_id, n_overlapping, n_inside, n_around FROM lookups LEFT JOIN counts USING (lookup_id)
"""


def moving_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum and maximum measurement over a trailing 1,000-row window."""
    return sliding.moving_extremes(
        load_table(spark, sf_dir, "float_sequence"), width=1_000
    )


MOVING_EXTREMES_SQL = """
SELECT idx, min(val) OVER span + 0 AS min_val, max(val) OVER span + 0 AS max_val
FROM float_sequence WINDOW span AS (ORDER BY idx ROWS 999 PRECEDING)
"""
