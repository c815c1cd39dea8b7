"""Sort, merge and ranking queries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs import sorting as jobs
from ordinal.jobs.indexes import write_suffix_array
from ordinal.operators import inversions, nearest, ranking, sets, sorting
from ordinal.plans.staging import create_scratch_folder
from ordinal.sources.tables import load_table


def stable_sort_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stable-sort the measurements and write them with their source indexes."""
    return jobs.stable_sort(
        load_table(spark, sf_dir, "float_sequence"),
        create_scratch_folder(spark, "sort"),
    )


STABLE_SORT_JOB_SQL = """
SELECT row_number() OVER (ORDER BY val NULLS LAST, s.idx) - 1 AS idx, s.idx AS src_idx, val FROM float_sequence s
"""


def distinct_sort_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the distinct measurements in ascending order and validate the output."""
    return jobs.distinct_sort(
        load_table(spark, sf_dir, "float_sequence"),
        create_scratch_folder(spark, "sort"),
    )


DISTINCT_SORT_JOB_SQL = """
SELECT row_number() OVER (ORDER BY val NULLS LAST) - 1 AS idx, val FROM (SELECT DISTINCT val FROM float_sequence)
"""


def sort_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the amounts in ascending order, keeping duplicates."""
    return sorting.sort_values(load_table(spark, sf_dir, "int_sequence"))


SORT_SEQUENCE_SQL = "SELECT row_number() OVER (ORDER BY val NULLS LAST) - 1 AS idx, val FROM int_sequence"


def merge_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each pair of sorted runs, breaking ties in favour of the left run."""
    merged = sorting.merge_runs(
        load_table(spark, sf_dir, "sorted_runs"), ["side"], by=["merge_id"]
    )
    return merged.select("merge_id", "idx", "side", "src_idx", "val")


MERGE_SORTED_SQL = """
SELECT merge_id, row_number() OVER (PARTITION BY merge_id ORDER BY val NULLS LAST, side, r.idx) - 1 AS idx,
       side, r.idx AS src_idx, val
FROM sorted_runs r
"""


def merge_all_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all runs into one sorted sequence."""
    merged = sorting.merge_runs(
        load_table(spark, sf_dir, "sorted_runs"), ["merge_id", "side"]
    )
    return merged.select("idx", "merge_id", "side", "src_idx", "val")


MERGE_ALL_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY val NULLS LAST, merge_id, side, r.idx) - 1 AS idx,
       merge_id, side, r.idx AS src_idx, val
FROM sorted_runs r
"""


def sorted_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each run for index gaps and sort order violations, reporting the first out-of-order index."""
    return sorting.audit_runs(
        load_table(spark, sf_dir, "sorted_runs"), ["merge_id", "side"]
    )


SORTED_RUN_AUDIT_SQL = """
WITH steps AS (
    SELECT *, row_number() OVER w > 1 AND val IS NOT NULL AND coalesce(val < lag(val) OVER w, true) AS falls
    FROM sorted_runs WINDOW w AS (PARTITION BY merge_id, side ORDER BY idx))
SELECT merge_id, side, count(*) AS n, max(idx) + 1 - count(*) AS n_missing,
       count(*) FILTER (falls) AS n_descents, min(idx) FILTER (falls) AS first_descent_idx
FROM steps GROUP BY ALL
"""


def top_k_largest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 1% of the measurements with their ranks, excluding nulls and NaNs."""
    valid_df = load_table(spark, sf_dir, "float_sequence").where("NOT isnan(val)")
    return sorting.top_k(valid_df, Fraction(1, 100)).select("place", "idx", "val")


TOP_K_LARGEST_SQL = """
SELECT row_number() OVER (ORDER BY val DESC, idx) AS place, idx, val
FROM float_sequence WHERE NOT isnan(val) QUALIFY place <= (count(*) OVER () + 99) // 100
"""


def equal_depth_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the amounts into 100 equi-depth buckets by value and write each to its own directory."""
    return jobs.write_buckets(
        load_table(spark, sf_dir, "int_sequence"),
        100,
        create_scratch_folder(spark, "buckets"),
    )


EQUAL_DEPTH_BUCKETS_SQL = """
SELECT idx, val, (100 * (row_number() OVER (ORDER BY val, idx) - 1) // count(*) OVER ())::INT AS bucket_no
FROM int_sequence WHERE val IS NOT NULL
"""


def rank_against(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each measurement, count the smaller values across all runs."""
    probes = load_table(spark, sf_dir, "float_sequence").select("idx", "val")
    return ranking.rank_against(probes, load_table(spark, sf_dir, "sorted_runs"))


RANK_AGAINST_SQL = """
WITH base AS (SELECT DISTINCT val, count(*) OVER (ORDER BY val) AS n FROM sorted_runs WHERE val IS NOT NULL)
SELECT idx, s.val, coalesce(n, 0) AS n_below
FROM float_sequence s ASOF LEFT JOIN base ON s.val > base.val WHERE s.val IS NOT NULL
"""


def tie_aware_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each measurement's global min, max and dense rank and cumulative distribution, shared across ties."""
    return ranking.tie_aware_ranks(load_table(spark, sf_dir, "float_sequence")).drop(
        "series_id", "val"
    )


TIE_AWARE_RANKS_SQL = """
SELECT idx, rank() OVER w AS low_rank, count(*) OVER w AS high_rank, dense_rank() OVER w AS distinct_rank,
       cume_dist() OVER w AS share_through
FROM float_sequence WHERE val IS NOT NULL WINDOW w AS (ORDER BY val)
"""


def inversion_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact counts of inversions and tied pairs in the measurements, as a measure of sortedness."""
    return inversions.count_inversions(load_table(spark, sf_dir, "float_sequence"))


def nearest_greater(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the indexes of the previous and next greater value for each measurement, with no distance limit."""
    return nearest.nearest_greater(load_table(spark, sf_dir, "float_sequence"))


def reconcile_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each pair of runs into their multiset intersection and their left-only and right-only values."""
    return sets.reconcile_runs(
        load_table(spark, sf_dir, "sorted_runs"), by=["merge_id"]
    )


RECONCILE_RUNS_SQL = """
WITH pairs AS (
    SELECT merge_id, val + 0 AS val, max(idx) FILTER (side = 0) AS left_idx, max(idx) FILTER (side = 1) AS right_idx,
           copy, if(left_idx IS NULL, 'right', if(right_idx IS NULL, 'left', 'both')) AS found_in
    FROM (SELECT *, row_number() OVER (PARTITION BY merge_id, side, val ORDER BY idx) AS copy FROM sorted_runs)
    GROUP BY merge_id, val, copy)
SELECT merge_id, found_in, row_number() OVER (PARTITION BY merge_id, found_in ORDER BY val NULLS LAST, copy) - 1 AS idx,
       val, left_idx, right_idx
FROM pairs
"""


def series_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-series intersection and difference sizes between the stored amounts (left) and the feed (right)."""
    tables = (
        load_table(spark, sf_dir, name) for name in ("int_sequence", "element_feed")
    )
    return sets.sketch_overlap(
        *(sets.value_sketches(table, ["series_id"]) for table in tables), ["series_id"]
    )


def suffix_array_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the suffix array and longest common prefix (LCP) array of the amounts, which index all repeats."""
    return write_suffix_array(
        load_table(spark, sf_dir, "int_sequence"),
        create_scratch_folder(spark, "suffixes"),
    )
