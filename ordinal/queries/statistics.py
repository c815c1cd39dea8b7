"""Exact and approximate order statistics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import is_finite
from ordinal.jobs.indexes import write_autocorrelation
from ordinal.jobs.sorting import select_and_validate_kth
from ordinal.operators import approximate, rollup, selection, statistics
from ordinal.operators.sequence import zip_sequences
from ordinal.plans.staging import create_scratch_folder
from ordinal.sources.tables import load_table


def kth_select_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact lower median of the measurements, with the counts used to validate its rank."""
    return select_and_validate_kth(
        load_table(spark, sf_dir, "float_sequence"), Fraction(1, 2)
    )


KTH_SELECT_JOB_SQL = """
SELECT count(*) OVER () AS n, row_number() OVER (ORDER BY val) AS k, val,
       rank() OVER (ORDER BY val) - 1 AS n_below, count(*) OVER (PARTITION BY val) AS n_equal
FROM float_sequence WHERE val IS NOT NULL QUALIFY k = (n + 1) // 2
"""


def kth_from_either_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100th smallest and 100th largest finite measurements."""
    finite_df = load_table(spark, sf_dir, "float_sequence").where(is_finite("val"))
    smallest = selection.kth_by_sort(finite_df, 100).withColumnRenamed(
        "val", "kth_smallest"
    )
    largest = selection.kth_by_sort(finite_df, 100, descending=True).select("val")
    return smallest.withColumn("kth_largest", largest.scalar())


KTH_FROM_EITHER_END_SQL = """
SELECT 100::BIGINT AS k, list(val ORDER BY val)[100] AS kth_smallest, list(val ORDER BY val)[-100] AS kth_largest
FROM float_sequence WHERE isfinite(val)
"""


def exact_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 of the measurements."""
    return selection.percentiles(load_table(spark, sf_dir, "float_sequence"))


EXACT_PERCENTILES_SQL = """
WITH ranked AS (SELECT val, row_number() OVER (ORDER BY val) AS k FROM float_sequence WHERE val IS NOT NULL),
wanted AS (SELECT p::INT AS p, greatest(1, (p * (SELECT count(*) FROM ranked) + 99) // 100) AS k FROM range(101) t(p))
SELECT p, k, val FROM wanted JOIN ranked USING (k)
"""


def kth_per_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-th smallest measurement in each lookup's series."""
    lookups = load_table(spark, sf_dir, "lookups").select("lookup_id", "series_id", "k")
    kth_values = selection.kth_per_lookup(
        load_table(spark, sf_dir, "float_sequence"), lookups, ["series_id"]
    )
    return kth_values.drop("series_id", "k")


KTH_PER_LOOKUP_SQL = """
WITH ranked AS (SELECT series_id, val, row_number() OVER (PARTITION BY series_id ORDER BY val) AS k
                FROM float_sequence WHERE val IS NOT NULL),
sizes AS (SELECT series_id, count(*) AS size FROM ranked GROUP BY 1)
SELECT lookup_id, coalesce(size, 0) AS n, coalesce(k BETWEEN 1 AND size, false) AS is_valid, val
FROM lookups LEFT JOIN sizes USING (series_id) LEFT JOIN ranked USING (series_id, k)
"""


def quartiles_by_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact quartiles of the measurements per series."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return selection.quantiles_by(
        seq, ["series_id"], q1=Fraction(1, 4), q2=Fraction(1, 2), q3=Fraction(3, 4)
    )


QUARTILES_BY_SERIES_SQL = """
SELECT series_id, n, sorted[(n + 3) // 4] AS q1, sorted[(n + 1) // 2] AS q2, sorted[(3 * n + 3) // 4] AS q3
FROM (SELECT series_id, count(val) AS n, list(val ORDER BY val NULLS LAST) AS sorted FROM float_sequence GROUP BY 1)
"""


def weighted_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact deciles of the measurements, weighting each by the amount at the same index."""
    measurements, amounts = (
        load_table(spark, sf_dir, name) for name in ("float_sequence", "int_sequence")
    )
    weighted = zip_sequences(measurements, amounts, ("val", "amount"))
    return selection.weighted_quantiles(weighted, "amount", 10).withColumnRenamed(
        "cut", "decile"
    )


WEIGHTED_DECILES_SQL = """
WITH weights AS (
    SELECT DISTINCT f.val, sum(w.val) OVER (ORDER BY f.val) AS through, sum(w.val) OVER () AS total
    FROM float_sequence f JOIN int_sequence w USING (idx) WHERE f.val IS NOT NULL AND w.val > 0)
SELECT decile::INT AS decile, min(val) AS val, min(through)::BIGINT AS weight_through
FROM (SELECT *, unnest(range(1, 10)) AS decile FROM weights) WHERE 10 * through >= decile * total GROUP BY 1
"""


def robust_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the measurements more than five median absolute deviations (MAD) from the median."""
    return statistics.robust_outliers(
        load_table(spark, sf_dir, "float_sequence").select("idx", "val"), 5
    )


ROBUST_OUTLIERS_SQL = """
WITH centred AS (SELECT idx, val, quantile_disc(val, 0.5) OVER () AS median_val FROM float_sequence WHERE isfinite(val))
SELECT *, quantile_disc(abs(val - median_val), 0.5) OVER () AS mad FROM centred QUALIFY abs(val - median_val) > 5 * mad
"""


def trimmed_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trimmed and winsorized means of the measurements, with a 5% cutoff in each tail."""
    return statistics.trimmed_mean(
        load_table(spark, sf_dir, "float_sequence"), Fraction(1, 20)
    )


TRIMMED_MEAN_SQL = """
WITH ranked AS (SELECT val, row_number() OVER (ORDER BY val) AS k, count(*) OVER () AS n
                FROM float_sequence WHERE isfinite(val)),
kept AS (SELECT val, if(k > n // 20 AND k <= n - n // 20, val, NULL) AS kept FROM ranked),
bounded AS (SELECT *, min(kept) OVER () AS low, max(kept) OVER () AS high FROM kept)
SELECT count(*) AS n, min(kept) AS low_val, max(kept) AS high_val, avg(kept) AS trimmed_mean,
       avg(least(greatest(val, low), high)) AS clamped_mean
FROM bounded
"""


def moving_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact moving median of the last 1,001 finite measurements, as an outlier-resistant trend."""
    return statistics.moving_median(load_table(spark, sf_dir, "float_sequence"), 1_001)


MOVING_MEDIAN_SQL = """
SELECT idx, val, quantile_disc(val, 0.5) OVER (ORDER BY idx ROWS 1000 PRECEDING) AS moving_median
FROM float_sequence WHERE isfinite(val)
"""


def rank_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Spearman rank correlation between the measurements and amounts, joined on index."""
    measurements, amounts = (
        load_table(spark, sf_dir, name) for name in ("float_sequence", "int_sequence")
    )
    return statistics.rank_correlation(measurements, amounts)


RANK_CORRELATION_SQL = """
WITH ranks AS (
    SELECT rank() OVER (ORDER BY a.val) + count(*) OVER (ORDER BY a.val) AS x,
           rank() OVER (ORDER BY b.val) + count(*) OVER (ORDER BY b.val) AS y
    FROM float_sequence a JOIN int_sequence b USING (idx) WHERE a.val IS NOT NULL AND b.val IS NOT NULL)
SELECT count(*) AS n, nullif(corr(x, y), 'NaN'::DOUBLE) AS rho FROM ranks
"""


def distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between the first and second halves of the measurements."""
    return statistics.distribution_drift(load_table(spark, sf_dir, "float_sequence"))


DISTRIBUTION_DRIFT_SQL = """
WITH halves AS (SELECT val, count(*) OVER () // 2 AS n_early, count(*) OVER () - n_early AS n_late,
                       row_number() OVER (ORDER BY idx) <= n_early AS is_early
                FROM float_sequence WHERE val IS NOT NULL),
gaps AS (SELECT *, abs(sum(if(is_early, n_late, -n_early)) OVER (ORDER BY val)) AS gap FROM halves)
SELECT count(*) FILTER (is_early) AS n_early, count(*) FILTER (NOT is_early) AS n_late,
       max(gap / (n_early * n_late)) FILTER (n_early > 0) AS max_gap,
       first(val ORDER BY gap DESC, val) FILTER (n_early > 0) AS at_val
FROM gaps
"""


def approx_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the measurements, within a rank error of 0.1%."""
    return approximate.approx_percentiles(
        load_table(spark, sf_dir, "float_sequence"), error=0.001
    )


def approx_rank_against(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the rank of each lookup's probe among the measurements, within 0.2% of the measurement count."""
    probes = load_table(spark, sf_dir, "lookups").select("lookup_id", "probe")
    measurements = load_table(spark, sf_dir, "float_sequence")
    return approximate.approx_rank_against(
        probes, measurements, "probe", error=0.002
    ).drop("probe")


def feed_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed and roll up its count, sum and exact median by series, day and hour, with a grand total."""
    timestamped_df = load_table(spark, sf_dir, "element_feed").where(
        "event_at IS NOT NULL"
    )
    time_exprs = ("date(event_at) AS event_day", "hour(event_at) AS event_hour")
    deduped_df = timestamped_df.selectExpr(
        "element_id", "series_id", *time_exprs, "val"
    ).distinct()
    return rollup.rollup_statistics(
        deduped_df, ["series_id", "event_day", "event_hour"], median_val=Fraction(1, 2)
    )


FEED_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping(series_id, event_day, event_hour)))::INT AS level, series_id, event_day, event_hour,
       count(*) AS n, coalesce(sum(val), 0)::BIGINT AS total,
       (list(val ORDER BY val NULLS LAST))[(count(val) + 1) // 2] AS median_val
FROM (SELECT DISTINCT *, event_at::DATE AS event_day, hour(event_at)::INT AS event_hour
      FROM element_feed WHERE event_at IS NOT NULL)
GROUP BY ROLLUP (series_id, event_day, event_hour) HAVING count(*) > 0
"""


def autocorrelation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the autocorrelation of the amounts at every lag, to detect cycles of any period."""
    return write_autocorrelation(
        load_table(spark, sf_dir, "int_sequence"),
        create_scratch_folder(spark, "correlations"),
    )
