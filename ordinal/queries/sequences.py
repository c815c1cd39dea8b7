"""Sequence indexing, slicing, lookup, filter and join queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.operators import asof, sequence
from ordinal.sources.tables import load_table

PIVOT = 0.5
SEED = 42


def to_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each order a zero-based index by order date, with null dates last."""
    orders = load_table(spark, sf_dir, "orders")
    return sequence.to_sequence(orders, ["o_orderdate", "o_orderkey"]).select(
        "o_orderkey", "idx"
    )


TO_SEQUENCE_SQL = """
SELECT o_orderkey, row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) - 1 AS idx FROM orders
"""


def slice_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the measurements into two halves by index, each indexed from 0."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return sequence.split_at(seq, sequence.length(seq).first().extent // 2).select(
        "half", "idx", "val"
    )


SLICE_SEQUENCE_SQL = """
SELECT (idx >= cut)::INT AS half, if(idx >= cut, idx - cut, idx) AS idx, val
FROM (SELECT *, (max(idx) OVER () + 1) // 2 AS cut FROM float_sequence)
"""


def value_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the measurement at each lookup's start index and a flag for whether that index exists."""
    lookups = load_table(spark, sf_dir, "lookups").select("lookup_id", "start_idx")
    joined = sequence.values_at(
        load_table(spark, sf_dir, "float_sequence"), lookups, "start_idx"
    )
    return joined.select("lookup_id", "is_found", "val")


VALUE_AT_SQL = """
SELECT lookup_id, idx IS NOT NULL AS is_found, val FROM lookups LEFT JOIN float_sequence ON idx = start_idx
"""


def sample_one(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one measurement per series as its pivot, uniformly and with a fixed seed."""
    return sequence.sample_one(
        load_table(spark, sf_dir, "float_sequence"), SEED, by=["series_id"]
    )


def flag_below_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 0/1 flags for whether each measurement is below or above the pivot."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return sequence.flag(
        seq, is_below=f"val < {PIVOT}", is_above=f"val > {PIVOT}"
    ).drop("series_id", "val")


FLAG_BELOW_PIVOT_SQL = """
SELECT idx, if(val < 0.5, 1, 0) AS is_below, if(val > 0.5, 1, 0) AS is_above FROM float_sequence
"""


def compact_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter to measurements below the pivot and reindex them contiguously, preserving order."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return sequence.compact(seq, f"val < {PIVOT}").select("idx", "src_idx", "val")


COMPACT_SEQUENCE_SQL = """
SELECT row_number() OVER (ORDER BY s.idx) - 1 AS idx, s.idx AS src_idx, val FROM float_sequence s WHERE val < 0.5
"""


def pivot_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the measurements into three contiguously indexed sequences: below, equal to and above the pivot."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return sequence.pivot_split(seq, PIVOT).select("side", "idx", "src_idx", "val")


PIVOT_SPLIT_SQL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY src_idx) - 1 AS idx, src_idx, val
FROM (SELECT CASE WHEN val < 0.5 THEN -1 WHEN val = 0.5 THEN 0 ELSE 1 END AS side, idx AS src_idx, val
      FROM float_sequence WHERE val IS NOT NULL)
"""


def zip_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner-join the amounts and measurements on index."""
    amounts, measurements = (
        load_table(spark, sf_dir, name) for name in ("int_sequence", "float_sequence")
    )
    return sequence.zip_sequences(amounts, measurements, ("int_val", "float_val"))


ZIP_SEQUENCES_SQL = """
SELECT idx, a.val AS int_val, b.val AS float_val FROM int_sequence a JOIN float_sequence b USING (idx)
"""


def scatter_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scatter the measurements to the target indexes given by the index map."""
    scattered = sequence.scatter(
        load_table(spark, sf_dir, "float_sequence"),
        load_table(spark, sf_dir, "index_map"),
    )
    return scattered.select("idx", "src_idx", "val")


SCATTER_SEQUENCE_SQL = """
SELECT new_idx AS idx, m.idx AS src_idx, val FROM index_map m JOIN float_sequence s ON s.idx = m.idx
"""


def concat_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate all runs into one sequence in key order."""
    runs = load_table(spark, sf_dir, "sorted_runs")
    return sequence.concat_groups(runs, ["merge_id", "side"]).select(
        "idx", "merge_id", "side", "val"
    )


CONCAT_SEQUENCES_SQL = """
WITH lengths AS (SELECT merge_id, side, max(idx) + 1 AS extent FROM sorted_runs GROUP BY ALL),
starts AS (SELECT *, sum(extent) OVER (ORDER BY merge_id, side) - extent AS start FROM lengths)
SELECT (idx + start)::BIGINT AS idx, merge_id, side, val FROM sorted_runs JOIN starts USING (merge_id, side)
"""


def block_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the amounts in blocks of two consecutive indexes."""
    return sequence.block_sum(load_table(spark, sf_dir, "int_sequence"))


BLOCK_SUM_SQL = (
    "SELECT idx // 2 AS idx, sum(val)::BIGINT AS val FROM int_sequence GROUP BY 1"
)


def sequence_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, extent (max index + 1) and missing index count of the integer and float sequences."""
    int_stats, float_stats = (
        sequence.length(load_table(spark, sf_dir, name)).selectExpr(
            f"'{name}' AS sequence_name", "*"
        )
        for name in ("int_sequence", "float_sequence")
    )
    return int_stats.union(float_stats)


SEQUENCE_LENGTH_SQL = """
SELECT *, extent - n AS n_missing FROM (
    SELECT 'int_sequence' AS sequence_name, count(*) AS n, coalesce(max(idx) + 1, 0) AS extent FROM int_sequence
    UNION ALL SELECT 'float_sequence', count(*), coalesce(max(idx) + 1, 0) FROM float_sequence)
"""


def count_below(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the measurements below, equal to and above the pivot, with nulls counted separately."""
    return sequence.count_below(load_table(spark, sf_dir, "float_sequence"), PIVOT)


COUNT_BELOW_SQL = """
SELECT count(*) FILTER (val < 0.5) AS n_below, count(*) FILTER (val = 0.5) AS n_equal,
       count(*) FILTER (val > 0.5) AS n_above, count(*) FILTER (val IS NULL) AS n_null
FROM float_sequence
"""


def asof_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each amount to the latest measurement in its series at or before its index, with unbounded lookback."""
    amounts, measurements = (
        load_table(spark, sf_dir, name) for name in ("int_sequence", "float_sequence")
    )
    matched = asof.asof_join(amounts, measurements, by=["series_id"])
    return matched.selectExpr(
        "idx", "series_id", "val AS int_val", "match_idx", "match_val AS float_val"
    )


ASOF_JOIN_SQL = """
SELECT a.idx, a.series_id, a.val AS int_val, m.idx AS match_idx, m.val AS float_val
FROM int_sequence a ASOF LEFT JOIN float_sequence m ON a.series_id = m.series_id AND a.idx >= m.idx
"""
