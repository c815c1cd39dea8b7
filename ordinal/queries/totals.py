"""Prefix sums and queries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import to_cents, checked_sum
from ordinal.functions.sql import double, named_columns
from ordinal.jobs.prefix_sums import VersionedTotalsTable
from ordinal.operators import allocation, intervals, running, scan, smoothing
from ordinal.operators.aggregates import Position, Sum
from ordinal.plans.ordering import desc
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.staging import materialize, create_scratch_folder
from ordinal.queries.sequences import PIVOT
from ordinal.sources.tables import load_table


def prefix_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the global running total of the amounts."""
    return scan.prefix_sum(
        load_table(spark, sf_dir, "int_sequence").select("idx", "val")
    )


PREFIX_SUM_SQL = "SELECT idx, val, (sum(val) OVER (ORDER BY idx))::BIGINT AS running_sum FROM int_sequence"


def prefix_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running count of measurements below the pivot."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return scan.prefix_count(seq, f"val < {PIVOT}").select("idx", "running_count")


PREFIX_COUNT_SQL = """
SELECT idx, (sum(if(val < 0.5, 1, 0)) OVER (ORDER BY idx))::BIGINT AS running_count FROM float_sequence
"""


def prefix_sum_by_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute zero-based row numbers and running totals within each series."""
    seq = load_table(spark, sf_dir, "int_sequence")
    return scan.scan(
        seq, by=["series_id"], series_pos=Position(), running_sum=Sum("val")
    ).drop("val")


PREFIX_SUM_BY_SERIES_SQL = """
SELECT idx, series_id, row_number() OVER w - 1 AS series_pos, (sum(val) OVER w)::BIGINT AS running_sum
FROM int_sequence WINDOW w AS (PARTITION BY series_id ORDER BY idx)
"""


def cumulative_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative revenue in cents across all orders, sorted by order date."""
    orders = load_table(spark, sf_dir, "orders")
    revenue = scan.prefix_sum(
        orders,
        to_cents("o_totalprice"),
        ["o_orderdate", "o_orderkey"],
        into="running_cents",
    )
    return revenue.select("o_orderkey", "running_cents")


CUMULATIVE_REVENUE_SQL = """
SELECT o_orderkey, (sum(CASE WHEN isfinite(o_totalprice) THEN round(o_totalprice * 100)::BIGINT END)
                    OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey))::BIGINT AS running_cents
FROM orders
"""


def revenue_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank customers by descending revenue and compute their cumulative share of total revenue."""
    orders = (
        load_table(spark, sf_dir, "orders")
        .selectExpr("o_custkey", f"{to_cents('o_totalprice')} AS cents")
        .dropna()
    )
    customers = materialize(
        orders.groupBy("o_custkey").agg(
            *named_columns(revenue_cents=checked_sum("cents"))
        )
    )
    ranges = plan_ranges(customers, [desc("revenue_cents"), "o_custkey"])
    revenue_scan = scan.Scan(
        customers, ranges, idx=Position(), running_cents=Sum("revenue_cents")
    )
    share_expr = f"try_divide(running_cents, {double(revenue_scan.total('running_cents') or 0)}) AS running_share"
    return revenue_scan.apply(customers).selectExpr(
        "o_custkey", "idx", "revenue_cents", "running_cents", share_expr
    )


REVENUE_CONCENTRATION_SQL = """
WITH customers AS (
    SELECT o_custkey, sum(round(o_totalprice * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM orders WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice) GROUP BY 1)
SELECT o_custkey, row_number() OVER w - 1 AS idx, revenue_cents, (sum(revenue_cents) OVER w)::BIGINT AS running_cents,
       sum(revenue_cents) OVER w / nullif(sum(revenue_cents) OVER (), 0) AS running_share
FROM customers WINDOW w AS (ORDER BY revenue_cents DESC, o_custkey)
"""


def prefix_sum_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the running totals of the amounts, merge in the change log, and return the updated table."""
    totals_table = VersionedTotalsTable(spark, create_scratch_folder(spark, "totals"))
    totals_table.create(load_table(spark, sf_dir, "int_sequence"))
    totals_table.correct(load_table(spark, sf_dir, "sequence_changes"), version=1)
    return totals_table.read()


CHANGED_SEQUENCE_SQL = """
WITH winners AS (
    SELECT * FROM sequence_changes
    QUALIFY row_number() OVER (PARTITION BY idx ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT idx, series_id, val FROM int_sequence ANTI JOIN winners USING (idx)
UNION ALL SELECT idx, series_id, val FROM winners WHERE NOT is_deleted
"""

PREFIX_SUM_AFTER_CHANGES_SQL = f"""
SELECT idx, row_number() OVER w - 1 AS dense_idx, val, (sum(val) OVER w)::BIGINT AS running_sum
FROM ({CHANGED_SEQUENCE_SQL}) WINDOW w AS (ORDER BY idx)
"""


def range_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and sum of the amounts in each lookup's index range."""
    return running.range_sums(
        load_table(spark, sf_dir, "int_sequence"), load_table(spark, sf_dir, "lookups")
    )


RANGE_SUMS_SQL = """
WITH sums AS (SELECT idx, count(*) OVER w AS n, sum(val) OVER w AS total FROM int_sequence WINDOW w AS (ORDER BY idx)),
asked AS (SELECT lookup_id, start_idx, greatest(start_idx, stop_idx) AS stop, start_idx + stop_idx IS NULL AS is_open
          FROM lookups)
SELECT lookup_id, if(is_open, NULL, coalesce(b.n, 0) - coalesce(a.n, 0)) AS n,
       if(is_open, NULL, coalesce(b.total, 0) - coalesce(a.total, 0))::BIGINT AS range_sum
FROM asked ASOF LEFT JOIN sums a ON start_idx > a.idx ASOF LEFT JOIN sums b ON stop > b.idx
"""


def moving_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum and mean of the amounts over a trailing 1,000-row window."""
    return running.moving_sum(load_table(spark, sf_dir, "int_sequence"), 1_000)


MOVING_SUM_SQL = """
SELECT idx, count(val) OVER w AS n_values, (sum(val) OVER w)::BIGINT AS moving_sum, avg(val) OVER w AS moving_mean
FROM int_sequence WINDOW w AS (ORDER BY idx ROWS 999 PRECEDING)
"""


def running_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running balance of the amounts, its running peak and the drawdown from that peak."""
    return running.drawdown(
        load_table(spark, sf_dir, "int_sequence").select("idx", "val")
    ).drop("val")


RUNNING_DRAWDOWN_SQL = """
SELECT idx, balance, greatest(max(balance) OVER (ORDER BY idx), 0) AS peak, peak - balance AS drawdown
FROM (SELECT idx, (sum(coalesce(val, 0)) OVER (ORDER BY idx))::BIGINT AS balance FROM int_sequence)
"""


def run_length_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run-length encode the amounts, returning one numbered row per run of equal values."""
    return running.run_length_encode(load_table(spark, sf_dir, "int_sequence"))


RUN_LENGTH_ENCODE_SQL = """
WITH marked AS (SELECT idx, val, row_number() OVER w > 1 AND val IS DISTINCT FROM lag(val) OVER w AS is_new
                FROM int_sequence WINDOW w AS (ORDER BY idx)),
numbered AS (SELECT *, (sum(is_new::INT) OVER (ORDER BY idx))::BIGINT AS run_no FROM marked)
SELECT run_no, min(idx) AS first_idx, count(*) AS run_length, min(val) AS val FROM numbered GROUP BY run_no
"""


def forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill each null measurement with the last non-null value in its series."""
    seq = load_table(spark, sf_dir, "float_sequence")
    return running.forward_fill(seq, by=["series_id"]).drop("val")


FORWARD_FILL_SQL = """
SELECT idx, series_id, last_value(val IGNORE NULLS) OVER w AS filled_val,
       max(idx) FILTER (val IS NOT NULL) OVER w AS filled_from
FROM float_sequence WINDOW w AS (PARTITION BY series_id ORDER BY idx)
"""


def balanced_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the amounts into 64 contiguous chunks with roughly equal sums of absolute values."""
    return allocation.balanced_chunks(load_table(spark, sf_dir, "int_sequence"), 64)


BALANCED_CHUNKS_SQL = """
WITH weighed AS (SELECT idx, coalesce(abs(val), 0) AS w FROM int_sequence),
shares AS (SELECT *, 64 * (sum(w) OVER (ORDER BY idx) - w) // greatest(sum(w) OVER (), 1) AS share FROM weighed)
SELECT least(share, 63)::INT AS chunk_no, min(idx) AS first_idx, max(idx) AS last_idx, count(*) AS n,
       sum(w)::BIGINT AS weight
FROM shares GROUP BY 1
"""


def weighted_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a systematic sample of size 1,000 from the positive amounts, weighted by value."""
    return allocation.systematic_sample(
        load_table(spark, sf_dir, "int_sequence"), 1_000
    )


WEIGHTED_SAMPLE_SQL = """
WITH sums AS (SELECT idx, val, 2000 * sum(val) OVER (ORDER BY idx) AS reach FROM int_sequence WHERE val > 0),
draws AS (SELECT d::INT AS draw_no, (2 * d + 1) * (SELECT sum(val) FROM sums) AS mark FROM range(1000) t(d))
SELECT draw_no, idx, val FROM draws ASOF JOIN sums ON mark < reach
"""


def fifo_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate units from inflows to outflows in FIFO order within each series."""
    return allocation.fifo_allocation(
        load_table(spark, sf_dir, "int_sequence"), by=["series_id"]
    )


FIFO_ALLOCATION_SQL = """
WITH spans AS (
    SELECT idx, series_id, val > 0 AS is_receipt,
           sum(abs(val)) OVER (PARTITION BY series_id, val > 0 ORDER BY idx) AS stop, stop - abs(val) AS start
    FROM int_sequence WHERE val != 0)
SELECT r.idx AS receipt_idx, s.idx AS issue_idx, r.series_id,
       (least(r.stop, s.stop) - greatest(r.start, s.start))::BIGINT AS units
FROM spans r JOIN spans s ON r.series_id IS NOT DISTINCT FROM s.series_id AND r.start < s.stop AND s.start < r.stop
WHERE r.is_receipt AND NOT s.is_receipt
"""


def exponential_smoothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of the amounts per series, with alpha = 0.01."""
    return smoothing.exponential_smoothing(
        load_table(spark, sf_dir, "int_sequence"), 0.01, ["series_id"]
    ).drop("val")


def range_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lookup ranges covering each index interval per series, and group adjacent intervals."""
    return intervals.range_coverage(
        load_table(spark, sf_dir, "lookups"), by=["series_id"]
    )


RANGE_COVERAGE_SQL = """
WITH steps AS (
    SELECT series_id, idx, sum(step) AS step
    FROM (SELECT series_id, unnest([start_idx, stop_idx]) AS idx, unnest([1, -1]) AS step
          FROM lookups WHERE start_idx < stop_idx)
    GROUP BY ALL HAVING sum(step) != 0),
depths AS (
    SELECT *, lead(idx) OVER w AS stop_idx, (sum(step) OVER w)::BIGINT AS depth
    FROM steps WINDOW w AS (PARTITION BY series_id ORDER BY idx))
SELECT series_id, idx AS start_idx, stop_idx, depth,
       count(*) FILTER (depth = step) OVER (PARTITION BY series_id ORDER BY idx) - 1 AS merged_no
FROM depths WHERE depth > 0
"""
