"""Suffix array and longest common prefix (LCP) array by generalized prefix doubling (Manber and Myers, 1993).

Suffixes with the same first `length` values form a group, whose `rank` is its first position in the array. The initial
groups come from one sort on the first 16 values. Each iteration then splits the groups by the ranks at the next few
multiples of `length`, which multiplies that length by 16. A repeat of half a million values therefore takes four
iterations, which shuffle only the suffixes that are still tied and the rows near the positions they look up.

Each split creates a boundary between two groups. Its LCP is the total length of the leading segments with equal ranks,
plus the LCP of the first two differing segments, which is the minimum LCP over the known boundaries between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ordinal.functions.sql import named_columns
from ordinal.operators.aggregates import Max, Next, Position, Previous
from ordinal.operators.range_extremes import range_extremes
from ordinal.operators.scan import Scan, extend_scan
from ordinal.operators.suffix_heads import PREFIX_LENGTH, rank_by_prefix
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import (
    LoopStages,
    materialize,
    materialize_with,
    temporary_stages,
)

_FACTOR = 16
_CHAIN_LENGTH = 4_096
_MIN_BLOCK = 32


def suffix_array(seq: DataFrame) -> DataFrame:
    """Return the sorted position `idx`, the `src_idx` and the LCP `n_shared` of each suffix of an integer sequence.

    `n_shared` is the number of leading values in common with the preceding suffix. Nulls sort last and compare equal,
    a suffix sorts before any longer suffix that starts with it, and gaps in the input positions are ignored.
    The result only scans materialized tables, so it does not need to be materialized again.
    """
    spark = seq.sparkSession
    with temporary_stages(spark):
        ranked, stats = LoopStages().materialize_with(
            rank_by_prefix(seq), n="count(1)", has_ties="any(is_tied)"
        )
    untied = ranked.where("NOT is_tied")
    untied_result = untied.selectExpr("rank AS idx", "src_idx", "n_shared")
    if not stats["has_ties"]:
        return untied_result

    # This width keeps the number of blocks small enough to broadcast.
    width = max(_MIN_BLOCK, stats["n"] // rows_per_task(spark) + 1)
    initial_ties = materialize(ranked.where("is_tied"))
    initial_lcps = _boundary_lcps(ranked)
    initial_minima = materialize(_block_minima(initial_lcps, width))
    new_lcps = initial_lcps.limit(0)
    tied = initial_ties.drop("n_shared")
    resolved = initial_ties.drop("n_shared").limit(0)
    candidates = untied.drop("n_shared")
    stages = LoopStages()
    length, has_ties = PREFIX_LENGTH, True
    while has_ties:
        with temporary_stages(spark):
            lookup_positions = tied.selectExpr(f"place + {length}L AS place")
            nearby = _filter_by_blocks(
                candidates, "place", lookup_positions, width, "left_semi"
            )
            referenced = stages.materialize(
                nearby.join(lookup_positions, "place", "left_semi")
            )
            new_boundaries, suffixes, has_ties = _split(
                _add_next_rank_keys(tied.unionByName(referenced), length)
            )
            lcps, minima = initial_lcps.union(new_lcps), initial_minima.union(
                _block_minima(new_lcps, width)
            )
            new_lcps = new_lcps.union(
                LoopStages().materialize(
                    _new_boundary_lcps(new_boundaries, lcps, minima, length, width)
                )
            )
        tied = suffixes.where("is_tied")
        newly_resolved = suffixes.where("NOT is_tied")
        # A longer tie ends in a shorter one, so a position that was not looked up here is never looked up later.
        candidates = referenced.unionByName(newly_resolved)
        resolved = resolved.union(newly_resolved)
        length *= _FACTOR
    resolved_result = resolved.selectExpr("rank AS idx", "src_idx").join(
        _boundary_lcps(initial_ties).union(new_lcps), "idx"
    )
    return untied_result.union(materialize(resolved_result))


def _boundary_lcps(ranked: DataFrame) -> DataFrame:
    return ranked.where("n_shared IS NOT NULL").selectExpr(
        "rank AS idx", "n_shared AS val"
    )


def _block_minima(lcps: DataFrame, width: int) -> DataFrame:
    return lcps.groupBy(*named_columns(idx=f"idx - idx % {width}")).agg(
        *named_columns(val="min(val)")
    )


def _filter_by_blocks(
    rows: DataFrame, column: str, positions: DataFrame, width: int, how: str
) -> DataFrame:
    """Keep or drop rows whose `column` is in the same block as any of `positions`. Broadcasts to avoid shuffling `rows`."""
    blocks = (
        positions.toDF("position")
        .selectExpr(f"position div {width} AS block")
        .distinct()
    )
    return rows.join(broadcast(blocks), expr(f"{column} div {width} = block"), how)


def _add_next_rank_keys(suffixes: DataFrame, length: int) -> DataFrame:
    """Add a sort `key` to each tied suffix: the ranks at the next multiples of `length`, or -1 past the end.

    Positions `length` apart form chains, which are split into overlapping window partitions. A key comparison never
    continues past the rank of a resolved suffix, so the positions after one may be missing.
    """
    chain_idx = f"place div {length}"
    is_in_overlap = (
        f"{chain_idx} >= {_CHAIN_LENGTH} AND {chain_idx} % {_CHAIN_LENGTH} < {_FACTOR}"
    )
    window = f"OVER (PARTITION BY place % {length}, {chain_idx} div {_CHAIN_LENGTH} - copy ORDER BY place)"
    next_ranks = ", ".join(
        f"lead(rank, {step}, -1L) {window}" for step in range(1, _FACTOR)
    )
    return (
        suffixes.selectExpr("*", f"explode(sequence(0, int({is_in_overlap}))) AS copy")
        .selectExpr("*", f"array({next_ranks}) AS key")
        .where("copy = 0 AND is_tied")
        .drop("copy", "is_tied")
    )


def _split(tied: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Split the tied groups by `key`.

    Returns the new boundaries with the keys on both sides, the re-ranked suffixes, and whether any ties remain.
    The wide keys are shuffled only once: after sorting, each suffix only needs to be compared with the adjacent rows.
    """
    tied, stats = materialize_with(tied, n="count(1)")
    ranges = plan_ranges(tied, ["rank", "key", "place"], known_rows=stats["n"])
    group_key = "struct(rank, key)"
    sort_key = "struct(rank, key, place)"
    neighbour_scan = Scan(
        tied,
        ranges,
        number=Position(),
        earlier=Previous(group_key, sort_key),
        later=Next(group_key, sort_key),
    )
    flagged = neighbour_scan.apply(ranges.distribute(tied)).selectExpr(
        RANGE,
        *tied.columns,
        "number",
        "earlier.key AS before",
        "earlier.rank <=> rank AS shared_group",
        f"earlier <=> {group_key} AS ties_back",
        f"later <=> {group_key} AS ties_on",
    )
    group_starts = {
        "old_start": Max("if(shared_group, NULL, number)"),
        "new_start": Max("if(ties_back, NULL, number)"),
    }
    reranked = extend_scan(flagged, ranges, **group_starts).selectExpr(
        "*", "rank + new_start - old_start AS first"
    )

    suffixes = reranked.selectExpr(
        "src_idx", "place", "first AS rank", "ties_back OR ties_on AS is_tied"
    )
    suffixes, stats = LoopStages().materialize_with(suffixes, has_ties="any(is_tied)")
    new_boundaries = reranked.where("shared_group AND NOT ties_back").select(
        "first", "before", "key"
    )
    return new_boundaries, suffixes, stats["has_ties"]


def _new_boundary_lcps(
    opened: DataFrame, lcps: DataFrame, minima: DataFrame, length: int, width: int
) -> DataFrame:
    opened = opened.selectExpr(
        "*",
        "int(array_position(zip_with(before, key, (a, b) -> a = b), false)) - 1 AS n_equal",
    )
    bounds = ("before[n_equal] + 1 AS start_idx", "key[n_equal] + 1 AS stop_idx")
    opened = materialize(opened.selectExpr("first", "n_equal", *bounds))
    # A block with no range endpoint is either fully covered or not covered at all, so only its minimum LCP is needed.
    endpoints = opened.selectExpr("stack(2, start_idx, stop_idx)")
    endpoint_block_lcps = _filter_by_blocks(lcps, "idx", endpoints, width, "left_semi")
    other_block_minima = _filter_by_blocks(minima, "idx", endpoints, width, "left_anti")
    range_minima = range_extremes(
        materialize(endpoint_block_lcps.union(other_block_minima)), opened, key="first"
    )
    return opened.join(range_minima, "first").selectExpr(
        "first AS idx", f"(n_equal + 1) * {length}L + min_val AS val"
    )
