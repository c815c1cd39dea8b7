"""Count overlapping and nested intervals in one table without the pairwise output of an interval self-join.

A sweep line over all endpoints counts the intervals opened and closed so far, which gives the overlap counts. It also
orders the intervals by start, so those that start within a given interval are contiguous. Containment then reduces to
counting how many of them end early enough, which a wavelet tree answers. The cost is independent of overlap depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns, quote
from ordinal.operators.aggregates import Count
from ordinal.operators.scan import scan
from ordinal.operators.wavelet import range_statistics
from ordinal.plans.staging import materialize

# Event order at a single position. Intervals close before others open, so adjacent intervals do not overlap.
_BEFORE_CLOSING, _CLOSES, _BEFORE_OPENING, _OPENS, _AFTER_OPENING = range(5)


def range_overlaps(
    intervals: DataFrame, by: Sequence[str] = (), key: str = "lookup_id"
) -> DataFrame:
    """For each unique, non-null `key`, count the other intervals in its group that overlap [`start_idx`, `stop_idx`).

    `n_overlapping` counts those that share a position with it, `n_inside` those it contains, and `n_around` those that
    contain it. An identical interval counts in all three, and null group keys form a regular group. An interval that
    is empty, reversed or has a null bound is excluded from the other counts and gets null results.
    """
    group_cols = {f"group{n}": quote(name) for n, name in enumerate(by)}
    ranges = intervals.select(
        *named_columns(
            id=quote(key),
            start="bigint(start_idx)",
            stop="bigint(stop_idx)",
            **group_cols,
        )
    )
    sweep = materialize(
        _sweep_intervals(ranges.where("start < stop"), list(group_cols))
    )

    # The intervals that contain a given one are those open at its last position, minus those of them that start later.
    contained_query = "2 * place, first_tie, last + 1"
    later_start_query = "2 * place + 1, after_ties, last"
    queries = sweep.selectExpr(
        f"stack(2, {contained_query}, {later_start_query}) AS (question, start_idx, probe)",
        "beyond AS stop_idx",
    )
    range_stats = range_statistics(
        sweep.selectExpr("place AS idx", "last AS val"), queries, "question"
    )
    nesting_aggs = named_columns(
        n_within="sum(if(question % 2 = 0, n_below, 0))",
        n_later="sum(if(question % 2 = 1, n - n_below, 0))",
    )
    nesting = range_stats.groupBy(*named_columns(place="question div 2")).agg(
        *nesting_aggs
    )
    count_cols = named_columns(
        n_overlapping="beyond - n_ended - 1",
        n_inside="n_within - 1",
        n_around="depth - n_later - 1",
    )
    counts = sweep.join(nesting, "place").select("id", *count_cols)
    invalid_ids = ranges.where("(start < stop) IS NOT TRUE").select("id")
    return counts.unionByName(invalid_ids, allowMissingColumns=True).withColumnRenamed(
        "id", key
    )


def _sweep_intervals(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each interval's rank by group and start (`place`), its `last` position, and the overlap `depth` there.

    Intervals ranked in [`first_tie`, `after_ties`) share its start, and those ranked below `beyond` start before it
    stops. `n_ended` counts those that have stopped by its start. Earlier groups add equally to the opened and closed
    counts, so they cancel out.
    """
    stop_events = (f"stop, {event}" for event in (_BEFORE_CLOSING, _CLOSES))
    start_events = (
        f"start, {event}" for event in (_BEFORE_OPENING, _OPENS, _AFTER_OPENING)
    )
    events = ranges.selectExpr(
        "id",
        *group_cols,
        f"stack(5, {', '.join([*stop_events, *start_events])}) AS (idx, event)",
    )
    running_counts = {
        "opened": Count(f"event = {_OPENS}"),
        "closed": Count(f"event = {_CLOSES}"),
    }

    def value_at(event: int, value: str) -> str:
        return f"max(if(event = {event}, {value}, NULL))"

    interval_aggs = named_columns(
        place=value_at(_OPENS, "opened - 1"),
        first_tie=value_at(_BEFORE_OPENING, "opened"),
        n_ended=value_at(_BEFORE_OPENING, "closed"),
        after_ties=value_at(_AFTER_OPENING, "opened"),
        beyond=value_at(_BEFORE_CLOSING, "opened"),
        depth=value_at(_BEFORE_CLOSING, "opened - closed"),
        last=value_at(_BEFORE_CLOSING, "idx - 1"),
    )
    return (
        scan(events, [*group_cols, "idx", "event", "id"], **running_counts)
        .groupBy("id")
        .agg(*interval_aggs)
    )
