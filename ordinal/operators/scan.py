"""Running aggregates over a whole table, without a single-partition window.

Implements the blocked scan from Blelloch, "Prefix Sums and Their Applications" (1990). The table is
range-partitioned by sort key and a pre-aggregation pass summarises each range. After a single shuffle,
a window runs within each range, starting from the merged summaries of the preceding ranges.

The input is read more than once, so it must be deterministic. Pass expensive or non-deterministic
input through `materialize` first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame

from ordinal.functions.numbers import LONG_MAX
from ordinal.functions.sql import (
    as_column,
    constant_array,
    named_columns,
    quote,
    quote_all,
)
from ordinal.operators.aggregates import Aggregate, Count, WindowFrames, Sum, Total
from ordinal.plans.ordering import Order, to_sort_keys
from ordinal.plans.ranges import RANGE, Ranges, plan_ranges
from ordinal.plans.staging import materialize

# The lower 33 bits of this ID hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


class Scan:
    """A prefix scan with precomputed per-range summaries, ready to apply to a table's rows.

    `summaries` holds each aggregate's value per slot, or None for an empty slot.
    """

    def __init__(
        self, df: DataFrame, ranges: Ranges, /, **aggregates: Aggregate
    ) -> None:
        self.ranges = ranges
        self.aggregates = aggregates
        self._source = df
        self._labelled = ranges.label(df)
        overflow_candidates = self._summarise(self._labelled)
        if overflow_candidates:
            self.aggregates |= {
                name: replace(aggregates[name], widened=True)
                for name in overflow_candidates
            }
            self._summarise(self._labelled)

    def running(self, name: str) -> list[Any]:
        """Return the aggregate over all rows before each slot, then over the whole table; None if no rows apply."""
        return self.aggregates[name].running(self.summaries[name])

    def total(self, name: str) -> Any:
        return self.running(name)[-1]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add one column per aggregate. Without grouping, the result is sorted within and across partitions.

        `df` is the summarised table or any table with the same summaries, such as one pre-aggregated
        by key. Output of `Ranges.distribute` is not shuffled again.
        """
        rows = (
            df
            if RANGE in df.columns
            else self.ranges.distribute(self._labelled if df is self._source else df)
        )
        return self.add_carries(
            _add_local_aggregates(rows, self.ranges, self.aggregates), df.columns
        )

    def add_carries(
        self, local_results: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Combine range-local results with their carries to produce global results, retaining `columns`."""
        result_exprs = [
            f"{aggregate.combine(_local_column_name(name), self._carry(name))} AS {quote(name)}"
            for name, aggregate in self.aggregates.items()
        ]
        return local_results.selectExpr(
            *quote_all(name for name in columns if name not in self.aggregates),
            *result_exprs,
        )

    def _summarise(self, df: DataFrame) -> list[str]:
        """Collect the summaries and return the names of integer sums whose partial results may overflow 64 bits."""
        summary_exprs = {
            name: aggregate.summary(self.ranges)
            for name, aggregate in self.aggregates.items()
        }
        self._types = dict(df.agg(*named_columns(**summary_exprs)).dtypes)

        agg_exprs, magnitude_cols = {}, {}
        for name, aggregate in self.aggregates.items():
            agg_exprs[name] = aggregate.portable(summary_exprs[name])
            if isinstance(aggregate, Sum) and self._types[name] == "bigint":
                magnitude_cols[name] = f"_magnitude_{name}"
                agg_exprs |= {
                    name: f"try_sum({aggregate.term})",
                    magnitude_cols[name]: f"sum(abs(double({aggregate.term})))",
                }

        slots = self.ranges.summarise(df, **agg_exprs)
        collected = {
            name: [slot[name] if slot else None for slot in slots] for name in agg_exprs
        }
        self.summaries = {
            name: aggregate.received(
                collected[name], self._types[name], df.sparkSession
            )
            for name, aggregate in self.aggregates.items()
        }
        return [
            name
            for name, column in magnitude_cols.items()
            if sum(filter(None, collected[column])) > LONG_MAX / 2
        ]

    def _carry(self, name: str) -> str:
        aggregate = self.aggregates[name]
        summaries = self.summaries[name]
        carries = [
            carry
            for slot_group in self.ranges.stretches()
            for carry in aggregate.carries(
                summaries[slot_group.start : slot_group.stop]
            )
        ]
        return f"{constant_array(carries, self._types[name])}[{self.ranges.slot}]"


def scan(
    df: DataFrame, order: Order = "idx", by: Sequence[str] = (), **aggregates: Aggregate
) -> DataFrame:
    """Add running aggregates ordered by `order` within each `by` group. Null keys form their own group.

    `order` must be unique within a group. For example:

        scan(trades, ["time", "trade_id"], by=["account"], n=Position(), balance=Sum("amount"))
    """
    return Scan(df, plan_ranges(df, order, by), **aggregates).apply(df)


def number_rows(df: DataFrame, order: Order, into: str) -> DataFrame:
    """Add each row's 0-based position in a unique `order`. The result is sorted within and across partitions.

    Equivalent to a scan with only a `Position`, but needs no window: rows are numbered as they leave
    each range's sort, in the same codegen stage and without further buffering.
    """
    ranges = plan_ranges(df, order)
    labelled = ranges.label(df)
    sizes = dict(labelled.groupBy(RANGE).count().collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(ranges.count)), initial=0
    )
    position = (
        f"{constant_array(offsets, 'bigint')}[{RANGE}] + {_ROW_INDEX_IN_PARTITION}"
    )
    return (
        labelled.repartitionById(ranges.count, RANGE)
        .sortWithinPartitions(*(key.column for key in ranges.order))
        .selectExpr(
            *quote_all(name for name in df.columns if name != into),
            f"{position} AS {quote(into)}",
        )
    )


def extend_scan(
    rows: DataFrame, ranges: Ranges, /, **aggregates: Aggregate
) -> DataFrame:
    """Add aggregates to the output of a previous scan that is still partitioned by `ranges`.

    Summarising these rows first would shuffle and sort the table twice. Instead, the windows run first
    and the summaries are computed from their materialized results.
    """
    local_results = materialize(_add_local_aggregates(rows, ranges, aggregates))
    return Scan(local_results, ranges, **aggregates).add_carries(
        local_results, rows.columns
    )


def prefix_sum(
    df: DataFrame,
    value: str = "val",
    order: Order = "idx",
    by: Sequence[str] = (),
    into: str = "running_sum",
) -> DataFrame:
    """Add the inclusive running sum of `value`, a column or SQL expression."""
    return scan(df, order, by, **{into: Sum(value)})


def prefix_count(
    df: DataFrame,
    condition: str | Column,
    order: Order = "idx",
    by: Sequence[str] = (),
    into: str = "running_count",
) -> DataFrame:
    """Add the running count of rows that satisfy `condition`. A null condition is treated as false."""
    flagged = df.withColumn("_matches", as_column(condition))
    return scan(flagged, order, by, **{into: Count("_matches")}).drop("_matches")


def cumulative_weights(
    df: DataFrame, order: Order, by: Sequence[str] = (), **weights: str
) -> DataFrame:
    """Return one row per distinct key, with three columns for each named weight.

    `<name>` is the key's own weight, `<name>_through` the inclusive cumulative weight, and
    `<name>_total` the group total. Rows are pre-aggregated by key before the shuffle, so a skewed
    key costs no more than a rare one.
    """
    weighted = df.selectExpr(
        *quote_all([*by, *(key.name for key in to_sort_keys(order))]),
        *(f"{weight} AS {quote(name)}" for name, weight in weights.items()),
    )
    keys = quote_all(name for name in weighted.columns if name not in weights)
    key_weights = weighted.groupBy(*keys).agg(
        *named_columns(**{name: f"sum({quote(name)})" for name in weights})
    )
    running_sums = {f"{name}_through": Sum(quote(name)) for name in weights}
    totals = {f"{name}_total": Total(quote(name)) for name in weights}
    return Scan(
        weighted, plan_ranges(weighted, order, by), **running_sums, **totals
    ).apply(key_weights)


def _add_local_aggregates(
    rows: DataFrame, ranges: Ranges, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    frames = WindowFrames(ranges)
    return rows.selectExpr(
        "*",
        *(
            f"{agg.local(frames)} AS {_local_column_name(name)}"
            for name, agg in aggregates.items()
        ),
    )


def _local_column_name(name: str) -> str:
    return quote(f"_local_{name}")
