"""Aggregate functions for ordered scans. Their arguments are SQL expressions.

Each defines how to compute the partial aggregate (summary) of a slot, how to merge adjacent partial aggregates, and
how to combine a row's range-local window result with the *carry*, the merged partial aggregate of the other slots.
"""

from __future__ import annotations

import decimal
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession

from ordinal.functions.numbers import (
    WIDE_INTEGER_TYPE,
    add_ignoring_nulls,
    checked_bigint,
)
from ordinal.functions.sql import constant_array, quote, quote_all, to_json
from ordinal.plans.ranges import RANGE, Ranges

_EXACT_CONTEXT = decimal.Context(prec=decimal.MAX_PREC)


class WindowFrames:
    """SQL window clauses partitioned by range and grouping keys."""

    def __init__(self, ranges: Ranges) -> None:
        partition_keys = ", ".join([RANGE, *quote_all(ranges.by)])
        window_spec = f"PARTITION BY {partition_keys} ORDER BY {', '.join(key.sql for key in ranges.order)}"
        self.ordered = f"OVER ({window_spec})"
        self.so_far = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        self.whole = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class Aggregate(ABC):
    term: str

    @abstractmethod
    def summary(self, ranges: Ranges) -> str:
        """Return the SQL expression for a slot's partial aggregate, which has the same type as the carry."""

    def portable(self, summary_expr: str) -> str:
        """Serialize the partial aggregate so it can be collected and embedded in SQL again without loss."""
        return summary_expr

    def received(
        self, summaries: list[Any], data_type: str, spark: SparkSession
    ) -> list[Any]:
        """Convert collected partial aggregates of SQL type `data_type` to the form that `merge` expects."""
        return summaries

    @abstractmethod
    def merge(self, earlier: Any, later: Any) -> Any:
        """Merge the partial aggregates of two adjacent slots."""

    @abstractmethod
    def local(self, frames: WindowFrames) -> str:
        """Return the window expression evaluated within the row's own range."""

    @abstractmethod
    def combine(self, local_expr: str, carry_expr: str) -> str:
        """Combine the local window result with the carry, which is null if no other slot contributes."""

    def running(self, summaries: Sequence[Any]) -> list[Any]:
        """Return the merged value of every prefix of `summaries`, starting with None for the empty prefix."""
        return list(accumulate([None, *summaries], self._merge_known))

    def carries(self, summaries: Sequence[Any]) -> list[Any]:
        """Return the carry for each slot in a run of consecutive slots."""
        return self.running(summaries)[:-1]

    def _merge_known(self, earlier: Any, later: Any) -> Any:
        if earlier is None or later is None:
            return later if earlier is None else earlier
        return self.merge(earlier, later)


@dataclass(frozen=True)
class Count(Aggregate):
    """Running count of the rows that satisfy a condition."""

    def summary(self, ranges: Ranges) -> str:
        return f"count_if({self.term})"

    def merge(self, earlier: int, later: int) -> int:
        return earlier + later

    def local(self, frames: WindowFrames) -> str:
        return f"count_if({self.term}) {frames.so_far}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return f"{local_expr} + coalesce({carry_expr}, 0)"


@dataclass(frozen=True)
class Position(Count):
    """Zero-based row number."""

    term: str = "true"

    def local(self, frames: WindowFrames) -> str:
        return f"row_number() {frames.ordered} - 1"


@dataclass(frozen=True)
class Sum(Aggregate):
    """Running sum that ignores nulls. The result is null until the first non-null value.

    An integer sum raises an overflow error only if a returned value exceeds 64 bits, regardless of
    how the rows are partitioned. With `may_widen`, it is returned as a decimal instead.
    """

    may_widen: bool = False
    widened: bool = False

    @property
    def operand(self) -> str:
        return (
            f"CAST({self.term} AS {WIDE_INTEGER_TYPE})" if self.widened else self.term
        )

    def narrowed(self, sum_expr: str) -> str:
        return (
            checked_bigint(sum_expr)
            if self.widened and not self.may_widen
            else sum_expr
        )

    def summary(self, ranges: Ranges) -> str:
        return f"sum({self.operand})"

    def merge(self, earlier: Any, later: Any) -> Any:
        return (
            _EXACT_CONTEXT.add(earlier, later)
            if isinstance(earlier, decimal.Decimal)
            else earlier + later
        )

    def local(self, frames: WindowFrames) -> str:
        return f"sum({self.operand}) {frames.so_far}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return self.narrowed(add_ignoring_nulls(local_expr, carry_expr))


@dataclass(frozen=True)
class Total(Sum):
    """Sum over the row's entire group, including following rows."""

    def carries(self, summaries: Sequence[Any]) -> list[Any]:
        prefix_sums, suffix_sums = (
            super().carries(summaries),
            super().carries(summaries[::-1])[::-1],
        )
        return list(map(self._merge_known, prefix_sums, suffix_sums))

    def local(self, frames: WindowFrames) -> str:
        return f"sum({self.operand}) {frames.whole}"


@dataclass(frozen=True)
class _MinMaxAggregate(Aggregate):
    """Base class for the running minimum or maximum of any orderable type.

    Partial aggregates are serialized as JSON and ranked by Spark, so Python never has to compare the values.
    """

    def portable(self, summary_expr: str) -> str:
        return f"if({summary_expr}[0] IS NULL, NULL, {to_json(summary_expr)})"

    def received(
        self, summaries: list[str | None], data_type: str, spark: SparkSession
    ) -> list[tuple[int, str] | None]:
        indexed_expr = f"transform({constant_array(summaries, data_type)}, (value, slot) -> struct(value, slot))"
        (sorted_slots,) = (
            spark.range(1, numPartitions=1)
            .selectExpr(f"sort_array({indexed_expr}).slot")
            .first()
        )
        ranks = {slot: rank for rank, slot in enumerate(sorted_slots)}
        return [value and (ranks[slot], value) for slot, value in enumerate(summaries)]

    def running(self, summaries: Sequence[Any]) -> list[Any]:
        return [ranked and ranked[1] for ranked in super().running(summaries)]


@dataclass(frozen=True)
class Max(_MinMaxAggregate):
    """Running maximum."""

    def summary(self, ranges: Ranges) -> str:
        return f"array(max({self.term}))"

    def merge(
        self, earlier: tuple[int, str], later: tuple[int, str]
    ) -> tuple[int, str]:
        return max(earlier, later)

    def local(self, frames: WindowFrames) -> str:
        return f"max({self.term}) {frames.so_far}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return f"greatest({local_expr}, {carry_expr}[0])"


@dataclass(frozen=True)
class Min(_MinMaxAggregate):
    """Running minimum."""

    def summary(self, ranges: Ranges) -> str:
        return f"array(min({self.term}))"

    def merge(
        self, earlier: tuple[int, str], later: tuple[int, str]
    ) -> tuple[int, str]:
        return min(earlier, later)

    def local(self, frames: WindowFrames) -> str:
        return f"min({self.term}) {frames.so_far}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return f"least({local_expr}, {carry_expr}[0])"


@dataclass(frozen=True)
class Previous(Aggregate):
    """The previous row's value (lag), or null for the first row. Requires one ascending, non-null sort column.

    Any other ordering requires `position`, a non-null expression that increases in sort order.
    """

    position: str | None = None

    def summary(self, ranges: Ranges) -> str:
        return (
            f"array(max_by({self.term}, {self.position or _position_column(ranges)}))"
        )

    def portable(self, summary_expr: str) -> str:
        return to_json(summary_expr)

    def merge(self, earlier: str, later: str) -> str:
        return later

    def local(self, frames: WindowFrames) -> str:
        return f"lag(array({self.term})) {frames.ordered}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return f"coalesce({local_expr}, {carry_expr})[0]"


@dataclass(frozen=True)
class Next(Previous):
    """The next row's value (lead), or null for the last row. Requires one ascending, non-null sort column."""

    def summary(self, ranges: Ranges) -> str:
        return (
            f"array(min_by({self.term}, {self.position or _position_column(ranges)}))"
        )

    def carries(self, summaries: Sequence[Any]) -> list[Any]:
        return super().carries(summaries[::-1])[::-1]

    def local(self, frames: WindowFrames) -> str:
        return f"lead(array({self.term})) {frames.ordered}"


@dataclass(frozen=True)
class Latest(Previous):
    """The most recent non-null value (forward fill). Requires one ascending, non-null sort column."""

    def summary(self, ranges: Ranges) -> str:
        position_expr = f"if({self.term} IS NULL, NULL, {self.position or _position_column(ranges)})"
        return f"if(count({self.term}) = 0, NULL, array(max_by({self.term}, {position_expr})))"

    def local(self, frames: WindowFrames) -> str:
        return f"last({self.term}, true) {frames.so_far}"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        return f"coalesce({local_expr}, {carry_expr}[0])"


def _position_column(ranges: Ranges) -> str:
    if len(ranges.order) != 1 or ranges.order[0].descending:
        raise ValueError(
            "a scan that looks at neighbouring rows must be ordered by one ascending column"
        )
    return quote(ranges.order[0].name)
