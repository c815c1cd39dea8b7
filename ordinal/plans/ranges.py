"""Deterministic range partitioning of a sort order into ranges of roughly equal size.

Spark's range partitioner resamples each time a plan runs, so two passes over the same table can
assign a row to different partitions. These boundaries are computed once and embedded in the plan,
so a row's range depends only on its key, across passes and task retries.

Split points use the full key, grouping columns first, so a skewed group or value that holds a third
of the table is spread over a third of the ranges.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType

from ordinal.functions.sql import double, named_columns, quote
from ordinal.plans.ordering import (
    Order,
    SortKey,
    keys_literal_sql,
    key_as_json,
    search_sorted,
    to_sort_keys,
)
from ordinal.plans.sizing import (
    MAX_TASKS,
    MIN_ROWS_PER_TASK,
    estimated_rows,
    task_count,
)

RANGE = "_range"
SLOT = "_slot"

_SAMPLES_PER_RANGE = 32
_MIN_SAMPLES = 1_000
# The initial sample is sufficient for a table up to this many times its estimated size.
_SIZE_TOLERANCE_FACTOR = 8

# Integer keys that fill at least this fraction of their span use equal-width ranges, without sampling.
_MIN_KEY_DENSITY = 0.4


@dataclass(frozen=True)
class Ranges(ABC):
    """A range partitioning over the sort order `by, order`, with range IDs starting at 0.

    Each row is also assigned a *slot*, the unit of partial aggregation. Without grouping columns the
    slot is the range. Otherwise each range has three slots: the group continued from the previous
    range, the groups fully contained in the range, and the group that continues into the next range.
    This bounds the number of partial aggregates regardless of group cardinality.

    `approx_rows` may be estimated from a sample and is for sizing only. Use `summarise` for exact counts.
    """

    by: tuple[str, ...]
    order: tuple[SortKey, ...]
    approx_rows: int
    count: int

    @property
    def keys(self) -> tuple[SortKey, ...]:
        return to_sort_keys(self.by) + self.order

    @property
    def slot(self) -> str:
        """The name of the slot ID column."""
        return SLOT if self.by else RANGE

    @property
    def n_slots(self) -> int:
        return 3 * self.count if self.by else self.count

    def stretches(self) -> list[range]:
        """Return all slots in order, merging consecutive slots of the same group into one run."""
        return [range(self.n_slots)]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the range and slot ID columns, unless they are already present."""
        return df if RANGE in df.columns else self._label(df)

    def distribute(self, df: DataFrame, first: int | None = None) -> DataFrame:
        """Shuffle range n to partition n, optionally keeping only the `first` ranges."""
        labelled_df = self.label(df)
        if first is not None:
            labelled_df = labelled_df.where(f"{RANGE} < {first}")
        # A single-column sort uses radix sort, which leaves little work for the slower sort that a window adds.
        return labelled_df.repartitionById(
            first or self.count, RANGE
        ).sortWithinPartitions(self.keys[0].column)

    def within(self, df: DataFrame, first: int, last: int) -> DataFrame:
        """Return a superset of the rows in ranges `first` to `last`, using only filters that support pushdown."""
        return df

    def summarise(self, df: DataFrame, **aggregates: str) -> list[Row | None]:
        """Collect one row of aggregates per slot, with None for empty slots."""
        rows_by_slot = {
            row[self.slot]: row
            for row in self.label(df)
            .groupBy(self.slot)
            .agg(*named_columns(**aggregates))
            .collect()
        }
        return [rows_by_slot.get(slot) for slot in range(self.n_slots)]

    @abstractmethod
    def _label(self, df: DataFrame) -> DataFrame:
        """Add the RANGE column and, if there are grouping columns, the SLOT column."""


@dataclass(frozen=True)
class EqualWidthRanges(Ranges):
    """Equal-width ranges over a single integer key. Each range holds at most `width` distinct keys."""

    low: int
    width: int

    def _label(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"int(({quote(self.order[0].name)} - {self.low}L) div {self.width}) AS {RANGE}",
        )


@dataclass(frozen=True)
class SampledRanges(Ranges):
    """Ranges bounded by sampled keys, where `splits[n]` is the inclusive upper bound of range n."""

    splits: tuple[str, ...]

    def stretches(self) -> list[range]:
        if not self.by:
            return super().stretches()
        # A group with n split points spans 3n - 1 slots, with a slot of fully contained groups on either side.
        slot_runs = [range(0, 2)]
        for _, group_splits in groupby(self.splits, key=self._group_of):
            start = slot_runs[-1].stop
            stop = start + 3 * len(list(group_splits)) - 1
            slot_runs += [range(start, stop), range(stop, stop + 1)]
        return [*slot_runs, range(slot_runs[-1].stop, self.n_slots)]

    def within(self, df: DataFrame, first: int, last: int) -> DataFrame:
        key, *other_keys = self.keys
        # File statistics exclude null and NaN, so ranges that may contain them are treated as unbounded.
        is_unbounded = last >= len(self.splits) or json.loads(self.splits[last]).get(
            "k0"
        ) in (None, "NaN")
        if other_keys or key.descending or is_unbounded:
            return df
        low, high = (
            f"{keys_literal_sql(df, key, [self.splits[range_id]])}[0].k0"
            for range_id in (first - 1, last)
        )
        return df.where(
            f"{quote(key.name)} <= {high} AND ({first} = 0 OR {quote(key.name)} > {low})"
        )

    def _group_of(self, split: str) -> list[object]:
        key = json.loads(split, parse_float=Decimal)
        return [key.get(f"k{n}") for n in range(len(self.by))]

    def _label(self, df: DataFrame) -> DataFrame:
        labelled_df = search_sorted(df, self.keys, self.splits, RANGE)
        if not self.by:
            return labelled_df
        splits_sql = keys_literal_sql(df, self.by, self.splits)
        spans_previous = (
            f"{RANGE} > 0 AND {self._shares_group(f'get({splits_sql}, {RANGE} - 1)')}"
        )
        spans_next = f"{RANGE} < {self.count - 1} AND {self._shares_group(f'get({splits_sql}, {RANGE})')}"
        return labelled_df.selectExpr(
            "*",
            f"3 * {RANGE} + if({spans_previous}, 0, if({spans_next}, 2, 1)) AS {SLOT}",
        )

    def _shares_group(self, split_sql: str) -> str:
        return " AND ".join(
            f"{quote(name)} <=> {split_sql}.k{n}" for n, name in enumerate(self.by)
        )


def plan_ranges(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    *,
    at_least: int = 1,
    has_repeats: bool = False,
    known_rows: int | None = None,
) -> Ranges:
    """Compute range boundaries for `df`: one range per task, raised to `at_least` if there are enough rows.

    Rows with equal keys always share a range, so a heavily skewed key needs a tie-breaker.
    Dense integer keys use equal-width ranges, unless `has_repeats` indicates duplicates, which could skew any range.
    Pass `known_rows` if the row count is available, to skip the passes that determine the sample size.
    """
    by, order = tuple(by), to_sort_keys(order)

    def get_range_count(n_rows: int) -> int:
        return max(
            task_count(df.sparkSession, n_rows),
            min(at_least, n_rows // MIN_ROWS_PER_TASK, MAX_TASKS),
        )

    def get_sample_size(n_rows: int) -> int:
        return max(_MIN_SAMPLES, _SAMPLES_PER_RANGE * get_range_count(n_rows))

    if known_rows is not None and get_range_count(known_rows) == 1:
        return SampledRanges(by, order, known_rows, 1, ())
    if not by and not has_repeats and _is_ascending_integer_key(df, order):
        agg_exprs = (
            f"{agg_name}({quote(order[0].name)})"
            for agg_name in ("count", "min", "max")
        )
        expected_rows, n_non_null, low, high = df.selectExpr(
            "count(1)", *agg_exprs
        ).first()
        if 0 < n_non_null == expected_rows and expected_rows >= _MIN_KEY_DENSITY * (
            high - low
        ):
            width = (high - low) // get_range_count(expected_rows) + 1
            return EqualWidthRanges(
                by, order, expected_rows, (high - low) // width + 1, low, width
            )
    else:
        expected_rows = estimated_rows(df) if known_rows is None else known_rows

    # The sample also estimates the row count. An exact count runs only if the expected size was far off.
    keys = to_sort_keys(by) + order
    fraction = get_sample_size(expected_rows) / max(expected_rows, 1)
    n_rows, sample = _sample_keys(
        df, keys, fraction, get_sample_size(_SIZE_TOLERANCE_FACTOR * expected_rows)
    )
    if len(sample) < get_sample_size(n_rows) // 2 and (
        fraction < 1 or len(sample) < n_rows
    ):
        n_rows = df.count()
        _, sample = _sample_keys(
            df, keys, get_sample_size(n_rows) / max(n_rows, 1), get_sample_size(n_rows)
        )
    n_ranges = get_range_count(n_rows)
    quantiles = (
        (sample[n * len(sample) // n_ranges].as_py() for n in range(1, n_ranges))
        if len(sample)
        else ()
    )
    splits = tuple(split for split, _ in groupby(quantiles))
    return SampledRanges(by, order, n_rows, len(splits) + 1, splits)


def _is_ascending_integer_key(df: DataFrame, order: Sequence[SortKey]) -> bool:
    key = order[0]
    return (
        len(order) == 1
        and not key.descending
        and isinstance(df.schema[key.name].dataType, IntegralType)
    )


def _sample_keys(
    df: DataFrame, keys: Sequence[SortKey], fraction: float, max_samples: int
) -> tuple[int, pa.ChunkedArray]:
    """Return the estimated row count and the sorted keys of a uniform sample, capped at `max_samples` rows."""
    sample = (
        df.selectExpr(*(quote(key.name) for key in keys), "rand(-1000003) AS _draw")
        .where(f"_draw < {double(fraction)}")
        .orderBy("_draw")
        .limit(max_samples)
        .coalesce(1)
        .sortWithinPartitions(*(key.column for key in keys))
        .selectExpr(key_as_json(keys), "_draw")
        .toArrow()
    )
    effective_fraction = (
        sample["_draw"].to_numpy().max()
        if len(sample) == max_samples
        else min(fraction, 1)
    )
    return round(len(sample) / effective_fraction), sample.column(0)
