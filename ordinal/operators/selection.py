"""Exact order statistics without a full sort.

Sampled pivots partition the values into ranges, and exact counts identify the range containing the
target rank, as in Floyd and Rivest, "Expected Time Bounds for Selection" (1975). Only that range is
shuffled and sorted. Sampling affects performance, never the result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from ordinal.functions.numbers import (
    LONG_MAX,
    WIDE_INTEGER_TYPE,
    checked_bigint,
    quantile_rank,
    normalize_negative_zero,
)
from ordinal.functions.sql import constant_array, named_columns, quote_all
from ordinal.operators.aggregates import Position, Sum, Total
from ordinal.operators.scan import Scan, scan
from ordinal.plans.ordering import Order, SortKey, to_sort_keys
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.sizing import MAX_PARTIAL_RESULTS
from ordinal.plans.skew import lookup_join, plan_lookup_salting
from ordinal.plans.staging import materialize

_RANGES_PER_TARGET = 32

# Largest k for which each task can cheaply emit its local top k values.
_SMALL_K = 1_000


class Distribution:
    """The cumulative distribution of a table's ordered keys, using positive integer weights.

    `n_targets` is the number of ranks that will be queried at once; more targets produce finer ranges.
    """

    def __init__(
        self, df: DataFrame, order: Order = "val", weight: str = "1", n_targets: int = 1
    ) -> None:
        keys = {
            key.name: normalize_negative_zero(df.schema[key.name])
            for key in to_sort_keys(order)
        }
        self._source = df
        self._keys = quote_all(keys)
        self._columns = named_columns(**keys, weight=weight)
        rows = df.select(*self._columns)
        self._ranges = plan_ranges(rows, order, at_least=_RANGES_PER_TARGET * n_targets)
        self._scan = Scan(
            rows, self._ranges, weight_through=Sum("weight", may_widen=True)
        )
        self._ends = [end or 0 for end in self._scan.running("weight_through")[1:]]
        self.total = int(self._ends[-1])

    def locate(self, targets: Mapping[int, int]) -> DataFrame:
        """For each `target: k`, find the first key whose cumulative weight reaches k.

        The columns are `target`, `k`, the key, its `weight` summed over all ties, and the inclusive
        cumulative weight `weight_through`. A k outside 1 to `total` produces no row.
        """
        targets_by_range = [[] for _ in self._ends]
        for target, k in targets.items():
            if 1 <= k <= self.total:
                targets_by_range[bisect_left(self._ends, k)].append(
                    {"target": target, "k": k}
                )
        k_type = "bigint" if self.total <= LONG_MAX else WIDE_INTEGER_TYPE
        targets_expr = f"{constant_array(targets_by_range, f'array<struct<target:int,k:{k_type}>>')}[{RANGE}]"

        range_ids = [
            range_id
            for range_id, range_targets in enumerate(targets_by_range)
            if range_targets
        ] or [0]
        rows = self._ranges.within(self._source, range_ids[0], range_ids[-1]).select(
            *self._columns
        )
        candidates = self._ranges.label(rows).where(f"size({targets_expr}) > 0")
        key_weights = candidates.groupBy(RANGE, *self._keys).agg(
            *named_columns(weight="sum(weight)")
        )
        return (
            self._scan.apply(key_weights)
            .selectExpr(
                f"inline({targets_expr})", *self._keys, "weight", "weight_through"
            )
            .where("weight_through - weight < k AND k <= weight_through")
        )

    def recount(self, k: int) -> DataFrame:
        """Return one row with the key at rank k and the recomputed weights `below` it, `equal` to it and `in_all`.

        A single pass over all rows finds the key and computes these weights, which can be used to validate it.
        """
        range_id = bisect_left(self._ends, k)
        side = f"int(sign({RANGE} - {range_id}))"
        keys = {
            f"_key{i}": f"if({RANGE} = {range_id}, {key}, NULL)"
            for i, key in enumerate(self._keys)
        }
        counts = (
            self._ranges.label(self._source.select(*self._columns))
            .groupBy(*named_columns(side=side, **keys))
            .agg(*named_columns(weight="sum(weight)"))
            .coalesce(1)
        )
        order = ", ".join(
            SortKey(name, key.descending).sql
            for name, key in zip(keys, self._ranges.order)
        )
        ranked = counts.selectExpr(
            "*", f"sum(weight) OVER (PARTITION BY side ORDER BY {order}) AS through"
        )
        local_rank = k - (self._ends[range_id - 1] if range_id else 0)
        is_kth = (
            f"side = 0 AND through - weight < {local_rank} AND {local_rank} <= through"
        )
        return ranked.selectExpr(
            *(
                f"max(if({is_kth}, {name}, NULL)) AS {key}"
                for name, key in zip(keys, self._keys)
            ),
            f"sum(if(side < 0 OR (side = 0 AND through < {local_rank}), weight, 0)) AS below",
            f"sum(if({is_kth}, weight, 0)) AS equal",
            "sum(weight) AS in_all",
        )

    def quantiles(self, steps: Iterable[int], n_steps: int) -> DataFrame:
        """For each step, `locate` the first key whose cumulative weight reaches `step / n_steps` of the total."""
        return self.locate(
            {step: max(1, ceil(Fraction(step * self.total, n_steps))) for step in steps}
        )


def kth_value(
    seq: DataFrame, k: int | Fraction, *, descending: bool = False
) -> DataFrame:
    """Return the k-th smallest non-null value, or the k-th largest if `descending`. k is 1-based; duplicates count.

    A Fraction selects rank `ceil(k * n)`, so one half gives the lower median. The result is a single
    row with columns `n`, `k` and `val`. Raises ValueError if k is outside 1 to n.
    """
    distribution = Distribution(
        seq.where("val IS NOT NULL"), SortKey("val", descending)
    )
    k = resolve_rank(k, distribution.total)
    return distribution.locate({0: k}).selectExpr(
        f"{distribution.total}L AS n", "k", "val"
    )


def kth_by_sort(seq: DataFrame, k: int, *, descending: bool = False) -> DataFrame:
    """Return `k` and `val` as in `kth_value`, in one pass if k is small. Raises ValueError if k is outside 1 to n."""
    if not 1 <= k <= _SMALL_K:
        return kth_value(seq, k, descending=descending).drop("n")
    values = seq.where("val IS NOT NULL").select(
        *named_columns(val=normalize_negative_zero(seq.schema["val"]))
    )
    resolve_rank(k, len(values.select().take(k)))
    top_k = (
        values.coalesce(MAX_PARTIAL_RESULTS)
        .orderBy(SortKey("val", descending).column)
        .limit(k)
    )
    return top_k.selectExpr(
        f"{k:d}L AS k", f"{'min' if descending else 'max'}(val) AS val"
    )


def resolve_rank(k: int | Fraction, n: int) -> int:
    """Convert an integer rank or a fraction of n to a rank. Raises ValueError if it is outside 1 to n."""
    rank = ceil(k * n) if isinstance(k, Fraction) else k
    if not 1 <= rank <= n:
        raise ValueError(
            f"k is {rank}, but must lie from 1 to the number of values, {n}"
        )
    return rank


def percentiles(seq: DataFrame, percentages: Sequence[int] = range(101)) -> DataFrame:
    """Compute each exact percentile `p` of the non-null values as the value at rank `k`, without interpolation."""
    distribution = Distribution(
        seq.where("val IS NOT NULL"), n_targets=len(percentages)
    )
    return distribution.quantiles(percentages, 100).selectExpr(
        "target AS p", "k", "val"
    )


def weighted_quantiles(df: DataFrame, weight: str, n_buckets: int) -> DataFrame:
    """Return the cut points that split the total integer weight into equal buckets: `cut`, `val`, `weight_through`.

    Rows with a null value or without a positive weight are ignored. `df`, often a join, is evaluated only once.
    """
    weights = df.where(f"val IS NOT NULL AND {weight} > 0").selectExpr(
        "val", f"{weight} AS weight"
    )
    distribution = Distribution(
        materialize(weights), weight="weight", n_targets=n_buckets
    )
    cut_points = distribution.quantiles(range(1, n_buckets), n_buckets)
    return cut_points.select(
        *named_columns(
            cut="target", val="val", weight_through=checked_bigint("weight_through")
        )
    )


def quantiles_by(seq: DataFrame, by: Sequence[str], **quantiles: Fraction) -> DataFrame:
    """Compute each group's non-null count `n` and, for each named quantile q, the value at rank `ceil(q * n)`."""
    ranked = scan(
        seq, ["val", "idx"], by, _before=Position(), _n=Total("int(val IS NOT NULL)")
    )
    quantile_exprs = {}
    for name, quantile in quantiles.items():
        k = quantile_rank("_n", quantile)
        quantile_exprs[name] = (
            f"max(if(_before + 1 = {k}, {normalize_negative_zero(seq.schema['val'])}, NULL))"
        )
    return ranked.groupBy(*quote_all(by)).agg(
        *named_columns(n="count(val)", **quantile_exprs)
    )


def kth_per_lookup(seq: DataFrame, lookups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the value at rank `k` in the group specified by each lookup. A null key matches no group.

    Adds the group's non-null count `n`, an `is_valid` flag for k, and the k-th smallest `val`.
    """
    values = seq.where(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_all([*by, "val"]))
    )
    sizes = values.groupBy(*quote_all(by)).agg(*named_columns(n="count(1)"))
    ranked = scan(values, ["val", "idx"], by, _before=Position())
    kth_values = ranked.selectExpr(
        *quote_all(by),
        "_before + 1 AS k",
        f"{normalize_negative_zero(seq.schema['val'])} AS val",
    )
    joined = plan_lookup_salting(lookups, [*by, "k"]).join(
        lookup_join(lookups, sizes, by, "left"), kth_values, "left"
    )
    return joined.selectExpr(
        *quote_all(lookups.columns),
        "coalesce(n, 0) AS n",
        "val IS NOT NULL AS is_valid",
        "val",
    )


def median(seq: DataFrame) -> object:
    """Return the lower median of the non-null values as a Python value, or None if there are none."""
    rows = Distribution(seq.where("val IS NOT NULL")).quantiles([1], 2).collect()
    return rows[0].val if rows else None
