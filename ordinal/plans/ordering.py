"""Sort orders, and a binary search over constant keys that runs in generated code.

Throughout the library nulls sort last, NaN ranks above every number and -0.0 equals 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from ordinal.functions.sql import (
    constant_array,
    pushdown_barrier,
    quote,
    quote_all,
    to_json,
)


@dataclass(frozen=True)
class SortKey:
    name: str
    descending: bool = False

    @property
    def sql(self) -> str:
        return f"{quote(self.name)} {'DESC' if self.descending else 'ASC'} NULLS LAST"

    @property
    def column(self) -> Column:
        return (desc_nulls_last if self.descending else asc_nulls_last)(
            quote(self.name)
        )


Order = str | SortKey | Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Sort by this column from its greatest value down."""
    return SortKey(name, descending=True)


def to_sort_keys(order: Order) -> tuple[SortKey, ...]:
    keys = [order] if isinstance(order, str | SortKey) else order
    return tuple(SortKey(key) if isinstance(key, str) else key for key in keys)


def key_as_json(order: Order) -> str:
    """SQL for a row's key in the form that `search_sorted` takes."""
    fields = ", ".join(
        f"{quote(key.name)} AS k{n}" for n, key in enumerate(to_sort_keys(order))
    )
    return to_json(f"struct({fields})")


def keys_literal_sql(df: DataFrame, order: Order, points: Sequence[str]) -> str:
    """Keys made by `key_as_json` as an array constant of structs, with the fields k0, k1 and so on."""
    types = (df.schema[key.name].dataType.simpleString() for key in to_sort_keys(order))
    return constant_array(
        points,
        "struct<" + ",".join(f"k{n}:{kind}" for n, kind in enumerate(types)) + ">",
    )


def search_sorted(
    df: DataFrame, order: Order, points: Sequence[str], into: str
) -> DataFrame:
    """Add the column `into`: how many of the sorted `points` come strictly before the row's key.

    The search is unrolled into one comparison per level of a binary tree, so both the plan and the
    work per row grow with the logarithm of the number of points.
    """
    keys = to_sort_keys(order)
    steps, node = [], "0"
    for level in reversed(range(len(points).bit_length())):
        stride = 1 << level
        candidates = keys_literal_sql(df, keys, points[stride - 1 :: 2 * stride])
        steps.append(f"get({candidates}, {node}) AS _point{level}")
        steps.append(
            f"2 * {node} + if({_sorts_after_sql(keys, f'_point{level}')}, 1, 0) AS _node{level}"
        )
        node = f"_node{level}"
    # Each step uses the one before it twice, so inlining them would double the expression at every level.
    return df.selectExpr("*", *steps).selectExpr(
        *quote_all(df.columns), f"{pushdown_barrier(node)} AS {quote(into)}"
    )


def _sorts_after_sql(keys: Sequence[SortKey], point: str) -> str:
    condition = "false"
    for n, key in reversed(list(enumerate(keys))):
        own, other = quote(key.name), f"{point}.k{n}"
        later = f"coalesce({own} {'<' if key.descending else '>'} {other}, {other} IS NOT NULL)"
        condition = f"({later} OR ({own} <=> {other} AND {condition}))"
    return condition
