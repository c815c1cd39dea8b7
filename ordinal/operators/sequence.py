"""Positional operations on sequences: indexing, slicing, lookup, filtering, zipping and concatenation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ordinal.functions.numbers import overflow_safe_expr
from ordinal.functions.sql import as_column, named_columns, quote, quote_all
from ordinal.operators.aggregates import Count, Position, Sum
from ordinal.operators.scan import number_rows, scan
from ordinal.plans.ordering import Order
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize


def to_sequence(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Assign each row a contiguous 0-based position `idx` according to a unique `order`."""
    return scan(df, order, by, idx=Position()) if by else number_rows(df, order, "idx")


def length(seq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count `n`, the `extent` (maximum position + 1) and the count of missing positions `n_missing`."""
    extent = "coalesce(max(idx) + 1, 0)"
    return seq.groupBy(*quote_all(by)).agg(
        *named_columns(n="count(1)", extent=extent, n_missing=f"{extent} - count(1)")
    )


def slice_sequence(seq: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Return the positions in `[start, stop)`, rebased to 0. Gaps are preserved."""
    predicate = (
        f"idx >= {start:d}" if stop is None else f"idx >= {start:d} AND idx < {stop:d}"
    )
    return seq.where(predicate).withColumn("idx", expr(f"idx - {start}"))


def split_at(seq: DataFrame, split_idx: int) -> DataFrame:
    """Split a sequence in one pass: `half` is 0 before `split_idx` and 1 otherwise. Each half is rebased to 0."""
    return seq.withColumns(
        {
            "half": expr(f"int(idx >= {split_idx:d})"),
            "idx": expr(f"idx - if(idx < {split_idx}, 0, {split_idx})"),
        }
    )


def value_at(seq: DataFrame, idx: int) -> DataFrame:
    """Return the element at `idx`, or an empty DataFrame if the position is missing."""
    return seq.where(f"idx = {idx:d}")


def values_at(seq: DataFrame, lookups: DataFrame, position_col: str) -> DataFrame:
    """Add to each lookup an `is_found` flag and the `val` at the position in `position_col`."""
    elements = seq.selectExpr(
        f"idx AS {quote(position_col)}", "true AS is_found", "val"
    )
    return lookup_join(lookups, elements, [position_col], "left").fillna(
        False, "is_found"
    )


def sample_one(seq: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Sample one of the `n` non-null elements uniformly, for example to use as a pivot.

    Selects the element whose position has the smallest seeded hash, so the result is independent of
    storage layout and partitioning.
    """
    hash_expr = f"xxhash64({seed:d}L, idx)"
    sample_cols = named_columns(
        n="count(1)", idx=f"min_by(idx, {hash_expr})", val=f"min_by(val, {hash_expr})"
    )
    return (
        seq.where("val IS NOT NULL")
        .groupBy(*quote_all(by))
        .agg(*sample_cols)
        .where("n > 0")
    )


def flag(seq: DataFrame, **conditions: str | Column) -> DataFrame:
    """Add an indicator column per named condition: 1 where it is true and 0 where it is false or null."""
    return seq.withColumns(
        {
            name: when(as_column(cond), 1).otherwise(0)
            for name, cond in conditions.items()
        }
    )


def compact(
    seq: DataFrame, condition: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Filter by `condition` and reindex, preserving order. `src_idx` is the original position."""
    return to_sequence(
        seq.where(condition).withColumn("src_idx", col("idx")), "idx", by
    )


def pivot_split(seq: DataFrame, pivot: object) -> DataFrame:
    """Split the non-null elements by `side`: -1 below the pivot, 0 equal to it and 1 above it.

    Each side preserves its order and is reindexed from 0. `src_idx` is the original position.
    """
    labelled = (
        seq.where("val IS NOT NULL")
        .withColumn("_pivot", lit(pivot))
        .withColumns(
            {
                "side": expr("int(val > _pivot) - int(val < _pivot)"),
                "src_idx": col("idx"),
            }
        )
    )
    counted = scan(
        labelled,
        "src_idx",
        _lower=Count("side = -1"),
        _equal=Count("side = 0"),
        _higher=Count("side = 1"),
    )
    position = expr(
        "CASE side WHEN -1 THEN _lower WHEN 0 THEN _equal ELSE _higher END - 1"
    )
    return counted.withColumn("idx", position).drop(
        "_pivot", "_lower", "_equal", "_higher"
    )


def count_below(seq: DataFrame, value: object) -> DataFrame:
    """Return one row with the counts `n_below` (the rank of `value`), `n_equal`, `n_above` and `n_null`."""
    return seq.withColumn("_probe", lit(value)).selectExpr(
        "count_if(val < _probe) AS n_below",
        "count_if(val = _probe) AS n_equal",
        "count_if(val > _probe) AS n_above",
        "count_if(val IS NULL) AS n_null",
    )


def block_sum(seq: DataFrame, width: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Downsample a sequence by summing each block of `width` positions. A partial final block is kept."""
    if width < 1:
        raise ValueError(f"the block width must be at least 1, not {width}")
    total = overflow_safe_expr("sum({})", seq.schema["val"])
    return seq.groupBy(*quote_all(by), *named_columns(idx=f"idx div {width:d}")).agg(
        *named_columns(val=total)
    )


def zip_sequences(
    left: DataFrame,
    right: DataFrame,
    names: tuple[str, str] = ("left_val", "right_val"),
) -> DataFrame:
    """Inner join two sequences on position, aliasing their value columns to `names`."""
    left_name, right_name = quote_all(names)
    return left.selectExpr("idx", f"val AS {left_name}").join(
        right.selectExpr("idx", f"val AS {right_name}"), "idx"
    )


def scatter(seq: DataFrame, index_map: DataFrame) -> DataFrame:
    """Move each element to its `new_idx` in `index_map` and drop unmapped ones. `src_idx` is the original position."""
    joined = seq.join(index_map.select("idx", "new_idx"), "idx")
    return joined.withColumns({"idx": col("new_idx"), "src_idx": col("idx")}).drop(
        "new_idx"
    )


def concat(*sequences: DataFrame) -> DataFrame:
    """Concatenate a few sequences without a shuffle, offsetting each by the extents of the preceding ones."""
    shifted, offset = [sequences[0]], 0
    for previous, seq in zip(sequences, sequences[1:]):
        offset += length(previous).first().extent
        shifted.append(seq.withColumn("idx", expr(f"idx + {offset}")))
    return reduce(DataFrame.unionByName, shifted)


def concat_groups(seq: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate any number of sequences stored in one table, ordered by their `by` keys."""
    extents = materialize(length(seq, by).select(*quote_all(by), "extent"))
    offsets = scan(extents, by, _end=Sum("extent")).selectExpr(
        _group_key_sql(by), "_end - extent AS _offset"
    )
    joined = lookup_join(seq.selectExpr("*", _group_key_sql(by)), offsets, ["_group"])
    return joined.withColumn("idx", expr("idx + _offset")).drop("_group", "_offset")


def _group_key_sql(by: Sequence[str]) -> str:
    """Return SQL that packs the group columns into a struct, giving a null-safe join key."""
    return f"struct({', '.join(quote_all(by))}) AS _group"
