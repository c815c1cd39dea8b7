"""Salted equi-joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
it considers the join's input size, not its output size. This module detects hot keys up front. The
rows of a hot key are hashed into salt buckets on each side, and each pair of left and right buckets
is joined in its own task. Other keys are not split, and the result equals that of an unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType, StringType

from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.plans.sizing import rows_per_task, shuffle_partitions

# Bounds the broadcast list of hot keys. Any key beyond the limit produces under 1/10,000 of the joined pairs.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 8_192
_SALT_BUCKETS_PER_TASK = 8
_SAMPLES_PER_SALT_BUCKET = 50

SALT_COLUMNS = ("_left_salt", "_right_salt")


@dataclass(frozen=True)
class SaltingPlan:
    """The hot keys of the join columns `on`, each with its number of salt buckets on either side."""

    on: tuple[str, ...]
    hot: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        return [*self.on] if self.hot is None else [*self.on, *SALT_COLUMNS]

    def left(self, df: DataFrame) -> DataFrame:
        return self._salt(df, "left", "right")

    def right(self, df: DataFrame) -> DataFrame:
        return self._salt(df, "right", "left")

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        return (
            self.left(left).join(self.right(right), self.keys, how).drop(*SALT_COLUMNS)
        )

    def cogroup(
        self, left: DataFrame, right: DataFrame, n_tasks: int
    ) -> PandasCogroupedOps:
        """Cogroup both sides on the salted join keys, so that a function can be applied to each pair of groups."""
        n_tasks = max(n_tasks, shuffle_partitions(left.sparkSession))
        left, right = (
            side.repartition(n_tasks, *self.keys)
            for side in (self.left(left), self.right(right))
        )
        return left.groupBy(*self.keys).cogroup(right.groupBy(*self.keys))

    def _salt(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        if self.hot is None:
            return df
        is_hot_key = " AND ".join(
            f"{quote(name)} <=> _hot{n}" for n, name in enumerate(self.on)
        )
        # Salts must be deterministic, or a task retry loses rows. That rules out random numbers, as well as float
        # sums and collected lists, which depend on row order. The partition ID spreads out duplicate rows.
        stable_columns = quote_all(
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType | StringType)
        )
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *stable_columns])})"
        return df.join(broadcast(self.hot), expr(is_hot_key), "left").selectExpr(
            *quote_all(df.columns),
            f"if(_{side}_pieces > 1, int(pmod({row_hash}, _{side}_pieces)), 0) AS _{side}_salt",
            f"explode(sequence(0, coalesce(_{other_side}_pieces, 1) - 1)) AS _{other_side}_salt",
        )


def plan_lookup_salting(fact_df: DataFrame, on: Sequence[str]) -> SaltingPlan:
    """Sample `fact_df` to find the hot keys that need salting in a many-to-one join."""
    rows_per_bucket = max(
        1, rows_per_task(fact_df.sparkSession) // _SALT_BUCKETS_PER_TASK
    )
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    sample_df = fact_df.selectExpr(*quote_all(on)).sample(fraction, seed=0)
    return _build_salting_plan(
        sample_df.groupBy(*quote_all(on)).agg(
            *named_columns(_left=f"count(1) / {fraction}D", _right="1D")
        ),
        on,
        rows_per_bucket,
    )


def plan_many_to_many_salting(
    left: DataFrame, right: DataFrame, on: Sequence[str], pairs_per_bucket: int
) -> SaltingPlan:
    """Find the keys for which a many-to-many inner join would produce more than `pairs_per_bucket` rows."""
    keys_df = left.selectExpr(*quote_all(on), "true AS _is_left").union(
        right.selectExpr(*quote_all(on), "false")
    )
    count_columns = named_columns(
        _left="double(count_if(_is_left))", _right="double(count_if(NOT _is_left))"
    )
    return _build_salting_plan(
        keys_df.groupBy(*quote_all(on)).agg(*count_columns), on, pairs_per_bucket
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with unique join keys, salting any hot keys."""
    return plan_lookup_salting(fact_df, on).join(fact_df, lookup_df, how)


def _build_salting_plan(
    key_counts_df: DataFrame, on: Sequence[str], pairs_per_bucket: int
) -> SaltingPlan:
    def build_bucket_count_sql(side: str, other_side: str) -> str:
        rows_per_bucket = (
            f"greatest(sqrt({pairs_per_bucket}), {pairs_per_bucket} / _{other_side})"
        )
        return f"int(least(ceil(_{side} / {rows_per_bucket}), {_MAX_SALT_BUCKETS})) AS _{side}_pieces"

    hot_keys_df = (
        key_counts_df.where(f"_left * _right > {pairs_per_bucket}")
        .orderBy(expr("-_left * _right"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *(f"{quote(name)} AS _hot{n}" for n, name in enumerate(on)),
            build_bucket_count_sql("left", "right"),
            build_bucket_count_sql("right", "left"),
        )
    )
    hot_keys = hot_keys_df.toArrow()
    return SaltingPlan(
        tuple(on),
        (
            hot_keys_df.sparkSession.createDataFrame(hot_keys, hot_keys_df.schema)
            if hot_keys.num_rows
            else None
        ),
    )
