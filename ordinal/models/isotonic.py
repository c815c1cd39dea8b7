"""Isotonic regression of a binary label on a score, using the pool adjacent violators algorithm (PAVA).

The resulting blocks do not depend on the pooling order, so each score range is pooled in its own task and
the blocks of adjacent ranges are then merged in a tree reduction. Pooled blocks have distinct positive
rates, and m rows can produce only O(m ** (2 / 3)) distinct rates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordinal.functions.sql import constant_array, named_columns, quote_all
from ordinal.operators.aggregates import Min
from ordinal.operators.scan import scan
from ordinal.plans.ordering import desc, key_as_json, search_sorted
from ordinal.plans.pieces import pieces
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.sizing import MAX_TASKS, rows_per_task
from ordinal.plans.staging import materialize

_FAN_IN = 32


def fit_isotonic(rows: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares step function from `score` to the probability that `outcome` is true.

    Scores must be finite and outcomes non-null. Returns one row per step, with its maximum `score` and `probability`.
    """
    ranges = plan_ranges(rows, "score")
    score_counts = rows.groupBy("score").agg(
        *named_columns(n="count(1)", n_true="count_if(outcome)")
    )
    pool = partial(_pool_in_chunks, n_rows=rows_per_task(rows.sparkSession))
    blocks = ranges.distribute(score_counts).select(RANGE, "score", "n", "n_true")
    blocks = blocks.mapInArrow(pool, blocks.schema)
    n_partitions = ranges.count
    while n_partitions > 1:
        n_partitions = ceil(n_partitions / _FAN_IN)
        merged = blocks.withColumn(
            RANGE, expr(f"int({RANGE} div {_FAN_IN})")
        ).repartitionById(n_partitions, RANGE)
        blocks = merged.sortWithinPartitions("score").mapInArrow(pool, blocks.schema)
    return materialize(blocks.selectExpr("score", "n_true / n AS probability"))


def calibrate(rows: DataFrame, steps: DataFrame, key: str = "i") -> DataFrame:
    """Add the `probability` of the first step whose `score` is at least the row's, falling back to the last step.

    A small step table is collected and searched without shuffling the rows. A larger one is unioned with the rows
    and scanned in score order.
    """
    max_steps = min(MAX_TASKS, rows_per_task(rows.sparkSession))
    top_steps = (
        steps.orderBy(desc("score").column)
        .limit(max_steps + 1)
        .selectExpr(key_as_json("score"), "probability")
        .collect()
    )
    upper_bounds = [step[0] for step in reversed(top_steps)]
    probabilities = [step[1] for step in reversed(top_steps)]
    if len(top_steps) <= max_steps:
        matched = search_sorted(rows, "score", upper_bounds[:-1], "_step")
        probability_expr = f"get({constant_array(probabilities, 'double')}, _step)"
    else:
        combined = rows.selectExpr("*", "true AS _is_row").unionByName(
            steps.selectExpr("*", "false AS _is_row"), True
        )
        matched = scan(
            combined, [desc("score"), "_is_row", key], probability=Min("probability")
        ).where("_is_row")
        probability_expr = f"coalesce(probability, {probabilities[-1]!r}D)"
    return matched.selectExpr(
        *quote_all(rows.columns), f"{probability_expr} AS probability"
    )


def _pool_in_chunks(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pool blocks sorted by score, holding only the current chunk and the blocks pooled so far in memory."""
    pooled_tables = []
    for chunk in pieces(batches, n_rows):
        pooled_tables = [
            _pool(pa.concat_tables([*pooled_tables, chunk], promote_options="default"))
        ]
    for table in pooled_tables:
        yield from table.to_batches()


def _pool(blocks: pa.Table) -> pa.Table:
    cum_n, cum_true = (
        np.concatenate([[0], np.cumsum(blocks[name].to_numpy())])
        for name in ("n", "n_true")
    )

    # Pool adjacent violators in vectorized passes while each removes over 10% of the bounds, then finish with a stack.
    bounds, prev_count = np.arange(len(cum_n)), np.inf
    while len(bounds) < 0.9 * prev_count:
        rates = np.diff(cum_true[bounds]) / np.diff(cum_n[bounds])
        prev_count = len(bounds)
        bounds = bounds[np.concatenate([[True], rates[:-1] < rates[1:], [True]])]

    def positive_rate(start: int, stop: int) -> float:
        return (cum_true[stop] - cum_true[start]) / (cum_n[stop] - cum_n[start])

    stack = [0]
    for bound in bounds[1:]:
        while len(stack) > 1 and positive_rate(stack[-2], stack[-1]) >= positive_rate(
            stack[-1], bound
        ):
            stack.pop()
        stack.append(bound)

    last_rows = blocks.take(np.array(stack[1:]) - 1)
    return pa.table(
        {
            RANGE: last_rows[RANGE],
            "score": last_rows["score"],
            "n": np.diff(cum_n[stack]),
            "n_true": np.diff(cum_true[stack]),
        }
    )
