"""Exact range quantile and range rank queries using a wavelet tree (Grossi, Gupta and Vitter, 2003).

The values are range-partitioned into task-sized buckets, which are the leaves of a tree with a fan-out of up to 16.
All queries descend the tree together. At each level, one scan ordered by node and position counts a range's values in
each child, which locates the target rank or the probe. Within a bucket, the query continues one bit at a time.
This is equivalent to a join on two inequalities, but produces no row pairs and its cost is independent of range length.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import LONG_MIN, quantile_rank, normalize_negative_zero
from ordinal.functions.sql import named_columns, quote
from ordinal.operators.aggregates import Count
from ordinal.operators.scan import scan
from ordinal.plans.ranges import RANGE, plan_ranges
from ordinal.plans.skew import plan_lookup_salting
from ordinal.plans.spans import BOUND_COLUMNS, interval_row_bounds
from ordinal.plans.staging import LoopStages, materialize

_MAX_CHILDREN = 16


def range_statistics(
    seq: DataFrame, lookups: DataFrame, key: str = "lookup_id", **shares: Fraction
) -> DataFrame:
    """Compute order statistics of the non-null values at positions `[start_idx, stop_idx)` for each unique `key`.

    `n` is the number of values. Each quantile `q` in `shares` adds a column with the value of rank
    `max(1, ceil(q * n))`, or null if there is none. `n_below` counts the values strictly below the lookup's `probe`,
    if it has one. All statistics are null if either bound is null.
    """
    values = seq.where("val IS NOT NULL").select(
        *named_columns(
            idx="bigint(idx)", val=normalize_negative_zero(seq.schema["val"])
        )
    )
    buckets = plan_ranges(values, ["val", "idx"])
    elements = buckets.label(values).withColumnRenamed(RANGE, "bucket")
    depth = next(depth for depth in count(1) if _MAX_CHILDREN**depth >= buckets.count)
    n_children = next(n for n in count(1) if n**depth >= buckets.count)

    # Duplicates of a value may span many buckets. A probe must sort before all of them.
    lookups = lookups.selectExpr(
        f"{quote(key)} AS lookup", *BOUND_COLUMNS, "probe AS val", f"{LONG_MIN}L AS idx"
    )
    root_queries = buckets.label(lookups.dropna(subset=list(BOUND_COLUMNS))).select(
        "lookup",
        *named_columns(
            start_idx="start_idx",
            stop_idx="greatest(start_idx, stop_idx)",
            probe="val",
            probe_bucket=RANGE,
        ),
        *named_columns(node="0L", n_below="0L"),
    )
    spans = [n_children**level for level in reversed(range(depth))]
    root_queries = materialize(
        _count_children(root_queries, elements, spans[0], n_children)
    )
    n_values = _array_sum_sql("counts")
    ranks = ", ".join(
        [
            "bigint(NULL)",
            *(quantile_rank(n_values, quantile) for quantile in shares.values()),
        ]
    )
    queries = root_queries.selectExpr("*", f"posexplode(array({ranks})) AS (number, k)")
    queries = _descend_to_child(
        queries.where(f"if(k IS NULL, probe IS NOT NULL, k <= {n_values})"),
        spans[0],
        n_children,
    )
    stages = LoopStages()
    for span in spans[1:]:
        counted = stages.materialize(
            _count_children(queries, elements, span, n_children)
        )
        queries = _descend_to_child(counted, span, n_children)

    value_type = values.schema["val"].dataType.simpleString()
    schema = queries.selectExpr(
        "lookup", "number", "n_below", f"CAST(NULL AS {value_type}) AS val"
    ).schema
    leaves = elements.selectExpr("bigint(bucket) AS node", "idx", "val")
    results = (
        plan_lookup_salting(queries, ["node"])
        .cogroup(queries, leaves, buckets.count)
        .applyInArrow(_answer_bucket_queries, schema)
    )
    quantile_aggs = {
        name: f"max(if(number = {number}, val, NULL))"
        for number, name in enumerate(shares, 1)
    }
    return (
        results.unionByName(
            root_queries.selectExpr("lookup", f"{n_values} AS n"),
            allowMissingColumns=True,
        )
        .unionByName(
            lookups.where("start_idx IS NULL OR stop_idx IS NULL").select("lookup"),
            allowMissingColumns=True,
        )
        .groupBy(*named_columns(**{key: "lookup"}))
        .agg(
            *named_columns(
                n="max(n)",
                **quantile_aggs,
                n_below="max(if(number = 0, n_below, NULL))",
            )
        )
    )


def _count_children(
    questions: DataFrame, elements: DataFrame, span: int, n_children: int
) -> DataFrame:
    """Add `counts`, the number of values in a query's range per child of its node. Each child covers `span` buckets.

    Both bounds are sorted together with the node's elements. Subtracting their running counts cancels out the
    contribution of earlier nodes.
    """
    tree_columns = named_columns(
        node=f"bucket div {span * n_children}",
        child=f"bucket div {span} % {n_children}",
    )
    endpoints = "stack(2, bigint(start_idx), -1, bigint(stop_idx), 1) AS (idx, sign)"
    bounds = questions.selectExpr("node", "lookup", "struct(*) AS question", endpoints)
    combined = bounds.unionByName(
        elements.select("idx", *tree_columns), allowMissingColumns=True
    )
    # Elements have a null `lookup`, so they sort after any bounds at the same position.
    counted = scan(
        combined,
        ["node", "idx", "lookup"],
        **{f"n{c}": Count(f"child = {c}") for c in range(n_children)},
    )
    differences = ", ".join(f"sum(sign * n{c})" for c in range(n_children))
    return (
        counted.where("sign IS NOT NULL")
        .groupBy(
            *named_columns(**{name: f"question.{name}" for name in questions.columns})
        )
        .agg(*named_columns(counts=f"array({differences})"))
    )


def _descend_to_child(questions: DataFrame, span: int, n_children: int) -> DataFrame:
    """Move each query to the child containing its rank `k` or its probe, adding the skipped values to `n_below`."""
    n_skipped_children = f"size(filter(counts, (unused, c) -> n_below + {_array_sum_sql('slice(counts, 1, c + 1)')} < k))"
    child = f"if(k IS NULL, int(probe_bucket div {span} % {n_children}), {n_skipped_children}) AS child"
    updates = named_columns(
        node=f"node * {n_children} + child",
        n_below=f"n_below + {_array_sum_sql('slice(counts, 1, child)')}",
    )
    return questions.selectExpr("*", child).select(
        "lookup", *BOUND_COLUMNS, "probe", "probe_bucket", "number", "k", *updates
    )


def _array_sum_sql(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, more) -> total + more)"


def _answer_bucket_queries(questions: pa.Table, elements: pa.Table) -> pa.Table:
    """Answer one bucket's queries using a wavelet matrix over its ranks, keeping only one level in memory at a time."""
    elements = elements.sort_by("idx") if len(questions) else elements[:0]
    values, (start, stop) = elements["val"].to_numpy(), interval_row_bounds(
        elements, questions
    )
    order = np.argsort(values, kind="stable")
    ranks = np.argsort(order)

    is_probe = questions["k"].is_null().to_numpy()
    k = questions["k"].fill_null(0).to_numpy()
    probe_ranks = np.searchsorted(
        values[order], questions["probe"].fill_null(0).to_numpy()
    )
    n_below = questions["n_below"].to_numpy()
    result_ranks = np.zeros(len(questions), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        is_zero = ranks >> bit & 1 == 0
        zero_counts = np.append(0, is_zero.cumsum())
        n_zeros = zero_counts[stop] - zero_counts[start]
        go_right = np.where(is_probe, probe_ranks >> bit & 1, n_below + n_zeros < k)
        n_below = n_below + go_right * n_zeros
        result_ranks = 2 * result_ranks + go_right
        start, stop = (
            np.where(
                go_right,
                zero_counts[-1] + bound - zero_counts[bound],
                zero_counts[bound],
            )
            for bound in (start, stop)
        )
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    result_values = pa.array(values[order]).take(pa.array(result_ranks, mask=is_probe))
    return pa.table(
        {
            "lookup": questions["lookup"],
            "number": questions["number"],
            "n_below": n_below,
            "val": result_values,
        }
    )
