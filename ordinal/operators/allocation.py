"""Chunking, sampling and FIFO allocation of integer amounts using running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.numbers import LONG_MAX
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Max, Sum, Total
from ordinal.operators.scan import scan
from ordinal.operators.selection import Distribution
from ordinal.plans.ordering import key_as_json, search_sorted
from ordinal.plans.staging import materialize


def balanced_chunks(
    seq: DataFrame, n_chunks: int, weight_expr: str = "coalesce(abs(val), 0)"
) -> DataFrame:
    """Split a sequence into contiguous chunks of roughly equal weight and return one summary row per chunk.

    A row's chunk number is `n_chunks` times the fraction of the total weight that precedes it, rounded down, so
    a very large weight may cause chunk numbers to be skipped. Only rows near a chunk boundary are sorted.
    """
    distribution = Distribution(
        seq.where(f"{weight_expr} > 0"), "idx", weight_expr, n_targets=n_chunks
    )
    if distribution.total > LONG_MAX:
        raise OverflowError(
            "integer overflow: the total weight does not fit in 64 bits"
        )
    boundaries = (
        distribution.quantiles(range(1, n_chunks), n_chunks)
        .selectExpr("target", key_as_json("idx"))
        .collect()
    )
    chunked_df = search_sorted(
        seq, "idx", [last_key for _, last_key in sorted(boundaries)], "chunk_no"
    )
    return chunked_df.groupBy("chunk_no").agg(
        *named_columns(
            first_idx="min(idx)",
            last_idx="max(idx)",
            n="count(1)",
            weight=f"sum({weight_expr})",
        )
    )


def systematic_sample(seq: DataFrame, n_draws: int) -> DataFrame:
    """Sample rows in proportion to their positive values, at the midpoints of `n_draws` equal-weight intervals.

    A row with a large weight may be sampled more than once.
    """
    distribution = Distribution(seq.where("val > 0"), "idx", "val", n_targets=n_draws)
    midpoints = {
        draw: (2 * draw + 1) * distribution.total // (2 * n_draws) + 1
        for draw in range(n_draws)
    }
    return distribution.locate(midpoints).selectExpr(
        "target AS draw_no", "idx", "weight AS val"
    )


def fifo_allocation(seq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match issues (negative amounts) to receipts (positive amounts) in first-in, first-out order.

    Running sums assign each receipt and issue an interval of unit numbers. With the intervals sorted
    by start, each start begins one overlap between the latest receipt and the latest issue.
    The result contains `receipt_idx`, `issue_idx` and the number of `units` allocated between them.
    """
    group_keys = quote_all(by)
    quantity_exprs = {"received": "greatest(val, 0)", "issued": "greatest(-val, 0)"}
    totals_df = scan(
        seq.where("val != 0").select(*group_keys, "idx", "val"),
        "idx",
        by,
        **{name: Sum(expr, may_widen=True) for name, expr in quantity_exprs.items()},
        **{
            f"all_{name}": Total(expr, may_widen=True)
            for name, expr in quantity_exprs.items()
        },
    )
    bounds_df = totals_df.selectExpr(
        "*",
        "val > 0 AS is_receipt",
        "if(is_receipt, received, issued) AS stop",
        "stop - abs(val) AS start",
    )
    matched_df = bounds_df.where("start < least(all_received, all_issued)")
    intervals_df = materialize(
        matched_df.select(*group_keys, "idx", "is_receipt", "start", "stop")
    )
    overlaps_df = scan(
        intervals_df,
        ["start", "is_receipt"],
        by,
        receipt_idx=Max("if(is_receipt, idx, NULL)"),
        receipt_stop=Max("if(is_receipt, stop, 0)"),
        issue_idx=Max("if(is_receipt, NULL, idx)"),
        issue_stop=Max("if(is_receipt, 0, stop)"),
    )
    units_expr = "least(receipt_stop, issue_stop) - start"
    return overlaps_df.where(f"{units_expr} > 0").selectExpr(
        "receipt_idx", "issue_idx", *group_keys, f"bigint({units_expr}) AS units"
    )
