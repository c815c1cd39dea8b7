"""Subtotals with exact quantiles at every level of a hierarchy.

Quantiles are not additive across levels, but value counts are. The table is read once and reduced to value counts,
grouping sets roll them up, and a single scan ranks the values of every group at every level. No group has to fit in
a single task, not even the grand total.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from ordinal.functions.numbers import WIDE_INTEGER_TYPE, checked_bigint, quantile_rank
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Sum, Total
from ordinal.operators.scan import scan
from ordinal.plans.staging import materialize


def rollup_statistics(
    df: DataFrame, levels: Sequence[str], **quantiles: Fraction
) -> DataFrame:
    """Compute the row count `n` and `total` of `val`, grouped by each prefix of `levels`, including the empty one.

    Each named quantile q adds the integer value at rank `max(1, ceil(q * m))` among the m non-null values, or null if
    there are none. Rolled-up columns are null; `level`, the prefix length, distinguishes them from null keys. A total
    that overflows 64 bits raises an error.
    """
    keys = quote_all(levels)
    grouping_sets = [[*keys[:level], "val"] for level in range(len(keys) + 1)]
    level_expr = " - ".join([str(len(keys)), *(f"grouping({key})" for key in keys)])
    leaf_counts = df.groupBy(*keys, "val").agg(*named_columns(_copies="count(1)"))
    counts = materialize(
        leaf_counts.groupingSets(grouping_sets, *keys, "val").agg(
            *named_columns(level=level_expr, _copies="sum(_copies)")
        )
    )

    ranked = scan(
        counts,
        "val",
        ["level", *levels],
        _through=Sum("_copies"),
        _known=Total("nvl2(val, _copies, 0)"),
    )
    total = checked_bigint(
        f"sum(CAST(coalesce(val, 0) AS {WIDE_INTEGER_TYPE}) * _copies)"
    )
    ranks = {
        name: quantile_rank("_known", quantile) for name, quantile in quantiles.items()
    }
    quantile_exprs = {
        name: f"min(if(_through >= {rank}, val, NULL))" for name, rank in ranks.items()
    }
    return ranked.groupBy("level", *keys).agg(
        *named_columns(n="sum(_copies)", total=total, **quantile_exprs)
    )
