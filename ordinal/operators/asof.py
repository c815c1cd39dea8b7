"""As-of join: match each row to the latest row of another sequence at or before its position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.sql import quote, quote_all
from ordinal.operators.aggregates import Max
from ordinal.operators.scan import scan


def asof_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = (), prefix: str = "match_"
) -> DataFrame:
    """Join each row of `left` to its as-of match in `right`, adding the non-`by` columns with `prefix` prepended.

    Unmatched rows get nulls, and null join keys in `by` never match. The inputs are unioned and sorted, and the
    latest right row is forward-filled, so no row pairs are generated and groups can be arbitrarily large.
    """
    right_cols = ["idx", *(name for name in right.columns if name not in ("idx", *by))]
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in quote_all([*by, "idx"])
    )
    candidates_df = right.where(keys_not_null).selectExpr(
        *quote_all(by), "idx", f"struct({', '.join(quote_all(right_cols))}) AS _match"
    )
    # Nulls sort last, so a left row follows the right row at the same position.
    combined_df = left.unionByName(
        candidates_df.selectExpr("*", "true AS _is_right"), allowMissingColumns=True
    )
    matched_df = scan(
        combined_df, ["idx", "_is_right"], by, _match=Max("_match")
    ).where("_is_right IS NULL")
    match_exprs = (
        f"_match.{quote(name)} AS {quote(prefix + name)}" for name in right_cols
    )
    return matched_df.selectExpr(*quote_all(left.columns), *match_exprs)
