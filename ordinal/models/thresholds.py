"""Finds each column's best decision stump for a binary label, trying every value as a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.operators.scan import cumulative_weights
from ordinal.operators.sparse import filter_complete_rows


def find_best_thresholds(rows: DataFrame, width: int) -> DataFrame:
    """Return, per column `j`, the rule that misclassifies `outcome` least often, with its error count `n_wrong`.

    A rule predicts `above_outcome` for values above its `threshold`, and the opposite otherwise.
    Cumulative label counts in value order give the error count of every candidate at once. Ties are
    broken by the lowest threshold, then in favour of the rule that predicts true above it.
    """
    labelled = filter_complete_rows(rows, width).where("outcome IS NOT NULL")
    exploded = labelled.selectExpr("posexplode(vals) AS (j, threshold)", "outcome")
    cumulative_counts = cumulative_weights(
        exploded, "threshold", ["j"], yes="int(outcome)", no="int(NOT outcome)"
    )
    rules = cumulative_counts.selectExpr(
        "j",
        "threshold",
        "yes_through + no_total - no_through AS wrong_if_true",
        "no_through + yes_total - yes_through AS wrong_if_false",
        "wrong_if_true <= wrong_if_false AS above_outcome",
        "least(wrong_if_true, wrong_if_false) AS n_wrong",
    )
    best_rules = rules.groupBy("j").agg(
        *named_columns(best="min(struct(n_wrong, threshold, above_outcome))")
    )
    return best_rules.select(
        "j", "best.threshold", "best.above_outcome", "best.n_wrong"
    )
