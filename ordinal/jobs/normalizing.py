"""Quantile normalization: map all columns of a tall matrix to one distribution, preserving rank order within each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.operators.ranking import Ranking
from ordinal.operators.sparse import filter_complete_rows
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize, store_table


def quantile_normalize(rows: DataFrame, width: int, output: str) -> DataFrame:
    """Quantile-normalize the complete rows and write their cells `i, j, v` to `output/normalized`.

    `output/targets` holds the `target` for each 1-based `rank`: the mean across columns of the values at that rank.
    Tied cells within a column get the mean of the targets at their ranks. A rerun overwrites both outputs.
    """
    cells = filter_complete_rows(rows, width).selectExpr(
        "i", "posexplode(vals) AS (j, v)"
    )
    keyed_df = cells.selectExpr("i", "struct(j, v + 0D AS v) AS cell")
    ranking = Ranking(keyed_df, "cell", tie_breaker="i")
    height = max(1, ranking.n_rows // width)
    rank_columns = named_columns(
        rank=f"position % {height} + 1", tie="n_below", n_tied="n_through - n_below"
    )
    ranked_df = materialize(
        ranking.apply(keyed_df).select("i", "cell.*", *rank_columns)
    )

    # Divide before summing so that the mean of very large values does not overflow.
    targets_df = store_table(
        ranked_df.groupBy("rank").agg(*named_columns(target=f"sum(v / {width})")),
        output,
        "targets",
    )
    normalized_untied_df = (
        ranked_df.where("n_tied = 1")
        .join(targets_df, "rank")
        .selectExpr("i", "j", "target AS v")
    )
    tied_df = ranked_df.where("n_tied > 1")
    tie_means_df = (
        tied_df.join(targets_df, "rank")
        .groupBy("tie")
        .agg(*named_columns(v="sum(target / n_tied)"))
    )
    normalized_tied_df = lookup_join(
        tied_df.select("i", "j", "tie"), tie_means_df, ["tie"]
    ).drop("tie")
    return store_table(
        normalized_untied_df.unionByName(normalized_tied_df), output, "normalized"
    )
