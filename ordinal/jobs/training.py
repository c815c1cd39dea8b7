"""Fit a model on a tall matrix, then write the model and its per-row output. A rerun overwrites both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.models.linear import PrincipalComponents, RidgeModel
from ordinal.plans.staging import store_table


def train_ridge(
    rows: DataFrame, width: int, output: str, penalty: float = 1.0
) -> DataFrame:
    """Write `output/predictions` for all complete rows, labelled or not, and the returned `output/coefficients`."""
    model = RidgeModel.fit(rows, width, penalty)
    store_table(model.predict(rows).select("i", "prediction"), output, "predictions")
    return store_table(
        model.to_table(rows.sparkSession).coalesce(1), output, "coefficients"
    )


def train_components(
    rows: DataFrame, width: int, output: str, n_components: int = 3
) -> DataFrame:
    """Write `output/projections` for all complete rows, and the returned `output/components`."""
    model = PrincipalComponents.fit(rows, width, n_components)
    store_table(model.project(rows).select("i", "projections"), output, "projections")
    return store_table(
        model.to_table(rows.sparkSession).coalesce(1), output, "components"
    )
