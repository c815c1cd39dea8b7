"""Ridge regression and principal component analysis (PCA) for a tall matrix.

The moments are computed in one pass over the rows. The size of the remaining problem depends only on the column count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import linear_form
from ordinal.functions.sql import double
from ordinal.models.moments import collect_moments
from ordinal.operators.sparse import filter_complete_rows


@dataclass(frozen=True)
class RidgeModel:
    """A ridge regression model. If fitted on no rows, it has no coefficients and predicts null."""

    width: int
    coefficients: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, width: int, penalty: float = 1.0) -> RidgeModel:
        """Fit finite `response` values by least squares with an L2 `penalty`. The intercept is not penalized."""
        moments = collect_moments(
            rows.selectExpr("array_append(vals, response) AS vals"), width + 1
        )
        if moments.n == 0:
            return cls(width, np.empty(0))
        weights = np.linalg.solve(
            moments.scatter[:-1, :-1] + penalty * np.eye(width),
            moments.scatter[:-1, -1],
        )
        return cls(
            width, np.array([moments.mean[-1] - weights @ moments.mean[:-1], *weights])
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the `weight` of each column `j`, with the intercept as column -1."""
        columns = np.arange(len(self.coefficients), dtype=np.int32) - 1
        return spark.createDataFrame(
            pa.table({"j": columns, "weight": self.coefficients})
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the complete rows with a `prediction` column added."""
        prediction_expr = "double(NULL)"
        if len(self.coefficients):
            prediction_expr = f"{double(self.coefficients[0])} + {linear_form('vals', self.coefficients[1:])}"
        return filter_complete_rows(rows, self.width).selectExpr(
            "*", f"{prediction_expr} AS prediction"
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model with one unit-length component per row of `loadings`, or none if fitted on fewer than two rows."""

    mean: np.ndarray
    loadings: np.ndarray
    eigenvalues: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, width: int, n_components: int) -> PrincipalComponents:
        """Fit the components, choosing signs so that each one's largest-magnitude entry (first on ties) is positive."""
        moments = collect_moments(rows, width)
        if moments.n < 2:
            return cls(moments.mean, np.empty((0, width)), np.empty(0))
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / (moments.n - 1))
        loadings = eigenvectors.T[::-1][:n_components]
        magnitudes = np.abs(loadings)
        max_indices = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12,
            axis=1,
            keepdims=True,
        )
        signs = np.sign(np.take_along_axis(loadings, max_indices, axis=1))
        return cls(moments.mean, loadings * signs, eigenvalues[::-1][:n_components])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the `loading` of each 1-based `component` on each column `j`, with the component's `eigenvalue`."""
        components, columns = np.indices(self.loadings.shape, dtype=np.int32).reshape(
            2, -1
        )
        table = {
            "component": components + 1,
            "j": columns,
            "loading": self.loadings.ravel(),
            "eigenvalue": self.eigenvalues[components],
        }
        return spark.createDataFrame(pa.table(table))

    def project(self, rows: DataFrame) -> DataFrame:
        """Return the complete rows with an array column of their mean-centred `projections` onto the components."""
        projection_exprs = ", ".join(
            linear_form("vals", component, self.mean) for component in self.loadings
        )
        complete_rows = filter_complete_rows(rows, len(self.mean))
        return complete_rows.selectExpr(
            "*", f"CAST(array({projection_exprs}) AS array<double>) AS projections"
        )
