"""Statistics and model training on the tall matrix, and factorization of the sparse matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import is_finite
from ordinal.functions.sql import double
from ordinal.jobs import factors, normalizing, training
from ordinal.models import factorization, isotonic, moments, thresholds
from ordinal.plans.staging import create_scratch_folder
from ordinal.sources.tables import load_table

WIDTH = 24

COMPLETE_ROWS_SQL = """
SELECT * FROM matrix_rows WHERE len(vals) = 24 AND len(list_filter(vals, lambda x: isfinite(x))) = 24
"""


def covariance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gram and covariance matrices of the complete rows."""
    return moments.covariance_matrix(load_table(spark, sf_dir, "matrix_rows"), WIDTH)


COVARIANCE_MATRIX_SQL = f"""
SELECT a::INT AS col_a, b::INT AS col_b, sum(vals[a + 1] * vals[b + 1]) AS gram,
       covar_samp(vals[a + 1], vals[b + 1]) AS covariance
FROM (SELECT *, unnest(range(24)) AS b FROM (SELECT vals, unnest(range(24)) AS a FROM ({COMPLETE_ROWS_SQL})))
GROUP BY ALL HAVING count(*) >= 2
"""


def approx_gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the Gram matrix of the complete rows to within 5%, using a sample size independent of the row count."""
    return moments.approx_gram_matrix(
        load_table(spark, sf_dir, "matrix_rows"), WIDTH, error=0.05
    )


def ridge_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a ridge regression model of the response, score every complete row, and return the coefficients."""
    return training.train_ridge(
        load_table(spark, sf_dir, "matrix_rows"),
        WIDTH,
        create_scratch_folder(spark, "ridge"),
    )


def principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the top three principal components, project every complete row, and return the components."""
    return training.train_components(
        load_table(spark, sf_dir, "matrix_rows"),
        WIDTH,
        create_scratch_folder(spark, "pca"),
    )


def best_threshold_per_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the decision threshold that minimizes misclassifications for each column."""
    return thresholds.find_best_thresholds(
        load_table(spark, sf_dir, "matrix_rows"), WIDTH
    )


BEST_THRESHOLD_PER_COLUMN_SQL = f"""
WITH cells AS (SELECT (generate_subscripts(vals, 1) - 1)::INT AS j, unnest(vals) AS threshold, outcome
               FROM ({COMPLETE_ROWS_SQL}) WHERE outcome IS NOT NULL),
errors AS (SELECT j, threshold, count(*) OVER c AS n,
                  count(*) FILTER (NOT outcome) OVER c + sum(if(outcome, 1, -1)) OVER (c ORDER BY threshold) AS wrong
           FROM cells WINDOW c AS (PARTITION BY j))
SELECT j, threshold, above_outcome, if(above_outcome, wrong, n - wrong)::BIGINT AS n_wrong
FROM (SELECT *, unnest([true, false]) AS above_outcome FROM errors)
QUALIFY row_number() OVER (PARTITION BY j ORDER BY n_wrong, threshold, above_outcome DESC) = 1
"""


def isotonic_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a calibrated outcome probability for each labelled row, using isotonic regression on the first column."""
    scored_df = load_table(spark, sf_dir, "matrix_rows").selectExpr(
        "i", "get(vals, 0) AS score", "outcome"
    )
    labelled_df = scored_df.where(f"{is_finite('score')} AND outcome IS NOT NULL")
    return isotonic.calibrate(
        labelled_df.drop("outcome"), isotonic.fit_isotonic(labelled_df)
    )


def nonnegative_factorization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a rank-8 non-negative matrix factorization of the positive weights, with its relative error.

    Cell (i, j) is approximated by the dot product of the left factor at `idx` i and the right factor at `idx` j.
    """
    model = factorization.factorize(load_table(spark, sf_dir, "sparse_entries"), rank=8)
    factors_df = model.left.selectExpr("'left' AS factor", "*").union(
        model.right.selectExpr("'right'", "*")
    )
    error_sql = f"{double(model.relative_error)} AS relative_error"
    return factors_df.selectExpr(
        "factor", "i AS idx", "posexplode(vals) AS (component, weight)", error_sql
    )


def quantile_normalize_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantile-normalize the columns of the complete rows, then write and return the resulting cells."""
    rows_df = load_table(spark, sf_dir, "matrix_rows")
    return normalizing.quantile_normalize(
        rows_df, WIDTH, create_scratch_folder(spark, "normalize")
    )


QUANTILE_NORMALIZE_JOB_SQL = f"""
WITH cells AS (SELECT i, (generate_subscripts(vals, 1) - 1)::INT AS j, unnest(vals) AS x FROM ({COMPLETE_ROWS_SQL})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY j ORDER BY x) AS r FROM cells),
targeted AS (SELECT *, avg(x) OVER (PARTITION BY r) AS target FROM ranked)
SELECT i, j, avg(target) OVER (PARTITION BY j, x) AS v FROM targeted
"""


def tall_qr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and validate the QR decomposition of the tall matrix, and return the cells of Q and R."""
    return factors.write_qr(
        load_table(spark, sf_dir, "matrix_rows"),
        WIDTH,
        create_scratch_folder(spark, "qr"),
    )
