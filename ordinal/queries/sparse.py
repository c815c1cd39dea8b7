"""Sparse linear algebra and graph queries over the sparse matrix and the index map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs.factors import write_svd
from ordinal.jobs.sparse import smooth_labels, write_similar_columns
from ordinal.operators import links, sparse, spectral
from ordinal.operators.matrix import to_matrix
from ordinal.plans.staging import create_scratch_folder
from ordinal.queries.learning import COMPLETE_ROWS_SQL, WIDTH
from ordinal.sources.tables import load_table

SPARSE_CELLS_SQL = (
    "SELECT i, j, sum(v) AS v FROM sparse_entries WHERE isfinite(v) GROUP BY ALL"
)


def sparse_matmul(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the sparse matrix by itself."""
    entries = load_table(spark, sf_dir, "sparse_entries")
    return sparse.sparse_matmul(entries, entries)


SPARSE_MATMUL_SQL = f"""
WITH s AS ({SPARSE_CELLS_SQL})
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM s a JOIN s b ON a.j = b.i GROUP BY ALL
"""


def sparse_dense_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the sparse matrix by the tall dense matrix and return the product in coordinate (COO) format."""
    entries, dense_rows = (
        load_table(spark, sf_dir, name) for name in ("sparse_entries", "matrix_rows")
    )
    return to_matrix(
        sparse.sparse_dense_product(entries, dense_rows, WIDTH)
    ).withColumnRenamed("j", "col_no")


SPARSE_DENSE_PRODUCT_SQL = f"""
WITH dense AS (SELECT i AS j, generate_subscripts(vals, 1) - 1 AS col_no, unnest(vals) AS x FROM ({COMPLETE_ROWS_SQL}))
SELECT i, col_no, sum(v * x) AS v FROM sparse_entries JOIN dense USING (j) WHERE isfinite(v) GROUP BY ALL
"""


def compressed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the sparse matrix to compressed sparse row (CSR) format, with entry indexes and row offsets."""
    return sparse.to_csr(load_table(spark, sf_dir, "sparse_entries"))


COMPRESSED_ROWS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY i, j) - 1 AS idx, rank() OVER (ORDER BY i) - 1 AS row_start,
       count(*) OVER (PARTITION BY i) AS row_length
FROM ({SPARSE_CELLS_SQL})
"""


def power_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector and eigenvalue of the positive weights with 20 power iterations."""
    return spectral.power_iteration(load_table(spark, sf_dir, "sparse_entries"), 20)


def stationary_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stationary distribution of a random walk on the positive weights with 15% restart probability."""
    return spectral.stationary_distribution(
        load_table(spark, sf_dir, "sparse_entries"), damping=0.85
    )


def list_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each link in the index map, find its list's tail and the distance to it, or the cycle it belongs to."""
    return links.rank_links(load_table(spark, sf_dir, "index_map"))


def similar_columns_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each column's ten nearest neighbours by cosine similarity over the positive weights."""
    return write_similar_columns(
        load_table(spark, sf_dir, "sparse_entries"),
        10,
        create_scratch_folder(spark, "neighbours"),
    )


SIMILAR_COLUMNS_JOB_SQL = """
WITH cells AS (SELECT i, j, sum(v) AS v FROM sparse_entries WHERE v > 0 AND isfinite(v) GROUP BY ALL),
units AS (SELECT i, j, v / sqrt(sum(v * v) OVER (PARTITION BY j)) AS v FROM cells),
cosines AS (
    SELECT a.j, b.j AS other_j, sum(a.v * b.v) AS similarity FROM units a JOIN units b ON a.i = b.i AND a.j != b.j
    GROUP BY ALL)
SELECT j, (row_number() OVER (PARTITION BY j ORDER BY round(similarity, 9) DESC, other_j))::INT AS place, other_j,
       similarity
FROM cosines QUALIFY place <= 10
"""


def sparse_solve_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth the tall matrix's numeric labels over the sparse weight graph, then validate and write the result."""
    labels = load_table(spark, sf_dir, "matrix_rows").selectExpr("i", "response AS y")
    return smooth_labels(
        load_table(spark, sf_dir, "sparse_entries"),
        labels,
        create_scratch_folder(spark, "solve"),
    )


def truncated_svd_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rank-10 truncated SVD of the sparse matrix, validating each component against the input."""
    return write_svd(
        load_table(spark, sf_dir, "sparse_entries"),
        10,
        create_scratch_folder(spark, "svd"),
    )
