"""Queries that read or write text files. Tables of raw lines are first written out as the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs import exports, matrices, prefix_sums
from ordinal.plans.staging import create_scratch_folder
from ordinal.queries.matrices import FILLED_CELLS_SQL, OPERAND
from ordinal.sources import sequence_text
from ordinal.sources.lines import write_lines
from ordinal.sources.tables import load_table

PARSED_INTEGERS_SQL = r"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS place,
       trim(line_text, E' \t') AS bare,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]{1,25}') THEN bare::DECIMAL(38, 0) END AS val
FROM sequence_lines
"""


def prefix_sum_file_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute validated prefix sums over all integer files and write them as text, quarantining invalid lines."""
    return prefix_sums.prefix_sum_files(
        spark, _write_integer_files(spark, sf_dir), create_scratch_folder(spark, "sums")
    )


PREFIX_SUM_FILE_JOB_SQL = f"""
SELECT row_number() OVER w - 1 AS idx, file_id, val, sum(val) OVER w AS running_sum
FROM ({PARSED_INTEGERS_SQL}) WHERE val IS NOT NULL WINDOW w AS (ORDER BY file_id, place)
"""


def read_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each integer file as a sequence indexed by line number, with null values for invalid lines."""
    lines_df = sequence_text.read_integer_files(
        spark, _write_integer_files(spark, sf_dir)
    )
    return lines_df.selectExpr("file_id", "line_no AS idx", "val")


READ_SEQUENCE_SQL = f"SELECT file_id, place AS idx, val FROM ({PARSED_INTEGERS_SQL})"


def sequence_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality metrics for each integer file, and its start offset in the combined sequence."""
    return sequence_text.audit_integer_files(spark, _write_integer_files(spark, sf_dir))


SEQUENCE_FILE_AUDIT_SQL = f"""
SELECT file_id, count(val) AS n_valid, count(*) FILTER (bare = '') AS n_blank,
       count(*) FILTER (val IS NULL AND bare != '') AS n_bad,
       min(place) FILTER (val IS NULL AND bare != '') AS first_bad_line,
       (sum(count(val)) OVER (ORDER BY file_id) - count(val))::BIGINT AS first_idx
FROM ({PARSED_INTEGERS_SQL}) GROUP BY file_id
"""


def write_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the float sequence as ordered text and return the exported values."""
    exported_df = exports.export_sequence(
        load_table(spark, sf_dir, "float_sequence"),
        create_scratch_folder(spark, "export"),
    )
    return exported_df.withColumnRenamed("idx", "line_pos")


WRITE_SEQUENCE_SQL = """
SELECT row_number() OVER (ORDER BY idx) - 1 AS line_pos, val FROM float_sequence WHERE val IS NOT NULL
"""


def read_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import all matrix files as a table of cells, quarantining malformed files."""
    return matrices.import_matrices(
        spark, _write_matrix_files(spark, sf_dir), create_scratch_folder(spark, "cells")
    )


READ_MATRIX_SQL = r"""
WITH lines AS (
    SELECT pair_id, side, row_number() OVER (PARTITION BY pair_id, side ORDER BY line_no) - 1 AS i,
           string_split_regex(trim(line_text, E' \t'), '[ \t]+') AS tokens
    FROM matrix_lines),
tokens AS (SELECT pair_id, side, i, len(tokens) AS width, generate_subscripts(tokens, 1) - 1 AS j, unnest(tokens) AS t
           FROM lines)
SELECT pair_id, side, i, j,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(t AS DOUBLE) END AS v
FROM tokens WINDOW f AS (PARTITION BY pair_id, side)
QUALIFY bool_and(coalesce(isfinite(v), false)) OVER f AND min(width) OVER f = max(width) OVER f
"""


def matrix_product_file_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each pair of matrix files and write the products of the pairs with compatible shapes."""
    return matrices.multiply_files(
        spark,
        _write_matrix_files(spark, sf_dir),
        create_scratch_folder(spark, "products"),
    )


MATRIX_PRODUCT_FILE_JOB_SQL = f"""
WITH cells AS (
    SELECT * FROM ({READ_MATRIX_SQL}) WINDOW p AS (PARTITION BY pair_id)
    QUALIFY max(j) FILTER (side = 0) OVER p = max(i) FILTER (side = 1) OVER p)
SELECT a.pair_id, a.i, b.j, sum(a.v * b.v) AS v
FROM cells a JOIN cells b ON a.pair_id = b.pair_id AND a.j = b.i WHERE a.side = 0 AND b.side = 1 GROUP BY ALL
"""


def write_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every operand in the text format that the product job reads, and return the exported cells."""
    return exports.export_matrices(
        load_table(spark, sf_dir, "matrix_cells"),
        create_scratch_folder(spark, "export"),
    )


WRITE_MATRIX_SQL = FILLED_CELLS_SQL


def _write_integer_files(spark: SparkSession, sf_dir: str) -> str:
    return _write_text_files(load_table(spark, sf_dir, "sequence_lines"), ["file_id"])


def _write_matrix_files(spark: SparkSession, sf_dir: str) -> str:
    return _write_text_files(load_table(spark, sf_dir, "matrix_lines"), OPERAND)


def _write_text_files(lines_df: DataFrame, by: list[str]) -> str:
    path = f"{create_scratch_folder(lines_df.sparkSession, 'text')}/files"
    write_lines(lines_df, path, "line_text", "line_no", by)
    return path
