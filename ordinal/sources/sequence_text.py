"""Read and write sequences as text: one number per line, with no header or index column."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import LONG_MAX
from ordinal.functions.parsing import is_blank, parse_integer
from ordinal.functions.sql import named_columns
from ordinal.operators.aggregates import Sum
from ordinal.operators.scan import scan
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.staging import materialize
from ordinal.sources.lines import list_files, read_lines, write_parts

# The file ID comes from a partition folder such as `file_id=7` or a plain file name such as `7.txt`.
_FOLDER_NAME_PATTERN = r"/file_id=(-?[0-9]+)(?=/[^/]+$)"
_FILE_NAME_PATTERN = r"/([0-9]+)(?:\.[^/]*)?$"
_FILE_ID_SQL = f"""coalesce(
    try_cast(regexp_extract(path, r'{_FOLDER_NAME_PATTERN}') AS bigint),
    try_cast(regexp_extract(path, r'{_FILE_NAME_PATTERN}') AS bigint),
    0)"""


def write_sequence(seq: DataFrame, path: str, mode: str = "error") -> None:
    """Write the non-null values in order, formatted to round-trip exactly. `mode` is Spark's save mode."""
    values = seq.where("val IS NOT NULL")
    write_parts(
        plan_ranges(values, "idx").distribute(values),
        "string(val)",
        "idx",
        path,
        mode=mode,
    )


def read_sequence(
    spark: SparkSession, path: str, value_type: str = "double"
) -> DataFrame:
    """Read a file, or a folder of files in name order, as `idx, val`. A non-numeric line raises an error."""
    value_expr = f"coalesce(try_cast(line AS {value_type}), raise_error('not a number: \"' || line || '\" in ' || path))"
    return read_lines(spark, path, val=value_expr).withColumnRenamed("line_no", "idx")


def read_integer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the numbered files as `file_id`, `line_no`, and either `val` or `invalid_text`.

    File 7 is named like `7.txt`, or is the folder `file_id=7`. If no file is numbered, all files form file 0.
    Mixing numbered and unnumbered files, or duplicating a file ID, raises ValueError because it would shift all sums.
    """
    _list_file_ids(spark, path)
    value_expr = parse_integer("line")
    return read_lines(
        spark,
        path,
        {"file_id": _FILE_ID_SQL},
        val=value_expr,
        invalid_text="if(val IS NULL, line, NULL)",
    )


def audit_integer_files(spark: SparkSession, path: str) -> DataFrame:
    """Report each file's valid, blank and bad line counts, `first_bad_line`, and `first_idx` in the full sequence."""
    is_blank_line = is_blank("invalid_text")
    aggregates = named_columns(
        n_valid="count(val)",
        n_blank=f"count_if({is_blank_line})",
        n_bad=f"count_if(NOT {is_blank_line})",
        first_bad_line=f"min(if(NOT {is_blank_line}, line_no, NULL))",
    )
    # Add one placeholder row per file so that empty files are reported too. It does not affect the counts.
    placeholders = spark.createDataFrame(
        pa.table({"file_id": pa.array(_list_file_ids(spark, path), pa.int64())})
    )
    lines = read_integer_files(spark, path).unionByName(
        placeholders, allowMissingColumns=True
    )
    file_stats = materialize(lines.groupBy("file_id").agg(*aggregates))
    return scan(file_stats, "file_id", _end=Sum("n_valid")).selectExpr(
        *file_stats.columns, "_end - n_valid AS first_idx"
    )


def _list_file_ids(spark: SparkSession, path: str) -> list[int]:
    paths_by_id, unnumbered_files = {}, []
    for file in list_files(spark, path):
        match = re.search(_FOLDER_NAME_PATTERN, file) or re.search(
            _FILE_NAME_PATTERN, file
        )
        if not match or not -LONG_MAX - 1 <= int(match[1]) <= LONG_MAX:
            unnumbered_files.append(file)
        elif (
            existing_path := paths_by_id.setdefault(int(match[1]), file[: match.end()])
        ) != file[: match.end()]:
            raise ValueError(f"{file} and {existing_path} have the same number")
    if paths_by_id and unnumbered_files:
        raise ValueError(
            f"{min(unnumbered_files)} lies among numbered files, but has no number"
        )
    return [0] if unnumbered_files else list(paths_by_id)
