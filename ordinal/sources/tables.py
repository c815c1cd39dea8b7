"""Schemas and a loader for the Parquet tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid reading the Parquet footers for schema inference, and streaming reads require them.
SCHEMAS = {
    "float_sequence": "idx bigint, series_id bigint, val double",
    "int_sequence": "idx bigint, series_id bigint, val bigint",
    "index_map": "idx bigint, new_idx bigint",
    "sorted_runs": "merge_id bigint, side int, idx bigint, val double",
    "sequence_lines": "file_id bigint, line_no bigint, line_text string",
    "lookups": "lookup_id bigint, start_idx bigint, stop_idx bigint, series_id bigint, k bigint, probe double",
    "sequence_changes": (
        "change_id bigint, idx bigint, series_id bigint, val bigint, is_deleted boolean,"
        " changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "element_feed": "element_id bigint, series_id bigint, val bigint, event_at timestamp_ntz, arrived_at timestamp_ntz",
    "matrix_lines": "pair_id bigint, side int, line_no bigint, line_text string",
    "matrix_cells": "pair_id bigint, side int, i bigint, j bigint, v double",
    "sparse_entries": "i bigint, j bigint, v double, arrived_at timestamp_ntz",
    "matrix_rows": "i bigint, vals array<double>, response double, outcome boolean",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be one file or a folder of files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
