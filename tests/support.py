"""Helpers for building small DataFrames and comparing results, ignoring row order and floating-point rounding."""

from __future__ import annotations

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf
CELL_SCHEMA = "i bigint, j bigint, v double"


def rank_of(value):
    """Return a Python sort key matching the library's ordering: numbers, then NaN, then null."""
    return (2, 0) if value is None else (1, 0) if value != value else (0, value)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: tuple(map(rank_of, row)))


def assert_rows_equal(df: DataFrame, expected) -> None:
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=lambda row: tuple(map(rank_of, row)))
    assert len(actual) == len(expected), f"{actual} != {expected}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            got != got and wanted != wanted
        )
    return got == wanted


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a small multi-partition DataFrame, shuffling the rows so tests cannot rely on input order."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)


def sequence(
    spark: SparkSession, values, kind: str = "double", step: int = 1
) -> DataFrame:
    return table(
        spark,
        ((n * step, value) for n, value in enumerate(values)),
        f"idx bigint, val {kind}",
    )


def assert_sequence(df: DataFrame, values, column: str = "val") -> None:
    """Assert that the column contains the given values at consecutive indices starting from 0."""
    assert_rows_equal(df.select("idx", column), enumerate(values))


def make_edge_case_floats(n: int, seed: int = 0) -> list[float | None]:
    """Generate floats with about one third zeros, plus other ties, nulls, NaN, infinities, -0.0 and extreme values."""
    rng = random.Random(seed)
    edge_cases = [None, NAN, INF, -INF, -0.0, 1e300, -5e-324, 0.5]
    return [
        rng.choice([0.0, rng.choice(edge_cases), rng.uniform(-1, 2)]) for _ in range(n)
    ]


def make_edge_case_integers(n: int, seed: int = 0) -> list[int | None]:
    """Generate small signed integers with many ties and a leading run of nulls."""
    rng = random.Random(seed)
    return [
        None if k < n // 5 else rng.choice([None, 0, 7, 7, rng.randint(-40, 30)])
        for k in range(n)
    ]


def array_to_cells(array) -> list[tuple[int, int, float]]:
    return [(i, j, float(value)) for (i, j), value in np.ndenumerate(np.asarray(array))]


def make_matrix_df(spark: SparkSession, array) -> DataFrame:
    return table(spark, array_to_cells(array), CELL_SCHEMA)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order, without using Spark."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]
