"""Explode a row into many copies, repartitioning so that no single task generates them all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import quote, quote_all
from ordinal.plans.sizing import rows_per_task, shuffle_partitions

_MAX_COPIES_PER_CHUNK = 16_384


def repeat_rows(df: DataFrame, count_expr: str, output_col: str) -> DataFrame:
    """Repeat each row `count_expr` times (a SQL expression), numbering the copies from 0 in `output_col`."""
    spark = df.sparkSession
    columns = quote_all(df.columns)
    # Scaling with the square root of the count keeps both the number of chunks and each chunk small.
    chunk_size = f"greatest({min(_MAX_COPIES_PER_CHUNK, rows_per_task(spark))}, bigint(sqrt({count_expr})))"
    return (
        df.where(f"{count_expr} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1, {chunk_size})) AS _start"
        )
        .repartition(shuffle_partitions(spark), *columns, "_start")
        .selectExpr(
            *columns,
            f"explode(sequence(_start, least(_start + {chunk_size}, {count_expr}) - 1)) AS {quote(output_col)}",
        )
    )
