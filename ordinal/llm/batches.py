"""Apply NumPy kernels to a DataFrame in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel's arrays can use a dozen or more times the size of its input. A text over this limit gets its own slice.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128

Kernel = Callable[..., Sequence]


def add_columns(
    df: DataFrame,
    schema: str,
    kernel: Kernel,
    *inputs: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`. `kernel` takes one Arrow array per input and returns one per output column.

    Only `inputs` are sent to Python. The first must be a text or list column, and its size determines slice boundaries.
    """
    output_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_columns(batch.flatten(), slice_bytes):
                yield _to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    temp_col = unique_column_name(df, "added")
    result = arrow_udf(apply_kernel, output_type)(struct(*inputs))
    return (
        df.withColumn(temp_col, result)
        .withColumns({name: col(temp_col)[name] for name in output_type.names})
        .drop(temp_col)
    )


def map_slices(
    df: DataFrame, schema: str, kernel: Kernel, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like `add_columns`, but pass all columns to `kernel` and return only the rows it produces."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_batch_slices(batches, slice_bytes):
            yield _to_record_batch(kernel(*columns), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    for batch in batches:
        yield from _slice_columns(batch.columns, slice_bytes)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def _slice_columns(
    columns: list[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    first_column = columns[0]
    is_list = pa.types.is_list(first_column.type) or pa.types.is_large_list(
        first_column.type
    )
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(first_column)
        .fill_null(0)
        .to_numpy()
    )
    cumulative_bytes = np.cumsum(
        lengths.astype(np.int64) * (4 if is_list else 1) + _ROW_OVERHEAD_BYTES
    )
    start = consumed_bytes = 0
    while start < len(cumulative_bytes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(cumulative_bytes, consumed_bytes + slice_bytes, "right")
            ),
        )
        yield [column[start:stop] for column in columns]
        start, consumed_bytes = stop, cumulative_bytes[stop - 1]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
