"""Serialize NumPy arrays into binary columns, so that Spark moves many values as one row without per-element keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def map_packed(
    df: DataFrame, func: Callable[[dict[str, Any]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows. It receives and returns binary columns as NumPy arrays."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in unpack_rows(batch):
                yield from pack_table(func(row), schema).to_batches()

    return df.mapInArrow(map_batches, schema)


def pack_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows of numbers and arrays. `schema` may contain int, double and binary columns."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, map(_pack_value, row))) for row in rows],
        arrow_schema,
    )


def unpack_rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for i in range(len(table)):
        yield {
            name: _unpack_value(table[name][i].as_py()) for name in table.column_names
        }


def _pack_value(value: Any) -> Any:
    if not isinstance(value, np.ndarray):
        return value
    np.save(buffer := BytesIO(), value, allow_pickle=False)
    return buffer.getvalue()


def _unpack_value(value: Any) -> Any:
    if isinstance(value, list):
        return [_unpack_value(item) for item in value]
    return np.load(BytesIO(value)) if isinstance(value, bytes) else value
