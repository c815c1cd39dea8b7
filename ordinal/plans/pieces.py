"""Process a partition in Python in chunks of bounded size, regardless of how many rows it holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def pieces(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Rechunk batches into tables of `n_rows` rows, preserving order. The last may be shorter, but none is empty."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += batch.num_rows
        while n_buffered >= n_rows:
            table = pa.Table.from_batches(buffered)
            yield table[:n_rows]
            buffered = table[n_rows:].to_batches()
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.Table.from_batches(buffered)
