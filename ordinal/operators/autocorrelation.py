"""Autocorrelation of an entire sequence at every lag, computed with a distributed FFT.

The zero-padded sequence is reshaped into a row-major matrix. Transforming the columns, multiplying by twiddle factors
and transforming the rows gives the full transform (Bailey, "FFTs in External or Hierarchical Memory", 1990).
The power spectrum is inverted by reversing these steps. Each task holds a slab of complete columns or a band of
complete rows, and the two shuffles between these layouts exchange packed tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.numbers import WIDE_INTEGER_TYPE
from ordinal.functions.sql import double
from ordinal.operators.aggregates import Position
from ordinal.operators.scan import scan
from ordinal.plans.sizing import task_count

_TILE_SCHEMA = "task int, first bigint, cells binary"


def autocorrelation(seq: DataFrame) -> DataFrame:
    """Return the `acf` of an integer sequence for each `lag` from 0 to n - 1. Gaps in `idx` are ignored.

    `acf` is the sum of products of deviations from the mean that are `lag` rows apart, divided by the sum of squared
    deviations. Nulls keep their position and have zero deviation. With fewer than two distinct values, `acf` is null.
    """
    wide_val = f"CAST(val AS {WIDE_INTEGER_TYPE})"
    n, n_non_null, total, has_variance = seq.selectExpr(
        "count(1)", "count(val)", f"sum({wide_val})", "min(val) < max(val)"
    ).first()
    if not has_variance:
        lags_df = seq.sparkSession.range(
            n, numPartitions=task_count(seq.sparkSession, n)
        )
        return lags_df.selectExpr("id AS lag", "double(NULL) AS acf")

    # Subtract the rounded mean in integer arithmetic so that a large offset does not lose precision.
    mean = Fraction(int(total), n_non_null)
    deviation_expr = f"coalesce(double({wide_val} - ({round(mean)})) - {double(mean - round(mean))}, 0D) AS deviation"
    deviations_df = seq.selectExpr("idx", deviation_expr)
    grid = _FftGrid.of(
        n,
        deviations_df.selectExpr("sum(pow(deviation, 2))").first()[0],
        task_count(seq.sparkSession, n),
    )

    def apply_per_task(
        df: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        grouped = df.repartitionById(grid.n_tasks, "task").groupBy("task")
        return grouped.applyInArrow(lambda table: kernel(table), schema)

    task_expr = f"int(place % {grid.n_columns} div {grid.slab_width}) AS task"
    indexed_df = scan(deviations_df, place=Position()).selectExpr(
        task_expr, "place", "deviation"
    )
    spectra_df = apply_per_task(
        apply_per_task(indexed_df, grid.down_columns, _TILE_SCHEMA),
        grid.along_rows,
        _TILE_SCHEMA,
    )
    return apply_per_task(spectra_df, grid.up_columns, "lag bigint, acf double")


@dataclass(frozen=True)
class _FftGrid:
    """FFT matrix layout with at least 2n cells to avoid circular wraparound. Every column holds some input data."""

    n: int
    sum_of_squares: float
    n_tasks: int
    n_rows: int
    n_columns: int

    @classmethod
    def of(cls, n: int, sum_of_squares: float, n_tasks: int) -> _FftGrid:
        bits = (2 * n - 1).bit_length()
        return cls(n, sum_of_squares, n_tasks, 1 << bits - bits // 2, 1 << bits // 2)

    @property
    def slab_width(self) -> int:
        return ceil(self.n_columns / self.n_tasks)

    @property
    def n_frequencies(self) -> int:
        """Number of frequency bins in a real column's FFT. The remaining bins follow from conjugate symmetry."""
        return self.n_rows // 2 + 1

    @property
    def band_height(self) -> int:
        return ceil(self.n_frequencies / self.n_tasks)

    def down_columns(self, slab: pa.Table) -> pa.Table:
        columns = _task_line_indices(slab, self.slab_width, self.n_columns)
        row, column = np.divmod(slab["place"].to_numpy(), self.n_columns)
        cells = np.zeros((len(columns), self.n_rows))
        cells[column - columns[0], row] = slab["deviation"].to_numpy()
        return _split_into_tiles(
            np.fft.rfft(cells) * self._twiddles(columns, self.n_frequencies, -1),
            columns,
            self.band_height,
        )

    def along_rows(self, tiles: pa.Table) -> pa.Table:
        rows = _task_line_indices(tiles, self.band_height, self.n_frequencies)
        power = np.abs(np.fft.fft(_assemble_tiles(tiles, rows))) ** 2
        return _split_into_tiles(
            np.fft.ifft(power) * self._twiddles(rows, self.n_columns, 1),
            rows,
            self.slab_width,
        )

    def up_columns(self, tiles: pa.Table) -> pa.Table:
        columns = _task_line_indices(tiles, self.slab_width, self.n_columns)
        lag_sums = np.fft.irfft(_assemble_tiles(tiles, columns), self.n_rows)
        lags = columns[:, None] + self.n_columns * np.arange(self.n_rows)
        return pa.table(
            {
                "lag": lags[lags < self.n],
                "acf": lag_sums[lags < self.n] / self.sum_of_squares,
            }
        )

    def _twiddles(self, line_indices: np.ndarray, length: int, sign: int) -> np.ndarray:
        return np.exp(
            sign
            * 2j
            * np.pi
            / (self.n_rows * self.n_columns)
            * np.outer(line_indices, np.arange(length))
        )


def _task_line_indices(
    table: pa.Table, lines_per_task: int, n_lines: int
) -> np.ndarray:
    start = table["task"][0].as_py() * lines_per_task
    return np.arange(start, min(start + lines_per_task, n_lines))


def _split_into_tiles(
    cells: np.ndarray, line_indices: np.ndarray, lines_per_task: int
) -> pa.Table:
    """Split a task's rows or columns into one tile per destination task in the transposed layout."""
    tiles = [
        cells[:, start : start + lines_per_task].tobytes()
        for start in range(0, cells.shape[1], lines_per_task)
    ]
    return pa.table(
        {
            "task": np.arange(len(tiles), dtype=np.int32),
            "first": [line_indices[0]] * len(tiles),
            "cells": tiles,
        }
    )


def _assemble_tiles(tiles: pa.Table, line_indices: np.ndarray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(tiles.sort_by("first")["cells"].to_pylist()), complex)
        .reshape(-1, len(line_indices))
        .T
    )
