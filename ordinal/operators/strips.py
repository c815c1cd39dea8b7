"""A square sparse matrix partitioned for repeated products with dense vectors.

The matrix is cached in *strips* (blocks of adjacent rows), and the vectors in *pieces* (blocks of adjacent indices).
A routing table of the indices shared by each strip and piece is computed once. A product then shuffles only values:
each element is sent once to every strip that needs it, however many cells use it there, and one sum per row is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.operators.tall import lists_to_block, block_to_lists
from ordinal.plans.packed import map_packed, pack_table, unpack_rows
from ordinal.plans.ranges import RANGE, Ranges, plan_ranges
from ordinal.plans.sessions import bind_to_session, create_sized_session
from ordinal.plans.sizing import ROWS_PER_TASK, rows_per_task, shuffle_partitions
from ordinal.plans.skew import plan_lookup_salting
from ordinal.plans.staging import LoopStages, cached, materialize

# Packed cells take only 16 bytes each, so several fit in a task's memory budget for one regular row.
_CELLS_PER_ROW = 4
# Limit the number of staged tables, because every read of the vectors joins all of them.
_MAX_TABLES = 12

_VECTOR_SCHEMA = "piece int, vals binary"
_MESSAGE_SCHEMA = "piece int, strip int, vals binary"
# Per axis (i and j): the strip's distinct indices, the piece of each, and each cell's offset into those indices.
_STRIP_SCHEMA = "strip int, v binary, i_ids binary, i_pieces binary, i binary, j_ids binary, j_pieces binary, j binary"
# Per axis (i and j): the offsets within the piece that strips reference, and the strip that references each.
_PIECE_SCHEMA = "piece int, ids binary, i_places binary, i_strips binary, j_places binary, j_strips binary"

Combine = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class StripMatrix:
    """A matrix stored as `strips`, with the routing table `pieces` and the index `ranges` that define the pieces."""

    strips: DataFrame
    pieces: DataFrame
    ranges: Ranges
    has_whole_rows: bool

    def pack(self, rows: DataFrame, dtype: type = np.float64) -> DataFrame:
        """Pack rows `i, vals` into pieces. The input must have exactly one row per index."""

        def pack_piece(piece_rows: pa.Table) -> pa.Table:
            block = lists_to_block(piece_rows.sort_by("i")["vals"].combine_chunks())
            return pack_table(
                [(piece_rows[RANGE][0].as_py(), block.astype(dtype))], _VECTOR_SCHEMA
            )

        labelled_df = self.ranges.label(bind_to_session(self.pieces.sparkSession, rows))
        return (
            _copartition(labelled_df, RANGE)
            .groupBy(RANGE)
            .applyInArrow(pack_piece, _VECTOR_SCHEMA)
        )

    def unpack(self, vectors: DataFrame, combine: Combine = np.asarray) -> DataFrame:
        """Apply `combine` to each piece and unpack the result into rows `i, vals`."""

        def unpack_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in unpack_rows(batch):
                    yield pa.record_batch(
                        {
                            "i": piece["ids"],
                            "vals": block_to_lists(combine(piece_to_block(piece))),
                        }
                    )

        return self._beside(vectors, "ids").mapInArrow(
            unpack_pieces, "i bigint, vals array<double>"
        )

    def times(self, vectors: DataFrame, combine: Combine) -> DataFrame:
        """Compute S x, where x is `combine` applied to each piece. Sums use doubles and are shuffled in x's dtype."""
        return self._product(vectors, combine, "ji")

    def gram_times(self, vectors: DataFrame, combine: Combine) -> DataFrame:
        """Compute S^T S x, with x as in `times`. S x is shuffled only if rows are split across strips."""
        if self.has_whole_rows:
            return self._product(vectors, combine, "jij")
        return self._product(
            align_partitions(self.times(vectors, combine)), np.asarray, "ij"
        )

    def _product(self, vectors: DataFrame, combine: Combine, axes: str) -> DataFrame:
        """Multiply once per consecutive pair in `axes`: "ji" applies S and "ij" applies its transpose."""
        routing_cols = (
            f"{axes[0]}_places AS places",
            f"{axes[0]}_strips AS strips",
            f"{axes[1]}_strips AS other_strips",
        )
        messages = _copartition(
            map_packed(
                self._beside(vectors, *routing_cols),
                partial(_scatter_piece, combine),
                _MESSAGE_SCHEMA,
            ),
            "strip",
        )
        strips = self.strips.select(
            "strip", "i", "j", "v", f"{axes[-1]}_pieces"
        ).groupBy("strip")
        partial_sums = strips.cogroup(messages.groupBy("strip")).applyInArrow(
            lambda a, b: _multiply_strip(axes, a, b), _MESSAGE_SCHEMA
        )
        pieces = self.pieces.selectExpr(
            "piece", "ids", f"{axes[-1]}_places AS places"
        ).groupBy("piece")
        return pieces.cogroup(
            align_partitions(partial_sums).groupBy("piece")
        ).applyInArrow(_gather_partial_sums, _VECTOR_SCHEMA)

    def _beside(self, vectors: DataFrame, *columns: str) -> DataFrame:
        return _join_on_piece(self.pieces.selectExpr("piece", *columns), vectors)


class StagedVectors(ExitStack):
    """Column vectors cached until the context exits. Each is materialized and shuffled once, when it is added."""

    def __init__(self) -> None:
        super().__init__()
        self._tables: list[DataFrame] = []
        self._stages = LoopStages(keep=_MAX_TABLES)

    @property
    def is_full(self) -> bool:
        """Whether the table limit is reached, so the vectors must be replaced before more can be added."""
        return len(self._tables) == _MAX_TABLES

    @property
    def table(self) -> DataFrame:
        """All staged vectors, joined on `piece`."""
        return self.beside()

    def beside(self, *others: DataFrame) -> DataFrame:
        """Join the staged vectors, followed by those of the co-partitioned tables `others`, on `piece`."""
        tables = {f"vals{n}": table for n, table in enumerate([*self._tables, *others])}
        joined_df = reduce(
            _join_on_piece,
            (table.toDF("piece", name) for name, table in tables.items()),
        )
        return joined_df.selectExpr("piece", f"array({', '.join(tables)}) AS vals")

    def add(self, vectors: DataFrame, replace: bool = False) -> None:
        """Append `vectors`, or overwrite the existing vectors if `replace` is set."""
        staged_df = self._stages.materialize(vectors)
        if replace:
            self.close()
            self._tables.clear()
        self._tables.append(self.enter_context(cached(align_partitions(staged_df))))


@contextmanager
def in_strips(
    cells: DataFrame, indices: DataFrame, width: int
) -> Iterator[StripMatrix]:
    """Cache materialized cells `i, j, v` as a `StripMatrix`. `indices` lists each distinct i and j once, as `i`.

    Pieces are sized for vectors of up to `width` columns. The products run in a dedicated session.
    """
    n_cells = cells.count()
    n_indices = indices.count()
    task_size = rows_per_task(cells.sparkSession)
    session = create_sized_session(cells.sparkSession, ceil(n_cells / _CELLS_PER_ROW))
    session.conf.set(ROWS_PER_TASK, _CELLS_PER_ROW * task_size)
    # AQE hides a table's output partitioning until it is cached, which would cause an extra shuffle.
    session.conf.set("spark.sql.adaptive.enabled", False)
    cells = bind_to_session(
        session, cells.selectExpr("bigint(i) AS i", "bigint(j) AS j", "v")
    )

    has_whole_rows = plan_lookup_salting(cells, ["i"]).hot is None
    strip_ranges = plan_ranges(
        cells,
        ["i"] if has_whole_rows else ["i", "j"],
        has_repeats=True,
        known_rows=n_cells,
    )
    piece_ranges = plan_ranges(
        indices.selectExpr("bigint(i) AS i"),
        "i",
        at_least=ceil(n_indices * width / task_size),
    )
    cells = strip_ranges.label(cells).withColumnRenamed(RANGE, "strip")
    cells = piece_ranges.label(cells).selectExpr(
        "strip", "v", "i AS row", f"{RANGE} AS row_piece", "j AS i"
    )
    cells = piece_ranges.label(cells).toDF("strip", "v", "i", "i_piece", "j", "j_piece")

    strips = materialize(
        _copartition(cells, "strip")
        .groupBy("strip")
        .applyInArrow(_pack_strip, _STRIP_SCHEMA)
    )
    routing_df = map_packed(
        strips.drop("i", "j", "v"),
        _strip_indices_by_piece,
        "piece int, strip int, i binary, j binary",
    )
    pieces = materialize(
        align_partitions(routing_df)
        .groupBy("piece")
        .applyInArrow(_pack_piece, _PIECE_SCHEMA)
    )
    with cached(_copartition(strips.drop("i_ids", "j_ids"), "strip")) as strips, cached(
        align_partitions(pieces)
    ) as pieces:
        yield StripMatrix(strips, pieces, piece_ranges, has_whole_rows)


def align_partitions(vectors: DataFrame) -> DataFrame:
    """Repartition by `piece` to match the matrix's partitioning."""
    return _copartition(vectors, "piece")


def map_pieces(vectors: DataFrame, combine: Combine) -> DataFrame:
    """Apply `combine` to each piece without a shuffle. It must preserve the row count."""
    return map_packed(
        vectors,
        lambda piece: [(piece["piece"], combine(piece_to_block(piece)))],
        _VECTOR_SCHEMA,
    )


def piece_to_block(piece: dict[str, Any]) -> np.ndarray:
    """Return an unpacked piece's vectors as one array with a row per index."""
    return (
        np.hstack(piece["vals"]) if isinstance(piece["vals"], list) else piece["vals"]
    )


def _copartition(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort by `key`, so that tables partitioned this way join without a shuffle."""
    return df.repartitionById(
        shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)


def _join_on_piece(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right.hint("merge"), "piece")


def _split_by_label(labels: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group `values` by label. `labels` must be sorted in ascending order."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return dict(zip(labels[starts].tolist(), np.split(values, starts[1:])))


def _pack_strip(cells: pa.Table) -> pa.Table:
    strip = [cells["strip"][0].as_py(), cells["v"].to_numpy()]
    for axis in "ij":
        ids, first_indices, offsets = np.unique(
            cells[axis].to_numpy(), return_index=True, return_inverse=True
        )
        strip += [
            ids,
            cells[f"{axis}_piece"].to_numpy()[first_indices],
            offsets.astype(np.int32),
        ]
    return pack_table([tuple(strip)], _STRIP_SCHEMA)


def _strip_indices_by_piece(strip: dict[str, Any]) -> Iterator[tuple]:
    ids_by_axis = [
        _split_by_label(strip[f"{axis}_pieces"], strip[f"{axis}_ids"]) for axis in "ij"
    ]
    for piece in ids_by_axis[0] | ids_by_axis[1]:
        yield piece, strip["strip"], *(
            ids_by_piece.get(piece, np.empty(0, np.int64))
            for ids_by_piece in ids_by_axis
        )


def _pack_piece(held: pa.Table) -> pa.Table:
    strips = list(unpack_rows(held.sort_by("strip")))
    ids = np.unique(np.concatenate([strip[axis] for strip in strips for axis in "ij"]))
    piece = [strips[0]["piece"], ids]
    strip_ids = np.array([strip["strip"] for strip in strips], np.int32)
    for axis in "ij":
        ids_per_strip = [strip[axis] for strip in strips]
        piece += [
            ids.searchsorted(np.concatenate(ids_per_strip)).astype(np.int32),
            strip_ids.repeat(list(map(len, ids_per_strip))),
        ]
    return pack_table([tuple(piece)], _PIECE_SCHEMA)


def _scatter_piece(combine: Combine, piece: dict[str, Any]) -> Iterator[tuple]:
    """Emit a message for each strip that needs values from this piece.

    At least one, possibly empty, is always sent, so that a piece with no partial sums gets their width from the reply.
    """
    block = combine(piece_to_block(piece))
    for strip, offsets in (
        _split_by_label(piece["strips"], piece["places"])
        or {piece["other_strips"][0]: []}
    ).items():
        yield piece["piece"], strip, block[offsets]


def _multiply_strip(axes: str, strips: pa.Table, messages: pa.Table) -> pa.Table:
    (strip,) = unpack_rows(strips)
    block = np.vstack(
        [message["vals"] for message in unpack_rows(messages.sort_by("piece"))]
    )
    target_pieces = strip[f"{axes[-1]}_pieces"]
    sums = np.empty((len(target_pieces), block.shape[1]), block.dtype)
    for col_idx, column in enumerate(block.T):
        for source_axis, target_axis in zip(axes, axes[1:]):
            column = np.bincount(
                strip[target_axis],
                strip["v"] * np.ascontiguousarray(column).take(strip[source_axis]),
            )
        sums[:, col_idx] = column
    sums_by_piece = dict.fromkeys(
        messages["piece"].to_pylist(), sums[:0]
    ) | _split_by_label(target_pieces, sums)
    return pack_table(
        (
            (piece, strip["strip"], piece_sums)
            for piece, piece_sums in sums_by_piece.items()
        ),
        _MESSAGE_SCHEMA,
    )


def _gather_partial_sums(pieces: pa.Table, sums: pa.Table) -> pa.Table:
    (piece,) = unpack_rows(pieces)
    partial_sums = np.vstack(
        [message["vals"] for message in unpack_rows(sums.sort_by("strip"))]
    )
    totals = np.column_stack(
        [
            np.bincount(piece["places"], column, len(piece["ids"]))
            for column in partial_sums.T
        ]
    )
    return pack_table(
        [(piece["piece"], totals.astype(partial_sums.dtype))], _VECTOR_SCHEMA
    )
