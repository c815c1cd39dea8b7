"""Executor-side kernels that unpack, multiply, sum and repack matrix tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, product
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A cell's offset within its tile is row * ROW_STRIDE + column.
ROW_STRIDE = 1_024

_VALUES_PER_BATCH = 1_000_000


class Block(NamedTuple):
    """A tile as dense arrays sized to fit its cells: one `values` layer per value column and a `stored` cell mask."""

    values: np.ndarray
    stored: np.ndarray


class _PanelTile(NamedTuple):
    """A tile in a panel. `outer_no` is the tile row for the left operand and the tile column for the right."""

    panel: tuple
    inner_no: int
    is_left: bool
    outer_no: int
    block: Block


BlockMultiplier = Callable[[Block, Block], Block]


def zero_padded_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply two matrices whose inner dimensions may differ, treating missing entries as zero."""
    inner_dim = min(a.shape[1], b.shape[0])
    return a[:, :inner_dim] @ b[:inner_dim]


def classical_product(a: Block, b: Block) -> Block:
    """Multiply two blocks. An output cell is stored if both operands have a stored cell at some shared inner index."""
    values = zero_padded_product(a.values[0], b.values[0])
    if a.stored.all() and b.stored.all():
        stored = np.ones(values.shape, bool)
    else:
        stored = (
            zero_padded_product(
                a.stored.astype(np.float32), b.stored.astype(np.float32)
            )
            > 0
        )
    return Block(values[np.newaxis], stored)


def sum_of_products(
    batches: Iterator[pa.RecordBatch], multiply: BlockMultiplier | None
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows with the same key (the columns before `offsets`), optionally multiplying tile pairs first."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    n_keys = first_batch.schema.get_field_index("offsets")
    schema = first_batch.select(range(n_keys + 2)).schema
    terms = (
        term
        for batch in chain([first_batch], batches)
        for term in _iter_block_products(batch, n_keys, multiply)
    )
    sums = (
        (key, reduce(_add_blocks, map(itemgetter(1), group)))
        for key, group in groupby(terms, key=itemgetter(0))
    )
    yield from _to_record_batches(sums, schema)


def panel_products(
    batches: Iterator[pa.RecordBatch], multiply: BlockMultiplier
) -> Iterator[pa.RecordBatch]:
    """Within each panel, multiply the left and right tiles that share an `inner_no` and sum by output tile.

    Input rows contain the key columns, `panel_i`, `panel_j` and `inner_no`, and must be sorted by them. These are
    followed by `is_left`, `outer_no` and the tile. Output rows contain the same keys, `tile_i`, `tile_j` and the tile.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    n_keys = first_batch.schema.get_field_index("panel_i")
    fields = list(first_batch.schema)
    schema = pa.schema(
        [*fields[:n_keys], ("tile_i", pa.int64()), ("tile_j", pa.int64()), *fields[-2:]]
    )
    tiles = (
        _PanelTile(key[:-3], *key[-3:], block)
        for batch in chain([first_batch], batches)
        for key, block in _iter_block_products(batch, len(fields) - 2, None)
    )
    sums = (
        ((*panel[:n_keys], *tile_index), total)
        for panel, group in groupby(tiles, key=attrgetter("panel"))
        for tile_index, total in _sum_panel_products(group, multiply).items()
    )
    yield from _to_record_batches(sums, schema)


def _sum_panel_products(
    tiles: Iterable[_PanelTile], multiply: BlockMultiplier
) -> dict[tuple[int, int], Block]:
    sums = {}
    for _, group in groupby(tiles, key=attrgetter("inner_no")):
        left_tiles, right_tiles = [], []
        for tile in group:
            (left_tiles if tile.is_left else right_tiles).append(tile)
        for left, right in product(left_tiles, right_tiles):
            tile_index = (left.outer_no, right.outer_no)
            term = multiply(left.block, right.block)
            sums[tile_index] = (
                _add_blocks(sums[tile_index], term) if tile_index in sums else term
            )
    return sums


def _to_record_batches(
    tiles: Iterable[tuple[tuple, Block]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_values = [], 0
    for key, (values, stored) in tiles:
        rows, columns = stored.nonzero()
        if len(rows) == 0:
            continue
        buffer.append(
            (
                *key,
                (rows * ROW_STRIDE + columns).astype(np.int32),
                values[:, rows, columns].ravel(),
            )
        )
        n_values += len(rows) * len(values)
        if n_values >= _VALUES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_values = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _iter_block_products(
    batch: pa.RecordBatch, n_keys: int, multiply: BlockMultiplier | None
) -> Iterator[tuple[tuple, Block]]:
    keys = zip(*(column.to_pylist() for column in batch.columns[:n_keys]))
    blocks = _unpack(batch["offsets"], batch["values"])
    if multiply:
        blocks = map(
            multiply, blocks, _unpack(batch["right_offsets"], batch["right_values"])
        )
    return zip(keys, blocks)


def _unpack(offsets: pa.ListArray, values: pa.ListArray) -> Iterator[Block]:
    for cell_offsets, cell_values in zip(
        _iter_list_values(offsets), _iter_list_values(values)
    ):
        rows, columns = np.divmod(cell_offsets, ROW_STRIDE)
        layers = cell_values.reshape(-1, len(cell_offsets))
        block = _empty_block(len(layers), rows.max() + 1, columns.max() + 1)
        block.values[:, rows, columns] = layers
        block.stored[rows, columns] = True
        yield block


def _iter_list_values(column: pa.ListArray) -> Iterator[np.ndarray]:
    elements = column.values.to_numpy()
    bounds = column.offsets.to_pylist()
    return (elements[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _add_blocks(a: Block, b: Block) -> Block:
    total = _empty_block(*np.maximum(a.values.shape, b.values.shape))
    for values, stored in (a, b):
        height, width = stored.shape
        total.values[:, :height, :width] += values
        total.stored[:height, :width] |= stored
    return total


def _empty_block(n_layers: int, height: int, width: int) -> Block:
    return Block(np.zeros((n_layers, height, width)), np.zeros((height, width), bool))
