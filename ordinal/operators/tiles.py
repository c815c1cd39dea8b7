"""Matrices packed into square tiles, the representation used for multiplication and zero-filling.

Each tile is one row holding the `offsets` of its stored cells and their `values`. Spark joins, shuffles
and groups the tiles, and NumPy multiplies each pair inside a task. A dense product therefore shuffles
whole tiles, whereas a cell-level join would produce one row per scalar multiplication.

A large product is partitioned into *panels* of several output tiles. An input tile is replicated once to each panel
that needs it, where it is reused for a whole row or column of products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ordinal.functions.numbers import ceil_div
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.blocks import (
    ROW_STRIDE,
    BlockMultiplier,
    classical_product,
    panel_products,
    sum_of_products,
)
from ordinal.plans.fanout import repeat_rows
from ordinal.plans.sizing import rows_per_task, shuffle_partitions
from ordinal.plans.skew import plan_many_to_many_salting
from ordinal.plans.staging import materialize, materialize_with

Extent = tuple[int, int]

_MIN_SIZE = 64
_FILL_SIZE = 128
_MAX_SIZE = ROW_STRIDE
_TILES_PER_SIDE = 4
_PAIRS_PER_TASK = 64

# A task holds the partial sums of one panel in memory: about 150 MB at the maximum tile size.
_PANEL_SIDE = 4

# Maximum number of partial results summed in one group; larger sums use a tree aggregation.
_FAN_IN = 32


def get_extents(*matrices: DataFrame) -> list[Extent]:
    """Return, for each DataFrame, the maximum row count and column count of the matrices in it."""
    cells = reduce(
        DataFrame.union,
        (df.selectExpr(f"{n} AS n", "i", "j") for n, df in enumerate(matrices)),
    )
    extents = {
        row.n: row[1:]
        for row in cells.groupBy("n")
        .agg(*named_columns(i="max(i) + 1", j="max(j) + 1"))
        .collect()
    }
    return [extents.get(n, (0, 0)) for n in range(len(matrices))]


def choose_tile_size(spark: SparkSession, *extents: Extent) -> int:
    """Choose a tile size as large as a task can hold, to limit replication, while still distributing the largest matrix."""
    target_size = max(_MIN_SIZE, ceil(max(map(max, extents)) / _TILES_PER_SIDE))
    return min(target_size, _MAX_SIZE, isqrt(rows_per_task(spark)))


@dataclass(frozen=True)
class TiledMatrices:
    """Tiled matrices identified by the non-null key columns `by`. Products require an `extent` that bounds them all.

    A cell may have several value `columns`, in which case a tile stores its values one column after another.
    """

    rows: DataFrame
    by: tuple[str, ...]
    size: int
    extent: Extent | None
    columns: tuple[str, ...] = ("v",)

    @classmethod
    def pack(
        cls,
        cells: DataFrame,
        by: Sequence[str],
        size: int | None = None,
        extent: Extent | None = None,
    ) -> TiledMatrices:
        """Pack the non-null cells into tiles."""
        size = size or min(_FILL_SIZE, isqrt(rows_per_task(cells.sparkSession)))
        tiles = (
            cells.where("v IS NOT NULL")
            .groupBy(
                *quote_all(by),
                *named_columns(tile_i=f"i div {size}", tile_j=f"j div {size}"),
            )
            .agg(
                *named_columns(
                    offsets=f"collect_list(int(i % {size} * {ROW_STRIDE} + j % {size}))",
                    values="collect_list(v)",
                )
            )
        )
        return cls(tiles, tuple(by), size, extent)

    @classmethod
    def from_rows(
        cls, rows: DataFrame, by: Sequence[str], size: int, extent: Extent
    ) -> TiledMatrices:
        """Slice dense rows `i, vals` into tiles without exploding them into cells."""
        row_offset = f"int(i % {size} * {ROW_STRIDE})"
        slices = f"transform(sequence(1, size(vals), {size}), first -> slice(vals, first, {size}))"
        tiles = (
            rows.selectExpr(
                *quote_all(by), "i", f"posexplode({slices}) AS (tile_j, part)"
            )
            .groupBy(
                *quote_all(by),
                *named_columns(tile_i=f"i div {size}", tile_j="bigint(tile_j)"),
            )
            .agg(
                *named_columns(
                    offsets=f"flatten(collect_list(sequence({row_offset}, {row_offset} + size(part) - 1)))"
                ),
                *named_columns(values="flatten(collect_list(part))"),
            )
        )
        return cls(tiles, tuple(by), size, extent)

    @classmethod
    def of(cls, *matrices: DataFrame, by: Sequence[str] = ()) -> list[TiledMatrices]:
        """Compute the extent of each DataFrame of cells and pack them all with a common tile size."""
        extents = get_extents(*matrices)
        size = choose_tile_size(matrices[0].sparkSession, *extents)
        return [
            cls.pack(cells, by, size, extent)
            for cells, extent in zip(matrices, extents)
        ]

    def materialized(self) -> TiledMatrices:
        return replace(self, rows=materialize(self.rows))

    def where(self, condition: str) -> TiledMatrices:
        """Filter the tiles by a condition on their keys, `tile_i` and `tile_j`."""
        return replace(self, rows=self.rows.where(condition))

    def union(self, other: TiledMatrices) -> TiledMatrices:
        """Return the union of two sets of tiles, which must not overlap."""
        return replace(self, rows=self.rows.unionByName(other.rows))

    def plus(self, *others: TiledMatrices) -> TiledMatrices:
        """Add matrices of doubles element-wise."""
        terms = reduce(TiledMatrices.union, others, self).rows.selectExpr(
            "*", "0L AS tile_k"
        )
        return replace(self, rows=self._add_up(terms).drop("tile_k"))

    def transposed(self) -> TiledMatrices:
        offsets = f"transform(offsets, place -> int(place % {ROW_STRIDE} * {ROW_STRIDE} + place div {ROW_STRIDE}))"
        rows = self.rows.select(
            *quote_all(self.by),
            *named_columns(tile_i="tile_j", tile_j="tile_i", offsets=offsets),
            "values",
        )
        return replace(self, rows=rows, extent=self.extent and self.extent[::-1])

    def cells(self) -> DataFrame:
        """Unpack the tiles into one row per stored cell."""
        return self._unpack(self.rows, "offsets").select(
            *quote_all(self.by), "i", "j", *self.columns
        )

    def dense_cells(self, shapes: DataFrame) -> DataFrame:
        """Return all cells, zero-filled to each matrix's `n_rows` and `n_cols` in `shapes`. The zeros are never shuffled."""
        keys, size = quote_all(self.by), self.size
        n_tile_cols = ceil_div("n_cols", size)
        grid = (
            repeat_rows(
                shapes.select(*keys, "n_rows", "n_cols"),
                f"{ceil_div('n_rows', size)} * {n_tile_cols}",
                "tile",
            )
            .selectExpr(
                "*",
                f"tile div {n_tile_cols} AS tile_i",
                f"tile % {n_tile_cols} AS tile_j",
            )
            .repartition(
                shuffle_partitions(shapes.sparkSession), *keys, "tile_i", "tile_j"
            )
        )
        height = f"int(least({size}, n_rows - tile_i * {size}))"
        width = f"int(least({size}, n_cols - tile_j * {size}))"
        row_offsets = f"sequence(0, ({height} - 1) * {ROW_STRIDE}, {ROW_STRIDE})"
        all_offsets = f"flatten(transform({row_offsets}, start -> sequence(start, start + {width} - 1)))"
        # Stored offsets come first to stay aligned with their values; the rest are zipped with nulls, filled with zero.
        offsets = f"array_union(coalesce(offsets, array()), {all_offsets})"
        cells = self._unpack(
            grid.join(self.rows, [*self.by, "tile_i", "tile_j"], "left"), offsets
        )
        filled = (f"coalesce({name}, 0) AS {name}" for name in self.columns)
        return cells.where("i < n_rows AND j < n_cols").selectExpr(
            *keys, "i", "j", *filled
        )

    def times(
        self, other: TiledMatrices, multiply: BlockMultiplier = classical_product
    ) -> TiledMatrices:
        """Multiply the matrices as doubles. Each output tile is the sum of `multiply` over its pairs of input tiles."""
        keys = quote_all(self.by)
        data_columns = ("offsets", "CAST(values AS array<double>) AS values")
        left = self.rows.selectExpr(*keys, "tile_i", "tile_j AS tile_k", *data_columns)
        right = other.rows.selectExpr(
            *keys, "tile_i AS tile_k", "tile_j", *data_columns
        )
        n_tile_rows, n_terms, n_tile_cols = (
            (dim - 1) // self.size + 1 for dim in (*self.extent, other.extent[1])
        )

        if n_tile_rows * n_tile_cols > _PAIRS_PER_TASK:
            partial_sums = self._multiply_in_panels(left, right, multiply)
        else:
            right = right.withColumnsRenamed(
                {"offsets": "right_offsets", "values": "right_values"}
            )
            partial_sums = self._add_up(
                left.join(right, [*self.by, "tile_k"]), multiply
            )
        while (n_terms := ceil(n_terms / _FAN_IN)) > 1:
            partial_sums = self._add_up(partial_sums)
        return TiledMatrices(
            partial_sums.drop("tile_k"),
            self.by,
            self.size,
            (self.extent[0], other.extent[1]),
        )

    def _multiply_in_panels(
        self, left: DataFrame, right: DataFrame, multiply: BlockMultiplier
    ) -> DataFrame:
        """Multiply panel by panel, returning partial sums of consecutive terms for each output tile.

        A routing table built from each side's tile coordinates replicates a tile only to panels where it has a match.
        The table is counted and broadcast if it fits in a task, in which case the tiles are shuffled only once.
        """
        keys = quote_all(self.by)
        join_keys = [*self.by, "inner_no", "is_left"]
        left = left.selectExpr("*", "true AS is_left").withColumnRenamed(
            "tile_i", "outer_no"
        )
        right = right.selectExpr("*", "false AS is_left").withColumnRenamed(
            "tile_j", "outer_no"
        )
        tiles = left.unionByName(right).withColumnRenamed("tile_k", "inner_no")
        tile_panel = f"outer_no div {_PANEL_SIDE}"
        routes = tiles.selectExpr(
            *keys, "inner_no", "NOT is_left AS is_left", f"{tile_panel} AS other_panel"
        ).distinct()
        routes, stats = materialize_with(routes, n_routes="count(1)")
        if stats["n_routes"] <= rows_per_task(tiles.sparkSession):
            replicated = tiles.join(broadcast(routes), join_keys)
        else:
            replicated = plan_many_to_many_salting(
                tiles, routes, join_keys, _PAIRS_PER_TASK
            ).join(tiles, routes)

        panel_columns = named_columns(
            tile_k=f"inner_no div {_FAN_IN}",
            panel_i=f"if(is_left, {tile_panel}, other_panel)",
            panel_j=f"if(is_left, other_panel, {tile_panel})",
        )
        partition_keys = [*keys, "tile_k", "panel_i", "panel_j"]
        grouped = (
            replicated.select(
                *keys,
                *panel_columns,
                "inner_no",
                "is_left",
                "outer_no",
                "offsets",
                "values",
            )
            .repartition(*partition_keys)
            .sortWithinPartitions(*partition_keys, "inner_no")
        )
        template = grouped.selectExpr(
            *keys,
            "tile_k",
            "outer_no AS tile_i",
            "outer_no AS tile_j",
            "offsets",
            "values",
        )
        return grouped.mapInArrow(
            partial(panel_products, multiply=multiply), template.schema
        )

    def _add_up(
        self, terms: DataFrame, multiply: BlockMultiplier | None = None
    ) -> DataFrame:
        """Sum consecutive terms of each output tile. A term is a tile, or a pair of tiles to `multiply`."""
        tile_keys = [*quote_all(self.by), "tile_i", "tile_j"]
        right_columns = ["right_offsets", "right_values"] if multiply else []
        grouped = (
            terms.selectExpr(
                *tile_keys,
                f"tile_k div {_FAN_IN} AS tile_k",
                "offsets",
                "values",
                *right_columns,
            )
            .repartition(*tile_keys, "tile_k")
            .sortWithinPartitions(*tile_keys, "tile_k")
        )
        return grouped.mapInArrow(
            partial(sum_of_products, multiply=multiply),
            grouped.drop(*right_columns).schema,
        )

    def _unpack(self, tiles: DataFrame, offsets: str) -> DataFrame:
        column_slices = (
            f"slice(values, {n} * size(offsets) + 1, size(offsets))"
            for n in range(len(self.columns))
        )
        values = ", ".join(
            f"coalesce({column_slice}, array())" for column_slice in column_slices
        )
        cells = tiles.selectExpr(
            "*",
            f"inline(arrays_zip({offsets}, {values})) AS (place, {', '.join(self.columns)})",
        )
        return cells.selectExpr(
            "*",
            f"tile_i * {self.size} + place div {ROW_STRIDE} AS i",
            f"tile_j * {self.size} + place % {ROW_STRIDE} AS j",
        )
