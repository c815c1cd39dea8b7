"""All-pairs comparison within each group, computed in tiles of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms one tile. This spreads a large group across
many tasks. Its pairs exist only as matrix cells inside a task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordinal.functions.sql import named_columns
from ordinal.llm.joins import join_lookup
from ordinal.plans.sizing import MAX_TASKS, shuffle_partitions
from ordinal.plans.staging import materialize_with

_TILE_KEY_COLUMNS = ("group", "low", "high")
_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class TiledSelfJoin:
    """A tiled self-join. The task count is fixed because AQE would size it by rows, not by the far larger pair count."""

    rows: DataFrame
    n_tasks: int

    def map(
        self, schema: str | StructType, kernel: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        partitioned_df = self.rows.repartition(self.n_tasks, *_TILE_KEY_COLUMNS)
        # Wrap in a lambda: Spark counts parameters to decide whether to pass the grouping key, and miscounts for methods.
        return partitioned_df.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            lambda tile: kernel(tile), schema
        )


def tile_groups(
    members: DataFrame, block_size: int, weight: str = "1"
) -> TiledSelfJoin:
    """Replicate each member to every tile it belongs to, adding its `block` and the tile's `low` and `high` block ids.

    `members` must have a `group`, a unique `node` and a `settled` flag. Settled members need no comparison with
    each other, so their blocks are never paired, which keeps the cost of a huge group of duplicates linear in its size.
    The total `weight` of the members in a block is approximately `block_size`.
    """
    load_aggs = named_columns(
        open_load=f"sum(if(settled, 0, {weight}))",
        settled_load=f"sum(if(settled, {weight}, 0))",
    )
    block_counts_df, stats = materialize_with(
        members.groupBy("group")
        .agg(*named_columns(n_members="count(1)"), *load_aggs)
        .where("n_members > 1 AND open_load > 0")
        .select(
            "*",
            *named_columns(
                n_open=f"ceil(open_load / {block_size})",
                n_settled=f"ceil(settled_load / {block_size})",
            ),
        ),
        load="coalesce(sum(double(open_load) * (n_open + n_settled) + double(settled_load) * n_open), 0)",
    )
    tiled_df = (
        join_lookup(
            members, block_counts_df.select("group", "n_open", "n_settled"), ["group"]
        )
        .selectExpr(
            *members.columns,
            "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS block",
            "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    n_tasks = min(MAX_TASKS, ceil(stats["load"] / (block_size * _BLOCKS_PER_TASK)))
    return TiledSelfJoin(
        tiled_df, max(n_tasks, shuffle_partitions(members.sparkSession))
    )


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, and a mask that selects each pair exactly once."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    return left, right, (left[:, None] < right) | (low != high)
