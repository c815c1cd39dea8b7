"""Cluster near-duplicate vectors using spherical k-means cells and blocked cosine similarity within each cell.

Vectors are partitioned into overlapping cells; see `cells`. Oversized cells are split recursively, so the cost per
vector barely grows with the table size. Vectors are compared only within a leaf cell.

Two vectors may share several cells, but each pair must be counted once. Each replica of a vector therefore carries an
exclusion list, `excuses`: the earlier cells that the vector was also assigned to, and the core that contains it.
A pair whose lists overlap is skipped, as it is counted in that cell or core. The members of a core form a clique,
so even a very large cluster of duplicates needs no dot products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, rand
from pyspark.sql.types import StructType

from ordinal.functions.numbers import all_finite
from ordinal.functions.sql import named_columns
from ordinal.llm.batches import add_columns
from ordinal.llm.cells import COSINE_EPSILON, VoronoiCells, row_slices, normalize_rows
from ordinal.llm.components import connected_components, merge_roots
from ordinal.llm.joins import join_lookup
from ordinal.llm.text import (
    lists_to_matrix,
    counts_to_bounds,
    list_array,
    matrix_rows,
    mix64,
)
from ordinal.llm.tiles import tile_groups
from ordinal.plans.staging import materialize, materialize_with

_IS_USABLE = f"({all_finite('embedding')} AND (array_max(embedding) > 0 OR array_min(embedding) < 0)) IS TRUE"
_PLACES = "cells array<bigint>, in_core boolean"
_MAX_CELLS_PER_SPLIT = 4_096
_SAMPLES_PER_CELL, _LEAST_SAMPLES_PER_CELL = 32, 8
_LEAST_SAMPLES = 8_192
_VALUES_PER_TASK = 1 << 23
_MAX_TRAVELLING_VALUES = 1 << 23


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_size: int = 512,
    *,
    recall: float = 0.92,
    max_sample_values: int = 1 << 23,
    block_size: int = 8_192,
) -> DataFrame:
    """Match rows whose `embedding` cosine similarity is at least `threshold`, computed in double precision.

    Returns one row per input row: `vec_id`, `n_links` (the number of direct matches), `component_id` (the smallest
    id in its connected component) and `kept` (whether that id is its own). There are no false positive matches.

    `recall` is the minimum target recall for pairs exactly at the threshold. The first split may use half of the
    miss budget, the next a quarter, and so on. Pairs with higher similarity are missed far less often.
    A recall of 1 is exact, but on uniformly distributed vectors it requires comparing nearly all pairs.

    Each split creates about one cell per `cell_size` vectors, from a sample capped at about `max_sample_values`
    values. A cell with more than `block_size` members is split again, or compared in blocks if that would not help.

    A vector that is null, empty, zero, or has a null or non-finite component matches nothing. Vectors of different
    dimensions never match. Duplicate rows match each other. A row with a null id is matched like any other, but
    `component_id` is null only if all ids in the component are null.
    Empty input yields no rows, and extra columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError(
            "threshold must lie between 0 and 1, and recall above 0 and at most 1"
        )
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    partitioner = _CellPartitioner(
        threshold, cell_size, block_size, recall, max_sample_values
    )
    levels, members = partitioner.deal(rows.where(_IS_USABLE))
    edges = materialize(
        _compute_pairwise_edges(members, threshold, block_size).union(
            _infer_core_edges(levels)
        )
    )

    nodes = materialize(
        levels[0]
        .join(
            edges.groupBy("node").agg(*named_columns(n_links="sum(n_links)")),
            "node",
            "left",
        )
        .join(connected_components(edges.where("node != root")), "node", "left")
        .selectExpr("vec_id", "n_links", "coalesce(root, node) AS root")
    )
    components = (
        nodes.where("n_links > 0")
        .groupBy("root")
        .agg(*named_columns(component_id="min(vec_id)"))
    )
    return (
        join_lookup(nodes, components, ["root"], "left")
        .unionByName(
            rows.where(f"NOT ({_IS_USABLE})").select("vec_id"), allowMissingColumns=True
        )
        .select(
            "vec_id",
            *named_columns(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(component_id, vec_id)",
            ),
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


@dataclass(frozen=True)
class _CellPartitioner:
    threshold: float
    cell_size: int
    block_size: int
    recall: float
    max_sample_values: int

    def deal(self, vectors: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Partition vectors recursively, returning the cell assignments per level and the members of the leaf cells.

        The first level contains every vector. `group` identifies a cell; initially there is one per vector length.
        """
        initial_columns = named_columns(
            group="bigint(size(embedding))", excuses="CAST(array() AS array<bigint>)"
        )
        members = self._measured(vectors.select("*", *initial_columns))
        assignments = self._place(
            members, *self._fit(members.where(f"n_open > {self.cell_size}"), level=1)
        )
        levels = [
            materialize(assignments.withColumn("node", monotonically_increasing_id()))
        ]
        leaves = []
        for level in count(2):
            members = self._measured(_copies(levels[-1]))
            splits, n_values = self._fit(
                members.where(f"n_open > {self.block_size}"), level
            )
            if not n_values:
                return levels, reduce(DataFrame.unionByName, [*leaves, members])
            members = join_lookup(
                members,
                splits.selectExpr("group", "true AS is_split"),
                ["group"],
                "left",
            )
            leaves.append(members.where("is_split IS NULL").drop("is_split"))
            levels.append(
                materialize(
                    self._place(
                        members.where("is_split").drop("is_split"), splits, n_values
                    )
                )
            )

    def _measured(self, members: DataFrame) -> DataFrame:
        """Add cell size statistics. In large cells, flag members with the most common first exclusion as `settled`."""
        cell_stats = (
            members.groupBy("group", *named_columns(excuse="get(excuses, 0)"))
            .agg(*named_columns(n="count(1)", n_excused="count(get(excuses, 0))"))
            .groupBy("group")
            .agg(
                *named_columns(
                    n_members="sum(n)",
                    n_open="sum(n) - max(n_excused)",
                    main="max_by(excuse, n_excused)",
                )
            )
        )
        is_settled = expr(
            f"n_members > {self.block_size} AND (get(excuses, 0) = main) IS TRUE"
        )
        return (
            join_lookup(members, cell_stats, ["group"])
            .withColumn("settled", is_settled)
            .drop("main")
        )

    def _fit(self, members: DataFrame, level: int) -> tuple[DataFrame, int]:
        """Fit each group's cells within one task. Return the worthwhile splits and their total centroid value count."""
        fit_args = self.threshold, self.cell_size, (1 - self.recall) / 2**level

        def fit_group(sample: pa.Table) -> pa.Table:
            return _fit_split(sample, *fit_args)

        target_samples = f"greatest({_LEAST_SAMPLES}, n_open * {_SAMPLES_PER_CELL} / {self.cell_size})"
        splits, metrics = materialize_with(
            members.where("NOT settled")
            .select(
                "group", "n_members", "n_open", "embedding", rand(level).alias("draw")
            )
            .where(
                f"draw * n_open < least({target_samples}, {self.max_sample_values} / size(embedding))"
            )
            .groupBy("group")
            .applyInArrow(
                fit_group,
                "group bigint, n_members bigint, centroids array<float>, reach array<float>",
            )
            .where("size(reach) > 0"),
            n_values="coalesce(sum(size(centroids)), 0)",
        )
        return splits, metrics["n_values"]

    def _place(self, members: DataFrame, splits: DataFrame, n_values: int) -> DataFrame:
        """Add each member's `cells`. Small centroid sets ship in the task closure; large ones use a salted cogroup."""
        threshold = self.threshold
        temp_columns = ("group", "n_members", "n_open", "settled", "piece")
        if n_values <= _MAX_TRAVELLING_VALUES:
            kernel = partial(
                _assign_cells, _cells_by_group(splits.toArrow(), threshold)
            )
            return add_columns(
                members, _PLACES, kernel, "embedding", "group", "excuses"
            ).drop(*temp_columns)

        def assign_bucket(bucket: pa.Table, split: pa.Table) -> pa.Table:
            inputs = (
                bucket[name].combine_chunks()
                for name in ("embedding", "group", "excuses")
            )
            cells, in_core = _assign_cells(_cells_by_group(split, threshold), *inputs)
            return bucket.append_column("cells", cells).append_column(
                "in_core", pa.array(in_core)
            )

        def n_buckets_expr(dim_expr: str) -> str:
            return f"ceil(n_members * ({dim_expr}) / {_VALUES_PER_TASK})"

        salt = f"pmod(xxhash64(vec_id, spark_partition_id()), {n_buckets_expr('size(embedding)')}) AS piece"
        all_salts = f"explode(sequence(0, {n_buckets_expr('size(centroids) div size(reach)')} - 1)) AS piece"
        members = members.selectExpr("*", salt)
        splits = splits.selectExpr("*", all_salts)
        schema = StructType([*members.schema, *StructType.fromDDL(_PLACES)])
        cogrouped = members.groupBy("group", "piece").cogroup(
            splits.groupBy("group", "piece")
        )
        return cogrouped.applyInArrow(assign_bucket, schema).drop(*temp_columns)


def _fit_split(
    sample: pa.Table, threshold: float, cell_size: int, miss_rate: float
) -> pa.Table:
    points = normalize_rows(
        lists_to_matrix(sample.sort_by("draw")["embedding"])
    ).astype(np.float32)
    target_cells = ceil(sample["n_open"][0].as_py() / cell_size)
    n_cells = min(
        target_cells, _MAX_CELLS_PER_SPLIT, ceil(len(points) / _LEAST_SAMPLES_PER_CELL)
    )
    cells = VoronoiCells.fit(points, n_cells, threshold, miss_rate)
    split = sample.select(["group", "n_members"])[:1]
    for name in ("centroids", "reach"):
        values = getattr(cells, name) if cells else np.empty(0, np.float32)
        split = split.append_column(name, matrix_rows(values.reshape(1, -1)))
    return split


def _cells_by_group(splits: pa.Table, threshold: float) -> dict[int, VoronoiCells]:
    columns = (
        [row.values.to_numpy() for row in splits[name]]
        for name in ("centroids", "reach")
    )
    cells = (
        VoronoiCells(centroids.reshape(len(reach), -1), reach, threshold)
        for centroids, reach in zip(*columns)
    )
    return dict(zip(splits["group"].to_pylist(), cells))


def _assign_cells(
    splits: dict[int, VoronoiCells],
    embeddings: pa.Array,
    groups: pa.Array,
    excuses: pa.Array,
):
    """Assign cells, leaving members of unsplit groups in place. Only the replica with no exclusions can join a core."""
    groups, in_core = groups.to_numpy(), np.zeros(len(groups), bool)
    is_split = np.isin(groups, list(splits))
    rows = [np.flatnonzero(~is_split)]
    cells = [groups[~is_split]]
    for group in np.unique(groups[is_split]):
        indices = np.flatnonzero(groups == group)
        local_ids, counts, in_core[indices] = splits[group].enter(
            normalize_rows(lists_to_matrix(embeddings.take(indices))).astype(np.float32)
        )
        rows.append(np.repeat(indices, counts))
        cells.append(
            mix64(
                mix64(groups[indices[:1]].view(np.uint64)) + local_ids.view(np.uint64)
            ).view(np.int64)
        )
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    cell_lists = list_array(
        cells[np.argsort(rows, kind="stable")], counts_to_bounds(np.bincount(rows))
    )
    return cell_lists, in_core & (pc.list_value_length(excuses).to_numpy() == 0)


def _copies(assignments: DataFrame) -> DataFrame:
    exclusions_expr = (
        "concat(excuses, slice(cells, 1, greatest(n_earlier, int(in_core)))) AS excuses"
    )
    replicas = assignments.selectExpr("*", "posexplode(cells) AS (n_earlier, group)")
    return replicas.selectExpr("group", "node", "vec_id", "embedding", exclusions_expr)


def _infer_core_edges(levels: list[DataFrame]) -> DataFrame:
    core_members = reduce(
        DataFrame.union,
        (
            level.where("in_core").selectExpr("cells[0] core", "node")
            for level in levels
        ),
    )
    cores = core_members.groupBy("core").agg(
        *named_columns(root="min(node)", n_links="count(1) - 1")
    )
    return join_lookup(core_members, cores, ["core"]).select("node", "root", "n_links")


def _compute_pairwise_edges(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return edges from each matched `node` to its tile-local `root`, with its partial match count in `n_links`."""
    weight = f"greatest(1, bigint(size(embedding)) * {block_size} / {_VALUES_PER_TASK})"
    tiles = tile_groups(
        members.select("group", "node", "settled", "embedding", "excuses"),
        block_size,
        weight,
    )
    return tiles.map(
        "node bigint, root bigint, n_links bigint", partial(_compare_tile, threshold)
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    tile, low_block, high_block = (
        tile.sort_by("block"),
        tile["low"][0].as_py(),
        tile["high"][0].as_py(),
    )
    n_left = np.count_nonzero(tile["block"].to_numpy() == low_block)
    points = normalize_rows(lists_to_matrix(tile["embedding"]))
    excuses = tile["excuses"].combine_chunks()
    points_f32 = points.astype(np.float32)

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for chunk in row_slices(n_left, len(tile)):
        right_start = chunk.start if low_block == high_block else n_left
        candidates = (
            points_f32[:n_left][chunk] @ points_f32[right_start:].T
            >= threshold - COSINE_EPSILON
        )
        if low_block == high_block:
            candidates[:, : len(candidates)] = np.triu(
                candidates[:, : len(candidates)], 1
            )
        left = np.flatnonzero(candidates.any(axis=1))
        right = np.flatnonzero(candidates.any(axis=0))
        candidates = candidates[left][:, right]
        left = left + chunk.start
        right = right + right_start
        matches = (
            candidates
            & (points[left] @ points[right].T >= threshold)
            & ~_pairwise_overlap(excuses.take(left), excuses.take(right))
        )
        n_links[left] += matches.sum(axis=1)
        n_links[right] += matches.sum(axis=0)
        left_idx, right_idx = np.nonzero(matches & (roots[left, None] != roots[right]))
        roots = merge_roots(roots, left[left_idx], right[right_idx])
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _pairwise_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix indicating whether each list in `left` shares an element with each list in `right`."""
    common = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )
    indicators = []
    for lists in (left, right):
        columns = pc.index_in(lists.flatten(), common).fill_null(len(common)).to_numpy()
        indicators.append(np.zeros((len(lists), len(common) + 1), np.float32))
        indicators[-1][pc.list_parent_indices(lists).to_numpy(), columns] = 1
    return indicators[0][:, :-1] @ indicators[1][:, :-1].T > 0
