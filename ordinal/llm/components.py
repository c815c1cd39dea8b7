"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.plans.pieces import pieces
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import LoopStages

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given `node`, `root` edges, return each node with its component's smallest node as `root`. Roots are omitted.

    Two steps alternate until the graph is a star forest: local contraction, which partitions edges by node and
    contracts them into stars, and pointer jumping, which replaces each node's parent with its grandparent. Rows are
    never grouped by root, so a giant component does not cause skew. Put the high-degree endpoint of an edge in `root`.
    """
    stages = LoopStages()
    forest = stages.materialize(_contract_edges(edges.select("node", "root")))
    while not _is_star_forest(forest):
        parents = (
            forest.groupBy("node")
            .agg(*named_columns(above="min(root)"))
            .withColumnRenamed("node", "root")
        )
        shortcuts = lookup_join(forest, parents, ["root"], "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        forest = stages.materialize(_contract_edges(shortcuts))
    return forest


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = merge_roots(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each element's root after a union-find merge of every pair in `left` and `right`."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    max_rows = rows_per_task(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((2, 0), np.int64)
        for chunk in pieces(batches, max_rows):
            pairs = np.hstack(
                [carryover, [column.to_numpy() for column in chunk.columns]]
            )
            star_edges = np.stack(to_star_edges(*pairs))
            # The last node may have more edges in the next chunk, so carry its result over.
            is_last_node = star_edges[0] == pairs[0, -1]
            carryover = star_edges[:, is_last_node]
            yield pa.record_batch(
                list(star_edges[:, ~is_last_node]), names=["node", "root"]
            )
        yield pa.record_batch(list(carryover), names=["node", "root"])

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and no parent has a parent of its own."""
    roles = forest.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    return (
        roles.groupBy("node")
        .agg(*named_columns(roles="sum(is_leaf) + max(1 - is_leaf)"))
        .where("roles > 1")
        .count()
        == 0
    )
