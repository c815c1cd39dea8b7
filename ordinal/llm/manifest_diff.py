"""Compute the row-level diff between two versions of a dataset using only their manifests.

The Merkle trees are first compared near the top of their tier-0 blocks. Only the leaves of blocks that differ are
shuffled, so appends and updates are cheap. Inserting or deleting a row shifts all later blocks in its shard, so their
leaves have to be compared individually, and the unchanged ones cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns, quote
from ordinal.llm.joins import join_lookup, group_key
from ordinal.llm.manifest import Manifest

# Hash collisions are harmless: colliding blocks are just compared together, in both versions.
_BLOCK_KEY = f"{group_key(['shard', 'block'])} AS block_key"


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return one row per changed `key`, with its `change` type and the number of rows removed and added.

    `change` is `added` if `n_lost` is 0, `removed` if `n_gained` is 0, and `altered` otherwise. Duplicate rows are
    counted, and null is treated as a regular key. Either manifest may be empty. Both must have the same layout.
    """
    if before.layout != after.layout:
        raise ValueError(
            f"trees of different layouts cannot be compared: {before.layout} and {after.layout}"
        )
    nodes = _select_covering_nodes(before, -1).union(_select_covering_nodes(after, 1))
    changed_blocks = _multiset_diff(nodes).select("block_key").distinct()
    leaves = join_lookup(
        _select_leaves(before, -1).union(_select_leaves(after, 1)),
        changed_blocks,
        ["block_key"],
    )

    count_aggs = named_columns(
        n_lost="sum(greatest(-surplus, 0))", n_gained="sum(greatest(surplus, 0))"
    )
    change_expr = "CASE WHEN n_lost = 0 THEN 'added' WHEN n_gained = 0 THEN 'removed' ELSE 'altered' END AS change"
    counts_by_key = (
        _multiset_diff(leaves.drop("block_key")).groupBy("key").agg(*count_aggs)
    )
    return counts_by_key.selectExpr("key", change_expr, "n_lost", "n_gained")


def _select_covering_nodes(manifest: Manifest, sign: int) -> DataFrame:
    """Select the top nodes of each tier-0 block, whose digests together cover all of its leaves."""
    nodes = manifest.shard_log.where(
        f"tier = 0 AND (level = {manifest.layout.block_levels - 1} OR is_root)"
    )
    return nodes.selectExpr(
        _BLOCK_KEY, "shard", "position", "level", "digest", f"{sign} AS sign"
    )


def _select_leaves(manifest: Manifest, sign: int) -> DataFrame:
    key_col = quote(manifest.leaves.schema["entry"].dataType.names[0])
    leaves = manifest.leaves.selectExpr(
        "*", f"number div {manifest.layout.block_size} AS block"
    )
    return leaves.selectExpr(
        _BLOCK_KEY, f"entry.{key_col} AS key", "shard", "digest", f"{sign} AS sign"
    )


def _multiset_diff(df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between versions, with `surplus` as after minus before."""
    return (
        df.groupBy(*df.drop("sign").columns)
        .agg(*named_columns(surplus="sum(sign)"))
        .where("surplus != 0")
    )
