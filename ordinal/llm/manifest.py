"""A Merkle manifest: a root digest that commits to a whole dataset, with a short inclusion proof for each row.

Each shard, such as a language, has a tree over its rows, and a top tree combines the shards' subroots. Trees are stored
as postorder logs; see the `postorder` module. Each task builds aligned blocks of a few hundred nodes, whose roots are
the input of the next tier, so shard sizes can be arbitrarily skewed. Only digests are shuffled, and the proof suffix
shared by a block's leaves is shuffled once per block.

Digests are SHA-256 in lowercase hex, and a parent digest is the hash of its children's concatenated hex strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from ordinal.functions.sql import constant_array, named_columns, quote, quote_all
from ordinal.llm.postorder import TreeLayout
from ordinal.llm.text import list_array
from ordinal.operators.aggregates import Position, Total
from ordinal.operators.scan import scan
from ordinal.plans.sizing import shuffle_partitions
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize, materialize_with

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<left: string, right: string>>"
_LOG_SCHEMA = "shard string, n_leaves bigint, tier int, block bigint, position bigint, level int, is_root boolean, digest string"
_TABLE_NAMES = ("leaves", "subroots", "shard_log", "top_log")


@dataclass(frozen=True)
class Manifest:
    """`leaves` and `subroots` map entries to leaf indices, and the logs store every node. `root` is None if empty."""

    layout: TreeLayout
    n_tiers: int
    n_top_tiers: int
    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    shard_log: DataFrame
    top_log: DataFrame

    def proofs(self, where: str | Column | None = None) -> DataFrame:
        """Return the stored columns plus `leaf`, `subroot`, `root` and `proof` for all rows, or those matching `where`.

        A proof has one step per level up to the root, holding the `left` and `right` sibling digests.
        """
        is_filtered = where is not None
        leaves = self.leaves
        if is_filtered:
            leaves = (
                leaves.selectExpr("entry.*", "struct(*) AS `the leaf`")
                .where(where)
                .select("`the leaf`.*")
            )
        subroot_proofs = self._prove(
            self.subroots, self.top_log, range(self.n_top_tiers), None, False
        )
        subroot_proofs = materialize(subroot_proofs.select("entry.*", "proof"))
        leaf_proofs = self._prove(
            leaves, self.shard_log, range(self.n_tiers), subroot_proofs, is_filtered
        )
        proof_cols = {
            "leaf": "digest",
            "subroot": "subroot",
            "root": lit(self.root).cast("string"),
            "proof": "proof",
        }
        entry_cols = [
            name
            for name in leaf_proofs.schema["entry"].dataType.names
            if name.lower() not in proof_cols
        ]
        return leaf_proofs.select(
            *(f"entry.{name}" for name in quote_all(entry_cols)), *proof_cols.values()
        ).toDF(*entry_cols, *proof_cols)

    def write(self, output: str) -> None:
        """Write the manifest as Parquet tables under `output`, which must not contain one. `head` is written last."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{output}/{name}")
        metadata = [
            (
                self.layout.arity,
                self.layout.block_levels,
                self.n_tiers,
                self.n_top_tiers,
                self.root,
            )
        ]
        schema = (
            "arity int, block_levels int, n_tiers int, n_top_tiers int, root string"
        )
        self.leaves.sparkSession.createDataFrame(metadata, schema).coalesce(
            1
        ).write.parquet(f"{output}/head")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        arity, block_levels, *metadata = spark.read.parquet(f"{path}/head").first()
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLE_NAMES)
        return cls(TreeLayout(arity, block_levels), *metadata, *tables)

    def _prove(
        self,
        nodes: DataFrame,
        log: DataFrame,
        tiers: range,
        subroot_proofs: DataFrame | None,
        is_filtered: bool,
    ) -> DataFrame:
        """Add `proof` and `subroot` to `nodes`, which are bottom-level nodes of the first tier in `tiers`."""
        layout, tier = self.layout, tiers[0]
        nodes = nodes.withColumn("block", F.expr(f"number div {layout.block_size}"))
        blocks = nodes.selectExpr("shard", "n_leaves", "block AS number").distinct()
        segments = log.where(f"tier = {tier}").select(
            "shard", "block", "position", "digest"
        )
        if is_filtered:
            join_condition = F.expr("shard <=> needed_shard AND block = number")
            segments = segments.join(
                blocks.withColumnRenamed("shard", "needed_shard"),
                join_condition,
                "semi",
            )

        # Each block gets its log segment plus one row with the proof of the block's root, unless that is the global root.
        has_next_tier = f"n_leaves > {layout.block_size ** (tier + 1)}"
        block_inputs = [
            segments.selectExpr(
                "*", f"CAST(NULL AS {_PROOF_TYPE}) AS proof", "string(NULL) AS subroot"
            )
        ]
        if len(tiers) > 1:
            next_tier_proofs = self._prove(
                blocks.where(has_next_tier), log, tiers[1:], subroot_proofs, is_filtered
            )
            block_inputs.append(
                next_tier_proofs.selectExpr(
                    "shard", "number", "NULL", "NULL", "proof", "subroot"
                )
            )
        if subroot_proofs is not None:
            last_tier_proofs = subroot_proofs.where(
                f"n_leaves > {layout.block_size**tier if tier else 0} AND NOT {has_next_tier}"
            )
            block_inputs.append(
                last_tier_proofs.selectExpr(
                    "shard", "0L", "NULL", "NULL", "proof", "subroot"
                )
            )

        def extract_block_proofs(target_nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _extract_proofs(layout, tier, target_nodes, block)

        schema = nodes.selectExpr(
            "*", f"CAST(NULL AS {_PROOF_TYPE}) AS proof", "string(NULL) AS subroot"
        ).schema
        return (
            _group_by_block(nodes)
            .cogroup(_group_by_block(reduce(DataFrame.union, block_inputs)))
            .applyInArrow(extract_block_proofs, schema)
        )


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the digest of a row. Each field is encoded as `<byte length>:<text>`, or as `-` if it is null."""
    string_exprs = (f"string({name})" for name in quote_all(fields))
    encoded_fields = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return F.expr(f"sha2(concat({', '.join(encoded_fields)}), 256)")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard: str = "lang",
    key: str = "doc_id",
    keep: Sequence[str] = (),
    layout: TreeLayout = TreeLayout(),
) -> Manifest:
    """Build a manifest over the `fields` of every row. `key` and the `keep` columns are stored with each leaf.

    Within a shard, leaves are sorted by `key`, nulls last, and then by digest, so the root does not depend on row
    order. Shards are sorted bytewise by their string value, nulls first. Each duplicate row gets its own leaf.
    Null and empty fields hash differently. Texts are never truncated; hashing one takes about three times its size
    in memory. Empty input has no root and no proofs. Extra columns are ignored unless listed in `keep`.
    """
    leaves, n_tiers = _index_leaves_by_key(
        _hash_rows(docs, fields, shard, key, keep), layout
    )
    return _finalize_manifest(
        layout, n_tiers, leaves, _build_log(leaves, n_tiers, layout)
    )


def extend_manifest(
    manifest: Manifest,
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard: str = "lang",
) -> Manifest:
    """Add `docs` incrementally, giving the same result as `build_manifest` on all rows without rereading the old ones.

    `fields` and `shard` must match those the manifest was built with. Appending never moves a complete subtree in a
    postorder log, so each shard is rebuilt only from the block containing its smallest new key. With ascending keys,
    that is one existing block per tier. Other keys, including nulls and duplicates, are correct but more expensive.
    Either input may be empty. The result depends on the original manifest's tables until it is written to a new path.
    """
    layout, (key, *keep) = (
        manifest.layout,
        manifest.leaves.schema["entry"].dataType.names,
    )
    new_rows = materialize(_hash_rows(docs, fields, shard, key, keep))
    rows = manifest.leaves.withColumn("key", col("entry")[key]).unionByName(
        new_rows, allowMissingColumns=True
    )

    # Always rebuild the block containing the last existing leaf, since its path leads to the old subroot.
    n_preceding_expr = (
        "count_if(number IS NOT NULL AND coalesce(key < least_key, key IS NOT NULL))"
    )
    n_kept_expr = f"greatest(0, least({n_preceding_expr}, count(number) - 1)) div {layout.block_size} * {layout.block_size}"
    affected_rows = _join_on_shard(
        rows,
        new_rows.groupBy("shard").agg(*named_columns(least_key="min(key)")),
        "inner",
    )
    rebuild_bounds = materialize(
        affected_rows.groupBy("shard").agg(
            *named_columns(n_kept=n_kept_expr, n_grown="count(1)")
        )
    )
    rows, log = (
        _join_on_shard(table, rebuild_bounds, "left").withColumn(
            "n_leaves", coalesce("n_grown", "n_leaves")
        )
        for table in (rows, manifest.shard_log)
    )

    is_retained = "(n_kept IS NULL OR number < n_kept) IS TRUE"
    rows_to_reindex = rows.where(f"NOT ({is_retained})").select(
        *new_rows.columns, "n_kept"
    )
    new_leaves, n_tiers = _index_leaves_by_key(rows_to_reindex, layout, first="n_kept")
    leaves = rows.where(is_retained).select(new_leaves.columns).union(new_leaves)

    retained_log, reused_roots = _truncate_log(log, manifest.n_tiers, layout)
    new_log = _build_log(new_leaves, n_tiers, layout, reused_roots)
    shard_log = retained_log.select(new_log.columns).union(new_log)
    return _finalize_manifest(layout, max(n_tiers, manifest.n_tiers), leaves, shard_log)


def verify_proofs(proofs: DataFrame, leaf: str | Column = "leaf") -> DataFrame:
    """Add `folded_root`, the root recomputed from the `leaf` digest and `proof`, and `verified`: whether it is `root`.

    A null leaf or proof fails verification. Existing columns with the same names as the output columns are overwritten.
    """
    computed_root = aggregate(
        "proof",
        leaf,
        lambda digest, step: sha2(concat(step.left, digest, step.right), 256),
    )
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )


def _hash_rows(
    docs: DataFrame, fields: Sequence[str], shard: str, key: str, keep: Sequence[str]
) -> DataFrame:
    entry = struct(*quote_all(dict.fromkeys([key, *keep])))
    hashed = docs.select(
        col(quote(shard)).cast("string"), quote(key), leaf_digest(fields), entry
    )
    return hashed.toDF("shard", "key", "digest", "entry")


def _index_leaves_by_key(
    hashed: DataFrame, layout: TreeLayout, first: str = "0"
) -> tuple[DataFrame, int]:
    rows = materialize(hashed.withColumn("row", monotonically_increasing_id()))
    return _index_leaves(rows, ["key", "digest", "row"], layout, first)


def _index_leaves(
    rows: DataFrame, order_by: Sequence[str], layout: TreeLayout, first: str = "0"
) -> tuple[DataFrame, int]:
    """Assign leaf indices within each shard, starting at `first`. Return the leaves and the maximum tier count."""
    leaves = scan(rows, order_by, by=["shard"], place=Position(), n_rows=Total("1"))
    leaves = leaves.select(
        "shard",
        *named_columns(n_leaves=f"{first} + n_rows", number=f"{first} + place"),
        "digest",
        "entry",
    )
    leaves, stats = materialize_with(leaves, n_leaves="coalesce(max(n_leaves), 0)")
    return leaves, layout.n_tiers(stats["n_leaves"])


def _build_log(
    leaves: DataFrame,
    n_tiers: int,
    layout: TreeLayout,
    reused_roots: DataFrame | None = None,
) -> DataFrame:
    """Build the postorder log. `reused_roots` holds, by `tier`, existing subtree roots in the same block as new nodes."""
    nodes, tier_logs = leaves.drop("entry"), []
    for tier in range(n_tiers):
        if reused_roots is not None:
            nodes = nodes.union(
                reused_roots.where(f"tier = {tier}").select(nodes.columns)
            )
        blocks = _group_by_block(
            nodes.selectExpr(
                "*", f"{tier} AS tier", f"number div {layout.block_size} AS block"
            )
        )
        tier_nodes = materialize(
            blocks.applyInArrow(lambda block: _build_block(layout, block), _LOG_SCHEMA)
        )
        is_next_tier_input = (
            f"level = {(tier + 1) * layout.block_levels} AND NOT is_root"
        )
        tier_logs.append(tier_nodes.where(f"NOT ({is_next_tier_input})"))
        nodes = tier_nodes.where(is_next_tier_input).selectExpr(
            "shard", "n_leaves", "block AS number", "digest"
        )
    return reduce(DataFrame.union, tier_logs)


def _finalize_manifest(
    layout: TreeLayout, n_tiers: int, leaves: DataFrame, shard_log: DataFrame
) -> Manifest:
    columns = named_columns(
        entry="struct(shard, n_leaves, digest AS subroot)",
        is_named="shard IS NOT NULL",
        name="shard",
    )
    subroots = materialize(shard_log.where("is_root").select("digest", *columns))
    subroots, n_top_tiers = _index_leaves(
        subroots.withColumn("shard", lit("")), ["is_named", "name"], layout
    )
    top_log = _build_log(subroots, n_top_tiers, layout)
    root = top_log.where("is_root").first()
    return Manifest(
        layout,
        n_tiers,
        n_top_tiers,
        root and root.digest,
        leaves,
        subroots,
        shard_log,
        top_log,
    )


def _join_on_shard(rows: DataFrame, shards: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe join on `shard` against a lookup table with one row per shard."""
    rows, shards = (
        df.withColumn("tree", F.expr("coalesce('=' || shard, '')"))
        for df in (rows, shards)
    )
    return lookup_join(rows, shards.drop("shard"), ["tree"], how).drop("tree")


def _truncate_log(
    log: DataFrame, n_tiers: int, layout: TreeLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks covering only the first `n_kept` leaves, and the reusable inputs of each tier's next block."""
    leaves_per_node = constant_array(
        (layout.block_size**tier for tier in range(n_tiers)), "bigint"
    )
    log = log.selectExpr("*", f"n_kept div {leaves_per_node}[tier] AS n_whole")
    boundary_block = f"n_whole div {layout.block_size}"
    index_in_block = (
        "row_number() OVER (PARTITION BY shard, tier ORDER BY position) - 1"
    )
    reused_roots = (
        log.where(
            f"tier > 0 AND block = {boundary_block} AND level = tier * {layout.block_levels}"
        )
        .selectExpr("*", f"block * {layout.block_size} + {index_in_block} AS number")
        .where("number < n_whole")
    )
    return log.where(f"n_kept IS NULL OR block < {boundary_block}"), materialize(
        reused_roots
    )


def _group_by_block(nodes: DataFrame):
    # Fix the partition count: AQE would size tasks by the input digests, not by the much larger output proofs.
    return nodes.repartition(
        shuffle_partitions(nodes.sparkSession), "shard", "block"
    ).groupBy("shard", "block")


def _build_block(layout: TreeLayout, block: pa.Table) -> pa.Table:
    block = block.sort_by("number")
    n_leaves, tier, first = (
        block[name][0].as_py() for name in ("n_leaves", "tier", "number")
    )
    levels, node_indices, digests = zip(
        *layout.append(
            block["digest"].to_pylist(), first, layout.levels(tier, n_leaves)
        )
    )
    levels, node_indices = np.array(levels), np.array(node_indices)
    columns = {
        name: pa.repeat(block[name][0], len(levels))
        for name in ("shard", "n_leaves", "tier", "block")
    }
    columns |= {
        "position": layout.position(n_leaves, levels, node_indices),
        "level": levels.astype(np.int32),
    }
    return pa.table(
        columns
        | {"is_root": levels == layout.height(n_leaves), "digest": list(digests)}
    )


def _extract_proofs(
    layout: TreeLayout, tier: int, target_nodes: pa.Table, block: pa.Table
) -> pa.Table:
    n = target_nodes.num_rows
    if not n:
        return target_nodes.append_column("proof", block["proof"][:0]).append_column(
            "subroot", block["subroot"][:0]
        )
    n_leaves = target_nodes["n_leaves"][0].as_py()
    node_indices = target_nodes["number"].to_numpy()
    segment = block.filter(block["position"].is_valid())
    root_proof = block.filter(block["position"].is_null())
    local_steps = list(
        layout.siblings(segment, n_leaves, node_indices, layout.levels(tier, n_leaves))
    )
    shared_steps = root_proof["proof"].combine_chunks().flatten()

    local_indices = np.arange(n * len(local_steps)).reshape(len(local_steps), n).T
    step_indices = np.hstack(
        [
            local_indices,
            np.tile(local_indices.size + np.arange(len(shared_steps)), (n, 1)),
        ]
    )
    proofs = list_array(
        pa.concat_arrays([*local_steps, shared_steps]).take(step_indices.ravel()),
        step_indices.shape[1] * np.arange(n + 1),
    )
    subroots = (
        pa.repeat(root_proof["subroot"][0], n)
        if root_proof.num_rows
        else pa.nulls(n, pa.string())
    )
    return target_nodes.append_column("proof", proofs).append_column(
        "subroot", subroots
    )
