"""Prefix filtering to prune MinHash false positives, such as pages generated from the same template.

With shingles sorted by ascending frequency, the first shingle shared by two matching sets must appear early in both,
and the later it appears, the smaller the other set must be (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Page-specific shingles sort first, so template shingles fall outside the prefix.
The filter is exact: it never separates two sets that meet the similarity threshold.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.llm.components import connected_components
from ordinal.llm.joins import join_lookup
from ordinal.llm.sketches import ShingleSets
from ordinal.llm.text import parent_indices
from ordinal.plans.sizing import shuffle_partitions
from ordinal.plans.staging import materialize

_PREFIX_SCHEMA = (
    "shingle bigint, node bigint, root bigint, size bigint, max_partner bigint"
)


def assign_candidate_groups(
    nodes: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign a group id, `neighbourhood`, to each `node` that may match a node with a different `root`.

    Nodes that may match get the same id. Each node needs a `text` and a bounded-size `block` that co-locates similar
    nodes. Shingle counts are pre-aggregated per block, so mostly node-specific shingles are shuffled.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes = ShingleSets.of(
            block["text"].combine_chunks(), shingle_words
        ).hashes.view(np.int64)
        shingles, counts = np.unique(hashes, return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "shingle": shingles,
                "n": counts,
            }
        )

    def compute_block_prefixes(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        return _compute_prefixes(
            block,
            ShingleSets.of(block["text"].combine_chunks(), shingle_words),
            shared_shingles,
            threshold,
        )

    blocks = nodes.repartition(shuffle_partitions(nodes.sparkSession), "block").groupBy(
        "block"
    )
    counts = materialize(
        blocks.applyInArrow(count_shingles, "block bigint, shingle bigint, n bigint")
    )
    shared_shingles = join_lookup(
        counts.drop("n"),
        counts.groupBy("shingle").agg(*named_columns(n="sum(n)")).where("n > 1"),
        ["shingle"],
    )
    prefixes = materialize(
        blocks.cogroup(shared_shingles.groupBy("block")).applyInArrow(
            compute_block_prefixes, _PREFIX_SCHEMA
        )
    )

    def filter_cross_component(entries: DataFrame, **aggregates: str) -> DataFrame:
        shingle_stats = entries.groupBy("shingle").agg(
            *named_columns(is_mixed="min(root) < max(root)", **aggregates)
        )
        return join_lookup(
            entries, shingle_stats.where("is_mixed").drop("is_mixed"), ["shingle"]
        )

    size_compatible = filter_cross_component(
        prefixes, least="min(size)", most="max(max_partner)"
    )
    size_compatible = size_compatible.where(
        "least <= max_partner AND size <= most"
    ).select("shingle", "node", "root")
    candidates = materialize(
        filter_cross_component(size_compatible, first="min(root)")
        .select("node", "root", "first")
        .distinct()
    )
    edges = (
        candidates.where("root != first")
        .selectExpr("root AS node", "first AS root")
        .distinct()
    )
    merged_roots = connected_components(edges).toDF("root", "above")
    labeled_nodes = join_lookup(
        candidates.select("node", "root").distinct(), merged_roots, ["root"], "left"
    )
    return labeled_nodes.selectExpr("node", "coalesce(above, root) AS neighbourhood")


def _compute_prefixes(
    block: pa.Table, sets: ShingleSets, shared_shingles: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the shingles that could be the first one shared with a matching set, each with that set's maximum size."""
    hashes = sets.hashes.view(np.int64)
    set_idx = parent_indices(sets.bounds)
    counts = (
        shared_shingles["n"]
        .take(pc.index_in(hashes, shared_shingles["shingle"].combine_chunks()))
        .fill_null(1)
        .to_numpy()
    )
    # The sort is stable, so shingles with equal frequency stay in hash order.
    order = np.lexsort((counts, set_idx))
    n_remaining = sets.bounds[set_idx + 1] - np.arange(len(set_idx))
    set_sizes = sets.sizes[set_idx]
    numerator, denominator = threshold.as_integer_ratio()
    prefix_idx = np.flatnonzero(
        (denominator * n_remaining >= numerator * set_sizes) & (counts[order] > 1)
    )
    columns = {"shingle": hashes[order[prefix_idx]]} | {
        name: block[name].take(set_idx[prefix_idx]) for name in ("node", "root")
    }
    max_partner_sizes = (
        n_remaining[prefix_idx] * (numerator + denominator) // numerator
        - set_sizes[prefix_idx]
    )
    return pa.table(
        columns | {"size": set_sizes[prefix_idx], "max_partner": max_partner_sizes}
    )
