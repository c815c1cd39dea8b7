"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on the full shingle sets.

Documents with identical shingle sets are collapsed into one node up front. Nodes that share an LSH bucket are
candidates. Odd sketches filter out most false positives before any text is shuffled, and the remaining pairs are
verified exactly. A bucket's pairs are never enumerated. They are resolved in three steps that together cover them all:

1. Compare each node with the first node of each of its buckets and, in large buckets, also with the node that has the
   fewest shingles. This connects almost every duplicate group in time linear in its size.
2. Split buckets that still have many unresolved nodes, such as pages generated from one template, using an exact
   filter on their rarest shingles; see `prefix_filter`.
3. In buckets that still span multiple components, compare every node outside the largest component with all other
   nodes in bounded-size tiles. Each pair is compared only in the first band it shares, and a tile emits at most as
   many edges as it has nodes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from ordinal.functions.sql import named_columns
from ordinal.llm.batches import map_slices, unique_column_name
from ordinal.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from ordinal.llm.joins import DOCUMENT_KEY, join_lookup
from ordinal.llm.prefix_filter import assign_candidate_groups
from ordinal.llm.sketches import (
    ShingleSets,
    band_keys,
    choose_band_shape,
    max_differing_bits,
    odd_sketches,
)
from ordinal.llm.text import lists_to_matrix, matrix_rows
from ordinal.llm.tiles import split_tile_sides, tile_groups
from ordinal.plans.skew import lookup_join, plan_lookup_salting
from ordinal.plans.staging import materialize, materialize_with

_SET = ("set_hash", "set_check")
_SUMMARIES = (
    "key bigint, doc_id bigint, n_shingles bigint, set_hash bigint, set_check bigint,"
    " bands array<bigint>, sketch array<bigint>"
)
# Shingles per extra unit of node weight, so that tiles of long texts hold fewer nodes.
_SHINGLES_PER_WEIGHT = 1_000
# A bucket counts as large if its unresolved nodes exceed this fraction of the block size.
_CROWDED_SHARE = 0.125


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`; see `ShingleSets`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component)
    and `kept` (whether `doc_id` equals `component_id`). Null texts and texts without words never match. Rows with the
    same id are treated as separate documents. Documents with a null id match as usual, but `component_id` is null only
    if every id in the component is null. Texts are never truncated and need about 30 times their size in task memory.
    Empty input returns no rows, and extra columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, _SimilarityKernels(shingle_words, threshold), block_size
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "doc_id <=> coalesce(first_id, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, the one with the smallest id, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    duplicates = _assign_duplicate_groups(
        docs, _SimilarityKernels(shingle_words, threshold), block_size
    ).where("first_key IS NOT NULL")
    keep_flags = (
        duplicates.groupBy("key")
        .agg(expr("max(key = first_key)"))
        .toDF(key_col, keep_col)
    )
    flagged = join_lookup(
        docs.withColumn(key_col, expr(DOCUMENT_KEY)), keep_flags, [key_col], "left"
    )
    return (
        flagged.where(f"{keep_col} IS NULL")
        .union(flagged.where(keep_col).dropDuplicates([key_col]))
        .drop(key_col, keep_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, kernels: _SimilarityKernels, block_size: int
) -> DataFrame:
    """Return document summaries with the `first_id` and `first_key` of their duplicate group, or nulls if unique."""
    texts = docs.selectExpr("text", f"{DOCUMENT_KEY} AS key", "doc_id")
    summaries = materialize(map_slices(texts, _SUMMARIES, kernels.summarize))
    nodes = materialize(
        summaries.where("n_shingles > 0")
        .groupBy(*_SET, "n_shingles")
        .agg(
            *named_columns(
                first="min(struct(doc_id IS NULL AS nameless, doc_id, key))",
                n_copies="count(1)",
                bands="any_value(bands)",
                sketch="any_value(sketch)",
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_components(nodes, texts.drop("doc_id"), kernels, block_size)
    labeled_nodes = materialize(
        nodes.join(roots, "node", "left").selectExpr(
            *_SET, "first", "n_copies", "coalesce(root, node) AS root"
        )
    )
    duplicate_groups = (
        labeled_nodes.groupBy("root")
        .agg(*named_columns(first="min(first)", size="sum(n_copies)"))
        .where("size > 1")
        .selectExpr("root", "first.doc_id AS first_id", "first.key AS first_key")
    )
    grouped_sets = join_lookup(
        labeled_nodes.select(*_SET, "root"), duplicate_groups, ["root"]
    ).drop("root")
    return join_lookup(summaries.drop("bands", "sketch"), grouped_sets, _SET, "left")


def _find_components(
    nodes: DataFrame, texts: DataFrame, kernels: _SimilarityKernels, block_size: int
) -> DataFrame:
    """Compute the connected components of the graph of verified near-duplicate pairs."""
    banded = nodes.selectExpr("explode(bands) AS group", "node", "n_shingles")
    # Among pages generated from one template, the smallest is the most similar to all the others.
    smallest_expr = "min_by(node, shiftleft(n_shingles, 32) + hash(node))"
    pivot_aggs = named_columns(
        first="min(node)",
        smallest=f"if(count(1) > {_CROWDED_SHARE * block_size}, {smallest_expr}, NULL)",
    )
    shared_buckets = (
        banded.groupBy("group")
        .agg(*pivot_aggs, *named_columns(size="count(1)"))
        .where("size > 1")
    )
    members = materialize(
        join_lookup(banded.drop("n_shingles"), shared_buckets.drop("size"), ["group"])
    )
    pivot_pairs = (
        members.where("node != first")
        .selectExpr("node", "stack(2, first, smallest) AS root")
        .where("node != root")
    )

    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    candidates = materialize(
        candidates.selectExpr(
            "node", "first.key AS key", "n_shingles", "sketch", "bands"
        )
    )
    texts = join_lookup(texts, candidates.select("key", "node"), ["key"])
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))
    sketches = candidates.select("node", "sketch")
    salting_plan = plan_lookup_salting(pivot_pairs, ["root"])

    def join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
        return salting_plan.join(
            pairs.join(lookup, "node"), lookup.toDF("root", "other")
        )

    hamming_expr = "aggregate(zip_with(sketch, other, (a, b) -> bit_count(a ^ b)), 0, (n, more) -> n + more)"
    pairs = (
        join_both_sides(pivot_pairs.distinct(), sketches)
        .where(f"{hamming_expr} <= {kernels.max_bits}")
        .select("node", "root")
    )
    pairs = join_both_sides(pairs, texts).select("text", "other", "node", "root")
    roots = connected_components(map_slices(pairs, EDGE_SCHEMA, kernels.confirm_pairs))

    is_large_bucket = f"n_open > {_CROWDED_SHARE * block_size}"
    unresolved, metrics = materialize_with(
        _find_unresolved_members(members, roots),
        n_rows="count(1)",
        crowds=f"count_if({is_large_bucket})",
    )
    if not metrics["n_rows"]:
        return roots
    if metrics["crowds"]:
        candidate_texts = candidates.select("node", "n_shingles").join(texts, "node")
        sub_buckets = _split_buckets(
            unresolved.where(is_large_bucket), candidate_texts, kernels, block_size
        )
        unresolved = unresolved.where(f"NOT {is_large_bucket}").unionByName(sub_buckets)

    earlier_bands_expr = (
        "slice(bands, 1, int(array_position(bands, band_key)) - 1) AS earlier_bands"
    )
    unresolved = unresolved.join(candidates, "node")
    unresolved = materialize(
        unresolved.selectExpr(
            "group",
            "node",
            "root",
            "settled",
            "n_shingles",
            "sketch",
            earlier_bands_expr,
        )
    )
    tiles = tile_groups(
        unresolved, block_size, f"1 + n_shingles div {_SHINGLES_PER_WEIGHT}"
    )
    sketch_matches = materialize(tiles.map(tiles.rows.schema, kernels.screen_tile))
    edges = replace(tiles, rows=lookup_join(sketch_matches, texts, ["node"])).map(
        EDGE_SCHEMA, kernels.confirm_tile
    )
    edges, metrics = materialize_with(edges.distinct(), n_rows="count(1)")
    return connected_components(roots.union(edges)) if metrics["n_rows"] else roots


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. `settled` flags the largest component; `n_open` counts the rest."""
    with_roots = members.join(roots, "node", "left")
    labeled_members = materialize(
        with_roots.selectExpr("group", "node", "coalesce(root, node) AS root")
    )
    # Skip two-node buckets, since their only pair has already been compared.
    unresolved_buckets = (
        labeled_members.groupBy("group", "root")
        .agg(*named_columns(n="count(1)"))
        .groupBy("group")
        .agg(
            *named_columns(
                main="max_by(root, n)", n_members="sum(n)", n_open="sum(n) - max(n)"
            )
        )
        .where("n_open > 0 AND n_members > 2")
    )
    extra_cols = named_columns(settled="root = main", band_key="group")
    return (
        join_lookup(labeled_members, unresolved_buckets, ["group"])
        .select("*", *extra_cols)
        .drop("main")
    )


def _split_buckets(
    members: DataFrame, texts: DataFrame, kernels: _SimilarityKernels, block_size: int
) -> DataFrame:
    """Split each bucket by prefix-filter candidate group, dropping members that cannot match another component."""
    largest_buckets = members.groupBy("node", "root").agg(
        *named_columns(home="max(struct(n_members, group))")
    )
    n_blocks_expr = (
        f"ceil(home.n_members * n_shingles / {block_size * _SHINGLES_PER_WEIGHT})"
    )
    block_expr = f"xxhash64(home.group, pmod(xxhash64(node), {n_blocks_expr})) AS block"
    nodes = materialize(
        largest_buckets.join(texts, "node").selectExpr(
            "node", "root", "text", block_expr
        ),
        compression="zstd",
    )
    grouped_members = members.join(
        assign_candidate_groups(nodes, kernels.shingle_words, kernels.ratio), "node"
    )
    return grouped_members.withColumn("group", xxhash64("group", "neighbourhood")).drop(
        "neighbourhood"
    )


@dataclass(frozen=True)
class _SimilarityKernels:
    """Arrow kernels that compute text signatures and compare candidate pairs."""

    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        choose_band_shape(self.threshold)

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def max_bits(self) -> int:
        return max_differing_bits(self.threshold)

    def summarize(self, texts: pa.Array, keys: pa.Array, doc_ids: pa.Array):
        sets = ShingleSets.of(texts, self.shingle_words)
        digests = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(sets[k]) for k in range(len(sets))),
            np.int64,
        )
        signatures = sets.min_hashes()
        bands = band_keys(signatures, *choose_band_shape(self.threshold))
        sketches = odd_sketches(signatures)
        return (
            keys,
            doc_ids,
            sets.sizes,
            digests[::2],
            digests[1::2],
            matrix_rows(bands),
            matrix_rows(sketches),
        )

    def confirm_pairs(
        self, texts: pa.Array, other_texts: pa.Array, nodes: pa.Array, roots: pa.Array
    ):
        left, right = (
            ShingleSets.of(side, self.shingle_words) for side in (texts, other_texts)
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(left[k], right[k], assume_unique=True))
                for k in range(len(left))
            ]
        )
        is_match = self._reaches(intersection_sizes, left.sizes + right.sizes)
        return nodes.filter(is_match), roots.filter(is_match)

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Keep the rows whose sketch is within `max_bits` Hamming distance of a row from another component."""
        left, right, is_candidate = self._near(tile)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def confirm_tile(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return a minimal set of edges that connects the same components."""
        left, right, is_candidate = self._near(tile)
        sets = ShingleSets.of(tile["text"].combine_chunks(), self.shingle_words)
        roots = tile["root"].to_numpy()
        is_match = self._reaches(
            sets.intersection_sizes(left, right),
            sets.sizes[left, None] + sets.sizes[right],
        )
        left_idx, right_idx = np.nonzero(is_candidate & is_match)
        return pa.table(
            list(to_star_edges(roots[left[left_idx]], roots[right[right_idx]])),
            names=["node", "root"],
        )

    def _near(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = split_tile_sides(tile)
        for keys in [
            tile["root"].to_numpy(),
            *lists_to_matrix(tile["earlier_bands"]).T,
        ]:
            pair_mask &= keys[left, None] != keys[right]
        hamming_distances = np.zeros(pair_mask.shape, np.uint16)
        for word in (
            lists_to_matrix(tile["sketch"]).view(np.uint64).T if pair_mask.any() else ()
        ):
            hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
        return left, right, pair_mask & (hamming_distances <= self.max_bits)

    def _reaches(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, so that pairs exactly at the threshold match."""
        return self.ratio.denominator * intersection_sizes >= self.ratio.numerator * (
            size_sums - intersection_sizes
        )
