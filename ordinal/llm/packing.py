"""Pack documents into fixed-capacity training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size. Each group is packed with best-fit decreasing and emits its
nearly full bins. Underfull bins are passed up a merge tree, where they become the items of the next best-fit level.
Packing uses only the lengths; token ids are shuffled once, when they are joined with their placements.
"""

from __future__ import annotations

import codecs
import json
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cached_property
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from ordinal.functions.sql import named_columns
from ordinal.llm.batches import map_slices, unique_column_name
from ordinal.llm.text import binary_array, counts_to_bounds, parent_indices, ranges
from ordinal.llm.word_cache import SLICE_BYTES, WordCache
from ordinal.plans.staging import materialize, materialize_with

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, group bigint, residual bigint"
)
_FAN_IN = 16

# Byte-level tokenizer alphabet: visible bytes map to themselves, the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split only the documents that are longer than `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32 values. Every piece except a document's first is full. A null or empty text yields
    only the EOS token, special-token strings are encoded as ordinary text, and rows with a duplicate or null id are
    treated as separate documents. Texts are never truncated and need about 30 times their size in task memory.
    Empty input returns no rows, and extra columns are ignored.
    """
    tokenizer = _SerializableTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode = (
        WordCache(tokenizer.encode_pre_tokens).encode
        if tokenizer.splits_by_pattern
        else tokenizer.encode
    )

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array):
        token_lists = encode(texts)
        bounds = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.flatten().to_numpy(), bounds[1:], eos_id
        ).astype("<u4")
        doc_lengths = np.diff(bounds).astype(np.int64) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = parent_indices(counts_to_bounds(n_pieces))
        piece_idx = ranges(np.zeros_like(doc_lengths), n_pieces)
        stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        serialized_ids = binary_array(
            token_ids.view(np.uint8), counts_to_bounds(4 * (stop - start))
        )
        return doc_ids.take(doc_idx), piece_idx, start, stop - start, serialized_ids

    return map_slices(
        docs.select("text", "doc_id"), _PIECE_SCHEMA, tokenize_and_split, SLICE_BYTES
    )


def pack_best_fit(
    items: DataFrame,
    capacity: int = 1024,
    fill_threshold: float = 0.99,
    group_size: int = 50_000,
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset` that is contiguous from 0 in each sequence.

    Duplicate rows are separate items, and ties are broken by input order. Items whose length is null, negative or
    greater than `capacity` get nulls. A bin is finalized once its fill ratio reaches `fill_threshold`.
    Empty input returns no rows. Existing `sequence_id` and `offset` columns are replaced.
    """
    item_col = unique_column_name(items, "item")
    items_with_id = items.drop("sequence_id", "offset").withColumn(
        item_col, monotonically_increasing_id()
    )
    has_valid_length = f"length BETWEEN 0 AND {capacity}"
    items = materialize(items_with_id, compression="zstd")

    n_groups = max(1, ceil(items.where(has_valid_length).count() / group_size))
    group_expr = f"pmod(xxhash64({item_col}), {n_groups}) AS group"
    item_lengths = items.where(has_valid_length).selectExpr(
        f"{item_col} AS item", "bigint(length) AS length", group_expr, "0L AS part"
    )
    placements = _place(
        item_lengths, n_groups, capacity, ceil(fill_threshold * capacity), group_size
    )
    return items.join(
        placements.toDF(item_col, "sequence_id", "offset"), item_col, "left"
    ).drop(item_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its `ids`, `length`, `doc_ids` and their `offsets`."""
    sorted_parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*named_columns(length="sum(length)", parts=sorted_parts_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return item bins, item offsets and bin loads."""
    bins, offsets, bin_loads = [], [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for length in lengths:
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id = len(bin_loads)
            bin_loads.append(0)
        else:
            bin_id = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        free_size = capacity - bin_loads[bin_id]
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return bins, offsets, bin_loads


def _place(
    item_lengths: DataFrame,
    n_groups: int,
    capacity: int,
    min_load: int,
    group_size: int,
) -> DataFrame:
    """Return each item's final bin and offset. A bin is identified by the id of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets, bin_loads = map(
            np.array, best_fit(group["length"].to_numpy().tolist(), capacity)
        )
        first_item_idx = np.unique(bins, return_index=True)[1]
        residual = np.zeros(len(bins), np.int64)
        residual[first_item_idx] = bin_loads * (bin_loads < min_load)
        columns = [
            group["item"],
            group["item"].take(first_item_idx[bins]),
            offsets,
            group["group"],
            residual,
        ]
        return pa.table(columns, names=["item", "bin", "offset", "group", "residual"])

    placements = item_lengths.groupBy("group", "part").applyInArrow(
        pack_group, _PLACEMENT_SCHEMA
    )
    if n_groups == 1:
        return placements.select("item", "bin", "offset")

    placements, metrics = materialize_with(
        placements, n_residuals="count_if(residual > 0)"
    )
    # All underfull bins move to the parent group, which is split into parts if it would exceed `group_size`.
    n_parts = max(
        1, ceil(metrics["n_residuals"] * min(1, _FAN_IN / n_groups) / group_size)
    )
    parent_cols = named_columns(
        group=f"group div {_FAN_IN}",
        part=f"pmod(xxhash64(item, {n_groups}), {n_parts})",
    )
    residuals = placements.where("residual > 0").select(
        "item", *named_columns(length="residual"), *parent_cols
    )
    merged_bins = _place(
        residuals, ceil(n_groups / _FAN_IN), capacity, min_load, group_size
    ).toDF("bin", "parent", "shift")
    return placements.join(merged_bins, "bin", "left").selectExpr(
        "item", "coalesce(parent, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


class _SerializableTokenizer:
    """A tokenizer that is serialized as its JSON definition and built lazily on the executors."""

    def __init__(self, definition: str):
        self._definition = definition

    @property
    def splits_by_pattern(self) -> bool:
        """Whether the tokenizer only splits text with the byte-level regex and encodes the resulting pre-tokens."""
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", ()))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_pre_tokens(self, pre_tokens: list[bytes]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            codecs.charmap_decode(pre_token, "strict", _BYTE_ALPHABET)[0]
            for pre_token in pre_tokens
        )
        return [[token.id for token in tokenize(word)] for word in byte_level_words]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
