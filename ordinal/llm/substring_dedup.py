"""Substring deduplication: remove long passages found in earlier documents, using relative Lempel-Ziv parsing.

A document's reference text consists of all documents with a smaller id. That is too large to parse against
directly, so an index first narrows it down to the relevant blocks:

1. Each window of `min_words` words gets an anchor, the minimum hash of the shorter n-grams inside it
   (winnowing, Schleimer et al. 2003). Identical windows have the same anchor and adjacent windows usually do,
   so finding the anchors shared between documents shuffles only about one row per twenty words.
2. Text covered by shared anchors is split into reference blocks, and their windows are indexed.
   For each window, a document receives one earlier block that contains it, no matter how many exist.
3. Each document is greedily factorized against its blocks, word by word. Long factors are the duplicate spans.

Hashes are only used to route blocks: words are always compared before removal. Any earlier block works as well as
the earliest, so duplicates within one slice of a task are matched locally, and only the first occurrence is
shuffled by hash. A passage found in a third of all documents therefore emits one narrow row per slice and window.
Each of those rows is matched to the preceding row's block, so that no single block becomes a hot join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from ordinal.functions.sql import quote_all
from ordinal.llm.batches import add_columns, map_slices, unique_column_name
from ordinal.llm.joins import DOCUMENT_KEY
from ordinal.llm.text import (
    TextBatch,
    WordSpans,
    binary_array,
    counts_to_bounds,
    run_starts,
    deduplicate_lists,
    list_array,
    parent_indices,
    ranges,
)
from ordinal.plans.staging import materialize

_ANCHOR_WORDS = 16
_BLOCK_WINDOWS = 256
_RESULT = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words` (the input word count), `n_removed`, and the removed `spans` as half-open ranges of word positions.
    Matching uses the original text. Each word is removed with its trailing whitespace; the rest is unchanged.

    All rows are returned. A null text stays null and has zero words. Rows with the same id are not deduplicated
    against each other, and a row with a null id is never matched with any other row.
    Each text is parsed whole, whatever its length, using task memory of about 30 times its size plus references.
    Empty input gives empty output. Input columns with the same name as an added column are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    key_col = unique_column_name(docs, "key")
    lookup_col = unique_column_name(docs, "found")
    keyed_df = docs.withColumn(key_col, expr(DOCUMENT_KEY))

    # Both joins select all columns of `keyed_df`, so Spark can shuffle the texts once and read the exchange three times.
    other_cols = struct(
        key_col, *quote_all(name for name in docs.columns if name.lower() != "text")
    )
    candidates_df = (
        keyed_df.join(
            _find_shared_anchors(docs, min_words).toDF(key_col, lookup_col), key_col
        )
        .sortWithinPartitions(key_col)
        .select("text", "doc_id", key_col, lookup_col, other_cols)
        .toDF("text", "doc_id", "key", "anchors", "others")
    )
    references_df = _references(candidates_df, min_words).toDF(key_col, lookup_col)
    remove_factors = partial(_remove_long_factors, min_words)
    return add_columns(
        keyed_df.join(references_df, key_col, "left"),
        _RESULT,
        remove_factors,
        "text",
        lookup_col,
    ).drop(key_col, lookup_col)


def find_long_factors(
    words: np.ndarray,
    reference: np.ndarray,
    seeds: np.ndarray,
    ref_positions: np.ndarray,
    min_words: int,
):
    """Greedily cover `words` with factors of `reference` of at least `min_words` words and return the merged spans.

    `seeds` are the candidate start positions in ascending order, and `ref_positions` their positions in the reference.
    A greedy factor can overlap the start of another match, whose remainder would then look too short. The next
    factor therefore starts at the last seed that extends past the previous factor's end, not at the end itself.
    """
    spans, covered_end, next_seed_idx = [], 0, 0
    while next_seed_idx < len(seeds):
        seed_idx = max(
            next_seed_idx, int(np.searchsorted(seeds, covered_end, "right")) - 1
        )
        start = int(seeds[seed_idx])
        length = _common_prefix_length(
            words[start:], reference[ref_positions[seed_idx] :]
        )
        if length < min_words:
            seeds = np.delete(seeds, seed_idx)
            ref_positions = np.delete(ref_positions, seed_idx)
            continue
        merged_start = spans.pop()[0] if spans and start <= covered_end else start
        covered_end = start + length
        spans.append((merged_start, covered_end))
        next_seed_idx = int(np.searchsorted(seeds, covered_end - min_words, "right"))
    return spans


def _find_shared_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Return, per document key, the anchors that also occur in another document."""

    def extract_anchors(texts: pa.Array, keys: pa.Array):
        _, bounds, anchors = _compute_anchored_windows(
            TextBatch.of(texts).words(), width
        )
        run_start_idx = run_starts(anchors, bounds)
        anchors, bounds = deduplicate_lists(
            anchors[run_start_idx], np.searchsorted(run_start_idx, bounds)
        )
        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        return (
            keys.take(parent_indices(bounds)),
            anchors,
            counts[inverse] > 1,
            first_idx[inverse] == np.arange(len(anchors)),
        )

    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "text", f"{DOCUMENT_KEY} AS key"
    )
    anchors = materialize(
        map_slices(
            texts,
            "key bigint, anchor bigint, shared boolean, first boolean",
            extract_anchors,
        )
    )
    # An anchor repeated within a slice is already known to be shared. One marker row is enough for other slices to see it.
    markers_df = (
        anchors.where("first AND shared")
        .selectExpr("bigint(NULL) AS key", "anchor")
        .distinct()
    )
    cross_slice_df = (
        anchors.where("NOT shared").select("key", "anchor").union(markers_df)
    )
    cross_slice_df = cross_slice_df.withColumn(
        "shared", expr("count(1) OVER (PARTITION BY anchor) > 1 AND key IS NOT NULL")
    )
    return (
        anchors.drop("first")
        .union(cross_slice_df)
        .where("shared")
        .groupBy("key")
        .agg(collect_set("anchor"))
    )


def _references(suspects: DataFrame, width: int) -> DataFrame:
    """Return, per document key, the texts of earlier blocks that together contain all its duplicate windows.

    A block's id is its document key XOR the position of its first word. `suspects` must be sorted within
    partitions, so that a retried task produces the same slices and emits the same rows.
    """

    def index_windows(
        texts: pa.Array, doc_ids: pa.Array, keys: pa.Array, anchors: pa.Array, _
    ):
        blocks = _CandidateBlocks.of(TextBatch.of(texts).words(), anchors, width)
        doc_id = doc_ids.to_numpy()[blocks.doc]
        key = keys.to_numpy()[blocks.doc]
        doc_id_order = np.argsort(doc_id, kind="stable")
        block_idx = np.repeat(doc_id_order, blocks.n_windows[doc_id_order])
        hashes = blocks.words.run_hashes(
            ranges(blocks.first[doc_id_order], blocks.n_windows[doc_id_order]), width
        )
        _, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        earliest_idx = block_idx[first_idx[inverse]]
        is_matched = doc_id[earliest_idx] < doc_id[block_idx]
        later_idx, earlier_idx = np.divmod(
            np.unique((block_idx * len(key) + earliest_idx)[is_matched]),
            max(len(key), 1),
        )

        # A window repeated within one document is looked up only once.
        needs_lookup = ~is_matched & (
            (first_idx[inverse] == np.arange(len(inverse)))
            | (key[block_idx] != key[earliest_idx])
        )
        matched_block_ids = key[earlier_idx] ^ blocks.position[earlier_idx]
        output_idx = np.concatenate([later_idx, block_idx[needs_lookup]])
        window_keys = np.concatenate(
            [key[later_idx] + matched_block_ids, hashes[needs_lookup].view(np.int64)]
        )
        matches = pa.concat_arrays(
            [
                pa.array(matched_block_ids),
                pa.nulls(len(output_idx) - len(matched_block_ids), pa.int64()),
            ]
        )
        return (
            window_keys,
            doc_id[output_idx],
            key[output_idx],
            blocks.position[output_idx],
            matches,
        )

    def extract_blocks(
        texts: pa.Array, _ids: pa.Array, keys: pa.Array, anchors: pa.Array, _
    ):
        batch = TextBatch.of(texts)
        blocks = _CandidateBlocks.of(batch.words(), anchors, width)
        starts = blocks.words.starts[blocks.first]
        sizes = (
            _word_byte_offsets(
                batch,
                blocks.words,
                blocks.doc,
                blocks.first + blocks.n_windows + width - 1,
            )
            - starts
        )
        contents = binary_array(
            batch.data[ranges(starts, sizes)], counts_to_bounds(sizes)
        )
        return keys.to_numpy()[blocks.doc] ^ blocks.position, contents

    window_spec = "PARTITION BY window ORDER BY doc_id, key, position"
    over_ordered = f"OVER ({window_spec})"
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    earlier_block_expr = f"""CASE
        WHEN lag(doc_id) {over_ordered} < doc_id THEN lag(key ^ position) {over_ordered}
        WHEN first(doc_id) {over_cumulative} < doc_id THEN first(key ^ position) {over_cumulative}
    END"""
    required_blocks_df = (
        map_slices(
            suspects,
            "window bigint, doc_id bigint, key bigint, position bigint, match bigint",
            index_windows,
        )
        .selectExpr("key", f"coalesce(match, {earlier_block_expr}) AS block")
        .where("block IS NOT NULL")
        .distinct()
    )
    blocks_df = map_slices(
        suspects, "block bigint, content binary", _skip_duplicate_keys(extract_blocks)
    )
    return (
        required_blocks_df.join(blocks_df, "block")
        .groupBy("key")
        .agg(collect_set("content"))
    )


def _skip_duplicate_keys(kernel):
    """Wrap `kernel` to skip rows with duplicate keys, which are adjacent because the input is sorted."""

    def wrapper(
        texts: pa.Array, doc_ids: pa.Array, keys: pa.Array, *other_columns: pa.Array
    ):
        unique_idx = run_starts(keys.to_numpy(), np.zeros(1, np.int64))
        return kernel(
            *(
                column.take(unique_idx)
                for column in (texts, doc_ids, keys, *other_columns)
            )
        )

    return wrapper


@dataclass(frozen=True)
class _CandidateBlocks:
    """Runs of consecutive windows with shared anchors, located by document and first word index in the batch."""

    words: WordSpans
    doc: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(
        cls, words: WordSpans, shared_anchors: pa.Array, width: int
    ) -> _CandidateBlocks:
        window_starts, bounds, anchors = _compute_anchored_windows(words, width)
        doc_idx = parent_indices(bounds)
        # Salt anchors with the row index so each document only matches its own list, whatever else is in the batch.
        salted_anchors = shared_anchors.flatten().to_numpy() + parent_indices(
            counts_to_bounds(pc.list_value_length(shared_anchors).to_numpy())
        )
        is_shared = np.asarray(pc.is_in(anchors + doc_idx, pa.array(salted_anchors)))
        window_starts = window_starts[is_shared]
        doc_idx = doc_idx[is_shared]
        run_start_idx = run_starts(
            window_starts - np.arange(len(window_starts)),
            np.searchsorted(doc_idx, np.arange(len(shared_anchors))),
        )
        block_starts = ranges(
            run_start_idx,
            -(-np.diff(run_start_idx, append=len(window_starts)) // _BLOCK_WINDOWS),
            _BLOCK_WINDOWS,
        )
        return cls(
            words,
            doc_idx[block_starts],
            window_starts[block_starts],
            np.diff(block_starts, append=len(window_starts)),
        )

    @property
    def position(self) -> np.ndarray:
        return self.first - self.words.bounds[self.doc]


def _compute_anchored_windows(
    words: WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's first word index, the window bounds per text, and each window's anchor."""
    window_starts, bounds = words.runs(width)
    ngram_size = min(_ANCHOR_WORDS, (width + 1) // 2)
    min_hashes = words.run_hashes(
        np.arange(len(words) - ngram_size + 1), ngram_size
    ).view(np.int64)
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return window_starts, bounds, min_hashes[window_starts]


def _remove_long_factors(width: int, texts: pa.Array, references: pa.Array):
    """Factorize each text against its reference blocks and remove the long factors."""
    candidate_idx = np.flatnonzero(references.is_valid())
    factors = list(
        _factorize_texts(
            texts.take(candidate_idx), references.take(candidate_idx), width
        )
    )
    n_spans = np.zeros(len(texts), np.int64)
    n_spans[candidate_idx] = [len(spans) for spans in factors]
    bounds = counts_to_bounds(n_spans)
    start, stop = (
        np.array([span for spans in factors for span in spans], np.int64)
        .reshape(-1, 2)
        .T
    )

    batch = TextBatch.of(texts)
    words = batch.words()
    deduplicated = _remove_spans(batch, words, parent_indices(bounds), start, stop)
    return (
        pc.if_else(texts.is_valid(), deduplicated.view(pa.large_string()), None),
        np.diff(words.bounds),
        np.diff(counts_to_bounds(stop - start)[bounds]),
        list_array(
            pa.StructArray.from_arrays([start, stop], ["start", "stop"]), bounds
        ),
    )


def _factorize_texts(
    texts: pa.Array, references: pa.Array, width: int
) -> Iterator[list[tuple[int, int]]]:
    words = TextBatch.of(
        pa.concat_arrays(
            [part.cast(pa.large_binary()) for part in (texts, references.flatten())]
        )
    ).words()
    window_starts, window_bounds = words.runs(width)
    hashes = words.run_hashes(window_starts, width)
    word_ids = words.spelled().to_arrow().dictionary_encode().indices.to_numpy()
    # Insert a sentinel id between blocks so that no factor crosses a block boundary.
    delimited_ids = np.insert(word_ids, words.bounds[1:], -1)
    delimited_starts = window_starts + parent_indices(window_bounds)
    ref_bounds = window_bounds[
        len(texts) + counts_to_bounds(pc.list_value_length(references).to_numpy())
    ]
    for doc_idx in range(len(texts)):
        doc_hashes = hashes[window_bounds[doc_idx] : window_bounds[doc_idx + 1]]
        # The stable sort makes lookups return the first of identical windows, leaving a factor the most room to extend.
        sorted_idx = ref_bounds[doc_idx] + np.argsort(
            hashes[ref_bounds[doc_idx] : ref_bounds[doc_idx + 1]], kind="stable"
        )
        nearest_idx = sorted_idx.take(
            np.searchsorted(hashes[sorted_idx], doc_hashes), mode="clip"
        )
        seeds = np.flatnonzero(hashes[nearest_idx] == doc_hashes)
        doc_word_ids = word_ids[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
        yield find_long_factors(
            doc_word_ids,
            delimited_ids,
            seeds,
            delimited_starts[nearest_idx[seeds]],
            width,
        )


def _remove_spans(
    batch: TextBatch,
    words: WordSpans,
    doc_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> pa.Array:
    first_byte = words.starts[words.bounds[doc_idx] + start]
    removed_idx = ranges(
        first_byte,
        _word_byte_offsets(batch, words, doc_idx, words.bounds[doc_idx] + stop)
        - first_byte,
    )
    return binary_array(
        np.delete(batch.data, removed_idx),
        batch.bounds - np.searchsorted(removed_idx, batch.bounds),
    )


def _word_byte_offsets(
    batch: TextBatch, words: WordSpans, doc_idx: np.ndarray, word_idx: np.ndarray
) -> np.ndarray:
    """Return each word's start offset in bytes, or its document's end offset if the index is past the last word."""
    return np.where(
        word_idx < words.bounds[doc_idx + 1],
        words.starts.take(word_idx, mode="clip"),
        batch.bounds[doc_idx + 1],
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    step = 2 * _BLOCK_WINDOWS
    for start in range(0, size, step):
        stop = min(start + step, size)
        if (mismatches := left[start:stop] != right[start:stop]).any():
            return start + int(mismatches.argmax())
    return size
