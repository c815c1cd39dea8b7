"""Exact BM25 search in integer arithmetic, with equivalent documents deduplicated before scoring.

A document's score depends only on its *bag* of words, restricted to the query vocabulary, and on its length
normalization factor `m`. Documents that match on both form an equivalence class. Classes are grouped by hash and
verified against the bag's bytes. Each is scored once against all query items, and the top classes are expanded into
their members in ascending id order.

Document text is never shuffled. Query items are serialized with the tasks in blocks of bounded size, and the
documents are scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordinal.functions.numbers import WIDE_INTEGER_TYPE
from ordinal.functions.sql import named_columns
from ordinal.llm.batches import map_slices, iter_batch_slices
from ordinal.llm.text import TextBatch, binary_array, parent_indices, ranges
from ordinal.operators.scan import prefix_sum
from ordinal.plans.sizing import shuffle_partitions
from ordinal.plans.staging import (
    LoopStages,
    materialize,
    materialize_with,
    temporary_stages,
)

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = np.array(
    [
        b if b > 0x7F else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    "u1",
)

# BM25 parameters as scaled integers: k1 = 1.2 (x10) and b = 0.25 (x100).
_K1, _B = 12, 25

_CLASS_HASH = "xxhash64(bag, m)"
_ENTRY = np.dtype([("term", "<u4"), ("tf", "<u4")])
_ITEM_OVERHEAD_BYTES = 128
_SALTS = 32
_PRODUCTS_AT_ONCE = 1 << 20


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1 << 22
) -> DataFrame:
    """Return the top `k` documents for each query in `items` as `item_id`, 1-based `rank`, `doc_id` and `score`.

    Terms are the matches of `TERM` in the full `text`, with ASCII letters lowercased. Given N documents with at least
    one term, L terms in total, and n terms in the document, the score is the sum over query terms, repeats included, of

        floor(1000 ln((2N + 2) / (2 df + 1))) * (10**9 tf div (1000 tf + 12 m)),  where m = 75 + (25 n N div L).

    Only positive scores are returned, so null or empty queries and documents never match. Ties are broken by
    ascending `doc_id`, nulls last. Duplicate rows count as separate documents or items, empty input returns no rows,
    and extra columns are ignored. A task needs about 25 times the size of its longest text in memory. Each pass
    searches `block_bytes` of item text plus at most one more item; this affects performance but not the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    items, n_blocks = _assign_item_blocks(items, block_bytes)
    results = [
        docs.sparkSession.createDataFrame(
            [], "item bigint, rank int, doc_id bigint, score bigint"
        )
    ]
    for block_id in range(n_blocks):
        block = _InvertedIndexBlock.of(
            items.where(f"block = {block_id}").select("item", "text").toArrow()
        )
        if len(block.vocabulary):
            with temporary_stages(docs.sparkSession):
                results.append(LoopStages().materialize(_search_block(docs, block, k)))
    ranked = reduce(DataFrame.union, results)
    return ranked.join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    size_expr = f"coalesce(octet_length(text), 0) + {_ITEM_OVERHEAD_BYTES} AS size"
    indexed = materialize(
        items.selectExpr(
            "monotonically_increasing_id() AS item", "item_id", "text", size_expr
        )
    )
    assigned = prefix_sum(indexed, "size", "item").selectExpr(
        "*", f"(running_sum - size) div {block_bytes} AS block"
    )
    assigned, stats = materialize_with(assigned, n_blocks="coalesce(max(block) + 1, 0)")
    return assigned, stats["n_blocks"]


def _search_block(docs: DataFrame, block: _InvertedIndexBlock, k: int) -> DataFrame:
    bags = map_slices(
        docs.select("text", "doc_id"),
        "doc_id bigint, n bigint, bag binary",
        block.restrict,
    )
    bags, corpus_stats = materialize_with(
        bags, n_docs="count_if(n > 0)", n_terms="greatest(sum(n), 1)"
    )
    bags = bags.where("length(bag) > 0")
    doc_freqs = _document_frequencies(bags, len(block.vocabulary)).tolist()
    idf = np.array(
        [
            floor(1000 * log((2 * corpus_stats["n_docs"] + 2) / (2 * df + 1)))
            for df in doc_freqs
        ]
    )

    length_norm = f"{100 - _B} + CAST(n AS {WIDE_INTEGER_TYPE}) * {_B * corpus_stats['n_docs']} div {corpus_stats['n_terms']}"
    classes = _group_identical_bags(
        bags.selectExpr("doc_id", "bag", f"{length_norm} AS m"), k
    )
    top_classes = classes.mapInArrow(
        partial(block.best_classes, idf, k),
        "item bigint, score bigint, ids array<bigint>",
    )
    hits = top_classes.selectExpr(
        "item",
        "score",
        "explode(ids) AS doc_id",
        f"spark_partition_id() % {_SALTS} AS salt",
    )
    order = "score DESC, doc_id NULLS LAST"
    candidates = _top_k_per_group(hits, "item, salt", order, k).drop("rank")
    return _top_k_per_group(candidates, "item", order, k).select(
        "item", "rank", "doc_id", "score"
    )


def _document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_bags(batch["bag"])[0]["term"], minlength=n_terms
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts = bags.select("bag").mapInArrow(
        count_partition, "term bigint, df bigint"
    )
    totals = partial_counts.groupBy("term").agg(*named_columns(df="sum(df)")).toArrow()
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["df"].to_numpy()
    return doc_freqs


def _group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per `bag` and `m` with its `k` smallest document `ids`. Larger ids always lose the tie-break.

    The hash resolves most key comparisons, and including the bag in the key guards against hash collisions.
    """
    key_cols = ("class_hash", "m", "bag")
    hashed = bags.selectExpr(
        "*", f"{_CLASS_HASH} AS class_hash", f"spark_partition_id() % {_SALTS} AS salt"
    )
    # Wrap the id in a struct so that collect_list keeps nulls.
    ids_agg = named_columns(ids="collect_list(struct(doc_id)).doc_id")
    partial_groups = (
        _top_k_per_group(hashed, ", ".join([*key_cols, "salt"]), "doc_id NULLS LAST", k)
        .groupBy(*key_cols, "salt")
        .agg(*ids_agg)
    )
    # Fix the partition count: AQE would size tasks by input bytes, which understates the cost of scoring.
    repartitioned = partial_groups.repartition(
        shuffle_partitions(bags.sparkSession), *key_cols
    )
    merged = repartitioned.groupBy(*key_cols).agg(
        *named_columns(ids=f"slice(array_sort(flatten(collect_list(ids))), 1, {k})")
    )
    return merged.select("bag", "m", "ids")


def _top_k_per_group(rows: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`. Spark also applies the limit before the shuffle."""
    ranked = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS rank"
    )
    return ranked.where(f"rank <= {k}")


@dataclass(frozen=True)
class _InvertedIndexBlock:
    """Inverted index over a block of query items. Postings hold item indices (`holders`) and term counts (`repeats`)."""

    items: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _InvertedIndexBlock:
        terms, bounds = _extract_terms(items["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        term_ids, item_indices, term_freqs = _count_pairs(
            encoded.indices.to_numpy(), parent_indices(bounds)
        )
        bounds = np.searchsorted(term_ids, np.arange(len(encoded.dictionary) + 1))
        return cls(
            items["item"].to_numpy(),
            encoded.dictionary,
            bounds,
            item_indices,
            term_freqs,
        )

    def restrict(self, texts: pa.Array, doc_ids: pa.Array):
        """Return each document's id, total term count, and bag of in-vocabulary terms sorted by term id."""
        terms, bounds = _extract_terms(texts)
        codes = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        doc_indices, term_ids, tf = _count_pairs(
            parent_indices(bounds)[codes >= 0], codes[codes >= 0]
        )
        entries = np.empty(len(doc_indices), _ENTRY)
        entries["term"], entries["tf"] = term_ids, tf
        byte_offsets = _ENTRY.itemsize * np.searchsorted(
            doc_indices, np.arange(len(texts) + 1)
        )
        return (
            doc_ids,
            np.diff(bounds),
            binary_array(entries.view(np.uint8), byte_offsets),
        )

    def best_classes(
        self, idf: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each item's top `k` classes in a partition. Their first members already outrank every other class."""
        top_k = []
        min_scores = np.ones(len(self.items), np.int64)
        chunk_size = max(1, _PRODUCTS_AT_ONCE // len(self.items))
        for columns in iter_batch_slices(batches):
            for start in range(0, len(columns[0]), chunk_size):
                bags, length_norms, ids = (
                    column[start : start + chunk_size] for column in columns
                )
                scores = self._scores(bags, length_norms.to_numpy(), idf)
                row_idx, item_idx = np.nonzero(scores >= min_scores)
                first_ids = pc.list_element(ids, 0).take(row_idx)
                hits = pa.table(
                    {
                        "item": item_idx,
                        "score": scores[row_idx, item_idx],
                        "ids": ids.take(row_idx),
                        "first": first_ids,
                    }
                )
                sort_keys = [
                    ("item", "ascending"),
                    ("score", "descending"),
                    ("first", "ascending"),
                ]
                hits = (
                    pa.concat_tables([*top_k, hits]).combine_chunks().sort_by(sort_keys)
                )
                item_idx = hits["item"].to_numpy()
                ranks = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx)
                min_scores[item_idx[ranks == k - 1]] = hits["score"].to_numpy()[
                    ranks == k - 1
                ]
                top_k = [hits.filter(ranks < k)]
        for hits in top_k:
            items = self.items[hits["item"].to_numpy()]
            yield from pa.table(
                {"item": items, "score": hits["score"], "ids": hits["ids"]}
            ).to_batches()

    def _scores(
        self, bags: pa.Array, length_norms: np.ndarray, idf: np.ndarray
    ) -> np.ndarray:
        entries, bounds = _unpack_bags(bags)
        row_idx = parent_indices(bounds)
        term_ids = entries["term"].astype(np.int64)
        tf = entries["tf"].astype(np.int64)
        impacts = idf[term_ids] * (
            10**9 * tf // (1000 * tf + _K1 * length_norms[row_idx])
        )
        n_postings = self.bounds[term_ids + 1] - self.bounds[term_ids]
        scores = np.zeros(len(bags) * len(self.items), np.int64)
        split_points = np.searchsorted(
            n_postings.cumsum(),
            np.arange(_PRODUCTS_AT_ONCE, n_postings.sum(), _PRODUCTS_AT_ONCE),
        )
        for chunk in np.split(np.arange(len(term_ids)), split_points):
            postings = ranges(self.bounds[term_ids[chunk]], n_postings[chunk])
            flat_idx = (
                np.repeat(row_idx[chunk] * len(self.items), n_postings[chunk])
                + self.holders[postings]
            )
            np.add.at(
                scores,
                flat_idx,
                np.repeat(impacts[chunk], n_postings[chunk]) * self.repeats[postings],
            )
        return scores.reshape(len(bags), -1)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a batch into a flat array of terms and the offsets of each text in it."""
    batch = TextBatch.of(texts)
    words = TextBatch(_TERM_BYTES[batch.data], batch.bounds).words()
    return words.spelled().to_arrow(), words.bounds


def _count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with the count of each pair."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = TextBatch.of(bags)
    return packed.data.view(_ENTRY), packed.bounds // _ENTRY.itemsize
