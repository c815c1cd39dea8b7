"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are merged from their
bytes, using a linked list of segments and a min-heap of adjacent pairs ordered by rank. This takes O(n log n)
for a pre-token of n bytes, so a very long word cannot stall a task. Neither step requires a shuffle.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordinal.llm.batches import add_columns
from ordinal.llm.text import TextBatch, binary_array, counts_to_bounds, hash_each, mix64
from ordinal.llm.word_cache import SLICE_BYTES, WordCache

_KEYS_PER_BUCKET = 2
_PILOTS_PER_TRY = 64


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of each `text`, without special tokens.

    A null or empty text yields no ids. Rows are encoded independently, so duplicates are preserved.
    Texts are never truncated, and encoding one uses about 30 times its size in task memory.
    Empty input yields no rows. An existing `ids` column is overwritten.
    """
    cache = WordCache(vocabulary.encode)
    return add_columns(
        docs,
        "ids array<int>",
        lambda texts: [cache.encode(texts)],
        "text",
        slice_bytes=SLICE_BYTES,
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes decoded from `ids`. They are valid UTF-8 if the ids cover complete characters.

    The result is null if `ids` is null or contains a null or unknown id.
    """
    return add_columns(
        encoded_df, "decoded binary", lambda ids: [vocabulary.decode(ids)], "ids"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode_texts` and `decode_ids` in a single pass, so each task needs only one Python worker."""
    cache = WordCache(vocabulary.encode)

    def round_trip(texts: pa.Array):
        ids = cache.encode(texts)
        return ids, vocabulary.decode(ids)

    return add_columns(
        docs,
        "ids array<int>, decoded binary",
        round_trip,
        "text",
        slice_bytes=SLICE_BYTES,
    )


class Vocabulary:
    """A mapping of byte strings to ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

        hashes = hash_each(list(ranks))
        self._table = MinimalPerfectHash(hashes)
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._table.slots(hashes)] = list(ranks.values())

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Executors do not need access to the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        ranks = self._rank_in_slot[self._table.slots(hash_each(pre_tokens))]
        candidates = self._tokens.take(ranks).to_numpy(zero_copy_only=False)
        return [
            [rank] if token == pre_token else self._merge(pre_token)
            for pre_token, token, rank in zip(pre_tokens, candidates, ranks.tolist())
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        bounds = counts_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        n_unknown = np.diff(np.searchsorted(np.flatnonzero(tokens.is_null()), bounds))
        token_batch = TextBatch.of(tokens)
        decoded = binary_array(token_batch.data, token_batch.bounds[bounds])
        return pc.if_else(pc.and_(id_lists.is_valid(), n_unknown == 0), decoded, None)

    def _merge(self, word: bytes) -> list[int]:
        """Repeatedly merge the lowest-rank adjacent pair, leftmost on ties, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(word)
        # Segments are indexed by start offset. A segment merged into its predecessor has its next pointer set to -1.
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != stop:
                continue
            next_start[start], next_start[middle], prev_start[stop] = stop, -1, start
            if start and (rank := get_rank(word[prev_start[start] : stop])) is not None:
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(word[start : next_start[stop]])) is not None
            ):
                heappush(heap, (rank, start, next_start[stop]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(word[start : next_start[start]]))
            start = next_start[start]
        return ids


class MinimalPerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions, using hash-and-displace.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned a pilot value that maps
    all its keys to free slots. A single-key bucket encodes its slot directly as a negative pilot. Unknown keys also
    map to a slot, so the caller must verify the value stored there.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._size = len(keys)
        self._pilots = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        buckets = self._bucket(keys)
        bucket_sizes = np.bincount(buckets, minlength=len(self._pilots))
        keys_by_bucket = np.split(
            keys[np.argsort(buckets)], np.cumsum(bucket_sizes)[:-1]
        )
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._pilots[bucket] = self._claim_slots(keys_by_bucket[bucket], occupied)
        self._pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        pilots = self._pilots[self._bucket(keys)]
        return np.where(pilots < 0, ~pilots, self._displaced(keys, pilots))

    def _claim_slots(self, keys: np.ndarray, occupied: np.ndarray) -> int:
        for first_pilot in count(0, _PILOTS_PER_TRY):
            slots = np.sort(
                self._displaced(
                    keys, np.arange(first_pilot, first_pilot + _PILOTS_PER_TRY)[:, None]
                )
            )
            collision_free = ~occupied[slots].any(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if collision_free.any():
                occupied[slots[collision_free.argmax()]] = True
                return first_pilot + int(collision_free.argmax())

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self._pilots))).astype(np.int64)

    def _displaced(self, keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return (mix64(keys + pilots.astype(np.uint64)) % np.uint64(self._size)).astype(
            np.int64
        )
