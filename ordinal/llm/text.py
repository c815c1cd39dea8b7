"""Flat NumPy representations of a batch of texts: bytes, words and word n-gram hashes.

Ragged lists are stored as one flat array plus offsets, `bounds`, so list `k` is `flat[bounds[k]:bounds[k + 1]]`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TextBatch:
    """The UTF-8 bytes of a batch of texts. Null texts are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        return binary_array(self.data, self.bounds)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased. All other characters are unchanged."""
        return TextBatch(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.bounds,
        )

    def words(self) -> WordSpans:
        is_word_byte = _is_non_whitespace(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(self.data, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, stored as byte ranges."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self) -> TextBatch:
        """Return a batch with one text per word."""
        return TextBatch(
            self.data[_is_non_whitespace(self.data)],
            counts_to_bounds(self.stops - self.starts),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Vectorized eight bytes at a time; rare very long words are hashed individually."""
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        sizes = (self.stops - self.starts).view(np.uint64)
        hashes, pending_idx = sizes * np.uint64(_HASH_BASE), slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            excess_bits = 64 - 8 * np.minimum(sizes[pending_idx] - offset, 8)
            hashes[pending_idx] = mix64(
                hashes[pending_idx]
                ^ (uint64_view[self.starts[pending_idx] + offset] << excess_bits)
            )
            pending_idx = np.flatnonzero(sizes > offset + 8)
        hashes[pending_idx] = hash_each(
            [
                self.data[self.starts[word_idx] : self.stops[word_idx]]
                for word_idx in pending_idx
            ]
        )
        return hashes

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every n-gram of `width` words within a text, and the n-gram bounds per text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts_to_bounds(counts)

    def run_hashes(
        self, ngram_starts: np.ndarray, width: int | np.ndarray
    ) -> np.ndarray:
        """Return 64-bit rolling hashes of word n-grams. Each depends only on the words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[ngram_starts + width] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self)
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(n, _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(n, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_each(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def counts_to_bounds(counts) -> np.ndarray:
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate `range(start, start + count * step, step)` for each start and count into one flat array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def sum_lists(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list as a double, or 0 for an empty list."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    non_empty_idx = np.flatnonzero(np.diff(bounds))
    sums[non_empty_idx] = np.add.reduceat(
        values, bounds[non_empty_idx], dtype=np.float64
    )
    return sums


def deduplicate_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    unique_idx = run_starts(values, bounds)
    return values[unique_idx], np.searchsorted(unique_idx, bounds)


def run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices where a list starts or a value differs from the previous one."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    return np.flatnonzero(is_run_start[:-1])


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
