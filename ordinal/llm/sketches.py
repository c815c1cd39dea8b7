"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from those signatures.

An odd sketch (Mitzenmacher, Pagh and Pham 2014) flips one bit of a bitmap for each MinHash sample. Samples shared
by two documents cancel out in the XOR of their sketches, so its popcount reflects only the samples that differ.
This gives accurate estimates at high similarity, where they matter most, in a twelfth of the signature's space.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, exp, log, sqrt

import numpy as np
import pyarrow as pa

from ordinal.llm.text import (
    TextBatch,
    counts_to_bounds,
    deduplicate_lists,
    mix64,
    parent_indices,
    ranges,
)

N_SAMPLES = 768
SKETCH_BITS = 2_048

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_MISS_RATE = 1e-6
_MAX_BANDS = 40
_SKETCH_MARGIN_IN_STANDARD_ERRORS = 5.5
_MARKS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build `width`-word shingles after ASCII lowercasing. Shorter texts yield one shingle, or none if they have no words."""
        words = TextBatch.of(texts).lower().words()
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = words.run_hashes(
            ranges(words.bounds[:-1], counts),
            np.repeat(np.minimum(n_words, width), counts),
        )
        return cls(*deduplicate_lists(hashes, counts_to_bounds(counts)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def intersection_sizes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the sets indexed by `left` and `right`.

        Computed by multiplying indicator matrices over the shingles that occur in more than one set.
        """
        codes = pa.array(self.hashes).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        rows = parent_indices(self.bounds)[is_shared[codes]]
        columns = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
        width = max(1, min(np.count_nonzero(is_shared), _MARKS_AT_ONCE // len(self)))
        sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, np.count_nonzero(is_shared), width):
            indicators = np.zeros((len(self), width), np.float32)
            in_block = (start <= columns) & (columns < start + width)
            indicators[rows[in_block], columns[in_block] - start] = 1
            sizes += (indicators[left] @ indicators[right].T).astype(np.int64)
        return sizes

    def min_hashes(self) -> np.ndarray:
        """Return a MinHash signature of `N_SAMPLES` values per text, each rehashed with a seed for its position.

        The signature of an empty set is not meaningful.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        values = (self.hashes >> 32).astype(np.uint32)
        seeds = mix64(np.arange(1, N_SAMPLES + 1, dtype=np.uint64))
        minima = np.empty((N_SAMPLES, len(non_empty)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(self), N_SAMPLES), np.uint64)
        signatures[non_empty] = mix64(minima.T + seeds)
        return signatures


def choose_band_shape(threshold: float) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows per band) configuration that meets `_MISS_RATE` at `threshold`."""
    for rows in range(N_SAMPLES, 0, -1):
        n_bands = min(_MAX_BANDS, N_SAMPLES // rows)
        if (1 - threshold**rows) ** n_bands <= _MISS_RATE:
            return (
                ceil(log(_MISS_RATE) / log(1 - threshold**rows)) if threshold < 1 else 1
            ), rows
    raise ValueError(f"a threshold of {threshold} is too low for {_MAX_BANDS} bands")


def band_keys(signatures: np.ndarray, n_bands: int, rows: int) -> np.ndarray:
    return (
        signatures[:, : n_bands * rows]
        .reshape(len(signatures), n_bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one bitmap per text, packed into 64-bit words. A bit is set if an odd number of samples map to it."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parity = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parity.astype(bool)).view(np.int64).reshape(len(signatures), -1)


def estimate_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance (XOR popcount) between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(parity_bias), 0)


def max_differing_bits(threshold: float) -> int:
    """Return the largest Hamming distance whose similarity estimate is within the sketch error margin of `threshold`."""
    expected_flips = 2 * N_SAMPLES * (1 - threshold)
    sampling_variance = threshold * (1 - threshold) / N_SAMPLES
    collision_variance = (
        SKETCH_BITS * (exp(4 * expected_flips / SKETCH_BITS) - 1) - 4 * expected_flips
    ) / (4 * N_SAMPLES) ** 2
    min_similarity = threshold - _SKETCH_MARGIN_IN_STANDARD_ERRORS * sqrt(
        sampling_variance + collision_variance
    )
    return int(
        np.flatnonzero(
            estimate_similarity(np.arange(SKETCH_BITS + 1)) >= min_similarity
        )[-1]
    )
