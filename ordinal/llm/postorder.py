"""Merkle trees stored as postorder logs: node addressing, and kernels that write and read one aligned block.

A node is identified by its `level` (0 for leaves) and its `number` within that level. Every `arity` consecutive nodes
share a parent, as does a final partial group. In postorder a node follows its children, which is the order in which a
builder scanning the leaves from left to right completes them. Positions depend only on subtree sizes, so blocks can be
built without coordination and readers can locate a node's siblings without pointers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from ordinal.llm.text import TextBatch, binary_array, counts_to_bounds, ranges

_HEX_DIGITS = 64


@dataclass(frozen=True)
class TreeLayout:
    """The shape of a Merkle tree. A tier spans `block_levels` levels, and a block is one subtree within a tier."""

    arity: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError("arity must be at least 2, and block_levels at least 1")

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def height(self, n_leaves: int) -> int:
        """Return the level of the root. In a single-leaf tree, the leaf is the root."""
        return next(level for level in range(64) if self.arity**level >= n_leaves)

    def n_tiers(self, n_leaves: int) -> int:
        return max(1, -(-self.height(n_leaves) // self.block_levels))

    def levels(self, tier: int, n_leaves: int) -> range:
        """Return the levels in a tier, excluding the root level."""
        return range(
            tier * self.block_levels,
            min((tier + 1) * self.block_levels, self.height(n_leaves)),
        )

    def position(
        self, n_leaves: int, level: int | np.ndarray, number: np.ndarray
    ) -> np.ndarray:
        """Return a node's postorder index: the count of nodes completed before its first leaf plus its descendants."""
        first_leaf = number * self.arity**level
        n_subtree_leaves = np.minimum(self.arity**level, n_leaves - first_leaf)
        spans = [self.arity**k for k in range(self.height(n_leaves) + 1)]
        return sum(
            first_leaf // span + (k < level) * -(-n_subtree_leaves // span)
            for k, span in enumerate(spans)
        )

    def append(
        self, digests: list[str], first_number: int, levels: range
    ) -> Iterator[tuple[int, int, str]]:
        """Yield a block's nodes in postorder as (level, number, digest), numbering `digests` from `first_number`."""
        pending_by_level = {level: [] for level in levels}
        for number, digest in enumerate(digests, first_number):
            is_last = number == first_number + len(digests) - 1
            yield levels.start, number, digest
            for level, children in pending_by_level.items():
                children.append(digest)
                if len(children) < self.arity and not is_last:
                    break
                number = number // self.arity
                digest = sha256("".join(children).encode()).hexdigest()
                children.clear()
                yield level + 1, number, digest

    def siblings(
        self, segment: pa.Table, n_leaves: int, numbers: np.ndarray, levels: range
    ) -> Iterator[pa.Array]:
        """Yield, per level, the `left` and `right` sibling digests on the Merkle paths of the given bottom-level nodes.

        `segment` is the part of the log for the nodes' block. Only its `position` and `digest` columns are read.
        """
        segment = segment.sort_by("position")
        positions = segment["position"].to_numpy()
        digests = TextBatch.of(segment["digest"].combine_chunks()).data.reshape(
            -1, _HEX_DIGITS
        )

        def concat_digests(level: int, start: np.ndarray, stop: np.ndarray) -> pa.Array:
            min_start = start.min()
            row_idx = np.searchsorted(
                positions,
                self.position(n_leaves, level, np.arange(min_start, stop.max())),
            )
            digest_bytes = digests[
                row_idx[ranges(start - min_start, stop - start)]
            ].ravel()
            return binary_array(
                digest_bytes, _HEX_DIGITS * counts_to_bounds(stop - start)
            ).cast(pa.string())

        for level in levels:
            start = numbers - numbers % self.arity
            stop = np.minimum(start + self.arity, -(-n_leaves // self.arity**level))
            sibling_digests = [
                concat_digests(level, start, numbers),
                concat_digests(level, numbers + 1, stop),
            ]
            yield pa.StructArray.from_arrays(sibling_digests, ["left", "right"])
            numbers = numbers // self.arity
