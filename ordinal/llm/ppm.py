"""Context trie for prediction by partial matching (PPM; Cleary and Witten 1984), with Moffat's escape method C.

An n-gram is a byte plus its preceding context, packed into an integer with the oldest byte most significant. Each
trie level is a sorted array of n-grams, so lookups are vectorized over a whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordinal.llm.text import TextBatch

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
_N_SYMBOLS = 256


def extract_ngrams(texts: TextBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram with `order` bytes of context for each byte and end sentinel, plus the per-text bounds."""
    boundary_idx = np.arange(len(texts) + 1)
    sentinels = np.tile(np.array([END] + [START] * order, np.uint8), len(boundary_idx))
    delimited = np.insert(texts.data, np.repeat(texts.bounds, order + 1), sentinels)
    padded = np.concatenate([np.zeros(7, np.uint8), delimited])
    sliding_windows = np.ndarray(len(delimited), ">i8", padded, strides=(1,))
    padding_idx = (texts.bounds + boundary_idx * (order + 1))[:, None] + np.arange(
        1, order + 1
    )
    return (
        np.delete(truncate_context(sliding_windows, order), np.append(0, padding_idx)),
        texts.bounds + boundary_idx,
    )


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


@dataclass(frozen=True)
class ContextLevel:
    """One trie level: all contexts of a given order, with their next-byte counts."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct next bytes, and those bytes' count in the next lower-order context.
    statistics: np.ndarray
    shorter: ContextLevel | None

    @classmethod
    def grow(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        root: ContextLevel | None = None,
    ) -> ContextLevel:
        """Build the trie from n-gram counts. If `root` is given, they only need to cover the subtrees being queried."""
        if root is not None and root.order == order:
            return root
        lower_level = cls.grow(ngrams, counts, order - 1, root) if order else None
        ngrams, ngram_idx = np.unique(
            truncate_context(ngrams, order), return_inverse=True
        )
        counts = np.bincount(ngram_idx, counts)
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        lower_order_counts = lower_level._count(ngrams) if lower_level else counts
        statistics = np.stack(
            [
                np.bincount(context_idx, counts),
                np.bincount(context_idx),
                np.bincount(context_idx, lower_order_counts),
            ]
        )
        return cls(order, ngrams, counts, contexts, statistics, lower_level)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context.

        A context weights each byte by its count, and the escape symbol by the number of distinct bytes. After an
        escape, the model backs off to the next lower order and excludes the bytes already ruled out. Bytes not seen
        in any context fall back to a uniform distribution.
        """
        log_probs = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_count = n_excluded_bytes = np.zeros(len(ngrams))
        level = self
        while level:
            total, n_distinct, lower_order_count = _lookup_sorted(
                level.contexts,
                level.statistics,
                truncate_context(ngrams, level.order) >> 8,
            )
            count = level._count(ngrams)
            escape_count = n_distinct - n_excluded_bytes
            is_coded = pending & (escape_count > 0)
            denominator = total - excluded_count + escape_count
            log_probs[is_coded] += np.log10(
                np.where(count > 0, count, escape_count)[is_coded]
                / denominator[is_coded]
            )
            pending &= count == 0
            excluded_count = lower_order_count
            n_excluded_bytes = n_distinct
            level = level.shorter
        log_probs[pending] -= np.log10(_N_SYMBOLS - n_excluded_bytes[pending])
        return log_probs

    def has_seen(self, ngrams: np.ndarray) -> np.ndarray:
        return self._count(ngrams) > 0

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        return _lookup_sorted(
            self.grams, self.counts, truncate_context(ngrams, self.order)
        )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Look up `queries` in the sorted `keys` and return `values` along the last axis, or 0 for missing keys."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(queries)))
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return values[..., idx] * (keys[idx] == queries)
