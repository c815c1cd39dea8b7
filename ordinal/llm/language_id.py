"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents and serialized with the tasks. Each text is split
into consecutive 128-byte segments, the sequence length used in training. The network predicts language probabilities
for every byte, and these are mean-pooled over the whole text. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from ordinal.functions.sql import named_columns, quote
from ordinal.llm.batches import add_columns
from ordinal.llm.gru import PADDING_ID, BiGru
from ordinal.llm.text import (
    TextBatch,
    counts_to_bounds,
    parent_indices,
    ranges,
    sum_lists,
)

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_SEGMENT_BYTES = 128
_SEGMENTS_PER_STEP = 64
# Segments times languages per forward pass, small enough for the network's arrays to fit in the CPU cache.
_CELLS_PER_PASS = 2_048


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: BiGru | None

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the mean per-byte probability for each text and language. An empty text gets all zeros."""
        text_lengths = np.diff(texts.bounds)
        segment_counts = -(-text_lengths // _SEGMENT_BYTES)
        starts = ranges(texts.bounds[:-1], segment_counts, _SEGMENT_BYTES)
        stops = texts.bounds[1:][parent_indices(counts_to_bounds(segment_counts))]
        segment_sums = np.empty((len(starts), len(self.languages)))
        batch_size = max(
            _SEGMENTS_PER_STEP, _CELLS_PER_PASS // max(4, len(self.languages))
        )
        for offset in range(0, len(starts), batch_size):
            batch = slice(offset, offset + batch_size)
            segment_sums[batch] = (
                self.network.label(_extract_symbols(texts, starts[batch], stops[batch]))
                .sum(axis=0)
                .T
            )
        return (
            sum_lists(segment_sums, counts_to_bounds(segment_counts))
            / np.maximum(text_lengths, 1)[:, None]
        )


def train_language_id(
    docs: DataFrame,
    label: str = "lang",
    max_examples: int = 20_000,
    hidden: int = 16,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a network on at most `max_examples` distinct texts, roughly balanced across languages.

    Executors sample the segments for all `n_steps` from random offsets in the full texts; only those are collected.
    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    The result depends only on the texts and labels, not on row order or partitioning.
    """
    sample = _sample_training_segments(
        docs, label, max_examples, n_steps * _SEGMENTS_PER_STEP, seed
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    if not len(languages):
        return LanguageModel((), None)
    rng = np.random.default_rng(seed)
    network = BiGru.random(len(languages), hidden, rng)
    segments = sample["stretches"].combine_chunks()
    batches = _training_batches(
        TextBatch.of(segments.flatten()), labels[segments.value_parent_indices()], rng
    )
    network.train(batches, np.linspace(0.04, 0.001, n_steps, dtype=np.float32))
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each `text`, and `score`, its mean-pooled probability.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Each prediction depends only on the row's text.
    Texts are never truncated; a task needs a few times a text's size in memory.
    Empty input returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array, has_letter: pa.Array):
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        pooled_probs = model.probabilities(TextBatch.of(texts))
        letter_mask = np.asarray(has_letter)
        predicted_indices = np.where(
            letter_mask, pooled_probs.argmax(axis=1), len(model.languages)
        )
        return (
            language_names.take(predicted_indices),
            np.minimum(pooled_probs.max(axis=1), 1) * letter_mask,
        )

    return add_columns(
        docs, "lang_pred string, score double", predict, "text", expr(_HAS_LETTER)
    )


def _sample_training_segments(
    docs: DataFrame, label: str, max_examples: int, n_segments: int, seed: int
) -> pa.Table:
    labelled = docs.where(f"{quote(label)} IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        f"string({quote(label)}) AS label",
        "binary(text) AS bytes",
        "xxhash64(text) AS draw",
    )
    label_counts = (
        labelled.groupBy("label")
        .agg(*named_columns(n="approx_count_distinct(draw)"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(label_counts) > max_examples:
        raise ValueError(f"{label} has more values than there may be examples")
    sample_fractions = {
        language: max_examples / len(label_counts) / n for language, n in label_counts
    }
    fraction_col = map_from_arrays(
        lit(list(sample_fractions)).cast("array<string>"),
        lit(list(sample_fractions.values())).cast("array<double>"),
    )[col("label")]
    n_examples = sum(min(n, max_examples / len(label_counts)) for _, n in label_counts)
    start_expr = f"int(pmod(xxhash64(draw, k, {seed:d}L), greatest(length(bytes) - {_SEGMENT_BYTES}, 0) + 1))"
    indices_expr = f"sequence(1, {ceil(n_segments / max(n_examples, 1))})"
    segments_expr = f"transform({indices_expr}, k -> substring(bytes, {start_expr} + 1, {_SEGMENT_BYTES})) AS stretches"
    return (
        labelled.withColumn(
            "priority", expr(f"shiftrightunsigned(draw, 11) / {2**53}D") / fraction_col
        )
        .where("priority < 1")
        .selectExpr("priority", "label", segments_expr)
        .distinct()
        .orderBy("priority", "label")
        .limit(max_examples)
        .toArrow()
    )


def _training_batches(
    segments: TextBatch, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random segments indefinitely. About 25% are truncated to mimic the last segment of a text."""
    while True:
        indices = rng.integers(len(segments), size=_SEGMENTS_PER_STEP)
        segment_starts = segments.bounds[indices]
        segment_ends = segments.bounds[indices + 1]
        lengths = np.where(
            rng.random(len(indices)) < 0.25,
            rng.integers(4, _SEGMENT_BYTES // 2, len(indices)),
            _SEGMENT_BYTES,
        )
        lengths = np.minimum(lengths, segment_ends - segment_starts)
        starts = rng.integers(segment_starts, segment_ends - lengths, endpoint=True)
        yield _extract_symbols(segments, starts, starts + lengths), labels[indices]


def _extract_symbols(
    texts: TextBatch, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    offsets = starts + np.arange(_SEGMENT_BYTES)[:, None]
    return np.where(
        offsets < stops, texts.data.take(offsets, mode="clip"), np.int16(PADDING_ID)
    )
