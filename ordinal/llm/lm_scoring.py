"""Scores texts with byte-level prediction by partial matching (PPM) and a baseline word unigram model.

Both models are exact, unpruned count tables over all training texts. Both score a text as the sum of the log
probabilities of its units: byte n-grams or words. For scoring, a bounded number of the most frequent units are
serialized with the tasks and looked up map-side. They cover nearly all occurrences and would be hot keys in a
join. The remaining units are scored through a shuffle join, so the result does not depend on the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from ordinal.functions.sql import double, named_columns, quote_all
from ordinal.llm.batches import add_columns, iter_batch_slices
from ordinal.llm.ppm import ContextLevel, extract_ngrams
from ordinal.llm.text import TextBatch, binary_array, list_array, sum_lists
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize, materialize_with

UnitTokenizer = Callable[[TextBatch], tuple[pa.Array, np.ndarray]]

# Larger than the default slice size because the hash table of common units is rebuilt for every slice.
_SLICE_BYTES = 2 << 20
_MAX_PARTIAL_COUNT_BYTES = 24 << 20
_MAX_COMMON_UNIT_BYTES = 32


@dataclass(frozen=True)
class CountModel:
    """A tokenizer (`split`), the count `n` of each `unit`, and a scorer (`price`) that adds `log_prob` and `known`."""

    split: UnitTokenizer
    counts: DataFrame
    n_units: int
    price: Callable[[DataFrame], DataFrame]


def train_ppm(docs: DataFrame, order: int = 4) -> CountModel:
    """Train a PPM model by counting each byte and end marker of `text` with its `order` preceding bytes as context.

    Null texts are treated as empty, and ASCII letters are lowercased. The trie is partitioned by the last two context
    bytes, and only its top levels, at most 65,536 counts, are replicated. A task therefore holds at most
    256 ** (order - 1) counts, regardless of corpus size.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    tokenizer = partial(_tokenize_byte_ngrams, order)
    counts, stats = _count(docs, tokenizer, "bigint")
    bigram_counts = (
        counts.groupBy(*named_columns(unit="unit & 65535"))
        .agg(*named_columns(n="sum(n)"))
        .toArrow()
    )
    root = ContextLevel.grow(
        bigram_counts["unit"].to_numpy(), bigram_counts["n"].to_numpy(), 1
    )

    def score_subtree(query_units: pa.Table, subtree_counts: pa.Table) -> pa.Table:
        ngrams = query_units["unit"].to_numpy()
        trie = ContextLevel.grow(
            subtree_counts["gram"].to_numpy(),
            subtree_counts["times"].to_numpy(),
            order,
            root,
        )
        return pa.table(
            {
                "unit": ngrams,
                "log_prob": trie.log_probabilities(ngrams),
                "known": trie.has_seen(ngrams),
            }
        )

    def score_units(units: DataFrame) -> DataFrame:
        subtree_expr = "shiftright(unit, 8) & 65535 AS subtree"
        grouped_counts = counts.selectExpr(
            "unit AS gram", "n AS times", subtree_expr
        ).groupBy("subtree")
        grouped_units = units.selectExpr("unit", subtree_expr).groupBy("subtree")
        return grouped_units.cogroup(grouped_counts).applyInArrow(
            score_subtree, "unit bigint, log_prob double, known boolean"
        )

    return CountModel(tokenizer, counts, stats["n_units"], score_units)


def train_unigrams(docs: DataFrame, smoothing: float = 0.5) -> CountModel:
    """Train a unigram model by counting the words of each `text` plus one end-of-sequence (EOS) token.

    Null texts are treated as empty, and ASCII letters are lowercased. `smoothing` is added to every count,
    including that of one extra token representing all out-of-vocabulary words.
    """
    counts, stats = _count(docs, _tokenize_words_with_eos, "binary")
    smoothed_total = stats["n_units"] + smoothing * (stats["n_distinct"] + 1)

    def score_units(units: DataFrame) -> DataFrame:
        log_prob_expr = f"log10((coalesce(n, 0) + {double(smoothing)}) / {double(smoothed_total)}) AS log_prob"
        return units.join(counts, "unit", "left").selectExpr(
            "unit", log_prob_expr, "n IS NOT NULL AS known"
        )

    return CountModel(_tokenize_words_with_eos, counts, stats["n_units"], score_units)


def score_texts(
    docs: DataFrame, models: Mapping[str, CountModel], max_common_units: int = 400_000
) -> DataFrame:
    """Replace `text` with one struct column per named model, holding base-10 `log_prob`, `n_units` and `n_known`.

    The code length of a text in bits is `-log_prob * log2(10)`. A null or empty text is scored as just the end token.
    Each score depends only on the row's text, not its id. An untrained model uses a uniform distribution.
    Texts are never truncated; a task needs about 30 times a text's size in memory.
    Empty input returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    lookups = [
        (model.split, _collect_common_units(model, max_common_units))
        for model in models.values()
    ]

    def score_common(texts: pa.Array):
        batch = TextBatch.of(texts)
        return [
            column
            for tokenizer, common_units in lookups
            for column in _score_common_units(*tokenizer(batch), common_units)
        ]

    schema = ", ".join(
        f"log_prob{i} double, n_units{i} bigint, rare{i} array<{model.counts.schema['unit'].dataType.simpleString()}>"
        for i, model in enumerate(models.values())
    )
    passthrough_cols = docs.drop("text", *models).columns
    rows = docs.select(struct(*quote_all(passthrough_cols)).alias("doc"), "text")
    rows = add_columns(
        rows if passthrough_cols else rows.drop("doc"),
        schema,
        score_common,
        "text",
        slice_bytes=_SLICE_BYTES,
    )
    rows = scored = materialize(
        rows.drop("text").withColumn("row", monotonically_increasing_id())
    )

    score_cols = []
    for i, (name, model) in enumerate(models.items()):
        rare_units = rows.selectExpr("row", f"explode(rare{i}) AS unit")
        rare_scores = lookup_join(
            rare_units,
            materialize(model.price(rare_units.select("unit").distinct())),
            ["unit"],
        )
        aggregates = named_columns(
            **{
                f"rare_log_prob{i}": "sum(log_prob)",
                f"n_unknown{i}": "count_if(NOT known)",
            }
        )
        scored = scored.join(rare_scores.groupBy("row").agg(*aggregates), "row", "left")
        fields = named_columns(
            log_prob=f"log_prob{i} + coalesce(rare_log_prob{i}, 0)",
            n_units=f"n_units{i}",
            n_known=f"n_units{i} - coalesce(n_unknown{i}, 0)",
        )
        score_cols.append(struct(*fields).alias(name))
    return scored.select(*(["doc.*"] if passthrough_cols else []), *score_cols)


def _tokenize_byte_ngrams(order: int, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    ngrams, bounds = extract_ngrams(texts.lower(), order)
    return pa.array(ngrams), bounds


def _tokenize_words_with_eos(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercased words and append an EOS token: the empty string, which is never a real word."""
    words = texts.lower().words()
    word_bytes = words.spelled()
    ends = words.bounds[1:]
    tokens = binary_array(
        word_bytes.data, np.insert(word_bytes.bounds, ends, word_bytes.bounds[ends])
    )
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count(
    docs: DataFrame, tokenizer: UnitTokenizer, unit_type: str
) -> tuple[DataFrame, dict[str, int]]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for (texts,) in iter_batch_slices(batches, _SLICE_BYTES):
            units, counts = tokenizer(TextBatch.of(texts))[0].value_counts().flatten()
            buffer.append(
                pa.table(
                    {
                        "unit": (
                            units.cast(pa.binary()) if unit_type == "binary" else units
                        ),
                        "n": counts,
                    }
                )
            )
            if sum(table.nbytes for table in buffer) > _MAX_PARTIAL_COUNT_BYTES:
                buffer = [_merge_counts(buffer)]
                if buffer[0].nbytes > _MAX_PARTIAL_COUNT_BYTES // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"unit {unit_type}, n bigint"
    )
    counts = partial_counts.groupBy("unit").agg(*named_columns(n="sum(n)"))
    return materialize_with(
        counts, n_units="coalesce(sum(n), 0)", n_distinct="count(1)"
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("unit", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"}).select(["unit", "n"])


def _collect_common_units(model: CountModel, limit: int) -> pa.Table:
    """Collect the short units and their log probabilities above a count threshold chosen to return at most `limit`."""
    short_units = model.counts.where(f"octet_length(unit) <= {_MAX_COMMON_UNIT_BYTES}")
    short_units = short_units.selectExpr("unit", "int(4 * log2(n)) AS level")
    histogram = sorted(short_units.groupBy("level").count().collect(), reverse=True)
    n_included_levels = int(
        np.searchsorted(np.cumsum([size for _, size in histogram]), limit, "right")
    )
    cutoff_level = (
        histogram[n_included_levels]["level"]
        if n_included_levels < len(histogram)
        else -1
    )
    return (
        model.price(short_units.where(f"level > {cutoff_level}").select("unit"))
        .drop("known")
        .toArrow()
        .combine_chunks()
    )


def _score_common_units(units: pa.Array, bounds: np.ndarray, common_units: pa.Table):
    """Return each text's summed log probability over common units, its total unit count, and its rare units."""
    lookup_indices = (
        pc.index_in(units, common_units["unit"].cast(units.type))
        .fill_null(-1)
        .to_numpy()
    )
    log_probs = np.append(common_units["log_prob"].to_numpy(), 0.0)[lookup_indices]
    rare_indices = np.flatnonzero(lookup_indices < 0)
    return (
        sum_lists(log_probs, bounds),
        np.diff(bounds),
        list_array(units.take(rare_indices), np.searchsorted(rare_indices, bounds)),
    )
