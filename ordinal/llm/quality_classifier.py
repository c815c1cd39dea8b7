"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each text, and the document's origin supplies a prior. The rate of good documents
per path is shrunk toward the host rate, and the host rate toward the corpus rate, each as a beta posterior
mean. The shrinkage strength at each level is estimated from the variance between its groups. As a result, small
sites fall back to the global prior, large sites rely on their own data, and uninformative levels have no effect.
All rates are derived from a single grouped aggregation over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from ordinal.functions.sql import double, named_columns, quote
from ordinal.llm.batches import add_columns, map_slices
from ordinal.llm.joins import join_lookup, group_key
from ordinal.llm.text import (
    TextBatch,
    lists_to_matrix,
    run_starts,
    deduplicate_lists,
    matrix_rows,
    parent_indices,
)
from ordinal.plans.staging import materialize, materialize_with

_WORD_BUCKETS = 128
_N_SHAPE_FEATURES = 5
_N_FEATURES = 256 + _WORD_BUCKETS + _N_SHAPE_FEATURES
_NEWTON_TOLERANCE = 1e-6

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
_MIN_RATE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights that compute a text's evidence: its log odds minus the log odds of `base_rate`."""

    weights: np.ndarray
    base_rate: float


def url_hierarchy_columns(url: str | Column) -> dict[str, Column]:
    """Return `host` (without `www.`) and `path` (first directory) for `withColumns`. Both are null for invalid URLs."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return {
        "host": host,
        "path": regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1),
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Fit the classifier on the full text of up to `max_examples` documents labeled 0 or 1 in `labels`.

    Documents are sampled by a hash of `doc_id`. Multiple labels for an ID are averaged, and null labels are ignored.
    If there are no training examples, the model has all-zero weights.
    """
    sampled_labels = (
        labels.where(f"doc_id IS NOT NULL AND {quote(label_col)} IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(target=f"avg(double({quote(label_col)}))"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def featurize(texts: pa.Array, keys: pa.Array, targets: pa.Array):
        return keys, targets, matrix_rows(_extract_features(TextBatch.of(texts)))

    sample = (
        map_slices(
            examples.selectExpr("text", "xxhash64(doc_id, text) AS key", "target"),
            "key bigint, target double, features array<float>",
            featurize,
        )
        .dropDuplicates(["key"])
        .orderBy("key")
        .limit(max_examples)
        .toArrow()
    )
    if not sample.num_rows:
        return QualityModel(np.zeros(_N_FEATURES), 0.5)
    targets = sample["target"].to_numpy()
    base_rate = float(targets.sum() + 1) / (len(targets) + 2)
    return QualityModel(
        _fit_logistic(
            lists_to_matrix(sample["features"]), targets, _logit(base_rate), l2_penalty
        ),
        base_rate,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add each document's `quality` probability and a `kept` flag that is true when it is at least `threshold`.

    The score's components are also added: `evidence`, the text's log likelihood ratio, and the rates
    `host_prior` and `path_prior`. Both priors are leave-one-out estimates, to avoid counting the document twice.

    A text with no words gets null evidence and quality 0, and counts as low quality in its site's priors. A null
    host or path forms its own group. Duplicate rows are all counted and get the same result. If `keep_text` is
    false, the text is neither staged nor returned. Texts are never truncated and need about 30 times their size in
    task memory. Empty input produces empty output. Input columns that share a name with an added one are replaced.
    """

    def compute_evidence(texts: pa.Array):
        features = _extract_features(TextBatch.of(texts))
        return [
            pa.array((features * model.weights).sum(axis=1), mask=~features.any(axis=1))
        ]

    def doc_rate_expr(evidence_col: str) -> str:
        return _sigmoid(f"{evidence_col} + {double(_logit(model.base_rate))}")

    evidence_df = add_columns(docs, "evidence double", compute_evidence, "text")
    evidence_df = materialize(evidence_df if keep_text else evidence_df.drop("text"))
    key_exprs = (f"{group_key([host])} AS host", f"{group_key([host, path])} AS path")
    path_stats = materialize(
        evidence_df.selectExpr(*key_exprs, f"{doc_rate_expr('evidence')} AS rate")
        .groupBy("host", "path")
        .agg(
            *named_columns(n="count(1)", total="sum(rate)", squares="sum(rate * rate)")
        )
    )
    host_stats, corpus_stats = materialize_with(
        path_stats.groupBy("host").agg(
            *named_columns(
                host_n="sum(n)",
                host_total="sum(total)",
                squares="sum(squares)",
                n_paths="count(1)",
                path_squares="sum(total * total / n)",
                path_size="sum(double(n) * n) / sum(n)",
            )
        ),
        **_NestedAnova.AGGREGATES,
    )
    anova = _NestedAnova(**{name: value or 0.0 for name, value in corpus_stats.items()})

    def shrunk_rate_expr(
        total_col: str, count_col: str, prior: str, strength: float
    ) -> str:
        rate = f"({total_col} - own + {double(strength)} * {prior}) / ({count_col} - 1 + {double(strength)})"
        return f"least(greatest({rate}, {double(_MIN_RATE)}), {double(1 - _MIN_RATE)})"

    corpus_rate = (anova.total + 2 * model.base_rate) / (anova.n + 2)
    group_stats = join_lookup(
        path_stats, host_stats.select("host", "host_n", "host_total"), ["host"]
    ).drop("host", "squares")
    keyed_docs = evidence_df.drop(
        "host_prior", "path_prior", "quality", "kept"
    ).selectExpr("struct(*) AS doc", key_exprs[1])
    return (
        join_lookup(keyed_docs, group_stats, ["path"])
        .withColumn("own", expr(doc_rate_expr("doc.evidence")))
        .withColumn(
            "host_prior",
            expr(
                shrunk_rate_expr(
                    "host_total", "host_n", double(corpus_rate), anova.host_strength
                )
            ),
        )
        .withColumn(
            "path_prior",
            expr(shrunk_rate_expr("total", "n", "host_prior", anova.path_strength)),
        )
        .withColumn(
            "quality",
            expr(_sigmoid("doc.evidence + ln(path_prior / (1 - path_prior))")),
        )
        .selectExpr(
            "doc.*",
            "host_prior",
            "path_prior",
            "quality",
            f"quality >= {double(threshold)} AS kept",
        )
    )


@dataclass(frozen=True)
class _NestedAnova:
    """Sufficient statistics for a nested ANOVA of document rates: paths within hosts within the corpus."""

    n: float
    total: float
    squares: float
    n_hosts: float
    host_squares: float
    host_size: float
    n_paths: float
    path_squares: float
    path_sizes: float

    AGGREGATES = {
        "n": "sum(host_n)",
        "total": "sum(host_total)",
        "squares": "sum(squares)",
        "n_hosts": "count(1)",
        "host_squares": "sum(host_total * host_total / host_n)",
        "host_size": "try_divide(sum(double(host_n) * host_n), sum(host_n))",
        "n_paths": "sum(n_paths)",
        "path_squares": "sum(path_squares)",
        "path_sizes": "sum(path_size)",
    }

    @property
    def host_strength(self) -> float:
        return self._strength(
            self.n_hosts,
            self.host_squares,
            1,
            self.total**2 / max(self.n, 1),
            self.host_size,
        )

    @property
    def path_strength(self) -> float:
        return self._strength(
            self.n_paths,
            self.path_squares,
            self.n_hosts,
            self.host_squares,
            self.path_sizes,
        )

    def _strength(
        self,
        n_groups: float,
        group_squares: float,
        n_parents: float,
        parent_squares: float,
        sizes: float,
    ):
        """Estimate the parent prior's pseudo-count as the ratio of within-group to between-group variance."""
        min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
        if not n_parents < n_groups < self.n:
            return max_strength
        within_var = max(self.squares - group_squares, 0) / (self.n - n_groups)
        between_var = (
            group_squares - parent_squares - (n_groups - n_parents) * within_var
        ) / (self.n - sizes)
        return (
            min(max(within_var / between_var, min_strength), max_strength)
            if between_var > 0
            else max_strength
        )


def _extract_features(texts: TextBatch) -> np.ndarray:
    """Return square-rooted byte and hashed-word frequencies, repetition metrics, log length and an intercept.

    All features are 0 for a text with no words.
    """
    words = texts.lower().words()
    n_words = np.diff(words.bounds)

    def sqrt_frequencies(
        bucket_ids: np.ndarray, bounds: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            parent_indices(bounds) * n_buckets + bucket_ids,
            minlength=len(texts) * n_buckets,
        )
        return np.sqrt(
            counts.reshape(-1, n_buckets) / np.maximum(np.diff(bounds), 1)[:, None]
        )

    def duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
        starts, bounds = words.runs(ngram_size)
        _, distinct_bounds = deduplicate_lists(
            words.run_hashes(starts, ngram_size), bounds
        )
        return np.diff(bounds - distinct_bounds) / np.maximum(np.diff(bounds), 1)

    n_adjacent_repeats = n_words - np.diff(
        np.searchsorted(run_starts(words.hashes, words.bounds), words.bounds)
    )
    features = np.column_stack(
        [
            sqrt_frequencies(texts.data, texts.bounds, 256),
            sqrt_frequencies(
                (words.hashes % _WORD_BUCKETS).astype(np.int64),
                words.bounds,
                _WORD_BUCKETS,
            ),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
            np.sqrt(n_adjacent_repeats / np.maximum(n_words, 1)),
            np.log1p(n_words) / 10,
            np.ones(len(texts)),
        ]
    )
    return (features * (n_words > 0)[:, None]).astype(np.float32)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, offset: float, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression using Newton's method with step halving.

    The L2 penalty makes the loss strictly convex, which ensures convergence.
    """

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return float(
            (np.logaddexp(0, logits) - targets * logits).sum()
            + l2_penalty / 2 * weights @ weights
        )

    features = features.astype(np.float64)
    weights, logits = np.zeros(features.shape[1]), np.full(len(targets), offset)
    while True:
        probabilities = (1 + np.tanh(logits / 2)) / 2
        gradient = features.T @ (probabilities - targets) + l2_penalty * weights
        scaled_features = (
            features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + l2_penalty * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step <= _NEWTON_TOLERANCE * len(targets):
            return weights
        logit_step = features @ step
        current_loss = loss(weights, logits)
        while loss(weights - step, logits - logit_step) > current_loss:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights - step, logits - logit_step


def _logit(rate: float) -> float:
    return log(rate / (1 - rate))


def _sigmoid(log_odds: str) -> str:
    return f"coalesce(1 / (1 + exp(-({log_odds}))), 0D)"
