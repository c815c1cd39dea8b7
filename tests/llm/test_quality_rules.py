import random
from collections import Counter

import numpy as np
import pytest

from ordinal.llm import queries
from ordinal.llm.joins import group_key
from ordinal.llm.quality_rules import (
    RULES,
    QualityRule,
    apply_quality_rules,
    compute_group_quartiles,
)
from ordinal.sources.tables import load_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import table

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signal_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_keep_flags(rows):
    """Yield a keep flag per (id, text, lang, source) row, using exact quartiles of its group's bucketed signals."""

    def compute_signals(text):
        words, (n, n_chars, n_symbols, n_dup_lines, *_) = words_of(
            text
        ), reference_signal_counts(text)
        n_lines = sum(map(bool, map(words_of, text.split("\n"))))
        n_adjacent_repeats = sum(map(str.__eq__, words, words[1:]))
        return (
            n_chars / n,
            n_symbols / n,
            sum(map(str.isupper, text)) / n_chars,
            n_dup_lines / n_lines,
            n_adjacent_repeats / n,
            n,
        )

    non_empty_rows = [row for row in rows if words_of(row[1])]
    values = np.maximum([compute_signals(row[1]) for row in non_empty_rows], 1e-4)
    bucketed = 1.02 ** (np.ceil(np.log(values) / np.log(1.02)) - 0.5)
    for _, text, *group in rows:
        if reference_signal_counts(text)[-1]:
            yield False
            continue
        scopes = (
            bucketed[[[*row[2 : 2 + depth]] == group[:depth] for row in non_empty_rows]]
            for depth in (2, 1)
        )
        peers = next((scope for scope in scopes if len(scope) >= 50), bucketed)
        (q1, median, q3), signals = np.quantile(
            peers, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
        ), compute_signals(text)
        iqr_multiplier = 3 * max(1, median[-1] / signals[-1]) ** 0.5
        yield all(
            max(signals[i] - q3[i], (q1[i] - signals[i]) * rule.two_sided)
            <= iqr_multiplier * (q3[i] - q1[i] or rule.flat_spread)
            for i, rule in enumerate(RULES)
        )


def test_signal_counts_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "C\n", "\n", " \n", "#É\t"]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(120)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "kept", "N_Words", "broken_rules", "base_failed"
    )
    results = assert_clashing_columns_preserved(apply_quality_rules(docs))
    assert len(results) == len(rows)
    for row in results:
        words = words_of(row.text)
        assert tuple(row[name] for name in BASE) == reference_signal_counts(row.text)
        assert row.n_stutters == sum(a == b for a, b in zip(words, words[1:]))
        assert row.n_capitals == sum(map(str.isupper, row.text or ""))
        assert row.kept is (not row.base_failed and not row.broken_rules)


def test_thresholds_adapt_to_language_and_source(spark, tiny_tasks):
    rng = random.Random(1)

    def make_markup_text():
        return generate_prose(rng, 80).replace(" ", "* ", 40)

    def make_long_word_text():
        return generate_prose(rng, 80, "schaft lichkeit ungen keiten")

    groups = {
        ("xa", "news"): [generate_prose(rng, 80) for _ in range(40)]
        + [make_markup_text(), make_long_word_text()],
        ("xa", "wiki"): [make_markup_text() for _ in range(8)],
        ("xa", "tiny"): [make_markup_text(), make_markup_text()],
        (None, "news"): [make_long_word_text() for _ in range(8)],
    }
    rows = [
        (n, text, *group)
        for group, texts in groups.items()
        for n, text in enumerate(texts)
    ]
    rejected = (
        apply_quality_rules(make_documents_df(spark, rows), min_docs=8)
        .where("NOT kept")
        .collect()
    )
    assert sorted((row.source, row.doc_id, *row.broken_rules) for row in rejected) == [
        ("news", 40, "symbols"),
        ("news", 41, "word_length"),
        ("tiny", 0, "symbols"),
        ("tiny", 1, "symbols"),
    ]


def test_outlier_threshold_scales_with_group_iqr(spark):
    text = generate_prose(random.Random(2), 1_000)
    # Symbol counts per 1,000 words. Both groups have the same upper quartile and an IQR well below `flat_spread`.
    groups = {"tight": [8, 9, 10] * 20 + [25], "wide": [0, 5, 10] * 20 + [25]}
    rows = [
        (n, text.replace(" ", "* ", n), "xa", source)
        for source, counts in groups.items()
        for n in counts
    ]
    rejected = (
        apply_quality_rules(make_documents_df(spark, rows)).where("NOT kept").collect()
    )
    assert [(row.source, row.doc_id, *row.broken_rules) for row in rejected] == [
        ("tight", 25, "symbols")
    ]


def test_approximate_quartiles_are_within_one_percent(spark):
    rng = np.random.default_rng(0)
    values = {
        "large": rng.lognormal(size=3_000),
        "other": 50 + rng.random(500),
        "small": np.ones(3),
    }
    rows = [
        (name, 1, float(value)) for name, group in values.items() for value in group
    ]
    signals_df = table(spark, rows, "source string, n_words int, value double")
    quartiles = compute_group_quartiles(
        signals_df, ["source"], [QualityRule("any", "value", 0)], 10
    )
    result_df = quartiles.join(
        signals_df.selectExpr("source", f"{group_key(['source'])} AS group").distinct(),
        "group",
    )
    values["small"] = np.concatenate(list(values.values()))
    assert {row.source: [row.low, row.high] for row in result_df.collect()} == {
        name: pytest.approx(
            list(np.quantile(group, [0.25, 0.75], method="inverted_cdf")), rel=0.01
        )
        for name, group in values.items()
    }


def test_query_keeps_clean_documents_and_rejects_low_quality(spark, dataset):
    docs, labels = (
        load_table(spark, dataset, name) for name in ("documents", "labels")
    )
    rows = (
        queries.quality_rules(spark, dataset)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        tuple(row[name] for name in BASE) == reference_signal_counts(row.text)
        for row in rows
    )
    assert [row.kept for row in rows] == [
        *reference_keep_flags([(0, row.text, row.lang, row.source) for row in rows])
    ]
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.03
