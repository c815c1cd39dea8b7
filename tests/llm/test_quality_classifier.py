import random
from collections import defaultdict
from math import exp

import numpy as np
import pytest

from ordinal.llm import queries
from ordinal.llm.quality_classifier import (
    score_quality,
    train_quality_model,
    url_hierarchy_columns,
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

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text(rng, is_good):
    """Generate synthetic prose, adding symbol noise unless `is_good` is true."""
    return (
        generate_prose(rng, 60)
        if is_good
        else generate_prose(rng, 60).replace(" ", "$$$ ")
    )


def reference_prior_strength(groups_by_parent):
    """Estimate prior strength by the method of moments: within-group variance over variance between sibling groups."""
    groups = [np.array(group) for siblings in groups_by_parent for group in siblings]
    within_var = sum(((group - group.mean()) ** 2).sum() for group in groups) / sum(
        len(group) - 1 for group in groups
    )
    excess_sum_sq = weight = 0
    for siblings in groups_by_parent:
        pooled = np.concatenate(siblings)
        excess_sum_sq += sum(
            len(group) * (np.mean(group) - pooled.mean()) ** 2 for group in siblings
        )
        excess_sum_sq -= (len(siblings) - 1) * within_var
        weight += len(pooled) - sum(len(group) ** 2 for group in siblings) / len(pooled)
    return max(1, within_var * weight / excess_sum_sq)


def reference_priors(rows, base_rate):
    """Yield the leave-one-out host and path priors for each row."""
    rates = [1 / (1 + exp(-row.evidence) * (1 - base_rate) / base_rate) for row in rows]
    hosts = defaultdict(lambda: defaultdict(list))
    for row, rate in zip(rows, rates):
        hosts[row.source][row.lang].append(rate)
    host_strength = reference_prior_strength(
        [[sum(paths.values(), []) for paths in hosts.values()]]
    )
    path_strength = reference_prior_strength(
        [[*paths.values()] for paths in hosts.values()]
    )
    assert min(host_strength, path_strength) > 1

    global_rate = (sum(rates) + 2 * base_rate) / (len(rates) + 2)
    for row in rows:
        host_peers = [
            (rate, doc.lang)
            for doc, rate in zip(rows, rates)
            if doc is not row and doc.source == row.source
        ]
        host_prior = (
            sum(rate for rate, _ in host_peers) + host_strength * global_rate
        ) / (len(host_peers) + host_strength)
        path_rates = [rate for rate, path in host_peers if path == row.lang]
        yield host_prior, (sum(path_rates) + path_strength * host_prior) / (
            len(path_rates) + path_strength
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [*((n, generate_text(rng, n % 2)) for n in range(60)), *make_edge_case_rows()],
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (0, 0),
        (1, None),
        (None, 1),
        (1_000, 0),
        (777, 1),
    ]
    return train_quality_model(
        docs, table(spark, labels, LABEL_SCHEMA), max_examples=50
    )


def test_priors_shrink_for_small_sites_and_track_observed_rate_for_large_sites(
    spark, model, tiny_tasks
):
    rng = random.Random(1)
    site_labels = {
        ("good", "a"): [1] * 40,
        ("spam", "a"): [0] * 38 + [1] * 2,
        ("mixed", "articles"): [1] * 17 + [0] * 3,
        ("mixed", "tags"): [0] * 17 + [1] * 3,
        ("mixed", "new"): [1],
        ("small", "a"): [0, 0],
        ("single", "a"): [0],
    }
    rows = [
        (generate_text(rng, label), path, host)
        for (host, path), labels in site_labels.items()
        for label in labels
    ]
    docs = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    scored = score_quality(docs, model, "source", "lang").collect()
    last_by_site = {(row.source, row.lang): row for row in sorted(scored)}
    global_rate = np.mean(
        [label for labels in site_labels.values() for label in labels]
    )

    assert last_by_site["single", "a"].path_prior == pytest.approx(
        global_rate, abs=0.02
    )
    spam_prior, small_prior, good_prior = (
        last_by_site[host, "a"].host_prior for host in ("spam", "small", "good")
    )
    assert spam_prior < 0.1 < small_prior < global_rate < 0.9 < good_prior
    assert last_by_site["mixed", "new"].path_prior == pytest.approx(
        last_by_site["mixed", "new"].host_prior
    )
    assert (
        last_by_site["mixed", "tags"].path_prior < 0.25
        and last_by_site["mixed", "articles"].path_prior > 0.75
    )
    for row in scored:
        odds = exp(row.evidence) * row.path_prior / (1 - row.path_prior)
        assert row.quality == pytest.approx(odds / (1 + odds)) and row.kept == (
            odds >= 1
        )


def test_priors_match_reference_empirical_bayes(spark, model):
    rng, rows = random.Random(2), []
    for host, path in np.ndindex(12, 3):
        good_rate = 0.1 + 0.04 * host + 0.18 * path
        rows += [
            (generate_text(rng, rng.random() < good_rate), str(path), str(host))
            for _ in range(1 + 7 * host % 23)
        ]
    docs = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    scored = score_quality(docs, model, "source", "lang").collect()
    for row, expected in zip(
        scored, reference_priors(scored, model.base_rate), strict=True
    ):
        assert (row.host_prior, row.path_prior) == pytest.approx(expected)


def test_scores_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "host",
        "path",
        "Quality",
        "kept",
        "evidence",
    )
    rows = assert_clashing_columns_preserved(
        score_quality(docs, model, "source", "lang")
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            0 < row.quality <= 1
            if words_of(row.text)
            else (row.evidence, row.quality, row.kept) == (None, 0, False)
        )


def test_evidence_is_zero_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    (row,) = score_quality(
        docs,
        train_quality_model(docs, table(spark, [], LABEL_SCHEMA)),
        "source",
        "lang",
    ).collect()
    assert (row.evidence, row.quality, row.kept) == (0, 0.5, True)


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.com/news/1.html?a=/b/",
        "http://blog.example.org/5",
        "not a url",
        None,
    ]
    rows = (
        table(spark, enumerate(urls), "n int, url string")
        .withColumns(url_hierarchy_columns("url"))
        .orderBy("n")
        .collect()
    )
    assert [row[2:] for row in rows] == [
        ("example.com", "news"),
        ("blog.example.org", ""),
        *[(None, None)] * 2,
    ]


def test_held_out_accuracy(spark, dataset):
    docs, labels = (
        load_table(spark, dataset, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs,
        train_quality_model(docs, labels.where("doc_id % 2 = 0")),
        "source",
        "lang",
    )
    held_out = (
        scored.select("doc_id", "kept")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in held_out if row.quality]) > 0.97
    assert np.mean([row.kept for row in held_out if not row.quality]) < 0.15


def test_query_scores_every_document(spark, dataset):
    rows = queries.quality_classifier(spark, dataset).collect()
    docs = load_table(spark, dataset, "documents").collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc.doc_id for doc in docs)
    assert 0.8 < np.mean([row.kept for row in rows]) < 0.9
