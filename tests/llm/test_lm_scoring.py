import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from ordinal.llm import queries
from ordinal.llm.lm_scoring import score_texts, train_ppm, train_unigrams
from ordinal.llm.ppm import ContextLevel, extract_ngrams
from ordinal.llm.text import TextBatch
from ordinal.sources.tables import load_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words_of,
)


def events(text, order):
    symbols = ["start"] * order + [*lower(text).encode(), "end"]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def build_reference_ppm_scorer(train_texts, order):
    context_counts = defaultdict(Counter)
    for (context, symbol), n in Counter(
        event for text in train_texts for event in events(text, order)
    ).items():
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += n

    @cache
    def log_prob(context, symbol):
        total, excluded = 0, set()
        for backoff in range(order + 1):
            counts = {
                sym: n
                for sym, n in context_counts[context[backoff:]].items()
                if sym not in excluded
            }
            if counts:
                total += log10(
                    counts.get(symbol, len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if symbol in counts:
                return total
            excluded |= counts.keys()
        return total - log10(256 - len(excluded))

    return lambda text: sum(
        n * log_prob(*event) for event, n in Counter(events(text, order)).items()
    )


def build_reference_unigram_scorer(train_texts):
    counts = Counter(
        token for text in train_texts for token in [*words_of(lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*words_of(lower(text)), None]]
        return (
            sum(log10((n + 0.5) / smoothed_total) for n in freqs),
            len(freqs),
            sum(n > 0 for n in freqs),
        )

    return score, counts.total()


def test_ppm_probabilities_sum_to_one_for_any_context():
    ngrams, _ = extract_ngrams(
        TextBatch.of(pa.array(["abracadabra", "cadabra abba", ""])), 3
    )
    trie = ContextLevel.grow(ngrams, np.ones(len(ngrams)), 3)
    for context in (b"abr", b"bra", b"xra", b"xxa", b"xxx", b"\xfe\xfe\xfe"):
        continuations = (int.from_bytes(context) << 8) + np.arange(256)
        assert (10 ** trie.log_probabilities(continuations)).sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_common_units"), [(4, 20), (2, 10_000)])
def test_edge_case_scores_match_reference_models(spark, order, max_common_units):
    rng = random.Random(0)
    train_rows = [
        *((n, generate_prose(rng, 30)) for n in range(20)),
        *make_edge_case_rows()[:7],
    ]
    rows = [*train_rows[:3], *make_edge_case_rows()]
    train_df = make_documents_df(spark, train_rows)
    models = {"words": train_unigrams(train_df), "ppm": train_ppm(train_df, order)}
    docs = with_clashing_columns(
        make_documents_df(spark, [(*row, row[1]) for row in rows]), "PPM"
    )
    scored = assert_clashing_columns_preserved(
        score_texts(docs, models, max_common_units)
    )

    texts = [text for _, text in train_rows]
    score_ppm, (score_unigram, _) = build_reference_ppm_scorer(
        texts, order
    ), build_reference_unigram_scorer(texts)
    assert len(scored) == len(rows)
    for row in scored:
        assert row.ppm.log_prob == pytest.approx(score_ppm(row.lang), rel=1e-9)
        assert tuple(row.words) == pytest.approx(score_unigram(row.lang), rel=1e-9)


def test_untrained_model_is_uniform(spark):
    scored = score_texts(
        make_documents_df(spark, [(1, "abc")]).select("text"),
        {"ppm": train_ppm(make_documents_df(spark, []))},
    )
    assert tuple(scored.first().ppm) == pytest.approx((-4 * log10(256), 4, 0))


def test_query_matches_reference_models(spark, dataset):
    texts = dict(
        load_table(spark, dataset, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    score_unigram, n_train_tokens = build_reference_unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    score_ppm = build_reference_ppm_scorer(
        (text for doc_id, text in texts.items() if doc_id not in held_out), 4
    )
    rows = queries.lm_scoring(spark, dataset).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            n_train_tokens,
        )
        assert (row.base_score, row.n_tokens, row.n_known) == pytest.approx(
            score_unigram(texts[row.doc_id]), rel=1e-9
        )
        assert row.score == pytest.approx(score_ppm(texts[row.doc_id]), rel=1e-9)
    train_bpb, held_out_bpb = (
        np.median([row.bits_per_byte for row in rows if row.held_out == is_held_out])
        for is_held_out in (False, True)
    )
    assert train_bpb < held_out_bpb < 2.6
