"""Check that texts longer than one slice are processed in full. The five pipeline operators are in test_pipeline.py."""

import pytest
from pyspark.sql.functions import expr, struct

from ordinal.llm import queries, word_cache
from ordinal.llm.bpe import Vocabulary, encode_and_decode
from ordinal.llm.language_id import identify_language, train_language_id
from ordinal.llm.lm_scoring import score_texts, train_ppm, train_unigrams
from ordinal.llm.quality_classifier import score_quality, train_quality_model
from tests.llm.support import make_documents_df, long_text, words_of

# Synthetic low-quality text in a different script (Cyrillic).
TEXT_SUFFIX = " ой$ да#" * 2_000


@pytest.fixture(scope="module")
def docs(spark):
    assert len(long_text()) > word_cache.SLICE_BYTES
    return make_documents_df(spark, [(0, long_text()), (1, long_text() + TEXT_SUFFIX)])


@pytest.fixture(scope="module")
def examples(spark):
    return make_documents_df(
        spark, [(0, TEXT_SUFFIX, "xb"), (1, long_text()[:20_000], "xa")]
    )


def collect_column_by_doc_id(df, column):
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def test_quality_evidence_covers_full_text(docs, examples):
    model = train_quality_model(
        examples, examples.selectExpr("doc_id", "doc_id AS quality")
    )
    clean, noisy = collect_column_by_doc_id(
        score_quality(docs, model, "source", "lang", keep_text=False), "evidence"
    )
    assert 0 < noisy < clean


def test_language_id_covers_full_text(docs, examples):
    monolingual, mixed = collect_column_by_doc_id(
        identify_language(docs, train_language_id(examples, n_steps=25)), "score"
    )
    assert monolingual - mixed == pytest.approx(
        len(TEXT_SUFFIX.encode()) / len(long_text()), rel=0.1
    )


def test_bpe_round_trip_covers_full_text(docs):
    vocabulary = Vocabulary.read(word_cache.vocabulary_path(queries.MULTILINGUAL_RANKS))
    assert collect_column_by_doc_id(
        encode_and_decode(docs, vocabulary), expr("string(decoded) = text")
    ) == [True, True]


def test_lm_scoring_covers_full_text(docs, examples):
    scored = score_texts(
        docs, {"ppm": train_ppm(examples), "words": train_unigrams(examples)}
    )
    clean, noisy = collect_column_by_doc_id(scored, struct("ppm", "words"))
    assert (clean.ppm.n_units, clean.words.n_units) == (
        len(long_text()) + 1,
        len(words_of(long_text())) + 1,
    )
    assert (
        noisy.ppm.n_units - clean.ppm.n_units == len(TEXT_SUFFIX.encode())
        and noisy.ppm.log_prob < clean.ppm.log_prob
    )
