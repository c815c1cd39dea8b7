import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ordinal.llm import queries
from ordinal.llm.gru import PADDING_ID, BiGru
from ordinal.llm.language_id import identify_language, train_language_id
from ordinal.llm.text import TextBatch
from ordinal.sources.tables import load_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"xa": "ka to mi ne su", "xb": "brz szcz wy prz ść", "xc": "ой да не го ры"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["xa"] * 200 + ["xb"] * 20 + ["xc"] * 5
    rows = [
        (n, generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [*make_edge_case_rows(), (-1, "123", "digits"), (-2, None, "none")]
    return train_language_id(
        make_documents_df(spark, rows), max_examples=60, n_steps=25
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(
        *(weights.astype(np.float64) for weights in BiGru.random(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 0] = PADDING_ID
    for weights, gradient in zip(network, network.gradient(symbols, labels)[1]):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = network.gradient(symbols, labels)[0]
        weights -= 2 * perturbation
        loss_minus = network.gradient(symbols, labels)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_outputs_use_bidirectional_context_and_ignore_padding():
    network = BiGru.random(2, 4, np.random.default_rng(1))
    labels = network.label(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)
    assert len(set(labels[1, 0])) == 3
    padded = network.label(np.array([[1, 2, 3, PADDING_ID, PADDING_ID]]).T)
    np.testing.assert_allclose(
        padded[:, :, 0], [*labels[:, :, 0], [0, 0], [0, 0]], atol=1e-6
    )


def reference_hidden_states(network, direction, chunk):
    """Yield the GRU hidden state after each byte for one direction, without batching."""
    state = np.zeros(network.candidate_weights.shape[-1])
    for symbol in (257 * direction + byte for byte in chunk):
        gate_logits = (
            network.gate_inputs[:, symbol] + state @ network.gate_weights[:, direction]
        )
        update, reset = 1 / (1 + np.exp(-2 * gate_logits))
        candidate = np.tanh(
            network.candidate_inputs[symbol]
            + (reset * state) @ network.candidate_weights[direction]
        )
        state = (1 - update) * state + update * candidate
        yield state


def reference_probabilities(network, text):
    data, probabilities = text.encode(), []
    for chunk in (data[start : start + 128] for start in range(0, len(data), 128)):
        for states in zip(
            reference_hidden_states(network, 0, chunk),
            [*reference_hidden_states(network, 1, chunk[::-1])][::-1],
        ):
            exp_logits = np.exp(
                sum(map(np.matmul, network.output_weights, states))
                + network.output_bias[:, 0]
            )
            probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(probabilities, axis=0)


def test_predictions_match_reference(spark, model):
    rng = random.Random(3)
    texts = [
        generate_prose(rng, n_words, " ".join(SYLLABLES.values()))
        for n_words in (1, 5, 17, 18, 40, 300)
    ]
    for row in identify_language(
        make_documents_df(spark, enumerate([*texts, "k" * 128, "k" * 129])), model
    ).collect():
        expected = reference_probabilities(model.network, row.text)
        assert (row.lang_pred, row.score) == (
            model.languages[expected.argmax()],
            pytest.approx(expected.max(), 1e-4),
        )


def test_training_samples_all_sections_of_long_text(spark):
    # Each synthetic language has a single document, which switches to different letters about every 10,000 bytes.
    words_by_lang = {
        "xa": ["ab ", "cd ", "ef ", "gh "],
        "xb": ["mn ", "op ", "qr ", "st "],
    }
    rows = [
        (0, "".join(word * 3_333 for word in words), lang)
        for lang, words in words_by_lang.items()
    ]
    model = train_language_id(make_documents_df(spark, rows), n_steps=25)
    probabilities = model.probabilities(
        TextBatch.of(
            pa.array([word * 9 for words in words_by_lang.values() for word in words])
        )
    )
    assert (probabilities[:4, 0] > 0.9).all() and (probabilities[4:, 1] > 0.9).all()


def test_probabilities_are_pooled_over_entire_text(model):
    rng = random.Random(1)
    xa_text = generate_prose(rng, 1_000, SYLLABLES["xa"])
    xb_text = generate_prose(rng, 2_000, SYLLABLES["xb"])
    assert model.languages == ("xa", "xb", "xc")
    xb_fraction = len(xb_text.encode()) / len((xa_text + xb_text).encode())
    assert model.probabilities(TextBatch.of(pa.array([xa_text + xb_text])))[
        0
    ] == pytest.approx([1 - xb_fraction, xb_fraction, 0], abs=0.03)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    rows = [
        *make_edge_case_rows(),
        *(
            (1, generate_prose(rng, 5, syllables), "wrong", lang)
            for lang, syllables in SYLLABLES.items()
        ),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "score", "lang_pred"
    )
    actual = assert_clashing_columns_preserved(identify_language(docs_df, model))
    assert len(actual) == len(rows)
    for row in actual:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in ([row.source] if row.source else model.languages)
                and 1 / 3 <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "words")])
    assert identify_language(docs_df, train_language_id(docs_df)).first()[-2:] == (
        "und",
        0,
    )


def test_query_is_accurate_on_held_out_documents(spark, dataset):
    rows = (
        queries.language_id(spark, dataset)
        .join(load_table(spark, dataset, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
