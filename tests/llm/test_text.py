import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordinal.llm.batches import iter_batch_slices
from ordinal.llm.text import TextBatch
from tests.llm.support import lower, words_of

FRAGMENTS = [*" \n\t\x0b\x0c\r\x00\x08\x0e\xa0aAZ@[É", "b" * 7, "b" * 31]
TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    words = (
        TextBatch.of(pa.array(["sliced off", *texts], pa.string())[1:]).lower().words()
    )
    token_lists = [words_of(lower(text)) for text in texts]
    assert words.spelled().to_arrow().to_pylist() == [
        word.encode() for tokens in token_lists for word in tokens
    ]
    assert np.diff(words.bounds).tolist() == list(map(len, token_lists))

    ngrams = [
        tuple(tokens[pos : pos + width])
        for tokens in token_lists
        for pos in range(len(tokens) - width + 1)
    ]
    hashes = words.run_hashes(words.runs(width)[0], width).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slices_are_bounded_and_cover_the_batch():
    batch = pa.record_batch(
        {"text": ["a" * 400, None, "b" * 5_000, "c" * 400, "d" * 400]}
    )
    assert [len(texts) for (texts,) in iter_batch_slices([batch], 1_000)] == [
        2,
        1,
        1,
        1,
    ]
