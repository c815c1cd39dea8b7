import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordinal.llm import queries, word_cache
from ordinal.llm.bpe import MinimalPerfectHash, Vocabulary, decode_ids, encode_texts
from ordinal.llm.word_cache import SPLIT_PATTERN, WordCache, vocabulary_path
from ordinal.sources.tables import load_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table

# Text fragments that exercise the different branches of the split pattern.
FRAGMENTS = [*" \n\t\r'sdA1.\x1c\x7f\x85\xa0é 　日٣", "  ", "'ll", "the", "\U0001f642"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(vocabulary_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(vocabulary_path(queries.MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("n", [1, 2, 3, 100, 5_000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(n))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunking_preserves_token_ids(vocabulary, expected_ids, texts):
    assert WordCache(vocabulary.encode).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_code_point_splitting_matches_tiktoken(vocabulary, expected_ids):
    # After a letter or digit, the contraction is a separate match. Other symbols consume the apostrophe instead.
    words = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [" ".join(words[start : start + 64]) for start in range(0, len(words), 64)]
    actual = WordCache(vocabulary.encode).encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_full_cache_preserves_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 12)
    cache = WordCache(vocabulary.encode)
    for text in [
        "unquestionably long first word",
        "a b c d e f g h",
        "h g f unquestionably a",
        "",
    ]:
        assert cache.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    docs_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "DECODED"
    )
    rows = assert_clashing_columns_preserved(
        decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.ids == expected_ids(row.text) and row.decoded == (row.text or "").encode()
        for row in rows
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary, expected_ids):
    id_lists = [None, [], [None], [-1], [5, 10**6], expected_ids("fine")]
    decoded_df = decode_ids(
        table(spark, enumerate(id_lists), "n int, ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"fine",
    ]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_query_matches_reference(spark, dataset, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    docs = load_table(spark, dataset, "documents").collect()
    assert_rows_equal(
        queries.bpe_round_trip(spark, dataset),
        [(doc.doc_id, *compute_count_and_digests(doc.text)) for doc in docs],
    )
