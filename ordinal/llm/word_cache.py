"""Caches token ids so that each distinct word is tokenized once per task.

A byte-level tokenizer never merges across matches of its split pattern. A text can therefore be split at any
guaranteed match boundary, and the token ids of the chunks (mostly single words) looked up instead of recomputed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ordinal.llm.text import TextBatch, binary_array, counts_to_bounds, list_array

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Use larger slices than usual because the cached chunks are rehashed for every slice.
SLICE_BYTES = 3 << 20
_CACHE_BYTES = 6 << 20
_CHUNKS_PER_CALL = 512

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts as lists of token ids, given a function that encodes pre-tokens (split pattern matches).

    The cache keeps the first chunks it sees, up to a fixed size, since common words tend to appear early.
    """

    def __init__(self, encode_pre_tokens: Callable[[list[bytes]], list[list[int]]]):
        self._encode_pre_tokens = encode_pre_tokens
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch.of(texts)
        split_points = _find_safe_split_points(batch)
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, binary_array(batch.data, split_points)]
        ).dictionary_encode()
        chunks = dict_encoded.dictionary
        id_arrays = [self._ids]
        for start in range(n_cached, len(chunks), _CHUNKS_PER_CALL):
            id_arrays.append(
                self._encode_chunks(chunks[start : start + _CHUNKS_PER_CALL])
            )
        ids = pa.concat_arrays(id_arrays)

        n_to_cache = int(
            np.searchsorted(TextBatch.of(chunks).bounds[1:], _CACHE_BYTES, "right")
        )
        self._chunks, self._ids = chunks[:n_to_cache], ids[:n_to_cache]
        return _concat_lists(
            ids.take(dict_encoded.indices[n_cached:]),
            np.searchsorted(split_points, batch.bounds),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pretokenize = _build_pretokenizer()
        matches = [
            pretokenize(chunk.decode(errors="replace"))
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        ids = self._encode_pre_tokens(
            [match.encode() for chunk_matches in matches for match in chunk_matches]
        )
        return _concat_lists(
            pa.array(ids, self._ids.type), counts_to_bounds(list(map(len, matches)))
        )


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that finds all matches of the split pattern.

    The faster `regex` module classifies some recent Unicode characters as letters or digits that the tokenizer
    libraries do not recognize. Python treats those as non-printable, so chunks that may contain one fall back to
    the slower `tokenizers` engine.
    """
    fast = regex.compile(SPLIT_PATTERN).findall
    exact = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    return lambda chunk: (
        fast(chunk)
        if chunk.isascii() or chunk.isprintable()
        else [match for match, _ in exact(chunk)]
    )


def _concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive bounds."""
    return list_array(lists.values, lists.offsets.to_numpy()[bounds])


def _find_safe_split_points(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets where the texts can be split without changing any match of the split pattern."""
    data = texts.data
    is_non_space = data > 0x20
    for lead_byte in _WIDE_SPACE_LEADS:
        is_non_space &= data != lead_byte
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_last_newline = (data[:-1] == ord("\n")) & is_non_space[1:]
    is_last_space = (data[:-1] == ord(" ")) & is_non_space[1:]
    # Ignore the lookahead at the end of each text, since the following byte belongs to the next text.
    text_ends = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(data))] - 1
    is_last_newline[text_ends] = is_last_space[text_ends] = False

    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_last_newline | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_split_point[:-2] |= is_last_newline | is_last_space
    is_split_point[texts.bounds] = True
    return np.flatnonzero(is_split_point)
