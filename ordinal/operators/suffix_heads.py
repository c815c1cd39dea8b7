"""Sort the suffixes of a sequence by a fixed-length prefix, which gives most of them their final rank in one shuffle.

Each prefix is stored in the `head` column using an order-preserving binary encoding. A small value takes one byte, and
any other takes a tag byte and up to nine digits. The lowest bit of a byte marks the end of a value, so the length of
the longest common prefix (LCP) can be computed without decoding.
"""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.operators.scan import number_rows
from ordinal.plans.ordering import keys_literal_sql
from ordinal.plans.pieces import pieces
from ordinal.plans.ranges import RANGE, SampledRanges, plan_ranges
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.staging import materialize_with

PREFIX_LENGTH = 16

_DIGIT_BITS, _MAX_DIGITS = 7, 9
# Tag order: negative values (nine digits down to one), one tag per small value, larger values by digit count, null.
_NULL_TAG = 2**_DIGIT_BITS - 1
_N_SMALL_VALUES = _NULL_TAG - 2 * _MAX_DIGITS


class _RangeBoundary(NamedTuple):
    """A range's start offset, the prefix and rank of the preceding suffix, and the following prefix if it is tied."""

    start: int
    before: bytes
    rank: int
    after: bytes


def rank_by_prefix(seq: DataFrame) -> DataFrame:
    """Rank each suffix by its prefix, returning `src_idx`, the contiguous position `place`, `rank` and `is_tied`.

    Suffixes with equal prefixes share the rank of the first one. Only that first suffix has `n_shared`, its LCP
    length with the preceding suffix.
    """
    size = max(PREFIX_LENGTH, rows_per_task(seq.sparkSession) // PREFIX_LENGTH)
    numbered = number_rows(
        seq.selectExpr("idx AS src_idx", "bigint(val) AS val"), "src_idx", "place"
    )
    block_expr = f"explode(sequence(greatest(place - {PREFIX_LENGTH - 1}, 0) div {size}, place div {size})) AS block"
    schema = numbered.selectExpr("src_idx", "place", "X'' AS head").schema
    prefixes = (
        numbered.selectExpr("*", block_expr)
        .groupBy("block")
        .applyInArrow(lambda table: _build_prefixes(table, size), schema)
    )
    prefixes, stats = materialize_with(prefixes, n="count(1)")

    ranges = plan_ranges(prefixes, ["head", "place"], known_rows=stats["n"])
    template = prefixes.selectExpr(
        "src_idx", "place", "0L AS rank", "false AS is_tied", "bigint(NULL) AS n_shared"
    )
    return ranges.distribute(prefixes).mapInArrow(
        partial(_rank_sorted_range, _get_range_boundaries(prefixes, ranges), size),
        template.schema,
    )


def _get_range_boundaries(
    prefixes: DataFrame, ranges: SampledRanges
) -> list[_RangeBoundary]:
    """Return the boundary state of each range.

    Each range ends at a sampled split point, so it is enough to count the occurrences of the split points' prefixes.
    """
    splits_sql = keys_literal_sql(prefixes, ranges.order, ranges.splits)
    n_first, n_last = (
        f"count_if(head = get({splits_sql}, {RANGE} - {offset}).k0)"
        for offset in (1, 0)
    )
    summaries = ranges.summarise(prefixes, n="count(1)", n_first=n_first, n_last=n_last)
    boundaries = []
    start = 0
    prev_prefix = b""
    rank = 0
    for split, (summary, next_summary) in zip(ranges.splits, pairwise(summaries)):
        last_prefix = b64decode(json.loads(split)["k0"])
        boundaries.append(
            _RangeBoundary(
                start,
                prev_prefix,
                rank,
                last_prefix if next_summary and next_summary.n_first else b"",
            )
        )
        start += summary.n
        if last_prefix != prev_prefix:
            prev_prefix = last_prefix
            rank = start - summary.n_last
    return [*boundaries, _RangeBoundary(start, prev_prefix, rank, b"")]


def _build_prefixes(table: pa.Table, size: int) -> pa.Table:
    """Build the encoded prefixes for the first `size` positions of a block. The remaining rows are only lookahead."""
    table = table.sort_by("place")
    encoded, value_offsets = _encode_values(table["val"])
    positions = np.arange(min(size, len(table)))
    starts = value_offsets[positions]
    stops = value_offsets[np.minimum(positions + PREFIX_LENGTH, len(table))]
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    data = encoded[
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
    ]
    prefixes = pa.Array.from_buffers(
        pa.binary(), len(positions), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return table[:size].select(["src_idx", "place"]).append_column("head", prefixes)


def _encode_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a column, returning the concatenated bytes and the offsets that delimit each value."""
    values = column.fill_null(0).to_numpy()
    n_digits = 1 + np.searchsorted(
        1 << _DIGIT_BITS * np.arange(1, _MAX_DIGITS),
        np.maximum(values, ~values),
        "right",
    )
    n_digits[(values >= 0) & (values < _N_SMALL_VALUES)] = 0
    tags = _MAX_DIGITS + np.where(
        values < 0, -n_digits, np.minimum(values, _N_SMALL_VALUES - 1) + n_digits
    )
    offsets = np.append(0, np.cumsum(1 + n_digits))
    symbols = np.empty(offsets[-1], np.uint8)
    symbols[offsets[:-1]] = np.where(column.is_null().to_numpy(), _NULL_TAG, tags)
    for digit in range(n_digits.max()):
        (indices,) = np.nonzero(n_digits > digit)
        symbols[offsets[indices + 1] - 1 - digit] = (
            values[indices] >> _DIGIT_BITS * digit
        ) % 2**_DIGIT_BITS
    encoded = symbols << 1
    encoded[offsets[1:] - 1] |= 1
    return encoded, offsets


def _rank_sorted_range(
    neighbours: list[_RangeBoundary], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank one sorted range in chunks of `size` rows."""
    start = None
    for chunk, next_chunk in pairwise(chain(pieces(batches, size), [None])):
        if start is None:
            start, prev_prefix, rank, next_range_prefix = neighbours[
                chunk[RANGE][0].as_py()
            ]
        adjacent_prefixes = pa.array(
            [
                prev_prefix,
                next_chunk["head"][0].as_py() if next_chunk else next_range_prefix,
            ],
            pa.binary(),
        )
        lcps = _common_prefix_lengths(
            pa.concat_arrays(
                [
                    adjacent_prefixes[:1],
                    *chunk["head"].cast(pa.binary()).chunks,
                    adjacent_prefixes[1:],
                ]
            )
        )
        ties = lcps == PREFIX_LENGTH
        ranks = np.maximum.accumulate(
            np.where(ties[:-1], rank, start + np.arange(len(chunk)))
        )
        rank_columns = {
            "rank": ranks,
            "is_tied": ties[:-1] | ties[1:],
            "n_shared": pa.array(lcps[:-1], mask=ties[:-1]),
        }
        yield from pa.table(
            {"src_idx": chunk["src_idx"], "place": chunk["place"], **rank_columns}
        ).to_batches()
        start = start + len(chunk)
        prev_prefix = chunk["head"][-1].as_py()
        rank = ranks[-1]


def _common_prefix_lengths(prefixes: pa.BinaryArray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent prefixes, counted in values rather than bytes."""
    _, offsets, data = prefixes.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(prefixes) + 1)
    data = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    lengths = np.minimum(lengths[:-1], lengths[1:])
    active_pairs = np.arange(len(prefixes) - 1)
    lcps = np.zeros(len(active_pairs), np.int64)
    for byte_idx in range(lengths.max()):
        active_pairs = active_pairs[lengths[active_pairs] > byte_idx]
        active_pairs = active_pairs[
            data[offsets[active_pairs] + byte_idx]
            == data[offsets[active_pairs + 1] + byte_idx]
        ]
        lcps[active_pairs] += data[offsets[active_pairs] + byte_idx] & 1
    return lcps
