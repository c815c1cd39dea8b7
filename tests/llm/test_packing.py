import json
import random
import zlib
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from ordinal.llm import queries
from ordinal.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_best_fit,
    tokenize_pieces,
)
from ordinal.llm.word_cache import vocabulary_path
from ordinal.sources.tables import load_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def group_by_sequence(rows, capacity):
    """Group rows by sequence in offset order, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 7, 3, 4, 5, 0], 10) == (
        [0, 1, 1, 0, 2, 0],
        [0, 0, 7, 6, 0, 10],
        [10, 10, 5],
    )


def reference_best_fit(lengths, capacity):
    """Return the item lengths in each bin after best-fit decreasing. Ties go to the most recently used bin."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, items in enumerate(bins) if sum(items) + length <= capacity
        ]
        best_bin = (
            bins.pop(max(candidates, key=lambda i: (sum(bins[i]), i)))
            if candidates
            else []
        )
        bins.append([*best_bin, length])
    return sorted(bins)


def lengths_by_sequence(rows, capacity):
    return sorted(
        [row.length for row in parts]
        for parts in group_by_sequence(rows, capacity).values()
    )


def test_packing_matches_reference_best_fit(spark):
    lengths = random.Random(1).choices(range(1, 101), k=600)
    rows = pack_best_fit(table(spark, zip(lengths), "length int"), 100).collect()
    assert lengths_by_sequence(rows, 100) == reference_best_fit(lengths, 100)


def test_tree_merge_of_mostly_underfull_bins_is_close_to_global_best_fit(spark):
    lengths = [70] * 600 + [20] * 300
    rows = pack_best_fit(
        table(spark, zip(lengths), "length int"), 100, group_size=32
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(group_by_sequence(rows, 100)) <= 1.02 * len(
        reference_best_fit(lengths, 100)
    )


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    path = vocabulary_path(queries.PACKING_TOKENIZER)
    rows = [*make_edge_case_rows(), (1, " a" * 63), (2, " a" * 64)]
    pieces = tokenize_pieces(
        with_clashing_columns(make_documents_df(spark, rows), "ids", "length"),
        path,
        2,
        64,
    )
    packed = pack_best_fit(pieces, 64)
    assert_rows_equal(
        packed.drop("sequence_id", "offset"), expected_pieces(rows, path, 64)
    )
    expected = {
        sequence_id: (b"".join(row.ids for row in parts), [row.doc_id for row in parts])
        for sequence_id, parts in group_by_sequence(packed.collect(), 64).items()
    }
    assert {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed).collect()
    } == expected


def test_tokenizer_with_normalizer_encodes_full_texts(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(queries.PACKING_TOKENIZER)).read_text())
    path = tmp_path / "lower.json"
    rows = [(1, "The QUICK fox"), (2, None)]
    path.write_text(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))
    assert_rows_equal(
        tokenize_pieces(make_documents_df(spark, rows), str(path), 2, 3),
        expected_pieces(rows, path, 3),
    )


def test_tree_merge_combines_underfull_bins_across_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(1_500)]
    rows = pack_best_fit(
        table(spark, zip(lengths), "length int"), 1_000, group_size=32
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    # Without merging, each of the 47 groups would produce its own underfull bin.
    assert len(group_by_sequence(rows, 1_000)) <= ceil(sum(lengths) / 1_000) + 1


def test_invalid_lengths_get_null_sequence_id(spark):
    items = with_clashing_columns(
        table(spark, zip([None, -1, 11, 0, 5, 5, 10]), "length bigint"), "offset"
    )
    rows = assert_clashing_columns_preserved(pack_best_fit(items, 10))
    assert {row.length for row in rows if row.sequence_id is None} == {None, -1, 11}
    assert (
        len(group_by_sequence([row for row in rows if row.sequence_id is not None], 10))
        == 2
    )


def test_query_packs_all_pieces_with_minimal_padding(spark, dataset):
    docs = load_table(spark, dataset, "documents").select("doc_id", "text").collect()
    pieces = list(
        expected_pieces(docs, vocabulary_path(queries.PACKING_TOKENIZER), 1024)
    )
    packed = queries.best_fit_packing(spark, dataset)
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        len(group_by_sequence(packed.collect(), 1024))
        <= 1.03 * sum(piece[3] for piece in pieces) / 1024
    )
