import random

import numpy as np
import pytest

from ordinal.llm import queries, substring_dedup
from ordinal.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql


def reference_substring_dedup(rows, width):
    def iter_windows(words):
        return enumerate(
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(words_of(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            pos
            for pos, window in iter_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(width)}
        yield doc_id, len(words), sorted(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_reference(result, rows, width):
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            words_of(row.text),
        )
        for row in result
    ]
    assert all(
        row.n_removed == len(actual_row[2]) for row, actual_row in zip(result, actual)
    )
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, width), key=repr
    )


def test_finds_factor_overlapping_previous_factor():
    words = np.array([1, 2, 3, 4, 5, 9])
    reference = np.array([1, 2, 3, 4, -1, 3, 4, 5, -1])
    assert find_long_factors(
        words, reference, np.array([0, 1, 2]), np.array([0, 1, 5]), 3
    ) == [(0, 5)]


def test_ignores_false_positive_seed():
    words = np.array([1, 2, 3, 4, 5])
    reference = np.array([1, 2, 3, -1, 2, 3, 4, -1])
    assert find_long_factors(
        words, reference, np.array([0, 1, 2]), np.array([0, 4, 4]), 3
    ) == [(0, 4)]


@pytest.mark.parametrize("width", [1, 4, 9])
def test_matches_reference_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(200)
    ]
    assert_matches_reference(
        remove_repeated_passages(make_documents_df(spark, rows), width).collect(),
        rows,
        width,
    )


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(0)
    long = generate_prose(rng, 900)
    passage = generate_prose(rng, 50)
    short = generate_prose(rng, 49)
    texts = [
        long,
        long,
        apply_random_edits(rng, long, 8),
        long.replace(" ", "\n\t"),
        long.upper(),
        f"{short} a",
        f"{short} b",
    ]
    texts += [
        f"{generate_prose(rng, n)} {passage} {generate_prose(rng, 30)}"
        for n in range(40)
    ] + ["la " * 60]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_clashing_columns(make_documents_df(spark, rows), "spans", "N_WORDS")
    assert_matches_reference(
        assert_clashing_columns_preserved(remove_repeated_passages(docs)), rows, 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a  b c\n"), (2, "x\n\na b\tc y  z\n"), (3, None)]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a  b c\n", "x\n\ny  z\n", None]


def test_query_shuffles_texts_once(spark, dataset, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = queries.substring_dedup(spark, dataset)
    assert_matches_sql(result, queries.SUBSTRING_DEDUP_SQL, dataset)
    result.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


def test_passage_in_every_document_does_not_skew_block_references(
    spark, tiny_tasks, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    find_references = substring_dedup._references
    reference_counts = []

    def spy_references(*args):
        references = find_references(*args).toDF("key", "blocks")
        reference_counts.extend(
            n
            for _, n in references.selectExpr("explode(blocks)")
            .groupBy("col")
            .count()
            .collect()
        )
        return references

    monkeypatch.setattr(substring_dedup, "_references", spy_references)
    # Trailing whitespace identifies which document each referenced block came from.
    docs = make_documents_df(
        spark, [(n, generate_prose(random.Random(0), 60) + " " * n) for n in range(48)]
    )
    removed_counts = (
        remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    )
    assert sorted(removed_counts) == [(n, 60 if n else 0) for n in range(48)]
    assert max(reference_counts) <= 8
