import random
import re
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordinal.llm import queries
from ordinal.llm.word_cache import vocabulary_path
from ordinal.plans.staging import materialize
from ordinal.sources.tables import load_table
from tests.llm import test_line_dedup, test_minhash_dedup, test_substring_dedup
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    long_text,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_packing import (
    expected_pieces,
    lengths_by_sequence,
    reference_best_fit,
)
from tests.llm.test_quality_rules import reference_keep_flags
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def empty_tables(dataset, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (
        f"{table}.parquet"
        for table in ("documents", "labels", "embeddings", "benchmark", "pages")
    ):
        pq.write_table(
            pq.read_schema(Path(dataset, name)).empty_table(), data_dir / name
        )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 200) for _ in range(12)]
    passage = generate_prose(rng, 60)
    rows = [
        *(
            (n, f"{text}\nShare this page", "xa", f"site{n}")
            for n, text in enumerate(clean_texts)
        ),
        (20, generate_prose(rng, 100).replace(" ", "### "), "xa", "site0"),
        (21, f"{clean_texts[5]} ending", "xa", "site0"),
        (22, f"{passage} {(suffix := generate_prose(rng, 100))}", "xa", "site0"),
        (23, f"{(prefix := generate_prose(rng, 100))} {passage}", "xa", "site0"),
        (24, passage, "xa", "site0"),
        *make_edge_case_rows(),
    ]
    docs, stage_outputs = (
        with_clashing_columns(make_documents_df(spark, rows), "kept", "n_removed"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            [
                row
                for row in assert_clashing_columns_preserved(docs)
                if row.doc_id in range(100)
            ]
        )
    assert [
        {row.doc_id for row in output} - set(range(12)) for output in stage_outputs
    ] == [
        {21, 22, 23, 24},
        {21, 22, 23, 24},
        {22, 23, 24},
        {22, 23},
    ]
    expected_texts = dict(enumerate(clean_texts)) | {
        0: rows[0][1],
        22: f"{passage} {suffix}",
        23: f"{prefix} ",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_outputs[-1]} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }

    decode = Tokenizer.from_file(vocabulary_path(queries.PACKING_TOKENIZER)).decode
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "")
        .where("doc_id BETWEEN 0 AND 99")
        .collect()
    )
    assert {
        row.doc_id: decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    } == expected_texts


def reference_pipeline(rows):
    """Yield the (doc_id, text) pairs expected to reach the final packing stage."""
    rows = list(compress(rows, reference_keep_flags(rows)))
    rows = [
        (doc_id, text)
        for doc_id, text, _ in test_line_dedup.reference_line_dedup(rows, 10, True)
        if words_of(text)
    ]
    rows = list(
        compress(
            rows,
            (
                kept
                for *_, kept in test_minhash_dedup.reference_minhash_dedup(rows, 5, 80)
            ),
        )
    )
    for (doc_id, text), (_, _, removed, kept) in zip(
        rows, test_substring_dedup.reference_substring_dedup(rows, 50)
    ):
        indent, *words = re.split(r"(?<!\S)(?=\S)", text, flags=re.ASCII)
        if kept:
            yield doc_id, indent + "".join(np.delete(np.array(words, object), removed))


def assert_packed(packed, expected_texts):
    pieces = list(
        expected_pieces(
            expected_texts, vocabulary_path(queries.PACKING_TOKENIZER), 1024
        )
    )
    assert_rows_equal(packed.drop("sequence_id", "offset"), pieces)
    assert lengths_by_sequence(packed.collect(), 1024) == reference_best_fit(
        [piece[3] for piece in pieces], 1024
    )


def test_end_to_end_run_matches_reference_pipeline(spark, dataset):
    data_dir = str(Path(dataset).with_name("sf0.001"))
    rows = (
        load_table(spark, data_dir, "documents")
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
    assert_packed(corpus_pipeline.run(spark, data_dir), reference_pipeline(rows))


def test_all_stages_process_long_texts_in_full(spark, tmp_path):
    rng = random.Random(1)
    short_texts = [f"{generate_prose(rng, 200)}\nShare this page" for _ in range(12)]
    passage = " ".join(short_texts[1].split()[:60])
    rows = [(n, text, "xa", f"site{n}") for n, text in enumerate(short_texts)]
    rows += [
        (20, f"{long_text()} {passage}\nShare this page", "xa", "a"),
        (21, f"{long_text()} ending", "xa", "a"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_texts = [
        (0, short_texts[0]),
        *((n, short_texts[n].split("\n")[0]) for n in range(1, 12)),
        (20, f"{long_text()} "),
    ]
    assert_packed(corpus_pipeline.run(spark, str(tmp_path)), expected_texts)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_classifier,
        queries.language_id,
        queries.embedding_dedup,
        queries.bpe_round_trip,
        queries.lm_scoring,
        queries.line_dedup,
        queries.best_fit_packing,
        queries.substring_dedup,
        queries.quality_rules,
        queries.minhash_dedup,
        queries.lexical_search,
        queries.warc_round_trip,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
