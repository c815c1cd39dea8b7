import math
import random
import re
from collections import Counter

import pytest

from ordinal.llm import lexical_search, queries
from ordinal.llm.lexical_search import search
from tests.event_log import EventLog
from tests.llm.support import (
    make_documents_df,
    long_text,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, table

ITEM_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def reference_search(docs, items, k):
    bags = [(doc_id, Counter(extract_terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(bag) for _, bag in bags)
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def compute_bm25(bag, terms):
        length_norm = 75 + 25 * bag.total() * n_docs // n_terms
        idfs = (
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            for term in terms
        )
        return sum(
            idf * (10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm))
            for idf, term in zip(idfs, terms)
        )

    for item_id, text in items:
        hits = [
            (compute_bm25(bag, extract_terms(text)), doc_id) for doc_id, bag in bags
        ]
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(hits[:k], 1)
            if score
        )


@pytest.fixture(scope="module")
def corpus():
    """Return search items and synthetic documents, including an equivalence class larger than k.

    Two other classes tie on score, so their documents interleave in the ranking.
    """
    rng = random.Random(0)
    docs = [(n, generate_prose(rng, rng.randint(1, 120))) for n in range(80)]
    docs += [(100 + n, f"Alpha, beta! filler{n}") for n in range(30)]
    docs += [(200 + n, ["gamma other", "delta other"][n % 2]) for n in range(10)]
    items = [(n, generate_prose(rng, 6)) for n in range(6)]
    items += [
        (10, "ALPHA alpha beta"),
        (11, "gamma_delta"),
        (11, "gamma_delta"),
        (None, "one two Été 日本語 w7"),
    ]
    items += [
        (12, None),
        (13, ""),
        (14, "?!"),
        (15, "nowhere"),
        (16, make_edge_case_rows()[-4][1]),
    ]
    return docs + make_edge_case_rows(), items


@pytest.mark.parametrize(("k", "block_bytes"), [(7, 1 << 22), (500, 1_000)])
def test_ranking_matches_brute_force_scoring(
    spark, scalable_plans, corpus, k, block_bytes
):
    docs, items = corpus
    input_dfs = (
        with_clashing_columns(df, "bag", "m")
        for df in (make_documents_df(spark, docs), table(spark, items, ITEM_SCHEMA))
    )
    assert_rows_equal(
        search(*input_dfs, k, block_bytes), reference_search(docs, items, k)
    )


def test_hash_collisions_do_not_merge_equivalence_classes(spark, monkeypatch, corpus):
    monkeypatch.setattr(lexical_search, "_CLASS_HASH", "length(bag) % 2L")
    monkeypatch.setattr(lexical_search, "_PRODUCTS_AT_ONCE", 20)
    docs, items = corpus
    assert_rows_equal(
        search(make_documents_df(spark, docs), table(spark, items, ITEM_SCHEMA), 3),
        reference_search(docs, items, 3),
    )


def test_last_term_of_long_text_is_scored(spark):
    docs = [(1, long_text() + " needle"), (2, "hay"), (3, "ka to")]
    items = [(1, "needle ka")]
    assert_rows_equal(
        search(make_documents_df(spark, docs), table(spark, items, ITEM_SCHEMA)),
        reference_search(docs, items, 20),
    )


def test_duplicates_are_pruned_before_shuffle(spark):
    docs_df = spark.range(50_000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'same', 'other') AS text"
    )
    event_log = EventLog(spark)
    result_df = search(docs_df, table(spark, [(1, "same")], ITEM_SCHEMA), k=5)
    assert_rows_equal(
        result_df.select("rank", "doc_id"), [(n + 1, 2 * n) for n in range(5)]
    )
    assert event_log.total("Shuffle Write Metrics", "Shuffle Records Written") < 200


def test_empty_inputs_return_no_rows_and_invalid_k_raises(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None)])
    items_df = table(spark, [(1, "one")], ITEM_SCHEMA)
    for result_df in (
        search(docs_df.limit(0), items_df),
        search(docs_df, items_df.limit(0)),
        search(docs_df.where("doc_id = 2"), items_df),
    ):
        assert (
            result_df.columns == ["item_id", "rank", "doc_id", "score"]
            and result_df.collect() == []
        )
    with pytest.raises(ValueError, match="at least 1"):
        search(docs_df, items_df, k=0)


def test_query_matches_sql(spark, dataset, scalable_plans):
    assert_matches_sql(
        queries.lexical_search(spark, dataset), queries.LEXICAL_SEARCH_SQL, dataset
    )
