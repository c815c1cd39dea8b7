import random
from collections import defaultdict

import pytest

from ordinal.llm import queries
from ordinal.llm.line_dedup import remove_boilerplate
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal


def reference_line_dedup(rows, min_sites, keep_first):
    def normalize(line):
        return line.strip(" \t\v\f\r")

    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _, site in rows:
        for line in filter(None, map(normalize, (text or "").split("\n"))):
            sites_by_line[line].add(site)
            doc_ids_by_line[line] |= {doc_id} - {None}
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[normalize(line)]) < min_sites
            or (
                keep_first
                and doc_id == min(doc_ids_by_line[normalize(line)], default="")
            )
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_lines_by_distinct_site_count_not_frequency(
    spark, tiny_tasks, keep_first
):
    rows = [
        *(
            (n, f"own footer\narticle {n}\n\n shared\r\nshared", None, "large")
            for n in range(40)
        ),
        *((100, "shared", None, "b"), (101, "Shared\n \n\ton two sites", None, "b")),
        *(
            (None, "\nshared\non two sites\n", None, None),
            (102, "on two sites", None, None),
        ),
        *((*row, None, site) for row in make_edge_case_rows() for site in "xxyz"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "n_lines_removed", "site", "document"
    )
    result_rows = assert_clashing_columns_preserved(
        remove_boilerplate(docs_df, min_sites=3, keep_first=keep_first)
    )
    actual = [(row.doc_id, row.text, row.n_lines_removed) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(
        reference_line_dedup(rows, 3, keep_first), key=repr
    )


def test_exact_counts_resolve_borderline_sketch_estimates(spark):
    rng = random.Random(0)
    lines_by_site = defaultdict(list)
    for line_id, n_sites in enumerate([5, 600, *[199, 200] * 15]):
        for site in rng.sample(range(600), n_sites):
            lines_by_site[site].append(f"line {line_id}")
    rows = [
        (site, "\n".join(lines), None, f"site{site}")
        for site, lines in lines_by_site.items()
    ]
    result_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=6
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_removed"),
        reference_line_dedup(rows, 200, False),
    )


def test_query_matches_sql(spark, dataset):
    assert_matches_sql(
        queries.line_dedup(spark, dataset), queries.LINE_DEDUP_SQL, dataset
    )
