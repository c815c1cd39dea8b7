import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ordinal.llm import minhash_dedup, queries, sketches
from ordinal.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from ordinal.llm.sketches import (
    ShingleSets,
    band_keys,
    choose_band_shape,
    estimate_similarity,
    max_differing_bits,
    odd_sketches,
)
from ordinal.llm.tiles import tile_groups
from tests.event_log import EventLog
from tests.llm.support import (
    assert_clashing_columns_preserved,
    find_component_ids,
    make_documents_df,
    apply_random_edits,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal


def reference_minhash_dedup(rows, width, threshold_pct):
    def build_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [build_shingles(words_of(lower(text))) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, sets, find_component_ids(ids, edges)
        )
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_pairs_at_threshold_pass_lsh_and_sketch_filters():
    texts = [
        make_numbered_words(f"p{pair}w", 0, size)
        for size in (100, 85)
        for pair in range(500)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).min_hashes()
    bands = band_keys(signatures, *choose_band_shape(0.85))
    bitmaps = odd_sketches(signatures).view(np.uint64)
    hamming_distances = np.bitwise_count(bitmaps[:500] ^ bitmaps[500:]).sum(axis=1)
    estimates = estimate_similarity(hamming_distances)
    assert abs(estimates.mean() - 0.85) < 0.004 and estimates.std() < 0.016
    assert (
        hamming_distances.max()
        <= max_differing_bits(0.85)
        < np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum()
    )
    assert (bands[:500] == bands[500:]).any(axis=1).all()


def test_transitive_chains_large_clusters_and_edge_cases_match_reference(
    spark, tiny_tasks
):
    rng = random.Random(0)
    base = generate_prose(rng, 120)
    texts = [
        *(make_numbered_words("chain", 6 * step, 6 * step + 102) for step in range(12)),
        *(
            apply_random_edits(rng, base, n_edits)
            for n_edits in (1, 2, 3, 4)
            for _ in range(6)
        ),
        *[base] * 20,
        base.upper().replace(" ", "\n "),
        *(
            make_numbered_words("at", 0, 102),
            make_numbered_words("at", 0, 87),
            make_numbered_words("below", 0, 102),
            make_numbered_words("below", 0, 86),
        ),
        *("É a", "é a"),
    ]
    rows = [*zip(rng.sample(range(500), len(texts)), texts), *make_edge_case_rows()]
    docs = with_clashing_columns(make_documents_df(spark, rows), "kept")
    assert_rows_equal(
        find_near_duplicates(docs, 3, 0.85, block_size=5),
        reference_minhash_dedup(rows, 3, 85),
    )


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(spark):
    # Each near-duplicate pair shares its LSH buckets with many documents just below the similarity threshold.
    shared_text = make_numbered_words("core", 0, 400)
    rows = [
        (
            n,
            " ".join(
                [
                    shared_text,
                    make_numbered_words(f"twin{n // 2}w", 0, 10),
                    make_numbered_words(f"own{n}w", 0, 26),
                ]
            ),
        )
        for n in range(120)
    ]
    expected = reference_minhash_dedup(rows, 1, 85)
    assert sum(kept for *_, kept in expected) == 60
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows), 1, 0.85, block_size=30),
        expected,
    )


@pytest.fixture
def n_pairs(monkeypatch):
    """Record the number of candidate pairs left to compare in each call to `tile_groups`."""
    counts = []

    def tile_groups_spy(members, *args):
        sizes = (
            members.groupBy("group")
            .agg(expr("count_if(NOT settled)"), expr("count_if(settled)"))
            .collect()
        )
        counts.append(
            sum(
                n_unsettled * (n_unsettled - 1) // 2 + n_unsettled * n_settled
                for _, n_unsettled, n_settled in sizes
            )
        )
        return tile_groups(members, *args)

    monkeypatch.setattr(minhash_dedup, "tile_groups", tile_groups_spy)
    return counts


def test_truncated_copies_do_not_force_all_pairs_comparison_of_large_cluster(
    spark, n_pairs
):
    rows = [(n, f"{make_numbered_words('w', 0, 200)} end{n}") for n in range(1_500)]
    rows += [
        (2_000 + n, make_numbered_words("w", 4 * n, 4 * n + 164)) for n in range(10)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), 1, 0.85)
    assert_rows_equal(
        result_df.groupBy("component_id").count(), [(0, 1_500), (2_000, 10)]
    )
    assert sum(n_pairs) < 1_500**2 / 2


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, n_pairs):
    shuffle_bytes = []
    for n_pages in (2_000, 4_000, 8_000):
        # Pages have a Jaccard similarity of 0.80, but every 100th page differs from the previous one by one word.
        component_ids = [n - (n % 100 == 99) for n in range(n_pages)]
        template = make_numbered_words("shared", 0, 400)
        rows = [
            (n, f"{template} {make_numbered_words(f'p{component_id}w', 0, 49)} end{n}")
            for n, component_id in enumerate(component_ids)
        ]
        log = EventLog(spark)
        result_df = find_near_duplicates(make_documents_df(spark, rows), 3, 0.85)
        assert_rows_equal(
            result_df.select("doc_id", "component_id"), enumerate(component_ids)
        )
        shuffle_bytes.append(
            log.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        )
        assert n_pairs[-1] < n_pages
    assert (
        shuffle_bytes[1] < 2.2 * shuffle_bytes[0]
        and shuffle_bytes[2] < 2.2 * shuffle_bytes[1]
    )


def test_splitting_large_bucket_of_variable_length_pages_misses_no_duplicates(spark):
    rng, rows = random.Random(2), []
    for n in range(400):
        template = [f"shared{k}" for k in range(100) if rng.random() > 0.02]
        site_words = [
            f"site{n // 4}w{k}" for k in rng.sample(range(30), rng.randint(8, 25))
        ]
        rows.append((n, " ".join(template + site_words)))
    expected = reference_minhash_dedup(rows, 1, 85)
    assert 100 < sum(kept for *_, kept in expected) < 350
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows), 1, 0.85, block_size=8),
        expected,
    )


def test_intersection_sizes_accumulate_across_batched_matrix_products(monkeypatch):
    monkeypatch.setattr(sketches, "_MARKS_AT_ONCE", 30)
    sets = ShingleSets.of(
        pa.array(
            [
                make_numbered_words("w", 0, 40),
                make_numbered_words("w", 25, 60),
                None,
                make_numbered_words("w", 0, 99),
            ]
        ),
        1,
    )
    assert sets.intersection_sizes(np.array([0, 2]), np.array([1, 3])).tolist() == [
        [15, 40],
        [0, 0],
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(1)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated = assert_clashing_columns_preserved(
        drop_near_duplicates(with_clashing_columns(make_documents_df(spark, rows)))
    )
    assert sorted(row.doc_id for row in deduplicated) == [3, 7, 8, 9]


def test_raises_when_threshold_is_too_low(spark):
    with pytest.raises(ValueError, match="too low"):
        find_near_duplicates(make_documents_df(spark, []), threshold=0.1)


def test_query_matches_reference_sql(spark, dataset):
    assert_matches_sql(
        queries.minhash_dedup(spark, dataset), queries.MINHASH_DEDUP_SQL, dataset
    )
