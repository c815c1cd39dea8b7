import numpy as np
import pytest

from ordinal.llm import embedding_dedup, queries
from ordinal.llm.cells import VoronoiCells, spherical_kmeans
from ordinal.llm.embedding_dedup import find_similar_vectors
from ordinal.llm.tiles import tile_groups
from ordinal.sources.tables import load_table
from tests.llm.support import find_component_ids, with_clashing_columns
from tests.support import INF, NAN, assert_rows_equal, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(points):
    points = points / np.abs(points).max(axis=-1, keepdims=True)
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def rotate_to_cosine(rng, points, cosine):
    """Return random unit vectors with the given cosine similarity to `points`."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal = l2_normalize(
        orthogonal - points * (orthogonal * points).sum(axis=-1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def reference_embedding_dedup(rows):
    points = {
        row: np.array(vector or [], float) for row, (_, vector) in enumerate(rows)
    }
    valid_rows = [
        row for row, point in points.items() if np.isfinite(point).all() and point.any()
    ]
    edges = []
    for dim in {len(points[row]) for row in valid_rows}:
        same_dim_rows = np.array([row for row in valid_rows if len(points[row]) == dim])
        matrix = l2_normalize(np.array([points[row] for row in same_dim_rows]))
        edges += [
            (a, b)
            for a, b in same_dim_rows[np.argwhere(matrix @ matrix.T >= 0.95)].tolist()
            if a != b
        ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows))
    return [
        (vec_id, n, root_id, vec_id == root_id)
        for vec_id, n, root_id in zip(
            ids, degrees.tolist(), find_component_ids(ids, edges)
        )
    ]


def test_kmeans_finds_one_centroid_per_tight_cluster():
    rng = np.random.default_rng(0)
    centres = np.eye(8)[:3]
    centroids = spherical_kmeans(
        rotate_to_cosine(rng, centres[rng.integers(3, size=600)], 0.995).astype("f"),
        20,
        0.95,
    )
    assert len(centroids) == 3 and ((centroids @ centres.T).max(axis=0) > 0.999).all()


def test_clusters_chains_and_edge_cases_match_reference(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    centre = np.eye(6)[[5] * 40]
    angles = np.arange(10) * 0.3
    vectors = [
        *np.concatenate(
            [rotate_to_cosine(rng, centre, 0.999), rotate_to_cosine(rng, centre, 0.96)]
        ).tolist(),
        *np.column_stack([np.cos(angles), np.sin(angles), np.zeros((10, 4))]).tolist(),
        *[[0, 0, 1, 0, 0, 0]] * 30,
        *([0, 0, scale, 0, 0, 0] for scale in (1e300, 1e-300, -1)),
        *[
            None,
            [],
            [0.0] * 6,
            [1, None, 0, 0, 0, 0],
            [NAN] * 6,
            [INF] * 6,
            [1, 2],
            [1, 2.01],
            [0] * 7 + [1],
        ]
        * 2,
    ]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[0]),
        (None, None),
        (3, [5.0]),
    ]
    vectors = with_clashing_columns(table(spark, rows, EMBEDDING_SCHEMA), "kept")
    assert_rows_equal(
        find_similar_vectors(vectors, cell_size=20, recall=1, block_size=16),
        reference_embedding_dedup(rows),
    )


def test_adjacent_dense_clusters_merge_into_one_component(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[1, 0, 0], [0.945, np.sqrt(1 - 0.945**2), 0]])
    rows = list(enumerate(rotate_to_cosine(rng, centres[[0, 1] * 40], 0.998).tolist()))
    expected = reference_embedding_dedup(rows)
    assert sum(kept for *_, kept in expected) == 1
    assert_rows_equal(
        find_similar_vectors(
            table(spark, rows, EMBEDDING_SCHEMA), cell_size=10, recall=1
        ),
        expected,
    )


def make_vectors_with_dense_topic(rng, n):
    """Return unit vectors whose first third form a dense 16-dimensional cluster of pairs just above the threshold."""
    points = l2_normalize(rng.normal(size=(n, 64)))
    directions = l2_normalize(rng.normal(size=(n // 6, 16)))
    directions = np.concatenate([directions, rotate_to_cosine(rng, directions, 0.8004)])
    points[: n // 3] = np.column_stack(
        [np.full(n // 3, np.sqrt(0.75)), directions / 2, np.zeros((n // 3, 47))]
    )
    return points


def get_link_counts(*results):
    return (np.array([row[1] for row in sorted(rows)]) for rows in results)


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record how many members of each final cell require pairwise comparison."""
    sizes = []

    def tile_groups_spy(members_df, *args):
        sizes.extend(
            n
            for _, n in members_df.where("NOT settled")
            .groupBy("group")
            .count()
            .collect()
        )
        return tile_groups(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "tile_groups", tile_groups_spy)
    return sizes


@pytest.mark.parametrize(
    ("settings", "least"), [({}, 0.92), ({"recall": 0.99}, 0.99), ({"recall": 1}, 1)]
)
def test_recall_for_pairs_near_similarity_threshold(spark, settings, least):
    rng = np.random.default_rng(2)
    points = make_vectors_with_dense_topic(rng, 3_000)
    points = np.concatenate(
        [
            points,
            *(
                rotate_to_cosine(rng, points[1_000:], cosine)
                for cosine in (0.9501, 0.9499)
            ),
        ]
    )
    rows = list(enumerate(points.tolist()))
    actual = find_similar_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), cell_size=40, **settings
    ).collect()
    n_links, expected = get_link_counts(actual, reference_embedding_dedup(rows))
    assert (n_links <= expected).all()
    assert all(
        n_links[subset].sum() >= least * expected[subset].sum() > 0
        for subset in np.s_[:1_000, 1_000:]
    )


@pytest.mark.parametrize("travelling_values", [0, 1 << 23])
def test_oversized_cells_split_without_missing_or_duplicate_links(
    spark, monkeypatch, cell_sizes, travelling_values
):
    rng = np.random.default_rng(4)
    points = l2_normalize(rng.normal(size=(2_000, 4)))
    clusters = [
        rotate_to_cosine(rng, points[[n] * 300], cosine)
        for n, cosine in enumerate((1, 0.999, 0.96))
    ]
    rows = list(
        enumerate([*np.concatenate([points, *clusters]).tolist(), [1, 2], [1, 2.01]])
    )
    monkeypatch.setattr(embedding_dedup, "_MAX_CELLS_PER_SPLIT", 12)
    monkeypatch.setattr(embedding_dedup, "_MAX_TRAVELLING_VALUES", travelling_values)
    monkeypatch.setattr(embedding_dedup, "_VALUES_PER_TASK", 4 * 500)
    result_df = find_similar_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), cell_size=32, recall=1, block_size=200
    )
    assert_rows_equal(result_df, reference_embedding_dedup(rows))
    assert len(cell_sizes) > 13


def test_heavily_duplicated_vector_skips_pairwise_comparison(
    spark, scalable_plans, monkeypatch, cell_sizes
):
    rng = np.random.default_rng(6)
    points = l2_normalize(rng.normal(size=(2_000, 64)))
    rows = list(
        enumerate(
            np.concatenate(
                [points[[0] * 1_998], points, rotate_to_cosine(rng, points, 0.96)]
            ).tolist()
        )
    )
    monkeypatch.setattr(embedding_dedup, "_MAX_CELLS_PER_SPLIT", 16)
    (n_links,) = get_link_counts(
        find_similar_vectors(
            table(spark, rows, EMBEDDING_SCHEMA), cell_size=32, block_size=300
        ).collect()
    )
    assert (n_links[:1_999] == 1_999).all() and np.mean(n_links[1_999:] == 1) >= 0.92
    assert len(cell_sizes) > 16 and max(cell_sizes) <= 300


@pytest.mark.parametrize("width", [64, 768])
def test_replication_factor_grows_slowly_with_cell_count(width):
    sample, held_out = np.split(
        l2_normalize(np.random.default_rng(width).normal(size=(9_000, width))).astype(
            "f"
        ),
        [8_000],
    )
    coarse_replication, fine_replication = (
        VoronoiCells.fit(sample, n_cells, 0.95, 0.04).enter(held_out)[1].mean()
        for n_cells in (40, 160)
    )
    assert coarse_replication < 2.5 and fine_replication < 1.25**2 * coarse_replication


def test_query_matches_reference(spark, dataset):
    rows = (
        load_table(spark, dataset, "embeddings").select("vec_id", "embedding").collect()
    )
    assert_rows_equal(
        queries.embedding_dedup(spark, dataset), reference_embedding_dedup(rows)
    )
