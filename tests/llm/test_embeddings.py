from unittest import mock

import numpy as np
import pytest

from marquee.llm import embeddings
from marquee.llm.definitions import VECTOR_NEAR_DUPLICATES_SQL
from marquee.llm.embeddings import find_near_duplicate_vectors
from marquee.llm.jobs import vector_near_duplicates
from marquee.llm.projections import ProjectionTables
from marquee.session import settings_of
from marquee.workspace import create_local_df
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    reference_component_roots,
    run_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows, values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_cluster(rng: np.random.Generator, count: int, radius: float) -> np.ndarray:
    return l2_normalize(rng.normal(size=24)) + radius * l2_normalize(
        rng.normal(size=(count, 24))
    )


def create_vectors_df(spark, vectors: np.ndarray):
    return create_local_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_component_roots(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    ]


@pytest.mark.parametrize("count", [1000, 1_000_000])
def test_lsh_meets_target_recall_at_similarity_threshold(count):
    rng = np.random.default_rng(0)
    anchors, noise = l2_normalize(rng.normal(size=(2, 3000, 64)))
    orthogonal = l2_normalize(noise - np.vecdot(noise, anchors)[:, None] * anchors)
    neighbors = 0.95 * anchors + (1 - 0.95**2) ** 0.5 * orthogonal
    tables = ProjectionTables.sized_for(
        count, 0.95, miss_chance=0.02, bucket_size=100, seed=0
    )
    assert (tables.buckets(anchors) == tables.buckets(neighbors)).any(
        axis=1
    ).mean() > 0.97
    assert (tables.buckets(anchors) == tables.buckets(orthogonal)).mean() * count < 300


def test_mixed_density_clusters_and_duplicates_match_brute_force_with_small_tiles(
    spark,
):
    rng = np.random.default_rng(1)
    cluster_specs = [(300, 0.05), (200, 0.12), (150, 0.24), (80, 0.33), (300, 9.0)]
    vectors = np.vstack([random_cluster(rng, *spec) for spec in cluster_specs])
    vectors = rng.permutation(np.vstack([vectors, vectors[::20], *[vectors[600]] * 50]))
    with settings_of(spark, LARGE_DATA_SETTINGS):
        result_df = find_near_duplicate_vectors(
            create_vectors_df(spark, vectors), miss_chance=1e-7, tile_size=100
        )
        assert values(result_df, "*") == brute_force_clusters(vectors)


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark):
    vectors = random_cluster(np.random.default_rng(2), 5000, 0.01)
    with mock.patch.object(
        embeddings, "_compare", wraps=embeddings._compare
    ) as compare_spy:
        result_df = find_near_duplicate_vectors(
            create_vectors_df(spark, vectors), tile_size=50
        )
    assert set(values(result_df, "n_links", "component_id")) == {(4999, 0)}
    assert compare_spy.call_args.args[0].count() < 500


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_colliding_columns(
        create_local_df(spark, rows, VECTORS_SCHEMA), "node weight bucket x kept"
    )
    assert values(find_near_duplicate_vectors(vectors_df), "*") == [
        *[(node, 0, node, True) for node in range(12)],
        *[(12, 2, 12, True), (12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)],
        *[(15, 0, 15, True), (16, 0, 16, True), (None, 0, None, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        create_local_df(spark, [], VECTORS_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = np.vstack([random_cluster(rng, 6, 0.22) for _ in range(30)])
    vectors_df = create_vectors_df(spark, vectors).selectExpr(
        "vec_id", "cast(embedding AS array<float>)"
    )
    vectors_df.toPandas().to_parquet(tmp_path / "embeddings.parquet")
    expected = run_sql(VECTOR_NEAR_DUPLICATES_SQL, str(tmp_path), "embeddings")
    assert_same_rows(vector_near_duplicates(spark, str(tmp_path)), expected)
