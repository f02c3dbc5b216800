"""Test embedding similarity edges and clusters against a brute-force all-pairs comparison."""

import math

import numpy as np

from doorstep.llm import jobs, statements
from doorstep.llm.embedding_duplicates import (
    ProjectionSearchConfig,
    cluster_duplicate_embeddings,
)
from tests.llm.support import assert_matches_duckdb, reference_component_labels, table
from tests.support.compare import collect_by_key, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_embedding_classes(
    spark, vectors: np.ndarray, config: ProjectionSearchConfig
) -> dict:
    df = table(
        spark,
        SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    return collect_by_key(
        cluster_duplicate_embeddings(df, config), "vec_id", "n_links", "component_id"
    )


def test_sample_embeddings_match_duckdb(spark, data_dir):
    assert_matches_duckdb(
        jobs.near_duplicate_embeddings(spark, data_dir),
        statements.EMBEDDING_CLASSES_SQL,
        data_dir,
    )


def test_counts_edges_once_with_overlapping_windows_and_tiled_dense_clusters(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(61, 24)), [150, *[3] * 60], axis=0)
    vectors = centroids + rng.normal(size=centroids.shape) * 0.04
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    components = reference_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, components[vec_id])
        for vec_id in components
    }
    assert (
        compute_embedding_classes(spark, vectors, ProjectionSearchConfig(block_rows=40))
        == expected
    )


def test_links_all_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1200, 48)))
    orthogonal = rng.normal(size=(1200, 48))
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.98 + 1e-9, 0.98 - 1e-9], 600)[:, None]
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    actual = compute_embedding_classes(
        spark, np.concatenate([base, rotated]), ProjectionSearchConfig(block_rows=500)
    )
    assert sum(actual[vec_id][0] for vec_id in range(600)) == 600
    assert not any(actual[vec_id][0] for vec_id in range(600, 1200))


def test_splitting_skewed_label_preserves_all_edges(spark, either_size):
    rng = np.random.default_rng(2)
    vectors = (
        normalize_vectors(rng.normal(size=(1, 64)))
        + rng.normal(size=(1500, 64)) * 0.019
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    components = reference_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, components[vec_id])
        for vec_id in components
    }
    assert (
        compute_embedding_classes(
            spark, vectors, ProjectionSearchConfig(block_rows=150)
        )
        == expected
    )


def test_links_chain_along_first_projection_across_barely_overlapping_blocks(spark):
    angles = np.arange(400) * 0.005
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    actual = compute_embedding_classes(
        spark, vectors, ProjectionSearchConfig(threshold=math.cos(0.007), block_rows=20)
    )
    assert actual == {
        vec_id: (1 if vec_id in (0, 399) else 2, 0) for vec_id in range(400)
    }


def test_links_pairs_at_exact_threshold_and_high_dimensional_vectors(spark):
    high_dim = np.random.default_rng(3).normal(size=(2, 100_000))
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [49.0, 7.0, 7.0, 1.0],
        *(high_dim[0] + np.outer([0, 0.1, 1], high_dim[1])).tolist(),
    ]
    df = table(
        spark, SCHEMA, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    assert collect_by_key(
        cluster_duplicate_embeddings(df), "vec_id", "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 0.0, 0.0]]
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e-300], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [(3, [1.0, 0.0], 1), (4, [1.0, 0.0], None), (5, [1.0, 0.0], None)]
    rows += [(vec_id, vector, 0) for vec_id, vector in enumerate(singletons, 6)]
    assert collect_tuples(cluster_duplicate_embeddings(table(spark, SCHEMA, rows))) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 19)),
    ]


def test_handles_empty_input(spark):
    assert collect_tuples(cluster_duplicate_embeddings(table(spark, SCHEMA, []))) == []
