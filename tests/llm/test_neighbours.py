"""Test LSH nearest neighbour search against brute-force scoring."""

import itertools
import math

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.measures import Cosine, Euclidean
from doorstep.llm.neighbours import (
    LshConfig,
    LshIndex,
    measure_recall,
    find_nearest_neighbours,
    build_probe_sequence,
)
from tests.llm.support import table
from tests.support.compare import collect_tuples
from tests.support.rows import read_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Return recall@k after asserting that the results are complete, correctly ranked and exactly scored."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        query_results = [row[1:] for row in results if row[0] == query_id]
        retrieved_ids = {vec_id for _, vec_id, _ in query_results}
        assert query_results == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(
                filter(retrieved_ids.__contains__, ranked_ids), 1
            )
        ]
        assert len(query_results) == k
        hits += len(retrieved_ids.intersection(ranked_ids[:k]))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def make_clustered_vectors(rows: int, n_clusters: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_clusters, 32))[rng.integers(n_clusters, size=rows)]
    vectors += rng.normal(size=vectors.shape) * noise
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_recall_on_sample_embeddings(spark, larger_dir):
    rows = sorted(read_rows(larger_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_tuples(jobs.embedding_neighbours(spark, larger_dir)),
            vectors,
            range(0, len(rows), 20),
        )
        >= 0.95
    )


@pytest.mark.parametrize("kind", ["clusters", "uneven lengths", "copies"])
def test_recall_across_many_shards(spark, as_if_large, kind):
    vectors = make_clustered_vectors(3000, 40, 0.4)
    if kind == "uneven lengths":
        vectors *= np.random.default_rng(1).lognormal(size=(3000, 1))
    if kind == "copies":
        vectors[::3] = vectors[0]
    embeddings_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 25 = 0"),
        hashing=LshConfig(shard_values=16_000),
    )
    assert (
        compute_recall(collect_tuples(result_df), vectors, range(0, 3000, 25)) >= 0.95
    )


def test_reaches_high_recall_with_few_candidates_on_clustered_vectors():
    vectors = make_clustered_vectors(30_000, 300, 0.25)
    index, hits = LshIndex(vectors, depth=20), 0
    for query in vectors[:100]:
        hits += len(
            np.intersect1d(index.search(query, 20), np.argsort(-(vectors @ query))[:20])
        )
    assert hits >= 0.95 * 2000 and index.scored < 0.03 * 100 * len(vectors)


@pytest.mark.parametrize("measure", [Cosine, Euclidean])
def test_other_measures_score_few_candidates_after_scaling_or_translation(measure):
    unit_vectors = make_clustered_vectors(20_000, 200, 0.25)
    # Cosine similarity is scale-invariant, and Euclidean distance is translation-invariant.
    vectors = (
        unit_vectors * np.random.default_rng(1).lognormal(size=(len(unit_vectors), 1))
        if measure is Cosine
        else unit_vectors + 1e6
    )
    index = LshIndex(vectors, depth=20, measure=measure)
    hits = 0
    for query_id in range(100):
        neighbour_ids = index.search(vectors[query_id], 20, own=query_id)
        cosines = unit_vectors @ unit_vectors[query_id]
        expected = (
            cosines[neighbour_ids]
            if measure is Cosine
            else np.sqrt(2 - 2 * cosines[neighbour_ids])
        )
        assert index.shard.scores(neighbour_ids, vectors[query_id]) == pytest.approx(
            expected
        )
        hits += len(np.intersect1d(neighbour_ids, np.argsort(-cosines)[1:21]))
    assert hits >= 0.95 * 2000 and index.scored < 0.03 * 100 * len(vectors)


@pytest.mark.parametrize("stretch", [3, 100, 1e9])
def test_outlier_queries_return_exact_nearest_neighbours(stretch):
    vectors = make_clustered_vectors(3000, 40, 0.4)
    index = LshIndex(vectors, depth=5, measure=Euclidean)
    for query in stretch * vectors[:10]:
        assert (
            index.search(query, 5).tolist()
            == np.argsort(-(vectors @ query))[:5].tolist()
        )


def test_euclidean_distance_handles_zero_vectors_ties_and_overflow(spark):
    rows = [
        (1, [0.0, 0.0]),
        (3, [3.0, 4.0]),
        (2, [-5.0, 0.0]),
        (4, [1e308, 0.0]),
        (5, [0.0, 0.0]),
    ]
    rows += [
        (6, []),
        (7, []),
        (8, [math.nan, 0.0]),
        (9, None),
        (10, [7.0]),
        (11, [7.0]),
    ]
    embeddings_df = table(spark, SCHEMA, rows)
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (1, 6, 8, 9, 10)"),
        measure=Euclidean,
    )
    assert collect_tuples(result_df) == [
        (1, 1, 5, 0.0),
        (1, 2, 2, 5.0),
        (1, 3, 3, 5.0),
        (1, 4, 4, math.inf),
        (10, 1, 11, 0.0),
    ]


def test_measures_recall_against_exact_neighbours(spark):
    vectors = make_clustered_vectors(1000, 1000, 1.0)
    ranked_ids = np.argsort(-(vectors[:30] @ vectors.T), axis=1)[:, 1:].tolist()
    # Synthetic results, with every row duplicated, in which query i is missing its i nearest neighbours.
    pairs = [
        (query_id, vec_id)
        for query_id in range(25)
        for vec_id in ranked_ids[query_id][query_id : query_id + 20]
    ] * 2
    embeddings_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = table(spark, "query_id long, vec_id long", pairs)
    recall_df = measure_recall(
        neighbours_df, embeddings_df, embeddings_df.filter("vec_id < 30")
    )
    assert collect_tuples(recall_df) == [
        (query_id, 20, max(20 - query_id, 0) / 20) for query_id in range(30)
    ]


def test_probes_are_unique_and_start_with_nearest_bucket_boundaries():
    probes = [tuple(np.flatnonzero(probe)) for probe in build_probe_sequence(3, 100).T]
    perturbations = itertools.product(
        *(((), (boundary,), (5 - boundary,)) for boundary in range(3))
    )
    assert sorted(probes) == sorted(
        tuple(sorted(sum(perturbation, ()))) for perturbation in perturbations
    )
    assert probes[:5] == [(), (0,), (1,), (0, 1), (2,)]


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [0.5, 9.0]),
        (4, [2.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [-1e300, 1e-300]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        (6, [1.0] * 5000),
        (7, [2.0] * 5000),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = table(spark, SCHEMA, rows)
    assert collect_tuples(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL"),
        )
    ) == [
        *[(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1e300)],
        *[(6, 1, 7, 10_000.0), (7, 1, 6, 10_000.0)],
    ]


def test_handles_empty_inputs(spark):
    one_row_df = table(spark, SCHEMA, [(1, [1.0])])
    empty_df = table(spark, SCHEMA, [])
    assert [
        collect_tuples(find_nearest_neighbours(*inputs))
        for inputs in (
            (one_row_df, empty_df),
            (empty_df, one_row_df),
            (one_row_df, one_row_df),
        )
    ] == [[]] * 3
