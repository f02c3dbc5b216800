"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from doorstep.llm import jobs, statements
from doorstep.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from tests.llm.support import (
    assert_matches_duckdb,
    documents,
    mutate_text,
    random_text,
    reference_component_labels,
    split_words,
)
from tests.support.compare import collect_by_key, collect_tuples


def shingles(text: str | None) -> set:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def is_near_duplicate(left: set, right: set) -> bool:
    overlap = len(left & right)
    return 5 * overlap >= 4 * (len(left) + len(right) - overlap) > 0


def test_sample_corpus_matches_duckdb(spark, data_dir):
    assert_matches_duckdb(
        jobs.near_duplicate_documents(spark, data_dir),
        statements.NEAR_DUPLICATE_CLASSES_SQL,
        data_dir,
    )


def test_handles_dense_clusters_chains_and_edge_case_rows_with_small_blocks(
    spark, as_if_large
):
    base_text = random_text("crowd", 90)
    passage = random_text("passage", 60)
    long_text = random_text("long", 200_000)
    words = random_text(0, 300).split()
    texts = [
        *(mutate_text(base_text, n, 1 + n % 3) for n in range(90)),
        *(f"{passage} {random_text(n, 4 + n % 30)}" for n in range(90)),
        *(" ".join(words[start : start + 100]) for start in range(0, 120, 8)),
        *[passage] * 20,
        base_text,
        long_text,
        mutate_text(long_text, 1, 50),
        # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
        *("q r s t u v w x y", "q r s t u v w x", "q r s t u v w"),
        *(None, None, "", " \n", "Two words", "two\tWORDS", "two", "É", "é"),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, base_text)]
    shingle_sets = dict(enumerate(map(shingles, texts)))
    row_counts = Counter(doc_id for doc_id, _ in rows)
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    components = reference_component_labels(shingle_sets, edges)

    result_df = cluster_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(block_signatures=20, block_texts=16)
    )
    assert collect_by_key(
        result_df, "doc_id", "n_shingles", "component_id", "kept", "n_rows"
    ) == {
        doc_id: (
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
            row_counts[doc_id],
        )
        for doc_id in shingle_sets
    }


def test_handles_empty_input(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(0.85),
        NearDuplicateConfig(0.9, chunk_errors=0),
        NearDuplicateConfig(chunk_errors=2),
    ],
)
def test_signatures_within_hamming_radius_always_share_a_key(search):
    rng = random.Random(0)
    keys = [*map(set, search.key_symbols())]
    evenly_spaced = [i * search.symbols // search.radius for i in range(search.radius)]
    for error_positions in (
        evenly_spaced,
        *(rng.sample(range(search.symbols), search.radius) for _ in range(2000)),
    ):
        assert any(key.isdisjoint(error_positions) for key in keys)
