"""Test BM25 ranking with shared subexpressions against scoring each item-document pair independently."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from doorstep.llm import jobs, statements
from doorstep.llm.lexical_search import Bm25, plan_sharing, rank_documents
from tests.llm.support import (
    assert_matches_duckdb,
    documents,
    random_text,
    split_words,
    table,
)
from tests.support.compare import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def reference_ranking(corpus: list[tuple], items: list[tuple], k: int = 10) -> Counter:
    term_counts = [
        (doc_id, Counter(split_words(text, TERM_PATTERN)))
        for doc_id, text in corpus
        if doc_id is not None
    ]
    n_docs = sum(bool(doc_terms) for _, doc_terms in term_counts)
    total_length = sum(doc_terms.total() for _, doc_terms in term_counts)
    doc_frequency = Counter(term for _, doc_terms in term_counts for term in doc_terms)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 8 * (25 + 75 * doc_terms.total() * n_docs // total_length)
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_frequency[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    results = Counter()
    for item_id, text in set(items):
        query_terms = Counter(split_words(text, TERM_PATTERN))
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in term_counts
        )[:k]
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return results


def random_zipf_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def test_sample_corpus_matches_duckdb(spark, data_dir):
    assert_matches_duckdb(
        jobs.benchmark_search_results(spark, data_dir),
        statements.BM25_RANKING_SQL,
        data_dir,
    )


@pytest.mark.parametrize("scoring", [Bm25(), Bm25(block_items=25, block_terms=400)])
def test_overlapping_items_match_reference_in_single_or_multiple_blocks(
    spark, as_if_large, scoring
):
    corpus = [
        (doc_id, random_zipf_text(doc_id % 250, 5 + doc_id % 50))
        for doc_id in range(400)
    ]
    items = [
        (item_id, random_zipf_text(("item", item_id % 50), 30)) for item_id in range(60)
    ]
    result_df = rank_documents(
        documents(spark, corpus).repartition(5),
        table(spark, ITEMS_SCHEMA, items),
        scoring=scoring,
    )
    assert Counter(collect_tuples(result_df)) == reference_ranking(corpus, items)


def test_plan_shares_nested_term_sets_and_preserves_item_weights():
    terms_by_item = {
        item: Counter(int(word[1:]) for word in random_zipf_text(item, 40).split())
        for item in range(100)
    }
    rows = [
        {
            "block": 0,
            "item": item,
            "term": term,
            "times": count,
            "weight": 7,
            "density": 1 / term,
        }
        for item, terms in terms_by_item.items()
        for term, count in terms.items()
    ]
    edges = plan_sharing(pa.Table.from_pylist(rows)).to_pylist()

    def sum_term_weights(node: int) -> Counter:
        weights = Counter()
        for edge in (edge for edge in edges if edge["parent"] == node):
            weights.update(
                sum_term_weights(edge["child"])
                if edge["child"]
                else {edge["term"]: edge["weight"]}
            )
        return weights

    assert all(
        sum_term_weights(item) == {term: 7 * count for term, count in terms.items()}
        for item, terms in terms_by_item.items()
    )
    assert any(edge["child"] and edge["item"] is None for edge in edges)
    postings_cost = sum(1 / edge["term"] for edge in edges if edge["term"])
    assert postings_cost < 0.5 * sum(row["density"] for row in rows)


def test_handles_edge_case_rows_and_ties(spark):
    long_text = random_text("long", 120_000)
    corpus = [(doc_id, "Tie break") for doc_id in range(40, 10, -1)] + [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "tie"),
    ]
    corpus += [
        (4, long_text),
        (5, "snake_case Éa éA 2024"),
        (6, "twice"),
        (6, "twice"),
        (6, "twice over"),
        (-9, "break"),
    ]
    items = [
        (1, "TIE"),
        (1, "TIE"),
        (1, "break break"),
        (None, "Case ÉA"),
        (2, None),
        (3, ""),
        (4, "unheard0f"),
    ]
    items += [(5, long_text[-40:]), (6, f"{long_text} twice")]
    result_df = rank_documents(
        documents(spark, corpus), table(spark, ITEMS_SCHEMA, items)
    )
    assert Counter(collect_tuples(result_df)) == reference_ranking(corpus, items)


def test_zero_idf_term_returns_no_results(spark):
    corpus_df = documents(spark, [(doc_id, "everywhere") for doc_id in range(600)])
    assert (
        collect_tuples(
            rank_documents(corpus_df, table(spark, ITEMS_SCHEMA, [(1, "everywhere")]))
        )
        == []
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "some words")]
    for corpus, items in (([], rows), (rows, [])):
        assert (
            collect_tuples(
                rank_documents(
                    documents(spark, corpus), table(spark, ITEMS_SCHEMA, items)
                )
            )
            == []
        )
