"""Test hard negative mining with the threshold algorithm against brute-force scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from doorstep.llm import jobs, statements
from doorstep.llm.hard_negatives import (
    MiningConfig,
    SortedListIndex,
    mine_hard_negatives,
)
from tests.llm.support import assert_matches_duckdb, table
from tests.support.compare import collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label string"
SMALL_INTS = st.integers(-3, 3)


def reference_hard_negatives(rows: list[tuple], anchor_ids) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triples = []
    for anchor_id in anchor_ids:
        anchor, anchor_label = quantized[anchor_id]
        scored = [
            (vec_id, sum(x * y for x, y in zip(anchor, vector)), label == anchor_label)
            for vec_id, (vector, label) in quantized.items()
            if vec_id != anchor_id and len(vector) == len(anchor)
        ]
        ranked = sorted(
            (row for row in scored if abs(row[1]) < 2**63),
            key=lambda row: (-row[1], row[0]),
        )
        for positive_id, score, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                row
                for row in ranked
                if not row[2] and 50 * score <= 100 * row[1] <= 95 * score
            ][:3]
            triples += [
                (anchor_id, positive_id, rank, row[0], score, row[1])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triples)


def test_sample_embeddings_match_duckdb(spark, data_dir):
    assert_matches_duckdb(
        jobs.training_triples(spark, data_dir),
        statements.TRAINING_TRIPLES_SQL,
        data_dir,
    )


def test_handles_ties_duplicates_and_label_skew_across_shards(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, size=(900, 5)) / 256
    vectors[::3] = vectors[0]
    rows = list(
        zip(range(900), vectors.tolist(), rng.choice(list("aaaabcde"), 900).tolist())
    )
    result_df = mine_hard_negatives(
        table(spark, SCHEMA, rows), "vec_id % 10 = 0", MiningConfig(shard_values=600)
    )
    assert collect_tuples(result_df) == reference_hard_negatives(
        rows, range(0, 900, 10)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    st.integers(0, 99),
    arrays(np.int64, 3, elements=SMALL_INTS),
    st.lists(st.tuples(SMALL_INTS, SMALL_INTS), max_size=3),
)
def test_early_termination_preserves_ties(seed, anchor, windows):
    vectors = np.random.default_rng(seed).integers(-2, 3, size=(400, 3))
    windows, scores = [(2 * low, 6 * high) for low, high in windows], vectors @ anchor
    ranked = [row for row in np.argsort(-scores, kind="stable") if row % 5]
    actual = SortedListIndex(vectors).best(
        anchor, windows, 3, lambda rows: rows % 5 > 0
    )
    expected = [
        [row for row in ranked if low <= scores[row] <= high][:3]
        for low, high in windows
    ]
    assert [top_k.rows.tolist() for top_k in actual] == expected


def test_prunes_most_rows_when_few_dimensions_dominate():
    vectors = (
        np.random.default_rng(1).normal(size=(50_000, 8)) * 1000 / 4 ** np.arange(8)
    ).astype(np.int64)
    index = SortedListIndex(vectors)
    for anchor in vectors[:50]:
        index.best(
            anchor,
            [MiningConfig().window(int((vectors @ anchor).max()))],
            3,
            lambda rows: rows >= 0,
        )
    assert index.scored < 0.03 * 50 * len(vectors)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], "a"),
        (2, [1.0, -0.001], "a"),
        (3, [0.5, 7.0], "b"),
        (4, [0.95, 0.0], "b"),
    ]
    rows += [
        (5, [0.0, 0.0], "a"),
        (6, [0.0, 1.0], "b"),
        (7, [-1.0, 0.0], "a"),
        (8, [0.499, 0.0], "b"),
    ]
    rows += [(9, [1e9, 0.0], "a"), (10, [9e8, 0.0], "b"), (11, [1e300, 0.0], "a")]
    rows += [(20 + i, [], label) for i, label in enumerate("aab")]
    rows += [
        (30 + i, [value] * 5000, label)
        for i, (value, label) in enumerate([(1.0, "a"), (1.0, "a"), (0.7, "b")])
    ]
    invalid_rows = [
        (None, [1.0, 0.0], "a"),
        (40, [1.0, 0.0], None),
        (41, None, "a"),
        (3, [0.1, 0.0], "b"),
    ]
    invalid_rows += [
        (42 + i, [0.9, value], "b")
        for i, value in enumerate([None, math.nan, math.inf])
    ]
    actual = collect_tuples(
        mine_hard_negatives(table(spark, SCHEMA, rows + rows[:3] + invalid_rows))
    )
    assert actual == reference_hard_negatives(rows, [row[0] for row in rows])
    assert [row[3] for row in actual if row[:2] == (1, 2)] == [4, 3] and {
        5,
        9,
        20,
        30,
    } <= {row[0] for row in actual}


def test_handles_empty_input(spark):
    assert collect_tuples(mine_hard_negatives(table(spark, SCHEMA, []))) == []
