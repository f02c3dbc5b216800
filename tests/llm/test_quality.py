"""Tests for the quality classifier's held-out accuracy and the optimality of its SVM solver."""

import re
from collections import Counter

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.quality import fit_linear_svm, quality_score, train_quality_model
from tests.llm.support import documents, random_text, table
from tests.support.compare import collect_by_key, records
from tests.support.rows import read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_score("text", model).alias("score")
    )
    return list(collect_by_key(scored_df, "doc_id", "score").values())


def test_held_out_accuracy_on_both_classes(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    held_out = [
        row for row in records(jobs.quality_scores(spark, data_dir)) if row["held_out"]
    ]
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        is_correct = [
            row["predicted"] == label
            for row in held_out
            if true_labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_trains_on_small_sample_with_edge_case_rows(spark):
    rows = [
        (n, random_text(n, 60) if n % 2 else f"{random_text(n, 1)} " * 60)
        for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(82)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (0, 1),
        (1, 1),
    ]
    corpus_df = documents(
        spark, [*rows, *rows[:4], (80, None), (81, ""), (None, "no id")]
    )
    model = train_quality_model(
        corpus_df, table(spark, LABELS_SCHEMA, labels), max_fit_rows=50
    )
    good, bad, null, empty = score_texts(
        spark, model, [random_text("new", 200_000), "again " * 200_000, None, ""]
    )
    assert 0 <= bad < 0.2 and 0.8 < good <= 1 and bad < null == empty <= 1


def reference_features(text: str) -> set:
    tokens = text.lower().split()
    word_shapes = re.sub(
        r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text))
    ).split()
    shape_features = [
        (shape, i > 0 and tokens[i] == tokens[i - 1])
        for i, shape in enumerate(word_shapes)
    ]
    ngram_specs = [
        (re.findall("[a-z]+", text.lower()), (1, 2)),
        (shape_features, (1, 2, 3)),
    ]
    return {
        tuple(units[: i + 1][-order:])
        for units, orders in ngram_specs
        for order in orders
        for i in range(len(units))
    }


def test_scores_match_reference_svm_on_unhashed_features(spark):
    texts = [
        (
            random_text(n, 6, "ab" if n % 3 else "aB!")
            if n % 10
            else f"{random_text(n, 1)} " * 6
        )
        for n in range(120)
    ]
    is_good = [n % 3 > 0 and n % 10 > 0 and n % 17 > 0 for n in range(100)]
    feature_sets = [reference_features(text) for text in texts]
    class_counts = [
        Counter(
            feature
            for features, label in zip(feature_sets, is_good)
            if label == target
            for feature in features
        )
        for target in (True, False)
    ]
    vocabulary = [
        feature
        for feature, doc_freq in (class_counts[0] + class_counts[1]).items()
        if doc_freq >= 5
    ]
    smoothed = [
        np.array([counts[feature] + 1 for feature in vocabulary])
        for counts in class_counts
    ]
    log_ratios = np.log(smoothed[0] / smoothed[0].sum()) - np.log(
        smoothed[1] / smoothed[1].sum()
    )
    feature_matrix = np.array(
        [
            [*(log_ratios * [feature in features for feature in vocabulary]), 1]
            for features in feature_sets
        ]
    )
    signed_features = feature_matrix[:100] * np.where(is_good, 1, -1)[:, None]
    duals = np.zeros(100)
    kernel = signed_features @ signed_features.T
    for _ in range(20_000):
        duals = np.clip(duals - (kernel @ duals - 1) / kernel.trace(), 0, 0.01)

    labels_df = table(spark, LABELS_SCHEMA, enumerate(map(int, is_good)))
    model = train_quality_model(
        documents(spark, enumerate(texts)), labels_df, tolerance=1e-6
    )
    assert score_texts(spark, model, texts) == pytest.approx(
        1 / (1 + np.exp(-3 * feature_matrix @ (duals @ signed_features))), abs=1e-3
    )


def test_single_class_labels_give_neutral_scores(spark):
    model = train_quality_model(
        documents(spark, [(1, "junk"), (2, "spam")]),
        table(spark, LABELS_SCHEMA, [(1, 0), (2, 0)]),
    )
    assert score_texts(spark, model, ["junk", "anything"]) == [0.5, 0.5]


def test_empty_tables(spark):
    model = train_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert (
        score_texts(spark, model, ["anything"]) == [0.5]
        and score_texts(spark, model, []) == []
    )


def test_fitted_weights_minimize_svm_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 12)) < 0.4
    scales = rng.normal(size=12)
    signs = np.sign(feature_mask @ rng.normal(size=12) + rng.normal(size=80))
    feature_indices = [np.flatnonzero(row) for row in feature_mask]
    fitted_weights = np.append(
        *fit_linear_svm(feature_indices, scales, signs, cost=0.5, tolerance=1e-6)
    )

    def objective(weights: np.ndarray) -> float:
        margins = signs * (feature_mask * scales @ weights[:-1] + weights[-1])
        return weights @ weights / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    assert all(
        objective(fitted_weights) < objective(fitted_weights + delta)
        for delta in rng.normal(size=(500, 13)) / 500
    )
