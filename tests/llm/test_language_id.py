"""Test language identification: held-out accuracy, mixed-language spans, and Viterbi against exhaustive search."""

import math
import re
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.language_id import (
    viterbi_decode,
    filter_by_language_fit,
    detect_language,
    train_language_model,
)
from doorstep.llm.tables import read_documents
from tests.llm.support import documents, random_text, table
from tests.support.compare import collect_by_key, records
from tests.support.rows import read_rows

LABELLED_SCHEMA = "text string, lang string"

# Alphabets of three synthetic languages.
ALPHABETS = {"front": "abcdefgé", "back": "rstuvwxyze", "cyrillic": "абвгдежз"}


def predict_languages(spark, model, texts: list) -> list[dict]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", detect_language("text", model).alias("found")
    )
    return list(collect_by_key(predictions_df, "doc_id", "found").values())


def test_held_out_accuracy(spark, data_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = records(jobs.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_langs) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert sum(is_correct) > 0.98 * len(is_correct) > 200


def test_handles_mixed_language_spans_scripts_and_edge_case_rows(spark):
    rows = [
        (random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    labelled_df = table(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "front"), ("abc", None), ("123", "letterless")],
    )
    model = train_language_model(labelled_df)
    front, back, cyrillic = (
        random_text("new", 12, alphabet) for alphabet in ALPHABETS.values()
    )
    mixed = f"😀 {back.upper()}. {front}, 12 {back} жаба"
    texts = [
        mixed,
        cyrillic,
        "ελληνικά",
        random_text(1, 40_000, ALPHABETS["back"]),
        None,
        "",
        "12 + 3 \u0301",
    ]
    predictions = predict_languages(spark, model, texts)

    assert [prediction["lang"] for prediction in predictions] == [
        "back",
        "cyrillic",
        "front",
        "back",
        "und",
        "und",
        "und",
    ]
    assert [round(prediction["score"], 1) for prediction in predictions[1:]] == [
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    spans = [
        (mixed[span["start"] : span["end"]], span["lang"])
        for span in predictions[0]["spans"]
    ]
    assert spans == [
        (back.upper(), "back"),
        (front, "front"),
        (back, "back"),
        ("жаба", "cyrillic"),
    ]
    assert predictions[3]["spans"] == [
        {"start": 0, "end": len(texts[3]), "lang": "back"}
    ]
    with pytest.raises(ValueError, match="3 languages"):
        train_language_model(labelled_df, max_languages=2)


def test_filter_drops_gibberish_and_keeps_clean_documents_with_similar_language_tags(
    spark, data_dir
):
    corpus_df = read_documents(spark, data_dir)
    regional_df = corpus_df.selectExpr(
        "text", "if(lang = 'en', concat('en-', doc_id % 5), lang) AS lang"
    )
    clean_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"] == 1
    }
    gibberish_df = documents(
        spark, [(-n_words, random_text(n_words, n_words)) for n_words in range(10, 60)]
    ).select("doc_id", "text")
    input_df = corpus_df.select("doc_id", "text").union(gibberish_df)
    retained_ids = collect_by_key(
        filter_by_language_fit(input_df, train_language_model(regional_df)),
        "doc_id",
        "1",
    ).keys()
    assert (
        len(retained_ids & clean_ids) >= 0.99 * len(clean_ids) > 200
        and min(retained_ids) >= 0
    )


def test_invalid_utf8_bytes_separate_words(spark):
    # Synthetic text, deliberately corrupted for this test.
    df = spark.sql(
        "SELECT concat('abc', cast(x'FF' AS string), 'def') AS text, 'front' AS lang"
    )
    [row] = records(
        df.select(detect_language("text", train_language_model(df)).alias("found"))
    )
    assert row["found"] == {
        "lang": "front",
        "score": 1,
        "spans": [{"start": 0, "end": 7, "lang": "front"}],
    }


def test_handles_empty_inputs(spark):
    model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, model, ["words"]) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
    assert predict_languages(spark, model, []) == []
    assert filter_by_language_fit(documents(spark, [(1, "words")]), model).count() == 1


def test_viterbi_matches_exhaustive_search():
    offsets = np.cumsum([0, 3, 0, 7, 1, 6, 7, 0])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, 0.8)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def reference_viterbi(scores: np.ndarray, penalty: float) -> list[int]:
    transition_costs = penalty * (1 - np.eye(scores.shape[1]))
    path_scores = scores[0]
    backpointers = []
    for word_scores in scores[1:]:
        backpointers.append((path_scores - transition_costs).argmax(axis=1))
        path_scores = word_scores + (path_scores - transition_costs).max(axis=1)
    path = [path_scores.argmax()]
    for previous_labels in reversed(backpointers):
        path.append(previous_labels[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("penalty", [0.5, 10.0, 1e6])
def test_viterbi_matches_sequential_reference_on_long_texts(penalty):
    offsets = np.cumsum([0, 6000, 1, 40, 2500])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 4))
    expected = [
        label
        for start, end in pairwise(offsets)
        for label in reference_viterbi(scores[start:end], penalty)
    ]
    assert viterbi_decode(scores, offsets, penalty).tolist() == expected


def char_ngrams(word: str) -> list[str]:
    padded = f" {word} "
    return [
        ngram
        for i in range(len(word))
        for ngram in (word[i], padded[i : i + 2], padded[i : i + 3])
    ]


def test_labels_and_scores_match_reference_naive_bayes_with_viterbi(spark):
    alphabets = {"one": "aaabc", "two": "abbbc", "three": "abccc"}
    rows = [
        (random_text(lang, 900 - 100 * i, alphabet), lang)
        for i, (lang, alphabet) in enumerate(alphabets.items())
    ]
    counts_by_lang = [
        Counter(ngram for word in text.split() for ngram in char_ngrams(word))
        for text, _ in rows
    ]

    def score_word(word: str, counts: Counter) -> float:
        return (
            sum(
                math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**17))
                for ngram in char_ngrams(word)
            )
            / 3
        )

    texts = [
        ", ".join(
            random_text(seed, 3 + seed * step % 17, alphabet)
            for step, alphabet in enumerate(alphabets.values(), 1)
        )
        for seed in range(30)
    ]
    for text, prediction in zip(
        texts,
        predict_languages(
            spark, train_language_model(table(spark, LABELLED_SCHEMA, rows)), texts
        ),
    ):
        words = re.findall("[a-z]+", text)
        scores = np.array(
            [[score_word(word, counts) for counts in counts_by_lang] for word in words]
        )
        labels, lengths = reference_viterbi(scores, 10.0), [len(word) for word in words]
        top_label = np.bincount(labels, lengths).argmax()
        score = np.average(
            np.exp(scores[:, top_label]) / np.exp(scores).sum(axis=1), weights=lengths
        )
        assert (prediction["lang"], prediction["score"]) == (
            rows[top_label][1],
            pytest.approx(score, abs=1e-4),
        )
        assert [span["lang"] for span in prediction["spans"]] == [
            rows[label][1] for label, _ in groupby(labels)
        ]
