"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.language_model import (
    count_ngrams,
    fit_weights,
    score_corpus,
    score_documents,
)
from tests.llm.support import documents, split_words
from tests.support.compare import assert_same_rows, records, collect_tuples


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *split_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def counts_of(texts) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[-order:]
        for text in texts
        for trigram in trigrams(text)
        for order in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_estimates(
    trigram: tuple, ngram_counts: Counter, context_counts: Counter, vocab_size: int
) -> tuple[tuple[int, int], list[float]]:
    suffixes = [
        trigram[-order:] for order in (1, 2, 3) if context_counts[trigram[-order:-1]]
    ]
    frequency_bin = (
        context_counts[suffixes[-1][:-1]].bit_length() - 1 if len(suffixes) > 1 else 0
    )
    return (len(suffixes), frequency_bin), [
        1 / (vocab_size + 1),
        *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in suffixes),
    ]


def markov_text(seed: int, n_words: int) -> str:
    """Generate text in which each word is often determined by the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] * 7 % 31 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_scores_and_weights_match_reference_with_multilevel_tree(spark):
    rows = [(n, markov_text(n, 40)) for n in range(300)] + [
        (300, None),
        (301, ""),
        (None, "w0 w1"),
        (1, markov_text(1, 40)),
    ]
    rows.append((700, markov_text(0, 300_000)))
    corpus = count_ngrams(
        documents(spark, rows).repartition(6),
        "doc_id % 7 != 0",
        3,
        50_000,
        max_branches=3,
    )
    weights = fit_weights(corpus)

    training_texts = [text for doc_id, text in rows if doc_id and doc_id % 7]
    ngram_counts, context_counts = counts_of(training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    expected = []
    for doc_id, text in rows:
        doc_trigrams, base_score, score = Counter(trigrams(text)), 0.0, 0.0
        for trigram, count in doc_trigrams.items():
            bucket, probs = reference_estimates(
                trigram, ngram_counts, context_counts, vocab_size
            )
            base_score += count * math.log10(
                (ngram_counts[trigram[-1:]] + 1) / (context_counts[()] + vocab_size + 1)
            )
            score += count * math.log10(weights[bucket][: len(probs)] @ probs)
        n_in_vocab = sum(
            count
            for trigram, count in doc_trigrams.items()
            if ngram_counts[trigram[-1:]]
        )
        expected.append(
            (
                doc_id,
                not (doc_id and doc_id % 7),
                doc_trigrams.total(),
                n_in_vocab,
                context_counts[()],
                base_score,
                score,
            )
        )
    scored_df = score_corpus(corpus, weights)
    assert_same_rows(
        records(scored_df), [dict(zip(scored_df.columns, row)) for row in expected]
    )

    held_out_probs = {}
    for (text,) in collect_tuples(
        documents(spark, rows).filter(
            "doc_id % 7 != 0 AND pmod(xxhash64(text), 10) = 0"
        ),
        "text",
    ):
        leave_one_out_counts = [
            totals - doc_counts
            for totals, doc_counts in zip(
                (ngram_counts, context_counts), counts_of([text])
            )
        ]
        for bucket, probs in (
            reference_estimates(trigram, *leave_one_out_counts, vocab_size)
            for trigram in trigrams(text)
        ):
            held_out_probs.setdefault(bucket, []).append(probs)
    assert len(held_out_probs) > 10 and np.allclose(weights.sum(axis=2), 1)
    for bucket, probs in held_out_probs.items():
        fitted_weights = weights[bucket][: bucket[0] + 1]
        posterior_counts = (
            fitted_weights * probs / (probs @ fitted_weights)[:, None]
        ).sum(axis=0) + 1
        assert posterior_counts / posterior_counts.sum() == pytest.approx(
            fitted_weights, abs=0.02
        )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = [
        row
        for row in records(jobs.language_model_scores(spark, data_dir))
        if row["held_out"]
    ]
    assert (
        sum(row["score"] > row["base_score"] for row in held_out)
        > 0.9 * len(held_out)
        > 100
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert collect_tuples(score_documents(documents(spark, [(1, "a b")]), "false")) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert collect_tuples(score_documents(documents(spark, []))) == []
