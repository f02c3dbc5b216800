"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams. Each indicator is scaled by its log-count ratio between
the classes, and a linear hinge-loss model is fitted on the result by dual coordinate descent. See Wang and
Manning, "Baselines and bigrams" (2012), and Hsieh et al., "A dual coordinate descent method for
large-scale linear SVM" (2008).

Word n-grams are supplemented with word-shape n-grams, which capture signals that words alone miss:
all-caps text, runs of symbols, lists and repeated words.
"""

from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from doorstep.functions.sql import exprs
from doorstep.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Lists,
    chunk_slices,
    hash_words,
    hash_ngrams,
    mix64,
)
from doorstep.scaling.staging import stage, stage_table

# Words and shapes hash into separate halves of the feature space, so a long text's words never collide with shapes.
_FEATURE_BITS = 21
_HALF_NUM_FEATURES = 1 << _FEATURE_BITS - 1

# Word shapes map lowercase or non-ASCII letters to `a`, uppercase letters to `A` and digits to `0`. Symbols are kept.
_SHAPE_INPUT_BYTES = (ascii_letters + digits + whitespace).encode()
_SHAPE_TABLE = (
    bytes.maketrans(_SHAPE_INPUT_BYTES, b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * 6)[
        :128
    ]
    + b"a" * 128
)

# Chosen so that a text on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed n-gram indicators. The `weights` already include the log-count ratios."""

    weights: np.ndarray
    bias: float


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 0.01,
    min_documents: int = 5,
    max_fit_rows: int = 20_000,
    max_fit_values: int = 10_000_000,
    tolerance: float = 0.01,
) -> QualityModel:
    """Train on the `documents` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Log-count ratios are computed from all labelled documents; n-grams found in fewer than `min_documents`
    get a ratio of zero. The SVM is fitted on a sample, selected by a hash of the text, of at most
    `max_fit_rows` texts and `max_fit_values` n-grams in total.

    Null ids and labels are ignored, and a null text is treated as empty. An id with both labels counts as 0,
    and duplicate documents are counted each time. Unless both classes have a labelled row, every text
    scores 0.5.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("min(quality) = 1 AS good"))
    )
    features_udf = arrow_udf(_extract_feature_arrays, "array<int>")
    examples = stage_table(
        documents.select("doc_id", "text")
        .join(stage(doc_labels).hinted, "doc_id")
        .select(
            "good",
            xxhash64("text", "good").alias("draw"),
            features_udf("text").alias("features"),
        )
        .selectExpr("*", "size(features) AS size"),
        both_classes="any(good) AND NOT every(good)",
    )
    if not examples.totals["both_classes"]:
        return QualityModel(np.zeros(1 << _FEATURE_BITS, np.float32), 0.0)
    ratios = _log_count_ratios(examples.frame, min_documents)
    rows, targets = _sample_examples(examples.frame, max_fit_rows, max_fit_values)
    weights, bias = fit_linear_svm(
        [row[ratios[row] != 0] for row in rows], ratios, targets, cost, tolerance
    )
    return QualityModel((weights * ratios).astype(np.float32), bias)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Return a score from 0 to 1 for a whole text of any length. Scores above 0.5 predict label 1.

    A null text is treated as empty, so its score depends only on the bias.
    """

    def score(texts: pa.Array) -> pa.Array:
        feature_chunks = (
            _extract_features(texts[chunk]) for chunk in chunk_slices(texts)
        )
        margins = np.concatenate(
            [
                features.total(model.weights[features.values].astype(np.float64))
                for features in feature_chunks
            ]
        )
        return pa.array((1 + np.tanh(_SCORE_SLOPE / 2 * (margins + model.bias))) / 2)

    return arrow_udf(score, "double")(text)


def fit_linear_svm(
    rows: list[np.ndarray],
    feature_scales: np.ndarray,
    targets: np.ndarray,
    cost: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise `(|w|^2 + b^2) / 2 + cost * sum(hinge)`, by dual coordinate descent.

    Each row lists its feature indices, whose values come from `feature_scales`; `targets` are +1 or -1.
    Descent stops once a full pass finds no projected gradient above `tolerance`. Intermediate passes skip
    rows whose dual variable did not change (shrinking).
    """
    hessian_diag = [1 + feature_scales[row] @ feature_scales[row] for row in rows]
    weights = np.zeros(len(feature_scales))
    bias = 0.0
    duals = np.zeros(len(targets))
    rng = np.random.RandomState(0)
    active_set = range(len(targets))
    while True:
        updated, max_gradient = [], 0.0
        for i in rng.permutation(active_set):
            features = rows[i]
            target = targets[i]
            dual = duals[i]
            values = feature_scales[features]
            gradient = target * (weights[features] @ values + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0), cost)
            if step := (duals[i] - dual) * target:
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
                updated.append(i)
        if max_gradient <= tolerance and len(active_set) == len(targets):
            return weights, float(bias)
        active_set = updated if max_gradient > tolerance else range(len(targets))


def _extract_features(texts: pa.Array) -> Lists:
    """Return each text's distinct hashed features: word unigrams and bigrams, and shape n-grams up to trigrams."""
    words = hash_words(texts, ALPHANUMERIC_TRANSLATION)
    tokens = hash_words(texts)
    is_repeat = (tokens.values == np.roll(tokens.values, 1)) & (tokens.places > 0)
    shapes = Lists(
        mix64(hash_words(texts, _SHAPE_TABLE, squeeze=True).values + is_repeat),
        tokens.bounds,
    )
    ngram_groups = [(hash_ngrams(words, order), 0) for order in (1, 2)] + [
        (hash_ngrams(shapes, order), _HALF_NUM_FEATURES) for order in (1, 2, 3)
    ]
    packed_pairs = [
        (ngrams.owners << _FEATURE_BITS)
        + offset
        + (ngrams.values % _HALF_NUM_FEATURES).view(np.int64)
        for ngrams, offset in ngram_groups
    ]
    pairs = np.sort(np.concatenate(packed_pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return Lists((pairs & (1 << _FEATURE_BITS) - 1).astype(np.int32), bounds)


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_extract_features(texts[chunk]).to_arrow() for chunk in chunk_slices(texts)]
    )


def _log_count_ratios(examples: DataFrame, min_documents: int) -> np.ndarray:
    feature_counts = (
        examples.selectExpr("good", "explode(features) AS feature")
        .groupBy("feature")
        .agg(*exprs("count_if(good) AS good", "count_if(NOT good) AS bad"))
        .filter(f"good + bad >= {min_documents}")
        .toArrow()
    )
    good_counts, bad_counts = (
        feature_counts[column].to_numpy() + 1 for column in ("good", "bad")
    )
    ratios = np.zeros(1 << _FEATURE_BITS)
    ratios[feature_counts["feature"].to_numpy()] = np.log(
        good_counts / good_counts.sum()
    ) - np.log(bad_counts / bad_counts.sum())
    return ratios


def _sample_examples(
    examples: DataFrame, max_rows: int, max_values: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and +1/-1 targets of the distinct texts with the lowest `draw` hashes, up to both limits."""
    eligible_df = examples.filter(f"size <= {max_values}")
    candidates = (
        eligible_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_values
    ]
    sample_df = eligible_df.filter(
        f"draw <= {hashes[-1]}L" if len(hashes) else "false"
    ).dropDuplicates(["draw"])
    sample = sample_df.toArrow()
    rows = [row.values.to_numpy() for row in sample["features"]]
    order = np.argsort(sample["draw"].to_numpy())
    return [rows[i] for i in order], np.where(
        sample["good"].to_numpy()[order], 1.0, -1.0
    )
