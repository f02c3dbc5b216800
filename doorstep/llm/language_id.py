"""Language identification for documents and for spans within mixed-language documents.

A word's script restricts its candidate languages to those seen with that script in training. Each
candidate scores the word using naive Bayes over hashed character n-grams. Viterbi decoding then finds
the best label sequence for a text's words, applying a penalty for every language switch.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from doorstep.functions.sql import exprs
from doorstep.llm.words import Lists, sizes_to_offsets, chunk_slices, chunks
from doorstep.scaling.staging import stage

UNDETERMINED_LANGUAGE = "und"

# Unicode blocks per script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPTS = {
    "Latin": [
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_CODE_POINTS = 0x40000
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_ORDER = 3
_SMOOTHING = 0.1

# A language is a candidate for a script if at least this fraction of its training letters use that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4

# A word's fit drops to 0 when its per-letter log-likelihood is this many nats below its language's baseline.
_MISFIT_MARGIN = 3.0

# Number of extra positions per chunk where Viterbi decoding starts speculatively. Does not affect the labels.
_SPECULATIVE_STARTS = 512

_SPAN_TYPE = "struct<start: long, end: long, lang: string>"


class CodePointTable(NamedTuple):
    """Lookup arrays by code point: lowercase form and script ID (0 unless a letter or mark), and a letter flag."""

    lowered: np.ndarray
    scripts: np.ndarray
    is_letter: np.ndarray


class WordFeatures(NamedTuple):
    """Words (single-script letter runs), with per-letter `features` by n-gram order and start offsets per text."""

    features: list[np.ndarray]
    lengths: np.ndarray
    scripts: np.ndarray
    of_texts: Lists


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities (`log_chances`) by language and feature, and the language `candidates` for each script.

    `usual` is each language's baseline: the leave-one-out log-likelihood per letter on its own training
    texts. The language with the most training data comes first and wins ties.
    """

    languages: list[str]
    log_chances: np.ndarray
    candidates: np.ndarray
    usual: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train on all (`text`, `lang`) rows. Rows with a null in either column are ignored; duplicates are counted.

    The model is sent to every task and takes about 0.5 MB per language, so more than `max_languages`
    distinct labels raise a ValueError.
    """
    training_df = labelled_df.filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    ).selectExpr("cast(lang AS string) AS lang", "text")
    partial_counts_df = training_df.mapInArrow(
        partial(_count_features, _build_code_point_table()),
        "lang string, feature long, n long",
    )
    counts_df = partial_counts_df.groupBy("lang", "feature").agg(*exprs("sum(n) AS n"))
    staged_counts = stage(counts_df, languages=f"count_if(feature = {_NUM_FEATURES})")
    if staged_counts.totals["languages"] > max_languages:
        raise ValueError(
            f"found {staged_counts.totals['languages']} languages, more than max_languages"
        )

    counts = staged_counts.frame.toArrow()
    lang_totals = counts.filter(pc.equal(counts["feature"], _NUM_FEATURES)).sort_by(
        [("n", "descending"), ("lang", "ascending")]
    )
    count_matrix = np.zeros(
        (len(lang_totals), _NUM_FEATURES + len(SCRIPTS) + 2), np.float32
    )
    count_matrix[
        pc.index_in(counts["lang"], lang_totals["lang"]).to_numpy(),
        counts["feature"].to_numpy(),
    ] = counts["n"].to_numpy()
    ngram_counts = count_matrix[:, :_NUM_FEATURES] + _SMOOTHING
    letter_counts = count_matrix[:, [_NUM_FEATURES]]
    script_counts = count_matrix[:, _NUM_FEATURES:]
    log_probs = (
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True))
        / _MAX_NGRAM_ORDER
    )
    leave_one_out_log_probs = np.log(
        np.maximum(ngram_counts - 1, _SMOOTHING)
        / (ngram_counts.sum(axis=1, keepdims=True) - 1)
    )
    baseline = (count_matrix[:, :_NUM_FEATURES] * leave_one_out_log_probs).sum(
        axis=1
    ) / (_MAX_NGRAM_ORDER * letter_counts[:, 0])
    return LanguageModel(
        lang_totals["lang"].to_pylist(),
        log_probs,
        (script_counts >= _MIN_SCRIPT_SHARE * letter_counts).T,
        baseline,
    )


def detect_language(
    text: str | Column, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct of a text's `lang`, a confidence `score` from 0 to 1, and `spans` (`start`, `end`, `lang`).

    Span offsets are zero-based and in code points. `lang` is the label covering the most letters. `score`
    is the mean, over all letters, of the probability of `lang` given only the letter's word. Null texts
    and texts without letters get `und` with score 0, as does every text if the model has no languages.
    A text in a script unseen in training gets the language with the most training data, with score 0.
    Long texts are not truncated, and invalid UTF-8 bytes act as word separators.
    """
    alphabet = _build_code_point_table()

    def detect_batch(texts: pa.Array) -> pa.Array:
        texts = texts if model.languages else pa.nulls(len(texts), pa.string())
        return pa.concat_arrays(
            [
                _label_texts(texts[row_slice], alphabet, model, switch_penalty)
                for row_slice in chunk_slices(texts)
            ]
        )

    return arrow_udf(
        detect_batch, f"lang string, score double, spans array<{_SPAN_TYPE}>"
    )(text)


def language_fit_score(
    text: str | Column, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a score from 0 to 1 for how well a text fits the languages assigned to its spans.

    A word scores 1 if its per-letter likelihood reaches its language's baseline, and less the further it
    falls below; a word in an unseen script scores 0. The result is the mean over all letters, or 0 if there
    are none. Unlike the `detect_language` score, it does not compare languages, so similar or tied
    languages do not lower it.
    """
    alphabet = _build_code_point_table()

    def score_batch(texts: pa.Array) -> pa.Array:
        texts = texts if model.languages else pa.nulls(len(texts), pa.string())
        fit_scores = [
            _compute_fit_scores(texts[row_slice], alphabet, model, switch_penalty)
            for row_slice in chunk_slices(texts)
        ]
        return pa.array(np.concatenate(fit_scores))

    return arrow_udf(score_batch, "double")(text)


def filter_by_language_fit(
    documents: DataFrame, model: LanguageModel, min_fit: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` has a `language_fit_score` of at least `min_fit`, preserving all columns.

    This drops texts without letters and texts that are mostly gibberish or in unseen scripts. An unseen
    language passes if its spelling resembles a trained one. A model with no languages keeps all rows.
    """
    return (
        documents.filter(language_fit_score("text", model) >= min_fit)
        if model.languages
        else documents
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's column index in `scores` along the best label sequence for its text."""
    scores_by_language = np.ascontiguousarray(scores.T)

    def forward_step(
        word_indices: np.ndarray, prev_scores: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        path_scores = scores_by_language.take(word_indices, axis=1) + np.where(
            is_first, 0, np.maximum(prev_scores, -penalty)
        )
        return path_scores - path_scores.max(axis=0)

    reversed_scores = _solve_recurrence(
        forward_step, np.zeros_like(scores_by_language), offsets
    )[:, ::-1]
    best_labels = reversed_scores.argmax(axis=0)
    keep_label = reversed_scores >= -penalty

    def backtrack_step(
        word_indices: np.ndarray, next_labels: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        return np.where(
            keep_label[next_labels, word_indices] & ~is_last,
            next_labels,
            best_labels[word_indices],
        )

    return _solve_recurrence(backtrack_step, best_labels.copy(), len(scores) - offsets)[
        ::-1
    ]


def _solve_recurrence(
    step_fn: Callable, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Solve `step_fn(position, previous value, is text start)` in place along the last axis of `values`.

    `values` holds the initial guesses. Many scans advance in parallel, from the start of each text and from
    speculative positions in between. A scan that reaches the next segment corrects it until their values
    agree. The result is exact, and because best paths converge quickly from any starting state, one long
    text takes no more steps than many short ones. See
    Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence" (2014).
    """
    length = values.shape[-1]
    is_first = np.zeros(length + 1, bool)
    is_guess = np.ones(length, bool)
    is_first[offsets] = True
    positions = np.union1d(
        np.flatnonzero(is_first[:-1]),
        np.arange(0, length, length // _SPECULATIVE_STARTS + 1),
    )
    while len(positions):
        new_values = step_fn(
            positions, values.take(positions - 1, axis=-1), is_first[positions]
        )
        changed = is_guess[positions] | np.atleast_2d(
            new_values != values.take(positions, axis=-1)
        ).any(axis=0)
        values[..., positions], is_guess[positions] = new_values, False
        positions = positions[changed & ~is_first[positions + 1]] + 1
    return values


@cache
def _build_code_point_table() -> CodePointTable:
    characters = [chr(code_point) for code_point in range(_NUM_CODE_POINTS)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    is_word_char = (categories == "L") | (categories == "M")
    scripts = np.full(_NUM_CODE_POINTS, len(SCRIPTS) + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return CodePointTable(
        lowercase * is_word_char, scripts * is_word_char, categories == "L"
    )


def _extract_word_features(texts: pa.Array, alphabet: CodePointTable) -> WordFeatures:
    decoded_texts = [
        raw.decode(errors="replace")
        for raw in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        " ".join(["", *decoded_texts, ""]).encode("utf-32-le"), "<i4"
    )
    lowercase, scripts, is_letter = (
        table.take(code_points, mode="clip") for table in alphabet
    )
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = np.logical_or.reduceat(is_letter, boundaries)[:-1]
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    in_word = np.zeros(len(code_points), bool)
    if len(boundaries):
        in_word[boundaries[0] : boundaries[-1]] = np.repeat(
            is_word, np.diff(boundaries)
        )

    # Each letter yields three features: its unigram, the bigram ending at it, and the trigram centred on it.
    features, hashes = [], np.uint32(0)
    for shift in (0, 1, -1):
        hashes = (
            hashes + np.roll(lowercase, shift)[in_word] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        features.append((hashes >> (32 - _FEATURE_BITS)).view(np.int32))
    text_starts = sizes_to_offsets([len(text) + 1 for text in decoded_texts]) + 1
    starts_by_text = Lists(starts, np.searchsorted(starts, text_starts))
    starts_by_text = starts_by_text._replace(
        values=starts - text_starts[starts_by_text.owners]
    )
    return WordFeatures(features, lengths, scripts[starts], starts_by_text)


def _count_features(alphabet: CodePointTable, batches):
    """Yield per-language counts, indexed as n-gram features, then total letters, then letters per script."""
    counts = {}
    for batch in chunks(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = _extract_word_features(
                batch["text"].filter(pc.equal(batch["lang"], lang)), alphabet
            )
            script_counts = np.bincount(
                words.scripts, words.lengths, len(SCRIPTS) + 2
            ).astype(np.int64)
            script_counts[0] = script_counts.sum()
            ngram_counts = np.bincount(
                np.concatenate(words.features), minlength=_NUM_FEATURES
            )
            counts[lang] = counts.get(lang, 0) + np.concatenate(
                [ngram_counts, script_counts]
            )
    for lang, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": lang_counts[feature_ids],
            }
        )


def _score_words(
    words: WordFeatures, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate languages, each word's log-odds against its best language, and that best log-likelihood."""
    is_candidate = model.candidates[np.unique(words.scripts)].any(axis=0)
    language_ids = np.union1d([0], np.flatnonzero(is_candidate))
    scores = np.full(
        (len(words.scripts), len(language_ids)), np.finfo(np.float32).min, order="F"
    )
    word_offsets = sizes_to_offsets(words.lengths)[:-1]
    for column, language_id in enumerate(language_ids if len(word_offsets) else []):
        log_likelihoods = np.add.reduceat(
            sum(
                model.log_chances[language_id].take(feature_ids)
                for feature_ids in words.features
            ),
            word_offsets,
        )
        np.copyto(
            scores[:, column],
            log_likelihoods,
            where=model.candidates[words.scripts, language_id],
        )
    best_scores = scores.max(axis=1)
    return (
        language_ids,
        np.maximum(scores - best_scores[:, None], _EXCLUDED_SCORE),
        best_scores,
    )


def _compute_fit_scores(
    texts: pa.Array, alphabet: CodePointTable, model: LanguageModel, penalty: float
) -> np.ndarray:
    words = _extract_word_features(texts, alphabet)
    language_ids, scores, best_scores = _score_words(words, model)
    labels = viterbi_decode(scores, words.of_texts.bounds, penalty)
    shortfall = (
        model.usual[language_ids[labels]] * words.lengths
        - best_scores
        - scores[np.arange(len(labels)), labels]
    )
    weighted_fit = words.lengths - np.clip(shortfall / _MISFIT_MARGIN, 0, words.lengths)
    return words.of_texts.total(weighted_fit) / np.maximum(
        words.of_texts.total(words.lengths), 1
    )


def _label_texts(
    texts: pa.Array, alphabet: CodePointTable, model: LanguageModel, penalty: float
) -> pa.Array:
    words = _extract_word_features(texts, alphabet)
    language_ids, scores, _ = _score_words(words, model)
    language_names = pa.array(model.languages or [UNDETERMINED_LANGUAGE]).take(
        language_ids
    )
    labels = viterbi_decode(scores, words.of_texts.bounds, penalty)
    text_indices = words.of_texts.owners

    letter_counts = np.zeros((len(texts), len(language_ids)), np.int64)
    np.add.at(
        letter_counts.reshape(-1),
        text_indices * len(language_ids) + labels,
        words.lengths,
    )
    dominant_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    odds = np.exp(scores)
    probabilities = odds[
        np.arange(len(odds)), dominant_labels[text_indices]
    ] / odds.sum(axis=1)
    probability_sums = words.of_texts.total(
        probabilities * words.lengths * model.candidates.any(axis=1)[words.scripts]
    )

    first_words = np.flatnonzero(
        np.diff(text_indices * len(language_ids) + labels, prepend=-1)
    )
    last_words = np.append(first_words, len(labels))[1:] - 1
    starts = words.of_texts.values
    spans = pa.StructArray.from_arrays(
        [
            starts[first_words],
            starts[last_words] + words.lengths[last_words],
            language_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    columns = [
        pc.if_else(
            total_letters > 0,
            language_names.take(dominant_labels),
            UNDETERMINED_LANGUAGE,
        ),
        probability_sums / np.maximum(total_letters, 1),
        pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.of_texts.bounds).astype(np.int32), spans
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])
