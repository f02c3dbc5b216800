"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the maximum-likelihood estimates of all orders with a uniform floor.
The mixture weights are bucketed by the longest context seen in training and the log2 of its frequency.
They are fitted by expectation-maximisation on leave-one-out counts: each document in a 10% sample of
the training set is removed from the counts in turn and predicted from the rest. See Jelinek
and Mercer, "Interpolated estimation of Markov source parameters from sparse data" (1980).

All n-grams in the corpus are counted, without pruning. The counts stay distributed: the corpus is
split into blocks of tokens, and each block receives only the counts of its own n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.llm.shared_counts import (
    COUNT_REQUEST_SCHEMA,
    Tree,
    aggregate_corpus_counts,
    pack,
    pack_ascending,
    unpack_response_counts,
    unpack,
    unpack_ascending,
)
from doorstep.llm.words import (
    Lists,
    sizes_to_offsets,
    chunks,
    hash_words,
    hash_ngrams,
    mix64,
)
from doorstep.scaling.staging import stage

_BLOCKS_SCHEMA = (
    "node long, doc_ids array<long>, training array<boolean>, sizes binary, vocabulary binary, tokens binary,"
    " n_tokens long, train_tokens long"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_END_TOKEN = np.uint64(1)
_MAX_ORDER = 7

# Documents used to fit the weights go into separate blocks, whose IDs have this bit set.
_TUNING_BLOCK_FLAG = 1 << 62

# Words are keyed by 64-bit hashes. Higher-order n-gram keys use this many bits beyond the bit length of
# the corpus token count, which keeps the collision rate below one in a million.
_SPARE_KEY_BITS = 20

# Estimates are quantised to 1/4 in log2 space; held-out tokens with equal values share one row in the weight fit.
_STEPS_PER_OCTAVE = 4
_IMPOSSIBLE = 255

_FREQUENCY_BUCKETS = 64
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CorpusStats:
    """Hash width per n-gram order, and counts of training `documents`, `tokens` and distinct tokens (`types`)."""

    key_bits: dict[int, int]
    documents: int
    tokens: int
    types: int


@dataclass(frozen=True)
class CountedCorpus:
    """A corpus split into token `blocks`, with the training `counts` of each block's n-grams."""

    blocks: DataFrame
    counts: DataFrame
    totals: CorpusStats


def score_documents(
    documents: DataFrame, training: str = "true", order: int = 3
) -> DataFrame:
    """Score each (`doc_id`, `text`) row with a model trained on the rows matching the SQL predicate `training`.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The result has
    `doc_id`, `held_out` (not trained on), `n_tokens`, `n_known` (seen in training), `train_tokens`, and the
    text's log10 probability under an add-one unigram model (`base_score`) and under this model (`score`).

    A null or empty text contains only the end token, and long texts are not truncated. Every row is counted
    and scored, including duplicates and null IDs; rows where the predicate is null are held out. Without
    training data, every token is out of vocabulary and both scores are 0. Empty input gives an empty result.
    """
    corpus = count_ngrams(documents, training, order)
    return score_corpus(corpus, fit_weights(corpus))


def count_ngrams(
    documents: DataFrame,
    training: str,
    order: int,
    block_tokens: int = 1_500_000,
    max_branches: int = 1024,
) -> CountedCorpus:
    """Count all n-grams up to `order`. `block_tokens` and `max_branches` only affect how the work is partitioned."""
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    flagged_df = documents.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "text", f"({training}) IS TRUE AS training"
    )
    flagged_df = flagged_df.selectExpr(
        "*", "training AND pmod(xxhash64(text), 10) = 0 AS tuning"
    )
    blocks = stage(
        flagged_df.mapInArrow(
            partial(_split_into_blocks, block_tokens), _BLOCKS_SCHEMA
        ),
        size="coalesce(sum(n_tokens), 0)",
        tokens="coalesce(sum(train_tokens), 0)",
        documents="coalesce(sum(size(array_remove(training, false))), 0)",
    )
    total_tokens = blocks.totals["size"]
    key_bits = {
        n: 64 if n == 1 else min(64, total_tokens.bit_length() + _SPARE_KEY_BITS)
        for n in range(1, order + 1)
    }
    tree = Tree.spanning(
        max(blocks.rows, total_tokens // block_tokens, 1), max_branches, key_bits
    )
    requests_df = blocks.frame.mapInArrow(
        partial(_build_count_requests, tree), COUNT_REQUEST_SCHEMA
    )
    counts = stage(
        aggregate_corpus_counts(requests_df, tree),
        types="coalesce(sum(if(order = 1, seen, 0)), 0)",
    )
    stats = CorpusStats(
        key_bits,
        blocks.totals["documents"],
        blocks.totals["tokens"],
        counts.totals["types"],
    )
    return CountedCorpus(blocks.frame, counts.frame, stats)


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by longest seen order, log2 context frequency, and order (0 is uniform).

    A bucket without held-out tokens falls back to the nearest populated frequency, or else to equal weights.
    """
    order = len(corpus.totals.key_bits)
    grouped_blocks, grouped_counts = (
        df.filter(f"node >= {_TUNING_BLOCK_FLAG}").groupBy("node")
        for df in (corpus.blocks, corpus.counts)
    )
    fitted_rows = (
        grouped_blocks.cogroup(grouped_counts)
        .applyInArrow(
            _make_held_out_counter(corpus.totals), "bucket long, cell long, tokens long"
        )
        .groupBy("bucket", "cell")
        .agg(*exprs("sum(tokens) AS tokens"))
        .groupBy("bucket")
        .applyInArrow(
            _maximise_likelihood, "depth long, frequency long, weights array<double>"
        )
        .collect()
    )
    weights = np.zeros((order + 1, _FREQUENCY_BUCKETS, order + 1))
    for depth in range(order + 1):
        weights_by_frequency = {
            row.frequency: row.weights for row in fitted_rows if row.depth == depth
        } or {0: 1 / (depth + 1)}
        for frequency in range(_FREQUENCY_BUCKETS):
            _, nearest = min(
                (abs(candidate - frequency), candidate)
                for candidate in weights_by_frequency
            )
            weights[depth, frequency, : depth + 1] = weights_by_frequency[nearest]
    return weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score a corpus with the given mixture weights. See `score_documents` for the output columns."""
    stats = corpus.totals
    weights_by_bucket = weights.reshape(-1, weights.shape[-1])

    def score_block(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        [block] = blocks.to_pylist()
        tokens = _decode_tokens(block)
        counts = [
            corpus_counts[ngram_indices]
            for corpus_counts, ngram_indices in _resolve_ngram_counts(
                tokens, answers, stats
            )
        ]
        estimates, buckets = _estimate_probabilities(
            tokens, counts, stats.tokens, stats.documents, stats.types
        )
        interpolated_probs = sum(
            weights_by_bucket[buckets, order] * estimate
            for order, estimate in enumerate(estimates)
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "held_out": np.logical_not(block["training"]),
                "n_tokens": tokens.sizes,
                "n_known": tokens.total(counts[0] > 0),
                "train_tokens": np.full(len(tokens.sizes), stats.tokens),
                "base_score": tokens.total(
                    np.log10((counts[0] + 1) / (stats.tokens + stats.types + 1))
                ),
                "score": tokens.total(np.log10(interpolated_probs)),
            }
        )

    return (
        corpus.blocks.groupBy("node")
        .cogroup(corpus.counts.groupBy("node"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _split_into_blocks(block_tokens: int, batches):
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers = {False: [], True: []}
    for batch in chunks(batches):
        for is_tuning, buffer in buffers.items():
            if len(rows := batch.filter(pc.equal(batch["tuning"], is_tuning))):
                words = hash_words(rows["text"])
                metadata = rows.select(["doc_id", "training"]).append_column(
                    "size", pa.array(words.sizes + 1)
                )
                buffer.append(
                    (metadata, np.insert(words.values, words.bounds[1:], _END_TOKEN))
                )
            if sum(len(tokens) for _, tokens in buffer) >= block_tokens:
                yield _encode_block(next(block_ids), is_tuning, buffer)
                buffer.clear()
    yield from (
        _encode_block(next(block_ids), is_tuning, buffer)
        for is_tuning, buffer in buffers.items()
        if buffer
    )


def _encode_block(
    block_id: int, is_tuning: bool, buffer: list[tuple[pa.RecordBatch, np.ndarray]]
) -> pa.RecordBatch:
    """Encode buffered documents as one row. Tokens are dictionary-encoded by descending frequency in the block."""
    metadata = pa.Table.from_batches([batch for batch, _ in buffer])
    hashes = np.concatenate([tokens for _, tokens in buffer])
    vocabulary, vocab_indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-counts, kind="stable")
    sizes = metadata["size"].to_numpy()
    block = {
        "node": [
            int(mix64(np.array([block_id], np.uint64))[0]) % _TUNING_BLOCK_FLAG
            + is_tuning * _TUNING_BLOCK_FLAG
        ],
        "doc_ids": pa.array([metadata["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "training": [metadata["training"].to_pylist()],
        "sizes": [pack(sizes)],
        "vocabulary": [pack_ascending(vocabulary[frequency_order])],
        "tokens": [pack(np.argsort(frequency_order)[vocab_indices])],
        "n_tokens": [len(hashes)],
        "train_tokens": [int(sizes[metadata["training"].to_numpy()].sum())],
    }
    return pa.record_batch(block)


def _decode_tokens(block: dict) -> Lists:
    return Lists(
        unpack_ascending(block["vocabulary"])[unpack(block["tokens"])],
        sizes_to_offsets(unpack(block["sizes"])),
    )


def _distinct_ngrams(
    tokens: Lists, order: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram keys and the index of the n-gram ending at each token."""
    return np.unique(
        hash_ngrams(tokens, order).values >> (64 - key_bits), return_inverse=True
    )


def _build_count_requests(tree: Tree, batches):
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        tokens = _decode_tokens(block)
        is_training = np.repeat(block["training"], tokens.sizes)
        for order, bits in tree.key_bits.items():
            keys, ngram_indices = _distinct_ngrams(tokens, order, bits)
            counts = np.bincount(ngram_indices[is_training], minlength=len(keys))
            yield from tree.parcels(order, block["node"], keys, counts).to_batches()


def _resolve_ngram_counts(
    tokens: Lists, answers: pa.Table, stats: CorpusStats
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the training counts of a block's distinct n-grams and each token's index into them."""
    for order, bits in stats.key_bits.items():
        yield unpack_response_counts(
            answers.filter(pc.equal(answers["order"], order))
        ), _distinct_ngrams(tokens, order, bits)[1]


def _estimate_probabilities(
    tokens: Lists,
    counts: list[np.ndarray],
    train_tokens: int | np.ndarray,
    num_documents: int,
    vocab_size: int,
) -> tuple[list, np.ndarray]:
    """Return each token's probability estimates by order (starting at 0) and its weight bucket.

    The context count is that of the (n-1)-gram ending at the previous token, or `num_documents` at the start of a text.
    """
    estimates = [1 / (vocab_size + 1)]
    buckets = np.zeros(len(tokens.values), np.int16)
    context_counts = np.broadcast_to(train_tokens, len(tokens.values))
    for order, ngram_counts in enumerate(counts, 1):
        denominators = np.maximum(context_counts, 1)
        estimates.append(ngram_counts / denominators)
        frequency = np.log2(denominators).astype(np.int16) if order > 1 else 0
        np.copyto(
            buckets, order * _FREQUENCY_BUCKETS + frequency, where=context_counts > 0
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[tokens.bounds[:-1]] = num_documents
    return estimates, buckets


def _make_held_out_counter(stats: CorpusStats):
    def count_held_out_tokens(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """Count tokens by bucket and quantised estimates, leaving each token's own document out of the counts."""
        tokens = _decode_tokens(blocks.to_pylist()[0])
        doc_indices = tokens.owners
        leave_one_out_counts = []
        for corpus_counts, ngram_indices in _resolve_ngram_counts(
            tokens, answers, stats
        ):
            _, inverse, in_doc_counts = np.unique(
                doc_indices * len(corpus_counts) + ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            leave_one_out_counts.append(
                corpus_counts[ngram_indices] - in_doc_counts[inverse]
            )
        remaining_tokens = stats.tokens - tokens.sizes[doc_indices]
        estimates, buckets = _estimate_probabilities(
            tokens,
            leave_one_out_counts,
            remaining_tokens,
            stats.documents - 1,
            stats.types,
        )

        quantised = np.zeros((len(buckets), _MAX_ORDER + 1), np.uint8)
        with np.errstate(divide="ignore"):
            for order, estimate in enumerate(estimates):
                quantised[:, order] = np.minimum(
                    np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate)), _IMPOSSIBLE
                )
        cells = pa.table(
            {"bucket": buckets.astype(np.int64), "cell": quantised.view("<i8").ravel()}
        )
        cell_counts = cells.group_by(["bucket", "cell"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return cell_counts.rename_columns({"count_all": "tokens"})

    return count_held_out_tokens


def _maximise_likelihood(cells: pa.Table) -> pa.Table:
    """Fit one bucket's weights by expectation-maximisation. A pseudocount of 1 per order keeps them positive."""
    cells = cells.sort_by("cell")
    depth, frequency = divmod(cells["bucket"][0].as_py(), _FREQUENCY_BUCKETS)
    quantised = (
        cells["cell"].to_numpy().view(np.uint8).reshape(len(cells), -1)[:, : depth + 1]
    )
    estimates = np.where(
        quantised == _IMPOSSIBLE, 0, np.exp2(quantised / -_STEPS_PER_OCTAVE)
    )
    token_counts = cells["tokens"].to_numpy()
    prev_weights = 0
    weights = np.full(depth + 1, 1 / (depth + 1))
    while np.abs(weights - prev_weights).max() > _TOLERANCE:
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
    return pa.table({"depth": [depth], "frequency": [frequency], "weights": [weights]})
