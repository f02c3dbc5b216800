"""Hard negative mining for contrastive training, using Fagin's threshold algorithm.

Each shard keeps one sorted list of its rows per dimension. For each anchor, the lists are scanned in lockstep,
descending where the anchor is positive and ascending where it is negative, and each new row is scored by random
access. No unseen row can score above the threshold, the anchor's inner product with the last values read. The
search stops once the threshold is strictly below every score window's cutoff, so the result is exact, including
ties. See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003).

The algorithm runs twice: within each label to find positives, then over all rows to find negatives in the score
windows derived from those positives. Only each shard's top rows per window are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.llm.vectors import (
    VALUES_PER_SHARD,
    TopK,
    VisitedSet,
    to_matrix,
    deduplicate_by_vec_id,
    inner_products,
    search_in_tiles,
)
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.staging import Sized, stage

_FULL_SCORE_RANGE = (-(2**63), 2**63 - 1)
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")

# Entries read from each list in the first step. Later steps read half the current depth, but at least this many.
_INITIAL_STEP_SIZE = 16


@dataclass(frozen=True)
class MiningConfig:
    """Number of `positives` per anchor and `negatives` per positive, and how they are scored.

    A negative must score between `low_percent` and `high_percent` of its positive's score: lower is too easy,
    and higher is likely a mislabelled positive. Each vector element x is quantised to `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    shard_values: int = VALUES_PER_SHARD

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for a negative."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return training triples as (`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`).

    `embeddings` has (`vec_id`, `embedding`, `label`), and `is_anchor` is a SQL predicate on its rows. A row's
    score is its quantised inner product with the anchor. Positives are the top-scoring other rows with the
    anchor's label. Each positive's negatives are the top-scoring rows with a different label in its score window.
    Ties go to the smaller id. A positive scoring below zero has an empty window, and one without negatives is omitted.

    Rows are excluded if the id, label or vector is null, or if a scaled element is null or non-finite.
    Zero and empty vectors score 0. Only vectors of equal dimension are compared, and higher dimensions give
    smaller shards. Pairs whose score overflows 64 bits are dropped. Rows are deduplicated by id, keeping
    the greatest by label and vector. Empty input gives an empty result.
    """
    is_finite = f"forall(embedding, x -> x IS NOT NULL AND abs({mining.scale} * cast(x AS double)) < double('inf'))"
    columns = [
        "cast(vec_id AS bigint) AS vec_id",
        "label",
        "embedding",
        f"({is_anchor}) AS asks",
    ]
    rows = deduplicate_by_vec_id(
        embeddings.filter(f"label IS NOT NULL AND {is_finite}").selectExpr(*columns)
    )
    anchors = stage(rows.frame.filter("asks"))

    def search_shards(
        queries: Sized, keys: list[str], search_fn: Callable, columns: Sequence[str]
    ) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in columns)
        return search_in_tiles(
            rows, queries, keys, partial(search_fn, mining), schema, mining.shard_values
        )

    positive_candidates_df = search_shards(
        anchors, ["label"], _find_positives, _POSITIVE_COLUMNS
    )
    positives_df = (
        top_n_per_group(
            positive_candidates_df,
            ["anchor_id"],
            "positive_score DESC, positive_id",
            mining.positives,
        )
        .groupBy(*exprs("anchor_id AS vec_id"))
        .agg(
            *exprs(
                "collect_list(struct(positive_id AS id, positive_score AS score)) AS positives"
            )
        )
    )
    negative_candidates_df = search_shards(
        stage(anchors.frame.join(positives_df, "vec_id")),
        [],
        _find_negatives,
        _TRIPLE_COLUMNS,
    )
    triples_df = top_n_per_group(
        negative_candidates_df,
        ["anchor_id", "positive_id"],
        "negative_score DESC, negative_id",
        mining.negatives,
    )
    return triples_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class SortedListIndex:
    """Per-dimension sorted lists over a shard's integer vectors. `scored` counts the random accesses so far."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.scored = vectors, 0
        self._ascending = np.argsort(np.ascontiguousarray(vectors.T), axis=1).astype(
            np.int32
        )

    def best(
        self,
        anchor: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
        is_eligible: Callable,
    ) -> list[TopK]:
        """Return the top `k` rows in each score window, among those selected by the mask `is_eligible(rows)`."""
        top_ks = [TopK(k, self.vectors.dtype) for _ in windows]
        # Minimum score to enter each active window: its lower bound, or its k-th best score once it has k rows.
        cutoffs = {i: low for i, (low, high) in enumerate(windows) if low <= high}
        # All rows tie for a zero anchor, so scanning any single list is enough.
        descending_dims = np.flatnonzero(anchor > 0 if anchor.any() else [True])
        ascending_dims = np.flatnonzero(anchor < 0)
        dims = np.concatenate([descending_dims, ascending_dims])
        depth = 0
        num_unseen = len(self.vectors)
        visited = VisitedSet(len(self.vectors))
        while cutoffs and num_unseen:
            step = slice(depth, depth := depth + max(depth // 2, _INITIAL_STEP_SIZE))
            entries = np.concatenate(
                [
                    self._ascending[:, ::-1][descending_dims, step],
                    self._ascending[ascending_dims, step],
                ]
            )
            new_rows = visited.new(entries.ravel())
            rows = new_rows[is_eligible(new_rows)]
            num_unseen = num_unseen - len(new_rows)
            scores = inner_products(self.vectors, rows, anchor)
            self.scored += len(rows)
            for i, cutoff in cutoffs.items():
                if (in_window := (scores >= cutoff) & (scores <= windows[i][1])).any():
                    top_ks[i].offer(rows[in_window], scores[in_window])
                    cutoffs[i] = (
                        top_ks[i].scores[-1] if len(top_ks[i].rows) == k else cutoff
                    )
            threshold = self.vectors[entries[:, -1], dims] @ anchor[dims]
            cutoffs = {
                i: cutoff for i, cutoff in cutoffs.items() if threshold >= cutoff
            }
        return top_ks


def _quantise_vectors(scale: int, *tables: pa.Table) -> list[np.ndarray]:
    """Quantise both tables' vectors to the narrowest integer type in which no score or threshold overflows."""
    matrices = [np.floor(scale * to_matrix(table["embedding"])) for table in tables]
    matrices = [
        matrix if matrix.size else np.zeros((len(matrix), 1)) for matrix in matrices
    ]
    max_abs = (np.abs(matrix).max(axis=0, initial=1).tolist() for matrix in matrices)
    dtype = np.min_scalar_type(
        -1 - sum(int(left) * int(right) for left, right in zip(*max_abs))
    )
    return [
        np.frompyfunc(int, 1, 1)(matrix) if dtype.hasobject else matrix.astype(dtype)
        for matrix in matrices
    ]


def _find_positives(mining: MiningConfig, shard: pa.Table, block: pa.Table) -> pa.Table:
    vectors, anchors = _quantise_vectors(mining.scale, shard, block)
    index = SortedListIndex(vectors)
    ids = shard["vec_id"].to_numpy()
    results = []
    for anchor_id, anchor in zip(block["vec_id"].to_pylist(), anchors):
        (top_k,) = index.best(
            anchor,
            [_FULL_SCORE_RANGE],
            mining.positives,
            partial(_differs, ids, anchor_id),
        )
        results += [
            (anchor_id, ids[row], score) for row, score in zip(top_k.rows, top_k.scores)
        ]
    return _to_arrow_table(results, _POSITIVE_COLUMNS)


def _find_negatives(mining: MiningConfig, shard: pa.Table, block: pa.Table) -> pa.Table:
    vectors, anchors = _quantise_vectors(mining.scale, shard, block)
    index = SortedListIndex(vectors)
    ids = shard["vec_id"].to_numpy()
    results = []
    labels = (
        pa.concat_arrays([*shard["label"].chunks, *block["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    anchor_records = zip(
        block["vec_id"].to_pylist(),
        anchors,
        labels[len(shard) :],
        block["positives"].to_pylist(),
    )
    for anchor_id, anchor, label, positives in anchor_records:
        windows = [mining.window(positive["score"]) for positive in positives]
        top_ks = index.best(
            anchor, windows, mining.negatives, partial(_differs, labels, label)
        )
        for positive, top_k in zip(positives, top_ks):
            results += [
                (anchor_id, *positive.values(), ids[row], score)
                for row, score in zip(top_k.rows, top_k.scores)
            ]
    return _to_arrow_table(results, _TRIPLE_COLUMNS)


def _differs(values: np.ndarray, own: int, rows: np.ndarray) -> np.ndarray:
    return values.take(rows) != own


def _to_arrow_table(rows: list[tuple], columns: Sequence[str]) -> pa.Table:
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )
