"""Approximate nearest neighbour search by inner product, cosine or distance, using multi-probe p-stable LSH.

Each hash function quantises a Gaussian projection into slots, and a table's bucket combines one slot from
each of its functions. A neighbour outside the query's bucket has most likely crossed the slot boundaries
closest to the query, so those perturbed buckets are probed next. Candidates from all tables are merged and
reranked by the exact measure. See Datar et al., "Locality-sensitive hashing scheme based on p-stable
distributions" (2004) and Lv et al., "Multi-probe LSH" (2007).

Each query keeps probing until a row as close as its current results would have been found with the target
probability, so the data and its size affect only the cost, not the recall. Each shard builds its own hash
tables, so every bucket fits in one task and candidates are never shuffled.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.llm.measures import InnerProduct, SimilarityMeasure
from doorstep.llm.vectors import (
    VALUES_PER_SHARD,
    TopK,
    VisitedSet,
    to_matrix,
    deduplicate_by_vec_id,
    search_in_tiles,
)
from doorstep.llm.words import sizes_to_offsets, expand_ranges
from doorstep.scaling.ranking import top_n_per_group

# Upper-tail probabilities of the standard normal distribution, tabulated for interpolation.
_Z_SCORES = np.linspace(0, 8, 513)
_TAIL_PROBABILITIES = np.array(
    [math.erfc(z_score / math.sqrt(2)) / 2 for z_score in _Z_SCORES]
)

# Distances are clamped to this minimum so that exact duplicates need no special case.
_MIN_DISTANCE = 1e-6


@dataclass(frozen=True)
class LshConfig:
    """Hash table settings and the target `recall`, the probability of finding each true neighbour.

    The slot width is `width` times the typical neighbour distance. That distance is estimated from `sample`
    rows of each shard, but all rows are indexed. A query that cannot reach the target recall within `probes`
    buckets per table falls back to scanning all remaining rows.
    """

    recall: float = 0.95
    tables: int = 24
    functions: int = 18
    width: float = 4.0
    probes: int = 512
    sample: int = 32
    shard_values: int = VALUES_PER_SHARD
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    hashing: LshConfig = LshConfig(),
    measure: type[SimilarityMeasure] = InnerProduct,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for each query's `count` approximate nearest neighbours.

    Both inputs have (`vec_id`, `embedding`) and may be of any size. A query is compared by `measure` with
    vectors of the same dimension, excluding the row with its own id. If there are fewer than `count`, all are
    returned. Scores are exact, in double precision, and ties go to the smaller id. A score that overflows is
    infinite.

    A row is skipped if its id is null, or if its vector is null, empty, has a null or non-finite component,
    or is zero and the measure is not the distance. Rows are deduplicated by id, keeping the greatest vector.
    Higher-dimensional vectors give fewer rows per shard. Extra columns are ignored. If either input is empty,
    so is the result.
    """
    corpus_vectors, query_vectors = (
        deduplicate_by_vec_id(
            df.selectExpr("cast(vec_id AS bigint) AS vec_id", "embedding").filter(
                measure.usable
            )
        )
        for df in (embeddings, queries)
    )
    search_fn = partial(_search_tile, count, hashing, measure)
    schema = "query_id long, vec_id long, score double"
    tile_results = search_in_tiles(
        corpus_vectors, query_vectors, [], search_fn, schema, hashing.shard_values
    )
    nearest = top_n_per_group(
        tile_results, ["query_id"], f"{measure.order}, vec_id", count
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    measure: type[SimilarityMeasure] = InnerProduct,
) -> DataFrame:
    """Return (`query_id`, `neighbours`, `recall`), the fraction of each query's true neighbours in `results`.

    Each of `queries` is scored against every row, so pass a sample of the original queries. Queries without
    any neighbour are omitted. Invalid and duplicate rows are handled as in `find_nearest_neighbours`.
    """
    ground_truth = find_nearest_neighbours(
        embeddings, queries, count, LshConfig(recall=1.0, tables=1, probes=1), measure
    )
    hits = results.selectExpr("query_id", "vec_id", "true AS hit").distinct()
    by_query = ground_truth.join(hits, ["query_id", "vec_id"], "left").groupBy(
        "query_id"
    )
    return by_query.agg(
        *exprs("count(*) AS neighbours", "count(hit) / count(*) AS recall")
    )


def build_probe_sequence(num_functions: int, num_probes: int) -> np.ndarray:
    """Return a 0/1 matrix of which slot boundaries (rows) each probe (columns) crosses.

    Boundaries are ordered nearest first and probes most likely first. A probe's success probability falls
    with the sum of the squared distances to its boundaries, approximated here by their expected values. The
    first probe crosses no boundary, and no probe crosses both boundaries of one slot.
    """
    ranks = np.arange(1, num_functions + 1)
    sq_distances = ranks * (ranks + 1) / (4 * (num_functions + 1) * (num_functions + 2))
    sq_distances = [
        *sq_distances,
        *(1 - ranks / (num_functions + 1) + sq_distances)[::-1],
    ]
    last = 2 * num_functions - 1
    probes = [()]
    heap = [(sq_distances[0], (0,))]
    while heap and len(probes) < num_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(last - boundary in boundaries for boundary in boundaries):
            probes.append(boundaries)
        for prefix in (boundaries[:-1], boundaries) if boundaries[-1] < last else ():
            successor = (*prefix, boundaries[-1] + 1)
            heapq.heappush(
                heap, (sum(sq_distances[boundary] for boundary in successor), successor)
            )
    return np.array(
        [
            [boundary in boundaries for boundaries in probes]
            for boundary in range(last + 1)
        ],
        np.float64,
    )


class LshIndex:
    """Multi-probe LSH index over one shard.

    A search stops once the shard's `depth` nearest rows are found with the target probability. `scored` is
    the total number of rows reranked across all searches.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        depth: int,
        hashing: LshConfig = LshConfig(),
        measure: type[SimilarityMeasure] = InnerProduct,
    ):
        self.shard = measure(vectors)
        self.depth = depth
        self.hashing = hashing
        self.scored = 0
        self._sequence = build_probe_sequence(hashing.functions, hashing.probes)
        self._width = hashing.width * self._usual_distance()

        rng = np.random.RandomState(hashing.seed)
        shape = (hashing.tables, hashing.functions)
        self._lines = rng.standard_normal((*shape, vectors.shape[1])) / self._width
        height_weights = rng.standard_normal(shape) / self._width
        self._offsets = rng.random_sample(shape)
        # A bucket id is linear in its slots, so a probe's id is the query's plus one step per crossed boundary.
        self._addresses = 1 << max(len(vectors).bit_length(), 14)
        self._steps = rng.randint(self._addresses, size=shape) | 1
        bucket_members, bucket_sizes = [], []
        for projections, height_weight, offsets, steps in zip(
            self._lines, height_weights, self._offsets, self._steps
        ):
            slots = np.floor(
                self.shard.points @ projections.T
                + self.shard.heights[:, None] * height_weight
                + offsets
            )
            bucket_ids = slots.astype(np.int64) @ steps % self._addresses
            bucket_members.append(np.argsort(bucket_ids).astype(np.int32))
            bucket_sizes.append(
                np.bincount(bucket_ids, minlength=self._addresses).astype(np.int32)
            )
        self._members = np.concatenate(bucket_members)
        self._sizes = np.concatenate(bucket_sizes)
        self._starts = sizes_to_offsets(self._sizes)

    def search(self, query: np.ndarray, count: int, own: int = -1) -> np.ndarray:
        """Return the indices of the best `count` rows found, excluding the row at index `own`."""
        shard = self.shard
        top_k = TopK(count, query.dtype)
        (point,), visited = shard.points_of(query[None]), VisitedSet(len(shard.vectors))

        def rerank(candidates: np.ndarray) -> None:
            candidates = visited.new(candidates)
            candidates = candidates[candidates != own]
            self.scored += len(candidates)
            top_k.offer(candidates, shard.nearness(candidates, query))

        slots, fractions = np.divmod(self._lines @ point + self._offsets, 1)
        boundary_distances = np.hstack([fractions, 1 - fractions])
        steps = np.hstack([-self._steps, self._steps])
        table_ids = np.arange(len(slots))[:, None]
        nearest_first = table_ids, boundary_distances.argsort(axis=1)
        boundary_distances = boundary_distances[nearest_first]
        steps = steps[nearest_first]
        query_buckets = (slots.astype(np.int64) * self._steps).sum(
            axis=1, keepdims=True
        )

        probes_done = 0
        probes_needed = 1
        max_probes = self._sequence.shape[1]
        while probes_done < min(probes_needed, max_probes):
            deltas = (steps @ self._sequence[:, probes_done:probes_needed]).astype(
                np.int64
            )
            buckets = (
                (query_buckets + deltas) % self._addresses + table_ids * self._addresses
            ).ravel()
            rerank(
                self._members.take(
                    expand_ranges(self._starts[buckets], self._sizes[buckets]).values
                )
            )
            probes_done = probes_needed
            probes_needed = 4 * probes_needed
            if len(top_k.rows) == count:
                kth_row = top_k.rows[self.depth - 1]
                distance = _clamped_distance(
                    np.square(shard.points[kth_row] - point).sum()
                    + shard.heights[kth_row] ** 2
                )
                probes_needed = min(
                    probes_needed,
                    self._probes_for(boundary_distances, distance, probes_needed),
                )
        if probes_needed > max_probes:
            rerank(np.arange(len(shard.vectors)))
        return top_k.rows

    def _probes_for(
        self, boundary_distances: np.ndarray, distance: float, max_probes: int
    ) -> int:
        """Return the number of probes per table needed to find a row at `distance` with the target recall.

        If `max_probes` are not enough, the result exceeds the number of probes considered.
        """
        z_scores = np.stack([boundary_distances, boundary_distances + 1]) * (
            self._width / distance
        )
        p_cross, p_overshoot = np.interp(z_scores, _Z_SCORES, _TAIL_PROBABILITIES)
        log_p_same_slot = np.log(1 - p_cross - p_cross[:, ::-1])
        log_odds = (
            np.log(np.maximum(p_cross - p_overshoot, _TAIL_PROBABILITIES[-1]))
            - log_p_same_slot
        )
        p_in_bucket = np.exp(
            log_p_same_slot.sum(axis=1, keepdims=True) / 2
            + log_odds @ self._sequence[:, :max_probes]
        )
        p_miss = np.prod(1 - p_in_bucket.cumsum(axis=1), axis=0)
        return np.count_nonzero(p_miss > 1 - self.hashing.recall) + 1

    def _usual_distance(self) -> float:
        """Return the 75th percentile of the distance from a sampled row to its `depth`-th nearest neighbour."""
        points = self.shard.points
        heights = self.shard.heights
        sampled = self.shard.points_of(
            self.shard.vectors[:: -(-len(points) // self.hashing.sample)]
        )
        sq_norm_sums = np.add.outer(
            np.square(sampled).sum(axis=1),
            np.einsum("ij,ij->i", points, points) + heights**2,
        )
        kth = min(self.depth, len(points) - 1)
        return _clamped_distance(
            np.quantile(
                np.partition(sq_norm_sums - 2 * sampled @ points.T, kth, axis=1)[
                    :, kth
                ],
                0.75,
            )
        )


def _clamped_distance(sq_distance: float) -> float:
    return math.sqrt(max(sq_distance, _MIN_DISTANCE**2))


def _shard_search_depth(count: int, num_shards: int, miss_rate: float) -> int:
    """Return the within-shard rank that a global top-`count` row exceeds with probability at most `miss_rate`."""
    num_others = count - 1
    p_same_shard = 1 / num_shards
    pmf = (
        math.comb(num_others, k)
        * p_same_shard**k
        * (1 - p_same_shard) ** (num_others - k)
        for k in range(num_others)
    )
    return 1 + sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))


def _search_tile(
    count: int,
    hashing: LshConfig,
    measure: type[SimilarityMeasure],
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    vec_ids = shard["vec_id"].to_numpy()
    block_ids = block["vec_id"].to_numpy()
    depth = _shard_search_depth(
        count, shard["shards"][0].as_py(), (1 - hashing.recall) / 10
    )
    index = LshIndex(to_matrix(shard["embedding"]), depth, hashing, measure)
    self_rows = np.searchsorted(vec_ids, block_ids)
    self_rows[vec_ids.take(self_rows, mode="clip") != block_ids] = -1
    neighbours, scores = [], []
    with np.errstate(over="ignore", invalid="ignore"):
        for query, self_row in zip(to_matrix(block["embedding"]), self_rows):
            neighbours.append(index.search(query, count, self_row))
            scores.append(index.shard.scores(neighbours[-1], query))
    query_ids = np.repeat(block_ids, [len(rows) for rows in neighbours])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids[np.concatenate(neighbours)],
            "score": np.concatenate(scores),
        }
    )
