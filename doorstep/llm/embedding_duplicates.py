"""Near-duplicate embedding detection by collision counting on sorted random projections.

Nearby unit vectors stay close under a random 1-D projection. Two vectors collide on a projection if one lies in
the window centred on the other, and cosine similarity is computed only for pairs that collide on nearly all
projections. See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search" (2015).

Spark sorts each label's vectors by a leading projection and splits them into equal-sized blocks. A vector's
candidates are the later vectors within its window on that projection, so a block is paired only with the blocks
that its windows overlap, one tile per pair. Each tile sorts the other projections and counts collisions using
64-bit bitsets. Tiles emit link counts and a spanning forest, never the full edge list. The same code path
handles all input sizes.

The window width is set by the target recall, so a window covers a fixed fraction of a label: the cost per
candidate is independent of the vector dimension, but the number of candidates grows with the label's size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from doorstep.functions.sql import double, exprs
from doorstep.llm.similarity import binomial_lower_bound, smallest_reachable
from doorstep.llm.vectors import (
    IS_FINITE_VECTOR,
    IS_NONZERO_VECTOR,
    VALUES_PER_SHARD,
    to_matrix,
    normalize_rows,
)
from doorstep.scaling.series import SkewAwareWindow, sum_before
from doorstep.scaling.staging import Sized, stage, stage_table

_IS_VALID_EMBEDDING = f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_NONZERO_VECTOR} AND {IS_FINITE_VECTOR}"
_DIGEST_EXPR = "named_struct('high', xxhash64(1, label, embedding), 'low', xxhash64(2, label, embedding))"

# Number of equal-sized rank buckets per projection. Windows are widened to the nearest bucket boundaries.
_MARKS = 256

# Number of queries per vectorised collision-counting batch.
_STRIP = 128


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """Minimum cosine similarity for a link, and the random projection settings used to find such pairs.

    `lines` is the number of projections besides the leading one. `reach` is the window half-width, in standard
    deviations of the projected distance of a pair at `threshold`. `miss` bounds the false negative probability
    of such a pair for any label size, and is split evenly between the leading projection and the collision
    count on the others. Closer pairs are far less likely to be missed.
    A tile holds two blocks of at most `block_rows` rows each, or fewer for high-dimensional vectors.
    """

    threshold: float = 0.98
    lines: int = 32
    reach: float = 3.6
    miss: float = 1e-6
    block_rows: int = 16_384

    @property
    def gap(self) -> float:
        """Euclidean distance between two unit vectors at the threshold, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold + 1e-12)

    @property
    def leading_width(self) -> float:
        return self.gap * NormalDist().inv_cdf(1 - self.miss / 4)

    @property
    def collisions(self) -> int:
        """Minimum number of collisions on the non-leading projections for a pair to be verified."""
        return binomial_lower_bound(
            self.lines, math.erf(self.reach / math.sqrt(2)), self.miss / 2
        )


def cluster_duplicate_embeddings(
    embeddings: DataFrame, config: ProjectionSearchConfig = ProjectionSearchConfig()
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `component_id`, `kept`) for each row of (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at or
    above the threshold. `component_id` is the smallest id in the connected component, and that vector is `kept`.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. A row with a null id has no component and is kept. Repeated rows are treated like any
    other duplicates and link to each other. High-dimensional vectors are not truncated. Empty input gives
    an empty result.
    """
    hashed_df = embeddings.selectExpr(
        "cast(vec_id AS bigint) AS vec_id",
        "label",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, {_DIGEST_EXPR}, NULL) AS digest",
    )
    distinct_vectors = stage_table(
        hashed_df.filter("digest IS NOT NULL")
        .selectExpr("*", "xxhash64(label, size(embedding)) AS space")
        .groupBy("space", "digest")
        .agg(
            *exprs(
                "min(vec_id) AS original",
                "count(*) AS copies",
                "first(embedding) AS embedding",
            )
        )
        .withColumn("position", arrow_udf(_leading_positions, "double")("embedding"))
    )
    schema = (
        "digest struct<high: long, low: long>, original long, links long, leader long"
    )
    tiles = _assign_tiles(distinct_vectors, config).groupBy("space", "low", "high")
    tile_links_df = stage(
        tiles.applyInArrow(lambda tile: _link_pairs_in_tile(config, tile), schema)
    ).frame
    link_counts_df = tile_links_df.groupBy("digest").agg(*exprs("sum(links) AS links"))
    components_df = smallest_reachable(
        tile_links_df.selectExpr("original AS a", "leader AS b")
    ).toDF("original", "smallest")
    duplicates_df = (
        distinct_vectors.frame.join(link_counts_df, "digest", "left")
        .join(components_df, "original", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(smallest, original) AS smallest",
        )
        .filter("links > 0")
    )
    return (
        hashed_df.join(stage(duplicates_df).hinted, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _assign_tiles(distinct_vectors: Sized, config: ProjectionSearchConfig) -> DataFrame:
    """Assign each vector a `block` and replicate it to every tile (`low`, `high`) that includes that block."""
    window = SkewAwareWindow(
        distinct_vectors.frame,
        ["space"],
        ["position", "original"],
        distinct_vectors.rows,
    )
    block_size_expr = (
        f"least({config.block_rows}, {VALUES_PER_SHARD} DIV size(embedding) + 1)"
    )
    ranked_df = window.scan(distinct_vectors.frame, before=sum_before("1")).selectExpr(
        "*", f"before DIV {block_size_expr} AS block"
    )
    blocks_df = stage_table(ranked_df.drop("before")).frame

    window_spec = "PARTITION BY space ORDER BY start"
    window_frame = (
        f"RANGE BETWEEN CURRENT ROW AND {double(config.leading_width)} FOLLOWING"
    )
    # A block ends where the next one starts, so the window at the next block's start bounds all of its windows.
    last_block_expr = f"coalesce(lead(reached) OVER ({window_spec}, block), block)"
    tiles_df = (
        blocks_df.groupBy("space", "block")
        .agg(*exprs("min(position) AS start"))
        .selectExpr("*", f"max(block) OVER ({window_spec} {window_frame}) AS reached")
        .selectExpr("space", "block AS low", f"{last_block_expr} AS last")
        .selectExpr("space", "low", "explode(sequence(low, last)) AS high")
        .selectExpr("*", "explode(array_distinct(array(low, high))) AS block")
    )
    return blocks_df.join(stage(tiles_df).hinted, ["space", "block"])


def _lines(dim: int, count: int) -> np.ndarray:
    """Return a `dim` x `count` random projection matrix, seeded by `dim`. Column 0 is the leading projection."""
    return np.random.RandomState(dim).standard_normal((count, dim)).T


def _leading_positions(vectors: pa.Array) -> pa.Array:
    dims = pc.list_value_length(vectors).to_numpy()
    positions = np.zeros(len(vectors))
    for dim in np.unique(dims):
        positions[dims == dim] = (
            normalize_rows(to_matrix(vectors.filter(dims == dim)))
            @ _lines(dim, 1)[:, 0]
        )
    return pa.array(positions)


class _ProjectionIndex:
    """Bitset index of the points within each query's window on one projection, with one bit per point."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, half_width: float):
        order = np.argsort(points)
        bucket_size = -(-len(points) // _MARKS)
        sorted_points = points[order]
        buckets = np.arange(len(points)) // bucket_size + 1
        bucket_bitsets = np.zeros((buckets[-1] + 1, -(-len(points) // 64)), "<u8")
        np.add.at(
            bucket_bitsets,
            (buckets, order >> 6),
            np.uint64(1) << (order & 63).astype(np.uint64),
        )
        self._before = np.bitwise_or.accumulate(bucket_bitsets)
        self._first = (
            np.searchsorted(sorted_points, queries - half_width, "left") // bucket_size
        )
        self._end = -(
            -np.searchsorted(sorted_points, queries + half_width, "right")
            // bucket_size
        )

    def windows(self, queries: slice, words: slice) -> np.ndarray:
        return (
            self._before[self._end[queries], words]
            ^ self._before[self._first[queries], words]
        )


def _find_collisions(
    queries: np.ndarray,
    points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    config: ProjectionSearchConfig,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield, per query batch, its slice, the candidate point indices and a mask of pairs with enough collisions.

    `queries` and `points` hold projected coordinates. Query `i` is compared with the points in `[starts[i], ends[i])`.
    """
    indexes = [
        _ProjectionIndex(*coords, config.reach * config.gap)
        for coords in zip(queries.T, points.T)
    ]
    max_misses = config.lines - config.collisions
    for batch in (
        slice(offset, offset + _STRIP) for offset in range(0, len(queries), _STRIP)
    ):
        start = starts[batch, None]
        end = ends[batch, None]
        if (end <= start).all():
            continue
        words = slice(start.min() // 64, -(-end.max() // 64))
        # A pair's bit stays set in `within_misses[n]` while it has failed to collide on at most n projections.
        within_misses = np.full(
            (max_misses + 1, len(start), words.stop - words.start), 2**64 - 1, "<u8"
        )
        for index in indexes:
            collides = index.windows(batch, words)
            for misses in range(max_misses, 0, -1):
                within_misses[misses] &= collides
                within_misses[misses] |= within_misses[misses - 1]
            within_misses[0] &= collides
        is_candidate = np.unpackbits(
            np.bitwise_or.reduce(within_misses[max_misses]).view(np.uint8),
            bitorder="little",
        )
        if len(bits := np.flatnonzero(is_candidate)):
            pair_mask = (
                within_misses[max_misses].view(np.uint8)[:, bits >> 3]
                >> (bits & 7).astype(np.uint8)
                & 1
            )
            candidates = bits + 64 * words.start
            yield batch, candidates, (pair_mask > 0) & (start <= candidates) & (
                candidates < end
            )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair of rows in place. `roots` maps a row to its component's smallest row index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _link_pairs_in_tile(config: ProjectionSearchConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("position", "ascending")])
    block_ids, leading_positions, copies, ids = (
        tile[name].to_numpy() for name in ("block", "position", "copies", "original")
    )
    vectors = to_matrix(tile["embedding"])
    # Scale by a power of two to avoid overflow. This is exact, so cosine similarities are unchanged.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    positions = (
        vectors @ _lines(vectors.shape[1], config.lines + 1)[:, 1:] / norms[:, None]
    )

    queries = np.flatnonzero(block_ids == block_ids[0])
    points = np.flatnonzero(block_ids == block_ids[-1])
    starts = np.maximum(queries + 1 - points[0], 0)
    ends = np.searchsorted(
        leading_positions[points],
        leading_positions[queries] + config.leading_width,
        "right",
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch, candidates, pair_mask in _find_collisions(
        positions[queries], positions[points], starts, ends, config
    ):
        left, right = queries[batch], points[candidates]
        linked = pair_mask & (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= config.threshold
        )
        link_counts[left] += linked @ copies[right]
        link_counts[right] += copies[left] @ linked
        left_idx, right_idx = np.nonzero(linked & (roots[left, None] != roots[right]))
        _union_components(roots, left[left_idx], right[right_idx])
    columns = {
        "digest": tile["digest"],
        "original": ids,
        "links": link_counts,
        "leader": ids[roots],
    }
    return pa.table(columns).filter(link_counts > 0)
