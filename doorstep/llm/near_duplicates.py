"""Detect near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

Two signatures differ in each symbol with probability at most one minus the Jaccard similarity, so
similar documents lie within a Hamming radius. When split into enough chunks, two signatures within that
radius must have a chunk with few mismatches (the pigeonhole principle). Each combination of mismatch
positions gets an index key that omits them, so all such pairs share a bucket. See Li and König, "b-bit
minwise hashing" (2010), and Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012).

A bucket's candidate pairs are never materialized. Documents are first compared with the most central
member of their buckets, which merges large clusters of near duplicates in linear time. Only buckets that
still contain multiple components are then searched exhaustively, in tiles of bounded size, and each pair
is considered only under the first key it shares.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import assign, exprs
from doorstep.llm.similarity import (
    binomial_lower_bound,
    replicate_to_tiles,
    local_connected_components,
    smallest_reachable,
)
from doorstep.llm.words import (
    Lists,
    chunks,
    hash_words,
    minhash_signatures,
    hash_ngrams,
    expand_ranges,
    mix64,
)
from doorstep.scaling.components import connected_components
from doorstep.scaling.staging import stage, stage_table

# Keep b = 16 bits of each MinHash, so keys made of a few symbols stay selective across 1e11 texts.
_SYMBOL_DTYPE = np.dtype("<u2")

# Number of low bits of an index key that hold the hash. The high bits identify its mismatch pattern.
_KEY_BITS = 52

# Each signature explodes into about a hundred index rows, so Spark's size-based partitions would be far too large.
_SIGNATURES_PER_TASK = 16_000

# Bucket members with the same `side` are not compared. A side is either a component id or this sentinel,
# which groups documents that cannot match each other.
_DISSIMILAR_SENTINEL = f"{-(2**63)}L"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and partitioning settings for near-duplicate detection.

    A pair exactly at `threshold` falls outside the Hamming radius with probability at most `miss`. The
    last three fields only affect partitioning: a signature block has about `block_signatures` rows,
    and a text block about `block_texts` rows or `block_shingles` shingles, whichever limit is hit first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    symbols: int = 96
    chunk_errors: int = 1
    miss: float = 1e-5
    block_signatures: int = 2048
    block_texts: int = 512
    block_shingles: int = 500_000

    @property
    def radius(self) -> int:
        return self.symbols - binomial_lower_bound(
            self.symbols, self.threshold, self.miss
        )

    def key_symbols(self) -> list[list[int]]:
        """Return the symbol positions of each index key: one chunk minus one combination of mismatch positions."""
        bands = np.array_split(
            np.arange(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )
        if len(bands[-1]) <= self.chunk_errors:
            raise ValueError(
                "the threshold is too low for chunks with this many errors"
            )
        keys = [
            list(subset)
            for band in bands
            for subset in combinations(band.tolist(), len(band) - self.chunk_errors)
        ]
        if len(keys) > 1 << 63 - _KEY_BITS:
            raise ValueError(
                "this many errors per chunk would give each document thousands of keys"
            )
        return keys


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows and return (`doc_id`, `n_shingles`, `component_id`, `kept`, `n_rows`) per id.

    Each document is represented by its set of shingles. Words are split on ASCII whitespace with A-Z
    lowercased, and a text shorter than a shingle counts as one shingle. Two documents match if the Jaccard
    similarity of their full sets of 64-bit shingle hashes is at least the threshold. `component_id` is the
    smallest id in the connected component, and that document is marked `kept`.

    Null and empty texts have no shingles and never match. Long texts are not truncated. Rows with a null
    id are dropped. The `n_rows` rows that share an id count as one document, with the matches of all its
    texts and the shingle count of the largest. Empty input produces an empty result.
    """
    texts_df = documents.filter("doc_id IS NOT NULL").selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "text"
    )
    sketch_fn = partial(_sketch_documents, config.shingle_words, config.symbols)
    sketches = stage_table(
        texts_df.mapInArrow(
            sketch_fn, "doc_id long, n_shingles long, digest binary, signature binary"
        )
    )
    dedup_aggs = (
        "min(doc_id) AS doc_id",
        "first(n_shingles) AS n_shingles",
        "first(signature) AS signature",
    )
    deduped_df = (
        sketches.frame.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*exprs(*dedup_aggs))
    )
    num_partitions = max(
        sketches.rows // _SIGNATURES_PER_TASK,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    canonical_df = stage(deduped_df.repartition(num_partitions, "doc_id")).frame

    components_df = smallest_reachable(
        _find_duplicate_edges(texts_df, canonical_df, config)
    ).toDF("original", "smallest")
    return (
        sketches.frame.join(
            canonical_df.selectExpr("digest", "doc_id AS original"), "digest", "left"
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(original, doc_id) AS original")
        .join(components_df, "original", "left")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "max(n_shingles) AS size",
                "min(coalesce(smallest, original)) AS class",
                "count(*) AS n_rows",
            )
        )
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "class AS component_id",
            "doc_id = class AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows of `documents` that `cluster_near_duplicates` marks as kept, with all their columns.

    If several rows share a kept id, only the one with the longest text is retained. Rows with a null id
    are always retained.
    """
    duplicates_df = cluster_near_duplicates(documents, config).filter(
        "NOT kept OR n_rows > 1"
    )
    affected = stage(duplicates_df.select("doc_id", "kept"), repeated="count_if(kept)")
    unaffected_df = documents.join(affected.hinted, "doc_id", "left_anti").select(
        *map(_quote_identifier, documents.columns)
    )
    if not affected.totals["repeated"]:
        return unaffected_df
    repeated_df = documents.selectExpr("doc_id", "struct(*) AS whole").join(
        affected.hinted.filter("kept"), "doc_id"
    )
    longest_row = "max_by(whole, struct(length(whole.text), to_json(whole))) AS whole"
    return unaffected_df.union(
        repeated_df.groupBy("doc_id").agg(*exprs(longest_row)).select("whole.*")
    )


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _find_duplicate_edges(
    texts_df: DataFrame, canonical_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that yield the same connected components as all verified pairs within the radius."""
    members_df = _find_shared_buckets(canonical_df, config)
    anchored = stage(
        _assign_blocks(_assign_anchors(members_df, canonical_df), "anchor", config)
    )
    texts_df = stage_table(
        texts_df.join(anchored.hinted, "doc_id", "left_semi").distinct()
    ).frame
    candidates_df = anchored.frame.selectExpr(
        "explode(array(doc_id, anchor)) AS doc_id", "home AS tile"
    ).distinct()
    first_pass = stage(
        connected_components(
            _verify_candidates(
                candidates_df.selectExpr("*", "doc_id AS component"), texts_df, config
            )
        )
    )

    # Put documents outside their anchor's component in separate blocks, so that the component's members
    # are compared against few blocks.
    labelled_df = (
        anchored.frame.join(first_pass.hinted.toDF("doc_id", "own"), "doc_id", "left")
        .join(first_pass.hinted.toDF("anchor", "crowd"), "anchor", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(own, doc_id) AS component",
            "coalesce(crowd, anchor) AS crowd",
        )
    )
    assignments = stage(
        _assign_blocks(labelled_df, "crowd, crowd = component", config).drop("crowd")
    )
    candidates_df = _assign_remaining_tiles(
        members_df.select("key", "doc_id").join(assignments.hinted, "doc_id"),
        canonical_df,
        texts_df,
        config,
    )
    return assignments.frame.selectExpr("doc_id AS a", "component AS b").union(
        _verify_candidates(candidates_df, texts_df, config)
    )


def _find_shared_buckets(
    canonical_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return (`key`, `doc_id`, `size`, `n_keys`) for buckets with two or more members, deduplicated by member set."""
    index_fn = partial(_explode_index_keys, config.symbols, config.key_symbols())
    keys_df = canonical_df.select("doc_id", "signature").mapInArrow(
        index_fn, "doc_id long, key long"
    )
    fingerprint_expr = "struct(count(*) AS size, bit_xor(xxhash64(doc_id)), sum(hash(doc_id))) AS roster"
    buckets_df = (
        keys_df.groupBy("key")
        .agg(*exprs(fingerprint_expr))
        .filter("roster.size > 1")
        .groupBy("roster")
        .agg(*exprs("min(key) AS key", "count(*) AS n_keys"))
    )
    return stage(
        keys_df.join(
            stage(buckets_df.select("key", "roster.size", "n_keys")).hinted, "key"
        )
    ).frame


def _assign_anchors(members_df: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Return each document's `n_shingles` and its `anchor`, the pivot with which it shares the most keys.

    A bucket's pivot is the member with the most collisions overall, such as the text that a cluster was copied from.
    """
    doc_stats = stage(
        members_df.groupBy("doc_id")
        .agg(*exprs("sum(size * n_keys) AS mates"))
        .join(
            canonical_df.groupBy("doc_id").agg(*exprs("min(n_shingles) AS n_shingles")),
            "doc_id",
        )
    )
    pivot_expr = "max(struct(mates, doc_id)).doc_id AS pivot"
    pivots = stage(
        members_df.join(doc_stats.hinted, "doc_id")
        .groupBy("key")
        .agg(*exprs(pivot_expr))
    )
    return stage(
        members_df.join(pivots.hinted, "key")
        .repartition("doc_id")
        .groupBy("doc_id", "pivot")
        .agg(*exprs("sum(n_keys) AS shared"))
        .groupBy("doc_id")
        .agg(*exprs("min(struct(pivot = doc_id, -shared, pivot)).pivot AS anchor"))
        .join(doc_stats.hinted.drop("mates"), "doc_id")
    ).frame


def _assign_blocks(
    documents: DataFrame, group_by: str, config: NearDuplicateConfig
) -> DataFrame:
    """Add a block id, `home`, by hashing the `group_by` expressions and salting large groups to bound block size."""
    grouped_df = documents.selectExpr("*", f"xxhash64({group_by}) AS home")
    num_blocks = f"ceil(greatest(count(*) / {config.block_texts}, sum(n_shingles) / {config.block_shingles})) AS blocks"
    oversized = stage(
        grouped_df.groupBy("home").agg(*exprs(num_blocks)).filter("blocks > 1")
    )
    salted_block = "xxhash64(home, pmod(xxhash64(doc_id), coalesce(blocks, 1)))"
    return assign(
        grouped_df.join(oversized.hinted, "home", "left"), home=salted_block
    ).drop("blocks")


def _assign_remaining_tiles(
    members_df: DataFrame,
    canonical_df: DataFrame,
    texts_df: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Return (`doc_id`, `component`, `tile`) so each pair within the radius that could merge components shares a tile."""
    members_df = members_df.selectExpr("*", "component AS side")
    mixed = stage(_find_mixed_buckets(members_df), crowd="coalesce(max(others), 0)")
    if mixed.totals["crowd"] > config.block_signatures:
        is_oversized = f"others > {config.block_signatures}"
        filtered_df = _filter_by_shingle_overlap(
            mixed.frame.filter(is_oversized), texts_df, config
        )
        mixed = stage(
            _find_mixed_buckets(
                mixed.frame.filter(f"NOT {is_oversized}")
                .unionByName(filtered_df)
                .select(*members_df.columns)
            )
        )

    # A bucket's largest side gets its own blocks, which do not need to be compared with each other.
    other_blocks, majority_blocks = (
        f"ceil({count_col} / {config.block_signatures})"
        for count_col in ("others", "majority")
    )
    salt = "xxhash64(doc_id)"
    block_expr = f"if(side = largest, {other_blocks} + pmod({salt}, {majority_blocks}), pmod({salt}, {other_blocks}))"
    signatures_df = mixed.frame.join(
        canonical_df.select("doc_id", "signature"), "doc_id"
    )
    tiles_df = (
        replicate_to_tiles(
            signatures_df,
            block_expr,
            f"{other_blocks} + {majority_blocks}",
            other_blocks,
        )
        .filter("low != high OR others > 1")
        .selectExpr(
            "*",
            "xxhash64(key, low, high) AS tile",
            "block = low AS is_left",
            "block = high AS is_right",
        )
        .select(
            "tile",
            "key",
            "is_left",
            "is_right",
            "doc_id",
            "component",
            "side",
            "home",
            "signature",
        )
    )
    route_fn = partial(
        _route_close_pairs, config.symbols, config.key_symbols(), config.radius
    )
    return _map_tile_batches(
        tiles_df, 4096, route_fn, "doc_id long, component long, tile long"
    ).distinct()


def _find_mixed_buckets(members_df: DataFrame) -> DataFrame:
    """Keep buckets with multiple sides, adding the `largest` side, its size (`majority`) and the remainder (`others`)."""
    majority_aggs = ("max(struct(size, side)).side AS largest", "max(size) AS majority")
    mixed_df = (
        members_df.groupBy("key", "side")
        .agg(*exprs("count(*) AS size"))
        .groupBy("key")
        .agg(*exprs(*majority_aggs, "sum(size) - max(size) AS others"))
        .filter("others > 0")
    )
    return members_df.join(stage(mixed_df).hinted, "key")


def _filter_by_shingle_overlap(
    members_df: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Keep the members of oversized buckets that share enough shingles with other components to match.

    In a matching pair, the document with fewer unshared shingles would also match one with equally many.
    Documents that fail this test get `_DISSIMILAR_SENTINEL` as their side. Neither bound causes false
    negatives. In linear time, they prune buckets that common boilerplate fills with unrelated documents.
    """
    candidates_df = texts_df.join(
        members_df.select("doc_id", "component").distinct(), "doc_id"
    )
    shingles_df = candidates_df.mapInArrow(
        partial(_explode_shingles, config.shingle_words),
        "doc_id long, component long, key long",
    )
    common_df = (
        shingles_df.groupBy("key")
        .agg(*exprs("min(component) != max(component) AS common"))
        .filter("common")
    )
    overlap_df = (
        shingles_df.join(stage(common_df.select("key")).hinted, "key")
        .groupBy("doc_id")
        .agg(*exprs("count(*) AS shared"))
    )
    filtered_df = members_df.join(stage(overlap_df).hinted, "doc_id").filter(
        f"shared >= {config.threshold} * n_shingles"
    )
    is_dissimilar = (
        f"side != largest AND shared < {config.threshold} * (2 * n_shingles - shared)"
    )
    return assign(
        filtered_df, side=f"if({is_dissimilar}, {_DISSIMILAR_SENTINEL}, side)"
    ).drop("shared")


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges between the components in each tile, verified by exact Jaccard similarity; at most one per row."""
    threshold = Fraction(config.threshold).limit_denominator()
    verify_fn = partial(
        _verify_tiles, config.shingle_words, config.symbols, config.radius, threshold
    )
    return _map_tile_batches(
        candidates_df.join(texts_df, "doc_id"), 64, verify_fn, "a long, b long"
    )


def _map_tile_batches(
    rows: DataFrame, batch_size: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to batches of complete tiles. Most tiles are tiny, so batches hold about `batch_size` rows."""

    def process_partition(batches):
        buffer, buffered_tile = [], None
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            tile_ids = chunk["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            if tile_ids[-1] != buffered_tile and (buffer or last_tile_start):
                yield func(pa.concat_batches([*buffer, chunk[:last_tile_start]]))
                buffer = []
            buffer.append(chunk[last_tile_start:])
            buffered_tile = tile_ids[-1]
        if buffer:
            yield func(pa.concat_batches(buffer))

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _tile_bounds(batch: pa.RecordBatch):
    return pairwise(
        [
            *np.unique(batch["tile"].to_numpy(), return_index=True)[1].tolist(),
            len(batch),
        ]
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> Lists:
    words = hash_words(texts)
    first_full_ngram = np.repeat(np.minimum(words.sizes, width) - 1, words.sizes)
    return hash_ngrams(words, width).keep(words.places >= first_full_ngram).distinct()


def _compute_signatures(sets: Lists, symbols: int) -> np.ndarray:
    signatures = np.zeros((len(sets.sizes), symbols), _SYMBOL_DTYPE)
    signatures[sets.sizes > 0] = minhash_signatures(
        Lists(sets.values, np.unique(sets.bounds)), symbols
    ).astype(_SYMBOL_DTYPE)
    return signatures


def _decode_signatures(column: pa.Array, symbols: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _SYMBOL_DTYPE).reshape(
        -1, symbols
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances, in symbols, between the left and right signatures."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    left = np.ascontiguousarray(left.T)
    right = np.ascontiguousarray(right.T)
    step = max(1, (1 << 20) // max(right.size, 1))
    for start in range(0, len(distances), step):
        mismatches = left[:, start : start + step, None] != right[:, None, :]
        distances[start : start + step] = mismatches.sum(axis=0, dtype=np.uint16)
    return distances


def _sketch_documents(width: int, symbols: int, batches):
    for batch in chunks(batches):
        sets = _build_shingle_sets(batch["text"], width)
        digests = np.stack(
            [sets.total(sets.values), sets.total(mix64(sets.values))], axis=1
        )
        binary_cols = (
            pa.array(map(bytes, rows), pa.binary())
            for rows in (digests, _compute_signatures(sets, symbols))
        )
        yield pa.record_batch(
            [batch["doc_id"], sets.sizes, *binary_cols],
            ["doc_id", "n_shingles", "digest", "signature"],
        )


def _explode_shingles(width: int, batches):
    for batch in chunks(batches):
        sets = _build_shingle_sets(batch["text"], width)
        exploded = batch.select(["doc_id", "component"]).take(sets.owners)
        yield exploded.append_column("key", pa.array(sets.values.view(np.int64)))


def _compute_index_keys(
    signatures: np.ndarray, key_symbols: list[list[int]]
) -> np.ndarray:
    """Return the index keys as a matrix with one column per signature."""
    symbol_hashes = mix64(
        signatures.T
        + (np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)[:, None] << 32)
    )
    hashes = (
        np.stack([symbol_hashes[positions].sum(axis=0) for positions in key_symbols])
        >> 64 - _KEY_BITS
    )
    return hashes.view(np.int64) + (np.arange(len(key_symbols))[:, None] << _KEY_BITS)


def _explode_index_keys(symbols: int, key_symbols: list[list[int]], batches):
    for batch in batches:
        keys = _compute_index_keys(
            _decode_signatures(batch["signature"], symbols), key_symbols
        )
        yield pa.record_batch(
            {
                "doc_id": np.tile(batch["doc_id"].to_numpy(), len(keys)),
                "key": keys.ravel(),
            }
        )


def _route_close_pairs(
    symbols: int, key_symbols: list[list[int]], radius: int, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Route both documents of each close pair to the tile for their `home` blocks, unless they share an earlier key."""
    tiles = tiles.sort_by([("tile", "ascending"), ("home", "ascending")])
    bucket_keys, sides, block_ids = (
        tiles[name].to_numpy() for name in ("key", "side", "home")
    )
    block_masks = [
        tiles[flag].to_numpy(zero_copy_only=False) for flag in ("is_left", "is_right")
    ]
    signatures = _decode_signatures(tiles["signature"], symbols)
    keys = _compute_index_keys(signatures, key_symbols).T
    row_indices = [block_ids[:0]]
    target_tiles = [block_ids[:0]]
    for start, end in _tile_bounds(tiles):
        left, right = (start + np.flatnonzero(mask[start:end]) for mask in block_masks)
        same_block = np.array_equal(left, right)
        earlier_keys = keys[:, : bucket_keys[start] >> _KEY_BITS]
        if len(left) * len(right) > 1024:
            left, right = _prune_covered_rows(earlier_keys, left, right)
        is_close = (
            _hamming_distances(signatures[left], signatures[right]) <= radius
        ) & (sides[left, None] != sides[right])
        if not is_close.any():
            continue
        is_close &= (
            _hamming_distances(earlier_keys[left], earlier_keys[right])
            == earlier_keys.shape[1]
        )
        directions = (
            [(left, right, is_close)]
            if same_block
            else [(left, right, is_close), (right, left, is_close.T)]
        )
        for src, dst, pair_mask in directions:
            dst_blocks, starts = np.unique(block_ids[dst], return_index=True)
            row_idx, block_idx = np.nonzero(
                np.logical_or.reduceat(pair_mask, starts, axis=1)
            )
            row_indices.append(src[row_idx])
            target_tiles.append(block_ids[src[row_idx]] + dst_blocks[block_idx])
    candidates = tiles.select(["doc_id", "component"]).take(np.concatenate(row_indices))
    return candidates.append_column("tile", pa.array(np.concatenate(target_tiles)))


def _prune_covered_rows(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop rows from either block that share one of the left block's median `keys` with every row of the other."""
    median_keys = np.partition(keys[left], len(left) // 2, axis=0)[len(left) // 2]
    uncovered = (keys[left] == median_keys).astype(np.float32) @ (
        keys[right] == median_keys
    ).astype(np.float32).T == 0
    return left[uncovered.any(axis=1)], right[uncovered.any(axis=0)]


def _intersection_sizes(sets: Lists) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the values found in multiple sets."""
    _, first_index, value_ids, frequencies = np.unique(
        sets.values, return_index=True, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(frequencies[value_ids] > 1)
    # Sort by first occurrence so that each chunk of values touches few sets, unless all the sets are similar.
    shared = shared[np.argsort(first_index[value_ids[shared]])]
    set_ids = sets.owners[shared]
    columns = np.cumsum(np.diff(value_ids[shared], prepend=-1) != 0) - 1
    counts = np.zeros((len(sets.sizes),) * 2, np.int64)
    chunk_size = 1024
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(columns // chunk_size, prepend=-1)), len(columns)]
    ):
        chunk_sets, rows = np.unique(set_ids[start:end], return_inverse=True)
        incidence = np.zeros((len(chunk_sets), chunk_size), np.float32)
        incidence[rows, columns[start:end] % chunk_size] = 1
        counts[np.ix_(chunk_sets, chunk_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return counts


def _verify_tiles(
    width: int, symbols: int, radius: int, threshold: Fraction, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return an edge from each row's component id to the smallest one connected to it in its tile, if they differ."""
    labels = tiles["component"].to_numpy()
    sets = _build_shingle_sets(tiles["text"], width)
    signatures = _compute_signatures(sets, symbols)
    sizes = sets.sizes
    merged_labels = labels.copy()
    for start, end in _tile_bounds(tiles):
        rows = start + np.flatnonzero(sizes[start:end])
        is_close = (
            _hamming_distances(signatures[rows], signatures[rows]) <= radius
        ) & (labels[rows, None] != labels[rows])
        if (has_candidate := is_close.any(axis=1)).any():
            rows = rows[has_candidate]
            is_close = is_close[np.ix_(has_candidate, has_candidate)]
            indices = expand_ranges(sets.bounds[rows], sizes[rows])
            intersections = _intersection_sizes(
                Lists(sets.values[indices.values], indices.bounds)
            )
            unions = sizes[rows, None] + sizes[rows] - intersections
            adjacency = is_close & (
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            merged_labels[rows] = local_connected_components(adjacency, labels[rows])
    return pa.record_batch({"a": labels, "b": merged_labels}).filter(
        labels != merged_labels
    )
