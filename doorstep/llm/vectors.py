"""Shared helpers for vector search: row validation, and tiles that pair a block of queries with a shard of rows."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.functions.sql import exprs, struct_of
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import Sized, stage, stage_table

IS_FINITE_VECTOR = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
IS_NONZERO_VECTOR = "exists(embedding, x -> x != 0)"

# Total number of vector components per shard, and per block of queries: 32 MB in double precision.
VALUES_PER_SHARD = 1 << 22

_CHUNK_BYTES = 1 << 18


def deduplicate_by_vec_id(rows: DataFrame) -> Sized:
    """Keep the greatest row for each non-null `vec_id`, and stage the result with each vector's `length`.

    If there are no duplicate ids, only the ids are shuffled and not the vectors.
    """
    staged = stage_table(
        rows.where("vec_id IS NOT NULL").selectExpr("*", "size(embedding) AS length")
    )
    by_id = staged.frame.groupBy("vec_id")
    if by_id.count().where("count > 1").isEmpty():
        return staged
    max_row_expr = f"max({struct_of(name for name in staged.frame.columns if name != 'vec_id')}) AS greatest"
    return stage_table(
        by_id.agg(*exprs(max_row_expr)).selectExpr("vec_id", "greatest.*")
    )


def search_in_tiles(
    rows: Sized,
    queries: Sized,
    keys: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Run `search_fn(shard, block)` per tile, pairing each query once with each row of equal `keys` and `length`.

    Rows are hash-partitioned into shards by id, so a skewed key, bucket or group of duplicates is spread
    over all its shards, and a task holds about `shard_values` values from each side. Queries are split into
    more blocks where that keeps cores busy. Each shard is sorted by id and has the shard count in `shards`.
    """
    keys, num_cores = [
        *keys,
        "length",
    ], rows.frame.sparkSession.sparkContext.defaultParallelism
    num_splits_expr = f"ceil(count(*) * greatest(length, 1) / {shard_values})"
    shard_counts = rows.frame.groupBy(keys).agg(*exprs(f"{num_splits_expr} AS shards"))
    query_counts = queries.frame.groupBy(keys).agg(
        *exprs(f"{num_splits_expr} AS fewest", "count(*) AS queries")
    )
    parallel_blocks_expr = (
        f"least(ceil({num_cores} * queries / {queries.rows or 1}L / shards), queries)"
    )
    grid_sizes = stage(
        shard_counts.join(query_counts, keys).selectExpr(
            *keys, "shards", f"greatest(fewest, {parallel_blocks_expr}) AS blocks"
        )
    )

    def group_by_tile(side: Sized, partition_col: str, replica_col: str) -> GroupedData:
        joined = lookup(side.frame, grid_sizes, keys, ["vec_id"], "inner", side.rows)
        tile_exprs = (
            f"pmod(xxhash64(vec_id), {partition_col}s) AS {partition_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return (
            joined.selectExpr("*", *tile_exprs)
            .toDF(*joined.columns, partition_col, replica_col)
            .groupBy(*keys, "shard", "block")
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard.sort_by("vec_id"), block)
            if len(shard) and len(block)
            else empty_result
        )

    return (
        group_by_tile(rows, "shard", "block")
        .cogroup(group_by_tile(queries, "block", "shard"))
        .applyInArrow(search_tile, schema)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a double-precision matrix with one vector per row."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), len(values) // len(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def inner_products(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Return the inner products of the selected rows with a query, in chunks that fit in the CPU cache."""
    scores = np.empty(len(rows), vectors.dtype)
    chunk_size = _CHUNK_BYTES // query.nbytes + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.einsum(
            "ij,j->i", vectors.take(rows[chunk], axis=0), query, out=scores[chunk]
        )
    return scores


class VisitedSet:
    """Tracks which rows of a shard one query has visited."""

    def __init__(self, rows: int):
        self._unmet = np.ones(rows, bool)

    def new(self, rows: np.ndarray) -> np.ndarray:
        """Return the unvisited `rows`, sorted and deduplicated, and mark them as visited."""
        rows = np.sort(rows.compress(self._unmet.take(rows)))
        rows = np.append(rows[:1], rows[1:].compress(rows[1:] != rows[:-1]))
        self._unmet.put(rows, False)
        return rows


class TopK:
    """Keeps the `count` highest scores seen so far, best first, and their `rows`. Ties go to the lower row index."""

    def __init__(self, count: int, kind: np.dtype):
        self.count = count
        self.rows = np.zeros(0, np.int64)
        self.scores = np.zeros(0, kind)

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows])
        scores = np.concatenate([self.scores, scores])
        if len(rows) > self.count:
            is_candidate = scores >= np.partition(scores, -self.count)[-self.count]
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        order = np.lexsort([rows, -scores])[: self.count]
        self.rows, self.scores = rows[order], scores[order]
