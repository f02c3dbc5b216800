"""Tests for the shared vector search helpers: deduplication by ID, and tiling that covers each query-row pair once."""

from itertools import product
from unittest import mock

import pyarrow as pa

from doorstep.llm import vectors
from tests.support.compare import collect_tuples
from tests.support.rows import frame

SCHEMA = "vec_id long, label int, embedding array<double>"


def test_deduplication_shuffles_only_when_ids_are_duplicated(spark, capsys):
    unique_rows = [
        (1, 0, [1.0]),
        (2, 0, [2.0, 0.0]),
        (None, 0, [3.0]),
        (None, 0, [4.0]),
    ]
    for rows in (unique_rows, [*unique_rows, (1, 0, [0.5, 9.0]), *unique_rows]):
        with mock.patch.object(
            vectors, "stage_table", wraps=vectors.stage_table
        ) as stage_table_spy:
            staged = vectors.deduplicate_by_vec_id(frame(spark, SCHEMA, rows))
        assert (
            collect_tuples(staged.frame, "vec_id", "length") == [(1, 1), (2, 2)]
            and staged.rows == 2
        )
        for call in stage_table_spy.call_args_list:
            call.args[0].explain()
        assert ("Exchange" in capsys.readouterr().out) == (rows is not unique_rows)


def test_skewed_label_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, as_if_large
):
    rows = [
        (vec_id, max(vec_id % 6 - 3, 0), [1.0] * (2 + (vec_id % 50 == 0)))
        for vec_id in range(600)
    ]
    query_rows = rows[::4]

    def cross_join_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, vec_ids = zip(
            *product(block["vec_id"].to_pylist(), shard["vec_id"].to_pylist())
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": vec_ids,
                "held": [max(len(shard), len(block))] * len(vec_ids),
            }
        )

    staged_inputs = (
        vectors.deduplicate_by_vec_id(frame(spark, SCHEMA, input_rows))
        for input_rows in (rows, query_rows)
    )
    schema = "query_id long, vec_id long, held long"
    actual = collect_tuples(
        vectors.search_in_tiles(
            *staged_inputs, ["label"], cross_join_tile, schema, shard_values=100
        )
    )
    expected_pairs = [
        (query[0], row[0])
        for query, row in product(query_rows, rows)
        if query[1:] == row[1:]
    ]
    assert [row[:2] for row in actual] == expected_pairs
    assert max(tile_size for _, _, tile_size in actual) < 75
