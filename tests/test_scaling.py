"""Tests that skew-aware operators match reference results and distribute work across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, spark_partition_id

from doorstep.scaling import series
from doorstep.scaling.components import connected_components
from doorstep.scaling.joins import lookup
from doorstep.scaling.point_tree import Grid, PointTree
from doorstep.scaling.quantiles import quantiles
from doorstep.scaling.ranking import rank_globally
from doorstep.scaling.staging import BROADCAST_LIMIT_CONF, stage
from doorstep.session import session_settings
from tests.support import brute_force
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import frame

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, a quarter on a null key, and the rest in small groups."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN cast(id % 97 AS string) END AS key"
    return spark.range(6000).selectExpr(
        "id",
        key_expr,
        "pmod(hash(id), 500) AS at",
        "if(id % 211 < 3, hash(id) % 100, NULL) AS rare",
    )


def largest_task_share(rows) -> float:
    partition_sizes = Counter(
        row[0]
        for row in rows.withColumn("task", spark_partition_id())
        .select("task", *rows.columns)
        .collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_skew_aware_window_matches_native_window_functions(skewed, either_size):
    aggregates_by_sql = {
        "coalesce(sum(rare) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)": series.sum_before,
        "min(rare) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)": series.min_before,
        "max(rare) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)": series.max_before,
        "last(rare, true) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)": series.last_before,
        "first(rare, true) OVER ({} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)": series.first_after,
        "sum(rare) OVER (PARTITION BY key)": series.sum_overall,
    }
    windowed_df = series.SkewAwareWindow(skewed, ["key"], ["at", "id"]).scan(
        skewed, **{agg.__name__: agg("rare") for agg in aggregates_by_sql.values()}
    )
    assert collect_tuples(windowed_df) == collect_tuples(
        skewed,
        "*",
        *(
            template.format("PARTITION BY key ORDER BY at, id")
            for template in aggregates_by_sql
        ),
    )


def test_skew_aware_window_distributes_hot_key_across_tasks(spark, skewed, as_if_large):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        windowed_df = series.SkewAwareWindow(skewed, ["key"], ["at", "id"]).scan(
            skewed, earlier=series.sum_before("1")
        )
        assert largest_task_share(windowed_df) < 0.3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_native_join_and_reduces_skew(
    spark, skewed, as_if_large, how
):
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("5", 3), ("unused", 4), (None, 5)],
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = lookup(skewed, stage(lookup_df), ["key"], ["id"], how)
        assert collect_tuples(joined_df) == collect_tuples(
            skewed.join(lookup_df, "key", how)
        )
        assert largest_task_share(joined_df) < 0.35


def test_broadcast_requires_measured_size_below_threshold(spark):
    staged = stage(
        spark.range(100).selectExpr("id", "array(struct(repeat('x', 1000))) AS texts")
    )
    assert staged.rows == 100 and staged.is_small
    for settings in (
        {BROADCAST_LIMIT_CONF: "100000"},
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with session_settings(spark, settings):
            assert not staged.is_small


def test_quantiles_match_native_percentile(skewed, either_size):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    value_expr = "if(id % 7 = 0 OR key = '5', NULL, at * at - 1000)"
    actual = collect_by_key(
        quantiles(skewed, ["key"], value_expr, probabilities),
        "key",
        "size",
        "valued",
        *probabilities,
    )
    percentile_cols = [
        expr(f"percentile({value_expr}, {probability}D)")
        for probability in probabilities.values()
    ]
    for key, *expected in (
        skewed.groupBy("key")
        .agg(count("*"), count(expr(value_expr)), *percentile_cols)
        .collect()
    ):
        assert list(actual[key]) == pytest.approx(expected)


def test_global_ranks_are_contiguous_across_partitions(spark, skewed):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = rank_globally(skewed, desc("at"), "id")
        assert largest_task_share(ranked_df) < 0.3
        assert collect_tuples(ranked_df) == collect_tuples(
            skewed, "*", "row_number() OVER (ORDER BY at DESC, id)"
        )


def test_connected_components_handle_long_paths_and_large_star_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(350)
    ]
    components_df = (
        connected_components(frame(spark, "a bigint, b bigint", edges))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    expected = brute_force.components(
        {node for edge in edges for node in edge}, edges
    ).values()
    assert {frozenset(nodes) for _, nodes in components_df.collect()} == {
        frozenset(nodes) for nodes in expected if len(nodes) > 1
    }


def test_radius_search_is_exact_without_materializing_all_pairs(spark, either_size):
    rng = np.random.default_rng(2)
    coords = np.concatenate(
        [
            rng.normal(0, 40, (3000, 2)),
            rng.normal(70, 0.01, (500, 2)),
            rng.uniform(-900, 900, (500, 2)),
        ]
    )
    points_df = frame(
        spark,
        "id int, x double, y double, z double",
        [(n, x, y, -3.0) for n, (x, y) in enumerate(coords.tolist())],
    )
    grid = Grid(100.0)
    tree = PointTree(
        grid,
        grid.members(stage(grid.place(points_df)).frame),
        points="count(*)",
        ids="sum(id)",
    )
    neighbour_stats_df = (
        tree.cover(points_df, "100D")
        .groupBy("id")
        .agg(F.sum("node.points"), F.sum("node.ids"), count("*"))
    )

    _, neighbour_counts, id_sums, row_counts = zip(*collect_tuples(neighbour_stats_df))
    within_radius = np.linalg.norm(coords[:, None] - coords, axis=2) <= 100
    assert list(neighbour_counts) == within_radius.sum(axis=1).tolist()
    assert list(id_sums) == (within_radius @ np.arange(len(coords))).tolist()
    assert sum(row_counts) < within_radius.sum() / 8
