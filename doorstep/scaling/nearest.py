"""Exact k-nearest-neighbour search from each row's point to a set of sites, with no distance limit."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from doorstep.functions.geo import (
    AXES,
    position,
    squared_chord_distance,
    squared_distance,
    chord_to_meters,
)
from doorstep.functions.sql import assign, double, exprs, quote
from doorstep.scaling.joins import lookup
from doorstep.scaling.point_tree import Grid, PointTree
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.staging import stage

# Session config key and default for the maximum number of sites to search by brute force.
INLINE_SITES_CONF = "spark.doorstep.inlineSites"
DEFAULT_INLINE_SITES = 200


@dataclass(frozen=True)
class DistanceMetric:
    """`position` maps a (lon, lat) struct to x, y and z, and `score` maps a squared distance to a ranking score.

    Two sites with equal scores differ in Euclidean distance by at most `slack`.
    """

    position: Callable[[str], list[str]]
    score: Callable[[str], str]
    slack: float


DEGREES = DistanceMetric(
    lambda point: [f"{point}.lon AS x", f"{point}.lat AS y", "0D AS z"],
    lambda squared: squared,
    0.0,
)
METERS = DistanceMetric(
    position, lambda squared: chord_to_meters(f"sqrt({squared})"), 1.0
)


def with_nearest_sites(
    df: DataFrame,
    point_expr: str,
    sites: DataFrame,
    metric: DistanceMetric,
    k: int,
    spread_by: list[str],
) -> DataFrame:
    """Join each row of `df` to its `k` nearest sites, adding `rank`, `score` and `site`.

    `sites` must have a unique `id`, which breaks ties, and a `location`; `site` is a struct of all its
    columns. A row whose `point_expr` is null, or any row if there are no sites, is kept once with nulls.
    A small, city-scale set of sites is inlined into the expression to avoid a join or shuffle; larger sets
    are searched with a spatial index.
    """
    non_id_columns = [column for column in sites.columns if column != "id"]
    sites = sites.selectExpr("id", *non_id_columns, *metric.position("location"))
    points_df = df.selectExpr("*", f"{point_expr} AS _point").selectExpr(
        "*", *metric.position("_point")
    )
    inline_limit = int(
        df.sparkSession.conf.get(INLINE_SITES_CONF, str(DEFAULT_INLINE_SITES))
    )
    site_rows = sites.selectExpr("id", *AXES, "to_json(struct(*)) AS text").take(
        inline_limit + 1
    )

    if len(site_rows) <= inline_limit:
        points_df, nearest_expr = _nearest_by_brute_force(
            points_df, sorted(site_rows), sites.schema.simpleString(), metric, k
        )
    else:
        neighbours = stage(
            _nearest_by_tree(
                points_df.filter("_point IS NOT NULL").selectExpr(*AXES),
                sites,
                metric,
                k,
            )
        )
        points_df = lookup(points_df, neighbours, AXES, spread_by)
        nearest_expr = "nearest"

    ranked_df = points_df.selectExpr(
        *df.columns, f"posexplode_outer({nearest_expr}) AS (_place, _match)"
    )
    return ranked_df.selectExpr(
        *df.columns, "_place + 1 AS rank", "_match.score", "_match.site"
    )


def _nearest_by_brute_force(
    points_df: DataFrame,
    sites: list[Row],
    site_schema: str,
    metric: DistanceMetric,
    k: int,
) -> tuple[DataFrame, str]:
    """Return `points_df` with the scores of all sites, and an expression that selects the `k` nearest."""
    score_exprs = ", ".join(
        metric.score(squared_distance([double(site[axis]) for axis in AXES]))
        for site in sites
    )
    # Unrolling the scores lets Spark compile them instead of interpreting them. The lambda keeps this long
    # expression out of the whole-stage codegen method, which would grow too large for the JVM to optimize.
    has_point = "exists(array(_point), point -> point IS NOT NULL)"
    empty_scores = f"slice(array({metric.score('0D')}), 1, 0)"
    scored_df = points_df.selectExpr(
        "*", f"if({has_point}, array({score_exprs}), {empty_scores}) AS _scores"
    )

    # For a tied score, resume the search after the previous match so that no site is selected twice.
    search_offset = "if(try_element_at(_scores, try_element_at(places, -1)) = score, try_element_at(places, -1), 0)"
    site_index = f"{search_offset} + cast(array_position(slice(_scores, {search_offset} + 1, {len(sites)}), score) AS int)"
    top_scores = (
        "slice(array(array_min(_scores)), 1, size(_scores))"
        if k == 1
        else f"slice(sort_array(_scores), 1, {k})"
    )
    site_indexes = f"aggregate(_best, cast(array() AS array<int>), (places, score) -> concat(places, array({site_index})))"
    sites_array = f"from_json({quote('[' + ','.join(site.text for site in sites) + ']')}, 'array<{site_schema}>')"
    match_struct = f"struct(element_at(_scores, place) AS score, element_at({sites_array}, place) AS site)"
    return (
        scored_df.selectExpr("*", f"{top_scores} AS _best"),
        f"transform({site_indexes}, place -> {match_struct})",
    )


def _nearest_by_tree(
    points: DataFrame, sites: DataFrame, metric: DistanceMetric, k: int
) -> DataFrame:
    """Return (x, y, z, `nearest`) per distinct point, using a tree whose search radius covers all points and sites."""
    max_norm = "coalesce(max(sqrt(x * x + y * y + z * z)), 0)"
    points = stage(points.distinct(), farthest=max_norm)
    sites = stage(sites, farthest=max_norm)
    grid = Grid(1 + points.totals["farthest"] + sites.totals["farthest"])
    packed_sites = sites.frame.selectExpr(*AXES, "id", "struct(*) AS site")
    members = grid.members(
        stage(grid.place(packed_sites, sites.rows, tie=["id"])).frame
    )

    nearest_nodes = PointTree(grid, members).closest(points.frame, k, metric.slack)
    top_sites_per_node = stage(
        top_n_per_group(members, ["node_id"], "id", k).selectExpr("node_id", "site")
    )
    candidates_df = lookup(
        nearest_nodes.selectExpr(*AXES, "node.id AS node_id"),
        top_sites_per_node,
        ["node_id"],
        AXES,
        "inner",
    )
    top_k_df = top_n_per_group(
        assign(candidates_df, score=metric.score(squared_chord_distance("site"))),
        AXES,
        "score, site.id",
        k,
    )
    return top_k_df.groupBy(*AXES).agg(
        *exprs("sort_array(collect_list(struct(score, site))) AS nearest")
    )
