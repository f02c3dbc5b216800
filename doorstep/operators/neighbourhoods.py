"""Spatial operators that compare listings with their neighbours.

Each job deduplicates listing locations into distinct points, searches them with a `PointTree`, and joins
the result back to the listings. A point shared by millions of listings is thus processed as one row.
"""

import math

from pyspark.sql import DataFrame

from doorstep.functions.geo import (
    AXES,
    chord_distance,
    meters_to_chord,
    position,
    chord_to_meters,
)
from doorstep.functions.sql import all_not_null, double, exprs
from doorstep.operators.segments import (
    IS_APARTMENT_FOR_SALE,
    HAS_PRICE_AND_AREA,
    UNIT_PRICE,
)
from doorstep.scaling.components import connected_components
from doorstep.scaling.joins import lookup
from doorstep.scaling.point_tree import Grid, PointTree
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.staging import stage

# Columns that must match for two listings to be comparable.
COMPARABLE_KEYS = ["property_type", "deal_type", "room_count"]


def nearby_price_level(listings: DataFrame, meters: float = 500) -> DataFrame:
    """Compare each apartment's sale price per m² with the geometric mean of all others for sale within `meters`."""
    apartments = listings.filter(
        f"{IS_APARTMENT_FOR_SALE} AND {HAS_PRICE_AND_AREA} AND location IS NOT NULL"
    ).selectExpr("id", *position("location"), f"{UNIT_PRICE} AS unit_price")
    grid = Grid(meters_to_chord(meters))
    point_stats = apartments.groupBy(*AXES).agg(
        *exprs("count(*) AS flats", "sum(ln(unit_price)) AS log_sum")
    )
    points = stage(grid.place(point_stats, apartments.count())).frame
    tree = PointTree(
        grid, grid.members(points), flats="sum(flats)", log_sum="sum(log_sum)"
    )
    neighbour_stats = (
        tree.cover(points.selectExpr(*AXES), double(grid.reach))
        .groupBy(*AXES)
        .agg(
            *exprs("sum(node.flats) - 1 AS neighbours", "sum(node.log_sum) AS log_sum")
        )
    )
    return (
        lookup(apartments, stage(neighbour_stats), AXES, ["id"])
        .selectExpr(
            "id",
            "unit_price",
            "neighbours",
            "exp(try_divide(log_sum - ln(unit_price), neighbours)) AS local_unit_price",
        )
        .selectExpr("*", "unit_price / local_unit_price AS ratio")
    )


def comparable_listings(
    listings: DataFrame, count: int = 5, meters: int = 2000
) -> DataFrame:
    """Find each active listing's nearest neighbours with the same property type, deal type and room count.

    Distances are in whole metres, with ties broken by smallest id. Listings at the same point share one
    search, which fetches `count + 1` neighbours because each listing is then excluded from its own result.
    """
    eligible = listings.filter(
        f"status = 'active' AND price_uzs_normalized > 0 AND {all_not_null(['location', *COMPARABLE_KEYS])}"
    )
    eligible = eligible.selectExpr(
        "id",
        *COMPARABLE_KEYS,
        *position("location"),
        "cast(price_uzs_normalized AS double) AS price",
    )
    neighbours = f"slice(filter(nearest, other -> other.id != id), 1, {count})"
    return (
        lookup(
            eligible,
            stage(_find_nearest_neighbours(eligible, count + 1, meters)),
            [*AXES, *COMPARABLE_KEYS],
            ["id"],
            "inner",
        )
        .selectExpr("id", "price", f"posexplode({neighbours}) AS (place, other)")
        .selectExpr(
            "id",
            "place + 1 AS rank",
            "other.id AS comparable_id",
            "other.meters",
            "price / other.price AS price_ratio",
        )
    )


def _find_nearest_neighbours(listings: DataFrame, k: int, meters: int) -> DataFrame:
    """Return the `k` nearest listings per point and comparable group as `nearest`, a sorted array of (meters, id, price).

    Among listings at one point, or in a cell whose distances all round to the same metre, only the `k`
    smallest ids can appear in any result, so each tree node stores only those.
    """
    point_keys = [*AXES, *COMPARABLE_KEYS]
    grid = Grid(meters_to_chord(meters + 1), COMPARABLE_KEYS)

    def estimate_search_radius(window: str) -> str:
        """Bound the search radius by the `k`-th smallest distance to rows adjacent in Z-order, plus a metre for ties."""
        window_spec = f"{window} ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING"
        distances = f"transform(collect_list(struct(x, y, z)) OVER ({window_spec}), other -> {chord_distance('other')})"
        return f"least(get(sort_array({distances}), {k - 1}) + 1.001D, {double(grid.reach)})"

    top_per_point = stage(
        grid.place(
            top_n_per_group(listings, point_keys, "id", k),
            listings.count(),
            radius=estimate_search_radius,
        )
    ).frame
    # All members contribute to their node's bounds; only the ranked copies are collected.
    members = grid.members(top_per_point.drop("rank", "radius"))
    ranked = members.unionByName(
        top_n_per_group(members, ["node_id"], "id", k), allowMissingColumns=True
    )
    tree = PointTree(
        grid, ranked, leaders="collect_list(if(rank IS NULL, NULL, struct(id, price)))"
    )

    query_points = top_per_point.filter("rank = 1").selectExpr(*point_keys, "radius")
    same_rounded_distance = f"{chord_to_meters('greatest(gap - node.extent, 0D)')} = {chord_to_meters('gap + node.extent')}"
    candidates = (
        tree.cover(
            query_points, "radius", whole=f"node.extent < 1 AND {same_rounded_distance}"
        )
        .selectExpr(
            *point_keys, f"{chord_to_meters('gap')} AS meters", "inline(node.leaders)"
        )
        .filter(f"meters <= {meters}")
    )
    nearest = exprs("sort_array(collect_list(struct(meters, id, price))) AS nearest")
    return (
        top_n_per_group(candidates, point_keys, "meters, id", k)
        .groupBy(*point_keys)
        .agg(*nearest)
    )


def listing_hotspots(
    listings: DataFrame, meters: float = 200, min_listings: int = 5, one_in: int = 2000
) -> DataFrame:
    """Cluster listings that have a location with DBSCAN (Ester et al. 1996), returning each `role` and `hotspot_id`.

    A listing is `core` if at least `min_listings`, and at least 1/`one_in` of all, are within `meters`. Connected
    core listings form a hotspot, identified by their smallest id; non-core listings within range of one are
    `border` points. Core points in the same grid block are all within range of each other, so connected
    components are computed over blocks, whose count does not grow with density.
    """
    geocoded = listings.filter("location IS NOT NULL").selectExpr(
        "id", *position("location")
    )
    grid = Grid(meters_to_chord(meters))
    points = stage(_assign_core_blocks(geocoded, grid, min_listings, one_in)).frame
    core_points = points.filter("block IS NOT NULL")

    # Represent core points by their block to keep the number of distinct edges small.
    core_neighbours = PointTree(
        grid, grid.members(core_points), block="min(block)"
    ).cover(points, double(grid.reach))
    non_core_point = "if(block IS NULL, struct(x, y, z), NULL) AS outsider"
    edges = stage(
        core_neighbours.selectExpr(
            "block", non_core_point, "node.block AS node"
        ).distinct()
    ).frame

    # Each core listing has a minimum fraction of all listings within range, which bounds the number of core blocks.
    hotspots = (
        core_points.groupBy(*exprs("block AS node"))
        .agg(*exprs("min(first_id) AS first_id"))
        .join(
            connected_components(edges.selectExpr("block AS a", "node AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "min(first_id) OVER (PARTITION BY coalesce(component, node)) AS hotspot_id",
        )
    )
    border_points = edges.filter("block IS NULL").selectExpr(
        "outsider.*", "node", "'border' AS role"
    )
    clustered_points = core_points.selectExpr(
        *AXES, "block AS node", "'core' AS role"
    ).unionByName(border_points)
    with_hotspot_id = lookup(clustered_points, stage(hotspots), ["node"], AXES, "inner")
    roles = with_hotspot_id.groupBy(*AXES, "role").agg(
        *exprs("min(hotspot_id) AS hotspot_id")
    )
    return lookup(geocoded, stage(roles), AXES, ["id"]).selectExpr(
        "id", "coalesce(role, 'noise') AS role", "hotspot_id"
    )


def _assign_core_blocks(
    listings: DataFrame, grid: Grid, min_listings: int, one_in: int
) -> DataFrame:
    """Return the distinct points, indexed in the grid, with their `first_id` and `block` (null for non-core points)."""
    listing_count = listings.count()
    point_stats = listings.groupBy(*AXES).agg(
        *exprs("count(*) AS listings", "min(id) AS first_id")
    )
    points = stage(grid.place(point_stats, listing_count)).frame
    is_core = (
        f"sum(node.listings) >= {max(min_listings, math.ceil(listing_count / one_in))}L"
    )
    point_blocks = (
        PointTree(grid, grid.members(points), listings="sum(listings)")
        .cover(points, double(grid.reach))
        .groupBy(*AXES)
        .agg(*exprs(f"if({is_core}, {grid.cell('1')}, NULL) AS block"))
    )
    return points.join(point_blocks, AXES).drop("listings")
