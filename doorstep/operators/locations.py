"""Repair stored coordinates and impute districts, since geocoders and other loaders do not validate them."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.geo import AXES, meters_to_chord, position
from doorstep.functions.sql import assign, case_when, double, exprs
from doorstep.functions.text import null_if_empty, trim_whitespace
from doorstep.operators.loading import update_listings
from doorstep.scaling.joins import lookup
from doorstep.scaling.point_tree import Grid, PointTree
from doorstep.scaling.staging import Sized, stage

# Bounding box of Uzbekistan, as (min, max) degrees.
COUNTRY_LON_RANGE = (55.9, 73.2)
COUNTRY_LAT_RANGE = (37.1, 45.6)

IS_DISTRICT_MISSING = f"({null_if_empty(trim_whitespace('district'))} IS NULL)"


def repair_locations(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Fix out-of-country locations by swapping lon and lat, or clear them if they would still be outside.

    Returns all listings with an `outcome`: `unlocated`, `kept`, `swapped` or `cleared`. Any change resets
    the metro distance, and clearing also resets the geocode status, so that both are recomputed.
    """
    outcomes = {
        "location IS NULL": "'unlocated'",
        _is_in_country("location.lon", "location.lat"): "'kept'",
        _is_in_country("location.lat", "location.lon"): "'swapped'",
    }
    return update_listings(
        assign(listings, outcome=case_when(outcomes, "'cleared'")),
        "outcome IN ('swapped', 'cleared')",
        run_time,
        location="if(outcome = 'swapped', struct(location.lat AS lon, location.lon AS lat), NULL)",
        geocode_status="if(outcome = 'swapped', geocode_status, NULL)",
        nearest_metro_meters="NULL",
    )


def count_district_votes(listings: DataFrame, meters: float = 500) -> DataFrame:
    """Find the most common district within `meters` of each point whose listing has no district.

    Returns that district as `winner`, its count as `votes` and the total count as `voters`. Each listing
    with a district counts once, and ties go to the name that sorts first. Counts are pre-aggregated for
    dense grid cells, which avoids a pairwise join of listings.
    """
    points = listings.filter("location IS NOT NULL").selectExpr(
        *position("location"), "district"
    )
    grid = Grid(meters_to_chord(meters))
    point_counts = (
        points.filter(f"NOT {IS_DISTRICT_MISSING}").groupBy(*AXES, "district").count()
    )
    members = grid.members(
        stage(grid.place(point_counts, listings.count(), tie=["district"])).frame
    )
    node_votes = stage(
        members.groupBy("node_id", "district").agg(*exprs("sum(count) AS votes"))
    )

    query_points = stage(
        points.filter(IS_DISTRICT_MISSING).selectExpr(*AXES).distinct()
    ).frame
    nodes_in_range = (
        PointTree(grid, members)
        .cover(query_points, double(grid.reach))
        .selectExpr(*AXES, "node.id AS node_id")
    )
    winner = "min(struct(-votes, district)).district AS winner"
    return (
        lookup(nodes_in_range, node_votes, ["node_id"], AXES, "inner")
        .groupBy(*AXES, "district")
        .agg(*exprs("sum(votes) AS votes"))
        .groupBy(*AXES)
        .agg(*exprs(winner, "max(votes) AS votes", "sum(votes) AS voters"))
    )


def fill_districts(listings: DataFrame, votes: Sized, run_time: datetime) -> DataFrame:
    """Impute missing districts from `count_district_votes`, adding their `origin`: `stored`, `nearby` or `none`."""
    with_join_keys = assign(
        listings, _point=f"if({IS_DISTRICT_MISSING}, location, NULL)"
    ).selectExpr("*", *position("_point"))
    origin = case_when(
        {f"NOT {IS_DISTRICT_MISSING}": "'stored'", "winner IS NOT NULL": "'nearby'"},
        "'none'",
    )
    with_origin = assign(lookup(with_join_keys, votes, AXES, ["id"]), origin=origin)
    return update_listings(
        with_origin, "origin = 'nearby'", run_time, district="winner"
    ).drop("_point", "winner", *AXES)


def _is_in_country(lon: str, lat: str) -> str:
    bounds = ((lon, *COUNTRY_LON_RANGE), (lat, *COUNTRY_LAT_RANGE))
    return " AND ".join(
        f"{axis} BETWEEN {double(low)} AND {double(high)}" for axis, low, high in bounds
    )
