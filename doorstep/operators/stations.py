"""Metro station ingestion and listing-to-station distances."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.geo import (
    chord_distance,
    meters_to_chord,
    haversine_meters,
    position,
)
from doorstep.functions.numbers import finite_or_null
from doorstep.functions.sql import assign, pushdown_barrier, double, exprs
from doorstep.functions.text import null_if_empty, trim_whitespace
from doorstep.functions.variants import (
    DOCUMENT_PATH,
    as_number,
    as_string,
    as_bigint,
    fields,
    is_valid_json,
    get_variant_field,
    parse_envelope,
)
from doorstep.operators.loading import update_listings
from doorstep.operators.segments import (
    IS_APARTMENT_FOR_SALE,
    HAS_PRICE_AND_AREA,
    UNIT_PRICE,
)
from doorstep.scaling.joins import lookup
from doorstep.scaling.nearest import DEGREES, METERS, with_nearest_sites
from doorstep.scaling.point_tree import Grid
from doorstep.scaling.quantiles import medians
from doorstep.scaling.staging import measure, stage

NEEDS_STATION_DISTANCE = "location IS NOT NULL AND nearest_metro_meters IS NULL"
HAS_STATION_DISTANCE = "location IS NOT NULL AND nearest_metro_meters IS NOT NULL"

# A stored distance is stale if it differs from the recomputed one by more than this many metres.
STALE_TOLERANCE_METERS = 100

_ELEMENT_SCHEMA = fields("type", "id", "lon", "lat", tags=fields("name"))


def scan_stations(responses: DataFrame) -> DataFrame:
    """Parse the map service's named nodes with valid ids and coordinates into (response_id, pos, id, name, lon, lat)."""
    elements = get_variant_field(
        "envelope", f"{DOCUMENT_PATH}.elements", f"array<{_ELEMENT_SCHEMA}>"
    )
    typed_columns = pushdown_barrier(
        f"{as_bigint('element.id')} AS id",
        f"{null_if_empty(trim_whitespace(as_string('element.tags.name')))} AS name",
        *(
            f"{finite_or_null(as_number(f'element.{axis}'))} AS {axis}"
            for axis in ("lon", "lat")
        ),
    )
    return (
        responses.selectExpr("*", f"{parse_envelope('body')} AS envelope")
        .selectExpr(
            "response_id",
            f"posexplode(if({is_valid_json('envelope', 'body')}, {elements}, NULL)) AS (pos, element)",
        )
        .filter("cast(element.type AS string) = 'node'")
        .selectExpr("response_id", "pos", typed_columns)
        .dropna()
    )


def dedupe_stations(elements: DataFrame) -> DataFrame:
    """The last mention of each station: (id, name, location)."""
    latest_record = "max_by(struct(name, struct(lon, lat) AS location), struct(response_id, pos)) AS last"
    return elements.groupBy("id").agg(*exprs(latest_record)).selectExpr("id", "last.*")


def upsert_stations(stations: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert the fetched stations by id, setting `action` to `inserted`, `updated` or `kept`. Never deletes a station."""
    stored = stations.selectExpr("id", "struct(name, location) AS stored")
    return stored.join(
        fetched.selectExpr("id", "struct(name, location) AS fetched"), "id", "full"
    ).selectExpr(
        "id",
        "coalesce(fetched, stored).name AS name",
        "coalesce(fetched, stored).location AS location",
        "CASE WHEN fetched IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END AS action",
    )


def merge_station_responses(stations: DataFrame, responses: DataFrame) -> DataFrame:
    return upsert_stations(stations, dedupe_stations(scan_stations(responses)))


def nearest_station(
    listings: DataFrame, stations: DataFrame, point: str = "location"
) -> DataFrame:
    """Add the `station` nearest to `point`, as a struct, and its great-circle distance as `station_meters`.

    As in a spatial index on raw coordinates, stations are ranked by distance in degrees, with ties broken
    by lowest id, so another station can be slightly nearer in metres.
    """
    with_nearest = with_nearest_sites(listings, point, stations, DEGREES, 1, ["id"])
    return with_nearest.selectExpr(
        *listings.columns,
        "site AS station",
        f"{haversine_meters(point, 'site.location')} AS station_meters",
    )


def fill_station_distances(
    listings: DataFrame, stations: DataFrame, run_time: datetime, where: str = "true"
) -> DataFrame:
    """Backfill missing station distances for geocoded listings. Only updated rows get a non-null `station`."""
    pending_location = f"if(nearest_metro_meters IS NULL AND ({where}), location, NULL)"
    with_distances = nearest_station(listings, stations, pending_location)
    return update_listings(
        with_distances,
        "station IS NOT NULL",
        run_time,
        nearest_metro_meters="station_meters",
    ).drop("station_meters")


def nearest_stations(
    listings: DataFrame, stations: DataFrame, count: int = 3
) -> DataFrame:
    """Return each geocoded listing's `count` nearest stations, ranked by great-circle distance in whole metres, then id."""
    geocoded = listings.filter("location IS NOT NULL").selectExpr("id", "location")
    neighbors = with_nearest_sites(
        geocoded, "location", stations, METERS, count, ["id"]
    ).filter("site IS NOT NULL")
    return neighbors.selectExpr(
        "id",
        "rank",
        "site.id AS station_id",
        "site.name AS station_name",
        "score AS meters",
    )


def stale_station_distances(
    listings: DataFrame,
    merged_stations: DataFrame,
    tolerance: int = STALE_TOLERANCE_METERS,
) -> DataFrame:
    """Find listings whose stored distance is off by more than `tolerance` metres, given the output of `upsert_stations`."""
    with_stored_distances = listings.filter(HAS_STATION_DISTANCE)
    recomputed = nearest_station(
        with_stored_distances.selectExpr(
            "id", "location", "nearest_metro_meters AS stored_meters"
        ),
        merged_stations,
    )
    return recomputed.filter(
        f"abs(station_meters - cast(stored_meters AS bigint)) > {tolerance}"
    ).selectExpr(
        "id",
        "stored_meters",
        "station_meters AS current_meters",
        "station.id AS station_id",
        "station.action = 'inserted' AS new_station",
    )


def remeasure_station_distances(
    listings: DataFrame,
    stations: DataFrame,
    run_time: datetime,
    tolerance: int = STALE_TOLERANCE_METERS,
) -> DataFrame:
    """Update stored distances that are off by more than `tolerance` metres. Only updated rows get a non-null `station`.

    Adds the previous distance as `stored_meters`. Null distances are not backfilled.
    """
    recomputed = nearest_station(
        listings, stations, "if(nearest_metro_meters IS NULL, NULL, location)"
    )
    is_stale = (
        f"abs(station_meters - cast(nearest_metro_meters AS bigint)) > {tolerance}"
    )
    flagged = assign(
        recomputed,
        station=f"if({is_stale}, station, NULL)",
        stored_meters="nearest_metro_meters",
    )
    updated = update_listings(
        flagged, "station IS NOT NULL", run_time, nearest_metro_meters="station_meters"
    )
    return updated.drop("station_meters")


def update_station_distances(
    listings: DataFrame,
    stations: DataFrame,
    run_time: datetime,
    tolerance: int = STALE_TOLERANCE_METERS,
) -> DataFrame:
    """Combine `remeasure_station_distances` and `fill_station_distances` in a single nearest-neighbor search."""
    within_tolerance = (
        f"(abs(station_meters - cast(nearest_metro_meters AS bigint)) <= {tolerance})"
    )
    needs_update = f"station IS NOT NULL AND {within_tolerance} IS NOT TRUE"
    with_distances = nearest_station(listings, stations)
    return update_listings(
        with_distances, needs_update, run_time, nearest_metro_meters="station_meters"
    ).drop("station_meters")


def station_catchments(listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the active listings within 500 m and 1000 m of each station.

    Also computes the median price per square metre of the apartments for sale within 1000 m.
    """
    inner_radius = double(meters_to_chord(500))
    outer_radius = double(meters_to_chord(1000))
    grid = Grid(meters_to_chord(1000))
    station_cells = stations.selectExpr(
        "id AS station_id", *position("location")
    ).selectExpr(
        "station_id",
        "struct(x, y, z) AS station",
        f"explode({grid.roots_within(outer_radius)}) AS cell",
    )
    active_listings = (
        listings.filter("status = 'active' AND location IS NOT NULL")
        .selectExpr(
            "id",
            *position("location"),
            f"if({IS_APARTMENT_FOR_SALE} AND {HAS_PRICE_AND_AREA}, {UNIT_PRICE}, NULL) AS unit_price",
        )
        .selectExpr("*", f"{grid.cell()} AS cell")
    )
    counts_by_price = stage(
        lookup(active_listings, measure(station_cells), ["cell"], ["id"], "inner")
        .filter(f"{chord_distance('station')} <= {outer_radius}")
        .groupBy("station_id", "unit_price")
        .agg(
            *exprs(
                f"count_if({chord_distance('station')} <= {inner_radius}) AS near",
                "count(*) AS far",
            )
        )
    )
    listing_counts = counts_by_price.frame.groupBy("station_id").agg(
        *exprs("sum(near) AS near", "sum(far) AS far")
    )
    median_prices = medians(
        counts_by_price.frame,
        ["station_id"],
        "unit_price",
        counts_by_price.rows,
        weight="far",
    )
    return (
        stations.selectExpr("id AS station_id", "name")
        .join(listing_counts, "station_id", "left")
        .join(median_prices, "station_id", "left")
        .selectExpr(
            "station_id",
            "name",
            "coalesce(near, 0) AS within_500m",
            "coalesce(far, 0) AS within_1000m",
            "median AS median_unit_price",
        )
    )
