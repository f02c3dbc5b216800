"""Jobs that maintain the metro station table and compute distances from listings to stations."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import stations
from doorstep.plans.steps import (
    DISTANCE_COUNTERS,
    fill_metro_distances,
    refresh_stations,
)
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import stage
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.sources.counters import Counters
from doorstep.sources.tables import read_table, read_tables


def ingest_stations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stations from the map service responses into `metro_stations` and return each one's merge action."""
    merged_stations, counters = refresh_stations(Run(spark, input_dir, output_dir))
    log_counters("stations", counters)
    return merged_stations.selectExpr("id", "name", "location.*", "action")


def fill_station_distances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill the distance to the nearest station for geocoded listings where it is missing.

    Writes the next version of `listings`.
    """
    return _fill_distances(Run(spark, input_dir, output_dir, run_time)).drop(
        "station_name"
    )


def refresh_station_distances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh the station table, then use it to backfill missing distances.

    Both writes are idempotent, so rerunning recovers from a failure between them.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    _, counters = refresh_stations(run)
    log_counters("stations", counters)
    return _fill_distances(run)


def nearest_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the station that the distance jobs select, but do not persist, for each geocoded listing."""
    listings, metro_stations = read_tables(
        spark, input_dir, "listings", "metro_stations"
    )
    distances = stations.nearest_station(
        listings.filter("location IS NOT NULL").selectExpr("id", "location"),
        metro_stations,
    )
    return distances.selectExpr(
        "id",
        "station.id AS station_id",
        "station.name AS station_name",
        "station_meters AS meters",
    )


def nearest_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three nearest stations to each geocoded listing by true distance."""
    return stations.nearest_stations(
        *read_tables(spark, input_dir, "listings", "metro_stations")
    )


def stale_station_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored distances made stale by new or moved stations. The regular job never recomputes them."""
    merged_stations = stations.merge_station_responses(
        *read_tables(spark, input_dir, "metro_stations", "station_responses")
    )
    return stations.stale_station_distances(
        read_table(spark, input_dir, "listings"), merged_stations
    )


def remeasure_station_distances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recompute and store the distance for the listings found by `stale_station_distances`.

    Writes the next version of `listings`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    merged_stations = stage(
        stations.merge_station_responses(
            run.read("metro_stations"), run.read("station_responses")
        )
    ).frame
    recompute = partial(
        stations.remeasure_station_distances,
        stations=merged_stations,
        run_time=run.time,
    )
    get_updated = run.update_listings(
        "remeasure",
        recompute,
        Counters(**DISTANCE_COUNTERS),
        due=stations.HAS_STATION_DISTANCE,
    )
    station_exprs = ["station IS NOT NULL AS remeasured", "station.id AS station_id"]
    return get_updated().selectExpr(
        "id", *station_exprs, "stored_meters", "nearest_metro_meters", "updated_at"
    )


def station_catchments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and median price per square meter of active listings within walking distance of each station."""
    return stations.station_catchments(
        *read_tables(spark, input_dir, "listings", "metro_stations")
    )


def _fill_distances(run: Run) -> DataFrame:
    get_updated = fill_metro_distances(run)
    return get_updated().selectExpr(
        "id",
        "station.id AS station_id",
        "station.name AS station_name",
        "nearest_metro_meters",
        "updated_at",
    )
