"""Entry points for the streaming jobs, which replay the stored feeds.

Each call processes only the feed files added since the previous call with the same output directory.
To run continuously against a landing directory instead, see `StreamJob.start`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.steps import GEOCODED_COLUMNS, LOADED_COLUMNS, RETIRED_COLUMNS
from doorstep.run import Run
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.streaming import cycles, listings, monitors, sightings
from doorstep.streaming.replay import replay


def stream_ingest_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert listings as crawled pages arrive."""
    return replay(
        listings.IngestListings(Run(spark, input_dir, output_dir, run_time))
    ).selectExpr(*LOADED_COLUMNS)


def stream_retire_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deactivate listings as probe responses arrive."""
    return replay(
        listings.RetireListings(Run(spark, input_dir, output_dir, run_time))
    ).selectExpr(*RETIRED_COLUMNS)


def stream_geocode_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Geocode pending listings and compute their metro distance as geocoder responses arrive."""
    return replay(
        listings.GeocodeListings(Run(spark, input_dir, output_dir, run_time))
    ).selectExpr(*GEOCODED_COLUMNS)


def stream_shared_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly ingest, retire, geocode and distance jobs on one listings table, preserving each job's updates."""
    listings_df = cycles.WeeklyCycles(Run(spark, input_dir, output_dir)).catch_up()
    location_columns = [
        "district",
        "location.*",
        "nearest_metro_meters",
        "geocode_status",
    ]
    return listings_df.selectExpr(
        *LOADED_COLUMNS[:-3], *location_columns, *LOADED_COLUMNS[-3:]
    )


def stream_latest_sightings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each ad's latest price and status by event time, so that late batches cannot overwrite newer data."""
    return replay(sightings.LatestSightings(Run(spark, input_dir, output_dir)))


def stream_new_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each ad that is not in the listings table once, when it first arrives."""
    return replay(sightings.NewListings(Run(spark, input_dir, output_dir)))


def stream_price_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an incoming sighting changes an ad's asking price."""
    return replay(sightings.PriceChanges(Run(spark, input_dir, output_dir)))


def stream_listing_spells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each ad's sightings into periods of continuous presence, showing when ads disappear and reappear."""
    return replay(sightings.ListingSpells(Run(spark, input_dir, output_dir)))


def stream_fetch_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor throttling and failures of the page, probe and geocoder services in hourly windows."""
    return replay(monitors.FetchHealth(Run(spark, input_dir, output_dir)))


def stream_false_retirements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect false-positive 404 responses, where the ad is seen again within three days."""
    return replay(monitors.FalseRetirements(Run(spark, input_dir, output_dir)))
