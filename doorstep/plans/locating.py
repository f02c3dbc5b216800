"""Jobs that assign coordinates and districts to listings and prioritize requests to the rate-limited geocoder."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import changes, geocoding, locations, quality, similar_addresses
from doorstep.plans.steps import GEOCODED_COLUMNS, geocoder_answers, locate_ads
from doorstep.run import Run
from doorstep.scaling.staging import stage
from doorstep.settings import DEFAULT_RUN_TIME, Site
from doorstep.sources.counters import Counters
from doorstep.sources.tables import read_table, read_tables


def geocode_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Geocode pending listings from high-confidence responses, and mark misses so that they are not retried.

    Writes the next version of `listings`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    get_outcomes = locate_ads(run, stage(geocoder_answers(run)))
    return get_outcomes().selectExpr(*GEOCODED_COLUMNS)


def geocode_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listings that still need geocoding, with their title and raw address."""
    candidates = geocoding.geocode_candidates(
        read_table(spark, input_dir, "listings"), Site.of(spark)
    )
    return candidates.selectExpr("id", "title", "address_raw")


def detect_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each listing's city from its address, falling back to its title, in Latin or Cyrillic spelling."""
    tagged = geocoding.detect_cities(read_table(spark, input_dir, "listings"))
    return tagged.selectExpr("id", "city", "city_origin AS origin")


def build_geocode_queries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the geocoder query text for each listing that still needs geocoding."""
    return geocoding.build_geocode_queries(
        geocode_candidates(spark, input_dir)
    ).selectExpr("id", "city", "query_text")


def scan_geocode_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the first hit of each lookup into typed columns, including its district, without validating it."""
    hits = geocoding.scan_geocode_hits(
        read_table(spark, input_dir, "geocode_responses")
    ).filter("has_hit")
    hit_columns = [
        "lon",
        "lat",
        "importance",
        "display_name",
        "country_code",
        "district",
    ]
    return hits.selectExpr(
        "lookup_id", "query_text", "http_status", *hit_columns
    ).distinct()


def match_address_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the significant tokens that each geocoder query shares with the returned place name."""
    hits = geocoding.scan_geocode_hits(
        read_table(spark, input_dir, "geocode_responses")
    )
    named_hits = (
        hits.filter("display_name IS NOT NULL")
        .selectExpr("lookup_id", "query_text", "display_name")
        .distinct()
    )
    return geocoding.match_address_tokens(
        named_hits, "query_text", "display_name"
    ).selectExpr(
        "lookup_id",
        "size(left_tokens) AS query_tokens",
        "size(right_tokens) AS name_tokens",
        "array_join(shared_tokens, ' ') AS shared_tokens",
    )


def judge_geocode_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the latest response to each query, returning its coordinates and district or a rejection reason."""
    latest_responses = geocoding.get_latest_responses(
        read_table(spark, input_dir, "geocode_responses")
    )
    return geocoding.judge_geocode_hits(geocoding.scan_geocode_hits(latest_responses))


def geocode_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pending geocoder queries, prioritizing those that cover the most listings."""
    return geocoding.geocode_backlog(
        *read_tables(spark, input_dir, "listings", "geocode_responses"),
        site=Site.of(spark),
    )


def geocode_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the pending listings that would be geocoded or marked as misses at alternative importance thresholds."""
    return geocoding.geocode_threshold_sweep(
        *read_tables(spark, input_dir, "listings", "geocode_responses"),
        site=Site.of(spark),
    )


def requeue_moved_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find listings whose address changed after geocoding. No other job requeues them."""
    return changes.requeue_moved_listings(
        *read_tables(spark, input_dir, "listings", "load_batches"), Site.of(spark)
    )


def geocode_pileups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find coordinates shared by many listings, a sign of vague addresses resolved to a district centroid."""
    return quality.geocode_pileups(read_table(spark, input_dir, "listings"))


def fuzzy_address_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest coordinates for listings without a location from the geocoded listing with the most similar address."""
    return similar_addresses.fuzzy_address_matches(
        read_table(spark, input_dir, "listings")
    )


def repair_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fix swapped coordinates and clear locations outside the country, which distort maps and distances.

    Writes the next version of `listings`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    counters = Counters(
        **{
            f"rows_{outcome}": f"count_if(outcome = '{outcome}')"
            for outcome in ("swapped", "cleared")
        }
    )
    repair = partial(locations.repair_locations, run_time=run.time)
    get_repaired = run.update_listings(
        "locations", repair, counters, due="location IS NOT NULL"
    )
    return get_repaired().selectExpr(
        "id",
        "outcome",
        "location.*",
        "nearest_metro_meters",
        "geocode_status",
        "updated_at",
    )


def fill_districts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Impute missing districts of geocoded listings by majority vote of neighbours, so that statistics include them.

    Writes the next version of `listings`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    votes = stage(locations.count_district_votes(run.read("listings")))
    fill = partial(locations.fill_districts, votes=votes, run_time=run.time)
    counters = Counters(rows_filled="count(votes)")
    get_filled = run.update_listings(
        "districts", fill, counters, due=locations.IS_DISTRICT_MISSING
    )
    return get_filled().selectExpr(
        "id", "district", "origin", "votes", "voters", "updated_at"
    )
