"""Pipeline steps shared by several jobs, and the counters they report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from doorstep.operators import (
    crawls,
    geocoding,
    loading,
    offers,
    pages,
    probes,
    stations,
)
from doorstep.operators.cleaning import CLEAN_COLUMNS, clean_offers
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import Sized, stage, stage_table
from doorstep.sources.counters import Counters
from doorstep.sources.layouts import REJECTED_OFFERS

RETIRE_COUNTERS = {
    "active_ids_checked": "count_if(was_active)",
    "rows_deactivated": "count_if(retired)",
}
GEOCODE_COUNTERS = {
    "listings_checked": "count_if(outcome != 'skipped')",
    "rows_geocoded": "count_if(outcome = 'geocoded')",
    "rows_marked_not_found": "count_if(outcome = 'not_found')",
}
DISTANCE_COUNTERS = {"rows_updated": "count(station)"}
ROWS_LOADED = "coalesce(sum(sightings), 0)"

# Output columns of the ingest, retire and geocode jobs.
LOADED_COLUMNS = [
    *CLEAN_COLUMNS[:2],
    "id",
    *CLEAN_COLUMNS[2:],
    "created_at",
    "updated_at",
]
RETIRED_COLUMNS = ["id", "source", "source_id", "status", "updated_at", "retired"]
GEOCODED_COLUMNS = [
    "id",
    "outcome",
    "location.*",
    "district",
    "nearest_metro_meters",
    "geocode_status",
    "updated_at",
]


def quarantine_invalid_offers(run: Run, validated_df: DataFrame) -> DataFrame:
    """Write invalid offers to `rejected_offers` and return all offers, materialized so they are parsed only once."""
    staged = stage_table(
        validated_df.drop("http_status", "fetched_at", "outcome"),
        rejected="count(reject_reason)",
    )
    if staged.totals["rejected"]:
        REJECTED_OFFERS.upsert(
            run.table("rejected_offers"), offers.rejected_offers(staged.frame)
        )
    return staged.frame


def extract_crawled_offers(run: Run, page_attempts: DataFrame) -> DataFrame:
    """Extract typed offers from successful pages within each crawl's limit, adding its settings and stop pages."""
    crawl_settings = run.read("crawls")
    raw_df = pages.scan_offer_pages(
        pages.resolve_page_attempts(page_attempts, crawl_settings)
    )
    return crawls.with_stop_pages(
        quarantine_invalid_offers(run, offers.normalize_offers(raw_df, run.site)),
        crawl_settings,
    )


def crawled_ads(run: Run, page_attempts: DataFrame) -> DataFrame:
    """Aggregate the cleaned offers from all crawls into one row per ad."""
    return crawls.aggregate_crawl_offers(
        clean_offers(
            crawls.truncate_crawls(extract_crawled_offers(run, page_attempts)), run.site
        )
    )


def geocoder_answers(run: Run) -> DataFrame:
    """Return the latest geocoder response for each query, parsed and classified."""
    return geocoding.parse_geocode_results(
        geocoding.get_latest_responses(run.read("geocode_responses"))
    )


def merged_stations(run: Run, responses: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the stations merged with the given map service responses, and the counters."""
    merged_df = stations.merge_station_responses(run.read("metro_stations"), responses)
    staged = stage(merged_df, fetched="count_if(action != 'kept')")
    return staged.frame, dict.fromkeys(
        ("stations_fetched", "rows_upserted"), staged.totals["fetched"]
    )


def refresh_stations(run: Run) -> tuple[DataFrame, dict[str, int]]:
    """Merge the map service responses into `metro_stations`. Returns the merged stations and the counters."""
    merged_df, counters = merged_stations(run, run.read("station_responses"))
    if counters["stations_fetched"]:
        run.table("metro_stations").publish(
            merged_df.drop("action"), counters=Counters(**counters)
        )
    return merged_df, counters


def upsert_listings(
    run: Run, job: str, ads: Sized, rows_loaded: int, label: str | None = None
) -> None:
    """Upsert aggregated sightings into the listings table. Skips the write if `ads` is empty."""
    if ads.rows:
        upsert_fn = partial(loading.upsert_listings, folded=ads, run_time=run.time)
        run.update_listings(
            job,
            upsert_fn,
            Counters(rows_loaded=rows_loaded),
            due=ads,
            sets=LOADED_COLUMNS,
            label=label,
        )
    else:
        log_counters(job, {"rows_loaded": 0})


def deactivate_listings(run: Run, gone_ids: Sized, label: str | None = None) -> None:
    """Deactivate the listings whose id is in `gone_ids`. Skips the write if it is empty."""
    if gone_ids.rows:
        deactivate_fn = partial(
            probes.deactivate_listings,
            gone_ids=gone_ids,
            run_time=run.time,
            site=run.site,
        )
        is_active = probes.is_active_on(run.site)
        run.update_listings(
            "retire",
            deactivate_fn,
            Counters(**RETIRE_COUNTERS),
            due=is_active,
            sets=["status"],
            label=label,
        )
    else:
        checked_count = probes.active_listing_ids(
            run.read("listings"), run.site
        ).count()
        log_counters(
            "retire", {"active_ids_checked": checked_count, "rows_deactivated": 0}
        )


def locate_ads(
    run: Run, answers: Sized, label: str | None = None
) -> Callable[[], DataFrame]:
    """Apply parsed geocoder results to the listings that need them. Returns the result of `Run.update_listings`."""
    row_count = None if answers.is_small else run.read("listings").count()
    geocode_fn = partial(
        geocoding.geocode_listings,
        answers=answers,
        run_time=run.time,
        site=run.site,
        rows=row_count,
    )
    is_pending = geocoding.needs_geocoding(run.site)
    update_columns = geocoding.GEOCODE_UPDATE_COLUMNS
    return run.update_listings(
        "geocode",
        geocode_fn,
        Counters(**GEOCODE_COUNTERS),
        due=is_pending,
        sets=update_columns,
        label=label,
    )


def fill_metro_distances(run: Run) -> Callable[[], DataFrame]:
    """Fill in missing metro distances. Returns the result of `Run.update_listings`."""
    fill_fn = partial(
        stations.fill_station_distances,
        stations=run.read("metro_stations"),
        run_time=run.time,
    )
    counters = Counters(**DISTANCE_COUNTERS)
    return run.update_listings(
        "distances",
        fill_fn,
        counters,
        due=stations.NEEDS_STATION_DISTANCE,
        sets=["nearest_metro_meters"],
    )
