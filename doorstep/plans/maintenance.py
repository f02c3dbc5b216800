"""Job that applies all repairs and backfills to the stored listings in one run, producing an analysis-ready table."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import assign, timestamp_literal, struct_of
from doorstep.operators import (
    addresses,
    cleaning,
    geocoding,
    locations,
    rates,
    stations,
)
from doorstep.plans import steps
from doorstep.run import Run
from doorstep.scaling.staging import run_concurrently, stage
from doorstep.schemas import FLAT_LISTING_COLUMNS
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.sources.counters import Counters
from doorstep.sources.tables import table_fingerprints

# Maps each counter to the columns whose changes it counts.
_COLUMNS_BY_COUNTER = {
    "locations_repaired": ["location", "geocode_status"],
    "districts_changed": ["district"],
    "distances_changed": ["nearest_metro_meters"],
    "rooms_filled": ["room_count"],
    "prices_filled": ["price_uzs_normalized", "price_usd_normalized"],
}

_INPUT_TABLES = ("geocode_responses", "station_responses", "exchange_rates")


def maintain_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Repair coordinates, normalize and impute districts, and update metro distances, room counts and prices.

    The steps are chained: district votes and distances use the repaired coordinates, and votes are counted on
    normalized district names. Existing prices are preserved, and missing ones are converted at the rates as of
    the listing's last update. `updated_at` is set only on changed listings. Writes `metro_stations` and one
    version of `listings`. Idempotent for the same run time and inputs.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    fingerprints = [
        table_fingerprints(spark, name, run.input_dir, run.output_dir)
        for name in _INPUT_TABLES
    ]
    label = f"maintain/{run.time.isoformat()}/{hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]}"
    if not run.table("listings").has(label):
        _run_maintenance(run, label)
    return run.read("listings").selectExpr(*FLAT_LISTING_COLUMNS)


def _run_maintenance(run: Run, label: str) -> None:
    stored_listings = run.read("listings")
    hits = geocoding.scan_geocode_hits(
        geocoding.get_latest_responses(run.read("geocode_responses"))
    )
    district_mapping, (metro_stations, _) = run_concurrently(
        run.spark,
        lambda: stage(
            addresses.build_district_mapping(
                stored_listings, geocoding.judge_geocode_hits(hits)
            )
        ),
        lambda: steps.refresh_stations(run),
    )

    def normalize_locations(listings: DataFrame) -> DataFrame:
        return addresses.rename_districts(
            locations.repair_locations(listings, run.time), district_mapping
        )

    # District voting scans all listings, so stage only the two columns it needs.
    voters = stage(
        normalize_locations(stored_listings)
        .filter("location IS NOT NULL")
        .select("location", "district")
    )
    votes = stage(locations.count_district_votes(voters.frame))
    change_predicates = {
        name: f"{struct_of(columns)} != stored_{name}"
        for name, columns in _COLUMNS_BY_COUNTER.items()
    }

    def apply_repairs(listings: DataFrame) -> DataFrame:
        original_values = {
            f"stored_{name}": struct_of(columns)
            for name, columns in _COLUMNS_BY_COUNTER.items()
        }
        df = rates.fill_prices_by_date(
            assign(listings, stored_at="updated_at", **original_values),
            run.read("exchange_rates"),
        )
        df = locations.fill_districts(normalize_locations(df), votes, run.time)
        df = cleaning.fill_room_counts(
            stations.update_station_distances(df, metro_stations, run.time)
        )
        df = assign(df, mended=" OR ".join(change_predicates.values()))
        return assign(
            df, updated_at=f"if(mended, {timestamp_literal(run.time)}, stored_at)"
        )

    count_exprs = {
        name: f"count_if({predicate})"
        for name, predicate in {"rows_updated": "mended", **change_predicates}.items()
    }
    run.update_listings(
        "maintain",
        apply_repairs,
        Counters(**count_exprs),
        changed="mended",
        label=label,
    )
