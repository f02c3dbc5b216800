"""Compute and apply a refresh of the listings, processing only the rows and columns it can change."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.sql import timestamp_literal, create_local_df, quote, struct_of
from doorstep.operators import geocoding, loading, probes, stations
from doorstep.operators.cleaning import CLEAN_COLUMNS
from doorstep.plans import steps
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import Sized, run_concurrently, size_aggregates
from doorstep.schemas import MAINTENANCE_COLUMNS
from doorstep.sources.counters import Counters
from doorstep.sources.layouts import LISTINGS
from doorstep.sources.tables import table_fingerprints
from doorstep.sources.versioned import Version, VersionedTable

# For each update, in execution order: a predicate matching the listings it wrote, and the columns it sets.
UPDATE_SPECS = {
    "ingest": ("sighted", CLEAN_COLUMNS[2:]),
    "retire": ("retired", ["status"]),
    "geocode": (
        "outcome IN ('geocoded', 'not_found')",
        geocoding.GEOCODE_UPDATE_COLUMNS,
    ),
    "distances": ("station IS NOT NULL", ["nearest_metro_meters"]),
}

# For each update, the columns that a later update may overwrite.
OVERWRITTEN_COLUMNS = {"ingest": ["status"], "geocode": ["nearest_metro_meters"]}

COUNTERS_BY_JOB = {
    "ingest": ["rows_loaded"],
    "retire": list(steps.RETIRE_COUNTERS),
    "geocode": list(steps.GEOCODE_COUNTERS),
    "stations": ["stations_fetched", "rows_upserted"],
    "distances": list(steps.DISTANCE_COUNTERS),
}
COUNTERS = [name for names in COUNTERS_BY_JOB.values() for name in names]
LISTING_COUNTERS = (
    steps.RETIRE_COUNTERS | steps.GEOCODE_COUNTERS | steps.DISTANCE_COUNTERS
)

# Change log table: each version holds the listings changed by one full refresh.
REFRESH_CHANGES_TABLE = "refresh/changes"

INPUT_TABLES = (
    "crawls",
    "page_attempts",
    "probe_attempts",
    "geocode_responses",
    "station_responses",
)


@dataclass(frozen=True)
class RefreshInputs:
    """Inputs derived from the feeds: aggregated `ads`, `gone` ids, parsed geocoder `answers` and merged `stations`."""

    ads: Sized
    gone: Sized
    answers: Sized
    stations: DataFrame
    counters: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Refresh:
    """Idempotency key of a full refresh: its run `time` and a fingerprint of its input `feeds`."""

    time: datetime
    feeds: str

    @classmethod
    def of(cls, run: Run) -> "Refresh":
        fingerprints = [
            table_fingerprints(run.spark, name, run.input_dir, run.output_dir)
            for name in INPUT_TABLES
        ]
        return cls(
            run.time,
            hashlib.sha256(repr((run.site, fingerprints)).encode()).hexdigest()[:16],
        )

    @classmethod
    def labelled(cls, label: str) -> "Refresh":
        _, time, feeds_hash = label.split("/")
        return cls(datetime.fromisoformat(time), feeds_hash)

    @property
    def label(self) -> str:
        return f"refresh/{self.time.isoformat()}/{self.feeds}"


def build_refresh_inputs(run: Run, label: str | None = None) -> RefreshInputs:
    """Aggregate each full feed into its own table, reused by runs with the same `label`. Also writes the stations."""

    def materialize(
        name: str, build_fn: Callable[[], DataFrame], **aggregates: str
    ) -> Sized:
        table = run.table(f"refresh/{name}")
        if not table.has(label):
            df = build_fn()
            counters = Counters(**size_aggregates(df), **aggregates)
            table.publish(counters.watch(df), label, counters=counters)
        return Sized.of(table.read(), table.version.counters)

    page_attempts = run.read("page_attempts")
    ads, gone_ids, geocode_results, (stations_df, station_counters) = run_concurrently(
        run.spark,
        lambda: materialize(
            "crawled_ads",
            lambda: steps.crawled_ads(run, page_attempts),
            loaded=steps.ROWS_LOADED,
        ),
        lambda: materialize(
            "gone_ids", lambda: probes.find_gone_listings(run.read("probe_attempts"))
        ),
        lambda: materialize("geocoder_answers", lambda: steps.geocoder_answers(run)),
        lambda: steps.refresh_stations(run),
    )
    return RefreshInputs(
        ads,
        gone_ids,
        geocode_results,
        stations_df,
        {"rows_loaded": ads.totals["loaded"], **station_counters},
    )


def apply_listing_updates(
    run: Run, listings: DataFrame, rows: int | None, inputs: RefreshInputs
) -> DataFrame:
    """Apply all four updates to `listings`, keeping their flags and adding an audit column for each.

    `by_<update>` is null unless that update wrote the listing, and holds its values for `OVERWRITTEN_COLUMNS`.
    `rows`, an upper bound on the listing count, is needed only if the geocoder results are too large to broadcast.
    """

    def with_audit_column(update_name: str, updated_df: DataFrame) -> DataFrame:
        audit_struct = struct_of(
            ["true AS written", *OVERWRITTEN_COLUMNS.get(update_name, ())]
        )
        return updated_df.selectExpr(
            "*",
            f"if({UPDATE_SPECS[update_name][0]}, {audit_struct}, NULL) AS by_{update_name}",
        )

    rows = None if rows is None else rows + inputs.ads.rows
    listings = with_audit_column(
        "ingest", loading.upsert_and_flag(listings, inputs.ads, run.time)
    )
    listings = with_audit_column(
        "retire", probes.deactivate_listings(listings, inputs.gone, run.time, run.site)
    )
    listings = with_audit_column(
        "geocode",
        geocoding.geocode_listings(listings, inputs.answers, run.time, run.site, rows),
    )
    return with_audit_column(
        "distances",
        stations.fill_station_distances(listings, inputs.stations, run.time),
    )


def refresh_affected_listings(run: Run, inputs: RefreshInputs) -> DataFrame:
    """Run `apply_listing_updates` on only the listings that an update could affect."""
    listings_df = run.read("listings")
    affected_df = listings_df.filter(
        f"source = {quote(run.site.source)} OR {stations.NEEDS_STATION_DISTANCE}"
    ).selectExpr(*MAINTENANCE_COLUMNS)
    return apply_listing_updates(
        run,
        affected_df,
        None if inputs.answers.is_small else listings_df.count(),
        inputs,
    )


def apply_refresh(
    run: Run,
    changes_table: VersionedTable,
    label: str,
    get_inputs: Callable[[], RefreshInputs],
) -> None:
    """Write a refresh's changes as the next version of `changes_table`, then merge them into the listings.

    Writing the changes first ensures that all of them can be exported later. Changes left by an interrupted
    run are reused if the listings are still at the same version.
    """
    listings_table = run.table("listings")
    if not changes_table.has(changes_label := f"{label}@{listings_table.number}"):
        inputs = get_inputs()
        audit_columns = [f"by_{update_name}" for update_name in UPDATE_SPECS]
        job_counters = Counters(**inputs.counters, **LISTING_COUNTERS)
        is_updated = " OR ".join(f"{column} IS NOT NULL" for column in audit_columns)
        changes_df = (
            job_counters.watch(refresh_affected_listings(run, inputs))
            .filter(is_updated)
            .selectExpr(*MAINTENANCE_COLUMNS, *audit_columns)
        )
        write_counters = Counters(
            job_counters,
            **size_aggregates(changes_df.drop(*audit_columns)),
            parts=f"collect_set({LISTINGS.part})",
        )
        changes_table.publish(
            write_counters.watch(changes_df), changes_label, counters=write_counters
        )

    patches = Sized.of(
        changes_table.read().selectExpr(*MAINTENANCE_COLUMNS),
        changes_table.version.counters,
    )
    counters = Counters(**{name: patches.totals[name] for name in COUNTERS})
    if listings_table.version:
        LISTINGS.patch(listings_table, patches, label, counters=counters)
    else:
        LISTINGS.publish_patched(
            listings_table, run.read("listings"), patches, label, counters
        )
    log_counters("refresh", counters.values())


def iter_applied_refreshes(run: Run) -> Iterator[tuple[Refresh, Version]]:
    """Yield each full refresh committed to the output listings table with its change log version, newest first."""
    listings_table = run.table("listings")
    for changes_version in run.table(REFRESH_CHANGES_TABLE).versions():
        label, _, base_version = changes_version.label.rpartition("@")
        if (
            int(base_version) < listings_table.number
            and listings_table.numbered(int(base_version) + 1).label == label
        ):
            yield Refresh.labelled(label), changes_version


def build_counter_rows(run: Run, counters: dict[str, int]) -> DataFrame:
    """Return a refresh's counters as (`job`, `counter`, `value`) rows."""
    rows = [
        (job, name, counters[name])
        for job, names in COUNTERS_BY_JOB.items()
        for name in names
    ]
    return create_local_df(run.spark, rows, "job string, counter string, value bigint")


def record_counters(run: Run, counters: dict[str, int], label: str) -> None:
    counters_df = build_counter_rows(run, counters).selectExpr(
        f"{timestamp_literal(run.time)} AS run_time", "*"
    )
    run.table("run_counters").append(counters_df, label)
