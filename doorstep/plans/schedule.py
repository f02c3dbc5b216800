"""Scheduled incremental refresh: each run processes the files landed since the last run and exports its changes."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from doorstep.functions.sql import create_local_df
from doorstep.incremental.answers import (
    find_newly_removed_ids,
    upsert_geocoder_responses,
)
from doorstep.incremental.crawls import CrawlStateStore
from doorstep.incremental.intake import IngestBatch, IngestBatchTracker
from doorstep.operators import crawls
from doorstep.plans import records, steps, upkeep
from doorstep.run import Run
from doorstep.scaling.staging import Sized, run_concurrently, stage
from doorstep.schemas import AD_KEY
from doorstep.sources import exports
from doorstep.sources.files import MetadataStore
from doorstep.sources.tables import SCHEDULE_JOB

_RECORD_KEY = ["run", "job", *AD_KEY]


@dataclass(frozen=True)
class CompletedRun:
    """Metadata for a completed run: the resulting table `versions`, its `counters` and its export directories.

    Export paths are relative to the output directory, or None if the run had nothing to export.
    """

    number: int
    time: str
    versions: dict[str, int]
    counters: dict[str, int]
    station_export: str | None = None
    listing_export: str | None = None


class Schedule:
    """Manages the incremental runs for one output directory.

    A run first pins its input files and run time. It then persists its changes, merges them into the listings as
    one version, writes the stations, exports and counters, and finally is marked complete. The next call
    finishes an interrupted run before starting a new one. `read_table` and `completed` expose only completed runs.

    A run parses only new pages and responses, and resumes crawls that have new rows from their saved state. No
    crawl offer or probe 404 is applied twice, and none is retracted once applied.
    """

    def __init__(self, run: Run):
        self.run = run
        self._intake = IngestBatchTracker(run, SCHEDULE_JOB, upkeep.INPUT_TABLES)
        self._notes = MetadataStore(run.spark, f"{run.output_dir}/{SCHEDULE_JOB}/notes")

    def advance(self) -> None:
        """Execute one run. This is a no-op if the run time matches the last run's and there are no new files."""
        for batch in self._intake.pending(even_if_empty=True):
            self._intake.finish(batch, asdict(self._complete(batch)))

    def completed(self) -> list[CompletedRun]:
        """Return the completed runs, oldest first."""
        return [CompletedRun(**outcome) for outcome in self._intake.outcomes()]

    def read(self, table: str, completed_run: CompletedRun) -> DataFrame:
        """Read `listings`, `metro_stations` or `run_counters` as of a completed run."""
        return (
            self.run.at(self.run.time).table(table).read(completed_run.versions[table])
        )

    def listing_records(self) -> DataFrame:
        """Read (`run`, `job`, `source`, `source_id`, `line`) from the exports of all completed runs.

        Rejected records are included with a null `line`.
        """
        run = self.run.at(self.run.time)
        completed_runs = self.completed()
        run_number_by_dir = {
            f"{run.output_dir}/{r.listing_export}": r.number
            for r in completed_runs
            if r.listing_export
        }
        lookup_rows = [
            (export_dir.rpartition("/")[2], run_number)
            for export_dir, run_number in run_number_by_dir.items()
        ]
        run_lookup = create_local_df(
            run.spark, lookup_rows, "export string, run int"
        ).hint("broadcast")
        lines = records.with_ad_keys(
            exports.read_exports(run.spark, run_number_by_dir)
        ).join(run_lookup, "export")
        exported = lines.select(*_RECORD_KEY, "line")
        quarantine_table = run.table(f"{SCHEDULE_JOB}/withheld_records")
        if not quarantine_table.version:
            return exported
        return exported.union(
            quarantine_table.read()
            .filter(f"run <= {len(completed_runs)}")
            .selectExpr(*_RECORD_KEY, "NULL")
        )

    def _complete(self, batch: IngestBatch) -> CompletedRun:
        run = batch.run
        label = f"{SCHEDULE_JOB}/{batch.number}"
        empty_result = dict.fromkeys(upkeep.COUNTERS, 0), []
        counters, export_dirs = (
            self._refresh(batch, label) if batch.has_news else empty_result
        )
        if not run.has_written("run_counters", label, self._notes):
            upkeep.record_counters(run, counters, label)
        versions = {
            table: run.table(table).number
            for table in ("listings", "metro_stations", "run_counters")
        }
        relative_dirs = (
            export_dir and export_dir.removeprefix(f"{run.output_dir}/")
            for export_dir in export_dirs
        )
        return CompletedRun(
            batch.number, run.time.isoformat(), versions, counters, *relative_dirs
        )

    def _refresh(
        self, batch: IngestBatch, label: str
    ) -> tuple[dict[str, int], list[str | None]]:
        """Update the tables and export the changes. Returns the counters and the station and listing export paths."""
        run = batch.run
        changes_table = run.table(f"{SCHEDULE_JOB}/changes")
        merged_stations, station_counters = steps.merged_stations(
            run, batch.read("station_responses")
        )
        stations_after = merged_stations.drop("action")
        stations_before = run.read("metro_stations")
        stations_changed = self._notes.once(
            f"stations_moved/{batch.number}",
            lambda: not stations_after.exceptAll(stations_before).isEmpty(),
        )
        if not run.has_written("listings", label, self._notes):
            upkeep.apply_refresh(
                run,
                changes_table,
                label,
                lambda: _collect_new_updates(batch, merged_stations, station_counters),
            )
        run.table("metro_stations").publish(stations_after, label)

        def finalize_export(quarantine_name: str, export: records.Export) -> str | None:
            if export.records.totals["withheld"]:
                rejected = export.withheld.selectExpr(f"{batch.number} AS run", "*")
                run.table(f"{SCHEDULE_JOB}/{quarantine_name}").append(rejected, label)
            return export.folder

        counters = {
            name: changes_table.version.counters[name] for name in upkeep.COUNTERS
        }
        # Files that contain only previously seen rows change nothing and must not re-export the stations.
        if (
            batch.number > 1
            and not stations_changed
            and not changes_table.version.counters["rows"]
        ):
            return counters, []
        return counters, run_concurrently(
            run.spark,
            lambda: finalize_export(
                "withheld_stations",
                records.export_stations(run, merged_stations, batch.number),
            ),
            lambda: finalize_export(
                "withheld_records",
                records.export_listings(run, changes_table.read(), batch.number),
            ),
        )


def _collect_new_updates(
    batch: IngestBatch, merged_stations: DataFrame, station_counters: dict[str, int]
) -> upkeep.RefreshInputs:
    run = batch.run
    ads, removed_ids, geocoder_responses = run_concurrently(
        run.spark,
        lambda: _aggregate_new_offers(batch),
        lambda: stage(
            find_newly_removed_ids(
                run, SCHEDULE_JOB, batch.number, batch.read_new("probe_attempts")
            )
        ),
        lambda: upsert_geocoder_responses(
            run.table(f"{SCHEDULE_JOB}/geocoder_answers"),
            batch.read_new("geocode_responses"),
        ),
    )
    return upkeep.RefreshInputs(
        ads,
        removed_ids,
        geocoder_responses,
        merged_stations,
        {"rows_loaded": ads.totals["loaded"], **station_counters},
    )


def _aggregate_new_offers(batch: IngestBatch) -> Sized:
    """Aggregate the currently eligible offers that no earlier run has ingested into their net changes."""
    state_store = CrawlStateStore(batch.run, SCHEDULE_JOB)
    page_attempts = batch.read_new("page_attempts")
    # Pages cannot be processed without their crawl's settings, so also advance crawls whose settings just landed.
    affected_crawl_ids = page_attempts.select("crawl_id").union(
        batch.read_new("crawls").select("crawl_id")
    )
    crawl_delta = state_store.advance(
        batch.number, page_attempts, batch.read("crawls"), affected_crawl_ids
    )
    new_offers_delta = crawl_delta.narrowed(crawl_delta.offers.frame.filter("NOT ever"))
    return stage(
        crawls.aggregate_crawl_offers(state_store.cleaned(new_offers_delta)),
        loaded=steps.ROWS_LOADED,
    )
