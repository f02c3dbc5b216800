"""Weekly maintenance of a shared listings table: ingest, deactivate, geocode, then compute metro distances.

A cycle contains complete crawls and sweeps, so each micro-batch simply runs the corresponding batch job on the
table's current version. Late-arriving rows are backfilled: the affected weeks are recomputed with and without
them, and only the diff is written. Pages from an unknown crawl cannot be assigned to a week and are deferred
until the crawl's settings have landed.
"""

from abc import abstractmethod
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from doorstep.functions.dates import utc_week
from doorstep.functions.sql import assign, create_empty_df, exprs, struct_of
from doorstep.incremental.answers import upsert_geocoder_responses
from doorstep.incremental.intake import IngestBatch, IngestBatchTracker
from doorstep.operators import geocoding, probes
from doorstep.plans import steps
from doorstep.plans.upkeep import RefreshInputs, apply_listing_updates
from doorstep.run import Run
from doorstep.scaling.joins import lookup, prefilter_by_keys
from doorstep.scaling.staging import measure, run_concurrently, stage
from doorstep.schemas import AD_KEY, AD_SORT_KEY, MAINTENANCE_COLUMNS, ddl
from doorstep.sources.files import HadoopFileSystem, MetadataStore
from doorstep.sources.layouts import LISTINGS
from doorstep.sources.versioned import PARTITION_COLUMN
from doorstep.streaming.job import StreamJob
from doorstep.streaming.replay import PartitionedFeed, get_landing_dir

_ANSWERS_TABLE = "geocode_cycle/answers"
_VALUE_COLUMNS = [name for name in MAINTENANCE_COLUMNS if name not in AD_KEY]


class CycleJob(StreamJob):
    """A streaming job that applies each micro-batch to the listings version written by the previous job."""

    output = "listings"

    @abstractmethod
    def update(self, run: Run, batch_df: DataFrame, label: str) -> None:
        """Run the batch job. `run` sees the current version of every table and takes its timestamp from the clock."""

    @abstractmethod
    def by_week(self, feed_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Add an `arrival` column to a subset of a feed: the Monday of each row's week in epoch days, or null."""

    def is_done(self, label: str) -> bool:
        return self.run.has_written(self.output, label, self.notes)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.update(self.run.at(self.clock()), batch_df, label)


class IngestCycle(CycleJob):
    name = "ingest_cycle"
    feeds = ("page_attempts",)

    def update(self, run: Run, batch_df: DataFrame, label: str) -> None:
        ads = stage(steps.crawled_ads(run, batch_df), loaded=steps.ROWS_LOADED)
        steps.upsert_listings(run, "ingest", ads, ads.totals["loaded"], label)

    def by_week(self, feed_df: DataFrame, rows: DataFrame) -> DataFrame:
        crawl_weeks = measure(
            self.run.read("crawls").selectExpr("crawl_id", _arrival_week("started_at"))
        )
        return lookup(rows, crawl_weeks, ["crawl_id"], ["page"])


class RetireCycle(CycleJob):
    name = "retire_cycle"
    feeds = ("probe_attempts",)

    def update(self, run: Run, batch_df: DataFrame, label: str) -> None:
        steps.deactivate_listings(
            run, stage(probes.find_gone_listings(batch_df)), label
        )

    def by_week(self, feed_df: DataFrame, rows: DataFrame) -> DataFrame:
        sweep_weeks = stage(
            feed_df.groupBy("sweep_id").agg(*exprs(_arrival_week("min(probed_at)")))
        )
        return lookup(rows, sweep_weeks, ["sweep_id"], ["source_id"], "inner")


class GeocodeCycle(CycleJob):
    """Stores the latest geocoder response per query, since a listing may arrive long after its matching response."""

    name = "geocode_cycle"
    feeds = ("geocode_responses",)

    def update(self, run: Run, batch_df: DataFrame, label: str) -> None:
        steps.locate_ads(
            run, upsert_geocoder_responses(run.table(_ANSWERS_TABLE), batch_df), label
        )

    def by_week(self, feed_df: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", _arrival_week("fetched_at"))


class WeeklyCycles:
    """Processes the stored feeds in one cycle per UTC week, using the following Monday as the run timestamp."""

    name = "weekly_cycles"

    def __init__(self, run: Run):
        self.run = run
        self.jobs = [
            job_class(run) for job_class in (IngestCycle, RetireCycle, GeocodeCycle)
        ]
        self.notes = MetadataStore(run.spark, f"{run.output_dir}/{self.name}/notes")

    def catch_up(self) -> DataFrame:
        """Resume any interrupted call, process new feed files, and return the listings."""
        self.run.adopt_listings()
        tracker = IngestBatchTracker(
            self.run, self.name, ["crawls", *(job.feeds[0] for job in self.jobs)]
        )
        for delivery in tracker.pending():
            feeds = run_concurrently(
                self.run.spark,
                *(partial(_split_by_week, job, delivery) for job in self.jobs),
            )
            weeks = sorted({week for feed in feeds for week in feed.arrivals})
            processed_weeks = self.notes.once(
                f"cycled/{delivery.number}",
                lambda: sorted(map(int, self.notes.names("starts"))),
            )
            late_weeks = [
                week
                for week in weeks
                if processed_weeks and week <= processed_weeks[-1]
            ]
            if late_weeks:
                self._revise(delivery, feeds, late_weeks, processed_weeks)
            for week in weeks[len(late_weeks) :]:
                self.notes.once(f"ends/{week}", partial(self._cycle, feeds, week))
            tracker.finish(delivery)
        return self.jobs[0].result()

    def _cycle(self, feeds: list[PartitionedFeed], week: int) -> None:
        run = self._after(week)
        self.notes.once(
            f"starts/{week}",
            lambda: {
                name: run.table(name).number for name in ("listings", _ANSWERS_TABLE)
            },
        )
        for feed in feeds:
            # Stored responses can match new listings, so geocoding runs even in a week with no new responses.
            feed.land(week, even_if_empty=isinstance(feed.job, GeocodeCycle))
            type(feed.job)(run).drain(get_landing_dir(feed.job))
        steps.fill_metro_distances(self._after(week))

    def _revise(
        self,
        delivery: IngestBatch,
        feeds: list[PartitionedFeed],
        late_weeks: list[int],
        processed_weeks: list[int],
    ) -> None:
        """Backfill an ingest batch's rows for `late_weeks` as if they had arrived on time."""
        for feed in feeds:
            for week in late_weeks:
                feed.land(week, landing_dir=f"{feed.job.folder}/late")
        # The version recorded at the start of a week does not include later backfills that began before that week.
        first_week, backfill_ranges = late_weeks[0], [
            self.notes.read(f"revised/{name}") for name in self.notes.names("revised")
        ]
        for start, end in sorted(backfill_ranges, reverse=True):
            first_week = start if start < first_week <= end else first_week
        self.notes.once(
            f"revised/{delivery.number}", lambda: [first_week, processed_weeks[-1]]
        )

        run = self.run.at(self.run.time)
        label = f"{self.name}/{delivery.number}"
        old_feed_dfs, new_feed_dfs = (
            [_landed(job, first_week, delivery.number - offset) for job in self.jobs]
            for offset in (1, 0)
        )
        if not run.has_written("listings", label, self.notes):
            start = self.notes.read(
                f"starts/{min(week for week in processed_weeks if week >= first_week)}"
            )
            upsert_geocoder_responses(run.table(_ANSWERS_TABLE), new_feed_dfs[-1])
            replay_tasks = (
                partial(self._outcome, *args, start)
                for args in ((run.trial(), old_feed_dfs), (run, new_feed_dfs))
            )
            _write_diff(run, *run_concurrently(run.spark, *replay_tasks), label)

    def _outcome(
        self,
        quarantine_run: Run,
        feed_dfs: list[DataFrame],
        start_versions: dict[str, int],
    ) -> DataFrame:
        """Replay the weekly cycles for `feed_dfs` on the tables at `start_versions` and return the resulting listings."""
        run, feed_dfs = self.run.at(self.run.time), [
            job.by_week(df, df) for job, df in zip(self.jobs, feed_dfs)
        ]
        listings = measure(
            run.table("listings")
            .read(start_versions["listings"])
            .selectExpr(*MAINTENANCE_COLUMNS)
        )
        prior_geocode_dfs = (
            [run.table(_ANSWERS_TABLE).read(start_versions[_ANSWERS_TABLE])]
            if start_versions[_ANSWERS_TABLE]
            else []
        )
        weeks_df = (
            reduce(DataFrame.union, (df.select("arrival") for df in feed_dfs))
            .dropna()
            .distinct()
        )
        for (week,) in sorted(weeks_df.collect()):
            page_attempts_df, probe_attempts_df, responses_df = (
                df.filter(f"arrival = {week}") for df in feed_dfs
            )
            new_geocodes_df = geocoding.parse_geocode_results(
                geocoding.get_latest_responses(responses_df)
            )
            inputs = RefreshInputs(
                stage(steps.crawled_ads(quarantine_run, page_attempts_df)),
                stage(probes.find_gone_listings(probe_attempts_df)),
                stage(
                    geocoding.get_latest_geocode_results(
                        reduce(
                            DataFrame.unionByName, prior_geocode_dfs, new_geocodes_df
                        )
                    )
                ),
                run.read("metro_stations"),
            )
            refreshed_df = apply_listing_updates(
                self._after(week), listings.frame, listings.rows, inputs
            )
            listings = stage(refreshed_df.selectExpr(*MAINTENANCE_COLUMNS))
            prior_geocode_dfs = [inputs.answers.frame]
        return listings.frame

    def _after(self, week: int) -> Run:
        return self.run.at(datetime.fromtimestamp(0, UTC) + timedelta(days=week + 7))


def _split_by_week(job: CycleJob, delivery: IngestBatch) -> PartitionedFeed:
    (feed,) = job.feeds
    return PartitionedFeed(
        job, delivery, feed, partial(job.by_week, delivery.read(feed))
    )


def _landed(job: CycleJob, first_week: int, last_batch_number: int) -> DataFrame:
    """Read a job's on-time and late rows from `first_week` onward, up to and including batch `last_batch_number`."""
    spark, (feed,), paths = job.run.spark, job.feeds, []
    for feed_dir in (f"{get_landing_dir(job)}/{feed}", f"{job.folder}/late/{feed}"):
        for name in HadoopFileSystem(spark, feed_dir).names(f"{feed_dir}/*"):
            batch_number, week = map(int, name.split("_"))
            if week >= first_week and batch_number <= last_batch_number:
                paths.append(f"{feed_dir}/{name}")
    schema = StructType.fromDDL(ddl(feed))
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _write_diff(run: Run, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
    """Update only the listing values that differ between `old_df` and `new_df`. Existing ids never change."""
    old_df = old_df.selectExpr(*AD_KEY, f"{struct_of(_VALUE_COLUMNS)} AS old")
    new_df = new_df.selectExpr(*AD_KEY, f"{struct_of(_VALUE_COLUMNS)} AS new")
    diff = stage(old_df.join(new_df, AD_SORT_KEY, "full").filter("NOT old <=> new"))
    table = run.table("listings")
    joined_df = diff.frame.join(
        LISTINGS.with_part(prefilter_by_keys(table.read(), diff, AD_SORT_KEY)),
        AD_SORT_KEY,
        "left",
    )
    update_exprs = {
        name: f"if(id IS NOT NULL AND new.{name} <=> old.{name}, {name}, new.{name})"
        for name in _VALUE_COLUMNS
    }
    update_exprs["id"] = "if(new IS NULL, NULL, coalesce(id, new.id))"
    update_exprs["updated_at"] = (
        "if(updated_at = old.updated_at, new.updated_at, greatest(updated_at, new.updated_at))"
    )
    # A backfill can move an ad's creation time earlier, so rewrite the partitions that currently hold the rows.
    changes = LISTINGS.stage(
        assign(joined_df, **update_exprs).selectExpr(
            *MAINTENANCE_COLUMNS, PARTITION_COLUMN
        )
    )
    LISTINGS.patch(table, changes, label, keep="id IS NOT NULL")


def _arrival_week(timestamp_expr: str) -> str:
    return f"unix_date({utc_week(timestamp_expr)}) AS arrival"
