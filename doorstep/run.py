"""Run context: the input and output locations and table access for a single job run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.ids import id_range_start
from doorstep.functions.sql import timestamp_literal
from doorstep.scaling.joins import prefilter_by_keys
from doorstep.scaling.staging import Sized
from doorstep.schemas import AD_SORT_KEY, FEEDS, LISTING_COLUMNS, TABLE_SCHEMAS
from doorstep.settings import DEFAULT_RUN_TIME, Site
from doorstep.sources.counters import Counters
from doorstep.sources.files import MetadataStore, new_scratch_folder
from doorstep.sources.layouts import LISTINGS, TableLayout
from doorstep.sources.tables import read_feed, read_table
from doorstep.sources.versioned import PARTITION_COLUMN, VersionedTable

log = logging.getLogger("doorstep")


class Run:
    """Context for a job run: its input directory, output directory, run time and crawled site.

    If no output directory is given, the run writes to a new one under `spark.checkpoint.dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        time: datetime = DEFAULT_RUN_TIME,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or new_scratch_folder(spark, "run")
        self.time = time
        self.site = Site.of(spark)
        self._tables: dict[str, VersionedTable] = {}
        self._reads_as: Run | None = None

    def at(self, time: datetime) -> "Run":
        """Return a new run at `time` on the same directories, which sees everything written to them so far."""
        return Run(self.spark, self.input_dir, self.output_dir, time)

    def trial(self) -> "Run":
        """Return a dry run that reads the same data as this run but writes to a new scratch directory."""
        dry_run = Run(self.spark, self.input_dir, time=self.time)
        dry_run._reads_as = self
        return dry_run

    def table(self, name: str) -> VersionedTable:
        """Return the named versioned table in the output directory."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.output_dir}/{name}")
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table from the output directory, falling back to the input directory if no job has written it.

        Feeds are read as the union of both directories.
        """
        if self._reads_as:
            return self._reads_as.read(name)
        if name in FEEDS:
            return read_feed(self.spark, name, self.input_dir, self.output_dir)
        if self.table(name).version:
            return self.table(name).read().selectExpr(*TABLE_SCHEMAS[name])
        return read_table(self.spark, self.input_dir, name)

    def has_written(self, name: str, label: str, metadata_store: MetadataStore) -> bool:
        """Check whether a labelled write was committed to a table with multiple writers. Call before each attempt.

        The first attempt records the table's current version, so only later versions are searched.
        """
        table = self.table(name)
        table.catch_up()
        start_version = metadata_store.once(f"{name}/{label}", lambda: table.number)
        return any(
            version.label == label for version in table.versions(after=start_version)
        )

    def adopt_listings(self) -> None:
        """Copy the listings from the input directory, unless they already exist in the output directory."""
        table = self.table("listings")
        table.catch_up()
        if not table.version:
            LISTINGS.publish(table, self.read("listings"))

    @property
    def stamped(self) -> str:
        """SQL predicate matching listings whose `updated_at` equals this run's time."""
        return f"updated_at = {timestamp_literal(self.time)}"

    def update_listings(
        self,
        job: str,
        update_fn: Callable[[DataFrame], DataFrame],
        counters: Counters,
        *,
        due: str | Sized = "true",
        changed: str | None = None,
        sets: Sequence[str] = LISTING_COLUMNS,
        label: str | None = None,
    ) -> Callable[[], DataFrame]:
        """Apply `update_fn` to the listings, write the result as the next version, and log the job's counters.

        The first write copies the full table to the output directory. Later writes are incremental: `update_fn`
        receives only the listings selected by `due` (a predicate or a batch of ads), and only partitions with rows
        matching `changed` are rewritten (by default, rows updated at this run's time). The change set holds only the
        key, the timestamps and the columns in `sets`. No job updates the large description column, so it is read
        only for the rewrite.
        Returns a function that lazily applies `update_fn` to all listings, for jobs that output every listing's result.
        """
        table = self.table("listings")
        listings_df = self.read("listings")
        update_all = cache(partial(update_fn, listings_df))
        if table.version:
            candidates_df = (
                prefilter_by_keys(listings_df, due, AD_SORT_KEY)
                if isinstance(due, Sized)
                else listings_df.filter(due)
            )
            patch_columns = sorted(
                {*AD_SORT_KEY, "created_at", "updated_at", *sets} - {"description"},
                key=LISTING_COLUMNS.index,
            )
            changes_df = (
                counters.watch(update_fn(candidates_df))
                .filter(changed or self.stamped)
                .selectExpr(*patch_columns)
            )
            LISTINGS.patch(table, LISTINGS.stage(changes_df), label, counters=counters)
        else:
            updated_df = counters.watch(LISTINGS.arranged(update_all())).selectExpr(
                *LISTING_COLUMNS, PARTITION_COLUMN
            )
            table.publish(
                updated_df, label, counters=counters, partition_by=[PARTITION_COLUMN]
            )
        log_counters(job, table.version.counters)
        return update_all

    def add_to_feed(
        self, name: str, rows: DataFrame, batch_ids: DataFrame
    ) -> DataFrame:
        """Overwrite a feed's job-written rows with `rows`, for the batches in the single-column `batch_ids`.

        Landed input rows and other batches are unchanged. Returns `rows` as read back from the feed.
        """
        table = self.table(name)
        rows = rows.selectExpr(*TABLE_SCHEMAS[name])
        layout = TableLayout(batch_ids.columns, [id_range_start(*batch_ids.columns)])
        if not table.version:
            layout.publish(table, rows)
            return table.read()
        staged_ids = layout.stage(batch_ids)
        layout.replace(table, staged_ids, rows)
        return table.read(parts=set(staged_ids.totals["parts"])).join(
            staged_ids.hinted, batch_ids.columns, "left_semi"
        )


def log_counters(job: str, counters: Mapping[str, object]) -> None:
    """Log a job's counters. Handlers can also read them from the log record's `job` and `figures` attributes."""
    message = ", ".join(f"{name}={value}" for name, value in counters.items())
    log.info("%s: %s", job, message, extra={"job": job, "figures": dict(counters)})
