"""Restartable end-to-end refresh: ingest, retire removed ads, geocode, refresh stations and compute distances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import upkeep
from doorstep.plans.schedule import Schedule
from doorstep.run import Run
from doorstep.schemas import AD_KEY, FLAT_LISTING_COLUMNS
from doorstep.settings import DEFAULT_RUN_TIME


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh the listings and stations from all landed feeds, and record the counters in `run_counters`.

    The four updates are computed on narrow rows, persisted for `export_listing_changes` and merged atomically, so
    readers never see partially refreshed listings. A rerun with the same run time and feeds skips the
    tables that are already complete.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    label = upkeep.Refresh.of(run).label
    listings_table = run.table("listings")
    if not listings_table.has(label):
        changes_table = run.table(upkeep.REFRESH_CHANGES_TABLE)
        upkeep.apply_refresh(
            run, changes_table, label, lambda: upkeep.build_refresh_inputs(run, label)
        )
    upkeep.record_counters(run, listings_table.version.counters, label)
    return listings_table.read().selectExpr(
        *AD_KEY, *(column for column in FLAT_LISTING_COLUMNS if column not in AD_KEY)
    )


def scheduled_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh incrementally from the files landed since the last call, and export all changes for the database.

    Unfinished crawls are resumed, and no offer or 404 is applied twice. Each call on an output directory is one
    numbered run, with its own listings version, counters and directories under `exports`. Returns the listing
    records of all runs so far, read from their exports. Records that the database would reject have a null `line`.
    """
    schedule = Schedule(Run(spark, input_dir, output_dir, run_time))
    schedule.advance()
    return schedule.listing_records()


def run_summary(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the counters that a full refresh would report, without writing the listings."""
    run = Run(spark, input_dir, time=run_time)
    refresh_inputs = upkeep.build_refresh_inputs(run)
    counter_exprs = (
        f"{sql} AS {name}" for name, sql in upkeep.LISTING_COUNTERS.items()
    )
    listing_counts = (
        upkeep.refresh_affected_listings(run, refresh_inputs)
        .selectExpr(*counter_exprs)
        .first()
    )
    return upkeep.build_counter_rows(
        run, refresh_inputs.counters | listing_counts.asDict()
    )
