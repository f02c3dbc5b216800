"""Jobs that upsert new ads into the listings table, publish snapshots, and report the changes from a load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import exprs
from doorstep.operators import changes, history, loading
from doorstep.plans.steps import (
    LOADED_COLUMNS,
    ROWS_LOADED,
    crawled_ads,
    upsert_listings,
)
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import run_concurrently, stage
from doorstep.schemas import AD_KEY
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.sources.layouts import REJECTED_SIGHTINGS
from doorstep.sources.snapshots import refresh_snapshot, with_month
from doorstep.sources.tables import read_table, read_tables


def ingest_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate landed pages, apply the pagination rules, clean the offers and upsert them into the listings.

    Writes and returns the next version of `listings`. Invalid offers are quarantined in `rejected_offers`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    ads = stage(crawled_ads(run, run.read("page_attempts")), loaded=ROWS_LOADED)
    upsert_listings(run, "ingest", ads, ads.totals["loaded"])
    return run.read("listings").selectExpr(*LOADED_COLUMNS)


def load_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert cleaned batches into the listings: insert new ads and update prices, status and address of existing ones.

    Writes and returns the next version of `listings`. Rows without an id are quarantined in `rejected_sightings`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    batches = run.read("load_batches")
    ads, rows_loaded = run_concurrently(
        spark,
        lambda: stage(loading.aggregate_sightings(batches)),
        lambda: _quarantine_missing_keys(run, batches),
    )
    upsert_listings(run, "load", ads, rows_loaded)
    return run.read("listings").selectExpr(*LOADED_COLUMNS)


def conform_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast batch rows to the target column types and flag rows that violate the listings schema."""
    conformed = loading.conform_sightings(read_table(spark, input_dir, "load_batches"))
    flag_columns = ["overflow", "too_long", "missing_key"]
    return conformed.selectExpr(
        *loading.ARRIVAL_ORDER, *AD_KEY, *loading.NUMERIC_COLUMN_TYPES, *flag_columns
    ).distinct()


def publish_listings_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `listings_snapshot`, partitioned by status and creation month, and summarize each written partition.

    The layout allows partition pruning, and rows within a partition are sorted by creation time. Republishing
    rewrites only the months whose listings have changed.
    """
    run = Run(spark, input_dir, output_dir)
    listings = run.read("listings")
    snapshot = run.table("listings_snapshot")
    if listings.isEmpty():
        published = with_month(listings)
    else:
        log_counters("snapshot", refresh_snapshot(snapshot, listings))
        published = snapshot.read()
    # Empty partition values are read back as null. Status is never null, so restore the empty string.
    return published.groupBy(*exprs("coalesce(status, '') AS status"), "month").agg(
        *exprs(
            "count(*) AS listings",
            "count(location) AS located",
            "sum(price_uzs_normalized) AS price_sum",
            "min(created_at) AS first_created_at",
            "max(updated_at) AS last_updated_at",
        )
    )


def listing_change_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `listing_changes`, a change feed of the effective changes from loading the batches."""
    run = Run(spark, input_dir, output_dir)
    run.table("listing_changes").publish(
        changes.listing_change_feed(run.read("listings"), run.read("load_batches"))
    )
    return run.table("listing_changes").read()


def listing_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `listing_history`, the versions of each ad's price and status with validity periods (SCD Type 2)."""
    run = Run(spark, input_dir, output_dir)
    run.table("listing_history").publish(
        history.listing_history(run.read("load_batches"))
    )
    return run.table("listing_history").read()


def currency_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ads left with the wrong currency because a load overwrites the price but not the currency."""
    return changes.currency_mismatches(
        *read_tables(spark, input_dir, "listings", "load_batches")
    )


def _quarantine_missing_keys(run: Run, batches: DataFrame) -> int:
    """Quarantine rows with a null `source_id` and return the distinct count of the remaining rows."""
    valid_count, missing_key_count = loading.count_sightings(batches)
    if missing_key_count:
        rejected = (
            batches.filter("source_id IS NULL")
            .distinct()
            .selectExpr("*", "'missing_key' AS reject_reason")
        )
        REJECTED_SIGHTINGS.upsert(run.table("rejected_sightings"), rejected)
    return valid_count
