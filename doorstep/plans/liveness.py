"""Jobs that detect and deactivate listings whose offer has been removed from the site."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import probes
from doorstep.plans.steps import RETIRED_COLUMNS, deactivate_listings
from doorstep.run import Run
from doorstep.scaling.staging import stage
from doorstep.settings import DEFAULT_RUN_TIME, Site
from doorstep.sources.tables import read_table, read_tables


def retire_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deactivate active listings whose offer returns HTTP 404. Other errors never deactivate a listing.

    Writes the next version of `listings`, unless no removed offers were found.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    listings = run.read("listings")
    removed_ids = stage(probes.find_gone_listings(run.read("probe_attempts")))
    deactivate_listings(run, removed_ids)
    return probes.deactivate_listings(
        listings, removed_ids, run.time, run.site
    ).selectExpr(*RETIRED_COLUMNS)


def active_listing_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the site's active listing ids, which a full probe sweep must check."""
    return probes.active_listing_ids(
        read_table(spark, input_dir, "listings"), Site.of(spark)
    )


def find_gone_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ids that any probe sweep reported as removed, whether or not they exist in `listings`."""
    return probes.find_gone_listings(read_table(spark, input_dir, "probe_attempts"))


def probe_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the active listings to probe next, least recently seen first."""
    return probes.probe_worklist(
        *read_tables(spark, input_dir, "listings", "probe_attempts"), Site.of(spark)
    )
