"""Process probes, which check whether an offer still exists. Only a terminal 404 deactivates a listing."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.sql import assign, exprs, quote
from doorstep.operators.attempts import IS_TERMINAL_PROBE_ATTEMPT, IS_SUCCESS
from doorstep.operators.loading import update_listings
from doorstep.scaling.joins import lookup, join_with_prefilter
from doorstep.scaling.ranking import rank_globally
from doorstep.scaling.staging import Sized
from doorstep.settings import BOARD, Site

IS_GONE = "http_status = 404"


def is_active_on(site: Site) -> str:
    return f"source = {quote(site.source)} AND status = 'active'"


def active_listing_ids(listings: DataFrame, site: Site = BOARD) -> DataFrame:
    """Return the source ids of the site's active listings, which a sweep should probe."""
    return listings.filter(is_active_on(site)).selectExpr("source_id")


def resolve_probe_attempts(probe_attempts: DataFrame) -> DataFrame:
    """One row per (sweep_id, source_id) with its deciding attempt, or nulls if none decides."""
    aggregations = (
        f"min_by({name}, attempt) FILTER (WHERE {IS_TERMINAL_PROBE_ATTEMPT}) AS {name}"
        for name in ("attempt", "http_status", "probed_at")
    )
    return probe_attempts.groupBy("sweep_id", "source_id").agg(*exprs(*aggregations))


def find_gone_listings(probe_attempts: DataFrame) -> DataFrame:
    """Return the distinct ids that resolved to a 404 in any sweep, regardless of other sweeps' results."""
    return (
        resolve_probe_attempts(probe_attempts.filter(IS_TERMINAL_PROBE_ATTEMPT))
        .filter(IS_GONE)
        .selectExpr("source_id")
        .distinct()
    )


def summarize_probe_history(probe_attempts: DataFrame) -> DataFrame:
    """Aggregate per id: total `probes`, successful probes (`alive`), `last_alive_at`, and `gone` (null if inconclusive)."""
    return (
        resolve_probe_attempts(probe_attempts)
        .groupBy("source_id")
        .agg(
            *exprs(
                "count(*) AS probes",
                f"count_if({IS_SUCCESS}) AS alive",
                f"max(probed_at) FILTER (WHERE {IS_SUCCESS}) AS last_alive_at",
                f"any({IS_GONE}) AS gone",
            )
        )
    )


def deactivate_listings(
    listings: DataFrame, gone_ids: Sized, run_time: datetime, site: Site = BOARD
) -> DataFrame:
    """Mark the site's active listings in `gone_ids` as inactive, adding the `was_active` and `retired` flags."""
    gone_flags = gone_ids.narrowed(
        gone_ids.frame.selectExpr("source_id", "true AS retired")
    )
    joined = join_with_prefilter(
        listings,
        gone_flags,
        ["source_id"],
        lambda df: lookup(df, gone_flags, ["source_id"], spread_by=[]),
    )
    flagged = assign(
        joined,
        was_active=is_active_on(site),
        retired=f"(retired AND {is_active_on(site)}) IS TRUE",
    )
    return update_listings(flagged, "retired", run_time, status="'inactive'")


def probe_worklist(
    listings: DataFrame, probe_attempts: DataFrame, site: Site = BOARD
) -> DataFrame:
    """Rank the active ids not known to be gone, with the least recently confirmed alive first."""
    pending = (
        active_listing_ids(listings, site)
        .join(summarize_probe_history(probe_attempts), "source_id", "left")
        .filter("gone IS NOT TRUE")
    )
    probe_stats = pending.selectExpr(
        "source_id",
        "coalesce(probes, 0) AS probes",
        "coalesce(probes - alive, 0) AS unclear_probes",
        "last_alive_at",
    )
    return rank_globally(probe_stats, "last_alive_at", "source_id")
