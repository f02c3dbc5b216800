"""Compute the stop page of each crawl and filter its offers to the pages before it.

A crawler reads pages 1, 2, ... and stops before the first page that fails, contains an invalid offer or
has no new id. This sequential logic is expressed as three aggregations, so it tolerates skewed crawl sizes.
"""

from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs, struct_of
from doorstep.operators.cleaning import CLEAN_COLUMNS
from doorstep.operators.loading import aggregate_sightings
from doorstep.operators.offers import POSITION_COLUMNS
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import Sized, stage

CRAWL_SETTING_COLUMNS = ["property_type", "default_status", "usd_to_uzs_rate"]


def stop_pages(offers: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return `crawls` with the first excluded page of each crawl as `stop_page` and `lenient_stop_page`.

    Lenient mode skips an invalid offer instead of stopping at it. A page is `fresh` if it contains the
    first occurrence of some id; failed, empty and missing pages never do. The first non-fresh page
    is either page 1 or follows a fresh page, so only those pages need to be checked.
    """
    # Rejected offers have a null id, so the null group gives the first page with an invalid offer.
    first_pages = (
        offers.filter("page >= 1 AND pos IS NOT NULL")
        .groupBy("crawl_id", "offer_id")
        .agg(*exprs("min(page) AS debut"))
    )
    page_flags = (
        first_pages.selectExpr("*", "explode(array(1L, debut, debut + 1L)) AS page")
        .groupBy("crawl_id", "page")
        .agg(
            *exprs(
                "any(page = debut AND offer_id IS NOT NULL) AS fresh",
                "any(page = debut AND offer_id IS NULL) AS spoiled",
            )
        )
    )
    stop_candidates = page_flags.groupBy("crawl_id").agg(
        *exprs(
            "min(page) FILTER (WHERE NOT fresh) AS first_stale",
            "min(page) FILTER (WHERE spoiled) AS first_spoiled",
        )
    )
    lenient_stop = "least(coalesce(first_stale, 1), greatest(max_pages + 1L, 1))"
    return crawls.join(stop_candidates, "crawl_id", "left").selectExpr(
        *crawls.columns,
        f"least({lenient_stop}, first_spoiled) AS stop_page",
        f"{lenient_stop} AS lenient_stop_page",
    )


def with_stop_pages(offers: DataFrame, crawls: DataFrame) -> DataFrame:
    """Add crawl settings and stop pages to offers, dropping those of unknown crawls. Scans `offers` twice."""
    return join_crawls(
        offers,
        stage(
            stop_pages(
                offers,
                crawls.selectExpr("crawl_id", "max_pages", *CRAWL_SETTING_COLUMNS),
            )
        ),
    )


def join_crawls(offers: DataFrame, crawls: Sized) -> DataFrame:
    """Inner join offers to their crawls on `crawl_id`."""
    return lookup(offers, crawls, ["crawl_id"], ["offer_id", "pos"], "inner")


def truncate_crawls(offers: DataFrame, lenient: bool = False) -> DataFrame:
    """Return the valid offers on the pages before each crawl's stop page."""
    return offers.filter(
        f"offer_id IS NOT NULL AND page >= 1 AND page < {'lenient_stop_page' if lenient else 'stop_page'}"
    )


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate offers within each crawl, keeping the first occurrence."""
    value_columns = [
        column for column in offers.columns if column not in ("crawl_id", "offer_id")
    ]
    first_row = f"min_by({struct_of(value_columns)}, struct(page, pos)) AS first"
    return (
        offers.groupBy("crawl_id", "offer_id")
        .agg(*exprs(first_row))
        .selectExpr("crawl_id", "offer_id", "first.*")
    )


def aggregate_crawl_offers(cleaned_offers: DataFrame) -> DataFrame:
    """Aggregate the cleaned offers on kept pages into one row per ad, applying crawls in `crawl_id` order."""
    return aggregate_sightings(
        dedupe_offers(
            cleaned_offers.selectExpr(*POSITION_COLUMNS, "offer_id", *CLEAN_COLUMNS)
        ),
        ["crawl_id"],
    )


def crawl_stop_report(offers: DataFrame, crawls: DataFrame) -> DataFrame:
    """Report each crawl's stop page, stop reason, offer counts and number of fetched but unused pages.

    `offers` must be validated, with one row with a null `pos` for each unusable page.
    """
    staged_offers = stage(
        offers.selectExpr("crawl_id", "page", "outcome", "pos", "offer_id")
    ).frame
    is_kept_page = "page >= 1 AND page < stop_page"
    totals = (
        with_stop_pages(staged_offers, crawls)
        .groupBy("crawl_id", "max_pages", "stop_page")
        .agg(
            *exprs(
                f"count(DISTINCT if({is_kept_page}, offer_id, NULL)) AS offers_kept",
                f"count_if({is_kept_page}) AS offers_seen",
                "count_if(coalesce(pos, 0) = 0) AS pages_logged",
                "max(if(page = stop_page, outcome, NULL)) AS outcome",
                "any(page = stop_page AND offer_id IS NULL) AS spoiled",
            )
        )
    )
    stop_reason = """CASE
        WHEN stop_page > max_pages THEN 'max_pages'
        WHEN outcome IS NULL THEN 'missing'
        WHEN outcome != 'ok' THEN outcome
        WHEN spoiled THEN 'invalid_offer'
        ELSE 'no_new_ids'
    END"""
    return totals.selectExpr(
        "crawl_id",
        f"{stop_reason} AS stop_reason",
        "cast(if(stop_page <= max_pages, stop_page, NULL) AS int) AS stop_page",
        "stop_page - 1 AS pages_kept",
        "offers_kept",
        "offers_seen - offers_kept AS repeats_dropped",
        "pages_logged - (stop_page - 1) AS pages_unused",
    )
