"""Resolve the page request log into parsed pages and explode them into raw offers."""

from pyspark.sql import DataFrame

from doorstep.functions.dates import utc_day
from doorstep.functions.sql import exprs
from doorstep.functions.variants import (
    DOCUMENT_PATH,
    fields,
    is_valid_json,
    is_object,
    json_type,
    get_variant_field,
    parse_envelope,
)
from doorstep.operators.attempts import IS_TERMINAL_PAGE_ATTEMPT, IS_SUCCESS
from doorstep.scaling.skew import repartition_small_scan
from doorstep.scaling.staging import stage


def select_terminal_attempts(page_attempts: DataFrame) -> DataFrame:
    """Return the first terminal attempt for each logged (crawl_id, page), or nulls if there is none."""
    column_exprs = {
        "attempt": "attempt",
        "http_status": "http_status",
        "fetched_at": "fetched_at",
        "body": f"if({IS_SUCCESS}, body, NULL)",
    }
    aggregations = (
        f"min_by({expr}, attempt) FILTER (WHERE {IS_TERMINAL_PAGE_ATTEMPT}) AS {name}"
        for name, expr in column_exprs.items()
    )
    return page_attempts.groupBy("crawl_id", "page").agg(*exprs(*aggregations))


def parse_pages(terminal_attempts: DataFrame) -> DataFrame:
    """Replace each page's body with its `outcome` and its array of offers, `data`.

    The outcome is `exhausted` (no terminal attempt), `refused` (not 2xx), `malformed` (not valid page
    JSON), `empty` or `ok`. Each body is parsed once, and a malformed body never fails the job.
    """
    passthrough_columns = [
        column for column in terminal_attempts.columns if column != "body"
    ]
    data_path = f"{DOCUMENT_PATH}.data"
    outcome = f"""CASE
        WHEN attempt IS NULL THEN 'exhausted'
        WHEN NOT ({IS_SUCCESS}) THEN 'refused'
        WHEN root IS NULL OR NOT {is_valid_json("envelope", "body")}
            OR (data IS NULL AND {get_variant_field("envelope", data_path)} IS NOT NULL)
            OR (root.metadata IS NOT NULL AND NOT {is_object("root.metadata")}) THEN 'malformed'
        WHEN data IS NULL OR size(data) = 0 THEN 'empty'
        ELSE 'ok'
    END"""
    return (
        terminal_attempts.selectExpr("*", f"{parse_envelope('body')} AS envelope")
        .selectExpr(
            "*",
            f"{get_variant_field('envelope', DOCUMENT_PATH, fields('metadata'))} AS root",
            f"{get_variant_field('envelope', data_path, 'array<variant>')} AS data",
        )
        .selectExpr(*passthrough_columns, f"{outcome} AS outcome", "data")
    )


def resolve_page_attempts(
    page_attempts: DataFrame, crawls: DataFrame | None = None
) -> DataFrame:
    """Return one parsed page per logged (crawl_id, page). If `crawls` is given, parse only pages 1 to `max_pages`."""
    terminal_attempts = select_terminal_attempts(
        repartition_small_scan(page_attempts, "crawl_id", "page")
    )
    if crawls is not None:
        with_max_pages = terminal_attempts.join(
            crawls.select("crawl_id", "max_pages"), "crawl_id"
        )
        terminal_attempts = with_max_pages.filter("page BETWEEN 1 AND max_pages").drop(
            "max_pages"
        )
    return parse_pages(terminal_attempts)


def scan_offer_pages(pages: DataFrame, keep_bad_pages: bool = False) -> DataFrame:
    """Explode each `ok` page into one row per offer, with its zero-based `pos` and its JSON as `offer`.

    With `keep_bad_pages`, pages with any other outcome are kept as a single row with a null `pos`.
    """
    explode_fn = "posexplode_outer" if keep_bad_pages else "posexplode"
    return pages.selectExpr(
        "*", f"{explode_fn}(if(outcome = 'ok', data, NULL)) AS (pos, offer)"
    ).drop("data")


def offer_schema_drift(offers: DataFrame) -> DataFrame:
    """Count offers by top-level field and JSON type, with the first and last day each combination was seen."""
    entries = offers.selectExpr(
        "fetched_at",
        "posexplode_outer(try_cast(offer AS map<string, variant>)) AS (place, field, value)",
        "offer",
    )
    # For the total, count each object once: under its first field, or under a null field if it is empty.
    profile = stage(
        entries.groupBy("field", *exprs(f"{json_type('value')} AS json_type")).agg(
            *exprs(
                "count(*) AS offers",
                f"count_if(coalesce(place = 0, {is_object('offer')})) AS objects",
                f"{utc_day('min(fetched_at)')} AS first_day",
                f"{utc_day('max(fetched_at)')} AS last_day",
            )
        ),
        objects="coalesce(sum(objects), 0)",
    )
    share = f"try_divide(offers, {profile.totals['objects']}L) AS share"
    return profile.frame.filter("field IS NOT NULL").selectExpr(
        "field", "json_type", "offers", share, "first_day", "last_day"
    )
