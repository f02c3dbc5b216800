"""Build geocoder queries, validate the responses and apply the accepted results to listings."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from doorstep.functions import places
from doorstep.functions.sql import (
    assign,
    case_when,
    pushdown_barrier,
    double,
    exprs,
    quote,
)
from doorstep.functions.text import null_if_empty, trim_whitespace
from doorstep.functions.variants import (
    DOCUMENT_PATH,
    as_number,
    as_string,
    fields,
    is_valid_json,
    get_variant_field,
    parse_envelope,
)
from doorstep.operators.attempts import IS_SUCCESS
from doorstep.operators.loading import update_listings
from doorstep.operators.probes import is_active_on
from doorstep.scaling.joins import lookup, join_with_prefilter
from doorstep.scaling.ranking import rank_globally
from doorstep.scaling.staging import Sized
from doorstep.settings import BOARD, Site

COUNTRY_CODE = "uz"
MIN_IMPORTANCE = 0.05

# Address fields of a hit that may hold the district, most specific first.
DISTRICT_FIELDS = ("city_district", "suburb", "borough", "county", "town", "city")

GEOCODE_UPDATE_COLUMNS = [
    "location",
    "district",
    "nearest_metro_meters",
    "geocode_status",
]

# True for listings that need no further geocoding.
IS_GEOCODE_RESOLVED = "(location IS NOT NULL OR geocode_status <=> 'not_found')"

_HIT_SCHEMA = fields(
    "lon",
    "lat",
    "importance",
    "display_name",
    address=fields("country_code", *DISTRICT_FIELDS),
)


def needs_geocoding(site: Site = BOARD) -> str:
    return f"{is_active_on(site)} AND location IS NULL AND NOT (geocode_status <=> 'not_found')"


def geocode_candidates(listings: DataFrame, site: Site = BOARD) -> DataFrame:
    """Return the site's active listings that have no location and are not marked `not_found`."""
    return listings.filter(needs_geocoding(site))


def detect_cities(
    df: DataFrame,
    address: str = "address_raw",
    title: str = "title",
    cities: Mapping[str, Sequence[str]] = places.CITY_ALIASES,
    default: str = places.DEFAULT_CITY,
) -> DataFrame:
    """Add `city` and `city_origin`, which records whether it came from the `address`, `title` or `default`."""
    with_address_city = assign(
        assign(df, _text=f"lower({address})"),
        _by_address=places.detect_city("_text", cities),
    )
    with_title_text = assign(
        with_address_city, _text=f"if(_by_address IS NULL, lower({title}), NULL)"
    )
    return assign(
        assign(with_title_text, _by_title=places.detect_city("_text", cities)),
        city=f"coalesce(_by_address, _by_title, {quote(default)})",
        city_origin=case_when(
            {
                "_by_address IS NOT NULL": "'address'",
                "_by_title IS NOT NULL": "'title'",
            },
            "'default'",
        ),
    ).drop("_text", "_by_address", "_by_title")


def build_geocode_queries(
    df: DataFrame, address: str = "address_raw", title: str = "title"
) -> DataFrame:
    """Add `city` and `query_text`: the address, or else the title, with city and country appended if missing.

    Whitespace-only text yields a null query.
    """
    base_text = null_if_empty(
        trim_whitespace(f"coalesce({null_if_empty(address)}, {title})")
    )
    with_base_text = assign(
        assign(detect_cities(df, address, title), _base=base_text),
        _lowered="lower(_base)",
    )
    query = f"""concat(
        _base,
        if(contains(_lowered, lower(city)), '', concat(', ', city)),
        if({places.contains_any("_lowered", places.COUNTRY_ALIASES)}, '', {quote(", " + places.COUNTRY)}))"""
    return with_base_text.selectExpr(
        "*", pushdown_barrier(f"{query} AS query_text")
    ).drop("_base", "_lowered", "city_origin")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each query."""
    latest = "max_by(struct(lookup_id, http_status, body), lookup_id) AS latest"
    return (
        responses.groupBy("query_text")
        .agg(*exprs(latest))
        .selectExpr("query_text", "latest.*")
    )


def scan_geocode_hits(responses: DataFrame) -> DataFrame:
    """Replace each response body with the typed fields of its first hit. Later hits are ignored.

    `parsed`, `has_hit` and `has_address` indicate how much of the body matched the expected schema.
    """
    passthrough_columns = [column for column in responses.columns if column != "body"]
    is_parsed = is_valid_json("envelope", "body")
    first_hit = f"if({is_parsed}, {get_variant_field('envelope', DOCUMENT_PATH + '[0]', _HIT_SCHEMA)}, NULL)"
    with_envelope = assign(responses, envelope=parse_envelope("body"))
    hits = with_envelope.selectExpr(
        *passthrough_columns,
        pushdown_barrier(f"{is_parsed} AS parsed", f"{first_hit} AS hit"),
    )
    return hits.selectExpr(
        *passthrough_columns,
        "parsed",
        "hit IS NOT NULL AS has_hit",
        "hit.address IS NOT NULL AS has_address",
        *(
            f"{as_number(f'hit.{name}')} AS {name}"
            for name in ("lon", "lat", "importance")
        ),
        f"{as_string('hit.display_name')} AS display_name",
        f"{as_string('hit.address.country_code')} AS country_code",
        f"{_extract_district('hit.address')} AS district",
    )


def match_address_tokens(df: DataFrame, left: str, right: str) -> DataFrame:
    """Tokenize two addresses into `left_tokens` and `right_tokens`, and add their sorted `shared_tokens`."""
    tokenized = assign(
        df,
        left_tokens=places.tokenize_address(left),
        right_tokens=places.tokenize_address(right),
    )
    return assign(
        tokenized,
        shared_tokens="sort_array(array_intersect(left_tokens, right_tokens))",
    )


def judge_geocode_hits(
    hits: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Set `verdict` to `accepted` or the first failed check. Rejected hits get null coordinates and district."""
    validated = hits.selectExpr(
        "*", pushdown_barrier(f"{_hit_verdict(double(min_importance))} AS verdict")
    )
    location_exprs = (
        f"if(verdict = 'accepted', {name}, NULL) AS {name}"
        for name in ("lon", "lat", "district")
    )
    return validated.selectExpr("query_text", "lookup_id", "verdict", *location_exprs)


def parse_geocode_results(responses: DataFrame) -> DataFrame:
    """Parse and validate each response into a (query_text, lookup_id, outcome, found) row."""
    return judge_geocode_hits(scan_geocode_hits(responses)).selectExpr(
        "query_text",
        "lookup_id",
        "CASE verdict WHEN 'accepted' THEN 'geocoded' WHEN 'failed' THEN 'pending' ELSE 'not_found' END AS outcome",
        "struct(struct(lon, lat) AS location, district) AS found",
    )


def get_latest_geocode_results(answers: DataFrame) -> DataFrame:
    """Return the `parse_geocode_results` row with the highest lookup id per query. Supports streaming input."""
    latest = "max_by(struct(lookup_id, outcome, found), lookup_id) AS newest"
    return (
        answers.groupBy("query_text")
        .agg(*exprs(latest))
        .selectExpr("query_text", "newest.*")
    )


def geocode_listings(
    listings: DataFrame,
    answers: Sized,
    run_time: datetime,
    site: Site = BOARD,
    rows: int | None = None,
) -> DataFrame:
    """Apply the output of `parse_geocode_results` and return all listings with an `outcome`.

    The outcome is `geocoded`, `not_found`, `pending` (no usable response yet, so it is retried) or
    `skipped` (not a candidate). A failed request therefore delays only its own listings. Passing `rows`,
    an upper bound on the number of listings, avoids an extra scan.
    """
    is_candidate = needs_geocoding(site)
    with_queries = build_geocode_queries(
        listings,
        f"if({is_candidate}, address_raw, NULL)",
        f"if({is_candidate}, title, NULL)",
    )
    join_results = partial(
        lookup, table=answers, keys=["query_text"], spread_by=["id"], rows=rows
    )
    with_results = join_with_prefilter(
        with_queries, answers, ["query_text"], join_results
    )
    outcome = f"""CASE
        WHEN NOT ({is_candidate}) THEN 'skipped'
        WHEN query_text IS NULL THEN 'not_found'
        ELSE coalesce(outcome, 'pending')
    END"""
    return apply_geocode_results(assign(with_results, outcome=outcome), run_time).drop(
        "city", "query_text", "lookup_id"
    )


def apply_geocode_results(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Update each listing from its `outcome` and `found` columns, then drop `found`."""
    return mark_geocode_misses(apply_geocodes(listings, run_time), run_time).drop(
        "found"
    )


def apply_geocodes(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Set the location and district of geocoded listings. The metro distance is cleared so it is recomputed."""
    return update_listings(
        listings,
        "outcome = 'geocoded'",
        run_time,
        location="found.location",
        district="coalesce(found.district, district)",
        nearest_metro_meters="NULL",
        geocode_status="'geocoded'",
    )


def mark_geocode_misses(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Mark geocoder misses that have no location as `not_found`, so they are not retried."""
    return update_listings(
        listings,
        "outcome = 'not_found' AND location IS NULL",
        run_time,
        geocode_status="'not_found'",
    )


def geocode_backlog(
    listings: DataFrame, responses: DataFrame, site: Site = BOARD
) -> DataFrame:
    """Return the queries that still need a usable response, ranked by pending listing count, descending."""
    lookup_counts = responses.groupBy("query_text").agg(
        *exprs("count(DISTINCT lookup_id) AS lookups")
    )
    successful_responses = scan_geocode_hits(get_latest_responses(responses)).filter(
        f"{IS_SUCCESS} AND parsed"
    )
    backlog = (
        _aggregate_pending_queries(listings, site)
        .filter("query_text IS NOT NULL")
        .join(successful_responses, "query_text", "left_anti")
        .join(lookup_counts, "query_text", "left")
    )
    with_counts = assign(backlog, lookups="coalesce(lookups, 0)")
    return rank_globally(
        with_counts, desc("waiting"), "oldest_created_at", "query_text"
    )


def geocode_threshold_sweep(
    listings: DataFrame,
    responses: DataFrame,
    percents: Sequence[int] = (0, 2, 5, 10, 20, 40),
    site: Site = BOARD,
) -> DataFrame:
    """Count candidate listings by outcome for each minimum importance threshold, in a single pass."""
    verdicts = scan_geocode_hits(get_latest_responses(responses)).selectExpr(
        "query_text", "importance", f"{_hit_verdict('NULL')} AS verdict"
    )

    def count_listings_where(condition: str) -> str:
        return f"coalesce(sum(waiting) FILTER (WHERE {condition}), 0)"

    def build_threshold_struct(percent: int) -> str:
        is_accepted = f"verdict = 'accepted' AND (importance < {double(percent / 100)}) IS NOT TRUE"
        return f"struct({percent} AS threshold_percent, {count_listings_where(is_accepted)} AS geocoded)"

    is_pending = "query_text IS NOT NULL AND coalesce(verdict, 'failed') = 'failed'"
    totals = (
        _aggregate_pending_queries(listings, site)
        .join(verdicts, "query_text", "left")
        .selectExpr(
            f"array({', '.join(map(build_threshold_struct, percents))}) AS thresholds",
            f"{count_listings_where('true')} AS candidates",
            f"{count_listings_where(is_pending)} AS pending",
        )
    )
    return totals.selectExpr("*", "inline(thresholds)").selectExpr(
        "threshold_percent",
        "geocoded",
        "candidates - pending - geocoded AS not_found",
        "pending",
    )


def _aggregate_pending_queries(listings: DataFrame, site: Site) -> DataFrame:
    queries = build_geocode_queries(geocode_candidates(listings, site))
    return queries.groupBy("query_text").agg(
        *exprs("count(*) AS waiting", "min(created_at) AS oldest_created_at")
    )


def _hit_verdict(min_importance: str) -> str:
    """Build the SQL expression that validates a hit. A null country or importance passes; a null name fails."""
    has_overlap = f"arrays_overlap({places.tokenize_address('query_text')}, {places.tokenize_address('display_name')})"
    return f"""CASE
        WHEN ({IS_SUCCESS} AND parsed) IS NOT TRUE THEN 'failed'
        WHEN NOT has_hit THEN 'no_hit'
        WHEN NOT has_address THEN 'no_address'
        WHEN lower(country_code) != {quote(COUNTRY_CODE)} THEN 'country'
        WHEN importance < {min_importance} THEN 'importance'
        WHEN {has_overlap} IS NOT TRUE THEN 'no_overlap'
        WHEN lon IS NULL OR lat IS NULL THEN 'coordinates'
        ELSE 'accepted'
    END"""


def _extract_district(address: str) -> str:
    names = ", ".join(
        trim_whitespace(as_string(f"{address}.{field}")) for field in DISTRICT_FIELDS
    )
    return f"get(filter(array({names}), name -> name != ''), 0)"
