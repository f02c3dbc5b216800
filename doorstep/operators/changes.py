"""Report the changes a load makes to stored listings and the inconsistencies it silently introduces."""

from pyspark.sql import DataFrame

from doorstep.functions.money import currency_code
from doorstep.functions.numbers import finite_or_null
from doorstep.functions.sql import exprs, quote, struct_of
from doorstep.functions.text import normalize_text
from doorstep.operators.geocoding import build_geocode_queries
from doorstep.operators.loading import (
    ARRIVAL_ORDER,
    OVERWRITE_COLUMNS,
    aggregate_sightings,
)
from doorstep.schemas import AD_KEY, AD_SORT_KEY
from doorstep.settings import BOARD, Site


def listing_change_feed(listings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Classify each ad in the load as an `insert`, an `update` (with its changed columns) or a `touch` (unchanged)."""
    new_values = {"address_raw": "coalesce(seen.address_raw, address_raw)"} | {
        name: f"seen.{name}" for name in OVERWRITE_COLUMNS
    }
    diff_exprs = ", ".join(
        f"if({value} <=> {name}, NULL, '{name}')" for name, value in new_values.items()
    )
    return (
        aggregate_sightings(sightings)
        .join(listings, AD_SORT_KEY, "left")
        .selectExpr(
            "*",
            f"if(id IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        )
        .selectExpr(
            *AD_KEY,
            "CASE WHEN id IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'touch' ELSE 'update' END AS change",
            "changed_columns",
            "price_original AS old_price",
            "seen.price_original AS new_price",
            "status AS old_status",
            "seen.status AS new_status",
        )
    )


def currency_mismatches(listings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return ads whose latest price is in a different currency from the one the merge retains."""
    arrival_key = struct_of(ARRIVAL_ORDER)
    incoming = (
        sightings.filter("source_id IS NOT NULL")
        .groupBy(*AD_SORT_KEY)
        .agg(
            *exprs(
                f"min_by(currency_original, {arrival_key}) AS first_currency",
                f"max_by(struct(currency_original AS currency, price_original AS price), {arrival_key}) AS latest",
            )
        )
    )
    joined = incoming.join(listings, AD_SORT_KEY, "left").selectExpr(
        *AD_KEY,
        "if(id IS NULL, first_currency, currency_original) AS kept_currency",
        "latest.currency AS latest_currency",
        f"{finite_or_null('latest.price')} AS latest_price",
        "id IS NOT NULL AS stored",
    )
    return joined.filter(
        f"latest_currency IS NOT NULL AND NOT ({currency_code('latest_currency')} <=> {currency_code('kept_currency')})"
    )


def requeue_moved_listings(
    listings: DataFrame, sightings: DataFrame, site: Site = BOARD
) -> DataFrame:
    """Build new queries for listings the geocoder has already processed but whose address changes in this load."""
    source_filter = f"source = {quote(site.source)}"
    latest_addresses = (
        sightings.filter(f"{source_filter} AND address_raw IS NOT NULL")
        .groupBy("source_id")
        .agg(*exprs(f"max_by(address_raw, {struct_of(ARRIVAL_ORDER)}) AS address_raw"))
    )
    processed = listings.filter(
        f"{source_filter} AND (location IS NOT NULL OR geocode_status = 'not_found')"
    )
    moved = (
        processed.selectExpr("id", "source_id", "title", "address_raw AS old_address")
        .join(latest_addresses, "source_id")
        .filter(
            f"{normalize_text('address_raw')} NOT IN ('', coalesce({normalize_text('old_address')}, ''))"
        )
    )
    return build_geocode_queries(moved).selectExpr(
        "id", "old_address", "address_raw AS new_address", "query_text"
    )
