"""Validate raw offers and normalize their varying JSON schemas into typed columns."""

from pyspark.sql import DataFrame

from doorstep.functions.money import PRICE_ATTRIBUTE
from doorstep.functions.sql import assign, pushdown_barrier, quote
from doorstep.functions.variants import (
    as_amount,
    as_string,
    as_bigint,
    to_display_text,
    fields,
    is_list,
    is_missing,
    get_variant_field,
    unwrap_label_or_value,
)
from doorstep.settings import BOARD, Site

# Composite key that identifies an offer in the page log.
POSITION_COLUMNS = ["crawl_id", "page", "pos"]

REJECTED_COLUMNS = ["crawl_id", "page", "attempt", "pos", "reject_reason", "offer_json"]

_PARAMS_SCHEMA = f"array<{fields('name', 'key', 'value')}>"
_OFFER_SCHEMA = fields(
    "id",
    "sku",
    "url",
    "full_url",
    "relative_url",
    "title",
    "price",
    params=_PARAMS_SCHEMA,
)
_PRICE_SCHEMA = fields("arrange", "value", "amount", "price", "currency")


def validate_offers(offers: DataFrame, site: Site = BOARD) -> DataFrame:
    """Extract `offer_id`, `url` and `title` from each `offer`, or set `reject_reason` if it is invalid.

    The reason is the first check that fails: `shape`, `id`, `url`, `title`, `price` or `params`.
    Rejected offers keep their JSON as `offer_json` for the quarantine. The price and the attributes
    are left raw for `normalize_offer_prices` and `flatten_offer_params`.
    """
    passthrough_columns = [column for column in offers.columns if column != "offer"]
    extracted = _extract_raw_price(
        offers.selectExpr("*", f"try_cast(offer AS {_OFFER_SCHEMA}) AS o")
    ).selectExpr(
        "*",
        f"{as_bigint('coalesce(o.id, o.sku)')} AS found_id",
        f"{_resolve_url(site)} AS found_url",
        f"{as_string('o.title')} AS found_title",
        f"transform(o.params, p -> struct({as_string('coalesce(p.name, p.key)')} AS name, p.value AS value)) AS named",
    )
    reject_reason = f"""CASE
        WHEN offer IS NULL THEN NULL
        WHEN o IS NULL THEN 'shape'
        WHEN found_id IS NULL THEN 'id'
        WHEN found_url IS NULL THEN 'url'
        WHEN found_title IS NULL THEN 'title'
        WHEN {is_list("o.price")} OR schema_of_variant(raw_price.currency) NOT IN ('STRING', 'VOID') THEN 'price'
        WHEN coalesce(exists(named, p -> p.name IS NULL), {get_variant_field("offer", "$.params")} IS NOT NULL) THEN 'params'
    END"""
    validated = extracted.selectExpr(
        "*", pushdown_barrier(f"{reject_reason} AS reject_reason")
    )
    return validated.selectExpr(
        *passthrough_columns,
        "if(reject_reason IS NULL, found_id, NULL) AS offer_id",
        "if(reject_reason IS NULL, found_url, NULL) AS url",
        "if(reject_reason IS NULL, found_title, NULL) AS title",
        "reject_reason",
        "if(reject_reason IS NULL, NULL, to_json(offer)) AS offer_json",
        "raw_price AS price",
        "coalesce(named, array()) AS params",
    )


def normalize_offer_prices(offers: DataFrame) -> DataFrame:
    """Convert the raw `price` to a (value, currency) struct and record its source in `price_origin`."""
    price = f"struct({as_amount('price.amount')} AS value, {as_string('price.currency')} AS currency)"
    return assign(offers, price=price, price_origin="price.origin")


def flatten_offer_params(offers: DataFrame) -> DataFrame:
    """Convert the raw `params` to an ordered array of (name, text). A map would not allow duplicate names."""
    unwrapped = f"transform(params, p -> struct(p.name AS name, {unwrap_label_or_value('p.value')} AS value))"
    return assign(
        offers,
        params=f"transform({unwrapped}, p -> struct(p.name AS name, {to_display_text('p.value')} AS value))",
    )


def normalize_offers(offers: DataFrame, site: Site = BOARD) -> DataFrame:
    """Validate offers, normalize their prices and flatten their params. Rejected offers remain in the output."""
    return flatten_offer_params(
        normalize_offer_prices(validate_offers(offers, site))
    ).drop("price_origin")


def rejected_offers(offers: DataFrame) -> DataFrame:
    """Select the rejected offers to quarantine."""
    return offers.filter("reject_reason IS NOT NULL").selectExpr(*REJECTED_COLUMNS)


def _resolve_url(site: Site) -> str:
    """Use `url` if not empty, falling back to `full_url`, then to `relative_url` resolved against the site root."""
    absolute_url = f"regexp_replace({as_string('o.relative_url')}, '^(?!https?://)/?', {quote(site.root + '/')})"
    return f"""CASE
        WHEN cast(o.url AS string) != '' THEN {as_string("o.url")}
        WHEN NOT {is_missing("o.full_url")} THEN {as_string("o.full_url")}
        ELSE {absolute_url}
    END"""


def _extract_raw_price(offers: DataFrame) -> DataFrame:
    """Add `raw_price`, a struct of the raw JSON amount and currency and their origin.

    The price comes from a scalar `price`, a field of a `price` object, or the value of the price
    attribute. If that source is itself an object, the amount is nested in it and its currency takes
    precedence. A price "by arrangement" has neither amount nor currency.
    """
    price_attribute = f"get(filter(o.params, p -> cast(p.name AS string) = {quote(PRICE_ATTRIBUTE)}), 0)"
    is_fixed_price = "NOT (to_json(stated.arrange) <=> 'true')"
    price_source = f"""CASE
        WHEN {is_missing("o.price")} THEN attribute.value
        WHEN stated IS NULL THEN o.price
        WHEN {is_fixed_price} THEN coalesce(stated.value, stated.amount, stated.price)
    END"""
    raw_price = f"""struct(
        coalesce({get_variant_field("holder", "$.value")}, {get_variant_field("holder", "$.label")}, holder) AS amount,
        coalesce({get_variant_field("holder", "$.currency")}, if({is_fixed_price}, stated.currency, NULL)) AS currency,
        if({is_missing("o.price")}, if(attribute IS NULL, 'none', 'attribute'), 'price') AS origin
    )"""
    return (
        offers.selectExpr(
            "*",
            f"try_cast(o.price AS {_PRICE_SCHEMA}) AS stated",
            f"if({is_missing('o.price')}, {price_attribute}, NULL) AS attribute",
        )
        .selectExpr("*", f"{price_source} AS holder")
        .selectExpr("*", f"{raw_price} AS raw_price")
    )
