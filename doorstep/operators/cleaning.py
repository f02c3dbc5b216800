"""Extract prices, areas, room counts and addresses from ad text. None of these transformations shuffle."""

from pyspark.sql import DataFrame

from doorstep.functions import areas, money
from doorstep.functions.numbers import (
    extract_first_number_token,
    extract_number_tokens,
    parse_number_token,
)
from doorstep.functions.places import extract_address_attribute
from doorstep.functions.sql import assign, quote, quote_all
from doorstep.functions.text import trim_whitespace
from doorstep.settings import BOARD, Site

CLEAN_COLUMNS = [
    "source",
    "source_id",
    "property_type",
    "title",
    "price_original",
    "currency_original",
    "price_uzs_normalized",
    "land_area_sotix",
    "living_area_m2",
    "address_raw",
    "status",
]


def extract_numbers(df: DataFrame, text: str) -> DataFrame:
    """Explode the text into one row per number, adding its zero-based `pos`, raw `token` and parsed `value`."""
    tokens = df.selectExpr(
        "*", f"posexplode({extract_number_tokens(text)}) AS (pos, token)"
    )
    return assign(tokens, value=parse_number_token("token"))


def extract_prices(df: DataFrame, price_text: str, currency_text: str) -> DataFrame:
    """Add `amount`, parsed from the first number in the price text, and `currency`.

    The currency and the word "thousand" may appear in either text.
    """
    prepared = assign(
        df,
        _token=extract_first_number_token(price_text),
        _words=f"lower(concat_ws(' ', {price_text}, {currency_text}))",
    )
    amount = f"{parse_number_token('_token')} * {money.detect_multiplier('_words')}"
    return assign(
        prepared, amount=amount, currency=money.detect_currency("_words")
    ).drop("_token", "_words")


def convert_prices(df: DataFrame, usd_rate: str = "usd_to_uzs_rate") -> DataFrame:
    """Add `price_uzs_normalized` from `amount` and `currency`."""
    return assign(
        df, price_uzs_normalized=money.convert_to_uzs("amount", "currency", usd_rate)
    )


def extract_areas(offers: DataFrame) -> DataFrame:
    """Add `land_area_sotix` and `living_area_m2`, identified by their units in the title and attributes.

    Apartments with no floor area unit in the text fall back to the largest plausible number.
    """
    prepared = assign(
        offers,
        _text="concat_ws(' ', title, params.value)",
        _type=f"lower({trim_whitespace('property_type')})",
    )
    has_land = f"_type IN ({quote_all(areas.TYPES_WITH_LAND)})"
    tokens = assign(
        prepared,
        _land=f"if({has_land}, {areas.extract_number_before_unit('_text', areas.LAND_UNITS)}, NULL)",
        _floor=areas.extract_number_before_unit("_text", areas.FLOOR_UNITS),
    )
    living_area = f"""CASE
        WHEN _floor IS NOT NULL THEN {parse_number_token("_floor")}
        WHEN _type = 'apartment' THEN {areas.infer_apartment_area("_text")}
    END"""
    return assign(
        tokens, land_area_sotix=parse_number_token("_land"), living_area_m2=living_area
    ).drop("_text", "_type", "_land", "_floor")


def extract_addresses(offers: DataFrame) -> DataFrame:
    """Add `address_raw` from the first non-empty attribute with an address-like name."""
    return assign(offers, address_raw=extract_address_attribute("params"))


def clean_offers(offers: DataFrame, site: Site = BOARD) -> DataFrame:
    """Add `CLEAN_COLUMNS` to typed offers that include their crawl settings.

    The numeric price is parsed with the same rules as price labels, so its currency text can apply a
    multiplier (`ming`), its sign is dropped, and exactly three decimal places are read as a thousands group.
    """
    priced = convert_prices(
        extract_prices(
            offers, money.format_price_label("price.value"), "price.currency"
        )
    )
    return assign(
        extract_addresses(extract_areas(priced)),
        source=quote(site.source),
        source_id="cast(offer_id AS string)",
        price_original="amount",
        currency_original="currency",
        status="default_status",
    )


def fill_room_counts(listings: DataFrame) -> DataFrame:
    """Fill null room counts from the title. `origin` records the source: `stored`, `word`, `triple` or `none`."""
    titles = assign(listings, _title="if(room_count IS NULL, lower(title), NULL)")
    extracted = assign(
        titles,
        _word=areas.extract_rooms_from_keyword("_title"),
        _triple=areas.extract_rooms_from_slash_notation("_title"),
    )
    origin = """CASE
        WHEN room_count IS NOT NULL THEN 'stored'
        WHEN _word IS NOT NULL THEN 'word'
        WHEN _triple IS NOT NULL THEN 'triple'
        ELSE 'none'
    END"""
    return assign(
        extracted, room_count="coalesce(room_count, _word, _triple)", origin=origin
    ).drop("_title", "_word", "_triple")
