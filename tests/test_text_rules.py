"""Tests for parsing numbers, prices, areas, room counts and addresses from listing text."""

import math
from decimal import Decimal

import pytest

from doorstep.functions import numbers, text
from doorstep.functions.sql import quote
from doorstep.operators import cleaning
from doorstep.schemas import AREA, TABLE_SCHEMAS
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import evaluate, frame, listing

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

OFFER_SCHEMA = (
    f"offer_id bigint, title string, price {TABLE_SCHEMAS['raw_offers']['price']}, params {TABLE_SCHEMAS['raw_offers']['params']}, "
    "property_type string, default_status string, usd_to_uzs_rate double"
)


def cleaned(spark, *offers: dict):
    defaults = {
        "title": "",
        "params": [],
        "property_type": "house",
        "default_status": "active",
        "usd_to_uzs_rate": 12500.0,
    }
    return cleaning.clean_offers(
        frame(
            spark,
            OFFER_SCHEMA,
            (
                {**defaults, "offer_id": offer_id, **offer}
                for offer_id, offer in enumerate(offers)
            ),
        )
    )


def attributes(*pairs: tuple) -> list[dict]:
    return [{"name": name, "value": value} for name, value in pairs]


def test_quote_round_trips_special_characters(spark):
    texts = [
        "o'zbek",
        'a"b',
        "back\\slash\\",
        "${spark.app.name}",
        "{x}",
        "line\nbreak",
        "%_\\%",
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


def test_trim_and_whitespace_regex_match_same_characters(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    actual = evaluate(
        spark,
        f"array({text.trim_whitespace('value')} = '', {text.matches('value', text.SPACE)})",
        characters,
    )
    assert actual == [[character in text.WHITE_SPACE] * 2 for character in characters]


def test_parses_thousands_and_decimal_separators(spark):
    cases = {
        "7": 7,
        "650 000": 650_000,
        f"36{NO_BREAK_SPACE}000": 36_000,
        "65.000": 65_000,
        "65,000": 65_000,
        "0.125": 125,
        "1.2 34": 1234,
        "2,5": 2.5,
        "3.1415": 3.1415,
        "1.234,56": 1234.56,
        "1,234.567": 1234.567,
        "1.234.567,8": 1234567.8,
        "1.234.567": None,
        "1,234,567": None,
        "1,234.56.78": None,
    }
    assert evaluate(spark, numbers.parse_number_token("value"), cases) == list(
        cases.values()
    )


def test_number_tokens_are_maximal_digit_runs_joined_by_single_separators(spark):
    listings_df = frame(
        spark,
        "listings",
        [
            listing("a", description="-3 70 m², 4,  5. 1.2.3 ٣"),
            listing("b"),
            listing("c", description="yo'q"),
        ],
    )
    assert collect_tuples(
        cleaning.extract_numbers(listings_df, "description"),
        "id",
        "pos",
        "token",
        "value",
    ) == [
        ("a", 0, "3 70", 370),
        ("a", 1, "4", 4),
        ("a", 2, "5", 5),
        ("a", 3, "1.2.3", None),
    ]


def test_extracts_area_from_end_of_very_long_text(spark):
    title = "1 " * 200_000 + "va " + "9" * 200_000 + " yoki 64 m2"
    assert collect_tuples(cleaned(spark, {"title": title}), "living_area_m2") == [(64,)]


def test_decimal_cast_rounds_shortest_representation_and_detects_overflow(spark):
    values = [
        1.005,
        -1.005,
        2.675,
        9999999999.994,
        9999999999.995,
        math.inf,
        math.nan,
        None,
    ]
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.68"),
        Decimal("9999999999.99"),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, numbers.try_cast_decimal("value", AREA), values, "double")
        == expected
    )
    assert evaluate(
        spark, numbers.overflows_decimal("value", AREA), values, "double"
    ) == [False] * 4 + [True, True, False, False]


def test_extracts_amount_and_currency_from_price_labels(spark):
    cases = [
        ("480 000", "$", 480_000, "USD"),
        ("72.000", "$", 72_000, "USD"),
        ("30 ming", "uzs", 30_000, "UZS"),
        ("15 ТЫС.", "сум", 15_000, "UZS"),
        ("40", "ming so'm", 40_000, "UZS"),
        ("2 ming", "тыс so’m", 2_000, "UZS"),
        ("61 000 у.е.", "", 61_000, "USD"),
        ("Kelishamiz", "USD", None, "USD"),
        (None, "SOM", None, "UZS"),
        ("90000", "eur", 90_000, None),
        ("2.345,67", "usd", 2345.67, "USD"),
        ("2,345.67.89", "usd", None, "USD"),
        ("50ming", "y.e.", 50, None),
        ("5 mln", "usd²", 5, None),
        ("900 требуется", "сум", 900, "USD"),
        ("", "7 ye", None, "USD"),
        (None, None, None, None),
    ]
    labels_df = frame(
        spark,
        "n int, label string, unit string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    actual = collect_by_key(
        cleaning.extract_prices(labels_df, "label", "unit"),
        "n",
        "label",
        "unit",
        "amount",
        "currency",
    )
    assert list(actual.values()) == cases


def test_extracts_land_and_living_areas(spark):
    cases = [
        ("3.5 sotix, 180 kv.m", "house", 3.5, 180),
        ("Участок 8 сотка", "land", 8, None),
        ("Участок 8 СОТОК", " Land ", 8, None),
        ("4 sotixli", "land", None, None),
        ("Maydoni 140 m2", "house", None, 140),
        ("Площадь 95 м2", "house", None, 95),
        ("55 КВ. М", "house", None, 55),
        ("33 кв. метров", "house", None, None),
        ("9 sotix 260 kv.m", "commercial", None, 260),
        ("2 xonali, 64.5", "apartment", None, 64.5),
        ("64.5, 2 xonali, 12-qavat", "APARTMENT", None, 64.5),
        ("2 xonali, 4-etaj", "apartment", None, None),
        ("9; 10; 500; 501", "apartment", None, 500),
        ("70 м²", "house", None, None),
        ("70 м²", "apartment", None, 70),
        ("3 70 m2", "apartment", None, 370),
        ("1.2.3 m2, 80", "apartment", None, None),
        ("", "house", None, None),
    ]
    offers_df = cleaned(
        spark,
        *(
            {"title": title, "property_type": property_type}
            for title, property_type, *_ in cases
        ),
    )
    assert (
        list(
            collect_by_key(
                offers_df,
                "offer_id",
                "title",
                "property_type",
                "land_area_sotix",
                "living_area_m2",
            ).values()
        )
        == cases
    )


def test_clean_offers_normalizes_raw_offer(spark):
    offer = {
        "title": "Hovli 4 sotix",
        "price": {"value": 50_000.0, "currency": "USD"},
        "params": attributes(
            ("Площадь", "120 m2"),
            ("Ремонт", None),
            ("Расположение", " Olmazor, Tashkent\n"),
        ),
    }
    assert collect_tuples(cleaned(spark, offer), *cleaning.CLEAN_COLUMNS) == [
        (
            "board",
            "0",
            "house",
            "Hovli 4 sotix",
            50_000,
            "USD",
            625_000_000,
            4,
            120,
            "Olmazor, Tashkent",
            "active",
        )
    ]


def test_numeric_prices_are_parsed_like_text_labels(spark):
    cases = [
        (625e6, 625e6),
        (12.345, 12345),
        (12.5, 12.5),
        (-5.0, 5),
        (0.0, 0),
        (0.0001, 0.0001),
        (0.00001, None),
    ]
    cases += [
        (9999999999999998.0, 9999999999999998.0),
        (1e16, None),
        (math.nan, None),
        (-math.inf, None),
        (None, None),
    ]
    offers_df = cleaned(
        spark, *({"price": {"value": value, "currency": "UZS"}} for value, _ in cases)
    )
    assert list(collect_by_key(offers_df, "offer_id", "price_original").values()) == [
        amount for _, amount in cases
    ]


@pytest.mark.parametrize(
    "rate, expected", [(10.0, [2, 20, None]), (None, [2, None, None])]
)
def test_normalizes_price_only_for_uzs_or_usd_with_exchange_rate(spark, rate, expected):
    offers = (
        {"price": {"value": 2.0, "currency": currency}, "usd_to_uzs_rate": rate}
        for currency in ("UZS", "USD", "EUR")
    )
    assert (
        list(
            collect_by_key(
                cleaned(spark, *offers), "offer_id", "price_uzs_normalized"
            ).values()
        )
        == expected
    )


def test_uses_first_non_empty_address_attribute(spark):
    offers_df = cleaned(
        spark,
        {
            "params": attributes(
                ("Manzil", ""),
                ("Адрес", None),
                (" LOCATION ", "Bog' 5"),
                ("Address", "later"),
            )
        },
        {
            "params": attributes(
                ("АДРЕС объекта", NO_BREAK_SPACE), ("Manzil", "never reached")
            )
        },
        {"params": attributes(("Qavat", "3"))},
    )
    assert collect_by_key(offers_df, "offer_id", "address_raw") == {
        0: "Bog' 5",
        1: "",
        2: None,
    }


def test_fills_missing_room_counts_from_title(spark):
    cases = {
        "3 XONALI": (3, "word"),
        "5/2/9, 2-х комнатная": (2, "word"),
        "12 xonali 4/5/9": (4, "triple"),
        "10/5/9": (None, "none"),
        "0 xona 3/5": (None, "none"),
    }
    listing_rows = [listing(title, title=title) for title in cases] + [
        listing("kept", title="3 xona", room_count=7),
        listing("untitled"),
    ]
    actual = collect_by_key(
        cleaning.fill_room_counts(frame(spark, "listings", listing_rows)),
        "id",
        "room_count",
        "origin",
    )
    assert actual == cases | {"kept": (7, "stored"), "untitled": (None, "none")}
