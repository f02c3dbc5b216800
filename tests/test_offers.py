"""Tests for parsing page and offer JSON. The malformed response bodies are synthetic."""

import json

from doorstep.operators import offers, pages
from doorstep.settings import Site
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import frame, offer, page

BASE_URL = "https://www.board.example"


def scan_page_body(spark, body: list | str):
    return pages.scan_offer_pages(
        pages.resolve_page_attempts(frame(spark, "page_attempts", [page(1, 1, body)]))
    )


def collect_normalized_offers(spark, elements: list | str, *columns: str) -> list:
    normalized_df = offers.flatten_offer_params(
        offers.normalize_offer_prices(
            offers.validate_offers(scan_page_body(spark, elements))
        )
    )
    return list(collect_by_key(normalized_df, "pos", *columns).values())


def test_classifies_page_bodies(spark):
    cases = {
        '{"data": [1, null]}': "ok",
        ' {"data": [{}], "metadata": {}}\n': "ok",
        '{"data": []}': "empty",
        '{"metadata": {}, "DATA": [1]}': "empty",
        '{"data": null}': "malformed",
        '{"data": {}}': "malformed",
        '{"data": "[1]"}': "malformed",
        '{"data": [1], "metadata": null}': "malformed",
        '{"data": [1], "metadata": []}': "malformed",
        '{"data": [{"a": 1, "a": 2}]}': "malformed",
        '{"data": [1]} <html>': "malformed",
        '{"data": [1]}, {"data": [2]}': "malformed",
        '{"data": [1]}] x': "malformed",
        '{"data": [1': "malformed",
        '[{"data": [1]}]': "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    attempts_df = frame(
        spark,
        "page_attempts",
        [page(1, page_number, body) for page_number, body in enumerate(cases, 1)],
    )
    assert (
        dict(
            zip(
                cases,
                collect_by_key(
                    pages.resolve_page_attempts(attempts_df), "page", "outcome"
                ).values(),
            )
        )
        == cases
    )


def test_first_non_retryable_attempt_determines_outcome(spark):
    cases = [
        ({1: 429, 2: 200}, ("ok", 2, 200)),
        ({1: 403, 2: None, 3: 204}, ("ok", 3, 204)),
        ({3: 200}, ("ok", 3, 200)),
        ({1: 404, 2: 200}, ("refused", 1, 404)),
        ({1: 301}, ("refused", 1, 301)),
        ({1: 500, 2: 599, 3: 429, 4: 200}, ("exhausted", None, None)),
    ]
    attempts = [
        page(1, page_number, [offer(1)], *attempt)
        for page_number, (statuses, _) in enumerate(cases, 1)
        for attempt in statuses.items()
    ]
    resolved_df = pages.resolve_page_attempts(
        frame(spark, "page_attempts", attempts * 2)
    )
    assert list(
        collect_by_key(
            resolved_df, "page", "outcome", "attempt", "http_status"
        ).values()
    ) == [expected for _, expected in cases]


def test_parses_offer_ids(spark):
    cases = [
        (7, 7),
        (7.0, 7),
        (-7, -7),
        ("007", 7),
        (1e18, 10**18),
        (2**63 - 1, 2**63 - 1),
    ]
    cases += [
        (value, None)
        for value in (
            7.5,
            1e-7,
            2**63,
            str(2**63),
            "-7",
            " 7",
            "7\n",
            "7.0",
            "٧",
            "",
            True,
            None,
            [7],
            {},
        )
    ]
    assert collect_normalized_offers(
        spark, [offer(value, sku=9) for value, _ in cases], "offer_id"
    ) == [expected for _, expected in cases]
    assert collect_normalized_offers(
        spark, [{"sku": "9", "url": "u", "title": ""}], "offer_id"
    ) == [9]


def test_resolves_offer_urls(spark):
    cases = [
        ({"url": "a", "full_url": "b"}, "a"),
        ({"url": "", "full_url": "b"}, "b"),
        ({"url": None, "full_url": "", "relative_url": "/c"}, ""),
        ({"full_url": None, "relative_url": "/c"}, f"{BASE_URL}/c"),
        ({"relative_url": "c"}, f"{BASE_URL}/c"),
        ({"relative_url": "http://other.example/c"}, "http://other.example/c"),
        ({"url": 404, "full_url": "b"}, None),
        ({"full_url": 1, "relative_url": "/c"}, None),
        ({"relative_url": 5}, None),
    ]
    assert collect_normalized_offers(
        spark, [{"id": 1, "title": "t", **urls} for urls, _ in cases], "url"
    ) == [url for _, url in cases]


def test_relative_urls_resolve_against_configured_site(spark):
    custom_site = Site(source="portal", host="portal.example")
    validated_df = offers.validate_offers(
        scan_page_body(spark, [{"id": 1, "title": "t", "relative_url": "/c"}]),
        custom_site,
    )
    assert collect_tuples(validated_df, "url") == [("https://portal.example/c",)]


def test_reject_reason_is_first_failed_validation(spark):
    cases = [
        (offer(1, seller={"ref": "x"}, title=""), None),
        ("banner", "shape"),
        (None, "shape"),
        ({"price": []}, "id"),
        ({"id": 1, "title": 3}, "url"),
        (offer(1, title=3, price=[1]), "title"),
        (offer(1, price=[], params=None), "price"),
        (offer(1, price={"value": 1, "currency": 840}), "price"),
        (offer(1, price={"arrange": True, "currency": 840}), None),
        (
            offer(1, params=["lift", {"name": "Цена", "value": {"currency": []}}]),
            "price",
        ),
        (offer(1, params=None), "params"),
        (offer(1, params={}), "params"),
        (offer(1, params=["lift"]), "params"),
        (offer(1, params=[{"name": None, "key": "floor"}]), "params"),
        (offer(1, params=[{"key": "floor"}]), None),
    ]
    actual = collect_normalized_offers(
        spark, [element for element, _ in cases], "reject_reason", "offer_json"
    )
    assert [reason for reason, _ in actual] == [reason for _, reason in cases]
    assert [json.loads(offer_json) for _, offer_json in actual if offer_json] == [
        element for element, reason in cases if reason
    ]


def test_parses_price_field(spark):
    cases = [
        (490, 490, None),
        (True, 1, None),
        (False, 0, None),
        ("65,000", 65, None),
        ("\t1 250,5\n", 1250.5, None),
        ("-1e3", -1000, None),
        ("1\N{NO-BREAK SPACE}000", None, None),
        ("12d", None, None),
        ("NaN", None, None),
        ({}, None, None),
        ({"label": "5"}, None, None),
        ({"value": 0, "currency": "UZS"}, 0, "UZS"),
        ({"arrange": True, "value": 5, "currency": "USD"}, None, None),
        ({"arrange": "true", "price": 5.5, "currency": "USD"}, 5.5, "USD"),
        ({"value": None, "amount": 5}, None, None),
        ({"value": [5], "currency": "sum"}, None, "sum"),
        (
            {"amount": {"label": "7 500", "currency": "USD"}, "currency": "UZS"},
            7500,
            "USD",
        ),
        (
            {"value": {"value": 3, "label": "4", "currency": None}, "currency": "UZS"},
            3,
            None,
        ),
        ({"value": {"value": {"value": 3}}, "currency": "UZS"}, None, "UZS"),
    ]
    ignored_params = [{"name": "Цена", "value": 99}]
    actual = collect_normalized_offers(
        spark,
        [offer(1, price=price, params=ignored_params) for price, *_ in cases],
        "price.value",
        "price.currency",
        "price_origin",
    )
    assert actual == [(value, currency, "price") for _, value, currency in cases]


def test_price_falls_back_to_first_price_attribute(spark):
    cases = [
        (
            [
                {
                    "name": "Цена",
                    "value": {
                        "value": "83000",
                        "currency": "USD",
                        "label": "x",
                        "arrange": True,
                    },
                }
            ],
            (83_000, "USD", "attribute"),
        ),
        ([{"name": "Цена", "value": {"label": "1 590"}}], (1590, None, "attribute")),
        (
            [{"name": "Цена", "value": "Обмен"}, {"name": "Цена", "value": 5}],
            (None, None, "attribute"),
        ),
        ([{"name": "Цена"}], (None, None, "attribute")),
        (
            [{"key": "Цена", "value": 5}, {"name": "цена", "value": 5}],
            (None, None, "none"),
        ),
    ]
    elements = [offer(1, price=None, params=params) for params, _ in cases]
    assert collect_normalized_offers(
        spark, elements, "price.value", "price.currency", "price_origin"
    ) == [price for _, price in cases]


def test_flattens_attribute_values_at_any_depth(spark):
    nested_value = "bottom"
    for level in range(60):
        nested_value = [
            {"label": nested_value},
            [nested_value],
            {"value": nested_value},
        ][level % 3]
    cases = [
        (None, None),
        (" as is ", " as is "),
        (True, "True"),
        (3.0, "3"),
        (2.50, "2.5"),
        (1e21, "1" + "0" * 21),
        (1.5e-7, "0.00000015"),
        ({"label": None, "value": "hidden"}, None),
        ({"value": {"value": {"label": False}}}, "False"),
        ({"z": [1, "я"], "a": None}, '{"a":null,"z":[1,"я"]}'),
        ([], ""),
        ({"value": {"label": [None]}}, ""),
        ([{"label": "a"}, None, "", 0, [[], ["b", {"value": ["c"]}]]], "a, 0, b, c"),
        (nested_value, "bottom"),
    ]
    params = [{"key": "k", "value": value} for value, _ in cases]
    assert collect_normalized_offers(
        spark, [offer(1, params=params), offer(2)], "params.value"
    ) == [[text for _, text in cases], []]


def test_schema_drift_counts_empty_objects_and_ignores_non_objects(spark):
    drift_df = pages.offer_schema_drift(
        scan_page_body(
            spark, [{"id": 1, "ID": None}, {"id": "1"}, {"id": 2.5}, {}, "banner"]
        )
    )
    assert collect_tuples(drift_df, "field", "json_type", "offers", "share") == [
        ("ID", "null", 1, 0.25),
        ("id", "number", 2, 0.5),
        ("id", "string", 1, 0.25),
    ]
