"""Tests for building geocoder queries, validating hits and applying the results to listings."""

from doorstep.operators import geocoding
from doorstep.scaling.staging import stage
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import (
    JANUARY,
    STORED_AT,
    geocode_response,
    frame,
    hit,
    listing,
    point,
)


def test_builds_queries_from_address_or_title(spark):
    cases = [
        ("Olmazor 5", "3 xonali", "Tashkent", "Olmazor 5, Tashkent, Uzbekistan"),
        (
            "Buxoro yo'li, Toshkent",
            None,
            "Tashkent",
            "Buxoro yo'li, Toshkent, Tashkent, Uzbekistan",
        ),
        ("Navoiy 12", "Xiva", "Navoi", "Navoiy 12, Uzbekistan"),
        ("\tBog'  1 ", "САМАРКАНД", "Samarkand", "Bog'  1, Samarkand, Uzbekistan"),
        ("", "NUKUS, O'zbekiston", "Nukus", "NUKUS, O'zbekiston"),
        ("  ", "Termez 1", "Termez", None),
        (None, None, "Tashkent", None),
    ]
    listings_df = frame(
        spark,
        "listings",
        [
            listing(n, address_raw=case[0], title=case[1])
            for n, case in enumerate(cases)
        ],
    )
    queries_df = geocoding.build_geocode_queries(listings_df)
    assert (
        list(
            collect_by_key(
                queries_df, "id", "address_raw", "title", "city", "query_text"
            ).values()
        )
        == cases
    )


def test_city_detection_uses_custom_lexicon(spark):
    listings_df = frame(
        spark,
        "listings",
        [listing(1, address_raw="Angren 4"), listing(2, address_raw="Toshkent")],
    )
    tagged_df = geocoding.detect_cities(
        listings_df, cities={"Angren": ["angren"]}, default="Unknown"
    )
    assert collect_tuples(tagged_df, "city", "city_origin") == [
        ("Angren", "address"),
        ("Unknown", "default"),
    ]


def test_token_matching_ignores_case_stop_words_and_short_words(spark):
    pair_df = frame(
        spark,
        "a string, b string",
        [
            (
                "Bog'-ЁҚУТ 12, 345 kvartira O'zbekiston bog",
                "ёқут, BOG, 345, O‘zbekiston, Tashkent",
            )
        ],
    )
    matched_df = geocoding.match_address_tokens(pair_df, "a", "b")
    assert collect_tuples(matched_df, "size(left_tokens)", "shared_tokens") == [
        (4, ["345", "bog", "zbekiston", "ёқут"])
    ]


def test_hit_validation_assigns_expected_verdicts(spark):
    cases = [
        ([hit()], "accepted"),
        (
            [
                hit(
                    importance=0.05,
                    lon=69.2,
                    lat=" -1e2 ",
                    address={"country_code": "UZ"},
                )
            ],
            "accepted",
        ),
        ([hit(importance="high", address={"country_code": 7})], "accepted"),
        ([hit(importance=False, address={})], "accepted"),
        (None, "failed"),
        ('[{"lon": 1', "failed"),
        ('[{"a": 1, "a": 1}]', "failed"),
        ("null", "no_hit"),
        ('{"error": 1}', "no_hit"),
        ([], "no_hit"),
        ([None, hit()], "no_hit"),
        ([hit(address="Olmazor")], "no_address"),
        ([hit(address={"country_code": "kz"}, importance=0)], "country"),
        ([hit(importance="0.049"), hit()], "importance"),
        ([hit(display_name="Олмазор, Toshkent, Uzbekistan")], "no_overlap"),
        ([hit(display_name=["Olmazor"])], "no_overlap"),
        ([hit(lat="41,3")], "coordinates"),
        ([hit(lon=True)], "coordinates"),
    ]
    responses_df = frame(
        spark,
        "geocode_responses",
        [
            geocode_response(n, "Olmazor, Toshkent", body)
            for n, (body, _) in enumerate(cases)
        ],
    )
    validated_df = geocoding.judge_geocode_hits(
        geocoding.scan_geocode_hits(responses_df)
    )
    assert list(collect_by_key(validated_df, "lookup_id", "verdict").values()) == [
        verdict for _, verdict in cases
    ]
    assert collect_tuples(
        validated_df.filter("verdict != 'accepted'")
        .select("lon", "lat", "district")
        .distinct()
    ) == [(None, None, None)]


def test_district_uses_most_specific_non_blank_address_field(spark):
    address = {
        "city": "Toshkent",
        "county": " Yakkasaroy ",
        "suburb": " ",
        "city_district": 4,
    }
    hits_df = geocoding.scan_geocode_hits(
        frame(
            spark,
            "geocode_responses",
            [geocode_response(1, "q", [hit(address=address)])],
        )
    )
    assert collect_tuples(hits_df, "district") == [("Yakkasaroy",)]


def test_each_outcome_updates_only_expected_columns(spark, either_size):
    existing_values = {"district": "old", "nearest_metro_meters": 9}
    listings = [
        listing(listing_id, address_raw=f"Olmazor {listing_id}", **existing_values)
        for listing_id in ("found", "bare", "missed", "failed", "unasked")
    ]
    listings += [
        listing("blank", **existing_values),
        listing(
            "given up",
            address_raw="Olmazor found",
            geocode_status="not_found",
            **existing_values,
        ),
        listing(
            "located",
            address_raw="Olmazor missed",
            location=point(1, 2),
            **existing_values,
        ),
    ]
    format_query = "Olmazor {}, Tashkent, Uzbekistan".format
    responses = [
        geocode_response(1, format_query("found"), []),
        geocode_response(2, format_query("found"), [hit()]),
        geocode_response(3, format_query("bare"), [hit(address={})]),
        geocode_response(4, format_query("missed"), []),
        geocode_response(5, format_query("failed"), [hit()]),
        geocode_response(6, format_query("failed"), [hit()], status=500),
    ]
    results_df = geocoding.parse_geocode_results(
        geocoding.get_latest_responses(frame(spark, "geocode_responses", responses * 2))
    )
    geocoded_df = geocoding.geocode_listings(
        frame(spark, "listings", listings), stage(results_df), JANUARY
    )
    columns = [
        "outcome",
        "location.lon",
        "district",
        "nearest_metro_meters",
        "geocode_status",
        "updated_at",
    ]
    assert collect_by_key(geocoded_df, "id", *columns) == {
        "found": ("geocoded", 69.2, "Olmazor tumani", None, "geocoded", JANUARY),
        "bare": ("geocoded", 69.2, "old", None, "geocoded", JANUARY),
        "missed": ("not_found", None, "old", 9, "not_found", JANUARY),
        "blank": ("not_found", None, "old", 9, "not_found", JANUARY),
        "failed": ("pending", None, "old", 9, None, STORED_AT),
        "unasked": ("pending", None, "old", 9, None, STORED_AT),
        "given up": ("skipped", None, "old", 9, "not_found", STORED_AT),
        "located": ("skipped", 1, "old", 9, None, STORED_AT),
    }
