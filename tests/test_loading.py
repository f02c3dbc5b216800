"""Tests for upserting sightings into the listings table."""

import math
import uuid
from datetime import UTC, datetime
from decimal import Decimal

from doorstep.functions.ids import uuid7
from doorstep.functions.sql import timestamp_literal
from doorstep.operators import changes, loading, quality
from doorstep.scaling.staging import stage
from doorstep.schemas import ddl
from tests.support.compare import collect_by_key, records, collect_tuples
from tests.support.rows import STORED_AT, frame, listing, sighting

NOW = datetime(2024, 3, 4, 5, 6, 7, 890123, tzinfo=UTC)

STORED_LISTINGS = [
    listing(
        "known",
        title="old",
        price_original=1,
        currency_original="USD",
        living_area_m2=40,
        address_raw="old",
        room_count=2,
    ),
    listing("quiet", price_original=5),
]


def load(spark, listings_df, sightings):
    aggregated = stage(
        loading.aggregate_sightings(frame(spark, "load_batches", sightings))
    )
    return loading.upsert_listings(listings_df, aggregated, NOW)


def test_upsert_updates_only_prices_status_and_address_of_existing_listing(
    spark, either_size
):
    sightings = [
        sighting(
            2,
            0,
            "known",
            title="new",
            currency_original="UZS",
            living_area_m2=9.0,
            status="sold",
        ),
        sighting(1, 7, "known", price_original=3.0, address_raw="moved"),
    ]
    merged_df = load(spark, frame(spark, "listings", STORED_LISTINGS), sightings)
    columns = "title currency_original living_area_m2 room_count price_original address_raw status"
    assert collect_by_key(
        merged_df, "id", *columns.split(), "created_at", "updated_at"
    ) == {
        "known": ("old", "USD", 40, 2, None, "moved", "sold", STORED_AT, NOW),
        "quiet": (None, None, None, None, 5, None, "active", STORED_AT, STORED_AT),
    }


def test_upsert_inserts_first_sighting_and_applies_later_ones_as_updates(
    spark, either_size
):
    sightings = [
        sighting(
            1,
            0,
            "new",
            title="first",
            land_area_sotix=math.nan,
            living_area_m2=1.005,
            address_raw="here",
        ),
        sighting(
            1,
            1,
            "new",
            title="second",
            currency_original="USD",
            price_original=2.675,
            price_uzs_normalized=1e17,
            address_raw="",
        ),
        sighting(1, 2, "known", source="portal"),
        sighting(1, 3, None),
    ]
    merged_df = load(spark, frame(spark, "listings", STORED_LISTINGS), sightings)
    assert collect_tuples(merged_df, "source", "source_id") == [
        ("board", "known"),
        ("board", "new"),
        ("board", "quiet"),
        ("portal", "known"),
    ]
    columns = "title currency_original land_area_sotix living_area_m2 price_original price_uzs_normalized"
    assert collect_tuples(
        merged_df.filter("source_id = 'new'"),
        *columns.split(),
        "address_raw",
        "created_at",
    ) == [("first", None, None, Decimal("1.01"), Decimal("2.68"), None, "", NOW)]
    assert merged_df.dtypes == spark.createDataFrame([], ddl("listings")).dtypes
    assert collect_tuples(load(spark, merged_df, sightings * 2)) == collect_tuples(
        merged_df
    )


def test_generated_ids_are_unique_uuid7_with_run_timestamp(spark):
    keys_df = frame(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), *(("board", str(n)) for n in range(2000))],
    )
    id_strings = [
        row["id"]
        for row in records(
            keys_df.selectExpr(f"{uuid7(timestamp_literal(NOW), ['a', 'b'])} AS id")
        )
    ]
    ids = {uuid.UUID(id_string) for id_string in id_strings}
    assert sorted(map(str, ids)) == sorted(id_strings)
    assert {
        (parsed_id.version, parsed_id.variant, parsed_id.int >> 80) for parsed_id in ids
    } == {(7, uuid.RFC_4122, int(NOW.timestamp() * 1000))}


def test_change_reverted_within_load_is_classified_as_touch(spark):
    sightings = [
        sighting(1, 0, "known", price_original=9.0),
        sighting(1, 1, "known", price_original=1.001),
        sighting(1, 2, "quiet", address_raw="x", status="sold", price_original=5.0),
        sighting(1, 3, "new"),
    ]
    change_feed_df = changes.listing_change_feed(
        frame(spark, "listings", STORED_LISTINGS),
        frame(spark, "load_batches", sightings),
    )
    assert collect_by_key(change_feed_df, "source_id", "change", "changed_columns") == {
        "known": ("touch", ""),
        "quiet": ("update", "address_raw,status"),
        "new": ("insert", None),
    }


def test_audit_detects_each_constraint_violation_type(spark):
    invalid_listings = [
        listing("a"),
        listing("a", source_id="b"),
        listing("c", source_id="b", district="я" * 121, status="x" * 21),
        listing("d", source_id=None, created_at=None),
        listing("e", source_id=None, district="я" * 120),
    ]
    audit_df = quality.audit_constraints(
        frame(spark, "listings", invalid_listings), quality.CONSTRAINTS["listings"]
    )
    assert collect_by_key(audit_df, "rule", "violations") == {
        "duplicate_key": 2,
        "null_required": 2,
        "too_long": 1,
    }
