"""Check that the listing maintenance pipeline is equivalent to applying its steps in sequence."""

from datetime import date

import pytest

from doorstep.plans import sql
from doorstep.plans.maintenance import maintain_listings
from doorstep.run import Run
from doorstep.settings import DEFAULT_RUN_TIME
from tests.support.compare import collect_by_key, records
from tests.support.faults import SimulatedCrash, stopping_before_commits
from tests.support.rows import STORED_AT, listing, point, station, write_tables


def test_maintenance_applies_steps_in_order_and_is_idempotent(
    spark, tmp_path, as_if_large, reported
):
    location = point(69.2, 41.3)
    price_fields = {"price_original": 10, "currency_original": "y.e."}
    listings = [
        listing(
            "latin",
            location=location,
            district="Olmazor tumani",
            nearest_metro_meters=1050,
        ),
        listing(
            "swapped",
            location=point(41.3, 69.2),
            district="Олмазор тумани",
            nearest_metro_meters=1050,
        ),
        listing(
            "rival",
            location=location,
            district="Bektemir tumani",
            nearest_metro_meters=5,
        ),
        listing("blank", location=point(69.2, 41.303), district=" "),
        listing("beyond", location=point(69.2, 41.306), nearest_metro_meters=334),
        listing(
            "nowhere",
            location=point(0, 0),
            geocode_status="geocoded",
            nearest_metro_meters=7,
            **price_fields,
        ),
        listing("rooms", title="3 xonali", price_uzs_normalized=1, **price_fields),
    ]
    rates = [
        ("1", "USD", 11_000, date(2023, 5, 1), STORED_AT),
        ("2", "USD", 12_500, date(2024, 1, 1), STORED_AT),
    ]
    warehouse_dir = write_tables(
        tmp_path,
        listings=listings,
        metro_stations=[station(1, 69.2, 41.309)],
        exchange_rates=rates,
    )
    Run(spark, warehouse_dir, warehouse_dir).adopt_listings()
    with stopping_before_commits(), pytest.raises(SimulatedCrash):
        maintain_listings(spark, warehouse_dir, warehouse_dir)
    for _ in range(2):
        result_df = maintain_listings(spark, warehouse_dir, warehouse_dir)
    now = DEFAULT_RUN_TIME
    repaired_columns = [
        "district",
        "nearest_metro_meters",
        "room_count",
        "price_uzs_normalized",
    ]
    assert collect_by_key(result_df, "id", *repaired_columns, "updated_at") == {
        "latin": ("Olmazor tumani", 1050, None, None, STORED_AT),
        "swapped": ("Olmazor tumani", 1001, None, None, now),
        "rival": ("Bektemir tumani", 1001, None, None, now),
        "blank": ("Olmazor tumani", 667, None, None, now),
        "beyond": (None, 334, None, None, STORED_AT),
        "nowhere": (None, None, None, 110_000, now),
        "rooms": (None, None, 3, 1, now),
    }
    assert (
        reported("maintain")["rows_updated"] == 5
        and reported("maintain")["locations_repaired"] == 2
    )
