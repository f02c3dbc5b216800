"""Tests for metro station upserts and nearest-station distances."""

import json
import random

from doorstep.operators import stations
from tests.support import brute_force
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import JANUARY, STORED_AT, frame, listing, point, station


def node(node_id: object, name: object = "Bekat", **overrides) -> dict:
    return {
        "type": "node",
        "id": node_id,
        "lon": 69.0,
        "lat": 41.0,
        "tags": {"name": name},
        **overrides,
    }


def test_merge_keeps_latest_valid_record_per_station(spark):
    invalid_elements = [
        node(1, " "),
        node(1, 5),
        node(1, type="way"),
        node(1, lon="east"),
        node(1, lat=None),
        node("n/a"),
        node(8.5),
        "x",
    ]
    responses = [
        (1, json.dumps({"elements": [node(1, "first"), node(3, "new")]})),
        (
            2,
            json.dumps(
                {
                    "elements": [
                        node(1, "second"),
                        node("1", " third ", lon="69.5"),
                        *invalid_elements,
                    ]
                }
            ),
        ),
        (3, json.dumps({"elements": [node(4)]})[:-1]),
        (4, json.dumps({"elements": node(5)})),
        (5, None),
    ]
    existing_df = frame(spark, "metro_stations", [station(1, 0, 0), station(2, 1, 1)])
    merged_df = stations.merge_station_responses(
        existing_df, frame(spark, "station_responses", responses * 2)
    )
    assert collect_tuples(merged_df, "id", "name", "location.lon", "action") == [
        (1, "third", 69.5, "updated"),
        (2, "Bekat 2", 1, "kept"),
        (3, "new", 69, "inserted"),
    ]


def test_station_is_selected_by_distance_in_degrees_and_measured_in_meters(spark):
    stations_df = frame(
        spark,
        "metro_stations",
        [station(1, 69.01, 41), station(3, 69, 41.009), station(2, 69, 41.009)],
    )
    location = point(69, 41)
    listings_df = frame(
        spark,
        "listings",
        [
            listing("due", location=location),
            listing("done", location=location, nearest_metro_meters=5),
            listing("lost"),
        ],
    )
    filled_df = stations.fill_station_distances(listings_df, stations_df, JANUARY)
    assert collect_by_key(
        filled_df,
        "id",
        "station.id AS station_id",
        "nearest_metro_meters",
        "updated_at",
    ) == {
        "due": (2, 1001, JANUARY),
        "done": (None, 5, STORED_AT),
        "lost": (None, None, STORED_AT),
    }
    nearest_by_meters_df = stations.nearest_stations(
        listings_df.filter("id != 'done'"), stations_df, count=5
    )
    assert collect_tuples(nearest_by_meters_df, "rank", "station_id", "meters") == [
        (1, 1, 839),
        (2, 2, 1001),
        (3, 3, 1001),
    ]


def test_nearest_stations_match_brute_force_with_many_stations_and_distant_listings(
    spark,
):
    rng = random.Random(8)
    station_points = [
        point(round(rng.gauss(69.3, 0.05), 3), round(rng.gauss(41.3, 0.05), 3))
        for _ in range(2000)
    ]
    listing_points = [
        point(rng.gauss(69.3, stddev), rng.gauss(41.3, stddev))
        for stddev in [0.05, 20] * 100
    ] + station_points[:50]
    stations_df = frame(
        spark,
        "metro_stations",
        [station(n, **location) for n, location in enumerate(station_points)],
    )
    listings_df = frame(
        spark,
        "listings",
        [listing(n, location=location) for n, location in enumerate(listing_points)],
    )
    distances = brute_force.pairwise_distances_meters(listing_points + station_points)[
        : len(listing_points), len(listing_points) :
    ].round()
    expected = [
        (str(n), rank, station_id, row[station_id])
        for n, row in enumerate(distances)
        for rank, station_id in enumerate(row.argsort(stable=True)[:3], 1)
    ]
    assert collect_tuples(
        stations.nearest_stations(listings_df, stations_df),
        "id",
        "rank",
        "station_id",
        "meters",
    ) == sorted(expected)


def test_empty_station_table_produces_no_distances(spark):
    listings_df = frame(spark, "listings", [listing("a", location=point(69, 41))])
    stations_df = frame(spark, "metro_stations", [])
    assert collect_tuples(
        stations.fill_station_distances(listings_df, stations_df, JANUARY).drop(
            "station"
        )
    ) == collect_tuples(listings_df)
    assert collect_tuples(stations.nearest_stations(listings_df, stations_df)) == []
