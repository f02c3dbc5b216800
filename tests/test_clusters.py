"""Compare property clusters and hotspots with brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np

from doorstep.operators.duplicates import property_clusters
from doorstep.operators.neighbourhoods import listing_hotspots
from tests.support import brute_force
from tests.support.compare import collect_by_key
from tests.support.rows import frame, listing, point, read_rows


def clusters_by_brute_force(listings: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in listings:
        attributes = [
            row.get(column)
            for column in (
                "location",
                "property_type",
                "living_area_m2",
                "price_original",
                "currency_original",
            )
        ]
        if None not in attributes:
            groups[(*attributes[0].values(), *attributes[1:])].append(row["id"])
        normalized_description = " ".join(
            (row.get("description") or "").lower().split()
        )
        if len(normalized_description) >= 50:
            groups[normalized_description].append(row["id"])
    source_by_id = {row["id"]: row["source"] for row in listings}
    components = brute_force.components(source_by_id, groups.values())
    return {
        listing_id: (
            min(members),
            len(members),
            len({source_by_id[member] for member in members}),
        )
        for listing_id, members in components.items()
    }


def hotspots_by_brute_force(listings: list[dict], one_in: int = 2000) -> dict:
    listings = [row for row in listings if row.get("location")]
    adjacency = (
        brute_force.pairwise_distances_meters([row["location"] for row in listings])
        <= 200
    )
    core_mask = adjacency.sum(axis=1) >= max(5, len(listings) / one_in)
    core_neighbours = [np.flatnonzero(row & core_mask).tolist() for row in adjacency]
    core_indices = np.flatnonzero(core_mask).tolist()
    components = brute_force.components(
        core_indices, (core_neighbours[n] for n in core_indices)
    )
    hotspot_ids = {
        n: min(listings[member]["id"] for member in members)
        for n, members in components.items()
    }
    return {
        row["id"]: (
            "core" if is_core else "border" if neighbours else "noise",
            min((hotspot_ids[n] for n in neighbours), default=None),
        )
        for row, is_core, neighbours in zip(listings, core_mask, core_neighbours)
    }


def test_clusters_match_brute_force_on_sample_listings(spark, data_dir):
    listings = read_rows(data_dir, "listings")
    clusters_df = property_clusters(frame(spark, "listings", listings))
    assert collect_by_key(
        clusters_df, "id", "cluster_id", "cluster_size", "sources"
    ) == clusters_by_brute_force(listings)


def test_clusters_are_transitive_across_attribute_and_description_matches(
    spark, as_if_large
):
    attributes = {
        "property_type": "house",
        "living_area_m2": 90,
        "currency_original": "USD",
    }
    chain = [
        listing(
            f"chain{n * 7 % 12}",
            location=point(1, 1),
            price_original=n // 2,
            description=f"{(n + 1) // 2} {'uy ' * 20}",
            **attributes,
        )
        for n in range(12)
    ]
    boilerplate = [
        listing(
            f"copy{n}",
            source=f"s{n % 3}",
            description=["Ҳовли  ", "ҳовли\n"][n % 2] * 10,
        )
        for n in range(200)
    ]
    singletons = [
        listing(f"short{n}", description="x" * 49, location=point(1, 1), **attributes)
        for n in range(2)
    ]
    signed_zeros = [
        listing(f"zero{n}", location=point(zero, 0), price_original=1, **attributes)
        for n, zero in enumerate([0.0, -0.0])
    ]
    listings = chain + boilerplate + singletons + signed_zeros
    actual = collect_by_key(
        property_clusters(frame(spark, "listings", listings)),
        "id",
        "cluster_id",
        "cluster_size",
        "sources",
    )
    assert actual == clusters_by_brute_force(listings)
    assert (actual["chain5"], actual["copy7"], actual["short1"]) == (
        ("chain0", 12, 1),
        ("copy0", 200, 3),
        ("short1", 1, 1),
    )


def test_hotspots_match_brute_force_on_skewed_listings(spark, harsh_dir):
    listings = read_rows(harsh_dir, "listings")
    hotspots_df = listing_hotspots(frame(spark, "listings", listings), one_in=400)
    assert collect_by_key(
        hotspots_df, "id", "role", "hotspot_id"
    ) == hotspots_by_brute_force(listings, one_in=400)


def test_elongated_hotspot_spans_the_antimeridian(spark, as_if_large):
    rng = random.Random(11)
    street_points = [
        point((179.99 + n * 0.0004 + 180) % 360 - 180, 0) for n in range(50)
    ]
    random_points = [
        point(rng.uniform(179.98, 180), rng.uniform(0, 0.02)) for _ in range(120)
    ]
    listings = [
        listing(f"{rng.random():.8f}", location=location)
        for location in street_points + random_points
    ] + [listing("unlocated")]
    expected = hotspots_by_brute_force(listings)
    assert {role for role, _ in expected.values()} == {"core", "border", "noise"}
    assert (
        collect_by_key(
            listing_hotspots(frame(spark, "listings", listings)),
            "id",
            "role",
            "hotspot_id",
        )
        == expected
    )
