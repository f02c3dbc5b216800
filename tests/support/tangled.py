"""Small synthetic feeds in which many rows supersede earlier ones, regardless of arrival order."""

import random
from itertools import count, product
from pathlib import Path

from tests.support.rows import (
    geocode_response,
    crawl,
    hit,
    hours,
    listing,
    offer,
    page,
    probe,
    station,
    write_tables,
)

NUM_ADS = 120


def write_overlapping_feeds(folder: Path, seed: int = 0) -> str:
    """Write three weeks of crawls, probes and geocoder responses for a small set of ads, a third of which are already stored."""
    rng, counter = random.Random(seed), count()

    def next_timestamp(day: int):
        return hours(24 * day + next(counter) / 1000)

    def random_offer(title: str) -> dict:
        address_params = [
            {"name": "Manzil", "value": f"Olmazor {rng.randrange(20)}"}
        ] * (rng.random() < 0.4)
        ad_id = min(rng.randrange(NUM_ADS), rng.randrange(NUM_ADS))
        return offer(ad_id, title=title, price=rng.randrange(99), params=address_params)

    def random_page_body(title: str) -> list:
        return [random_offer(title) for _ in range(rng.choice([0, *[4] * 12]))] + [
            "banner"
        ] * (rng.random() < 0.08)

    def random_geocode_response(lookup_id: int) -> dict:
        geocode_hit = hit(
            lon=69 + lookup_id / 512,
            address={"country_code": "uz", "suburb": rng.choice(["A", "B", None])},
        )
        body, status = rng.choice(
            [([geocode_hit], 200), ([geocode_hit], 200), ([], 200), (None, 503)]
        )
        query = f"Olmazor {rng.randrange(20)}, Tashkent, Uzbekistan"
        return geocode_response(lookup_id, query, body, status) | {
            "fetched_at": next_timestamp(rng.randrange(21))
        }

    def random_status() -> str:
        return rng.choice(["active", "active", "active", "inactive", "sold"])

    return write_tables(
        folder,
        crawls=[
            crawl(300 * day, started_at=hours(24 * day), default_status=random_status())
            for day in range(21)
        ],
        page_attempts=[
            page(
                300 * day,
                page_number,
                random_page_body(f"{day}/{attempt}"),
                attempt,
                rng.choice([*[200] * 9, 404, 503]),
            )
            | {"fetched_at": next_timestamp(day)}
            for day, page_number, attempt in product(range(21), (1, 2, 3), (1, 2, 3))
            if rng.random() < 0.7
        ],
        probe_attempts=[
            probe(
                str(ad_id),
                rng.choice([200, 200, 403, 404, 503]),
                attempt,
                sweep,
                next_timestamp(7 * sweep + attempt),
            )
            for sweep, ad_id, attempt in product(range(3), range(NUM_ADS), (1, 2, 3))
            if rng.random() < 0.4
        ],
        geocode_responses=map(random_geocode_response, range(70)),
        metro_stations=[station(1, 69.2, 41.309)],
        listings=[
            listing(
                ad_id,
                status=random_status(),
                price_original=ad_id,
                address_raw=f"Olmazor {ad_id % 20}",
                district="Old",
            )
            for ad_id in range(0, NUM_ADS, 3)
        ],
    )
