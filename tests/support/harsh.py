"""Generate a synthetic, deliberately dirty and skewed copy of the sample tables.

A third of each large table is assigned to one hot key, many timestamps and coordinates are identical,
nullable columns are randomly set to null, and rows are duplicated to simulate redelivery.
"""

import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.schemas import TABLE_SCHEMAS
from tests.support.rows import hours, point, probe

HOT_AD_ID = "4900000017"

# Table name -> (primary key columns, other non-nullable columns).
_FIXED_COLUMNS = {
    "crawls": ("crawl_id", "started_at max_pages property_type default_status"),
    "page_attempts": ("crawl_id page attempt", "fetched_at"),
    "raw_offers": ("crawl_id pos", "offer_id url title params"),
    "load_batches": ("batch_id pos", "seen_at source status"),
    "listings": ("id", "source source_id status created_at updated_at"),
    "probe_attempts": ("sweep_id source_id attempt", "probed_at"),
    "geocode_responses": ("lookup_id", "query_text fetched_at"),
    "station_responses": ("response_id", ""),
    "metro_stations": ("id", "name location"),
    "exchange_rates": ("id", "currency_code rate_to_uzs rate_date created_at"),
}
_LOG_TABLES = (
    "page_attempts",
    "raw_offers",
    "load_batches",
    "probe_attempts",
    "geocode_responses",
    "station_responses",
)


def write_adversarial_copy(source_dir: str, target_dir: str) -> str:
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        key_columns, required_columns = (
            columns.split() for columns in _FIXED_COLUMNS[name]
        )
        rows = list(
            {
                tuple(row[column] for column in key_columns): row
                for row in table.to_pylist()
            }.values()
        )
        _SKEW_FUNCTIONS.get(name, lambda rows, chance: None)(rows, rng)
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in key_columns + required_columns
                    and rng.random() < 0.02
                }
            )
        if name in _LOG_TABLES:
            rows += rng.choices(rows, k=len(rows) // 20) + [rng.choice(rows)] * (
                len(rows) // 10
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
    return target_dir


def _skew_listings(rows: list[dict], chance: random.Random) -> None:
    for row in rows:
        draw = chance.random()
        if draw < 0.55:
            row.update(
                property_type="apartment",
                deal_type="sale",
                room_count=2,
                district="Velunzor tumani",
            )
            row["living_area_m2"] = Decimal(
                chance.choice(["50", "50", "50", "49", "51", "51.01", "70"])
            )
            row["price_uzs_normalized"] = Decimal(
                chance.randrange(400, 700) * 1_000_000
            )
        if draw < 0.33:
            row.update(
                location=point(69.28, 41.24),
                title="Shinam  XONADON",
                address_raw="Toshkent, Velunzor tumani",
            )
            row["created_at"] = row["created_at"].replace(
                day=1, hour=0, minute=0, second=0, microsecond=0
            )
        elif draw < 0.55:
            stddev = chance.choice([3e-6, 3e-3])
            row["location"] = point(
                chance.gauss(69.283, stddev), chance.gauss(41.241, stddev)
            )
        elif draw < 0.7:
            row.update(
                location=None,
                geocode_status=None,
                address_raw="Toshkent, Velunzor tumani",
            )
        elif draw < 0.71:
            row["location"] = chance.choice(
                [
                    point(179.9999, 0),
                    point(-179.9999, 0),
                    point(10, 90),
                    point(429.28, 41.24),
                ]
            )
        elif draw < 0.72:
            row.update(
                price_original=Decimal("9999999999999999.99"),
                updated_at=row["created_at"] - timedelta(days=3),
            )


def _skew_sightings(rows: list[dict], chance: random.Random) -> None:
    for row in rows:
        if chance.random() < 0.33:
            row.update(
                source="board",
                source_id=HOT_AD_ID,
                price_original=float(100 + row["seen_at"].day % 3),
            )
            row.update(
                currency_original="USD",
                seen_at=row["seen_at"].replace(minute=0, second=0),
            )


def _skew_probes(rows: list[dict], chance: random.Random) -> None:
    for sweep in range(len(rows) // 3):
        rows.append(
            probe(
                HOT_AD_ID,
                chance.choice([200, 200, 200, 404, 503]),
                sweep=sweep,
                at=hours(chance.randrange(744)),
            )
        )


def _skew_offers(rows: list[dict], chance: random.Random) -> None:
    for i, row in enumerate(rows):
        if chance.random() < 0.33:
            row.update(crawl_id=rows[0]["crawl_id"], pos=100_000 + i)


_SKEW_FUNCTIONS = {
    "listings": _skew_listings,
    "load_batches": _skew_sightings,
    "probe_attempts": _skew_probes,
    "raw_offers": _skew_offers,
}
