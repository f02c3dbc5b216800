"""Explicit schemas for the feeds and stored tables. Schema inference is never used."""

POINT = "struct<lon: double, lat: double>"
PRICE = "decimal(18,2)"
AREA = "decimal(12,2)"

# An ad is identified by its source and its source-assigned id.
AD_KEY = ["source", "source_id"]

# The same columns, ordered for grouping and joins. Spark sorts fastest when the first key has high cardinality.
AD_SORT_KEY = ["source_id", "source"]

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "crawls": {
        "crawl_id": "bigint",
        "started_at": "timestamp",
        "category_url": "string",
        "category_id": "int",
        "max_pages": "int",
        "property_type": "string",
        "default_status": "string",
        "usd_to_uzs_rate": "double",
    },
    "page_attempts": {
        "crawl_id": "bigint",
        "page": "int",
        "attempt": "int",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
    "raw_offers": {
        "crawl_id": "bigint",
        "pos": "int",
        "offer_id": "bigint",
        "url": "string",
        "title": "string",
        "price": "struct<value: double, currency: string>",
        "params": "array<struct<name: string, value: string>>",
    },
    "load_batches": {
        "batch_id": "bigint",
        "pos": "int",
        "seen_at": "timestamp",
        "source": "string",
        "source_id": "string",
        "property_type": "string",
        "title": "string",
        "price_original": "double",
        "currency_original": "string",
        "price_uzs_normalized": "double",
        "land_area_sotix": "double",
        "living_area_m2": "double",
        "address_raw": "string",
        "status": "string",
    },
    "listings": {
        "id": "string",
        "source": "string",
        "source_id": "string",
        "property_type": "string",
        "deal_type": "string",
        "title": "string",
        "description": "string",
        "price_original": PRICE,
        "currency_original": "string",
        "price_uzs_normalized": PRICE,
        "price_usd_normalized": PRICE,
        "land_area_sotix": AREA,
        "living_area_m2": AREA,
        "room_count": "smallint",
        "address_raw": "string",
        "district": "string",
        "location": POINT,
        "nearest_metro_meters": "int",
        "geocode_status": "string",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "probe_attempts": {
        "sweep_id": "bigint",
        "source_id": "string",
        "attempt": "int",
        "http_status": "int",
        "probed_at": "timestamp",
    },
    "geocode_responses": {
        "lookup_id": "bigint",
        "query_text": "string",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
    "station_responses": {"response_id": "bigint", "body": "string"},
    "metro_stations": {"id": "bigint", "name": "string", "location": POINT},
    "exchange_rates": {
        "id": "string",
        "currency_code": "string",
        "rate_to_uzs": "decimal(18,6)",
        "rate_date": "date",
        "created_at": "timestamp",
    },
}

# Logs that both external producers and Doorstep's own jobs append to.
FEEDS = ("page_attempts", "raw_offers", "load_batches")

LISTING_COLUMNS = list(TABLE_SCHEMAS["listings"])
FLAT_LISTING_COLUMNS = [
    "location.*" if column == "location" else column for column in LISTING_COLUMNS
]

# Columns read or written by ingestion, listing retirement, geocoding and distance calculation.
MAINTENANCE_COLUMNS = [
    name
    for name in LISTING_COLUMNS
    if name not in ("deal_type", "description", "price_usd_normalized", "room_count")
]

# Maximum length, in code points, of each length-limited column.
MAX_TEXT_LENGTHS = {
    "source": 50,
    "source_id": 100,
    "property_type": 20,
    "deal_type": 20,
    "currency_original": 10,
    "district": 120,
    "geocode_status": 20,
    "status": 20,
    "currency_code": 8,
}


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
