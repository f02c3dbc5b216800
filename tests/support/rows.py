"""Builders for test rows and small tables. All ads, addresses and responses in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.schemas import TABLE_SCHEMAS, ddl

STORED_AT = datetime(2023, 6, 1, tzinfo=UTC)
JANUARY = datetime(2024, 1, 1, tzinfo=UTC)


def hours(count: float) -> datetime:
    """Return the timestamp `count` hours after the start of January 2024."""
    return JANUARY + timedelta(hours=count)


def point(lon: float, lat: float) -> dict:
    return {"lon": lon, "lat": lat}


def listing(name: object, **columns) -> dict:
    """Build an active listing from the crawled site, using `name` as both `id` and `source_id`."""
    defaults = {
        "id": str(name),
        "source": "board",
        "source_id": str(name),
        "status": "active",
    }
    return {**defaults, "created_at": STORED_AT, "updated_at": STORED_AT, **columns}


def flat(
    name: object,
    lon: float,
    lat: float,
    price: float = 1000,
    area: float = 50,
    **columns,
) -> dict:
    """Build a listing for a two-room apartment for sale at the given coordinates."""
    defaults = {
        "property_type": "apartment",
        "deal_type": "sale",
        "room_count": 2,
        "location": point(lon, lat),
    }
    return listing(
        name,
        **{
            **defaults,
            "price_uzs_normalized": price,
            "living_area_m2": area,
            **columns,
        },
    )


def sighting(batch_id: int, pos: int, source_id: str | None, **columns) -> dict:
    batch_fields = {"batch_id": batch_id, "pos": pos, "seen_at": hours(batch_id)}
    return {
        **batch_fields,
        "source": "board",
        "source_id": source_id,
        "status": "active",
        **columns,
    }


def crawl(crawl_id: int, **columns) -> dict:
    settings = {
        "max_pages": 10,
        "property_type": "apartment",
        "default_status": "active",
        "usd_to_uzs_rate": 12500.0,
    }
    return {"crawl_id": crawl_id, "started_at": JANUARY, **settings, **columns}


def offer(offer_id: object, **members) -> dict:
    return {
        "id": offer_id,
        "url": f"https://www.board.example/{offer_id}",
        "title": f"Uy {offer_id}",
        **members,
    }


def page(
    crawl_id: int,
    page_number: int,
    body: list | str | None,
    attempt: int = 1,
    status: int | None = 200,
) -> dict:
    """Build a page attempt row. A list `body` is serialized as a well-formed page containing those offers."""
    body_text = (
        json.dumps({"data": body, "metadata": {}}) if isinstance(body, list) else body
    )
    request = {"crawl_id": crawl_id, "page": page_number, "attempt": attempt}
    return {
        **request,
        "http_status": status,
        "body": body_text,
        "fetched_at": hours(crawl_id),
    }


def probe(
    source_id: str,
    status: int | None,
    attempt: int = 1,
    sweep: int = 1,
    at: datetime = JANUARY,
) -> dict:
    return {
        "sweep_id": sweep,
        "source_id": source_id,
        "attempt": attempt,
        "http_status": status,
        "probed_at": at,
    }


def hit(**members) -> dict:
    address = {"country_code": "uz", "suburb": "Olmazor tumani", "city": "Toshkent"}
    return {
        "lon": "69.2",
        "lat": "41.3",
        "importance": 0.5,
        "display_name": "Olmazor, Toshkent",
        "address": address,
        **members,
    }


def geocode_response(
    lookup_id: int, query: str, body: list | str | None, status: int | None = 200
) -> dict:
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "lookup_id": lookup_id,
        "query_text": query,
        "http_status": status,
        "body": body_text,
        "fetched_at": hours(lookup_id),
    }


def station(station_id: int, lon: float, lat: float) -> dict:
    return {
        "id": station_id,
        "name": f"Bekat {station_id}",
        "location": point(lon, lat),
    }


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or a table name; columns missing from a dict row are null."""
    return spark.createDataFrame(arrow_table(schema, rows))


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(ddl(schema) if schema in TABLE_SCHEMAS else schema)
    )
    row_dicts = [
        dict(row) if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    for row in row_dicts:
        assert row.keys() <= set(arrow_schema.names)
        for column in arrow_schema:
            if pa.types.is_decimal(column.type) and row.get(column.name) is not None:
                row[column.name] = Decimal(str(row[column.name]))
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to an input folder as Parquet. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def evaluate(
    spark: SparkSession, expression: str, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression on the `value` column for each of `values`, preserving input order."""
    result_df = frame(
        spark, f"place int, value {data_type}", enumerate(values)
    ).selectExpr("place", expression)
    return [result for _, result in sorted(result_df.collect(), key=lambda row: row[0])]
