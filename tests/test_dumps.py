"""Tests for database dump import and export. All dump lines are synthetic."""

import struct
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from doorstep.plans import exchange
from doorstep.sources.tables import read_table
from tests.support.compare import collect_tuples
from tests.support.rows import listing, point, write_tables


def test_edge_case_values_round_trip_through_export_and_import(
    spark, tmp_path, reported
):
    titles = ["", r"\N", "a\\nb", "\\\\\\", "tab\there\r\nline\v\f\b", " уй 🏠 ", None]
    listings = [
        listing(n, title=title, price_original="-0.01", location=point(-1e-7, 41.3))
        for n, title in enumerate(titles)
    ]
    listings.append(
        listing(
            "old", created_at=datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
        )
    )
    input_dir = write_tables(tmp_path / "in", listings=listings)
    output_dir = str(tmp_path / "out")
    exchange.export_listings_dump(spark, input_dir, output_dir)
    counts_df = exchange.import_database_dump(
        spark, str(Path(reported("export")["folder"]).parent), output_dir
    )
    assert collect_tuples(counts_df) == [("listings", 8)]
    assert collect_tuples(read_table(spark, output_dir, "listings")) == collect_tuples(
        read_table(spark, input_dir, "listings")
    )


def test_ewkb_points_and_timezone_aware_timestamps_are_parsed_exactly(spark, tmp_path):
    coordinates = [(69.2823996, 41.2418105), (-0.1, 0.0), (5e-324, -180.0)]
    lines = [
        f"{n}\tBekat\t0101000020E6100000{struct.pack('<2d', *lon_lat).hex().upper()}\n"
        for n, lon_lat in enumerate(coordinates)
    ]
    (tmp_path / "metro_stations.copy").write_text("".join(lines))
    (tmp_path / "exchange_rates.copy").write_text(
        "r1\tUSD\t12500.250000\t2024-01-02\t2024-01-02 09:30:00.5+05\n"
    )
    exchange.import_database_dump(spark, str(tmp_path), str(tmp_path))
    assert collect_tuples(
        read_table(spark, str(tmp_path), "metro_stations"), "location.*"
    ) == sorted(coordinates)
    assert collect_tuples(read_table(spark, str(tmp_path), "exchange_rates")) == [
        (
            "r1",
            "USD",
            Decimal("12500.25"),
            date(2024, 1, 2),
            datetime(2024, 1, 2, 4, 30, 0, 500000, tzinfo=UTC),
        )
    ]


@pytest.mark.parametrize(
    "line, complaint", [("1\tBekat", "3 columns"), ("1\tBekat\tPOINT(1 2)", "WGS 84")]
)
def test_rejects_malformed_dump(spark, tmp_path, line, complaint):
    (tmp_path / "metro_stations.copy").write_text(line)
    with pytest.raises(PySparkException, match=complaint):
        exchange.import_database_dump(spark, str(tmp_path), str(tmp_path))
    assert not (tmp_path / "metro_stations/versions").exists()
