"""Tests for exporting changes to an already populated database. All listings and stations are synthetic."""

import json
import os
import shutil
from pathlib import Path

from doorstep.plans import exchange, refresh
from doorstep.sources.versioned import VersionedTable
from tests.support.compare import collect_tuples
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


def test_each_job_exports_only_its_own_columns_once(spark, tmp_path, reported):
    offers = [
        offer(1, title="Olmazor", price={"value": 5, "currency": "UZS"}),
        offer(2, title="a\x00b"),
        offer(3),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        crawls=[crawl(1, property_type="house")],
        page_attempts=[page(1, 1, offers)],
        geocode_responses=[
            geocode_response(
                1, "Olmazor, Tashkent, Uzbekistan", [hit(lon="69.0", lat="1e-7")]
            )
        ],
        metro_stations=[station(1, 69, 0)],
        listings=[
            listing(3, title="a\\b\tc\r\n\v"),
            listing("mute\t"),
            listing("x" * 101),
            listing(4, title="wait"),
        ],
    )
    for _ in range(2):
        exported_df = exchange.export_listing_changes(
            spark, input_dir, f"{tmp_path}/out"
        )
    assert [
        (job, source_id, line and line.split("\t")[2:])
        for job, _, source_id, line in collect_tuples(exported_df)
    ] == [
        ("distances", "1", ["0"]),
        ("geocode", "1", ["69", "0.0000001", "Olmazor tumani", r"\N", "geocoded"]),
        ("geocode", "mute\t", [*[r"\N"] * 4, "not_found"]),
        ("geocode", "x" * 101, None),
        (
            "ingest",
            "1",
            ["house", "Olmazor", "5.00", "UZS", "5.00", *[r"\N"] * 3, "active"],
        ),
        ("ingest", "2", None),
        ("ingest", "3", [r"\N", r"a\\b\tc\r\n" + "\v", *[r"\N"] * 6, "active"]),
    ]
    rejected_df = VersionedTable(spark, f"{tmp_path}/out/withheld_records").read()
    assert collect_tuples(rejected_df, "job", "reject_reason") == [
        ("geocode", "too_long"),
        ("ingest", "nul_character"),
    ]

    partitions = sorted(
        path.name for path in tmp_path.glob("out/exports/listings/*/records-*/job=*")
    )
    assert partitions == ["job=distances", "job=geocode", "job=ingest"]
    script_lines = (
        (Path(reported("export")["folder"]) / "apply.sql").read_text().splitlines()
    )
    ingest_sql, geocode_sql, distances_sql = (
        line for line in script_lines if line.startswith("WHEN MATCHED")
    )
    assert (
        "address_raw = coalesce(given.address_raw, stored.address_raw)" in ingest_sql
        and "title" not in ingest_sql
    )
    assert (
        "location = ST_Point(given.lon, given.lat, 4326)" in geocode_sql
        and "location" not in distances_sql
    )


def test_export_is_identical_before_and_after_refresh(spark, tiny_dir, tmp_path):
    warehouse_dir = str(shutil.copytree(tiny_dir, tmp_path / "estate"))
    os.chmod(warehouse_dir, 0o700)
    before = collect_tuples(
        exchange.export_listing_changes(spark, warehouse_dir, warehouse_dir)
    )
    refresh.full_refresh(spark, warehouse_dir, warehouse_dir)
    assert {record[0] for record in before} == {
        "ingest",
        "retire",
        "geocode",
        "distances",
    }
    assert (
        collect_tuples(
            exchange.export_listing_changes(spark, warehouse_dir, warehouse_dir)
        )
        == before
    )
    assert (
        collect_tuples(
            exchange.export_listing_changes(spark, warehouse_dir, run_time=hours(9000))
        )
        == before
    )
    assert len(list(tmp_path.glob("estate/exports/listings/*"))) == 1


def test_backfills_unexported_refreshes_in_order(spark, tmp_path):
    for run_number in (1, 2):
        not_found_probes = [
            probe(str(source_id), 404) for source_id in range(1, run_number + 1)
        ]
        warehouse_dir = write_tables(
            tmp_path,
            listings=[listing(source_id, title="wait") for source_id in (1, 2)],
            probe_attempts=not_found_probes,
        )
        refresh.full_refresh(spark, warehouse_dir, warehouse_dir, hours(run_number))
    for _ in range(2):
        assert collect_tuples(
            exchange.export_listing_changes(spark, warehouse_dir, warehouse_dir), "line"
        ) == [("board\t2\tinactive",)]
    file_contents = [
        path.read_text()
        for path in sorted(tmp_path.glob("exports/listings/*/records-*/job=*/part-*"))
    ]
    assert file_contents == ["board\t1\tinactive\n", "board\t2\tinactive\n"]


def test_station_export_includes_only_fetched_stations(spark, tmp_path):
    names = {1: "A\tB", 3: "\0"}
    nodes = [
        {"type": "node", "id": n, "lon": 69.25, "lat": 41, "tags": {"name": name}}
        for n, name in names.items()
    ]
    warehouse_dir = write_tables(
        tmp_path,
        metro_stations=[station(1, 0, 0), station(2, 0, 0)],
        station_responses=[(1, json.dumps({"elements": nodes}))] * 2,
    )
    exported_df = exchange.export_station_changes(spark, warehouse_dir, warehouse_dir)
    assert collect_tuples(exported_df) == [
        (1, "updated", "1\tA\\tB\t69.25\t41"),
        (3, "inserted", None),
    ]
    (script_path,) = tmp_path.glob("exports/stations/*/apply.sql")
    assert (
        "WHEN NOT MATCHED THEN INSERT (id, name, location)" in script_path.read_text()
    )
