"""Tests for repeated runs of the scheduled incremental refresh."""

import json
from pathlib import Path

import pytest

from doorstep.incremental.answers import find_newly_removed_ids
from doorstep.plans.refresh import scheduled_refresh
from doorstep.plans.schedule import Schedule
from doorstep.run import Run
from doorstep.sources.tables import read_table
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.faults import (
    SimulatedCrash,
    corrupt_preserving_metadata,
    stopping_before_commits,
)
from tests.support.refreshes import land_rows, expected_scheduled_records
from tests.support.rows import (
    geocode_response,
    crawl,
    frame,
    hit,
    hours,
    listing,
    offer,
    page,
    probe,
    station,
    write_tables,
)
from tests.support.tangled import write_overlapping_feeds


def test_out_of_order_rows_are_processed_exactly_once(spark, tmp_path):
    source_dir = write_overlapping_feeds(tmp_path / "all")
    output_dir = f"{tmp_path}/out"
    for run_index in range(3):
        input_dir = land_rows(
            source_dir, tmp_path / "landing", f"hash($at) % 3 = {run_index}"
        )
        records_df = scheduled_refresh(
            spark, input_dir, output_dir, hours(1000 + run_index)
        )
        # Corrupt the processed page, probe and geocode files so that a later run fails if it rereads them.
        for feed in ("page_attempts", "probe_attempts", "geocode_responses"):
            corrupt_preserving_metadata(
                Path(f"{input_dir}/{feed}.parquet/{run_index}.parquet")
            )
    expected = expected_scheduled_records(
        source_dir, [f"hash($at) % 3 <= {run_index}" for run_index in range(3)]
    )
    assert (
        collect_tuples(records_df) == expected
        and len({record[:2] for record in expected}) == 12
    )


def test_long_crawl_resumes_across_runs_with_broadcast_disabled(
    spark, tmp_path, as_if_large
):
    crawl_pages = [
        page(1, page_number, [offer(40 * page_number + pos) for pos in range(45)])
        for page_number in range(1, 41)
    ]
    for batch in (crawl_pages[:19] + crawl_pages[20:30], crawl_pages[19:]):
        input_dir = write_tables(
            tmp_path / "in", crawls=[crawl(1, max_pages=35)], page_attempts=batch
        )
        records_df = scheduled_refresh(spark, input_dir, f"{tmp_path}/out")
    assert collect_tuples(records_df, "int(source_id)", "run") == [
        (offer_id, 1 if offer_id < 805 else 2) for offer_id in range(40, 1445)
    ]


def test_late_probes_read_only_matching_sweep_and_id_range_partitions(spark, tmp_path):
    def collect_removed_ids(step: int, attempts: list[dict]) -> list[tuple]:
        run = Run(spark, str(tmp_path), str(tmp_path))
        return collect_tuples(
            find_newly_removed_ids(
                run, "probes", step, frame(spark, "probe_attempts", attempts)
            )
        )

    first_batch = [
        probe("1", 404),
        probe("1", 404, sweep=2),
        probe("x", 200, 2, sweep=2),
        probe("1048576", 404, sweep=2),
    ]
    assert collect_removed_ids(1, first_batch) == [("1",), ("1048576",)]
    for partition in ("part=1/section=0", "part=2/section=1048576"):
        (data_file,) = tmp_path.glob(f"probes/probe_answers/{partition}/*.parquet")
        corrupt_preserving_metadata(data_file)
    assert collect_removed_ids(
        2, [probe("1", 404, sweep=2), probe("x", 404, sweep=2)]
    ) == [("x",)]


def test_interrupted_run_resumes_first_and_refresh_without_new_data_is_noop(
    spark, tmp_path
):
    node = {"type": "node", "id": 2, "lon": 1, "lat": 2, "tags": {"name": "B"}}
    tables = {
        "listings": [listing(9)],
        "metro_stations": [station(1, 69.2, 41.309)],
        "station_responses": [(1, json.dumps({"elements": [node]}))],
        "geocode_responses": [
            geocode_response(1, "Olmazor, Tashkent, Uzbekistan", [hit()])
        ],
        "probe_attempts": [probe("9", 404)],
    }
    initial_pages = [
        page(1, 1, [offer(1, title="Olmazor"), offer(2, title="\0")]),
        page(1, 3, [offer(4)]),
    ]
    initial_pages += [page(1, 4, ["banner"]), page(2, 1, [offer(9)])]
    input_dir = output_dir = write_tables(
        tmp_path, crawls=[crawl(1)], page_attempts=initial_pages, **tables
    )
    schedule = Schedule(Run(spark, input_dir, output_dir))
    with stopping_before_commits(
        lambda version: version.label == "schedule/1"
    ) as interrupted_paths:
        for _ in range(4):
            with pytest.raises(SimulatedCrash):
                scheduled_refresh(spark, input_dir, output_dir, hours(100))
            assert (
                schedule.completed() == []
                and collect_tuples(schedule.listing_records()) == []
            )
            assert [
                read_table(spark, input_dir, name).count()
                for name in ("listings", "metro_stations")
            ] == [1, 1]
    assert {Path(path).name for path in interrupted_paths} == {
        "listings",
        "metro_stations",
        "withheld_records",
        "run_counters",
    }

    # Deliver the missing page and crawl 2's settings along with all earlier rows, then redeliver everything later.
    for hour, has_delivery in ((200, True), (200, False), (300, True), (400, False)):
        if has_delivery:
            write_tables(
                tmp_path,
                crawls=map(crawl, (1, 2)),
                page_attempts=[*initial_pages, page(1, 2, [offer(3)])],
                **tables,
            )
        records_df = scheduled_refresh(spark, input_dir, output_dir, hours(hour))
    assert collect_tuples(records_df, "run", "job", "source_id", "line IS NULL") == [
        *[(1, "distances", "1", False), (1, "geocode", "1", False)],
        *[
            (1, "ingest", "1", False),
            (1, "ingest", "2", True),
            (1, "retire", "9", False),
        ],
        *[
            (2, "geocode", "9", False),
            (2, "ingest", "3", False),
            (2, "ingest", "4", False),
            (2, "ingest", "9", False),
        ],
    ]

    first_run, second_run, _, noop_run = schedule.completed()
    assert [run.counters["rows_loaded"] for run in schedule.completed()] == [2, 3, 0, 0]
    for completed_run, expected in (
        (first_run, ("inactive", hours(100))),
        (noop_run, ("active", hours(200))),
    ):
        assert (
            collect_by_key(
                schedule.read("listings", completed_run),
                "source_id",
                "status",
                "updated_at",
            )["9"]
            == expected
        )
    assert collect_tuples(schedule.read("listings", noop_run)) == collect_tuples(
        schedule.read("listings", second_run)
    )
    assert (
        noop_run.versions["listings"] == 3
        and schedule.read("run_counters", noop_run).count() == 36
    )
    assert collect_tuples(
        schedule.run.table("rejected_offers").read(), "page", "reject_reason"
    ) == [(4, "shape")]
    export_dirs = [
        str(path.parent.relative_to(output_dir))
        for path in sorted(Path(output_dir).glob("exports/*/*/apply.sql"))
    ]
    assert export_dirs == [
        first_run.listing_export,
        second_run.listing_export,
        first_run.station_export,
        second_run.station_export,
    ]
