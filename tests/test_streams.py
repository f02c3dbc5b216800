"""Tests for late data, duplicate rows and crash recovery in the streaming jobs.

Tests that use the `play` fixture deliver two batches. The job crashes before each commit of the second
batch and restarts from its on-disk state alone, which also verifies that no result is lost or duplicated.
"""

import os
from functools import partial
from itertools import batched
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from doorstep.functions.sql import assign
from doorstep.plans import steps, streams
from doorstep.run import Run
from doorstep.session import ROCKSDB_STATE_SETTINGS, session_settings
from doorstep.sources.counters import Counters
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming import listings, monitors, sightings
from doorstep.streaming.replay import replay
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    records,
    collect_tuples,
)
from tests.support.faults import (
    SimulatedCrash,
    corrupt_preserving_metadata,
    stopping_before_commits,
)
from tests.support.refreshes import land_rows, expected_weekly_listings
from tests.support.rows import (
    STORED_AT,
    geocode_response,
    arrow_table,
    crawl,
    hit,
    hours,
    listing,
    offer,
    page,
    probe,
    read_rows,
    sighting,
    station,
    write_tables,
)
from tests.support.tangled import write_overlapping_feeds


def land(landing_dir: Path, file_stem: str, feeds: dict[str, list]) -> None:
    for feed, rows in feeds.items():
        (landing_dir / feed).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(feed, rows), landing_dir / feed / f"{file_stem}.parquet"
        )


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that runs a job over two input batches and returns the result after each."""

    def run_batches(
        job_class, first_batch: dict, second_batch: dict, **tables
    ) -> tuple[DataFrame, DataFrame]:
        input_dir = write_tables(tmp_path / "in", **tables)
        landing_dir = tmp_path / "landing"

        def run_job() -> DataFrame:
            job = job_class(Run(spark, input_dir, str(tmp_path / "out")))
            job.drain(str(landing_dir))
            return job.result()

        land(landing_dir, "first", first_batch)
        initial_df = run_job()
        land(landing_dir, "second", second_batch)
        with stopping_before_commits() as crashes:
            while True:
                previous_crash_count = len(crashes)
                try:
                    return initial_df, run_job()
                except StreamingQueryException:
                    assert len(crashes) > previous_crash_count

    return run_batches


def test_late_pages_extend_or_invalidate_crawl_results(play):
    first_batch = [
        page(1, 2, [offer(2, price=20, title="from crawl 1")]),
        page(2, 1, [offer(2, price=21), offer(7, price=70), offer(3)], attempt=2),
    ]
    first_batch += [page(3, 1, [offer(4, price=41)])]
    second_batch = [
        page(1, 1, [offer(4, price=40, title="from crawl 1")]),
        page(2, 1, None, status=404),
        page(3, 2, ["banner"]),
        *first_batch,
    ]
    initial_df, final_df = play(
        listings.IngestListings,
        {"page_attempts": first_batch},
        {"page_attempts": second_batch},
        crawls=map(crawl, (1, 2, 3)),
        listings=[listing(7, price_original=1)],
    )
    assert collect_by_key(initial_df, "source_id", "price_original") == {
        "2": 21,
        "3": None,
        "4": 41,
        "7": 70,
    }
    assert collect_by_key(final_df, "source_id", "price_original", "title") == {
        "2": (20, "from crawl 1"),
        "4": (41, "from crawl 1"),
        "7": (1, None),
    }
    assert collect_by_key(final_df, "source_id", "updated_at")["7"] == STORED_AT
    assert set(collect_tuples(final_df, "source_id", "id")) < set(
        collect_tuples(initial_df, "source_id", "id")
    )


def test_new_listing_id_is_stable_across_runs(spark, tmp_path):
    run = Run(
        spark,
        write_tables(tmp_path / "in", crawls=[crawl(1), crawl(2)]),
        str(tmp_path / "out"),
    )
    results = []
    for crawl_id in (1, 2):
        land(
            tmp_path / "landing",
            str(crawl_id),
            {"page_attempts": [page(crawl_id, 1, [offer(5)])]},
        )
        job = listings.IngestListings(run, clock=partial(hours, crawl_id))
        job.drain(str(tmp_path / "landing"))
        results += collect_tuples(job.result(), "id", "created_at", "updated_at")
    assert results == [
        (results[0][0], hours(1), hours(1)),
        (results[0][0], hours(1), hours(2)),
    ]


def test_late_probe_with_lower_attempt_number_reverts_retirement(play):
    first_batch = [
        probe("undone", 404, attempt=2),
        probe("twice", 404, attempt=2),
        probe("twice", 404, sweep=2),
        probe("late", 200, attempt=2),
    ]
    second_batch = [
        probe("undone", 403),
        probe("twice", 200),
        probe("late", 404),
        *first_batch,
    ]
    listing_rows = map(listing, ("undone", "twice", "late"))
    initial_df, final_df = play(
        listings.RetireListings,
        {"probe_attempts": first_batch},
        {"probe_attempts": second_batch},
        listings=listing_rows,
    )
    assert collect_by_key(initial_df, "id", "retired") == {
        "undone": True,
        "twice": True,
        "late": False,
    }
    assert collect_by_key(final_df, "id", "retired") == {
        "undone": False,
        "twice": True,
        "late": True,
    }
    assert collect_by_key(final_df, "id", "status", "updated_at")["undone"] == (
        "active",
        STORED_AT,
    )


def test_uses_latest_geocode_response_regardless_of_arrival_order(play):
    format_query = "Olmazor {}, Tashkent, Uzbekistan".format
    first_batch = [
        geocode_response(1, format_query("undone"), [hit()]),
        geocode_response(5, format_query("kept"), [hit()]),
        geocode_response(2, format_query("found"), []),
    ]
    second_batch = [
        geocode_response(6, format_query("undone"), None, status=503),
        geocode_response(3, format_query("kept"), []),
        geocode_response(7, format_query("found"), [hit()]),
    ]
    listing_rows = [
        *(
            listing(name, address_raw=f"Olmazor {name}", nearest_metro_meters=9)
            for name in ("undone", "kept", "found")
        ),
        listing("blank"),
    ]
    initial_df, final_df = play(
        listings.GeocodeListings,
        {"geocode_responses": first_batch},
        {"geocode_responses": second_batch},
        listings=listing_rows,
        metro_stations=[station(1, 69.2, 41.309)],
    )
    assert collect_by_key(initial_df, "id", "outcome") == {
        "undone": "geocoded",
        "kept": "geocoded",
        "found": "not_found",
        "blank": "not_found",
    }
    assert collect_by_key(
        final_df, "id", "outcome", "district", "nearest_metro_meters"
    ) == {
        "undone": ("pending", None, 9),
        "kept": ("geocoded", "Olmazor tumani", 1001),
        "found": ("geocoded", "Olmazor tumani", 1001),
        "blank": ("not_found", None, None),
    }


def test_late_batch_does_not_overwrite_newer_sighting(play):
    newer_row = sighting(
        1, 0, "a", seen_at=hours(900), price_original=float("nan"), status="sold"
    )
    stale_row = sighting(
        2, 0, "a", seen_at=hours(1), price_original=5.0, address_raw=""
    )
    _, final_df = play(
        sightings.LatestSightings,
        {"load_batches": [newer_row]},
        {"load_batches": [stale_row, sighting(2, 1, None)]},
    )
    assert collect_tuples(final_df) == [
        ("board", "a", None, None, "sold", "", hours(1), hours(900))
    ]


def test_new_listing_is_emitted_once(play):
    first_batch = [sighting(1, 1, "a"), sighting(1, 0, "a"), sighting(1, 2, "stored")]
    second_batch = [
        *first_batch,
        sighting(2, 0, "a", seen_at=hours(-5)),
        sighting(2, 1, "stored "),
        sighting(2, 2, None),
    ]
    _, final_df = play(
        sightings.NewListings,
        {"load_batches": first_batch},
        {"load_batches": second_batch},
        listings=[listing("stored", status="sold")],
    )
    assert collect_tuples(final_df, "source_id", "batch_id", "pos") == [
        ("a", 1, 0),
        ("stored ", 2, 1),
    ]


def test_price_alerts_skip_stale_rows_duplicates_and_currency_changes(play):
    def make_sighting(
        batch_id: int, pos: int, seen_hour: int, price: float, currency: str = "USD"
    ) -> dict:
        return sighting(
            batch_id,
            pos,
            "a",
            seen_at=hours(seen_hour),
            price_original=price,
            currency_original=currency,
        )

    first_batch = [
        make_sighting(1, 0, 10, 100.0),
        make_sighting(1, 1, 10, 90.0),
        make_sighting(1, 2, 11, 80.0),
    ]
    second_batch = [
        *first_batch,
        make_sighting(2, 0, 5, 1.0),
        make_sighting(2, 1, 12, 70.0),
        make_sighting(2, 1, 12, 70.0),
        make_sighting(2, 2, 13, 9e5, "UZS"),
        make_sighting(2, 3, 14, 8e5, "UZS"),
    ]
    _, final_df = play(
        sightings.PriceChanges,
        {"load_batches": first_batch},
        {"load_batches": second_batch},
    )
    assert collect_tuples(final_df, "batch_id", "pos", "old_price", "new_price") == [
        (1, 1, 100, 90),
        (1, 2, 90, 80),
        (2, 1, 80, 70),
        (2, 3, 9e5, 8e5),
    ]


def test_late_sighting_merges_two_sessions(play):
    first_batch = [
        sighting(1, pos, "a", seen_at=hours(seen_hour))
        for pos, seen_hour in enumerate([0, 0, 144, 216.001])
    ]
    second_batch = [*first_batch, sighting(2, 0, "a", seen_at=hours(72))]
    initial_df, final_df = play(
        sightings.ListingSpells,
        {"load_batches": first_batch},
        {"load_batches": second_batch},
    )
    assert len(collect_tuples(initial_df)) == 3
    assert collect_tuples(final_df, "first_seen_at", "last_seen_at", "sightings") == [
        (hours(0), hours(144), 4),
        (hours(216.001), hours(216.001), 1),
    ]


def test_late_requests_are_counted_in_their_event_time_window(play):
    first_batch = {
        "probe_attempts": [
            probe("a", 404, at=hours(0.99)),
            probe("b", 403, at=hours(900)),
        ]
    }
    second_batch = {
        **first_batch,
        "page_attempts": [page(0, 1, None, status=None)],
        "geocode_responses": [geocode_response(1, "q", None)],
    }
    _, final_df = play(monitors.FetchHealth, first_batch, second_batch)
    assert collect_tuples(final_df) == [
        ("geocoder", hours(1), 1, 1, 0, 0, 0, 0),
        ("pages", hours(0), 1, 0, 0, 0, 1, 0),
        ("probes", hours(0), 1, 0, 0, 0, 0, 1),
        ("probes", hours(900), 1, 0, 1, 0, 0, 0),
    ]


def test_detects_false_retirements_regardless_of_arrival_order(play):
    def make_sightings(batch_id: int, source_id: str, *seen_hours: float) -> list[dict]:
        return [
            sighting(batch_id, pos, source_id, seen_at=hours(seen_hour))
            for pos, seen_hour in enumerate(seen_hours)
        ]

    first_batch = {
        "probe_attempts": [probe("a", 404)],
        "load_batches": make_sightings(1, "b", 0, 30, 30, 72, 72.001)
        + make_sightings(2, "a", 50),
    }
    second_batch = {
        "probe_attempts": [probe("a", 404), probe("b", 404, attempt=4)],
        "load_batches": make_sightings(2, "a", 50) + make_sightings(3, "a", 2),
    }
    initial_df, final_df = play(monitors.FalseRetirements, first_batch, second_batch)
    assert collect_by_key(initial_df, "source_id", "seen_again_at", "sightings") == {
        "a": (hours(50), 1)
    }
    assert collect_by_key(final_df, "source_id", "seen_again_at", "sightings") == {
        "a": (hours(2), 2),
        "b": (hours(30), 3),
    }


def test_small_batch_reads_only_affected_partition_and_uses_no_state_store(
    spark, tmp_path
):
    job = monitors.FetchHealth(Run(spark, str(tmp_path), str(tmp_path / "out")))
    landing_dir = tmp_path / "landing"
    land(
        landing_dir,
        "history",
        {
            "probe_attempts": [
                probe(str(n), 200, at=hours(n % 5 * 24)) for n in range(5000)
            ]
        },
    )
    job.drain(str(landing_dir))
    # Corrupt every daily partition except the first, so reading any of them fails.
    for data_file in sorted(tmp_path.glob(f"out/{job.name}/requests/part=*/*.parquet"))[
        1:
    ]:
        data_file.write_text("corrupted for this test")
    land(landing_dir, "late", {"probe_attempts": [probe("late", 200), probe("0", 200)]})
    job.drain(str(landing_dir))
    assert list(collect_by_key(job.result(), "hour_start", "requests").values()) == [
        1001,
        1000,
        1000,
        1000,
        1000,
    ]
    assert not (tmp_path / f"out/{job.name}/checkpoint/state").exists()


def test_listing_streams_preserve_each_others_updates(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        crawls=[crawl(1), crawl(2)],
        metro_stations=[station(1, 69.2, 41.309)],
    )
    ingest_job, retire_job, geocode_job = (
        job_class(Run(spark, input_dir, str(tmp_path / "out")))
        for job_class in (
            listings.IngestListings,
            listings.RetireListings,
            listings.GeocodeListings,
        )
    )
    job_batches = [
        (geocode_job, [geocode_response(1, "Olmazor, Tashkent, Uzbekistan", [hit()])]),
        (
            ingest_job,
            [
                page(
                    1,
                    1,
                    [
                        offer(1, title="Olmazor", price=10),
                        offer(2, price=20),
                        offer(3, price=30),
                    ],
                )
            ],
        ),
        (geocode_job, []),
        (retire_job, [probe("2", 404), probe("3", 404)]),
        (
            ingest_job,
            [
                page(1, 2, [offer(4, price=40)]),
                page(2, 1, [offer(1, price=11), offer(3, price=30)]),
            ],
        ),
        (retire_job, [probe("3", 200, sweep=2)]),
    ]
    for batch_id, (job, rows) in enumerate(job_batches):
        land(tmp_path / "landing", str(batch_id), dict.fromkeys(job.feeds, rows))
        job.drain(str(tmp_path / "landing"))
    assert collect_by_key(
        retire_job.result(),
        "source_id",
        "price_original",
        "status",
        "district",
        "nearest_metro_meters",
    ) == {
        "1": (11, "active", "Olmazor tumani", 1001),
        "2": (20, "inactive", None, None),
        "3": (30, "active", None, None),
        "4": (40, "active", None, None),
    }


def test_quarantines_only_offers_from_effective_attempts_regardless_of_arrival_order(
    spark, play, tmp_path
):
    first_batch = [page(1, 1, [offer(1)]), page(2, 1, ["stale", "stale"], attempt=2)]
    second_batch = [
        page(1, 1, ["ignored"], attempt=2),
        page(2, 1, [offer(2), {"id": 3}]),
    ]
    play(
        listings.IngestListings,
        {"page_attempts": first_batch},
        {"page_attempts": second_batch},
        crawls=[crawl(1), crawl(2)],
    )
    assert collect_tuples(
        VersionedTable(spark, f"{tmp_path}/out/rejected_offers").read()
    ) == [(2, 1, 1, 1, "url", '{"id":3}')]


def test_weekly_cycles_share_one_table_and_resume_after_crash(spark, tmp_path):
    week_hours = 7 * 24
    input_dir = write_tables(
        tmp_path / "in",
        crawls=[crawl(1), crawl(2, started_at=hours(week_hours))],
        page_attempts=[
            page(1, 1, [offer(1), offer(2)]),
            page(2, 1, [offer(2), offer(3, title="Olmazor")]),
        ],
        probe_attempts=[
            probe("1", 404, at=hours(week_hours - 1)),
            probe("2", 404, at=hours(week_hours + 1)),
        ],
        geocode_responses=[
            geocode_response(1, "Olmazor, Tashkent, Uzbekistan", [hit()])
        ],
        metro_stations=[station(1, 69.2, 41.309)],
    )
    crash_in_second_week = stopping_before_commits(
        lambda version: version.label == "ingest_cycle/1"
    )
    with crash_in_second_week, pytest.raises(StreamingQueryException):
        streams.stream_shared_listings(spark, input_dir, f"{tmp_path}/out")
    result_df = streams.stream_shared_listings(spark, input_dir, f"{tmp_path}/out")
    assert collect_by_key(
        result_df,
        "source_id",
        "status",
        "nearest_metro_meters",
        "created_at",
        "updated_at",
    ) == {
        "1": ("inactive", None, hours(week_hours), hours(week_hours)),
        "2": ("active", None, hours(week_hours), hours(2 * week_hours)),
        "3": ("active", 1001, hours(2 * week_hours), hours(2 * week_hours)),
    }


def test_backfill_resumes_after_crash(spark, tiny_dir, tmp_path):
    with stopping_before_commits(lambda version: version.number == 2), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_price_changes(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        streams.stream_price_changes(spark, tiny_dir, str(tmp_path)),
        "stream_price_changes",
        tiny_dir,
    )


def test_two_query_backfill_resumes_after_either_query_crashes(spark, tmp_path):
    input_dir = write_overlapping_feeds(tmp_path / "in")
    output_dir = f"{tmp_path}/out"

    class UpstreamCrashJob(listings.RetireListings):
        def news(self, batch: DataFrame, batch_id: int) -> DataFrame:
            if batch_id == 1:
                raise SimulatedCrash
            return batch

    with pytest.raises(StreamingQueryException):
        replay(UpstreamCrashJob(Run(spark, input_dir, output_dir)))
    assert (
        not spark.streams.active
        and VersionedTable(spark, f"{output_dir}/listings").number == 2
    )
    with stopping_before_commits(), pytest.raises(StreamingQueryException):
        streams.stream_retire_listings(spark, input_dir, output_dir)
    assert not spark.streams.active
    assert_matches_sql(
        streams.stream_retire_listings(spark, input_dir, output_dir),
        "stream_retire_listings",
        input_dir,
    )


@pytest.mark.parametrize(
    "name, job_class, columns",
    [
        ("stream_ingest_listings", listings.IngestListings, steps.LOADED_COLUMNS),
        ("stream_retire_listings", listings.RetireListings, steps.RETIRED_COLUMNS),
        ("stream_geocode_listings", listings.GeocodeListings, steps.GEOCODED_COLUMNS),
    ],
)
def test_incremental_runs_process_new_files_that_supersede_earlier_results(
    spark, tmp_path, name, job_class, columns
):
    source_dir = write_overlapping_feeds(tmp_path / "all")
    for bucket in range(4):
        input_dir = land_rows(
            source_dir,
            tmp_path / "in",
            f"hash($at) % 4 = {bucket} OR hash($at) % 11 = 0",
        )
        with session_settings(spark, LARGE_DATA_SETTINGS if bucket == 2 else {}):
            result_df = replay(
                job_class(Run(spark, input_dir, f"{tmp_path}/out")), arrivals=1
            )
    assert_matches_sql(result_df.selectExpr(*columns), name, source_dir)


def test_reprocesses_grown_feed_file_and_skips_unchanged_file(
    spark, tiny_dir, tmp_path
):
    rows = sorted(
        read_rows(tiny_dir, "load_batches"),
        key=lambda row: (row["batch_id"], row["pos"]),
    )
    for landed_rows in (rows[: len(rows) // 2], rows):
        input_dir = write_tables(
            tmp_path / "in",
            listings=read_rows(tiny_dir, "listings"),
            load_batches=landed_rows,
        )
        streams.stream_new_listings(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(
        streams.stream_new_listings(spark, input_dir, f"{tmp_path}/out"),
        "stream_new_listings",
        tiny_dir,
    )
    assert VersionedTable(spark, f"{tmp_path}/out/new_listings").number == 6


def test_rows_late_for_weekly_cycle_match_on_time_result_and_preserve_other_updates(
    spark, tmp_path
):
    source_dir = write_overlapping_feeds(tmp_path / "all")
    output_dir = f"{tmp_path}/out"
    ids_by_source_id = {}
    on_time_condition = "hash($at) % 2 = 0 AND $at < '2024-01-11'"
    for condition in (
        on_time_condition,
        f"NOT ({on_time_condition}) AND $at < '2024-01-13'",
        "$at >= '2024-01-13'",
    ):
        input_dir = land_rows(source_dir, tmp_path / "in", condition)
        result_df = streams.stream_shared_listings(spark, input_dir, output_dir)
        assert all(
            ids_by_source_id.setdefault(source_id, listing_id) == listing_id
            for source_id, listing_id in collect_tuples(result_df, "source_id", "id")
        )
        if condition == on_time_condition:
            set_title = partial(assign, title="'renamed'")
            Run(spark, input_dir, output_dir).update_listings(
                "rename", set_title, Counters(), due="id = '0'", changed="true"
            )
    column_overrides = {
        "lon": "location.lon",
        "lat": "location.lat",
        "title": "if(id = '0', 'renamed', title)",
    }
    select_list = ", ".join(
        f"{column_overrides.get(name, name)} AS {name}"
        for name in result_df.drop("id").columns
    )
    assert_same_rows(
        records(result_df.drop("id")), expected_weekly_listings(source_dir, select_list)
    )


@pytest.mark.parametrize(
    "job", [streams.stream_ingest_listings, streams.stream_shared_listings]
)
def test_pages_are_deferred_until_their_crawl_config_arrives(spark, tmp_path, job):
    pages = [
        page(1, 1, [offer(1, price=10)]),
        page(2, 1, [offer(1, price=11), offer(2, price=20)]),
    ]
    pages += [
        page(3, 1, [offer(3, price=30)]),
        page(3, 2, ["banner"]),
        page(4, 1, [offer(4)]),
    ]
    input_dir = write_tables(tmp_path / "in", page_attempts=pages)
    prices = []
    for crawl_ids in ([1], [1, 2], [1, 2, 3]):
        pq.write_table(
            arrow_table("crawls", map(crawl, crawl_ids)), f"{input_dir}/crawls.parquet"
        )
        prices.append(
            collect_by_key(
                job(spark, input_dir, f"{tmp_path}/out"), "source_id", "price_original"
            )
        )
    assert prices == [{"1": 10}, {"1": 11, "2": 20}, {"1": 11, "2": 20, "3": 30}]
    assert collect_tuples(
        VersionedTable(spark, f"{tmp_path}/out/rejected_offers").read(),
        "crawl_id",
        "page",
    ) == [(3, 2)]


def make_feed_rows(batch_id: int, listing_ids: range) -> dict[str, list]:
    """Build one batch of rows per feed for the given listing IDs."""
    pages = enumerate(batched(map(offer, listing_ids), 1000), 1)
    return {
        "page_attempts": [
            page(1000 * batch_id, page_number, list(offers))
            for page_number, offers in pages
        ],
        "probe_attempts": [
            probe(str(listing_id), 404, sweep=batch_id) for listing_id in listing_ids
        ],
        "geocode_responses": [
            geocode_response(listing_id, str(listing_id), [])
            for listing_id in listing_ids
        ],
        "load_batches": [
            sighting(batch_id, listing_id, str(listing_id))
            for listing_id in listing_ids
        ],
    }


KEYED_JOBS = [
    listings.IngestListings,
    listings.RetireListings,
    listings.GeocodeListings,
]
KEYED_JOBS += [sightings.NewListings, sightings.ListingSpells]


@pytest.mark.parametrize("job_class", KEYED_JOBS)
def test_batch_updates_state_only_for_its_keys_without_rereading_earlier_rows(
    spark, tmp_path, job_class
):
    job = job_class(
        Run(
            spark,
            write_tables(tmp_path / "in", crawls=map(crawl, (1000, 2000))),
            f"{tmp_path}/out",
        )
    )
    (feed,) = job.feeds
    for batch_id, listing_ids in enumerate((range(10_000), range(9500, 10_500)), 1):
        for existing_file in [
            *tmp_path.glob("landing/*/*.parquet"),
            *Path(job.folder).rglob("*.parquet"),
        ]:
            corrupt_preserving_metadata(existing_file)
        land(
            tmp_path / "landing",
            str(batch_id),
            {feed: make_feed_rows(batch_id, listing_ids)[feed]},
        )
        queries = job.drain(f"{tmp_path}/landing")
    state_operators = [
        operator for query in queries for operator in query.lastProgress.stateOperators
    ]
    assert {operator.numRowsUpdated for operator in state_operators} == {1000}
    assert min(operator.numRowsTotal for operator in state_operators) == 10_500


def test_cluster_defaults_to_rocksdb_state_store(spark, tmp_path):
    default_session = spark.newSession()
    for config_key in ROCKSDB_STATE_SETTINGS:
        default_session.conf.unset(config_key)
    land(tmp_path / "landing", "only", {"load_batches": [sighting(1, 0, "a")]})
    with mock.patch("doorstep.session.is_single_machine", return_value=False):
        (query,) = sightings.LatestSightings(
            Run(default_session, str(tmp_path), f"{tmp_path}/out")
        ).drain(f"{tmp_path}/landing")
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(
        default_session.conf.get(config_key, None)
        for config_key in ROCKSDB_STATE_SETTINGS
    )


def test_two_query_job_runs_with_processing_time_trigger(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", listings=map(listing, "ab"))
    job = listings.RetireListings(Run(spark, input_dir, f"{tmp_path}/out"))
    queries = job.start(f"{tmp_path}/landing", processingTime="200 milliseconds")
    statuses = []
    try:
        for batch_id, rows in enumerate(
            [[probe("a", 404, attempt=2)], [probe("a", 200), probe("b", 404)]]
        ):
            land(tmp_path / "drafts", str(batch_id), {"probe_attempts": rows})
            os.renames(
                tmp_path / "drafts/probe_attempts",
                tmp_path / f"landing/probe_attempts/{batch_id}",
            )
            for query in queries:
                query.processAllAvailable()
            statuses.append(collect_by_key(job.result(), "id", "status"))
    finally:
        for query in queries:
            query.stop()
    assert statuses == [
        {"a": "inactive", "b": "active"},
        {"a": "active", "b": "inactive"},
    ]


def test_retried_batch_does_not_overwrite_another_jobs_later_write(spark, tmp_path):
    run = Run(
        spark, write_tables(tmp_path / "in", listings=[listing("a")]), f"{tmp_path}/out"
    )
    land(tmp_path / "landing", "only", {"probe_attempts": [probe("a", 404)]})

    class CrashAfterWriteJob(listings.RetireListings):
        def process(self, batch: DataFrame, label: str) -> None:
            super().process(batch, label)
            raise SimulatedCrash

    with pytest.raises(StreamingQueryException):
        CrashAfterWriteJob(run).drain(f"{tmp_path}/landing")
    run.update_listings(
        "relist",
        partial(assign, status="'active'"),
        Counters(),
        due="status = 'inactive'",
    )
    listings.RetireListings(run.at(run.time)).drain(f"{tmp_path}/landing")
    table = run.at(run.time).table("listings")
    assert [
        table.read(version.number).first().status for version in table.versions()
    ] == ["active", "inactive", "active"]


def test_stream_merges_into_newer_version_after_write_conflict(spark, tmp_path):
    run = Run(
        spark,
        write_tables(tmp_path / "in", listings=map(listing, "ab")),
        f"{tmp_path}/out",
    )
    land(
        tmp_path / "landing",
        "only",
        {"probe_attempts": [probe("a", 404), probe("b", 404)]},
    )

    class WriteConflictJob(listings.RetireListings):
        def changes(self, batch) -> DataFrame:
            if self.table.number == 1:
                mark_sold = partial(assign, status="'sold'")
                run.at(run.time).update_listings(
                    "sell", mark_sold, Counters(), due="id = 'b'", changed="true"
                )
            return super().changes(batch)

    WriteConflictJob(run).drain(f"{tmp_path}/landing")
    assert collect_by_key(WriteConflictJob(run).result(), "id", "status") == {
        "a": "inactive",
        "b": "sold",
    }
