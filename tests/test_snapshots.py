"""Tests that republishing the snapshot rewrites only the month partitions that changed."""

from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep.functions.sql import assign
from doorstep.plans.loading import publish_listings_snapshot
from doorstep.run import Run
from doorstep.schemas import LISTING_COLUMNS
from doorstep.sources.counters import Counters
from doorstep.sources.tables import read_table
from doorstep.sources.versioned import VersionedTable
from tests.support.compare import collect_tuples
from tests.support.faults import SimulatedCrash, stopping_before_commits
from tests.support.rows import arrow_table, listing, write_tables


def month_start(month: int) -> datetime:
    return datetime(2023, month, 1, tzinfo=UTC)


def month_boundary_listings(month: int, **columns) -> list[dict]:
    """Return two listings, created at the first and last microsecond of the month."""
    timestamps = month_start(month), month_start(month + 1) - timedelta(microseconds=1)
    return [
        listing(f"{month}{suffix}", created_at=timestamp, **columns)
        for suffix, timestamp in zip("ab", timestamps)
    ]


def list_partition_folders(output_dir: str, version: int) -> list[str]:
    partition_dirs = Path(output_dir).glob(
        f"listings_snapshot/data/write=v{version}-*/status=*/month=*"
    )
    return sorted(f"{path.parent.name}/{path.name}" for path in partition_dirs)


def assert_snapshot_matches(spark, output_dir: str, listings_dir: str) -> None:
    snapshot_df = VersionedTable(spark, f"{output_dir}/listings_snapshot").read()
    assert collect_tuples(snapshot_df, *LISTING_COLUMNS) == collect_tuples(
        read_table(spark, listings_dir, "listings")
    )


@pytest.fixture
def run(spark, tmp_path) -> Run:
    """Return a run whose output directory contains listings from May to August and their snapshot."""
    listings = [row for month in range(5, 9) for row in month_boundary_listings(month)]
    run = Run(
        spark, write_tables(tmp_path / "in", listings=listings), f"{tmp_path}/out"
    )
    run.adopt_listings()
    publish_listings_snapshot(spark, run.input_dir, run.output_dir)
    return run


def sell(run: Run, predicate: str) -> None:
    run.update_listings(
        "sell",
        partial(assign, status="'sold'"),
        Counters(),
        due=predicate,
        changed="true",
    )


def test_rewrites_only_changed_months_and_reads_in_single_scan(
    spark, run, reported, capsys
):
    partitions_by_predicate = {
        "id = '6b'": ["status=active/month=2023-06-01", "status=sold/month=2023-06-01"],
        "id = '6a'": ["status=sold/month=2023-06-01"],
        "id RLIKE '[578]'": [
            f"status=sold/month=2023-0{month}-01" for month in (5, 7, 8)
        ],
    }
    for version, (predicate, expected_partitions) in enumerate(
        partitions_by_predicate.items(), 2
    ):
        sell(run, predicate)
        publish_listings_snapshot(spark, run.input_dir, run.output_dir)
        assert list_partition_folders(run.output_dir, version) == expected_partitions
        assert_snapshot_matches(spark, run.output_dir, run.output_dir)
    assert reported("snapshot") == {
        "months_written": 3,
        "months_removed": 0,
        "months_kept": 1,
    }

    VersionedTable(spark, f"{run.output_dir}/listings_snapshot").read().filter(
        "status = 'sold'"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema") == 1
        and "PartitionFilters" in plan
        and "Exchange" not in plan
    )


def test_unchanged_listings_create_no_new_version(spark, run, reported):
    publish_listings_snapshot(spark, run.input_dir, run.output_dir)
    assert VersionedTable(spark, f"{run.output_dir}/listings_snapshot").number == 1
    assert reported("snapshot") == {
        "months_written": 0,
        "months_removed": 0,
        "months_kept": 4,
    }


def test_interrupted_publish_preserves_previous_snapshot_and_can_be_retried(spark, run):
    sell(run, "id = '7a'")
    with stopping_before_commits(), pytest.raises(SimulatedCrash):
        publish_listings_snapshot(spark, run.input_dir, run.output_dir)
    assert_snapshot_matches(spark, run.output_dir, run.input_dir)
    publish_listings_snapshot(spark, run.input_dir, run.output_dir)
    assert_snapshot_matches(spark, run.output_dir, run.output_dir)


def test_snapshot_tracks_added_modified_and_emptied_parquet_files(
    spark, tmp_path, reported
):
    (table_dir := tmp_path / "listings.parquet").mkdir()
    steps = [
        (
            "old",
            month_boundary_listings(5, status="{odd}*") + month_boundary_listings(6),
            (2, 0, 0),
        ),
        (
            "new",
            [listing("late", created_at=month_start(6)), *month_boundary_listings(7)],
            (2, 0, 1),
        ),
        ("new", month_boundary_listings(8), (2, 1, 1)),
        ("new", [], (0, 1, 2)),
    ]
    for file_stem, listings, expected_counts in steps:
        pq.write_table(
            arrow_table("listings", listings), table_dir / f"{file_stem}.parquet"
        )
        publish_listings_snapshot(spark, str(tmp_path), f"{tmp_path}/out")
        assert tuple(reported("snapshot").values()) == expected_counts
        assert_snapshot_matches(spark, f"{tmp_path}/out", str(tmp_path))
