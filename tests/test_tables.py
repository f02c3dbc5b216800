"""Tests for versioned tables and landing file ingestion."""

import gzip
import json
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from doorstep.plans.crawling import import_landing_files
from doorstep.plans.loading import publish_listings_snapshot
from doorstep.schemas import LISTING_COLUMNS
from doorstep.sources.counters import Counters
from doorstep.sources.files import new_scratch_folder
from doorstep.sources.layouts import TableLayout
from doorstep.sources.tables import read_table
from doorstep.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows, records, collect_tuples
from tests.support.rows import frame, hours, listing, page, read_rows, write_tables

KEY_VALUE_SCHEMA = "key string, value int"


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_folder(spark, "trial")
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "trial")


def test_readers_see_only_committed_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    counters = Counters(total="sum(value)", given=7)
    table.publish(
        counters.watch(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])), counters=counters
    )
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(0, 100, 1, 4).selectExpr(
                "'b' AS key", "if(id < 99, 2, raise_error('stopped')) AS value"
            )
        )

    reader = VersionedTable(spark, str(tmp_path))
    assert collect_tuples(reader.read()) == [("a", 1)] and reader.version.counters == {
        "total": 1,
        "given": 7,
    }
    reader.publish(reader.read().selectExpr("key", "value + 1 AS value"))
    assert collect_tuples(reader.read()) == [("a", 2)] and collect_tuples(
        reader.read(1)
    ) == [("a", 1)]


def test_concurrent_writer_fails_instead_of_losing_rows(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.publish(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.publish(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_tuples(VersionedTable(spark, str(tmp_path)).read()) == [("a", 1)]


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("one", "one", "two", "two"):
        VersionedTable(spark, str(tmp_path)).append(
            frame(spark, KEY_VALUE_SCHEMA, [(label, 1)]), label
        )
    assert collect_tuples(VersionedTable(spark, str(tmp_path)).read()) == [
        ("one", 1),
        ("two", 1),
    ]


def test_patch_upserts_and_deletes_without_rewriting_other_partitions(
    spark, tmp_path, either_size
):
    table, layout, expected = (
        VersionedTable(spark, str(tmp_path)),
        TableLayout(["key"], ["left(key, 1)"]),
        {"z": 0},
    )
    layout.publish(table, frame(spark, KEY_VALUE_SCHEMA, expected.items()))
    for changes in (
        {"a": 1, "a2": 1, "x": None},
        {"a": None, "c": 3},
        {},
        {"a2": None, "c": 4},
        {"a": 5},
    ):
        unaffected_partitions = [
            folder
            for folder in table.version.folders
            if folder[-1] not in {key[0] for key in changes}
        ]
        layout.patch(
            table,
            layout.stage(frame(spark, KEY_VALUE_SCHEMA, changes.items())),
            keep="value IS NOT NULL",
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_tuples(table.read()) == sorted(expected.items())
        assert (
            table.version.folders[: len(unaffected_partitions)] == unaffected_partitions
        )
        assert sorted(folder[-1] for folder in table.version.folders) == sorted(
            {key[0] for key in expected}
        )
    assert collect_tuples(table.read(2)) == [("a", 1), ("a2", 1), ("z", 0)]


def test_first_upsert_partitions_unpartitioned_table_with_arbitrary_keys(
    spark, tmp_path
):
    keys = ["", "007", "a/b=c%", "A", "a", "уй", "x" * 300, "2024-01-01"]
    table = VersionedTable(spark, str(tmp_path))
    layout = TableLayout(["key"], ["key"])
    table.publish(frame(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in keys]))
    for value, changed_keys in enumerate((keys[:1], keys[::2]), 1):
        layout.upsert(
            table,
            frame(spark, KEY_VALUE_SCHEMA, [(key, value) for key in changed_keys]),
        )
    assert collect_tuples(table.read()) == sorted(
        (key, 0 if index % 2 else 2) for index, key in enumerate(keys)
    )
    assert all("/part=" in folder for folder in table.version.folders)


def test_snapshot_preserves_all_values(spark, tiny_dir, tmp_path):
    listing_rows = read_rows(tiny_dir, "listings") + [
        listing(status, status=status) for status in ("007", "a/b=c%", " Sold ", "")
    ]
    input_dir = write_tables(tmp_path / "in", listings=listing_rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        summary_df = publish_listings_snapshot(spark, input_dir, output_dir)
    assert {status for (status,) in collect_tuples(summary_df, "status")} == {
        row["status"] for row in listing_rows
    }
    snapshot_df = (
        VersionedTable(spark, f"{output_dir}/listings_snapshot")
        .read()
        .fillna({"status": ""})
    )
    assert collect_tuples(snapshot_df, *LISTING_COLUMNS) == collect_tuples(
        read_table(spark, input_dir, "listings")
    )
    assert list(
        tmp_path.glob(
            "out/listings_snapshot/data/*/status=active/month=2023-06-01/*.parquet"
        )
    )


def test_landing_import_is_idempotent_and_preserves_values(spark, tmp_path):
    requests = [
        page(1, 1, 'line\r\nbreak "q" \\ уй 🏠') | {"fetched_at": hours(1.000001)},
        page(1, 2, None, status=None),
        page(30, 1, ""),
    ]
    line1, line2, line3 = (
        json.dumps(request, default=lambda timestamp: timestamp.isoformat())
        for request in requests
    )
    # Synthetic lines, deliberately malformed for this test.
    corrupt_lines = [
        line1[:-1],
        line1[:-1],
        line1 + line2,
        line1.replace("200", '"OK"'),
        "{}",
        "[]",
        "<html>",
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    for day in ("2024-01-01", "2024-01-02"):
        (landing_dir / f"day={day}").mkdir(parents=True)
    (landing_dir / "day=2024-01-01/a.jsonl").write_text(
        "\n".join([line1, line2, line1, *corrupt_lines])
    )
    (landing_dir / "day=2024-01-02/b.jsonl.gz").write_bytes(
        gzip.compress(line3.encode())
    )

    for _ in range(2):
        report_rows = collect_tuples(
            import_landing_files(spark, str(landing_dir), output_dir)
        )
        assert [row[1:] for row in report_rows] == [
            (10, 7, 1, 2, len(requests[0]["body"])),
            (1, 0, 0, 1, 0),
        ]
        assert_same_rows(
            records(read_table(spark, output_dir, "page_attempts")), requests
        )
        quarantined_rows = collect_tuples(
            VersionedTable(spark, f"{output_dir}/corrupt_lines").read(), "corrupt_line"
        )
        assert quarantined_rows == sorted((line,) for line in set(corrupt_lines))


def test_incremental_import_counts_only_its_own_lines_and_preserves_existing_rows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "estate", page_attempts=[page(1, 1, "{}"), page(1, 9, "{}")]
    )
    for batch_id, page_numbers in enumerate([(1, 2, 3), (4,)]):
        lines = (
            json.dumps(
                page(1, page_number, "{}"),
                default=lambda timestamp: timestamp.isoformat(),
            )
            for page_number in page_numbers
        )
        (tmp_path / f"{batch_id}/day=2024-01-01").mkdir(parents=True)
        (tmp_path / f"{batch_id}/day=2024-01-01/a.jsonl").write_text("\n".join(lines))
        report_df = import_landing_files(spark, f"{tmp_path}/{batch_id}", data_dir)
        assert collect_tuples(report_df, "lines", "repeated_lines", "rows_written") == [
            (len(page_numbers), 0, len(page_numbers))
        ]
    assert collect_tuples(read_table(spark, data_dir, "page_attempts"), "page") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]
