"""Check that merging changes too large to broadcast does not shuffle unchanged listings."""

from doorstep.operators import geocoding, probes
from doorstep.plans.refresh import scheduled_refresh
from doorstep.run import Run
from doorstep.scaling.staging import stage
from doorstep.sources.layouts import TableLayout
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.listings import IngestListings
from tests.support.compare import collect_tuples
from tests.support.rows import (
    JANUARY,
    geocode_response,
    crawl,
    frame,
    hit,
    listing,
    offer,
    page,
    write_tables,
)
from tests.support.shuffles import (
    broadcast_only_bitmaps,
    recording_writes,
    count_shuffled_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"
AD_IDS = [str(1_000_000_000 + n) for n in range(1000)]


def run_small_merge(spark, path: str) -> int:
    """Update, insert and delete some keys, check the table, and return the number of rows shuffled."""
    table = VersionedTable(spark, path)
    layout = TableLayout(["key"], ["left(key, 1)"])
    existing = {f"{prefix}{n}": n for prefix in "ab" for n in range(500)}
    changes = {f"a{n}": -1 for n in range(496, 503)} | {
        "b1": None,
        "b999": None,
        "c1": 7,
    }
    layout.publish(table, frame(spark, KEY_VALUE_SCHEMA, existing.items()))
    with broadcast_only_bitmaps(spark, len(changes)), recording_writes() as writes:
        layout.patch(
            table,
            layout.stage(frame(spark, KEY_VALUE_SCHEMA, changes.items())),
            keep="value IS NOT NULL",
        )
        assert collect_tuples(table.read()) == sorted(
            pair for pair in (existing | changes).items() if pair[1] is not None
        )
        return count_shuffled_rows(writes[path])


def test_patch_shuffles_only_changed_rows(spark, tmp_path):
    assert run_small_merge(spark, str(tmp_path)) <= 30


def test_bitmap_false_positives_are_left_unchanged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("doorstep.scaling.joins._BITMAP_BITS", 64)
    assert 30 < run_small_merge(spark, str(tmp_path)) < 300


def test_deactivation_and_geocoding_shuffle_only_matched_listings(spark):
    listings_df = stage(
        frame(
            spark,
            "listings",
            [listing(ad_id, title=f"Olmazor {ad_id}") for ad_id in AD_IDS],
        )
    ).frame
    removed_ids = stage(
        frame(spark, "source_id string", [(ad_id,) for ad_id in AD_IDS[:10]])
    )
    responses = [
        geocode_response(i, f"Olmazor {ad_id}, Tashkent, Uzbekistan", [hit()])
        for i, ad_id in enumerate(AD_IDS[:10])
    ]
    geocode_results = stage(
        geocoding.parse_geocode_results(frame(spark, "geocode_responses", responses))
    )
    with broadcast_only_bitmaps(spark, 10):
        deactivated_df = probes.deactivate_listings(
            listings_df, removed_ids, JANUARY
        ).select("id", "status")
        geocoded_df = geocoding.geocode_listings(
            listings_df, geocode_results, JANUARY, rows=len(AD_IDS)
        ).select("id", "outcome")
        assert (
            count_shuffled_rows(deactivated_df) <= 30
            and count_shuffled_rows(geocoded_df) <= 30
        )
        assert collect_tuples(deactivated_df) == list(
            zip(AD_IDS, ["inactive"] * 10 + ["active"] * 990)
        )
        assert collect_tuples(geocoded_df) == list(
            zip(AD_IDS, ["geocoded"] * 10 + ["pending"] * 990)
        )


def test_first_scheduled_run_shuffles_unchanged_listings_only_for_partitioning(
    spark, tmp_path
):
    crawled_ids = [*AD_IDS[:9], "7"]
    output_dir = f"{tmp_path}/out"
    input_dir = write_tables(
        tmp_path / "in",
        listings=[
            listing(ad_id, title="Uy", description="Hovli", price_original=1)
            for ad_id in AD_IDS
        ],
        crawls=[crawl(1)],
        page_attempts=[
            page(1, 1, [offer(int(ad_id), price=2) for ad_id in crawled_ids])
        ],
    )
    with broadcast_only_bitmaps(spark, len(crawled_ids)), recording_writes() as writes:
        assert collect_tuples(
            scheduled_refresh(spark, input_dir, output_dir), "job", "source_id"
        ) == [("ingest", ad_id) for ad_id in crawled_ids]
        assert count_shuffled_rows(writes[f"{output_dir}/schedule/changes"]) <= 30
        assert count_shuffled_rows(writes[f"{output_dir}/listings"]) <= len(
            AD_IDS
        ) + len(crawled_ids)
    actual = collect_tuples(
        VersionedTable(spark, f"{output_dir}/listings").read(),
        "source_id",
        "price_original",
        "description",
    )
    assert actual == [
        *((ad_id, 2 if ad_id in crawled_ids else 1, "Hovli") for ad_id in AD_IDS),
        ("7", 2, None),
    ]


def test_stream_looks_up_history_only_for_versioned_rows_and_shuffles_batch_once(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", listings=[listing(ad_id) for ad_id in AD_IDS]
    )
    job = IngestListings(Run(spark, input_dir, f"{tmp_path}/out"))
    job.set_up()
    batch_rows = [
        ("board", ad_id, None if i else 1) for i, ad_id in enumerate(AD_IDS[::10])
    ]
    with broadcast_only_bitmaps(spark, len(batch_rows)):
        joined_df = job.with_listings(
            job.stage_batch(
                frame(spark, "source string, source_id string, version int", batch_rows)
            )
        )
        # Allow three rows per ad (batch row, listing and bitmap word), plus a few for the single history lookup.
        assert count_shuffled_rows(joined_df) <= 3 * len(batch_rows) + 5
        assert collect_tuples(joined_df.selectExpr("id", "before.status")) == [
            (ad_id, version and "active") for _, ad_id, version in batch_rows
        ]
