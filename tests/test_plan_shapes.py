"""Physical plan checks for performance regressions that would go unnoticed on small test tables."""

import re

import pytest

from doorstep.catalog import jobs
from doorstep.operators import loading, stations
from doorstep.scaling.staging import stage
from doorstep.sources.tables import read_table, read_tables
from tests.support.compare import collect_tuples
from tests.support.rows import JANUARY, frame


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_small_upsert_and_station_distances_do_not_shuffle_listings(
    spark, tiny_dir, plan_of
):
    listings_df, batches_df, stations_df = read_tables(
        spark, tiny_dir, "listings", "load_batches", "metro_stations"
    )
    merged_df = loading.upsert_listings(
        listings_df, stage(loading.aggregate_sightings(batches_df)), JANUARY
    )
    assert not re.search(
        r"\bExchange|NestedLoop",
        plan_of(stations.fill_station_distances(merged_df, stations_df, JANUARY)),
    )


def test_bitmap_sighting_counts_match_distinct_counts(spark):
    positions = [*range(-70, 200), 5, 63, -1, 2**31 - 1]
    rows = [
        (batch_id, pos, None if pos % 7 == 0 else "a")
        for batch_id in (1, 2)
        for pos in positions
    ]
    null_key_count = sum(source_id is None for _, _, source_id in set(rows))
    counts = loading.count_sightings(
        frame(spark, "batch_id long, pos int, source_id string", rows)
    )
    assert counts == (len(set(rows)) - null_key_count, null_key_count)
