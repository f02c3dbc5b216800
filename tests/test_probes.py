"""Tests for deactivating listings based on probe responses and prioritizing the next probes."""

from doorstep.operators import probes
from doorstep.scaling.staging import stage
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import JANUARY, STORED_AT, frame, hours, listing, probe


def test_listing_is_gone_only_if_first_non_retryable_response_is_404(spark):
    statuses_by_id = {
        "at once": [404],
        "after retries": [429, None, 404],
        "forbidden first": [403, 404],
        "alive first": [200, 404],
        "other code": [410],
        "too late": [503, 503, 503, 404],
    }
    attempts = [
        probe(source_id, status, attempt)
        for source_id, statuses in statuses_by_id.items()
        for attempt, status in enumerate(statuses, 1)
    ]
    attempts += [probe("at once", 200, sweep=2), probe("attempts lost", 404, attempt=3)]
    gone_df = probes.find_gone_listings(frame(spark, "probe_attempts", attempts * 2))
    assert collect_tuples(gone_df) == [
        ("after retries",),
        ("at once",),
        ("attempts lost",),
    ]


def test_deactivates_only_active_listings_from_probed_site(spark, either_size):
    listings = [
        listing("1"),
        listing("2", status="sold"),
        listing("other", source="portal", source_id="1"),
        listing("3"),
    ]
    gone_ids = stage(frame(spark, "source_id string", [("1",), ("2",), ("unknown",)]))
    updated_df = probes.deactivate_listings(
        frame(spark, "listings", listings), gone_ids, JANUARY
    )
    assert collect_by_key(updated_df, "id", "retired", "status", "updated_at") == {
        "1": (True, "inactive", JANUARY),
        "2": (False, "sold", STORED_AT),
        "3": (False, "active", STORED_AT),
        "other": (False, "active", STORED_AT),
    }


def test_worklist_ranks_least_recently_confirmed_listings_first(spark):
    listings_df = frame(
        spark, "listings", map(listing, ["recent", "old", "never", "unclear", "gone"])
    )
    attempts = [
        probe("recent", 200, at=hours(9)),
        probe("old", 200),
        probe("old", 500, sweep=2),
        probe("unclear", 403),
        probe("gone", 404),
    ]
    worklist_df = probes.probe_worklist(
        listings_df, frame(spark, "probe_attempts", attempts)
    )
    assert collect_tuples(
        worklist_df, "rank", "source_id", "probes", "unclear_probes"
    ) == [
        (1, "never", 0, 0),
        (2, "unclear", 1, 1),
        (3, "old", 2, 1),
        (4, "recent", 1, 0),
    ]
