"""Check that incremental crawl processing matches a full recompute and prunes unneeded partitions."""

import json
import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from doorstep.incremental.crawls import CrawlStateStore
from doorstep.run import Run
from doorstep.session import session_settings
from doorstep.streaming.listings import IngestListings
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.faults import corrupt_preserving_metadata
from tests.support.rows import arrow_table, crawl, frame, offer, page, write_tables


def reference_crawl_positions(
    attempts: list[dict], page_limits: dict[int, int]
) -> tuple[dict, list]:
    """Return the positions of accepted offers by (crawl, offer), and of invalid offers in each page's first attempt."""
    first_attempts = {
        (row["crawl_id"], row["page"]): row
        for row in sorted(attempts, key=lambda row: -row["attempt"])
    }
    bodies = {
        key: json.loads(row["body"])["data"] * (row["http_status"] == 200)
        for key, row in first_attempts.items()
    }
    positions = {}
    for crawl_id, max_pages in page_limits.items():
        for page_number in range(1, max_pages + 1):
            body = bodies.get((crawl_id, page_number), [])
            if "banner" in body or all(
                (crawl_id, item["id"]) in positions for item in body
            ):
                break
            for pos, item in enumerate(body):
                positions.setdefault(
                    (crawl_id, item["id"]),
                    (
                        page_number,
                        first_attempts[crawl_id, page_number]["attempt"],
                        pos,
                    ),
                )
    invalid_pages = (
        key
        for key, body in bodies.items()
        if "banner" in body and 1 <= key[1] <= page_limits.get(key[0], 0)
    )
    return positions, sorted(
        (*key, first_attempts[key]["attempt"], bodies[key].index("banner"))
        for key in invalid_pages
    )


def test_incremental_changes_match_diff_of_full_recomputes(spark, tmp_path):
    rng = random.Random(0)
    batches = [[] for _ in range(4)]
    page_limits = {
        7 * n - 50: rng.choice([-1, 0, 1, 4, 6, 6, 2**31 - 1]) for n in range(150)
    }
    for crawl_id, page_number, attempt in product(page_limits, range(7), (1, 2, 3)):
        body = [
            offer(rng.randrange(14) * 20_000) for _ in range(rng.choice([0, *[3] * 20]))
        ]
        body += ["banner"] * (rng.random() < 0.05)
        row = page(crawl_id, page_number, body, attempt, rng.choice([404, *[200] * 20]))
        for rows in rng.sample(batches, rng.choice([0, 1, 1, 2])):
            rows.append(row)

    store, attempts, previous, seen_keys = (
        CrawlStateStore(Run(spark, str(tmp_path), str(tmp_path)), "walks"),
        [],
        {},
        set(),
    )
    for batch_id, rows in enumerate(batches):
        # Settings for a fifth of the crawls arrive late, in the third batch.
        known_limits = {
            crawl_id: max_pages
            for crawl_id, max_pages in page_limits.items()
            if crawl_id % 5 or batch_id >= 2
        }
        settings_df = frame(
            spark,
            "crawls",
            [
                crawl(crawl_id, max_pages=max_pages)
                for crawl_id, max_pages in known_limits.items()
            ],
        )
        batch_df = frame(spark, "page_attempts", rows)
        with session_settings(spark, LARGE_DATA_SETTINGS if batch_id == 3 else {}):
            # Replay the second batch to simulate a restart.
            for _ in range(2 if batch_id == 1 else 1):
                changes = store.advance(
                    batch_id,
                    batch_df,
                    settings_df,
                    touched=settings_df if batch_id == 2 else batch_df,
                )
        current, rejected = reference_crawl_positions(
            attempts := attempts + rows, known_limits
        )
        changed_keys = (
            key for key in current | previous if current.get(key) != previous.get(key)
        )
        expected = {
            key: (current.get(key), previous.get(key), key in seen_keys)
            for key in changed_keys
        }
        actual = changes.offers.frame.select(
            "crawl_id", "offer_id", "place", "was", "ever"
        ).collect()
        assert {row[:2]: row[2:] for row in actual} == expected and len(actual) == len(
            expected
        ) > 100
        assert (
            collect_tuples(
                store.run.table("rejected_offers").read(),
                "crawl_id",
                "page",
                "attempt",
                "pos",
            )
            == rejected
        )
        previous, seen_keys = current, seen_keys | current.keys()


def test_resuming_long_crawl_and_retracting_offer_skip_unrelated_partitions(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", crawls=[crawl(1, max_pages=5000), crawl(2)]
    )
    job = IngestListings(Run(spark, input_dir, f"{tmp_path}/out"))
    landing_dir = tmp_path / "landing/page_attempts"
    landing_dir.mkdir(parents=True)

    def ingest_and_collect_prices(batch_name: str, rows: list[dict]) -> dict:
        pq.write_table(
            arrow_table("page_attempts", rows), landing_dir / f"{batch_name}.parquet"
        )
        job.drain(str(landing_dir.parent))
        return collect_by_key(job.result(), "int(source_id)", "price_original")

    def make_pages(page_numbers: range) -> list[dict]:
        """Build pages that each contain promoted offer 0 and one unique offer."""
        return [
            page(1, n, [offer(0, price=n), offer(256 * n, price=1)])
            for n in page_numbers
        ]

    other_crawl_page = page(2, 1, [offer(256 * 1100, price=2)], attempt=2)
    ingest_and_collect_prices(
        "first",
        [*make_pages(range(1, 1101)), *make_pages(range(1200, 1300)), other_crawl_page],
    )
    pruned_partitions = [
        f"parsed_offers/*/section={start}" for start in (256, 512, 768)
    ]
    pruned_partitions += [
        f"kept_offers/part={256 * start}/*" for start in (256, 512, 768)
    ]
    for pattern in pruned_partitions:
        (data_file,) = Path(job.folder).glob(f"{pattern}/*.parquet")
        corrupt_preserving_metadata(data_file)

    # Page 1300 has no new IDs, so it ends the crawl. Detecting this requires state from the crawl's first page.
    remaining_pages = [
        *make_pages(range(1101, 1200)),
        page(1, 1300, [offer(0)]),
        *make_pages(range(1301, 1310)),
    ]
    prices = ingest_and_collect_prices(
        "second",
        [*remaining_pages, *make_pages(range(1, 3)), page(2, 1, None, status=404)],
    )
    assert prices == {256 * n: 1 for n in range(1300)}
