"""Tests for crawl request planning and pagination."""

import random

from doorstep.functions.numbers import multiply_integer_string
from doorstep.operators.requests import expand_crawl_seeds
from doorstep.plans import crawling
from doorstep.sources.tables import read_table
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import crawl, evaluate, frame, offer, page, write_tables

ENDPOINT = "https://www.board.example/api/v1/offers/"
INVALID_OFFER = {"id": 99}


def test_builds_endpoint_and_params_for_second_page(spark):
    cases = [
        (None, 3, ENDPOINT, "category_id=3&limit=40&offset=40&page=2"),
        (
            "/uy/?currency=USD&category_id=7&page=9",
            3,
            ENDPOINT,
            "category_id=3&currency=USD&limit=40&offset=40&page=2",
        ),
        ("/api/x?limit=20&&limit=08#a=b", None, ENDPOINT, "limit=08&offset=8&page=2"),
        (
            f"/api/x?limit=-0{'9' * 40}",
            None,
            ENDPOINT,
            f"limit=-0{'9' * 40}&offset=-{'9' * 40}&page=2",
        ),
        # These are dummy credentials for this test.
        (
            "https://name:p@ss@www.board.example/api/",
            None,
            ENDPOINT,
            "limit=40&offset=40&page=2",
        ),
        (
            "/api/x?limit=many&photos",
            None,
            ENDPOINT,
            "limit=many&offset=40&page=2&photos=",
        ),
        (
            "/api/x?offset=5&q=%D0%B4+100%+%2B%zz&a=b=c&a1=",
            None,
            ENDPOINT,
            "a=b=c&a1=&limit=40&offset=5&page=2&q=д 100% +%zz",
        ),
        (
            "http://m.board.example:8080/bad path",
            3,
            "http://m.board.example:8080/api/v1/offers/",
            "category_id=3&limit=40&offset=40&page=2",
        ),
    ]
    seeds = [
        crawl(n, category_url=url, category_id=category, max_pages=2)
        for n, (url, category, *_) in enumerate(cases)
    ]
    requests_df = expand_crawl_seeds(frame(spark, "crawls", seeds)).filter("page = 2")
    assert list(
        collect_by_key(requests_df, "crawl_id", "endpoint", "params").values()
    ) == [case[2:] for case in cases]


def test_offset_multiplication_has_arbitrary_precision(spark):
    cases = [
        (digits, factor)
        for digits in ("+7", "9" * 27, "-" + "987" * 20)
        for factor in (0, 10, 2**31 - 2)
    ]
    actual = evaluate(
        spark,
        multiply_integer_string("value.digits", "value.factor"),
        cases,
        "struct<digits: string, factor: int>",
    )
    assert actual == [str(int(digits) * factor) for digits, factor in cases]


def test_seed_expansion_respects_max_pages_and_flags_missing_category(spark):
    seeds = [
        crawl(1, category_id=3, max_pages=2501),
        crawl(2, category_id=3, max_pages=0),
        crawl(3),
        crawl(4, max_pages=-1),
    ]
    assert collect_tuples(
        expand_crawl_seeds(frame(spark, "crawls", seeds)), "crawl_id", "page", "error"
    ) == [
        *((1, page_number, None) for page_number in range(1, 2502)),
        (3, 1, "category_required"),
    ]


def test_reports_every_stop_reason(spark, tmp_path):
    second_pages = {
        "max_pages": [page(1, 2, [offer(1), offer(2)])],
        "missing": [],
        "exhausted": [page(3, 2, [offer(2)], status=429)],
        "refused": [page(4, 2, [offer(2)], status=404)],
        "malformed": [page(5, 2, "<html>")],
        "empty": [page(6, 2, [])],
        "invalid_offer": [page(7, 2, [offer(2), INVALID_OFFER])],
        "no_new_ids": [page(8, 2, [offer(1)])],
    }
    attempts = [
        page(n, page_number, [offer(page_number)])
        for n in range(1, 10)
        for page_number in (1, 3)
    ] + sum(second_pages.values(), [])
    input_dir = write_tables(
        tmp_path,
        crawls=[crawl(n, max_pages=2) for n in (*range(1, 9), 20)],
        page_attempts=attempts,
    )
    report_df = crawling.crawl_stop_report(spark, input_dir)
    assert list(collect_by_key(report_df, "crawl_id", "stop_reason").values()) == list(
        second_pages
    )
    counts = collect_by_key(
        report_df,
        "crawl_id",
        "stop_page",
        "pages_kept",
        "offers_kept",
        "repeats_dropped",
        "pages_unused",
    )
    assert (counts[1], counts[2], counts[7]) == (
        (None, 2, 2, 1, 1),
        (2, 1, 1, 0, 1),
        (2, 1, 1, 0, 2),
    )


def reference_crawl(
    pages: dict[int, list], max_pages: int, lenient: bool
) -> dict[int, tuple]:
    """Scan pages in order and return each offer ID's first (page, pos). None in a page marks an invalid offer."""
    first_positions = {}
    for page_number in range(1, max_pages + 1):
        ids = pages.get(page_number, [])
        if not set(ids) - set(first_positions) - {None} or (
            None in ids and not lenient
        ):
            break
        first_positions = {
            offer_id: (page_number, ids.index(offer_id))
            for offer_id in ids
            if offer_id is not None
        } | first_positions
    return first_positions


def test_random_crawls_match_sequential_reference(spark, tmp_path, either_size):
    rng = random.Random(3)
    ids = [*range(25), None]
    pages_by_crawl = {
        n: {
            p: rng.choices(ids, k=rng.randrange(7))
            for p in range(9)
            if rng.random() < 0.95
        }
        for n in range(150)
    }
    pages_by_crawl[150] = {
        p: [p * 5 + offset for offset in range(8)] for p in range(1, 300)
    }
    page_limits = {n: rng.randrange(-1, 10) for n in pages_by_crawl} | {150: 2**31 - 1}
    attempts = [
        page(
            n,
            p,
            [
                INVALID_OFFER if offer_id is None else offer(offer_id)
                for offer_id in offer_ids
            ],
        )
        for n, pages in pages_by_crawl.items()
        for p, offer_ids in pages.items()
    ]
    input_dir = write_tables(
        tmp_path / "in",
        crawls=[crawl(n, max_pages=max_pages) for n, max_pages in page_limits.items()],
        page_attempts=attempts * 2,
    )
    expected_strict, expected_lenient = (
        sorted(
            (n, offer_id, *position)
            for n in pages_by_crawl
            for offer_id, position in reference_crawl(
                pages_by_crawl[n], page_limits[n], lenient
            ).items()
        )
        for lenient in (False, True)
    )

    columns = ("crawl_id", "offer_id", "page", "pos")
    output_dir = str(tmp_path / "out")
    assert (
        collect_tuples(crawling.fetch_offers(spark, input_dir, output_dir), *columns)
        == expected_strict
    )
    assert collect_tuples(
        crawling.salvage_offers(spark, input_dir), *columns, "salvaged"
    ) == [(*row, row not in expected_strict) for row in expected_lenient]
    written_rows = collect_tuples(
        read_table(spark, output_dir, "raw_offers").filter("crawl_id = 150"),
        "pos",
        "offer_id",
    )
    assert written_rows == list(enumerate(range(5, 299 * 5 + 8)))
