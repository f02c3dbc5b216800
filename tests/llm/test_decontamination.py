"""Tests for benchmark containment, checked against a brute-force all-pairs reference."""

import re

from doorstep.llm import jobs, statements
from doorstep.llm.decontamination import (
    PUNCTUATION_PATTERN,
    UNSPACED_SCRIPT_PATTERN,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.support import (
    assert_matches_duckdb,
    documents,
    mutate_text,
    random_text,
    split_words,
    table,
)
from tests.support.compare import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic questions written for these tests.
SHORT_ITEMS = [
    "Who painted this mural?",
    "Name three rivers.",
    "too short",
    "Photosynthesis",
    "水是什么",
]
UNSPACED_ITEM = "一列火车以每小时80公里的速度行驶，三个小时以后它一共走了多少公里？"


def tokenize(text: str | None) -> list[str]:
    normalized = re.sub(
        UNSPACED_SCRIPT_PATTERN,
        r" \g<0> ",
        re.sub(PUNCTUATION_PATTERN, " ", text or ""),
    )
    return split_words(normalized, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text: str | None, widths=range(1, 6)) -> set:
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for width in widths
        for start in range(len(words) - width + 1)
    }


def test_sample_corpus_matches_duckdb(spark, data_dir):
    assert_matches_duckdb(
        jobs.benchmark_contamination(spark, data_dir),
        statements.BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )


def test_finds_exact_edited_and_fragmented_items_of_all_sizes(spark, as_if_large):
    items = [random_text(("item", size), size) for size in (5, 6, 12, 20, 36, 70, 300)]
    texts = [
        None,
        "",
        "too short",
        f"{random_text(1, 150_000)} {items[0]} {random_text(2, 50_000)}",
    ]
    for item in items:
        words = item.split()
        fragments = (
            f"{' '.join(words[start : start + 6])} {random_text(start, 40)}"
            for start in range(0, len(words), 3)
        )
        texts += [
            f"{random_text(3, 77)}\n{', '.join(words).upper()}!",
            " ".join(fragments),
        ]
        texts += [" ".join(words[: len(words) // 2 + extra]) for extra in (1, 2)]
        texts += [
            f"{random_text(n, n)} {mutate_text(item, n, len(words) // 9)}"
            for n in range(8)
        ]
    texts += [
        f"{random_text(4, 500)} “{item}” {random_text(5, 500)}" for item in SHORT_ITEMS
    ]
    texts += [
        "who painted this",
        "who painted this big mural",
        f"请回答{UNSPACED_ITEM}谢谢",
        UNSPACED_ITEM[:25],
        "问水是什么呢",
    ]
    benchmark = [
        *enumerate(items),
        (2, items[2]),
        (None, items[3]),
        (20, None),
        (21, ""),
    ]
    benchmark += enumerate([*SHORT_ITEMS, UNSPACED_ITEM], 22)
    benchmark_shingles = [
        (item_id, shingles(item, [min(len(tokenize(item)), 5) or 5]))
        for item_id, item in benchmark
    ]
    expected = {
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in benchmark_shingles
        if 2 * len(doc_shingles & item_shingles) >= len(item_shingles) > 0
    }
    docs_df = documents(spark, [*enumerate(texts), (4, texts[4]), (None, items[1])])
    actual = collect_tuples(
        find_benchmark_items(docs_df, table(spark, ITEMS_SCHEMA, benchmark))
    )
    assert (
        set(actual) == expected
        and len(actual) == len(expected)
        and 0.5 in {containment for _, _, containment in actual}
    )
    assert {item_id for _, item_id, containment in actual if containment == 1} >= set(
        range(22, 28)
    )


def test_skips_and_reports_items_below_minimum_length(spark, reported):
    items_df = table(spark, ITEMS_SCHEMA, enumerate([*SHORT_ITEMS, None]))
    assert collect_tuples(
        drop_contaminated(documents(spark, enumerate(SHORT_ITEMS)), items_df), "doc_id"
    ) == [(2,), (3,)]
    assert reported("decontamination") == {"items": 6, "items_refused": 3}


def test_finds_all_items_in_document_containing_entire_benchmark(spark, as_if_large):
    items = [random_text(("item", item_id), 30) for item_id in range(5000)]
    matches_df = find_benchmark_items(
        documents(spark, [(1, "\n".join(items))]),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert collect_tuples(matches_df) == [(1, item_id, 1.0) for item_id in range(5000)]


def test_containment_is_not_summed_across_texts_with_same_id(spark):
    words = random_text("item", 44).split()
    prefix, suffix, long_prefix = (
        " ".join(part) for part in (words[:20], words[24:], words[:34])
    )
    docs_df = documents(
        spark,
        [
            (1, prefix),
            (1, prefix),
            (1, suffix),
            (2, long_prefix),
            (2, long_prefix),
            (2, suffix),
        ],
    )
    assert collect_tuples(
        find_benchmark_items(
            docs_df, table(spark, ITEMS_SCHEMA, [(7, " ".join(words))] * 2)
        )
    ) == [(2, 7, 0.75)]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    rows = [(1, random_text(1, 20))]
    for corpus, benchmark in (([], rows), (rows, [])):
        assert (
            collect_tuples(
                find_benchmark_items(
                    documents(spark, corpus), table(spark, ITEMS_SCHEMA, benchmark)
                )
            )
            == []
        )
