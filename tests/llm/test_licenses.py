"""Test license detection: exact phrases against naive search, and fuzzy matches against minimum edit distance."""

import random

import pytest

from doorstep.llm import jobs
from doorstep.llm.licenses import (
    PHRASE_TEMPLATES,
    TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.support import documents, random_text, split_words
from tests.support.compare import collect_by_key, records, collect_tuples
from tests.support.rows import read_rows


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = split_words(text, WORD_PATTERN)
    phrases = [(template.words, template.label) for template in PHRASE_TEMPLATES]
    positions = range(len(words))
    return [
        (pos, label)
        for pos in positions
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def min_edit_distance(template: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between the template and any contiguous span of words."""
    column = list(range(len(template) + 1))
    min_distance = len(template)
    for word in words:
        prev_column, column = column, [0]
        for i, template_word in enumerate(template):
            column.append(
                min(
                    prev_column[i] + (word != template_word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def reference_labels_and_score(text: str) -> tuple[str, float]:
    words = split_words(text, WORD_PATTERN)
    matches = []
    for template in TEMPLATES:
        template_words, doc_vocab = template.words, set(words)
        max_edits = int(template.tolerance * len(template_words))
        n_missing = sum(word not in doc_vocab for word in template_words)
        if (
            n_missing <= max_edits
            and (edits := min_edit_distance(template_words, words)) <= max_edits
        ):
            matches.append((1 - edits / len(template_words), template.label))
    return (
        ",".join(sorted({label for _, label in matches})),
        max(matches, default=[0.0])[0],
    )


def test_matches_corrupted_notices_surrounded_by_their_own_fragments(spark, tmp_path):
    # Synthetic notices, deliberately corrupted for this test.
    notices = {template.label: template for template in TEMPLATES if template.tolerance}
    rng = random.Random(0)
    texts = [
        "Permission is hereby granted. " * 2 + notices["mit"].text,
        "Redistribution and use\n" * 2 + notices["bsd"].text,
        notices["mit"].text + " in the Software without restriction" * 3,
        "// SPDX-License-Identifier: GPL-2.0-only",
        "Figures are CC BY 4.0.",
    ]
    for notice in [*notices.values()] * 50:
        words = notice.words
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                [*words, "x"], k=rng.randrange(3)
            )
        fragments = [
            " ".join(notice.words[pos : pos + 4])
            for pos in rng.choices(range(len(words)), k=6)
        ]
        texts.append(
            " ".join(
                [
                    *fragments[: rng.randrange(4)],
                    *words,
                    *fragments[3 + rng.randrange(4) :],
                ]
            )
        )
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = list(
        collect_by_key(
            jobs.license_notices(spark, str(tmp_path)), "doc_id", "labels", "score"
        ).values()
    )
    assert actual == [reference_labels_and_score(text) for text in texts]
    assert actual[:5] == [("mit", 1), ("bsd", 1), ("mit", 1), ("gpl", 1), ("cc-by", 1)]


def test_sample_corpus_matches_reference(spark, data_dir):
    expected = {}
    for row in read_rows(data_dir, "documents"):
        matches = dict(find_phrase_positions(row["text"]))
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected[row["doc_id"]] = (
            len(split_words(row["text"], WORD_PATTERN)),
            len(matches),
            *bounds,
            labels,
        )
        expected[row["doc_id"]] += reference_labels_and_score(row["text"])
    result_df = jobs.license_notices(spark, data_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_matches_phrases_in_edge_case_rows(spark):
    texts = [
        *(
            None,
            "",
            "cc by",
            "CC-BY-NC",
            "cc cc by nc cc by nc",
            "cc by ncé",
            "under the MIT the MIT license",
        ),
        f"{random_text(1, 100_000)} under\nthe_MIT license; Apache License, Version 2.0",
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (3, "cc by nd")]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(span["first_word"], span["label"]) for span in row["spans"]],
        )
        for row in records(
            scan_licenses(documents(spark, rows + rows[:5]), PHRASE_TEMPLATES)
        )
    ]
    expected = [
        (doc_id, len(split_words(text, WORD_PATTERN)), find_phrase_positions(text))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(20)]
    cases = [
        (["x", *words], [(1, 20, 1.0)]),
        ([*words[:7], "x", "y", *words[7:]], [(0, 21, 0.9)]),
        ([*words[:5], *words[6:12], "x", *words[13:]], [(0, 18, 0.9)]),
        ([*words[:8], "x", words[9], "y", *words[11:]], [(0, 19, 0.9)]),
        (["x", *words[1:19], "y"], [(1, 18, 0.9)]),
        ([*words, *words], [(0, 19, 1.0), (20, 39, 1.0)]),
        ([*words[:7], *"vwxyz", *words[12:]], []),
        ([*words[10:], *words[:10]], []),
    ]
    df = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, (tokens, _) in enumerate(cases)]
    )
    spans_by_doc = collect_by_key(
        scan_licenses(df, [LicenseTemplate("made-up", " ".join(words), 0.2)]),
        "doc_id",
        "spans",
    )
    spans = [
        [
            (span["first_word"], span["last_word"], span["similarity"])
            for span in doc_spans
        ]
        for doc_spans in spans_by_doc.values()
    ]
    assert spans == [expected for _, expected in cases]


def test_counts_edits_near_span_boundaries_once(spark):
    # Synthetic notices, deliberately corrupted for this test.
    cases = [
        (
            "This is free and unencumbered software released into public domain",
            [(0, 9, 1)],
        ),
        (
            "so this is and unencumbered software released into the public domain now",
            [(1, 10, 1)],
        ),
        (
            "this is quite free and unencumbered software released into the wide public domain now",
            [(0, 12, 2)],
        ),
        (
            "so this is x and unencumbered y released into the public domain",
            [(1, 11, 2)],
        ),
        ("this is free and unencumbered x released into y public domain", [(0, 10, 2)]),
        ("this is free and unencumbered software released into x y z", []),
    ]
    df = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    spans_by_doc = collect_by_key(scan_licenses(df), "doc_id", "spans")
    for doc_id, (_, expected) in enumerate(cases):
        spans = [
            (span["label"], span["first_word"], span["last_word"], span["similarity"])
            for span in spans_by_doc[doc_id]
        ]
        assert spans == [
            ("unlicense", first, last, 1 - edits / 11)
            for first, last, edits in expected
        ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "MIT license")])
