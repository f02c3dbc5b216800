"""Detect license notices in documents using n-gram matching and diagonal voting.

Each word trigram in a document is joined by hash to its positions in the templates. A copy of a template
produces many hits on one diagonal (document position minus template position). Inserted or deleted words
shift later hits to a neighbouring diagonal, so each diagonal also counts the votes of diagonals within
the template's edit budget. Where there are enough votes, each run of hits is extended to both ends of the
template and verified by word-level edit distance. Unrelated hits nearby do not affect verification.

The corpus is scanned once and only hits are shuffled. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from doorstep.functions.sql import pushdown_barrier, exprs, create_local_df, quote
from doorstep.llm.expressions import ascii_lower

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and its label. `tolerance` is the maximum number of word edits as a fraction of its length."""

    label: str
    text: str
    tolerance: float = 0.0

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


# Phrases that name a license and must match word for word.
PHRASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional license names and the standard notice text of common licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 3.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution License"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.2,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.2,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
        0.2,
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License",
        0.1,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        0.2,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
        0.2,
    ),
)

# SPDX tags in source files. Each label maps to its SPDX identifier, or to a prefix that matches any version.
SPDX_TEMPLATES = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {identifier}")
    for label, identifier in {
        "agpl": "AGPL",
        "apache-2": "Apache-2.0",
        "bsd": "BSD",
        "cc0": "CC0",
        "gpl": "GPL",
        "isc": "ISC",
        "lgpl": "LGPL",
        "mit": "MIT",
        "mpl-2": "MPL-2.0",
        "unlicense": "Unlicense",
    }.items()
)
TEMPLATES = PHRASE_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find license notices and return (`doc_id`, `n_words`, `spans`) for each distinct (`doc_id`, `text`).

    `spans` is a sorted array with each match's `first_word` and `last_word` (zero-based), `template` (its
    index), `label`, `similarity` (one minus the edits per template word) and `wording`. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. If a notice has several candidate
    spans, the one with the fewest edits is chosen, with ties going to the shortest and then the earliest.

    Null and empty texts have no words and no spans. Long texts are not truncated, and spans may
    overlap. Null ids are treated like any other id. Rows with the same id and text are deduplicated,
    and empty input produces an empty result.
    """
    ngrams_df, templates_df = _build_template_tables(documents, templates)
    words_expr = f"regexp_extract_all({ascii_lower('coalesce(text, \'\')')}, {quote(WORD_PATTERN)}, 0)"
    ngram_args = ", ".join(
        f"get(words, place + {offset})" for offset in range(NGRAM_SIZE)
    )
    # Only the first hit of a run carries context words: as many on each side as a match could span.
    is_run_start = "template_place = 0 OR NOT get(words, place - 1) <=> previous_word"
    lookback = "least(place, template_place + edits)"
    run_expr = f"""struct(place, template_place, slice(words, place - {lookback} + 1, {lookback}) AS before,
        slice(words, place + 1, length - template_place + edits) AS onwards)"""
    doc_keys = ["doc_id", "content", "n_words"]
    # Always keep each document's first word so that documents without hits still appear in the output.
    hits_df = (
        documents.selectExpr(
            "doc_id", "xxhash64(text) AS content", f"{words_expr} AS words"
        )
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr("*", f"xxhash64({ngram_args}) AS gram")
        .join(broadcast(ngrams_df), "gram", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .selectExpr(
            "doc_id",
            "content",
            "cast(size(words) AS bigint) AS n_words",
            "template",
            "edits",
            "place - template_place AS diagonal",
            "template_place",
            f"if(template IS NOT NULL AND ({is_run_start}), {run_expr}, NULL) AS run",
        )
        .repartition(*doc_keys)
    )
    # Scale the diagonal so that a range of 1 covers the template's edit budget, and 2 covers at most twice that.
    window = f"PARTITION BY {', '.join(doc_keys)}, template ORDER BY diagonal / (edits + 0.25D) RANGE BETWEEN"
    # Each edit removes at most NGRAM_SIZE votes.
    has_enough_votes = (
        f"votes_nearby >= size(expected) - {NGRAM_SIZE - 1} - {NGRAM_SIZE} * edits"
    )
    runs_df = (
        hits_df.groupBy(*doc_keys, "template", "diagonal")
        .agg(
            *exprs(
                "size(collect_set(template_place)) AS votes", "collect_set(run) AS runs"
            )
        )
        .join(broadcast(templates_df), "template", "left")
        .selectExpr(
            "*",
            f"sum(votes) OVER ({window} 1 PRECEDING AND 1 FOLLOWING) AS votes_nearby",
        )
        .selectExpr("*", f"inline_outer(if({has_enough_votes}, runs, NULL))")
    )
    is_best = f"extent.distance <= edits AND extent = min(extent) OVER ({window} 2 PRECEDING AND 2 FOLLOWING)"
    return (
        _verify_candidate_spans(runs_df)
        .selectExpr(*doc_keys, f"if({is_best}, span, NULL) AS span")
        .groupBy(*doc_keys)
        .agg(*exprs("sort_array(collect_set(span)) AS spans"))
        .drop("content")
    )


def _build_template_tables(
    df: DataFrame, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables, small enough to broadcast: one row per template trigram, and one per template."""
    if too_short := [
        template.text for template in templates if len(template.words) < NGRAM_SIZE
    ]:
        raise ValueError(f"templates need {NGRAM_SIZE} words or more: {too_short}")
    rows = [
        (i, tmpl.label, tmpl.words, int(tmpl.tolerance * len(tmpl.words)))
        for i, tmpl in enumerate(templates)
    ]
    templates_df = create_local_df(
        df.sparkSession,
        rows,
        "template int, label string, expected array<string>, edits int",
    )
    ngram_args = ", ".join(
        f"expected[template_place + {offset}]" for offset in range(NGRAM_SIZE)
    )
    ngrams_df = templates_df.selectExpr(
        "*", f"explode(sequence(0, size(expected) - {NGRAM_SIZE})) AS template_place"
    )
    context = [
        "size(expected) AS length",
        "get(expected, template_place - 1) AS previous_word",
    ]
    return (
        ngrams_df.selectExpr(
            "template",
            "edits",
            "template_place",
            *context,
            f"xxhash64({ngram_args}) AS gram",
        ),
        templates_df,
    )


def _verify_candidate_spans(runs_df: DataFrame) -> DataFrame:
    """Add the best-matching `span` through each run's first hit, and an `extent` struct for ranking spans."""

    def best_alignment_expr(context: str, slice_fn: str, target: str) -> str:
        """Build SQL for the minimum edit distance from a slice of `context` to `target`, preferring shorter slices."""
        lengths = f"sequence(least(greatest(length({target}) - edits, 0), length({context})), length({context}))"
        distance = f"levenshtein({slice_fn}({context}, taken), {target})"
        return f"array_min(transform({lengths}, taken -> named_struct('distance', {distance}, 'words', taken)))"

    extent_expr = """struct(
        lead.distance + tail.distance AS distance, lead.words + tail.words AS words, place - lead.words AS start)"""
    matched_words = "concat(slice(before, size(before) - lead.words + 1, lead.words), slice(onwards, 1, tail.words))"
    span_expr = f"""named_struct(
        'first_word', cast(extent.start AS bigint), 'last_word', extent.start + extent.words - 1L,
        'template', template, 'label', label, 'similarity', 1 - extent.distance / size(expected),
        'wording', array_join({matched_words}, ' '))"""
    encoded_cols = (
        f"{_encode_words_as_chars(name)} AS {name}_letters"
        for name in ("before", "onwards", "expected")
    )
    return (
        runs_df.selectExpr("*", pushdown_barrier(*encoded_cols))
        .selectExpr(
            "*",
            f"{best_alignment_expr('before_letters', 'right', 'left(expected_letters, template_place)')} AS lead",
            f"{best_alignment_expr('onwards_letters', 'left', 'substr(expected_letters, template_place + 1)')} AS tail",
        )
        .selectExpr("*", f"if(place IS NULL, NULL, {extent_expr}) AS extent")
        .selectExpr("*", f"{span_expr} AS span")
    )


def _encode_words_as_chars(words_col: str) -> str:
    """Build SQL that encodes words for `levenshtein`: a unique character per template word, and one for all others."""
    char_expr = (
        f"decode(unhex(hex({0x1000} + array_position(expected, word))), 'UTF-16BE')"
    )
    return f"array_join(transform({words_col}, word -> {char_expr}), '')"
