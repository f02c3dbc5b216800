"""Tests for applying chat event logs and round-tripping the chat template. All chat turns here are synthetic."""

import random
from hashlib import sha256

import pytest

from doorstep.llm.chat import compute_chat_digests, turns_to_events, format_chats
from doorstep.llm.tables import read_corpus
from tests.llm.support import random_text, table
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import frame, read_rows

EVENTS_SCHEMA = "conv_id long, turn long, message int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_digests(rows: list[tuple]) -> dict:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    return expected


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "first try"),
        (0, 4, "edit", None, "Hello"),
        (1, 5, "regenerate", None, None),
        (1, 5, "delta", None, "ha"),
        (1, 6, "delta", None, "ha"),
        (1, 7, "delta", None, " 😀</tu"),
        (1, 8, "delta", None, "rn>"),
        (1, None, "delta", None, "before everything"),
        (1, 9, "typing", None, "ignored"),
        (1, 9, None, None, "ignored"),
        (2, 10, "message", "user", "withdrawn"),
        (2, 11, "delete", None, None),
        (2, 12, "delta", None, "stray"),
    ] * 2
    random.Random(0).shuffle(events)
    formatted_df = format_chats(
        frame(spark, EVENTS_SCHEMA, [(1, turn, 0, *event) for turn, *event in events])
    )
    expected_text = (
        "<turn>user<text>Hello</turn>\n<turn>assistant<text>haha 😀<\\/turn></turn>\n"
    )
    assert collect_tuples(formatted_df) == [
        (1, 0, 0, expected_text, [{"start": expected_text.index("haha"), "length": 14}])
    ]


@pytest.mark.parametrize("part_turns", [4, 256])
def test_template_round_trip_preserves_arbitrary_conversations(
    spark, data_dir, part_turns
):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "\n",
        "$1",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "assistant", None, "<text>\n"]
    rows = [tuple(row.values()) for row in read_rows(data_dir, "conversations")]
    rows += [
        (
            conv_id,
            rng.randrange(-9, 40),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=5)),
        )
        for conv_id in [None, -1, -2] * 140
    ]
    rows += [
        (-3, None, "assistant", None),
        (-3, 1, "assistant", random_text(0, 100_000)),
        *[(-3, 0, "user", "")] * 2,
    ]
    rows += [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    digests = compute_chat_digests(
        format_chats(
            turns_to_events(table(spark, TURNS_SCHEMA, rows)), part_turns=part_turns
        )
    )
    assert collect_by_key(digests, "conv_id", *DIGEST_COLUMNS) == reference_digests(
        rows
    )


@pytest.mark.parametrize("divided", [True, False])
def test_splits_messages_with_duplicate_or_null_turn_across_sections(
    spark, as_if_large, divided
):
    rows = [(1, None, "assistant", random_text(seed, 2)) for seed in range(1000)] + [
        (2, 5, "assistant", "again")
    ] * 1000
    rows += [
        (conv_id, turn, "user", "hello")
        for conv_id in range(250)
        for turn in (0, 4, 6, 300)
    ]
    formatted_df = format_chats(
        turns_to_events(table(spark, TURNS_SCHEMA, rows)), divided=divided
    ).checkpoint()
    assert (
        max(
            num_spans
            for (num_spans,) in collect_tuples(formatted_df, "size(loss_spans)")
        )
        < 300
    )
    assert collect_by_key(
        compute_chat_digests(formatted_df), "conv_id", *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_formats_stored_turns_with_one_shuffle(spark, data_dir, capsys):
    format_chats(
        turns_to_events(read_corpus(spark, data_dir, "conversations")), divided=True
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            compute_chat_digests(
                format_chats(turns_to_events(table(spark, TURNS_SCHEMA, [])))
            )
        )
        == []
    )
