"""Build training text from chat logs by event-sourced reconstruction.

A log has one row per event: (`conv_id`, `turn`, `message`, `seq`, `kind`, `role`, `text`). `turn` and
`message` identify and order the messages; `seq` orders the events within a message.

| `kind` | Effect on the message |
| --- | --- |
| `message` | creates it with a role and initial text |
| `delta` | appends streamed text |
| `edit` | replaces the text |
| `regenerate` | discards the text and starts over, usually followed by deltas |
| `delete` | removes it, unless a later event replaces its text |

Conversations are split into parts with a bounded number of turns, so a very long one is spread across tasks.
A part that is still too large for a task, because its messages share a turn or have none, is split into sections.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.functions.sql import exprs, quote
from doorstep.scaling.series import SkewAwareWindow
from doorstep.scaling.skew import find_hot_groups
from doorstep.scaling.staging import stage, stage_table

TURNS_PER_PART = 256

_PART_KEY = ["conv_id", "part"]
_SECTION_KEY = [*_PART_KEY, "section"]

# Always 0. Spark would constant-fold a literal into each step's keys and no longer see that the steps share a shuffle.
_DEFAULT_SECTION_EXPR = "cast(part - part AS int)"

# A message is rendered as OPEN role BODY text CLOSE.
OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

# Escaping inserts one backslash after the `<` of a control tag, and of anything that looks like an
# escaped tag. No control tag remains inside a text, and removing one backslash restores the original.
_TAG_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"


def turns_to_events(
    conversations: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to a log with one `message` event per row.

    Rows that share a turn are all kept, including duplicates, ordered by role and text. The log has a `section`
    and is partitioned as `format_chats` requires for the same `part_turns`, so the two share one shuffle.
    """
    content_exprs = ["coalesce(role, '') AS role", "coalesce(text, '') AS text"]
    rows = conversations.selectExpr(
        "conv_id", f"{_part_index(part_turns)} AS part", "turn", *content_exprs
    )
    if find_hot_groups(rows.select(_PART_KEY), _PART_KEY, "true"):
        # Row ids allow a section boundary between duplicate rows. Staging keeps them stable across task retries.
        with_row_ids = stage_table(
            rows.selectExpr("*", "monotonically_increasing_id() AS copy")
        ).frame
        rows = _with_sections(with_row_ids, ["turn", "role", "text", "copy"])
    else:
        rows = rows.selectExpr("*", f"{_DEFAULT_SECTION_EXPR} AS section")
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_SECTION_KEY)}, turn ORDER BY role, text)"
    event_exprs = [
        f"section * {1 << 32}L + {row_number_expr} AS message",
        "0L AS seq",
        "'message' AS kind",
        "role",
        "text",
    ]
    return rows.repartition(*_SECTION_KEY).selectExpr(
        "conv_id", "turn", *event_exprs, "part", "section"
    )


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
    divided: bool = False,
) -> DataFrame:
    """Render (`conv_id`, `part`, `section`, `formatted`, `loss_spans`) for every `part_turns` turns of a conversation.

    A conversation's text is its parts and their sections concatenated in order. `loss_spans` gives the `start`
    (0-based, within the row) and `length`, in code points, of each `trained_role` text. Set `divided` if the log
    already has `part` and `section`, as the output of `turns_to_events` does, to skip sampling it.

    Events may arrive in any order, and exact duplicates count once. Within a `seq`, a replacement sorts before
    a delta, and remaining ties are broken by kind, role and text. Events without `seq` sort first, and those of
    null or unknown kind are ignored. Null roles and texts are treated as empty, texts are never truncated,
    messages without a turn sort last, and a null `conv_id` is a conversation of its own. A part without
    messages, like an empty log, produces no row.
    """
    event_expr = (
        "struct(seq, kind = 'delta' AS appends, kind, role, coalesce(text, '') AS text)"
    )
    valid_events = events.where(
        "kind IN ('message', 'delta', 'edit', 'regenerate', 'delete')"
    )
    key_exprs = (
        _SECTION_KEY if divided else ["conv_id", f"{_part_index(part_turns)} AS part"]
    )
    event_log = valid_events.selectExpr(
        *key_exprs, "turn", "message", f"{event_expr} AS event"
    )
    histories = (
        (event_log if divided else _with_sections(event_log, ["turn", "message"]))
        .repartition(*_SECTION_KEY)
        .groupBy(*_SECTION_KEY, "turn", "message")
        .agg(*exprs("sort_array(collect_set(event)) AS history"))
    )
    return _render_messages(_replay_message_events(histories), trained_role)


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats`, adding the unescaped `messages` (`role`, `text`) and `loss_text`."""
    raw_messages_expr = (
        f"filter(split(formatted, {quote(CLOSE)}), piece -> piece != '')"
    )
    role, text = (
        _unescape(f"split_part(substr(piece, {len(OPEN) + 1}), {quote(BODY)}, {index})")
        for index in (1, 2)
    )
    span_text_expr = _unescape("substr(formatted, span.start + 1, span.length)")
    return formatted.selectExpr(
        "*",
        f"transform({raw_messages_expr}, piece -> struct({role} AS role, {text} AS text)) AS messages",
        f"array_join(transform(loss_spans, span -> {span_text_expr}), '') AS loss_text",
    )


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the formatted text, to audit it against its source.

    `turns_sha256` covers each role and text followed by a line feed, and `loss_sha256` covers the text under
    the loss mask. A conversation that fits in its first part is hashed in place. Partial digests cannot be
    merged, so each longer conversation is streamed through a single task, one part at a time.
    """
    later_parts = formatted.where("part != 0 OR section != 0")
    multipart_ids = stage(
        later_parts.selectExpr("conv_id AS longer", "true AS divided").distinct()
    )
    turns_expr = r"array_join(transform(messages, said -> concat(said.role, '\n', said.text, '\n')), '')"
    parts = parse_chats(
        formatted.join(multipart_ids.hinted, expr("conv_id <=> longer"), "left")
    ).selectExpr(
        *_SECTION_KEY,
        "size(messages) AS n_turns",
        f"if(divided, NULL, sha2({turns_expr}, 256)) AS turns_sha256",
        "length(loss_text) AS loss_chars",
        "if(divided, NULL, sha2(loss_text, 256)) AS loss_sha256",
        "length(formatted) AS formatted_chars",
        f"if(divided, struct({turns_expr} AS turns, loss_text), NULL) AS undigested",
    )
    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(metrics_ddl)])
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        expr("undigested IS NULL"), *_SECTION_KEY
    )
    return sorted_parts.mapInArrow(
        partial(_finalize_digests, to_arrow_schema(schema)), schema
    )


def _with_sections(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a `section` column that increases along `order_by` within a skewed part and is 0 in all other parts."""
    sliced, _ = SkewAwareWindow(rows, _PART_KEY, order_by).sliced(rows)
    return sliced.selectExpr(
        *rows.columns,
        f"{'_slice + 1' if '_slice' in sliced.columns else _DEFAULT_SECTION_EXPR} AS section",
    )


def _part_index(part_turns: int) -> str:
    return f"coalesce(cast(turn AS bigint) DIV {part_turns}, {2**63 - 1}L)"


def _replay_message_events(histories: DataFrame) -> DataFrame:
    """Replay each message's events to get its final `role` and `text`.

    The fold tracks where the current text starts instead of copying it at each delta, so it runs in linear time.
    """
    state_expr = """aggregate(history, named_struct('seen', 0, 'since', 1, 'role', '', 'deleted', false),
        (state, event) -> named_struct(
            'seen', state.seen + 1,
            'since', if(event.appends, state.since, state.seen + 1),
            'role', coalesce(event.role, state.role),
            'deleted', if(event.appends, state.deleted, event.kind = 'delete')))"""
    text_expr = "array_join(slice(history.text, since, seen), '')"
    replayed = histories.selectExpr("*", f"inline(array({state_expr}))").where(
        "NOT deleted"
    )
    return replayed.selectExpr(
        *_SECTION_KEY, "turn", "message", "role", f"{text_expr} AS text"
    )


def _render_messages(messages: DataFrame, trained_role: str) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(_SECTION_KEY)} ORDER BY turn, message"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    start_expr = f"coalesce(sum(length(head) + length(body) + {len(CLOSE)}) OVER ({preceding_window}), 0) + length(head)"
    message_expr = f"struct(turn, message, concat(head, body, {quote(CLOSE)}) AS text)"
    span_expr = "struct(cast(start AS int) AS start, length(body) AS length)"
    return (
        messages.selectExpr(
            *_SECTION_KEY,
            "turn",
            "message",
            f"role = {quote(trained_role)} AS trained",
            f"concat({quote(OPEN)}, {_escape('role')}, {quote(BODY)}) AS head",
            f"{_escape('text')} AS body",
        )
        .selectExpr("*", f"{start_expr} AS start")
        .groupBy(*_SECTION_KEY)
        .agg(
            *exprs(
                f"array_join(sort_array(collect_list({message_expr})).text, '') AS formatted",
                f"sort_array(collect_list({span_expr}) FILTER (WHERE trained)) AS loss_spans",
            )
        )
    )


def _escape(text: str) -> str:
    return (
        f"regexp_replace({text}, {quote('<' + _TAG_SUFFIX_PATTERN)}, {quote(r'<\\$1')})"
    )


def _unescape(text: str) -> str:
    return f"regexp_replace({text}, {quote(r'<\\' + _TAG_SUFFIX_PATTERN)}, '<$1')"


def _finalize_digests(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute digests for multipart conversations, and pass the others through in whole batches."""
    tagged_batches = (
        (
            is_multipart,
            batch.filter(
                batch["undigested"].is_valid()
                if is_multipart
                else batch["undigested"].is_null()
            ),
        )
        for batch in batches
        for is_multipart in (True, False)
    )
    for is_multipart, group in groupby(
        (tagged for tagged in tagged_batches if len(tagged[1])),
        lambda tagged: tagged[0],
    ):
        if is_multipart:
            parts = (
                batch.slice(i, 1).to_pylist()[0]
                for _, batch in group
                for i in range(len(batch))
            )
            for conversation in groupby(parts, lambda part: part["conv_id"]):
                yield pa.RecordBatch.from_pylist(
                    [_digest_conversation(*conversation)], schema
                )
        else:
            yield from (batch.select(schema.names).cast(schema) for _, batch in group)


def _digest_conversation(conv_id, parts) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["undigested"]["turns"].encode())
        loss_hash.update(part["undigested"]["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
