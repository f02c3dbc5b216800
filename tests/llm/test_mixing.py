"""Test fair scheduling and source mixing against a sequential reference layout of each source."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import jobs, mixing
from doorstep.llm.fair_order import SourceWeights, build_fair_schedule
from doorstep.llm.mixing import mix_documents, mix_sources, to_integer_weights
from doorstep.session import session_settings
from tests.llm.support import table
from tests.support.compare import records, collect_tuples
from tests.support.rows import read_rows

SCHEMA = "doc_id long, source string, text string"


def assert_proportional(schedule: list, weights: dict) -> None:
    counts = Counter()
    total_weight = sum(map(Fraction, weights.values()))
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(weight) * n_slots / total_weight) < 1
            for name, weight in weights.items()
        )


def reference_schedule(weights: dict, n_slots: int) -> list:
    """Build an earliest-deadline-first schedule directly from its definition."""
    shares = {
        name: Fraction(weight) / sum(map(Fraction, weights.values()))
        for name, weight in weights.items()
    }
    counts, schedule = Counter(), []
    for slot in range(n_slots):
        eligible = [
            name for name, share in shares.items() if counts[name] // share <= slot
        ]
        schedule.append(
            min(
                eligible,
                key=lambda name: (math.ceil((counts[name] + 1) / shares[name]), name),
            )
        )
        counts[schedule[-1]] += 1
    return schedule


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    st.lists(st.integers(1, 60) | st.integers(1, 5000), min_size=1, max_size=9),
    st.integers(1, 40),
)
def test_chunked_schedule_matches_reference_and_stays_within_one_block_of_target(
    weights, chunk_size
):
    source_weights, pending, schedule = SourceWeights(weights), set(), []
    for slots in (
        range(start, start + chunk_size) for start in range(0, 150, chunk_size)
    ):
        schedule += [source for source, _ in source_weights.order(slots, pending)]
        pending = source_weights.left_waiting(
            slots, pending, source_weights.low_points(slots)
        )
    assert schedule == reference_schedule(dict(enumerate(weights)), len(schedule))
    assert_proportional(schedule, dict(enumerate(weights)))


def test_large_schedule_stays_within_one_block_of_unrounded_weights(spark):
    weights = np.array([10**12, 3 * 10**11, 77 * 10**9, 5 * 10**7, 10**5, 1000]) ** 0.7
    integer_weights = to_integer_weights(dict(enumerate(weights.tolist())))
    schedule = (
        build_fair_schedule(spark, list(integer_weights.values()), 2_000_000)
        .toArrow()
        .sort_by("slot")
    )
    slots, sources, blocks = (column.to_numpy() for column in schedule.columns)
    assert (slots == np.arange(2_000_000)).all()
    for source, share in enumerate(weights / weights.sum()):
        assert np.abs(np.cumsum(sources == source) - share * (slots + 1)).max() < 1
        assert (np.diff(blocks[sources == source], prepend=-1) == 1).all()


def test_sample_mix_is_proportional_fills_blocks_and_covers_all_documents(
    spark, data_dir
):
    doc_sizes, source_sizes = {}, Counter()
    for row in read_rows(data_dir, "documents"):
        doc_sizes[row["doc_id"]] = len(row["text"]) + 1
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    segments = records(jobs.source_mix(spark, data_dir))
    assert {segment["doc_id"] for segment in segments} == doc_sizes.keys()

    schedule = {}
    slot_offsets = Counter()
    doc_offsets = Counter()
    for segment in sorted(
        (row for row in segments if row["slot"] is not None),
        key=lambda row: (row["slot"], row["offset"]),
    ):
        assert (
            schedule.setdefault(segment["slot"], segment["source"]) == segment["source"]
        )
        assert segment["offset"] == slot_offsets[segment["slot"]]
        assert (segment["epoch"], segment["start"]) == divmod(
            doc_offsets[segment["doc_id"]], doc_sizes[segment["doc_id"]]
        )
        slot_offsets[segment["slot"]] += segment["length"]
        doc_offsets[segment["doc_id"]] += segment["length"]
    assert slot_offsets == dict.fromkeys(range(-(-source_sizes.total() // 8192)), 8192)
    weights = {source: size**0.7 for source, size in source_sizes.items()}
    assert list(schedule.values()) == reference_schedule(weights, len(schedule))
    assert_proportional(list(schedule.values()), weights)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "long", "x" * 599_999),
        (None, None, None),
        (2, None, ""),
        (2, None, ""),
        (3, "unwanted", "abc"),
    ]
    weights = {"long": 50, None: 50, "unwanted": 0, "absent": 7}
    mixed_df = mix_sources(table(spark, SCHEMA, rows), weights, block_size=3, budget=10)
    assert collect_tuples(mixed_df, "slot", "doc_id", "epoch", "length") == [
        (None, 3, None, None),
        *[(0, 1, 0, 3), (1, None, 0, 1), (1, 2, 0, 1), (1, 2, 0, 1)],
        *[(2, 1, 0, 3), (3, None, 1, 1), (3, 2, 1, 1), (3, 2, 1, 1)],
    ]


def test_document_mix_is_independent_of_partitioning(spark):
    df = table(
        spark,
        SCHEMA,
        [(n, "rare" if n < 10 else "common", f"text {n}") for n in range(120)],
    )
    weights = {"rare": 1, "common": 2}
    columns = ("position", "source", "doc_id", "epoch", "text", "size")
    mixed_rows = collect_tuples(mix_documents(df, weights, block_size=4), *columns)
    assert [row[0] for row in mixed_rows] == list(range(120)) and {
        row[-1] for row in mixed_rows
    } == {"extra"}
    assert_proportional([row[1] for row in mixed_rows[::4]], weights)
    assert Counter(Counter(row[2] for row in mixed_rows).values()) == {4: 10, 1: 80}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        normalized_weights = {"rare": 1 / 3, "common": 2 / 3}
        assert (
            collect_tuples(
                mix_documents(df.repartition(5), normalized_weights, block_size=4),
                *columns,
            )
            == mixed_rows
        )


def test_fractional_weights_preserve_exact_proportions():
    assert to_integer_weights({"web": 0.6, "books": 0.25, "code": 0.15}) == {
        "web": 12,
        "books": 5,
        "code": 3,
    }
    assert to_integer_weights({"web": 2 / 3, None: 1 / 3, "unwanted": 0}) == {
        "web": 2,
        None: 1,
        "unwanted": 0,
    }
    assert to_integer_weights({"web": 3 * 10**12, "books": 10**12}) == {
        "web": 3,
        "books": 1,
    }
    assert to_integer_weights({"web": 0}) == {"web": 0}
    assert to_integer_weights({"web": 10**12, "books": 1}) == {
        "web": 10**12,
        "books": 1,
    }
    assert Fraction(*to_integer_weights({"books": 1e-12, "web": 1}).values()) == 1e-12


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights m"):
        mix_sources(table(spark, SCHEMA, []), {"web": 1, "books": weight})


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="over 2 sources"):
        mix_sources(table(spark, SCHEMA, [(1, name, "") for name in "abc"]))


def test_handles_empty_input(spark):
    assert collect_tuples(mix_sources(table(spark, SCHEMA, []))) == []
