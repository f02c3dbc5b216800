"""Mix data sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. `build_fair_schedule`
gives each block a release time and a deadline from its source's exact weight, and interleaves the blocks
earliest deadline first. In any prefix of a mix of any length, each source is less than one block from its target.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import exprs
from doorstep.llm.fair_order import build_fair_schedule
from doorstep.scaling.staging import Sized, stage

# Default document size: the character count plus one for an end-of-document marker.
CHAR_COUNT_EXPR = "coalesce(length(text), 0) + 1"

# Every scheduling task holds all weights in memory, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.7,
    size: str = CHAR_COUNT_EXPR,
    block_size: int = 8192,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Mix sources by weight and return one row per document segment in the mix.

    The output is (`slot`, `offset`, `source`, `block`, `epoch`, `doc_id`, `start`, `length`). Each `slot`
    holds one `block` of a source. A segment begins at `offset` in that block and covers `length` units of
    a document, starting at unit `start`. `size` is a SQL expression for a document's size in units. The mix
    contains `budget` units (the corpus size by default), rounded up to whole blocks.

    `weights` can be fractions, percentages or any other finite, non-negative numbers. By default a source's
    weight is its size to the power `smoothing`, which upsamples small sources. An exhausted source starts a
    new `epoch`. A document that is not sampled, or whose source has no weight, gets one row with a null slot.
    Deadline ties are broken by source name, with nulls last.

    Null sources and ids are treated like any other value. Null and empty texts take one unit, and long texts
    span as many blocks as needed. Duplicate rows are placed separately. Empty input produces an empty mix.
    One total per source is collected to the driver, up to `MAX_SOURCES`.
    """
    rows = documents.selectExpr(
        "doc_id", "cast(source AS string) AS source", f"greatest({size}, 1L) AS size"
    )
    return _mix_rows(
        stage(rows).frame, weights, smoothing, block_size, budget, seed
    ).select("slot", "offset", "source", "block", "epoch", "doc_id", "start", "length")


def mix_documents(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.7,
    block_size: int = 8,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample whole rows as in `mix_sources`, with weights, block size and budget measured in documents.

    Adds each sampled row's `position` (zero-based), `slot` and `epoch` in the mix, replacing any existing
    columns with those names.
    """
    rows = documents.drop("position", "slot", "epoch").selectExpr(
        "doc_id", "cast(source AS string) AS source", "1L AS size", "struct(*) AS whole"
    )
    mixed_df = _mix_rows(
        rows, weights, smoothing, block_size, budget, seed, tie="xxhash64(whole.text)"
    )
    return mixed_df.filter("slot IS NOT NULL").selectExpr(
        "whole.*", f"slot * {block_size} + offset AS position", "slot", "epoch"
    )


def to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Scale weights to the smallest integers with the same ratios, treating 0.15 as 3/20 and 1 / 3 as exactly 1/3."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    rationals = {
        source: _to_simple_fraction(weight) for source, weight in weights.items()
    }
    denominator = math.lcm(*(weight.denominator for weight in rationals.values()))
    unit = Fraction(
        math.gcd(*(weight.numerator for weight in rationals.values())) or 1, denominator
    )
    return {source: int(weight / unit) for source, weight in rationals.items()}


def _to_simple_fraction(weight: float) -> Fraction:
    approximation = Fraction(weight).limit_denominator(1000)
    return approximation if float(approximation) == weight else Fraction(weight)


def _mix_rows(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    smoothing: float,
    block_size: int,
    budget: int | None,
    seed: int,
    tie: str = "size",
) -> DataFrame:
    """Explode `rows`, which must have `doc_id`, `source` and `size`, into one row per segment in the mix."""
    weights = None if weights is None else to_integer_weights(weights)
    # Split each shuffled source into hash ranges so that a large source's running total is not computed in one task.
    range_bits = (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    rows = rows.selectExpr(
        "*", "struct(source) AS feed", f"xxhash64({seed}L, doc_id) AS draw"
    )
    rows = rows.selectExpr("*", f"shiftright(draw, {64 - range_bits}) AS range")
    range_sizes = stage(rows.groupBy("feed", "range").agg(*exprs("sum(size) AS size")))
    source_sizes = dict(
        range_sizes.frame.groupBy("feed.source").sum("size").take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"found over {MAX_SOURCES:,} sources; group them before mixing"
        )
    num_slots = -(
        -(sum(source_sizes.values()) if budget is None else budget) // block_size
    )
    if weights is None:
        weights = to_integer_weights(
            {source: size**smoothing for source, size in source_sizes.items()}
        )
    quotas_df, schedule = _build_schedule(
        rows.sparkSession, weights, source_sizes, num_slots
    )

    offsets_df = range_sizes.frame.selectExpr(
        "feed",
        "range",
        "sum(size) OVER (PARTITION BY feed ORDER BY range) - size AS base",
    )
    range_window = f"PARTITION BY feed, range ORDER BY draw, doc_id, {tie} ROWS UNBOUNDED PRECEDING"
    quota_units = f"blocks * {block_size}"
    epochs_expr = f"if(place < {quota_units}, sequence(0L, ({quota_units} - place - 1) DIV supply), NULL)"
    blocks_expr = f"sequence(begins DIV {block_size}, least((begins + size - 1) DIV {block_size}, blocks - 1))"
    return (
        rows.selectExpr("*", f"sum(size) OVER ({range_window}) - size AS before")
        .join(
            stage(offsets_df.join(quotas_df, "feed")).hinted, ["feed", "range"], "left"
        )
        .selectExpr("*", "base + before AS place")
        .selectExpr("*", f"explode_outer({epochs_expr}) AS epoch")
        .selectExpr("*", "place + epoch * supply AS begins")
        .selectExpr("*", f"explode_outer({blocks_expr}) AS block")
        .selectExpr("*", f"greatest(begins, block * {block_size}) AS cut")
        # Salt the join key of rows without a block with negative hashes to avoid skew on null keys.
        .selectExpr("*", f"coalesce(block, draw | {-(2**63)}L) AS turn")
        .join(
            schedule.hinted.withColumnRenamed("block", "turn"),
            ["number", "turn"],
            "left",
        )
        .selectExpr(
            "*",
            f"cut % {block_size} AS offset",
            "cut - begins AS start",
            f"least(begins + size, (block + 1) * {block_size}) - cut AS length",
        )
    )


def _build_schedule(
    spark: SparkSession,
    weights: Mapping[str | None, int],
    supply: Mapping[str | None, int],
    slots: int,
) -> tuple[DataFrame, Sized]:
    """Return each sampled source's index (`number`), size (`supply`) and quota (`blocks`), and the block schedule."""
    sources = sorted(
        (source for source in supply if weights.get(source)),
        key=lambda name: (name is None, name),
    )
    schedule = stage(
        build_fair_schedule(spark, [weights[source] for source in sources], slots)
    )
    columns = {
        "source": pa.array(sources, pa.string()),
        "number": pa.array(range(len(sources)), pa.int64()),
        "supply": pa.array([supply[source] for source in sources], pa.int64()),
    }
    sources_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "struct(source) AS feed", "number", "supply"
    )
    return (
        sources_df.join(
            schedule.frame.groupBy("number").agg(*exprs("count(*) AS blocks")), "number"
        ),
        schedule,
    )
