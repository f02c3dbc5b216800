"""Helpers for building small test corpora. All texts, chats and URLs in this directory are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_rows, records
from tests.support.rows import frame

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "count",
    "key",
    "block",
    "slot",
    "position",
    "size",
    "words",
    "host",
    "part",
    "digest",
    "whole",
    "template",
    "training",
    "features",
    "good",
    "message",
    "component",
    "feed",
    "place",
    "rule",
    "found",
)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns whose names collide with those the operators use."""
    return frame(spark, schema, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_changes: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_matches_duckdb(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_same_rows(
            records(result), connection.sql(query).to_arrow_table().to_pylist()
        )
