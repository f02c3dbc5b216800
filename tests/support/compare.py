"""Helpers for comparing results with each other and with reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from doorstep.plans import sql
from doorstep.schemas import TABLE_SCHEMAS


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, using Arrow to keep timestamps timezone-aware."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.selectExpr(*columns or "*"))),
        key=_sort_key,
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to the value of one expression, or to a tuple if several are given."""
    rows = collect_tuples(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def run_sql(statement: str, folder: str) -> list[dict]:
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (Path(folder) / f"{name}.parquet").exists():
                database.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
                )
        result = database.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, query_name: str, folder: str) -> None:
    assert_same_rows(records(df), run_sql(sql.load(query_name), folder))


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a relative tolerance."""
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def _sort_key(values: Iterable) -> list[tuple]:
    return [
        (value is not None, str(value) if isinstance(value, dict | list) else value)
        for value in values
    ]


def _row_sort_key(row: dict) -> tuple:
    non_float_key = _sort_key(
        None if isinstance(value, float) else value for value in row.values()
    )
    return non_float_key, _sort_key(
        value if isinstance(value, float) else None for value in row.values()
    )
