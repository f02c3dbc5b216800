"""SQL literal builders and helpers for using SQL expressions with the DataFrame API."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def quote(text: str) -> str:
    """Return a SQL string literal. `${` is escaped to prevent Spark's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(quote(value) for value in values)


def double(number: float) -> str:
    """Return a double literal. Without the `D` suffix, Spark would parse it as a decimal."""
    return f"{float(number)!r}D"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone. Naive datetimes are treated as UTC."""
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH
    return f"timestamp_micros({since_epoch // timedelta(microseconds=1)}L)"


def struct_of(columns: Iterable[str]) -> str:
    return f"struct({', '.join(columns)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet reader."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from a condition-to-value mapping. The first true condition determines the value."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for use in `agg`."""
    return [expr(expression) for expression in expressions]


def assign(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. As in SQL UPDATE, every expression is evaluated against the original values."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def pushdown_barrier(*columns: str) -> str:
    """Select `columns` through a generator so that downstream filters reuse the results instead of recomputing them.

    The optimizer pushes a filter below a projection by inlining the projected expressions into it.
    For parsing expressions, this duplicates work with no benefit. Filters are not pushed into a generator.
    """
    return f"inline(array({struct_of(columns)}))"


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Unlike with `createDataFrame`, reading it starts no Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows], default=str)
    return spark.sql(
        f"SELECT inline(from_json({quote(rows_json)}, 'array<struct<{schema}>>'))"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
