"""Import the fetchers' request logs from the landing zone: JSON Lines partitioned by day, e.g. `day=2024-01-31`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import pushdown_barrier, exprs
from doorstep.functions.variants import is_valid_json, parse_envelope
from doorstep.scaling.staging import stage_table
from doorstep.schemas import ddl
from doorstep.sources.versioned import VersionedTable

# The unique key of a request. A line missing any of these columns or `fetched_at` is treated as corrupt.
REQUEST_KEY = ["crawl_id", "page", "attempt"]


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every landed line as (day, file, line), from both uncompressed and compressed files."""
    lines_df = spark.read.schema("value string, day date").text(landing_dir)
    return lines_df.selectExpr("day", "_metadata.file_name AS file", "value AS line")


def parse_landed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a typed `request`, or keep it as `corrupt_line` if it is not one complete JSON record."""
    options = "map('columnNameOfCorruptRecord', '_corrupt')"
    request_expr = (
        f"from_json(line, '{ddl('page_attempts')}, _corrupt string', {options})"
    )
    has_required_fields = " AND ".join(
        f"request.{column} IS NOT NULL" for column in (*REQUEST_KEY, "fetched_at")
    )
    is_valid = f"{has_required_fields} AND request._corrupt IS NULL AND {is_valid_json(parse_envelope('line'), 'line')}"
    return (
        lines_df.selectExpr("*", pushdown_barrier(f"{request_expr} AS request"))
        .selectExpr("*", f"{is_valid} AS sound")
        .selectExpr(
            "day",
            "file",
            "if(sound, request, NULL) AS request",
            "if(sound, NULL, line) AS corrupt_line",
        )
    )


def import_lines(
    parsed_df: DataFrame,
    requests_table: VersionedTable,
    quarantine_table: VersionedTable,
    other_request_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Append the parsed lines that are not yet stored, and return daily counts reconciled against the stored requests."""
    staged = stage_table(
        parsed_df,
        days="concat_ws(', ', collect_set(unix_date(day)))",
        corrupt="count(corrupt_line)",
    )
    lines_df = staged.frame
    partition_filter = f"unix_date(day) IN ({staged.totals['days'] or 'NULL'})"
    if staged.totals["corrupt"]:
        corrupt_df = lines_df.filter("corrupt_line IS NOT NULL").selectExpr(
            "file", "corrupt_line", "day"
        )
        _append_new_rows(
            quarantine_table, corrupt_df, corrupt_df.columns, partition_filter
        )
    valid_df = (
        lines_df.filter("corrupt_line IS NULL")
        .selectExpr("request.*", "day")
        .drop("_corrupt")
    )
    unmatched_df = reduce(
        lambda rows, other_df: rows.join(other_df, REQUEST_KEY, "left_anti"),
        other_request_dfs,
        valid_df,
    )
    _append_new_rows(requests_table, unmatched_df, REQUEST_KEY, partition_filter)

    line_counts_df = lines_df.groupBy("day").agg(
        *exprs("count(*) AS lines", "count(corrupt_line) AS corrupt_lines")
    )
    stored_dfs = (
        df.selectExpr(*REQUEST_KEY, "length(body) AS chars")
        for df in (requests_table.read().filter(partition_filter), *other_request_dfs)
    )
    landed_keys_df = valid_df.select(*REQUEST_KEY, "day").distinct()
    imported_df = landed_keys_df.join(
        reduce(DataFrame.union, stored_dfs).distinct(), REQUEST_KEY
    )
    aggregates = exprs("count(*) AS written", "sum(chars) AS chars")
    return line_counts_df.join(
        imported_df.groupBy("day").agg(*aggregates), "day", "left"
    ).selectExpr(
        "day",
        "lines",
        "corrupt_lines",
        "lines - corrupt_lines - coalesce(written, 0) AS repeated_lines",
        "coalesce(written, 0) AS rows_written",
        "coalesce(chars, 0) AS body_chars",
    )


def _append_new_rows(
    table: VersionedTable, rows: DataFrame, join_keys: list[str], partition_filter: str
) -> None:
    """Append the distinct rows whose key is not yet in `table`, scanning only the partitions of the imported days."""
    new_df = rows.distinct()
    if table.version:
        new_df = new_df.join(
            table.read().filter(partition_filter), join_keys, "left_anti"
        )
    table.append(new_df.hint("rebalance", "day"), partition_by=["day"])
