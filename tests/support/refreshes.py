"""Compute the expected results of repeated refreshes by running each job's SQL in sequence in DuckDB."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb

from doorstep.operators.cleaning import CLEAN_COLUMNS
from doorstep.plans import sql
from doorstep.schemas import LISTING_COLUMNS, TABLE_SCHEMAS

# Event time column of each feed. Filter conditions can use `$at` as a placeholder for this column.
EVENT_TIME_COLUMNS = {
    "page_attempts": "fetched_at",
    "probe_attempts": "probed_at",
    "geocode_responses": "fetched_at",
}

_CYCLE_TIME_EXPRS = {
    "page_attempts": "(SELECT started_at FROM crawls WHERE crawls.crawl_id = own.crawl_id)",
    "probe_attempts": "min(probed_at) OVER (PARTITION BY sweep_id)",
    "geocode_responses": "fetched_at",
}
_WRITES_BY_JOB = {
    "ingest": (
        ", ".join(CLEAN_COLUMNS[2:]),
        "to_retire SEMI JOIN batches USING (source, source_id)",
    ),
    "retire": ("status", "to_geocode WHERE retired"),
    "geocode": (
        "location.lon, location.lat, district, nearest_metro_meters, geocode_status",
        "to_measure WHERE outcome IN ('geocoded', 'not_found')",
    ),
    "distances": ("nearest_metro_meters", "measured WHERE station_id IS NOT NULL"),
}


def land_rows(
    source_dir: str,
    folder: Path,
    condition: str,
    feeds: Sequence[str] = tuple(EVENT_TIME_COLUMNS),
) -> str:
    """Append a file of the `source_dir` rows matching `condition` to each feed. Other tables are copied once, in full."""
    for table in TABLE_SCHEMAS:
        (table_dir := folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        if (num_files := len(list(table_dir.iterdir()))) == 0 or table in feeds:
            predicate = (
                condition.replace("$at", EVENT_TIME_COLUMNS.get(table, ""))
                if table in feeds
                else "true"
            )
            duckdb.sql(
                f"COPY (FROM '{source_dir}/{table}.parquet' WHERE {predicate}) TO '{table_dir}/{num_files}.parquet'"
            )
    return str(folder)


def expected_scheduled_records(
    folder: str, run_conditions: Sequence[str]
) -> list[tuple]:
    """Return sorted (run, job, source, source_id, line) records, where each run reads the feed rows matching its condition."""
    records = []
    with _connect(folder) as database:
        database.execute("CREATE TABLE ingested (crawl_id BIGINT, source_id TEXT)")
        database.execute("CREATE TABLE spent (sweep_id BIGINT, source_id TEXT)")
        _create_tables(database, stations=sql.load("merged_stations"))
        for run, condition in enumerate(run_conditions, 1):
            for feed, time_column in EVENT_TIME_COLUMNS.items():
                _create_tables(
                    database,
                    **{
                        feed: f"FROM all_{feed} WHERE {condition.replace('$at', time_column)}"
                    },
                )
            _create_tables(
                database,
                probe_attempts="FROM probe_attempts ANTI JOIN spent USING (sweep_id, source_id)",
                batches=f"FROM ({sql.load('crawled_batches')}) ANTI JOIN ingested USING (crawl_id, source_id)",
            )
            _refresh(database, sql.load("run_time"))
            database.execute(
                "INSERT INTO ingested SELECT crawl_id, source_id FROM batches"
            )
            not_found_sql = (
                f"FROM ({sql.load('decided_probes')}) WHERE http_status = 404"
            )
            database.execute(
                f"INSERT INTO spent SELECT sweep_id, source_id {not_found_sql}"
            )
            for job, (columns, from_clause) in _WRITES_BY_JOB.items():
                written_rows = database.execute(
                    f"SELECT source, source_id, {columns} FROM {from_clause}"
                ).fetchall()
                records += [
                    (run, job, *row[:2], _format_copy_line(job, row))
                    for row in written_rows
                ]
    return sorted(records, key=lambda record: record[:4])


def expected_weekly_listings(folder: str, columns: str) -> list[dict]:
    """Return the given listing columns after running one refresh cycle per week of feed data."""
    with _connect(folder) as database:
        _create_tables(database, stations="FROM metro_stations")
        for feed, time_expr in _CYCLE_TIME_EXPRS.items():
            with_week_sql = f"SELECT *, date_trunc('week', {time_expr}) AS week FROM all_{feed} AS own"
            _create_tables(
                database,
                **{f"all_{feed}": f"FROM ({with_week_sql}) WHERE week IS NOT NULL"},
            )
        weeks = database.execute(
            " UNION ".join(
                f"SELECT week FROM all_{feed}" for feed in EVENT_TIME_COLUMNS
            )
        ).fetchall()
        for (week,) in sorted(weeks):
            for feed, operator in zip(EVENT_TIME_COLUMNS, ("=", "=", "<=")):
                _create_tables(
                    database,
                    **{
                        feed: f"SELECT * EXCLUDE (week) FROM all_{feed} WHERE week {operator} '{week}'"
                    },
                )
            _create_tables(database, batches=sql.load("crawled_batches"))
            _refresh(database, f"TIMESTAMPTZ '{week + timedelta(days=7)}'")
        return (
            database.sql(f"SELECT {columns} FROM listings").to_arrow_table().to_pylist()
        )


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        _create_tables(
            database,
            **{
                (
                    f"all_{name}" if name in EVENT_TIME_COLUMNS else name
                ): f"FROM '{folder}/{name}.parquet'"
            },
        )
    return database


def _create_tables(database: duckdb.DuckDBPyConnection, **tables: str) -> None:
    for name, statement in tables.items():
        database.execute(f"CREATE OR REPLACE TABLE {name} AS {statement}")


def _refresh(database: duckdb.DuckDBPyConnection, run_time: str) -> None:
    steps = {
        "to_retire": "merged",
        "to_geocode": "retired",
        "to_measure": "geocoded",
        "measured": "measured",
    }
    for table, step in steps.items():
        _create_tables(
            database,
            **{
                table: sql.load(f"{step}_listings").replace(
                    sql.load("run_time"), run_time
                )
            },
        )
    _create_tables(
        database, listings=f"SELECT {', '.join(LISTING_COLUMNS)} FROM measured"
    )


def _format_copy_line(job: str, row: tuple) -> str | None:
    max_lengths = {"ingest": {2: 20, 5: 10, 10: 20}, "geocode": {4: 120}}.get(
        job, {}
    ) | {0: 50, 1: 100}
    line = "\t".join(map(_format_copy_field, row))
    return (
        None
        if "\0" in line
        or any(len(row[i] or "") > max_length for i, max_length in max_lengths.items())
        else line
    )


def _format_copy_field(value: object) -> str:
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    escapes = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
    return r"\N" if value is None else str(value).translate(str.maketrans(escapes))
