"""Write a refresh's changes as export files for an already populated database, and parse the exported records."""

from dataclasses import dataclass, replace
from datetime import UTC

from pyspark.sql import DataFrame

from doorstep.functions.sql import struct_of
from doorstep.operators.loading import OVERWRITE_COLUMNS
from doorstep.plans.upkeep import OVERWRITTEN_COLUMNS, UPDATE_SPECS
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import Sized
from doorstep.schemas import AD_KEY, TABLE_SCHEMAS
from doorstep.sources import dumps, exports
from doorstep.sources.layouts import WITHHELD_RECORDS


@dataclass(frozen=True)
class Export:
    """An export's `folder` (None if it has no valid records) and all its staged `records`, including rejected ones."""

    folder: str | None
    records: Sized

    @property
    def withheld(self) -> DataFrame:
        return self.records.frame.filter("reject_reason IS NOT NULL")


def export_listings(
    run: Run, refreshed_listings: DataFrame, run_number: int | None = None
) -> Export:
    """Export the listing rows and columns written by each job to `exports/listings`.

    The directory name is prefixed with the run time and, if given, `run_number`. Records that the database
    would reject are quarantined in `withheld_records` instead.
    """
    change_specs, record_exprs = {}, []
    for job, (_, columns) in UPDATE_SPECS.items():
        column_types = {
            name: TABLE_SCHEMAS["listings"][name] for name in (*AD_KEY, *columns)
        }
        change_specs[job] = exports.ChangeSpec(
            "listings", AD_KEY, column_types, columns, stamp=run.time
        )
        value_exprs = (
            f"by_{job}.{name}" if name in OVERWRITTEN_COLUMNS.get(job, ()) else name
            for name in columns
        )
        record_fields = change_specs[job].record([*AD_KEY, *value_exprs])
        record_exprs.append(
            f"if(by_{job} IS NULL, NULL, {struct_of([f'{job!r} AS job', *record_fields])})"
        )
    change_specs["ingest"] = replace(
        change_specs["ingest"],
        replaces=OVERWRITE_COLUMNS,
        fills=["address_raw"],
        inserts=True,
    )

    explode_by_job_expr = f"inline(array_compact(array({', '.join(record_exprs)})))"
    rows = refreshed_listings.selectExpr(*AD_KEY, explode_by_job_expr)
    export = _write_export(
        run, f"listings/{_sortable_prefix(run, run_number)}", rows, change_specs
    )
    if export.records.totals["withheld"]:
        WITHHELD_RECORDS.upsert(run.table("withheld_records"), export.withheld)
    return export


def export_stations(
    run: Run, merged_stations: DataFrame, run_number: int | None = None
) -> Export:
    """Export inserted and updated stations to `exports/stations`, with a run time prefix if `run_number` is given."""
    change_spec = exports.ChangeSpec(
        "metro_stations",
        ["id"],
        TABLE_SCHEMAS["metro_stations"],
        ["name", "location"],
        inserts=True,
    )
    record_fields = [
        "'stations' AS job",
        *change_spec.record(list(change_spec.columns)),
    ]
    upserted = merged_stations.filter("action != 'kept'").selectExpr(
        "id", "action", *record_fields
    )
    return _write_export(
        run,
        f"stations/{_sortable_prefix(run, run_number)}" if run_number else "stations/",
        upserted,
        {"stations": change_spec},
    )


def with_ad_keys(lines: DataFrame) -> DataFrame:
    """Add the ad key columns to exported listing records by parsing the leading fields of each `line`."""
    key_exprs = (
        f"{dumps.from_text(f'fields[{index}]', 'string')} AS {name}"
        for index, name in enumerate(AD_KEY)
    )
    return (
        lines.selectExpr("*", r"split(line, '\t', 3) AS fields")
        .selectExpr("*", *key_exprs)
        .drop("fields")
    )


def _write_export(
    run: Run, prefix: str, rows: DataFrame, change_specs: dict[str, exports.ChangeSpec]
) -> Export:
    records = exports.stage_records(rows)
    export_dir = exports.write_export(
        f"{run.output_dir}/exports/{prefix}", records, change_specs
    )
    log_counters(
        "export",
        {
            "folder": export_dir,
            "records": records.rows,
            "withheld": records.totals["withheld"],
        },
    )
    return Export(export_dir, records)


def _sortable_prefix(run: Run, run_number: int | None) -> str:
    """Return a directory name prefix that sorts exports in the order they must be applied."""
    timestamp = f"{run.time.replace(tzinfo=run.time.tzinfo or UTC).astimezone(UTC):%Y%m%dT%H%M%S.%f}"
    return f"{timestamp}-run{run_number:06d}-" if run_number else f"{timestamp}-"
