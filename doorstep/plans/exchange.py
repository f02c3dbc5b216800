"""Jobs that import the stored tables from and export them to a PostgreSQL database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import create_local_df
from doorstep.plans import records, steps, upkeep
from doorstep.run import Run, log_counters
from doorstep.schemas import AD_KEY, FLAT_LISTING_COLUMNS
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.sources import dumps, exports
from doorstep.sources.counters import Counters
from doorstep.sources.files import HadoopFileSystem, MetadataStore, unique_name
from doorstep.sources.layouts import LISTINGS

STORED_TABLES = ("listings", "metro_stations", "exchange_rates")


def export_listings_dump(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listings as files for `COPY listings FROM`, and return the rows read back from those files.

    Each export writes to a new directory under `dumps` and logs its path.
    """
    run = Run(spark, input_dir, output_dir)
    dump_dir = f"{run.output_dir}/dumps/{unique_name('export')}/listings.copy"
    dumps.to_dump_lines(run.read("listings"), "listings").write.text(dump_dir)
    log_counters("export", {"folder": dump_dir})
    return dumps.read_dump(spark, dump_dir, "listings").selectExpr(
        *FLAT_LISTING_COLUMNS
    )


def export_listing_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export a full refresh as change files for a populated database. Each job's records contain only its columns.

    Produces the same records whether it runs before or after the refresh of the current feeds. Earlier refreshes
    that were never exported also get directories. The directories under `exports/listings` are logged, and sort
    in the order they must be applied. Returns the current feeds' records, read back from the files. Records that
    the database would reject have a null `line` and are quarantined in `withheld_records`.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    export = _export_pending_refreshes(run)
    if export is None:
        refresh_inputs = upkeep.build_refresh_inputs(run.trial())
        export = records.export_listings(
            run.at(run.time), upkeep.refresh_affected_listings(run, refresh_inputs)
        )
    exported = records.with_ad_keys(
        exports.read_exports(spark, filter(None, [export.folder]))
    )
    return exported.select("job", *AD_KEY, "line").union(
        export.withheld.selectExpr("job", *AD_KEY, "NULL")
    )


def export_station_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fetched metro stations as an upsert file.

    Logs the export directory under `exports/stations` and returns the records read back from it. Records
    that the database would reject have a null `line`.
    """
    run = Run(spark, input_dir, output_dir)
    merged, _ = steps.merged_stations(run, run.read("station_responses"))
    export = records.export_stations(run, merged)
    exported = exports.read_exports(spark, filter(None, [export.folder]))
    lines_with_id = exported.selectExpr(
        r"cast(substring_index(line, '\t', 1) AS bigint) AS id", "line"
    )
    return export.records.frame.select("id", "action").join(lines_with_id, "id", "left")


def import_database_dump(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import database tables from `COPY ... TO` files named `<table>.copy`, and return their row counts.

    Each dump found for the listings, stations or exchange rates is published as that table's next version.
    """
    run = Run(spark, input_dir, output_dir)
    fs = HadoopFileSystem(spark, input_dir)
    row_counts = []
    for table_name in STORED_TABLES:
        if fs.exists(path := f"{input_dir}/{table_name}.copy"):
            df = dumps.read_dump(spark, path, table_name)
            counters = Counters(rows_imported="count(*)")
            if table_name == "listings":
                LISTINGS.publish(run.table(table_name), df, counters)
            else:
                run.table(table_name).publish(counters.watch(df), counters=counters)
            row_counts.append((table_name, counters.values()["rows_imported"]))
    return create_local_df(spark, row_counts, "table_name string, rows_imported bigint")


def _export_pending_refreshes(run: Run) -> records.Export | None:
    """Export the stored changes of all unexported refreshes, and return the export for the current feeds, if any.

    If those feeds were refreshed more than once, prefer the refresh matching the run time, then the latest.
    """
    source_run = (
        run
        if run.table("listings").version
        else Run(run.spark, run.input_dir, run.input_dir)
    )
    current_refresh = upkeep.Refresh.of(run)
    export_log = MetadataStore(run.spark, f"{run.output_dir}/refresh/exported")
    pending = []
    for refresh, changes in upkeep.iter_applied_refreshes(source_run):
        if refresh.feeds != current_refresh.feeds and export_log.has(changes.number):
            break
        pending.append((refresh, changes.number))
    current_exports: dict[upkeep.Refresh, records.Export] = {}
    for refresh, version in reversed(pending):
        export = records.export_listings(
            run.at(refresh.time),
            source_run.table(upkeep.REFRESH_CHANGES_TABLE).read(version),
        )
        export_log.once(version, lambda folder=export.folder: folder)
        if refresh.feeds == current_refresh.feeds:
            current_exports[refresh] = export
    return current_exports.get(current_refresh) or next(
        reversed(current_exports.values()), None
    )
