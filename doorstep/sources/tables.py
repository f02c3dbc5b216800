"""Locate and read tables by name in data directories.

A directory can hold a table as a Parquet file or directory `<name>.parquet`, as a versioned table `<name>`
published by jobs, or as both. For regular tables, the versioned table takes precedence. Feeds have
multiple producers, so their published rows are unioned with the landed files.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from doorstep.schemas import FEEDS, TABLE_SCHEMAS, ddl
from doorstep.sources.files import HadoopFileSystem, MetadataStore
from doorstep.sources.versioned import VersionedTable

# Each run of this job writes multiple tables and labels their versions `schedule/<run number>`.
SCHEDULE_JOB = "schedule"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A scheduled run's version is visible only once the whole run completes."""
    if name in FEEDS:
        return read_feed(spark, name, data_dir)
    table = VersionedTable(spark, f"{data_dir}/{name}")
    job_name, _, run_number = (table.version and table.version.label or "").partition(
        "/"
    )
    version_number = table.number - (
        job_name == SCHEDULE_JOB
        and not get_completed_runs(spark, data_dir, job_name).has(run_number)
    )
    return (
        table.read(version_number).selectExpr(*TABLE_SCHEMAS[name])
        if version_number
        else _read_unversioned(spark, data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        map(
            HadoopFileSystem(spark, data_dir).exists,
            (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}/versions"),
        )
    )


def get_completed_runs(
    spark: SparkSession, data_dir: str, job_name: str
) -> MetadataStore:
    """Return the store of a recurring job's completion markers, keyed by run number."""
    return MetadataStore(spark, f"{data_dir}/{job_name}/finished")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_feed(spark: SparkSession, name: str, *data_dirs: str) -> DataFrame:
    """Return the union of a feed's landed and published rows across the given directories."""
    versioned_tables = (
        VersionedTable(spark, f"{data_dir}/{name}")
        for data_dir in _deduplicate_folders(spark, data_dirs)
    )
    dfs = read_landed_tables(spark, name, *data_dirs)
    dfs += [
        table.read().selectExpr(*TABLE_SCHEMAS[name])
        for table in versioned_tables
        if table.version
    ]
    if not dfs:
        raise FileNotFoundError(f"no {name} in {' or '.join(data_dirs)}")
    return reduce(DataFrame.union, dfs)


def read_landed_tables(
    spark: SparkSession, name: str, *data_dirs: str
) -> list[DataFrame]:
    """Read `<name>.parquet` from each directory that contains it."""
    matching_dirs = (
        data_dir
        for data_dir in _deduplicate_folders(spark, data_dirs)
        if HadoopFileSystem(spark, data_dir).exists(f"{data_dir}/{name}.parquet")
    )
    return [_read_unversioned(spark, data_dir, name) for data_dir in matching_dirs]


def table_fingerprints(spark: SparkSession, name: str, *data_dirs: str) -> list[tuple]:
    """Return a metadata-only fingerprint for each directory that has the table. It changes when rows are added."""
    fingerprints = []
    for data_dir in _deduplicate_folders(spark, data_dirs):
        fs = HadoopFileSystem(spark, data_dir)
        parquet_path = f"{data_dir}/{name}.parquet"
        fingerprint = VersionedTable(spark, f"{data_dir}/{name}").number, fs.exists(
            parquet_path
        ) and fs.footprint(parquet_path)
        if any(fingerprint):
            fingerprints.append((fs.qualified(data_dir), *fingerprint))
    return fingerprints


def _read_unversioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(ddl(name)).parquet(f"{data_dir}/{name}.parquet")


def _deduplicate_folders(spark: SparkSession, data_dirs: tuple[str, ...]) -> list[str]:
    if len(data_dirs) == 1:
        return list(data_dirs)
    return list(
        {
            HadoopFileSystem(spark, data_dir).qualified(data_dir): data_dir
            for data_dir in data_dirs
        }.values()
    )
