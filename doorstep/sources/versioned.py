"""Versioned Parquet tables. Every write commits a new version, and existing files are never overwritten.

    <table>/data/write=v7-<random>/         data files of one write, optionally partitioned as `<column>=<part>`
    <table>/versions/00000007.json          manifest listing the directories in version 7

A version is a list of directories, so reading it takes a single scan. It is committed by a small JSON manifest,
which is written last. Readers therefore see only complete versions, an interrupted job leaves the previous version
intact, and a job can safely read the table that it is replacing. A single writer is assumed; a concurrent
writer fails instead of losing rows. On object stores, which lack atomic rename, that guarantee does not hold for
simultaneous commits.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.functions.sql import create_empty_df
from doorstep.sources.counters import Counters
from doorstep.sources.files import COMPRESSION, HadoopFileSystem, unique_name

# Partition column of tables whose partitions can be overwritten individually.
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Version:
    number: int
    label: str | None
    schema: dict
    folders: list[str]
    counters: dict


class VersionedTable:
    """A snapshot of a table as of this object's creation, plus any writes made through it.

    A write with the same `label` as the current version is treated as a replay and skipped, which makes
    retried micro-batches and resumed runs idempotent. Metrics from `counters` that observe the written rows
    are stored with the version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self.catch_up()

    def catch_up(self) -> None:
        """Refresh to the latest version, which another job may have committed."""
        latest_manifest = self._files.last_match(f"{self.path}/versions/*.json")
        self.version = self._load(latest_manifest) if latest_manifest else None

    @property
    def number(self) -> int:
        """The current version number, or 0 before the first commit."""
        return self.version.number if self.version else 0

    def has(self, label: str | None) -> bool:
        """Return whether the current version was written with this label."""
        return (
            label is not None
            and self.version is not None
            and self.version.label == label
        )

    def numbered(self, version_number: int) -> Version:
        return (
            self.version
            if version_number == self.number
            else self._load(self._version_file(version_number))
        )

    def versions(self, after: int = 0) -> Iterator[Version]:
        """Iterate over the versions numbered higher than `after`, newest first."""
        return map(self.numbered, range(self.number, after, -1))

    def read(
        self, version_number: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or an earlier version. With `parts`, scan only directories that may hold those partitions."""
        if self.version is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        version = self.numbered(version_number or self.number)
        schema = StructType.fromJson(version.schema)
        base_path = f"{self.path}/data"
        paths = [
            f"{base_path}/{directory}"
            for directory in version.folders
            if _may_contain_partitions(directory, parts)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def publish(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        counters: Counters | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Commit a version that replaces the table's contents."""
        return self._add([], rows, partition_by, label, counters)

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Append rows without rewriting existing files."""
        return self._add(
            self.version.folders if self.version else [],
            rows,
            partition_by,
            label,
            None,
        )

    def replace_parts(
        self,
        parts: Collection[str],
        rows: DataFrame,
        label: str | None = None,
        *,
        counters: Counters | None = None,
        partition_by: Sequence[str] = (PARTITION_COLUMN,),
    ) -> Version:
        """Replace the data that `read` returns for `parts` with `rows`, leaving all other files untouched.

        `parts` are matched against the last column of `partition_by`.
        """
        retained_dirs = (
            [
                directory
                for directory in self.version.folders
                if not _may_contain_partitions(directory, parts)
            ]
            if self.version
            else []
        )
        return self._add(retained_dirs, rows, partition_by, label, counters)

    def _add(
        self,
        retained_dirs: list[str],
        rows: DataFrame,
        partition_by: Sequence[str],
        label: str | None,
        counters: Counters | None,
    ) -> Version:
        if self.has(label):
            return self.version
        directories = [*retained_dirs, *self._write(rows, partition_by)]
        schema = (
            rows.drop(PARTITION_COLUMN) if PARTITION_COLUMN in partition_by else rows
        ).schema.jsonValue()
        return self._commit(
            Version(
                self.number + 1,
                label,
                schema,
                directories,
                counters.values() if counters else {},
            )
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
        # Use a Hive-style partition name so that multiple partitioned writes can be read in one scan.
        write_dir = unique_name(f"write=v{self.number + 1}")
        writer = rows.write.option("compression", COMPRESSION)
        writer.parquet(
            f"{self.path}/data/{write_dir}", partitionBy=list(partition_by) or None
        )
        if not partition_by:
            return [write_dir]
        *outer_globs, leaf_glob = (f"{column}=*" for column in partition_by)
        parent_glob = "/".join([write_dir, *outer_globs])
        return sorted(
            {
                f"{parent_glob}/{name}"
                for name in self._files.names(
                    f"{self.path}/data/{parent_glob}/{leaf_glob}"
                )
            }
        )

    def _commit(self, version: Version) -> Version:
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self.version = version
        return version

    def _load(self, path: str) -> Version:
        return Version(**json.loads(self._files.read_text(path)))

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:08d}.json"


def _may_contain_partitions(directory: str, parts: Collection[str] | None) -> bool:
    """Return whether a directory may hold rows of `parts`. An unpartitioned directory can hold rows of any partition."""
    return parts is None or (
        directory.rpartition("=")[2] in parts if "/" in directory else bool(parts)
    )
