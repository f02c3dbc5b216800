"""Append-only, time-partitioned archives of historical rows for incremental jobs."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.functions.sql import create_empty_df
from doorstep.scaling.staging import Sized, stage
from doorstep.sources.counters import Counters
from doorstep.sources.files import COMPRESSION, HadoopFileSystem

# The (part, section) values that identify a subpartition of an archive.
PartitionKey = tuple[int, int]


class PartitionedArchive:
    """A Parquet archive partitioned by `part`, an integer expression that increases over time, such as a day number.

    New rows only affect recent partitions, so the data read per step does not grow with the archive. Writes are
    append-only, and a step retried after an interruption appends its rows again. Readers must therefore
    deduplicate, as they already must for the feeds.
    """

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark = spark
        self.path = path
        self.part = part

    def stage(self, rows: DataFrame, /, **totals: str) -> Sized:
        """Stage the rows and collect their distinct partition values in `totals["parts"]`."""
        return stage(rows, parts=f"collect_set({self.part})", **totals)

    def add(self, rows: DataFrame) -> Sized:
        """Stage the rows, append them to the archive, and return the staged result."""
        staged = self.stage(rows)
        self.append(staged.frame)
        return staged

    def append(self, rows: DataFrame, *sort_cols: str) -> None:
        """Append the rows, sorted by `sort_cols` within each file to enable data skipping."""
        partitioned_df = rows.selectExpr("*", f"{self.part} AS part").hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", *sort_cols)
        sorted_df.write.parquet(
            self.path, mode="append", partitionBy="part", compression=COMPRESSION
        )

    def read(self, schema: StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the whole archive, or only the given partitions without listing or opening any others."""
        fs = HadoopFileSystem(self.spark, self.path)
        dir_names = (
            fs.names(f"{self.path}/part=*")
            if parts is None
            else {f"part={part}" for part in parts}
        )
        paths = [
            path
            for dir_name in sorted(dir_names)
            if fs.exists(path := f"{self.path}/{dir_name}")
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def around(self, batch: Sized, reach: int = 0) -> DataFrame:
        """Read the partitions affected by `batch`, plus `reach` adjacent partitions on either side of each."""
        parts = (
            part + offset
            for part in batch.totals["parts"]
            for offset in range(-reach, reach + 1)
        )
        return self.read(batch.frame.schema, parts)


class SubpartitionedArchive:
    """Like `PartitionedArchive`, but subpartitioned by `section` so a step can read a subset of a large partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: str, section: str
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.part, self.section = part, section
        self._files = HadoopFileSystem(spark, path)

    @property
    def folder(self) -> str:
        """The SQL expression for a row's `PartitionKey`."""
        return f"array({self.part}, {self.section})"

    def append(self, rows: DataFrame, *sort_cols: str) -> set[PartitionKey]:
        """Append the rows, sorted by `sort_cols` within each file, and return the partition keys written."""
        partitioned_df = rows.selectExpr(
            *self.schema.names, f"{self.part} AS part", f"{self.section} AS section"
        )
        partition_cols = ["part", "section"]
        counters = Counters(folders="collect_set(array(part, section))")
        sorted_df = counters.watch(
            partitioned_df.hint("rebalance", *partition_cols)
        ).sortWithinPartitions(*partition_cols, *sort_cols)
        sorted_df.write.parquet(
            self.path,
            mode="append",
            partitionBy=partition_cols,
            compression=COMPRESSION,
        )
        return set(map(tuple, counters.values()["folders"]))

    def folders(
        self, part: int, min_section: int = 0, max_section: float = math.inf
    ) -> list[PartitionKey]:
        """List the existing partition keys under `part`, from `min_section` to `max_section` inclusive."""
        sections = (
            int(name.partition("=")[2])
            for name in self._files.names(f"{self.path}/part={part}/section=*")
        )
        return [
            (part, section)
            for section in sections
            if min_section <= section <= max_section
        ]

    def read(self, partition_keys: Iterable[PartitionKey]) -> DataFrame:
        """Read the given subpartitions without listing or opening any others."""
        paths = (
            f"{self.path}/part={part}/section={section}"
            for part, section in sorted(partition_keys)
        )
        existing_paths = list(filter(self._files.exists, paths))
        return (
            self.spark.read.schema(self.schema).parquet(*existing_paths)
            if existing_paths
            else create_empty_df(self.spark, self.schema)
        )
