"""Materialize a DataFrame to durable storage and measure its size in the same pass."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from doorstep.functions.sql import create_local_df
from doorstep.sources.counters import Counters
from doorstep.sources.files import (
    HadoopFileSystem,
    new_scratch_folder,
    get_checkpoint_folder,
)

# Config key and default for the maximum broadcast size in bytes.
BROADCAST_LIMIT_CONF = "spark.doorstep.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its measured (not estimated) row count and in-memory size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int
    totals: dict = field(default_factory=dict)

    @classmethod
    def of(cls, frame: DataFrame, metrics: dict) -> "Sized":
        """Build an instance from the results of `size_aggregates` and any additional totals."""
        return cls(frame, metrics["rows"], metrics["bytes"], metrics)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast. Always false if broadcast joins are disabled."""
        conf = self.frame.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.bytes <= int(
            conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
        )

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small else self.frame

    def narrowed(self, frame: DataFrame) -> "Sized":
        """Wrap a filter or projection of this DataFrame, reusing the current size as an upper bound."""
        return Sized(frame, self.rows, self.bytes)


def stage(frame: DataFrame, /, **totals: str) -> Sized:
    """Checkpoint a DataFrame to shared storage so that later steps neither recompute nor lose it.

    `totals` are aggregate expressions to compute in the same pass.
    """
    get_checkpoint_folder(frame.sparkSession)
    counters = Counters(**size_aggregates(frame), **totals)
    return Sized.of(counters.watch(frame).checkpoint(), counters.values())


def stage_table(frame: DataFrame, /, **totals: str) -> Sized:
    """Like `stage`, but as Parquet: more expensive to write, but allows column pruning and predicate pushdown."""
    folder = new_scratch_folder(frame.sparkSession, "stage")
    counters = Counters(**size_aggregates(frame), **totals)
    counters.watch(frame).write.parquet(folder)
    HadoopFileSystem(frame.sparkSession, folder).discard_on_exit(folder)
    return Sized.of(
        frame.sparkSession.read.schema(frame.schema).parquet(folder), counters.values()
    )


def stage_union(
    spark: SparkSession, schema: str, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Union any number of DataFrames, materializing them sequentially so that only one plan is held at a time."""
    folder = new_scratch_folder(spark, "stage")
    create_local_df(spark, [], schema).write.parquet(folder)
    HadoopFileSystem(spark, folder).discard_on_exit(folder)
    for df in dfs:
        df.write.parquet(folder, mode="append")
    return spark.read.schema(schema).parquet(folder)


def measure(frame: DataFrame) -> Sized:
    """Measure the size of a DataFrame that is cheap to re-read, such as a stored table."""
    return Sized(frame, *frame.selectExpr(*size_aggregates(frame).values()).first())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that stragglers do not leave executors idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def size_aggregates(frame: DataFrame, where: str = "true") -> dict[str, str]:
    """Build the aggregate expressions for the `rows` and `bytes` of a DataFrame, optionally filtered by `where`."""
    row_size = " + ".join(
        _size_in_bytes(f"`{column.name}`", column.dataType) for column in frame.schema
    )
    return {
        "rows": f"count_if({where})",
        "bytes": f"coalesce(sum(if({where}, {row_size}, 0)), 0)",
    }


def _size_in_bytes(value: str, data_type: DataType) -> str:
    """Build an expression for a value's size in Spark's row format: an 8-byte slot plus its variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_in_bytes(f"{value}.`{subfield.name}`", subfield.dataType)
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"if({value} IS NULL, 8L, 24L + 8L * size({value}))"
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {_size_in_bytes('item', data_type.elementType)}), 8L)"
    return "8L"
