"""Helpers for counting the rows shuffled by a query plan."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from doorstep.scaling.staging import BROADCAST_LIMIT_CONF
from doorstep.session import session_settings
from doorstep.sources.versioned import VersionedTable


def broadcast_only_bitmaps(spark: SparkSession, keys: int) -> AbstractContextManager:
    """Set broadcast thresholds so that a batch with this many keys is too large to broadcast, but its bitmap is not."""
    return session_settings(
        spark,
        {
            BROADCAST_LIMIT_CONF: str(16 * keys),
            "spark.sql.autoBroadcastJoinThreshold": "0",
        },
    )


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    rows.collect()
    return _sum_shuffled_rows(rows._jdf.queryExecution().executedPlan())


@contextmanager
def recording_writes() -> Iterator[dict[str, DataFrame]]:
    """Yield a mapping from each versioned table's path to the last DataFrame written to it."""
    original_write = VersionedTable._write
    dfs_by_path = {}

    def record_write(
        table: VersionedTable, rows: DataFrame, partition_by: list[str]
    ) -> list[str]:
        dfs_by_path[table.path] = rows
        return original_write(table, rows, partition_by)

    with mock.patch.object(VersionedTable, "_write", record_write):
        yield dfs_by_path


def _sum_shuffled_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return records_written + sum(
        _sum_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
