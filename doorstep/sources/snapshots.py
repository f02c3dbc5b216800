"""Analytics snapshot of the listings, partitioned by status and creation month and refreshed incrementally.

A listing's status can change but its month cannot, so all partitions of a month are overwritten together. Each
version stores a fingerprint of every month's source files. A month with an unchanged fingerprint is skipped.
"""

from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from doorstep.functions.dates import DAY_MICROS, utc_month
from doorstep.functions.sql import exprs
from doorstep.sources.counters import Counters
from doorstep.sources.versioned import VersionedTable

PARTITION_COLUMNS = ["status", "month"]

_MONTH_EXPR = f"{utc_month('created_at')} AS month"


class _MonthPartition(NamedTuple):
    """A non-empty month spanning [`start`, `end`) in epoch microseconds. `files` is its source file fingerprint."""

    name: str
    start: int
    end: int
    files: int


def with_month(listings_df: DataFrame) -> DataFrame:
    return listings_df.selectExpr("*", _MONTH_EXPR)


def refresh_snapshot(
    snapshot: VersionedTable, listings_df: DataFrame
) -> dict[str, int]:
    """Sync the snapshot with `listings_df`, a file scan, and return the number of months written, removed and kept.

    Change detection reads only the creation timestamps. If no month has changed, no version is committed.
    """
    months = _list_month_partitions(listings_df)
    current_fingerprints = {month.name: month.files for month in months}
    published_fingerprints = snapshot.version.counters if snapshot.version else {}
    changed_months = {
        name
        for name, fingerprint in current_fingerprints.items()
        if published_fingerprints.get(name) != fingerprint
    }
    removed_months = published_fingerprints.keys() - current_fingerprints.keys()
    if changed_months or removed_months:
        changed_df = with_month(
            listings_df.filter(_month_range_predicate(months, changed_months))
        )
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        sorted_df = changed_df.hint(
            "rebalance", *PARTITION_COLUMNS
        ).sortWithinPartitions(*PARTITION_COLUMNS, "created_at")
        snapshot.replace_parts(
            changed_months | removed_months,
            sorted_df,
            counters=Counters(**current_fingerprints),
            partition_by=PARTITION_COLUMNS,
        )
    return {
        "months_written": len(changed_months),
        "months_removed": len(removed_months),
        "months_kept": len(current_fingerprints) - len(changed_months),
    }


def _list_month_partitions(listings_df: DataFrame) -> list[_MonthPartition]:
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    fingerprints_df = (
        listings_df.selectExpr(_MONTH_EXPR, file_hash_expr)
        .groupBy("month")
        .agg(*exprs("bit_xor(DISTINCT file) AS files"))
    )
    bound_exprs = (
        f"unix_date({date_expr}) * {DAY_MICROS}L"
        for date_expr in ("month", "add_months(month, 1)")
    )
    month_rows = fingerprints_df.selectExpr(
        "cast(month AS string)", *bound_exprs, "files"
    ).collect()
    return sorted(map(_MonthPartition._make, month_rows), key=lambda month: month.start)


def _month_range_predicate(
    months: Sequence[_MonthPartition], selected_months: Collection[str]
) -> str:
    """Build one time range per group of consecutive selected months, so pushdown skips other files and row groups."""
    month_groups = [
        list(group)
        for is_selected, group in groupby(
            months, lambda month: month.name in selected_months
        )
        if is_selected
    ]
    range_template = (
        "created_at >= timestamp_micros({}L) AND created_at < timestamp_micros({}L)"
    )
    return (
        " OR ".join(
            range_template.format(group[0].start, group[-1].end)
            for group in month_groups
        )
        or "false"
    )
