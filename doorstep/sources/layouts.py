"""Partition layouts for keyed tables, with merges that rewrite only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doorstep.functions.dates import utc_month
from doorstep.functions.ids import ad_id_range_start, id_range_start
from doorstep.scaling.joins import (
    patched,
    upsert_range_partitioned,
    join_with_prefilter,
)
from doorstep.scaling.staging import Sized, stage
from doorstep.schemas import AD_SORT_KEY
from doorstep.sources.counters import Counters
from doorstep.sources.versioned import PARTITION_COLUMN, VersionedTable


@dataclass(frozen=True)
class TableLayout:
    """A table's non-null `key` and its partition expressions (`divided_by`), whose values never change for a key.

    A merge rewrites only the partitions that its rows belong to. Existing rows are copied to the new files
    without a shuffle. A patch that is too large to broadcast shuffles only the rows that it may update.
    """

    key: Sequence[str]
    divided_by: Sequence[str] = ()

    @property
    def part(self) -> str:
        """SQL expression for a filesystem-safe partition name. Values that sanitize to the same name share a partition."""
        value_exprs = (
            f"left(cast({expression} AS string), 40)" for expression in self.divided_by
        )
        name_expr = f"regexp_replace(lower(concat_ws('_', array({', '.join(value_exprs)}))), '[^a-z0-9-]', '_')"
        return (
            f"coalesce(nullif({name_expr}, ''), 'other')"
            if self.divided_by
            else "'all'"
        )

    def stage(self, rows: DataFrame) -> Sized:
        """Stage the rows and collect the partitions that merging them must rewrite into `totals["parts"]`.

        Rows that were looked up in the table may carry their current partition in a `part` column. A null marks a
        new row, which needs no rewrite: it goes to an extra directory until a later merge compacts its partition.
        """
        return stage(
            rows,
            parts=f"collect_set({PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else self.part})",
        )

    def with_part(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self.part} AS {PARTITION_COLUMN}")

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Add the `part` column and rebalance on it, avoiding small files while splitting large partitions across tasks."""
        return self.with_part(rows).hint("rebalance", PARTITION_COLUMN)

    def publish(
        self, table: VersionedTable, rows: DataFrame, counters: Counters | None = None
    ) -> None:
        """Overwrite the table's contents."""
        rebalanced_df = self.arranged(rows)
        table.publish(
            counters.watch(rebalanced_df) if counters else rebalanced_df,
            counters=counters,
            partition_by=[PARTITION_COLUMN],
        )

    def upsert(
        self, table: VersionedTable, rows: DataFrame, label: str | None = None
    ) -> None:
        """Insert the rows, replacing any existing rows with the same key."""
        if table.version:
            staged = self.stage(rows)
            self.replace(table, staged, staged.frame.drop(PARTITION_COLUMN), label)
        else:
            table.publish(self.arranged(rows), label, partition_by=[PARTITION_COLUMN])

    def replace(
        self,
        table: VersionedTable,
        keys: Sized,
        rows: DataFrame,
        label: str | None = None,
    ) -> None:
        """Delete the existing rows that match `keys` and insert `rows`. `keys` must come from `stage`."""
        partitions = set(keys.totals["parts"])
        output_df = self.arranged(rows)
        if table.version:
            retained_df = table.read(parts=partitions).join(
                keys.hinted.selectExpr(*self.key), list(self.key), "left_anti"
            )
            output_df = output_df.unionByName(self._after_join(retained_df, keys))
        table.replace_parts(partitions, output_df, label)

    def patch(
        self,
        table: VersionedTable,
        changes: Sized,
        label: str | None = None,
        *,
        counters: Counters | None = None,
        keep: str = "true",
    ) -> None:
        """Upsert the columns of `changes`, which must come from `stage`, then delete rows that fail the `keep` predicate."""
        partitions = set(changes.totals["parts"])
        patched_df = join_with_prefilter(
            table.read(parts=partitions),
            changes,
            self.key,
            lambda df: self._patched(df, changes),
        )
        table.replace_parts(
            partitions,
            self.with_part(patched_df.filter(keep)),
            label,
            counters=counters,
        )

    def publish_patched(
        self,
        table: VersionedTable,
        existing_df: DataFrame,
        changes: Sized,
        label: str,
        counters: Counters,
    ) -> None:
        """Apply `changes` to unpartitioned rows and overwrite the table with the result, shuffling the rows only once."""
        partition_fn = self.arranged if changes.is_small else self.with_part
        table.publish(
            partition_fn(self._patched(existing_df, changes)),
            label,
            counters=counters,
            partition_by=[PARTITION_COLUMN],
        )

    def _patched(self, existing_df: DataFrame, changes: Sized) -> DataFrame:
        """Apply `changes` to existing rows. If that needs a shuffle, the same shuffle clusters the rows by partition."""
        if changes.is_small:
            return patched(
                existing_df,
                changes.narrowed(changes.frame.drop(PARTITION_COLUMN)),
                self.key,
            )
        changes_df = (
            changes.frame
            if PARTITION_COLUMN in changes.frame.columns
            else self.with_part(changes.frame)
        )
        return upsert_range_partitioned(
            self.with_part(existing_df), changes_df, [PARTITION_COLUMN, *self.key]
        ).drop(PARTITION_COLUMN)

    def _after_join(self, rows: DataFrame, other_side: Sized) -> DataFrame:
        """Add `part`, and rebalance after a shuffle join. Only a broadcast join keeps rows clustered by partition."""
        return self.with_part(rows) if other_side.is_small else self.arranged(rows)


LISTINGS = TableLayout(AD_SORT_KEY, ["source", utc_month("created_at")])

# Layout for all other tables with one row per ad.
ADS = TableLayout(AD_SORT_KEY, [ad_id_range_start("try_cast(source_id AS bigint)")])

REJECTED_OFFERS = TableLayout(["crawl_id", "page", "pos"], [id_range_start("crawl_id")])
REJECTED_SIGHTINGS = TableLayout(["batch_id", "pos"], [id_range_start("batch_id")])
WITHHELD_RECORDS = TableLayout(["job", *AD_SORT_KEY])
GEOCODER_ANSWERS = TableLayout(["query_text"])
