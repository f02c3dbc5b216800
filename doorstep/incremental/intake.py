"""Track which input files an incremental job has ingested."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from doorstep.functions.sql import create_empty_df
from doorstep.run import Run
from doorstep.schemas import ddl
from doorstep.sources.files import MetadataStore, get_file_stats
from doorstep.sources.tables import get_completed_runs, has_table


@dataclass(frozen=True)
class IngestBatch:
    """Input snapshot at the start of a run: per table, all its `files` and those `new` since the previous batch.

    `run` keeps the original run's time, even if a later run resumes the batch.
    """

    run: Run
    number: int
    files: dict[str, dict[str, list[int]]]
    new: dict[str, list[str]]

    @property
    def has_news(self) -> bool:
        return self.number == 1 or any(self.new.values())

    def read(self, table: str) -> DataFrame:
        """Read all of the table's files in the snapshot."""
        return self._scan(table, list(self.files[table]))

    def read_new(self, table: str) -> DataFrame:
        """Read only the new files. A rewritten file counts as entirely new, so its rows are read again."""
        return self._scan(table, self.new[table])

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        spark = self.run.spark
        schema = StructType.fromDDL(ddl(table))
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


class IngestBatchTracker:
    """Groups the files of the given tables into numbered batches, checkpointed in `<output>/<name>/`.

    A batch's file list is recorded before processing begins, so an interrupted run resumes with the same rows
    regardless of what has landed since.
    """

    def __init__(self, run: Run, name: str, tables: Sequence[str]):
        self.run = run
        self.tables = tables
        self._begun = MetadataStore(run.spark, f"{run.output_dir}/{name}/begun")
        self._finished = get_completed_runs(run.spark, run.output_dir, name)

    def pending(self, even_if_empty: bool = False) -> Iterator[IngestBatch]:
        """Yield the unfinished batch of an interrupted run, if any, then a batch for the files that landed since.

        Without new files no new batch is created, unless `even_if_empty` is set and the run time has changed.
        """
        last_number = max(map(int, self._begun.names()), default=0)
        previous = self._delivery(last_number) if last_number else None
        if previous and not self._finished.has(last_number):
            yield previous
        files = self._landed_files()
        known_files = dict.fromkeys(files, {}) | (previous.files if previous else {})
        new_files = {
            table: [
                path for path in stats if stats[path] != known_files[table].get(path)
            ]
            for table, stats in files.items()
        }
        batch = IngestBatch(self.run, last_number + 1, files, new_files)
        if batch.has_news or (even_if_empty and previous.run.time != self.run.time):
            self._begun.once(
                batch.number,
                lambda: {
                    "time": self.run.time.isoformat(),
                    "files": files,
                    "new": new_files,
                },
            )
            yield self._delivery(batch.number)

    def finish(self, batch: IngestBatch, outcome: dict | None = None) -> None:
        self._finished.once(batch.number, lambda: outcome)

    def outcomes(self) -> list[dict | None]:
        """Return the recorded outcome of each finished batch, oldest first."""
        return [
            self._finished.read(number)
            for number in sorted(map(int, self._finished.names()))
        ]

    def _landed_files(self) -> dict[str, dict[str, list[int]]]:
        """Return file stats per table. A missing table is treated as empty, but it is an error if all are missing."""
        run = self.run
        directories = (self.run.input_dir, self.run.output_dir)
        existing_tables = [
            table
            for table in self.tables
            if any(has_table(run.spark, directory, table) for directory in directories)
        ]
        if not existing_tables:
            raise FileNotFoundError(f"no {' or '.join(self.tables)} in {run.input_dir}")
        return {
            table: get_file_stats(run.read(table)) if table in existing_tables else {}
            for table in self.tables
        }

    def _delivery(self, number: int) -> IngestBatch:
        metadata = self._begun.read(number)
        return IngestBatch(
            self.run.at(datetime.fromisoformat(metadata["time"])),
            number,
            metadata["files"],
            metadata["new"],
        )
