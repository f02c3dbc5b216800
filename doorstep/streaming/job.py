"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.incremental.archive import PartitionedArchive
from doorstep.run import Run
from doorstep.schemas import ddl
from doorstep.session import missing_state_settings, session_settings
from doorstep.sources.files import (
    COMPRESSION,
    HadoopFileSystem,
    MetadataStore,
    unique_name,
)
from doorstep.sources.versioned import VersionedTable

# In a streaming plan, this is the micro-batch start time. Spark checkpoints it, so a retried batch gets the same value.
# Aggregating over it identifies the new part of a key's state, provided the clock never moves backwards.
BATCH_TIME_MILLIS = "unix_millis(current_timestamp())"

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """Reads Parquet files from `<landing>/<feed>/*` and maintains the `output` table in the run's output directory.

    Spark's checkpoint tracks the files in each micro-batch, and every write is labelled with its batch ID.
    After an interruption at any point, the unfinished batch is retried and only its missing writes are applied.

    State per ad, probe or query is held in Spark's state store by streaming aggregations in update mode, which
    pre-aggregate before the shuffle and emit only the keys in the batch. No watermark is set, so late rows are
    never dropped. Listings are stamped with the run timestamp; long-running jobs should be given a `clock`.
    """

    name: str
    feeds: tuple[str, ...]
    output: str

    def __init__(self, run: Run, clock: Callable[[], datetime] | None = None):
        self.run = run
        self.clock = clock or (lambda: run.time)
        self.folder = f"{run.output_dir}/{self.name}"
        self.notes = MetadataStore(run.spark, f"{self.folder}/notes")

    def set_up(self) -> None:
        """Initialize the job before the first micro-batch. Must be idempotent."""

    def prepare(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the streaming plan whose micro-batches are passed to `process`."""
        return feed_dfs[0]

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch's results, labelling each write. A batch from a stateful query must be read once."""

    def is_done(self, label: str) -> bool:
        """Return whether a retried batch had already committed all its writes before the interruption."""
        return self.table.has(label)

    def result(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
        self.table.catch_up()
        return self.table.read()

    def start(
        self, landing_dir: str, max_files: int | None = None, **trigger_options
    ) -> list[StreamingQuery]:
        """Start or resume the job's queries. `trigger_options` are passed to `DataStreamWriter.trigger`."""
        return [
            self._started(writer, **trigger_options)
            for writer in self._ready(landing_dir, max_files)
        ]

    def drain(
        self, landing_dir: str, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Process all newly landed files and return the terminated queries with their progress."""
        queries = []
        for writer in self._ready(landing_dir, max_files):
            queries.append(self._started(writer, availableNow=True))
            queries[-1].awaitTermination()
        return queries

    def work_off(
        self, landing_dir: str, landing_callbacks: Iterable[Callable[[], None]]
    ) -> None:
        """Invoke each callback to land files, and process those files before invoking the next."""
        for land_files in landing_callbacks:
            land_files()
            self.drain(landing_dir)

    @property
    def table(self) -> VersionedTable:
        return self.run.table(self.output)

    def own_table(self, name: str) -> VersionedTable:
        """Return a table private to this job."""
        return self.run.table(f"{self.name}/{name}")

    def archive(self, name: str, partition_expr: str) -> PartitionedArchive:
        """Return an archive private to this job."""
        return PartitionedArchive(
            self.run.spark, f"{self.folder}/{name}", partition_expr
        )

    def post(self, topic: str, name: str, rows: Callable[[], DataFrame]) -> None:
        """Write rows to the job's `topic` directory for `follow` to read, atomically and exactly once per name."""

        def write_staging_files() -> str:
            staging_dir = f"drafts/{unique_name(topic)}"
            rows().write.parquet(
                f"{self.folder}/{staging_dir}", compression=COMPRESSION
            )
            return staging_dir

        fs = HadoopFileSystem(self.run.spark, self.folder)
        staged_dir = self.notes.once(f"{topic}/{name}", write_staging_files)
        if fs.exists(f"{self.folder}/{staged_dir}"):
            fs.rename(f"{self.folder}/{staged_dir}", f"{self.folder}/{topic}/{name}")

    def follow(self, topic: str, schema: str) -> DataFrame:
        """Return a streaming DataFrame of all rows posted to a topic."""
        return self.run.spark.readStream.schema(schema).parquet(
            f"{self.folder}/{topic}/*"
        )

    def _started(self, writer: DataStreamWriter, **trigger_options) -> StreamingQuery:
        with session_settings(self.run.spark, missing_state_settings(self.run.spark)):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def _ready(self, landing_dir: str, max_files: int | None) -> list[DataStreamWriter]:
        self.set_up()
        return self._writers(*self._landed(landing_dir, max_files))

    def _landed(
        self, landing_dir: str, max_files: int | None = None
    ) -> list[DataFrame]:
        reader = self.run.spark.readStream.options(
            **{"maxFilesPerTrigger": max_files} if max_files else {}
        )
        return [
            reader.schema(ddl(feed)).parquet(f"{landing_dir}/{feed}/*")
            for feed in self.feeds
        ]

    def _writers(self, *feed_dfs: DataFrame) -> list[DataStreamWriter]:
        return [self._output_writer(*feed_dfs)]

    def _output_writer(self, *feed_dfs: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.is_done(label := f"{self.name}/{batch_id}"):
                _consume_batch(batch_df)
            else:
                self.process(batch_df, label)

        return self._writer(self.prepare(*feed_dfs), "checkpoint", process_batch)

    def _writer(
        self,
        rows: DataFrame,
        checkpoint_name: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, but the batch's own joins and writes rely on it.
            with session_settings(
                batch_df.sparkSession,
                {_AQE_ENABLED_CONF: self.run.spark.conf.get(_AQE_ENABLED_CONF)},
            ):
                batch_handler(batch_df, batch_id)

        writer = rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/{checkpoint_name}"
        )
        return writer.foreachBatch(process_with_aqe)


class TwoStageStreamJob(StreamJob):
    """A job with two chained queries, for records that are resolved by one key and aggregated by another.

    The first query reads the feeds and posts its updates to the `news` topic, which the second query consumes.
    """

    news_schema: str

    def settle(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the first query's streaming plan."""
        return feed_dfs[0]

    def news(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updates that a micro-batch of the first query passes to the second."""
        return batch_df

    def work_off(
        self, landing_dir: str, landing_callbacks: Iterable[Callable[[], None]]
    ) -> None:
        """Pipeline the queries: the first processes the next files while the second aggregates the previous ones."""
        self.set_up()
        aggregation_query = None
        for land_files in landing_callbacks:
            try:
                land_files()
                self._started(
                    self._first_writer(*self._landed(landing_dir)), availableNow=True
                ).awaitTermination()
            finally:
                if aggregation_query:
                    aggregation_query.awaitTermination()
            aggregation_query = self._started(self._second_writer(), availableNow=True)
        if aggregation_query:
            aggregation_query.awaitTermination()

    def _writers(self, *feed_dfs: DataFrame) -> list[DataStreamWriter]:
        return [self._first_writer(*feed_dfs), self._second_writer()]

    def _second_writer(self) -> DataStreamWriter:
        return self._output_writer(self.follow("news", self.news_schema))

    def _first_writer(self, *feed_dfs: DataFrame) -> DataStreamWriter:
        def forward_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.notes.has(f"news/{batch_id}"):
                _consume_batch(batch_df)
            self.post("news", str(batch_id), lambda: self.news(batch_df, batch_id))

        return self._writer(self.settle(*feed_dfs), "first_checkpoint", forward_batch)


def _consume_batch(batch_df: DataFrame) -> None:
    """Write a retried batch to the noop sink, because Spark commits a batch's state only when the batch is read."""
    batch_df.write.format("noop").mode("append").save()
