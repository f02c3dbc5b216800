"""Replay stored logs through a streaming job in their original arrival order, processing each file once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from doorstep.incremental.intake import IngestBatch, IngestBatchTracker
from doorstep.scaling.staging import run_concurrently
from doorstep.sources.files import COMPRESSION, HadoopFileSystem, unique_name
from doorstep.streaming.job import StreamJob

# The SQL expression that orders each feed's rows by arrival.
ARRIVAL_ORDER = {
    "page_attempts": "unix_micros(fetched_at)",
    "probe_attempts": "unix_micros(probed_at)",
    "geocode_responses": "unix_micros(fetched_at)",
    "load_batches": "batch_id",
}

# The partition directory that Spark writes for rows with a null `arrival`.
_NULL_ARRIVAL_PARTITION = "arrival=__HIVE_DEFAULT_PARTITION__"


def replay(job: StreamJob, arrivals: int = 3) -> DataFrame:
    """Replay the job's unprocessed feed files in `arrivals` roughly equal chunks, and return its result.

    Each query is drained and stopped after each chunk, as in a scheduled run. Rows are passed through
    unchanged. Calling this again with the same output directory first resumes where it stopped, and then
    processes any files that have been added or rewritten since.
    """
    tracker = IngestBatchTracker(job.run, job.name, job.feeds)
    splitters = {
        feed: partial(_split_into_arrivals, feed, arrivals) for feed in job.feeds
    }
    ingest_batch = None
    for ingest_batch in tracker.pending():
        partition_tasks = (
            partial(PartitionedFeed, job, ingest_batch, feed, splitter)
            for feed, splitter in splitters.items()
        )
        _, *feeds = run_concurrently(job.run.spark, job.set_up, *partition_tasks)
        # Run one batch even if all feeds are empty, so that the output table is created.
        arrival_numbers = sorted({0}.union(*(feed.arrivals for feed in feeds)))
        job.work_off(
            get_landing_dir(job),
            [partial(_land, feeds, arrival) for arrival in arrival_numbers],
        )
        tracker.finish(ingest_batch)
    if ingest_batch is None:
        # Other jobs may have created work, such as listings that an existing response can geocode.
        job.drain(get_landing_dir(job))
    return job.result()


def get_landing_dir(job: StreamJob) -> str:
    return f"{job.folder}/landing"


class PartitionedFeed:
    """One feed's new rows in an ingest batch, written once to a staging directory partitioned by `arrival`.

    Rows with a null `arrival` cannot be assigned yet. They are deferred and retried with the next ingest batch.
    """

    def __init__(
        self,
        job: StreamJob,
        ingest_batch: IngestBatch,
        feed: str,
        with_arrival: Callable[[DataFrame], DataFrame],
    ):
        self.job = job
        self.delivery = ingest_batch
        self.feed = feed
        self._files = HadoopFileSystem(job.run.spark, job.folder)

        def write_partitions() -> tuple[str, list[int]]:
            staging_dir = f"drafts/{unique_name(feed)}"
            rows = with_arrival(self._unplaced())
            rows.write.parquet(
                f"{job.folder}/{staging_dir}",
                partitionBy="arrival",
                compression=COMPRESSION,
            )
            partition_names = self._files.names(f"{job.folder}/{staging_dir}/arrival=*")
            return staging_dir, [
                int(name.partition("=")[2])
                for name in partition_names
                if name != _NULL_ARRIVAL_PARTITION
            ]

        self._draft, self.arrivals = job.notes.once(
            f"{feed}/{ingest_batch.number}", write_partitions
        )

    def land(
        self, arrival: int, even_if_empty: bool = False, landing_dir: str | None = None
    ) -> None:
        """Move one arrival partition to `<landing>/<feed>/<ingest batch>_<arrival>`, unless it is already there."""
        staged_path = f"{self.job.folder}/{self._draft}/arrival={arrival}"
        landing_path = f"{landing_dir or get_landing_dir(self.job)}/{self.feed}/{self.delivery.number}_{arrival}"
        if self._files.exists(staged_path):
            self._files.rename(staged_path, landing_path)
        elif even_if_empty and not self._files.names(f"{landing_path}/part-*"):
            self.delivery.read_new(self.feed).limit(0).write.parquet(
                landing_path, mode="append"
            )

    def _unplaced(self) -> DataFrame:
        """Return the new rows, plus any deferred by the previous ingest batch."""
        rows = self.delivery.read_new(self.feed)
        if self.delivery.number > 1:
            staging_dir, _ = self.job.notes.read(
                f"{self.feed}/{self.delivery.number - 1}"
            )
            if self._files.exists(
                deferred_path := f"{self.job.folder}/{staging_dir}/{_NULL_ARRIVAL_PARTITION}"
            ):
                return rows.union(
                    self.job.run.spark.read.schema(rows.schema).parquet(deferred_path)
                )
        return rows


def _land(feeds: list[PartitionedFeed], arrival: int) -> None:
    for feed in feeds:
        feed.land(arrival, even_if_empty=arrival == 0)


def _split_into_arrivals(feed: str, arrivals: int, rows: DataFrame) -> DataFrame:
    order_expr = ARRIVAL_ORDER[feed]
    quantiles = ", ".join(str(i / arrivals) for i in range(1, arrivals + 1))
    upper_bounds = (
        rows.selectExpr(
            f"percentile_approx({order_expr}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    arrival = " + ".join(
        ["0", *(f"cast({order_expr} > {bound}L AS int)" for bound in upper_bounds[:-1])]
    )
    return rows.selectExpr("*", f"{arrival} AS arrival")
