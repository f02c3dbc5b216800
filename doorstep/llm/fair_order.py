"""Earliest-deadline-first Pfair scheduling of a source mix, for exact weights and any number of slots.

Block `j` (zero-based) of a source with share `w` is released at slot `floor(j / w)` and is due by slot
`ceil((j + 1) / w)`. Each slot goes to the released block with the earliest deadline. That keeps every source
less than one block from its target, in every prefix. See Baruah et al., "Proportionate progress" (1996).

A chunk of slots can be scheduled independently once the blocks pending at its start are known. The queue length
after any slot depends only on the release times, and blocks due after the chunk's end are scheduled only when
no other block is pending. The queue length minima therefore determine which of those blocks remain. Parallel
tasks compute the minima, one sequential pass over a few numbers per source and chunk propagates the pending
blocks between chunks, and parallel tasks then fill the slots.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Default chunk size. Chunks grow when there are many sources, so the sequential pass stays a small part of the work.
SLOTS_PER_CHUNK = 1 << 18
_SLOTS_PER_SOURCE = 64


class SourceWeights:
    """Zero-indexed sources with arbitrarily large positive integer weights. All arithmetic is exact."""

    def __init__(self, weights: Sequence[int]):
        self.weights = list(weights)
        self.total = sum(weights)
        self.sources = range(len(self.weights))

    def release(self, source: int, block: int) -> int:
        return block * self.total // self.weights[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.total // self.weights[source])

    def released(self, source: int, slot: int) -> int:
        """Return the number of the source's blocks released before `slot`."""
        return -(-slot * self.weights[source] // self.total)

    def low_points(self, slots: range) -> list[int]:
        """Return the minimum queue length in each segment of `slots`, split at releases of blocks due after its end."""
        blocks = [
            range(self.released(source, slots.start), self.released(source, slots.stop))
            for source in self.sources
        ]
        releases = (
            self.release(source, block) - slots.start
            for source in self.sources
            for block in blocks[source]
        )
        queue_deltas = (
            np.bincount(np.fromiter(releases, np.int64), minlength=len(slots)) - 1
        )
        queue_lengths = np.cumsum(
            np.append(
                sum(block_range.start for block_range in blocks) - slots.start,
                queue_deltas,
            )
        )
        boundaries = [
            release - slots.start + 1
            for release, _, _ in self._outlasting(slots.stop)
            if release in slots
        ]
        return np.minimum.reduceat(queue_lengths, [0, *boundaries]).tolist()

    def left_waiting(
        self, slots: range, pending: set[int], queue_minima: Sequence[int]
    ) -> set[int]:
        """Return the sources with a pending block at the end of `slots`, given those `pending` at the start."""
        spanning = self._outlasting(slots.stop)
        carried_over = [
            (deadline, source)
            for release, deadline, source in spanning
            if release < slots.start and source in pending
        ]
        newly_released = (
            [(deadline, source)]
            for release, deadline, source in spanning
            if release in slots
        )
        queue = []
        for arrivals, min_length in zip(
            chain([carried_over], newly_released), queue_minima
        ):
            for block in arrivals:
                heapq.heappush(queue, block)
            while len(queue) > min_length:
                heapq.heappop(queue)
        return {source for _, source in queue}

    def order(self, slots: range, pending: set[int]) -> Iterator[tuple[int, int]]:
        """Yield (source, block) for each slot. Deadline ties go to the lower source index."""
        next_blocks = [
            self.released(source, slots.start) - (source in pending)
            for source in self.sources
        ]
        unreleased = sorted(
            (self.release(source, next_blocks[source]), source)
            for source in self.sources
        )
        ready = []
        for slot in slots:
            while unreleased and unreleased[0][0] <= slot:
                _, source = heapq.heappop(unreleased)
                heapq.heappush(
                    ready, (self.deadline(source, next_blocks[source]), source)
                )
            _, source = heapq.heappop(ready)
            yield source, next_blocks[source]
            next_blocks[source] += 1
            heapq.heappush(
                unreleased, (self.release(source, next_blocks[source]), source)
            )

    def _outlasting(self, slot: int) -> list[tuple[int, int, int]]:
        """Return (release, deadline, source) for blocks released before `slot` and due after it, sorted by release."""
        last_released = (
            (source, self.released(source, slot) - 1) for source in self.sources
        )
        intervals = (
            (self.release(*block), self.deadline(*block), block[0])
            for block in last_released
        )
        return sorted(interval for interval in intervals if interval[1] > slot)


def build_fair_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    num_slots: int,
    chunk_size: int | None = None,
) -> DataFrame:
    """Return (`slot`, `number`, `block`) for the first `num_slots` slots, where `number` is an index into `weights`."""
    source_weights, num_slots = SourceWeights(weights), num_slots if weights else 0
    chunk_size = chunk_size or max(SLOTS_PER_CHUNK, _SLOTS_PER_SOURCE * len(weights))

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[range, list[int]]]:
        for batch in batches:
            for start, state in zip(batch["start"].to_pylist(), batch["known"]):
                yield range(start, min(start + chunk_size, num_slots)), state.as_py()

    def to_state_batch(chunk: range, state: Iterable[int]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "start": [chunk.start],
                "known": pa.array([list(state)], pa.list_(pa.int32())),
            }
        )

    def compute_queue_minima(batches):
        return (
            to_state_batch(chunk, source_weights.low_points(chunk))
            for chunk, _ in iter_chunks(batches)
        )

    def propagate_pending(batches):
        pending = set()
        for chunk, queue_minima in iter_chunks(batches):
            yield to_state_batch(chunk, pending)
            pending = source_weights.left_waiting(chunk, pending, queue_minima)

    def fill_slots(batches):
        for chunk, pending in iter_chunks(batches):
            sources, blocks = np.fromiter(
                source_weights.order(chunk, set(pending)), (np.int64, 2), len(chunk)
            ).T
            yield pa.record_batch(
                {
                    "slot": np.arange(chunk.start, chunk.stop),
                    "number": sources,
                    "block": blocks,
                }
            )

    num_partitions = min(
        num_slots // chunk_size + 1, 4 * spark.sparkContext.defaultParallelism
    )
    state_schema = "start long, known array<int>"
    chunks_df = spark.range(0, num_slots, chunk_size, num_partitions).selectExpr(
        "id AS start", "cast(array() AS array<int>) AS known"
    )
    minima_df = chunks_df.mapInArrow(compute_queue_minima, state_schema)
    pending_df = (
        minima_df.repartition(1)
        .sortWithinPartitions("start")
        .mapInArrow(propagate_pending, state_schema)
    )
    return pending_df.repartition(num_partitions, "start").mapInArrow(
        fill_slots, "slot long, number long, block long"
    )
