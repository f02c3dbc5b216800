"""Count hashed keys across the corpus and return the totals to the blocks that contain those keys.

This is equivalent to a group-by and a join back, for roughly as many keys as the corpus has words. One row
per key would be several times the size of the corpus, so each row is a batched request: one block's sorted
keys in one key range, compressed. A block pre-aggregates its counts and sends each key once, so hot keys
cause no skew. When there are too many key ranges to keep requests well filled, they are merged in levels,
as in a tree aggregation.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

COUNT_REQUEST_SCHEMA = "order long, node long, sender long, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "order long, node long, part long, totals binary, seen long"


@dataclass(frozen=True)
class Tree:
    """Aggregation tree with `levels` levels, each splitting a key range into `branches` subranges.

    Keys of a given n-gram order have `key_bits[order]` bits.
    """

    levels: int
    branches: int
    key_bits: dict[int, int]

    @classmethod
    def spanning(
        cls, num_nodes: int, max_branches: int, key_bits: dict[int, int]
    ) -> "Tree":
        levels = max(1, math.ceil(math.log(num_nodes, max_branches)))
        return cls(levels, math.ceil(num_nodes ** (1 / levels)), key_bits)

    def parcels(
        self,
        order: int,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        level: int = 0,
    ) -> pa.Table:
        """Range-partition sorted keys into requests for the next level.

        At level 0 the senders are the blocks, whose ids should be evenly distributed.
        """
        group, sender_range = divmod(sender, self.branches**level)
        num_ranges = self.branches ** (level + 1)
        num_groups = self.branches ** (self.levels - level - 1)
        first_range = sender_range * self.branches
        range_starts = np.array(
            [
                (first_range + branch << self.key_bits[order]) // num_ranges
                for branch in range(self.branches)
            ],
            np.uint64,
        )
        bounds = pairwise([*np.searchsorted(keys, range_starts), len(keys)])
        return pa.Table.from_pylist(
            [
                {
                    "order": order,
                    "node": group % num_groups * num_ranges + first_range + branch,
                    "sender": sender,
                    "keys": pack_ascending(keys[start:end]),
                    "counts": pack(counts[start:end]),
                }
                for branch, (start, end) in enumerate(bounds)
                if start < end
            ]
        )


def aggregate_corpus_counts(
    requests: DataFrame, tree: Tree, level: int = 1
) -> DataFrame:
    """Return one response per request, addressed to its sender (`node`), with the corpus-wide count of each key.

    Summing `seen` over all responses of an order gives the number of distinct keys with a positive count.
    """
    requests_by_node = requests.groupBy("order", "node")

    def build_responses(node_requests: pa.Table) -> pa.Table:
        _, totals, key_indices = _merge_counts(node_requests)
        return _answers(node_requests, key_indices, totals, np.count_nonzero(totals))

    def forward_requests(node_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_counts(node_requests)
        return tree.parcels(
            node_requests["order"][0].as_py(),
            node_requests["node"][0].as_py(),
            keys,
            counts,
            level,
        )

    def relay_responses(node_requests: pa.Table, answers: pa.Table) -> pa.Table:
        return _answers(
            node_requests,
            _merge_counts(node_requests)[2],
            unpack_response_counts(answers),
            sum(answers["seen"].to_pylist()),
        )

    if level == tree.levels:
        return requests_by_node.applyInArrow(build_responses, COUNT_RESPONSE_SCHEMA)
    responses = aggregate_corpus_counts(
        requests_by_node.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA),
        tree,
        level + 1,
    )
    return requests_by_node.cogroup(responses.groupBy("order", "node")).applyInArrow(
        relay_responses, COUNT_RESPONSE_SCHEMA
    )


def unpack_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the counts in the responses to one sender, in the order of the keys it sent."""
    return np.concatenate(
        [unpack(part) for part in answers.sort_by("part")["totals"].to_pylist()]
    ).view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that unused high bytes take no space."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        value_bytes[:, i] = plane
    return value_bytes.view("<u8").ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode unsigned integers and `pack` them. A negative delta wraps around and only costs more space."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _merge_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys in `requests`, their summed counts, and each request's indices into those keys."""
    request_keys = [unpack_ascending(keys) for keys in requests["keys"].to_pylist()]
    counts = np.concatenate(
        [unpack(counts) for counts in requests["counts"].to_pylist()]
    )
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    return (
        keys,
        np.bincount(key_indices, counts).astype(np.int64),
        np.split(key_indices, np.cumsum([*map(len, request_keys)])[:-1]),
    )


def _answers(
    requests: pa.Table,
    key_indices: list[np.ndarray],
    totals: np.ndarray,
    num_distinct: int,
) -> pa.Table:
    return pa.table(
        {
            "order": requests["order"],
            "node": requests["sender"],
            "part": requests["node"],
            "totals": [pack(totals[indices]) for indices in key_indices],
            "seen": [num_distinct] + [0] * (len(key_indices) - 1),
        }
    )
