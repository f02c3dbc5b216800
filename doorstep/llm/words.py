"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, to bound its memory use. A longer text is never split.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWERCASE_TABLE = bytes(range(256)).lower()

# Byte translation tables that lowercase A-Z and replace separators with spaces. The separators are
# ASCII whitespace in the first table and all non-alphanumeric ASCII characters in the second.
WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in _LOWERCASE_TABLE
)
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE
    for byte in _LOWERCASE_TABLE
)


class Lists(NamedTuple):
    """A ragged array with one list of numbers per text: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def keep(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return self._replace(
            values=self.values[indices], bounds=np.searchsorted(indices, self.bounds)
        )

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        return self.counted()[0]

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return the sorted, deduplicated lists and the number of times each value occurred in its list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        return self._replace(values=values).keep(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` per list. `terms` must be aligned with `values`."""
        non_empty = self.sizes > 0
        sums = np.zeros(
            len(non_empty), np.int64 if terms.dtype == bool else terms.dtype
        )
        sums[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> Lists:
    """Expand each (start, size) pair into a list of consecutive indices."""
    offsets = sizes_to_offsets(sizes)
    return Lists(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices that split `texts` into chunks of about `chunk_bytes` each."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(byte_sizes(texts))[:-1] // chunk_bytes))
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `CHUNK_BYTES` in its `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION, squeeze: bool = False
) -> Lists:
    """Return the word hashes of each text, in order. A null text yields an empty list.

    Texts are split on spaces after applying `translation`. With `squeeze`, runs of a repeated byte are
    collapsed to a single byte.
    """
    encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded_texts, b""]).translate(translation), np.uint8
    )
    starts, lengths = _find_word_spans(data)
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    if squeeze:
        data = data[np.concatenate(([True], data[1:] != data[:-1]))]
        starts, lengths = _find_word_spans(data)

    uint64_windows = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash a block of up to eight bytes together with the number of bytes remaining in its word."""
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(uint64_windows[start] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_block(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_blocks = expand_ranges(
        np.ones_like(long_words), (lengths[long_words] - 1) // 8
    )
    word_idx = long_words[tail_blocks.owners]
    offset = 8 * tail_blocks.values
    hashes[long_words] += tail_blocks.total(
        hash_block(starts[word_idx] + offset, lengths[word_idx] - offset)
    )
    return Lists(hashes, bounds)


def hash_ngrams(words: Lists, order: int) -> Lists:
    """Hash the n-gram of `order` words ending at each word. N-grams at the start of a text are shorter."""
    hashes = words.values
    text_starts = words.bounds[:-1][words.sizes > 0]
    for _ in range(order - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = 0
        hashes = prefix_hashes * _HASH_MULTIPLIER + words.values
    return Lists(mix64(hashes), words.bounds)


def minhash_signatures(sets: Lists, num_perm: int) -> np.ndarray:
    """Compute each set's MinHash signature from `num_perm` 32-bit permutations. Sets must be non-empty."""
    values = (sets.values >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * _HASH_MULTIPLIER).astype(
            np.uint32
        )
        | 1
    )
    batch_size = max(1, (1 << 17) // max(len(values), 1))
    min_hashes = [
        np.minimum.reduceat(
            multipliers[start : start + batch_size, None] * values,
            sets.bounds[:-1],
            axis=1,
        )
        for start in range(0, num_perm, batch_size)
    ]
    return np.concatenate(min_hashes).T


def _find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2] - boundaries[::2]
