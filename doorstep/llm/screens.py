"""A bounded-size, single-hash Bloom filter that lets tasks prefilter hashes against a table of any size."""

import numpy as np
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs

# The filter allocates this many bits per hash, capped at 16 MB in total.
_BITS_PER_HASH = 512
_MAX_SIZE_LOG2 = 27


def build_bloom_filter(df: DataFrame, hashes_col: str, num_hashes: int) -> np.ndarray:
    """Build a bitmap with a bit set for each of the `num_hashes` values in the array column `hashes_col`.

    A saturated filter is still correct; it just prunes less.
    """
    size_log2 = min((num_hashes * _BITS_PER_HASH + 63).bit_length(), _MAX_SIZE_LOG2)
    nonzero_words = (
        df.selectExpr(f"explode({hashes_col}) AS hash")
        .groupBy(*exprs(f"shiftright(hash & {(1 << size_log2) - 1}, 6) AS word"))
        .agg(*exprs("bit_or(shiftleft(1L, cast(hash & 63 AS int))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (size_log2 - 6), "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible, false negatives are not."""
    bit_index = hashes.view(np.int64) & (8 * len(bloom_filter) - 1)
    return (bloom_filter[bit_index >> 3] >> (bit_index & 7).astype(np.uint8) & 1).view(
        bool
    )
