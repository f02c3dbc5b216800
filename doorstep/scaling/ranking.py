"""Per-group and global ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from doorstep.functions.sql import exprs
from doorstep.scaling.staging import stage

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so each input partition sends at most `n`
    rows per group and skewed groups do not need to be split.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS rank").filter(f"rank <= {n}")


def rank_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global `rank` by `order_by` without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition; the checkpoint keeps that
    numbering stable. Computing the partition offsets only requires one count per partition.
    """
    numbered_df = stage(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _row")
    ).frame
    partition_id_expr = f"shiftright(_row, {_ROW_BITS})"
    partition_sizes = dict(
        numbered_df.groupBy(*exprs(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_rank = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), cast({partition_id_expr} AS int))"
    return numbered_df.selectExpr(
        "*", f"{first_rank} + _row % {1 << _ROW_BITS}L AS rank"
    ).drop("_row")
