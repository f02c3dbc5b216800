"""Detect skewed groups that are too large for one task, and scans with too few partitions to use every core."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs

# Config key and default for the minimum number of rows that justifies a separate task.
MIN_SLICE_ROWS_CONF = "spark.doorstep.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` if it has fewer partitions than there are cores; otherwise return it unchanged.

    Spark sizes tasks by bytes, which underestimates parsing cost: a megabyte of compressed JSON takes seconds.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores, *keys)
    )


def group_hash(keys: Sequence[str]) -> str:
    """Build the hash expression that identifies hot groups. A collision only causes an unnecessary split."""
    return f"xxhash64({', '.join(keys)})"


def find_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    summary_expr: str,
    rows: int | None = None,
    min_rows: int = 1,
) -> dict:
    """Map the hash of each group that fills two or more slices to `summary_expr`, aggregated over its sampled rows.

    A slice is a quarter of an average shuffle partition, and `SAMPLES_PER_SLICE` rows are sampled per
    slice, so the sample and the result are bounded by the partition count rather than the data volume.
    Sampling only affects how work is partitioned, never the results.
    """
    conf = df.sparkSession.conf
    rows = df.count() if rows is None else rows
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_slices = SLICES_PER_PARTITION * int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    min_rows_per_task = int(conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS)))
    rows_per_slice = max(
        rows / num_slices, min_rows_per_task, min_rows, SAMPLES_PER_SLICE
    )
    if rows < 2 * rows_per_slice:
        return {}
    hot_groups_df = (
        df.sample(fraction=SAMPLES_PER_SLICE / rows_per_slice, seed=1)
        .groupBy(*exprs(f"{group_hash(keys)} AS _group"))
        .agg(*exprs("count(*) AS samples", f"{summary_expr} AS summary"))
        .filter(f"samples >= {2 * SAMPLES_PER_SLICE}")
    )
    return {row["_group"]: row["summary"] for row in hot_groups_df.collect()}
