"""Size-aware joins: broadcast a side that is known to be small, otherwise use a skew-resistant shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.functions.sql import assign, exprs, create_local_df, quote, struct_of
from doorstep.scaling.skew import SAMPLES_PER_SLICE, group_hash, find_hot_groups
from doorstep.scaling.staging import Sized

# Size of the bitmap filter used for key sets too large to broadcast: at most two million 64-bit words.
_BITMAP_BITS = 1 << 27


def lookup(
    facts: DataFrame,
    table: Sized,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join that tolerates arbitrary key skew in `facts`.

    Above the broadcast threshold, each hot key is salted by a hash of `spread_by`, in proportion to its
    row count, and only the hot keys' rows of `table` are replicated. A null key can be hot like any
    other. Pass an empty `spread_by` if no key can be hot. `rows`, an upper bound on the row count of
    `facts`, avoids a count.
    """
    keys = list(keys)
    if table.is_small or not spread_by:
        return facts.join(table.hinted, keys, how)
    hot_keys = find_hot_groups(facts, keys, f"count(*) DIV {SAMPLES_PER_SLICE}", rows)
    if not hot_keys:
        return facts.join(table.frame, keys, how)
    # Safe to broadcast: one row per hot key, so at most a few per shuffle partition.
    salt_counts = broadcast(
        create_local_df(
            facts.sparkSession, hot_keys.items(), "_group bigint, _salts bigint"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(salt_counts, expr(f"{group_hash(keys)} = _group"), "left")
        return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_group", "_salts"
        )

    salted_df = add_salt(
        facts, f"pmod(hash({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_df = add_salt(
        table.frame, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    target_df: DataFrame, batch: Sized, keys: Sequence[str]
) -> DataFrame:
    """Filter `target_df` to the keys in `batch` without shuffling it. The result may include false positives.

    A batch too large to broadcast is represented by a bitmap of its key hashes.
    """
    if batch.is_small:
        return target_df.join(batch.hinted.selectExpr(*keys), list(keys), "left_semi")
    bitmap, is_bit_set = _build_key_bitmap(batch, keys)
    return target_df.join(broadcast(bitmap.frame), is_bit_set, "left_semi")


def join_with_prefilter(
    target_df: DataFrame,
    batch: Sized,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `join_fn`, an outer join with `batch`, to `target_df` without shuffling rows that cannot match.

    A bitmap of the batch's keys identifies those rows. They bypass the join and get nulls in the columns it
    adds, so `target_df` is computed twice. If the batch can be broadcast, or even the bitmap is too large to
    broadcast, all rows go through the join.
    """
    if batch.is_small:
        return join_fn(target_df)
    bitmap, is_bit_set = _build_key_bitmap(batch, keys)
    if not bitmap.is_small:
        return join_fn(target_df)
    candidates_df, unmatched_df = (
        target_df.join(bitmap.hinted, is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
    return join_fn(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def min_max_aggregates(string_expr: str) -> dict[str, str]:
    """Return the aggregates to compute when staging a batch for `min_max_predicate`."""
    return {
        agg_name: f"coalesce({agg_name}({string_expr}), '')"
        for agg_name in ("min", "max")
    }


def min_max_predicate(string_expr: str, batch: Sized) -> str:
    """Build a range predicate from the batch's min and max, which lets Parquet scans skip files and row groups."""
    return f"{string_expr} BETWEEN {quote(batch.totals['min'])} AND {quote(batch.totals['max'])}"


def outer_join(target_df: DataFrame, batch: Sized, keys: Sequence[str]) -> DataFrame:
    """Perform a full outer join on unique, non-null keys, without shuffling `target_df` if the batch is small.

    Spark cannot broadcast either side of a full outer join, so for a small batch this unions a left join
    with the batch's unmatched rows, at the cost of one extra scan of the key columns. For a large batch,
    only the target rows that may have a match are shuffled.
    """
    keys = list(keys)
    if not batch.is_small:
        return join_with_prefilter(
            target_df, batch, keys, lambda df: df.join(batch.frame, keys, "full")
        )
    matched_keys = batch.narrowed(
        target_df.selectExpr(*keys).join(batch.hinted, keys, "left_semi")
    )
    unmatched_df = batch.frame.join(matched_keys.hinted, keys, "left_anti")
    return target_df.join(batch.hinted, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def patched(target_df: DataFrame, patches: Sized, keys: Sequence[str]) -> DataFrame:
    """Upsert `patches` into `target_df`: overwrite the patch columns for matching keys and insert new keys."""
    packed_patches = patches.narrowed(_pack_patches(patches.frame, keys))
    return _apply_patches(outer_join(target_df, packed_patches, keys)).selectExpr(
        *target_df.columns
    )


def upsert_range_partitioned(
    target_df: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like `patched`, using a single shuffle that leaves the result range-partitioned by `keys`."""
    combined_df = target_df.unionByName(
        _pack_patches(patches, keys), allowMissingColumns=True
    ).repartitionByRange(*keys)
    key_window = f"OVER (PARTITION BY {', '.join(keys)})"
    windowed_df = assign(
        combined_df,
        patches=f"collect_list(patch) {key_window}",
        is_stored=f"any(patch IS NULL) {key_window}",
    )
    merged_df = windowed_df.filter("patch IS NULL OR NOT is_stored").selectExpr(
        *target_df.columns, "explode_outer(patches) AS patch"
    )
    return _apply_patches(merged_df).selectExpr(*target_df.columns)


def _pack_patches(patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [column for column in patches.columns if column not in keys]
    return patches.selectExpr(*keys, f"{struct_of(value_columns)} AS patch")


def _apply_patches(rows: DataFrame) -> DataFrame:
    patch_columns = rows.schema["patch"].dataType.names
    return assign(
        rows,
        **{
            column: f"if(patch IS NULL, {column}, patch.{column})"
            for column in patch_columns
        },
    )


def _build_key_bitmap(batch: Sized, keys: Sequence[str]) -> tuple[Sized, Column]:
    """Return a bitmap of the batch's key hashes, one row per word, and a join condition that tests a row's bit."""
    bit_index = f"cast(pmod({group_hash(keys)}, {_BITMAP_BITS}) AS int)"
    grouped_by_word = batch.frame.groupBy(*exprs(f"{bit_index} DIV 64 AS _word"))
    bitmap_df = grouped_by_word.agg(
        *exprs(f"bit_or(shiftleft(1L, {bit_index} % 64)) AS _bits")
    )
    is_bit_set = expr(
        f"{bit_index} DIV 64 = _word AND bit_get(_bits, {bit_index} % 64) = 1"
    )
    max_words = min(batch.rows, _BITMAP_BITS // 64)
    return Sized(bitmap_df, max_words, 16 * max_words), is_bit_set
