"""Skew-aware window functions over ordered groups of any size.

A regular window sorts each group in a single task. Here a hot group is split at sampled range
boundaries into slices that are windowed independently. A second window over one summary row per slice
then supplies the contribution of the other slices. All other groups use a regular window in the same shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.functions.sql import assign, exprs, quote, struct_of
from doorstep.scaling.skew import SAMPLES_PER_SLICE, group_hash, find_hot_groups

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_JSON_OPTIONS = f"map('timestampFormat', {quote('yyyy-MM-dd HH:mm:ss.SSSSSSXXX')})"


@dataclass(frozen=True)
class WindowAggregate:
    """A window function over `value` that can be computed per slice and then merged.

    `window` computes it within a slice, `summary` aggregates a slice to one value of the same type, and
    `combine` merges the within-slice result with the result from the other slices.
    """

    value: str
    window: str
    summary: str
    combine: str


def sum_before(value: str) -> WindowAggregate:
    """Sum `value` over the group's preceding rows; the first row gets 0."""
    window = f"coalesce(sum({{value}}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME}), 0)"
    return WindowAggregate(value, window, "sum({value})", "{0} + coalesce({1}, 0)")


def sum_overall(value: str) -> WindowAggregate:
    """Sum `value` over the entire group."""
    return WindowAggregate(
        value,
        f"sum({{value}}) OVER ({{rows}} {_ALL_ROWS_FRAME})",
        "sum({value})",
        "coalesce({1}, {0})",
    )


def min_before(value: str) -> WindowAggregate:
    return WindowAggregate(
        value,
        f"min({{value}}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        "min({value})",
        "least({0}, {1})",
    )


def max_before(value: str) -> WindowAggregate:
    return WindowAggregate(
        value,
        f"max({{value}}) OVER ({{rows}} {_PRECEDING_ROWS_FRAME})",
        "max({value})",
        "greatest({0}, {1})",
    )


def last_before(value: str) -> WindowAggregate:
    """Take the last non-null value among the group's preceding rows."""
    summary = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, "lag({value}) IGNORE NULLS OVER ({rows})", summary, "coalesce({0}, {1})"
    )


def first_after(value: str) -> WindowAggregate:
    """Take the first non-null value among the group's following rows."""
    summary = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, "lead({value}) IGNORE NULLS OVER ({rows})", summary, "coalesce({0}, {1})"
    )


class SkewAwareWindow:
    """A window partitioned by the `keys` columns and sorted ascending by the `order` columns.

    The constructor samples `reference_df` to choose slice boundaries. The window can then be applied to
    any DataFrame with those columns, such as a filtered or deduplicated `reference_df` or the result of
    an earlier `scan`. Pass `rows`, the row count of `reference_df` or an upper bound, to skip counting
    it. `min_rows` is the minimum slice size.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows: int | None = None,
        min_rows: int = 1,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._place = struct_of([f"{group_hash(keys)} AS _group", *order])
        samples = f"sort_array(collect_list({self._place}))"
        boundaries = f"filter({samples}, (sample, at) -> at > 0 AND at % {SAMPLES_PER_SLICE} = 0)"
        self._cuts = find_hot_groups(
            reference_df,
            keys,
            f"transform({boundaries}, cut -> to_json(cut, {_JSON_OPTIONS}))",
            rows,
            min_rows,
        )

    def sliced(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Return `df` and a per-slice window spec, for cases where a window may end at a slice boundary.

        Calling `scan` on the result requires no additional shuffle.
        """
        if not self._cuts:
            return df, _window_spec(self.keys, self.order)
        sliced_df = (
            df if "_slice" in df.columns else assign(df, _slice=self._slice_number(df))
        )
        return sliced_df, _window_spec([*self.keys, "_slice"], self.order)

    def scan(self, df: DataFrame, /, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column to `df` for each window aggregate."""
        sliced_df, window_spec = self.sliced(df)
        within_slice_exprs = {
            name: agg.window.format(value=agg.value, rows=window_spec)
            for name, agg in aggregates.items()
        }
        if not self._cuts:
            return assign(sliced_df, **within_slice_exprs)

        # Safe to broadcast: one row per slice of a hot group, so at most a few per shuffle partition.
        cross_slice_df = broadcast(self._carry(sliced_df, aggregates))
        join_condition = expr(
            f"_slice = _of_slice AND {struct_of(self.keys)} = _of_keys"
        )
        joined_df = assign(sliced_df, **within_slice_exprs).join(
            cross_slice_df, join_condition, "left"
        )
        combined_exprs = {
            name: agg.combine.format(name, f"_carried.{name}")
            for name, agg in aggregates.items()
        }
        return assign(joined_df, **combined_exprs).drop(
            "_slice", "_of_slice", "_of_keys", "_carried"
        )

    def _carry(
        self, sliced_df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice of a hot group, compute the aggregates over the group's other slices."""
        sort_key = struct_of(self.order)
        summary_exprs = (
            f"{agg.summary.format(value=agg.value, order=sort_key)} AS {name}"
            for name, agg in aggregates.items()
        )
        window_spec = _window_spec(self.keys, ["_slice"])
        cross_slice_exprs = [
            f"{agg.window.format(value=name, rows=window_spec)} AS {name}"
            for name, agg in aggregates.items()
        ]
        return (
            sliced_df.filter(self._is_hot())
            .groupBy(*self.keys, "_slice")
            .agg(*exprs(*summary_exprs))
            .selectExpr(
                "_slice AS _of_slice",
                f"{struct_of(self.keys)} AS _of_keys",
                f"{struct_of(cross_slice_exprs)} AS _carried",
            )
        )

    def _is_hot(self) -> str:
        return f"{group_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self._cuts)})"

    def _slice_number(self, df: DataFrame) -> str:
        """Build a binary search expression that counts the boundaries at or before a row; -1 outside hot groups."""
        json_boundaries = [
            boundary
            for group_boundaries in self._cuts.values()
            for boundary in group_boundaries
        ]
        boundary_type = df.selectExpr(self._place).schema[0].dataType.simpleString()
        boundaries = f"sort_array(from_json({quote('[' + ','.join(json_boundaries) + ']')}, 'array<{boundary_type}>', {_JSON_OPTIONS}))"
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(json_boundaries).bit_length()))
        )
        is_at_or_after_boundary = (
            f"get({boundaries}, passed + stride - 1) <= {self._place}"
        )
        binary_search = f"aggregate(array({strides}), 0, (passed, stride) -> if({is_at_or_after_boundary}, passed + stride, passed))"
        return f"if({self._is_hot()}, {binary_search}, -1)"


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
