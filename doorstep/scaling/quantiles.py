"""Exact quantiles for groups of any size. Spark's `percentile` holds an entire group in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from doorstep.functions.sql import double, exprs
from doorstep.scaling.series import SkewAwareWindow, sum_before, sum_overall


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
    rows: int | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return each group's row count (`size`), non-null count (`valued`) and one column per entry of `probabilities`.

    Quantile p of n sorted values lies at position p * (n - 1), with linear interpolation; nulls are
    ignored. Equal values are pre-aggregated before the shuffle, and a cumulative count locates the two
    values to interpolate between. Each row counts as `weight` rows. Pass `rows`, if known, to skip counting `df`.
    """
    values_df = df.selectExpr(
        *keys, f"cast({value_expr} AS double) AS _value", f"{weight} AS _weight"
    )
    value_counts_df = values_df.groupBy(*keys, "_value").agg(
        *exprs("sum(_weight) AS _weight")
    )
    non_null_weight = "if(_value IS NULL, 0, _weight)"
    cumulative_df = SkewAwareWindow(values_df, keys, ["_value"], rows).scan(
        value_counts_df,
        _below=sum_before(non_null_weight),
        _size=sum_overall(non_null_weight),
    )
    quantile_exprs = (
        f"{_interpolate_quantile(probability)} AS {name}"
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        *exprs("sum(_weight) AS size", "max(_size) AS valued", *quantile_exprs)
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    rows: int | None = None,
    weight: str = "1",
) -> DataFrame:
    """Call `quantiles` with a single quantile column, `median`."""
    return quantiles(df, keys, value_expr, {"median": 0.5}, rows, weight)


def _interpolate_quantile(probability: float) -> str:
    position = f"{double(probability)} * (_size - 1)"
    low, high = (
        f"max(_value) FILTER (WHERE _below <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * max({position} - floor({position}))"
