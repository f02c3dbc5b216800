"""Metrics collected while a DataFrame is written, avoiding a separate pass over the data."""

from pyspark.sql import DataFrame, Observation

from doorstep.functions.sql import exprs


class Counters:
    """Named metrics, each either an aggregate expression over the observed rows or a precomputed number.

    The results include those of any `earlier` counters, which observe the same rows upstream of a filter.
    """

    def __init__(self, earlier: "Counters | None" = None, /, **figures: str | int):
        self._earlier = earlier
        self._figures = figures
        self._aggregates = [
            f"{sql} AS {name}" for name, sql in figures.items() if isinstance(sql, str)
        ]
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to `rows`. Retried tasks count once if no shuffle occurs between here and the write."""
        return (
            rows.observe(self._observation, *exprs(*self._aggregates))
            if self._aggregates
            else rows
        )

    def values(self) -> dict:
        """Return the metric values. Call this after the observed rows have been written."""
        upstream_metrics = self._earlier.values() if self._earlier else {}
        return (
            upstream_metrics
            | self._figures
            | (self._observation.get if self._aggregates else {})
        )
