"""Exact quantiles, linearly interpolated at position p * (n - 1), and the upper Tukey fence for outlier detection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Quantiles:
    """A `Groups` aggregation that computes exact quantiles of the non-null values, or null if there are none.

    A single probability yields a scalar and a sequence yields an array. `count` optionally names a frequency
    column; by default each row counts once.
    """

    value: Column | str
    probabilities: float | Sequence[float]
    count: str | None = None

    def in_memory(self) -> Column:
        """Return the aggregate expression for groups whose values fit in one task."""
        return F.percentile(self.value, self.probabilities, self._occurrences())

    def histogram_entry(self) -> Column:
        """Return the row's histogram entry as a struct of `_value` and `_count`. Null values get a count of 0."""
        value = F.col(self.value) if isinstance(self.value, str) else self.value
        count = F.when(value.isNotNull(), self._occurrences()).otherwise(0)
        return F.struct(value.cast("double").alias("_value"), count.alias("_count"))

    def from_histogram(
        self, value: Column, cumulative_count: Column, n: Column
    ) -> Column:
        """Return an aggregate equivalent to `in_memory` that does not buffer values; see `histogram_quantile`."""
        if not isinstance(self.probabilities, Sequence):
            return histogram_quantile(value, cumulative_count, n, self.probabilities)
        quantiles = [
            histogram_quantile(value, cumulative_count, n, probability)
            for probability in self.probabilities
        ]
        return F.when(F.max(n) > 0, F.array(*quantiles))

    def _occurrences(self) -> Column:
        return (F.col(self.count) if self.count else F.lit(1)).cast("bigint")


def histogram_quantile(
    value: Column, cumulative_count: Column, n: Column, probability: float
) -> Column:
    """Compute a quantile of the smallest `n` values by aggregating the rows of a cumulative histogram."""
    position = (n - 1) * float(probability)
    low, high = (
        F.min(F.when(cumulative_count > rank, value))
        for rank in (F.floor(position), F.ceil(position))
    )
    return interpolate(low, high, F.max(position))


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Interpolate linearly between the values at the ranks below and above a fractional position.

    Uses the same arithmetic as Spark's `percentile`, so the results are bit-for-bit identical.
    """
    interpolated = (F.ceil(position) - position) * low + (
        position - F.floor(position)
    ) * high
    return F.when(low == high, low.cast("double")).otherwise(interpolated)


def upper_fence(q1: Column, q3: Column, k: float | Column) -> Column:
    """Return the third quartile plus `k` times the interquartile range."""
    return q3 + (q3 - q1) * k


def is_above_fence(value: Column, fence: Column) -> Column:
    """Return whether `value` is an outlier. Always false if the fence is null, zero or negative."""
    return F.coalesce((value > fence) & (fence > 0), F.lit(False))
