"""Window measures over the ordered rows of a group that can also be computed block by block.

When `Groups` splits a hot group into consecutive blocks, each block is aggregated to a summary. The summaries
of the other blocks are combined into a carry-over value, from which the block's own window resumes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from spindlebook.operators.skew import BLOCK_COL


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class WindowMeasure(ABC):
    """Base class for measures of `value` that depend on the row's position within its group."""

    def __init__(self, value: Column | str):
        self.value = value

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Compute the measure over a `window` that contains the whole group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a block to the summary that other blocks need; `sort_key` orders its rows."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a block's carry-over value from the summaries of the other blocks."""

    @abstractmethod
    def resume(self, window: WindowSpec, carry_over: Column) -> Column:
        """Compute the measure over a single-block `window`. `carry_over` is null if there is nothing to carry."""


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value, including the current row."""

    def over(self, window):
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_before(summary_window))

    def resume(self, window, carry_over):
        return self.over(window) + F.coalesce(carry_over, F.lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))

    def over(self, window):
        return F.row_number().over(window).cast("bigint")


class PrecedingMax(WindowMeasure):
    """The maximum value over all preceding rows; null if there is none."""

    def over(self, window):
        return F.max(self.value).over(_before(window))

    def summary(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, summary_window):
        return F.max(summary).over(_before(summary_window))

    def resume(self, window, carry_over):
        return F.greatest(self.over(window), carry_over)


class Lag(WindowMeasure):
    """The previous row's value; null for the first row."""

    def over(self, window):
        return F.lag(self.value).over(window)

    def summary(self, sort_key):
        return F.max_by(self.value, sort_key)

    def carry(self, summary, summary_window):
        return F.lag(summary).over(summary_window)

    def resume(self, window, carry_over):
        return F.when(F.lag(F.lit(True)).over(window), self.over(window)).otherwise(
            carry_over
        )


class Lead(WindowMeasure):
    """The next row's value; null for the last row."""

    def over(self, window):
        return F.lead(self.value).over(window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def carry(self, summary, summary_window):
        return F.lead(summary).over(summary_window)

    def resume(self, window, carry_over):
        return F.when(F.lead(F.lit(True)).over(window), self.over(window)).otherwise(
            carry_over
        )


class PreviousNonNull(WindowMeasure):
    """The last non-null value of the named column before the current row."""

    def over(self, window):
        return F.last(self.value, ignorenulls=True).over(_before(window))

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def carry(self, summary, summary_window):
        return F.last(summary, ignorenulls=True).over(_before(summary_window))

    def resume(self, window, carry_over):
        return F.coalesce(self.over(window), carry_over)


class NextNonNull(WindowMeasure):
    """The first non-null value of the named column after the current row."""

    def over(self, window):
        # Use lead because an unbounded following frame would be rescanned for every row.
        return F.expr(f"lead(`{self.value}`) IGNORE NULLS").over(window)

    def summary(self, sort_key):
        return F.min_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def carry(self, summary, summary_window):
        return F.last(summary, ignorenulls=True).over(
            _before(summary_window.orderBy(F.desc(BLOCK_COL)))
        )

    def resume(self, window, carry_over):
        return F.coalesce(self.over(window), carry_over)
