"""Skew-aware window functions and exact quantiles that never process a hot group in a single task.

A Spark window sorts each group in a single task, and adaptive query execution (AQE) cannot split it. `Groups`
splits oversized groups into consecutive blocks, evaluates the window per block and combines the results using
one summary row per block. Without hot groups, the plan is a plain window or aggregation.
The task count scales with the row count, so many small groups cannot overload a task either.

    timelines = Groups.of(cycles, keys=["mkey"], order=["start_ts", "seq"])
    timelines.with_running(row_no=RowNumber()).with_totals(median_ms=Quantiles("period_ms", 0.5)).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlebook.operators.joins import lookup_join, null_safe_lookup_join
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.running import Lag, RowNumber, WindowMeasure, RunningSum
from spindlebook.operators.skew import (
    BLOCK_COL,
    HOT_COL,
    HotGroups,
    Sample,
    get_shuffle_partitions,
    task_count,
)
from spindlebook.storage import materialize

Aggregation = Column | Quantiles


@dataclass(frozen=True)
class Groups:
    """A DataFrame with grouping keys and an ascending sort order within each group. Null is a valid key.

    Create an instance with `Groups.of`, chain its methods and read the result from `rows`.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # False once a coarser grouping is known to have no hot groups.
    may_be_hot: bool = False
    sample: Sample | None = None
    hot: HotGroups | None = None
    # The shuffle partition count, if Spark's default is insufficient, and the keys of the most recent shuffle.
    tasks: int | None = None
    shuffled_by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        size: int | None = None,
        identity: str | None = None,
        regroup_by: Sequence[str] = (),
    ) -> Groups:
        """Group `df` and detect hot groups, which triggers Spark jobs. `order` must be unique within each group.

        The remaining arguments are optimisations only. `size` is a cheap estimate of `df.count()`, such as the row
        count of the source table before filtering. `identity` is a unique column of that table, which lets Spark
        push the sampling filter down through joins. `regroup_by` lists columns for later `regroup` calls.
        """
        sort_cols = [*keys, *order]
        size = df.count() if size is None else size
        sample = Sample.take(
            df, [*sort_cols, *regroup_by], [identity] if identity else sort_cols, size
        )
        hot_groups = sample and sample.hot_groups(keys, order)
        return cls(
            df,
            keys,
            order,
            hot_groups is not None,
            sample,
            hot_groups,
            task_count(df.sparkSession, size),
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(HOT_COL, BLOCK_COL) if self.hot else self.frame

    def with_rows(self, df: DataFrame) -> Groups:
        """Reuse this grouping for a derived DataFrame in which no group has grown by more than a small factor."""
        return replace(self, frame=df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply a projection or an aggregation within the groups; see `with_rows`."""
        return self.with_rows(func(self.frame))

    def where(self, condition: Column) -> Groups:
        return self.with_rows(self.frame.where(condition))

    def with_columns(self, **columns: Column) -> Groups:
        return self.with_rows(self.frame.withColumns(columns))

    def regroup(self, keys: Sequence[str], order: Sequence[str]) -> Groups:
        """Group the same rows by new keys, which must include the keys originally passed to `of`."""
        if not self.may_be_hot:
            return Groups(
                self.rows, keys, order, tasks=self.tasks, shuffled_by=self.shuffled_by
            )
        if self.sample and {*keys, *order} <= set(self.sample.drawn.columns):
            return replace(
                self,
                frame=self.rows,
                keys=keys,
                order=order,
                hot=self.sample.hot_groups(keys, order),
            )
        return replace(Groups.of(materialize(self.rows), keys, order), may_be_hot=True)

    def pipe(
        self, *steps: Callable[[Groups], Groups], in_ranges: bool = False
    ) -> DataFrame:
        """Run steps that regroup by finer keys, sharing a single shuffle.

        Hot groups are too large to colocate. Their rows are materialized separately in shared storage, so the
        extra passes they need do not rescan the other rows.

        `in_ranges` enables range partitioning on the keys. It costs a sampling pass, and is worthwhile if it avoids
        a shuffle before the result is written.
        """
        regular_df, hot_df = self.split()
        repartition = (
            regular_df.repartitionByRange if in_ranges else regular_df.repartition
        )
        partitioned_df = (
            repartition(self.tasks, *self.keys)
            if self.tasks
            else repartition(*self.keys)
        )
        branches = [Groups(partitioned_df, self.keys, self.order)]
        if hot_df is not None:
            branches.append(replace(self, frame=materialize(hot_df), shuffled_by=()))
        for step in steps:
            branches = [step(branch) for branch in branches]
        return reduce(DataFrame.unionByName, [branch.rows for branch in branches])

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of groups that fit in one task and the rows of hot groups (None if there are none)."""
        return self.hot.separate(self.rows) if self.hot else (self.rows, None)

    def blocks(self) -> DataFrame:
        """Return the rows with `BLOCK_COL`. Rows outside hot groups are assigned to block 0."""
        if BLOCK_COL in self.frame.columns:
            return self.frame
        return (
            self.hot.cut(self.frame)
            if self.hot
            else self.frame.withColumn(BLOCK_COL, F.lit(0))
        )

    def look_up(self, enrich_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `enrich_keys` to the distinct keys and join the result back. It must preserve its input columns.

        Groups that it filters out, or that have a null key, are dropped. The join's task count scales with the row
        count. AQE does not split a shuffle with an explicit partition count, so hot groups are joined per block.
        """
        df, keys = (
            (self.blocks(), [*self.keys, BLOCK_COL])
            if self.hot
            else (self.frame, [*self.keys])
        )
        lookup_df = enrich_keys(df.select(*keys).distinct())
        if not self.tasks and not self.hot:
            return lookup_join(df, lookup_df, keys)
        return (
            _repartition_by_block(df, keys, self.tasks)
            .join(_repartition_by_block(lookup_df, keys, self.tasks), keys)
            .drop(HOT_COL, BLOCK_COL)
        )

    def with_running(self, **measures: WindowMeasure) -> Groups:
        """Add window measures over the ordered rows of each group, such as `RowNumber` or `Lag`."""
        if not self.hot:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return self._with_windows(
                {name: measure.over(window) for name, measure in measures.items()}
            )

        df = self.blocks()
        block_key = [*self.keys, BLOCK_COL]
        carry_cols = {f"_carried_{name}": measure for name, measure in measures.items()}
        summary_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COL)
        carry_df = materialize(
            df.where(HOT_COL)
            .groupBy(*block_key)
            .agg(
                *[
                    measure.summary(F.struct(*self.order)).alias(name)
                    for name, measure in carry_cols.items()
                ]
            )
            .withColumns(
                {
                    name: measure.carry(F.col(name), summary_window)
                    for name, measure in carry_cols.items()
                }
            )
        )
        window = Window.partitionBy(*block_key, HOT_COL).orderBy(*self.order)
        window_exprs = {
            name: measure.resume(window, F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        if BLOCK_COL not in self.frame.columns:
            df = _repartition_by_block(df, block_key, self.tasks)
        df = self.hot.join(df, carry_df, block_key, "left")
        return replace(
            self, frame=df.withColumns(window_exprs).drop(*carry_cols), shuffled_by=()
        )

    def with_run_no(self, output_col: str, value_col: str) -> Groups:
        """Number the runs of consecutive equal values in each group, starting at 1. Leading nulls are run 0."""
        has_changed = ~F.col(value_col).eqNullSafe(F.col("_previous"))
        return (
            self.with_running(_previous=Lag(value_col))
            .with_running(**{output_col: RunningSum(has_changed.cast("int"))})
            .transform(lambda df: df.drop("_previous"))
        )

    def with_totals(self, **aggs: Aggregation) -> Groups:
        """Add group-level aggregates to every row, using a window, or a join if there are hot groups."""
        if not self.hot:
            window = Window.partitionBy(*self.keys)
            return self._with_windows(
                {name: _to_agg_column(agg).over(window) for name, agg in aggs.items()}
            )
        totals_df = materialize(self.totals(**aggs).rows)
        return replace(
            self,
            frame=null_safe_lookup_join(self.rows, totals_df, self.keys, "left"),
            shuffled_by=(),
        )

    def totals(self, **aggs: Aggregation) -> Groups:
        """Aggregate each group to one row containing its keys and aggregates."""
        # Only quantiles are sensitive to skew; the other aggregates use partial aggregation before the shuffle.
        has_quantiles = any(isinstance(agg, Quantiles) for agg in aggs.values())
        regular_df, hot_df = self.split() if has_quantiles else (self.rows, None)
        totals_df = regular_df.groupBy(*self.keys).agg(
            *[_to_agg_column(agg).alias(name) for name, agg in aggs.items()]
        )
        if hot_df is not None:
            totals_df = totals_df.unionByName(
                _aggregate_hot_groups(hot_df, self.keys, aggs)
            )
        return Groups(totals_df, self.keys, (), may_be_hot=self.may_be_hot)

    def _with_windows(self, window_exprs: dict[str, Column]) -> Groups:
        """Add whole-group window columns using enough tasks. Reuse an earlier shuffle if it colocated each group."""
        if not self.tasks or (self.shuffled_by and {*self.shuffled_by} <= {*self.keys}):
            return self.with_columns(**window_exprs)
        partitioned_df = self.frame.repartition(self.tasks, *self.keys)
        return replace(
            self, frame=partitioned_df.withColumns(window_exprs), shuffled_by=self.keys
        )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "row_no",
    size: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1, adding a tiebreaker so that exact duplicates can be split into blocks."""
    groups = Groups.of(
        df.withColumn("_copy", F.monotonically_increasing_id()),
        keys,
        [*order, "_copy"],
        size=size,
    )
    if groups.hot:
        # Blocks are counted in one pass and numbered in another, and both passes must see the same IDs.
        groups = groups.transform(materialize)
    return groups.with_running(**{output_col: RowNumber()}).rows.drop("_copy")


def _to_agg_column(agg: Aggregation) -> Column:
    return agg.in_memory() if isinstance(agg, Quantiles) else agg


def _repartition_by_block(
    df: DataFrame, block_key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by block into a fixed number of partitions.

    Duplicate rows compress so well that AQE, which sizes partitions in bytes, would otherwise coalesce
    their blocks back into one task.
    """
    return df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), *block_key
    )


def _aggregate_hot_groups(
    df: DataFrame, keys: Sequence[str], aggs: dict[str, Aggregation]
) -> DataFrame:
    quantile_aggs = {
        name: agg for name, agg in aggs.items() if isinstance(agg, Quantiles)
    }
    other_aggs = [
        agg.alias(name) for name, agg in aggs.items() if name not in quantile_aggs
    ]
    quantiles_df = _compute_hot_quantiles(df, keys, quantile_aggs)
    return (
        null_safe_lookup_join(df.groupBy(*keys).agg(*other_aggs), quantiles_df, keys)
        if other_aggs
        else quantiles_df
    )


def _compute_hot_quantiles(
    df: DataFrame, keys: Sequence[str], aggs: dict[str, Quantiles]
) -> DataFrame:
    """Count each distinct value, accumulate the counts block by block and select the values at the quantile ranks."""
    histogram_keys = [*keys, "_measure"]
    entries = F.posexplode(F.array(*[agg.histogram_entry() for agg in aggs.values()]))
    exploded_df = df.select(*keys, entries.alias("_measure", "_entry")).select(
        *histogram_keys, "_entry.*"
    )
    histogram = materialize(
        exploded_df.groupBy(*histogram_keys, "_value").agg(
            F.sum("_count").alias("_count")
        )
    )
    counts = Groups.of(histogram, histogram_keys, ["_value"])
    cumulative_counts = counts.with_totals(_n=F.sum("_count")).with_running(
        _upto=RunningSum("_count")
    )

    def build_quantile_expr(index: int, agg: Quantiles) -> Column:
        value, n = (
            F.when(F.col("_measure") == index, F.col(name)) for name in ("_value", "_n")
        )
        return agg.from_histogram(value, F.col("_upto"), n)

    quantile_exprs = [
        build_quantile_expr(index, agg).alias(name)
        for index, (name, agg) in enumerate(aggs.items())
    ]
    return cumulative_counts.rows.groupBy(*keys).agg(*quantile_exprs)
