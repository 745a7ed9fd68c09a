"""Detect hot groups (too large for one task) and their split points from a sample that is never collected.

The sample only affects how work is partitioned. Results are exact and complete regardless of which rows are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.joins import broadcast_limit, null_safe_lookup_join
from spindlebook.storage import materialize

HOT_GROUP_ROWS_SETTING = "spark.spindlebook.hotGroupRows"
# Below the minimum, splitting a group costs more than it saves. Above the maximum, a group strains task memory.
MIN_HOT_GROUP_THRESHOLD = 400_000
MAX_HOT_GROUP_THRESHOLD = 4_000_000
# The sampling rate is chosen so that a group at the hot threshold yields this many sampled rows at any table size.
SAMPLES_AT_HOT_THRESHOLD = 16

TASK_ROWS_SETTING = "spark.spindlebook.taskRows"
# Each window and aggregation in a stage buffers another copy of the task's rows, at about 100 bytes per row.
DEFAULT_ROWS_PER_TASK = 400_000

# The hot group flag (true for hot groups, otherwise null) and the row's zero-based block index within its group.
HOT_COL = "_hot"
BLOCK_COL = "_block"


def get_hot_group_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the group size above which a group is hot. Defaults to the table's rows per core, clamped to bounds."""
    configured = spark.conf.get(HOT_GROUP_ROWS_SETTING, None)
    if configured is not None:
        return int(configured)
    return min(
        max(
            row_count // spark.sparkContext.defaultParallelism, MIN_HOT_GROUP_THRESHOLD
        ),
        MAX_HOT_GROUP_THRESHOLD,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive query execution (AQE) coalesces partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed to bound the rows per task, or None if any shuffle provides enough tasks.

    The session's partition count does not scale with the input, and AQE coalesces partitions by compressed
    size, down to one per core.
    """
    required = math.ceil(
        row_count
        / int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_ROWS_PER_TASK)
    )
    default = get_shuffle_partitions(spark)
    return (
        max(required, default)
        if required > min(default, spark.sparkContext.defaultParallelism)
        else None
    )


@dataclass(frozen=True)
class Sample:
    """A uniform sample of a table, materialized in shared storage."""

    drawn: DataFrame

    @classmethod
    def take(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        id_cols: Sequence[str],
        row_count: int,
    ) -> Sample | None:
        """Sample by a hash of `id_cols`, which must uniquely identify rows. Return None if all rows fit in one task."""
        hot_threshold = get_hot_group_threshold(df.sparkSession, row_count)
        if row_count <= hot_threshold:
            return None
        rate = SAMPLES_AT_HOT_THRESHOLD / hot_threshold
        sample_df = df.where(F.xxhash64(*id_cols) / 2.0**64 + 0.5 < rate).select(
            *dict.fromkeys(columns)
        )
        num_partitions = math.ceil(row_count * rate / MIN_HOT_GROUP_THRESHOLD)
        return cls(
            materialize(sample_df.repartition(num_partitions)).coalesce(num_partitions)
        )

    def hot_groups(self, keys: Sequence[str], order: Sequence[str]) -> HotGroups | None:
        """Detect hot groups, using their sampled rows as split points. Return None if there are none."""
        splits = F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts")
        df = (
            self.drawn.groupBy(*keys)
            .agg(splits)
            .where(F.size("_cuts") >= SAMPLES_AT_HOT_THRESHOLD)
        )
        max_splits, size_bytes = df.agg(
            F.max(F.size("_cuts")), F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        if max_splits is None:
            return None
        return HotGroups(
            keys, order, df, max_splits, size_bytes <= broadcast_limit(df.sparkSession)
        )


@dataclass(frozen=True)
class HotGroups:
    """Detected hot groups. `table` has one row per group, with a sorted array of up to `most_cuts` split points.

    `is_small` is true if the table's measured size is within Spark's broadcast threshold.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_cuts: int
    is_small: bool

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of regular groups and the rows of hot groups."""
        hot_keys_df = self.table.select(*self.keys)
        return self.join(df, hot_keys_df, self.keys, "anti"), self.join(
            df, hot_keys_df, self.keys, "semi"
        )

    def cut(self, df: DataFrame) -> DataFrame:
        """Add `HOT_COL` and `BLOCK_COL`, the number of the group's split points at or before the row."""
        df = self.join(
            df, self.table.withColumn(HOT_COL, F.lit(True)), self.keys, "left"
        )
        return with_block(df, F.col("_cuts"), F.struct(*self.order), self.most_cuts)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join a table with one row per hot group or block, using a broadcast if it is small and a shuffle if not."""
        return null_safe_lookup_join(
            df, F.broadcast(lookup_df) if self.is_small else lookup_df, keys, how
        )


def with_block(
    df: DataFrame, splits: Column, sort_key: Column, max_splits: int
) -> DataFrame:
    """Add `BLOCK_COL`, the number of `splits` (a sorted array of up to `max_splits`) at or before `sort_key`."""
    df = df.withColumns({BLOCK_COL: F.lit(0), "_cuts": splits, "_position": sort_key})
    # Binary search that determines one bit of the block index per step.
    for bit in reversed(range(max_splits.bit_length())):
        candidate_block = F.col(BLOCK_COL) + (1 << bit)
        is_past_split = F.get("_cuts", candidate_block - 1) <= F.col("_position")
        df = df.withColumn(
            BLOCK_COL,
            F.when(is_past_split, candidate_block).otherwise(F.col(BLOCK_COL)),
        )
    return df.drop("_cuts", "_position")
