"""Deterministic range partitioning into sorted partitions of roughly equal byte size.

Spark's range partitioner balances row counts regardless of row size, and draws a different sample on every run. This
module uses hash-based, size-weighted sampling, so the same rows produce the same boundaries on any cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlebook.llm.columns import deterministic_uniform
from spindlebook.operators.skew import BLOCK_COL, with_block
from spindlebook.storage import materialize

# By default, range count and range size scale together: each of n ranges holds n times this many bytes.
RANGE_UNIT_BYTES = 256 << 10
# These limits cap the boundary array, which is sent to every task, and the sample, which is sorted in a single task.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 64


def range_partition_and_sort(
    df: DataFrame, order: Sequence[str], size: Column, n_ranges: int | None = None
) -> DataFrame:
    """Sort by `order` (ascending, nulls first) into partitions of roughly equal total `size`. Sizes must be positive.

    `n_ranges` defaults to 64 for 1 GB and about 20,000 for 100 TB. Rows with the same sort key stay in one partition
    unless they would overflow a range, in which case they are spread over several based on their input partition.
    """
    if n_ranges is not None and not 0 < n_ranges <= MAX_RANGES:
        raise ValueError(f"There can be from 1 to {MAX_RANGES} ranges.")
    key_stats = materialize(
        df.groupBy(*order).agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
    )
    total = key_stats.agg(F.sum("_size")).first()[0] or 1
    n_ranges = n_ranges or min(
        math.ceil(math.sqrt(total / RANGE_UNIT_BYTES)), MAX_RANGES
    )

    salted_key = F.struct(
        *order, deterministic_uniform(0, F.spark_partition_id()).alias("_share")
    )
    bucketed = with_block(
        df,
        _compute_range_boundaries(key_stats, order, total, n_ranges).scalar(),
        salted_key,
        n_ranges - 1,
    )
    return (
        bucketed.repartitionById(n_ranges, BLOCK_COL)
        .drop(BLOCK_COL)
        .sortWithinPartitions(*order)
    )


def _compute_range_boundaries(
    key_stats: DataFrame, order: Sequence[str], total_size: int, n_ranges: int
) -> DataFrame:
    """Return one sorted array of range starts, each a sort key plus the fraction of that key's rows before it."""
    sampling_interval = math.ceil(total_size / (n_ranges * SAMPLES_PER_RANGE))
    sample = key_stats.where(
        deterministic_uniform(0, *order) * sampling_interval < F.col("_size")
    )
    # Keys smaller than the interval are sampled in proportion to size, so each one represents a full interval.
    weight = F.greatest("_size", F.lit(sampling_interval))
    cum_weight = F.sum(weight).over(Window.orderBy(*order))

    def count_ranges_started(size: Column) -> Column:
        return F.greatest(
            F.ceil(size / F.sum(weight).over(Window.partitionBy()) * n_ranges), F.lit(1)
        )

    n_boundaries = F.least(
        count_ranges_started(cum_weight) - count_ranges_started(cum_weight - weight),
        "_rows",
    )
    boundary_keys = sample.withColumn("_opened", n_boundaries).where(
        F.col("_opened") > 0
    )
    exploded = boundary_keys.withColumn(
        "_nth", F.explode(F.sequence(F.lit(0), F.col("_opened") - 1))
    )
    boundary = F.struct(*order, (F.col("_nth") / F.col("_opened")).alias("_share"))
    return exploded.agg(F.sort_array(F.collect_list(boundary)))
