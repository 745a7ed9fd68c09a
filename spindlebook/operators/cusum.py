"""One-sided cumulative sum (CUSUM) control chart that resets after each alarm.

Page, "Continuous Inspection Schemes", Biometrika 1954. The recurrence cannot be expressed with window functions, but
the CUSUM without resets can, and it is an upper bound. Each series is split where that bound is zero, and only the
segments in which it exceeds the limit are streamed through a short Python loop.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import PrecedingMax, RunningSum
from spindlebook.operators.skew import BLOCK_COL, HOT_COL
from spindlebook.storage import materialize


def cusum_alarms(series: Groups) -> Groups:
    """Return the rows where a series' cumulative sum exceeds `limit`, with the sum in a `cusum` column.

    Each row adds its `step` to the sum, which starts at 0, is floored at 0 and resets to 0 after an
    alarm. Keys must not be null.
    """
    segments = find_candidate_segments(series)
    df = segments.blocks()
    block_key = [*segments.keys, BLOCK_COL]
    if segments.hot:
        df = lookup_join(
            df,
            _compute_initial_sums(df.where(HOT_COL), segments.keys, series.order),
            block_key,
            "left",
        )
    else:
        df = df.withColumn("opening", F.lit(0.0))
    alarms = _run_cusum_per_block(df, block_key, series.order).where(
        F.col("cusum") > F.col("limit")
    )
    alarms = alarms.select(*series.rows.columns, "cusum")
    # Materialize when there are hot groups, because downstream steps read their rows twice.
    return series.with_rows(materialize(alarms) if series.hot else alarms)


def find_candidate_segments(series: Groups) -> Groups:
    """Return the rows that can lead to an alarm, grouped by series and segment (`_stretch`). Each sum starts at 0."""
    # Without resets, the CUSUM is the running total minus its running minimum.
    upper_bound = F.col("_total") + F.greatest("_deepest", F.lit(0.0))
    return (
        series.with_running(_total=RunningSum("step"))
        .with_running(_deepest=PrecedingMax(-F.col("_total")))
        .with_running(_stretch=RunningSum((upper_bound <= 0).cast("int")))
        .where(upper_bound > 0)
        .regroup([*series.keys, "_stretch"], series.order)
        .with_totals(_passes=F.max(upper_bound > F.col("limit")))
        .where(F.col("_passes"))
        .transform(lambda df: df.drop("_total", "_deepest", "_passes"))
    )


def _compute_initial_sums(
    hot_rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute the initial sum (`opening`) of each block of a hot series by fixed-point iteration.

    All blocks first run in parallel from 0. A block is recomputed whenever its initial sum differs from the previous
    block's final sum, until they all match. CUSUM is independent of earlier rows once it reaches 0, so this usually
    converges in two passes. The result is exact regardless of the number of passes.
    """
    block_key = [*keys, BLOCK_COL]
    df = materialize(hot_rows.select(*block_key, *order, "step", "limit"))
    prev_closing = F.lag("closing", default=0.0).over(
        Window.partitionBy(*keys).orderBy(BLOCK_COL)
    )
    sum_after_reset = F.when(F.col("cusum") > F.col("limit"), 0.0).otherwise(
        F.col("cusum")
    )
    null_sum = F.lit(None).cast("double")
    blocks = df.select(
        *block_key, F.lit(0.0).alias("opening"), null_sum.alias("closing")
    ).distinct()
    while not (
        stale := blocks.where(F.col("closing").isNull()).drop("closing")
    ).isEmpty():
        last_rows = _run_cusum_per_block(
            lookup_join(df, stale, block_key), block_key, order
        ).where("closes_block")
        recomputed = last_rows.select(
            *block_key, "opening", sum_after_reset.alias("closing")
        )
        blocks = materialize(
            recomputed.unionByName(
                blocks.where(F.col("closing").isNotNull())
            ).withColumns(
                {
                    "opening": prev_closing,
                    "closing": F.when(
                        F.col("opening") == prev_closing, F.col("closing")
                    ),
                }
            )
        )
    return blocks.drop("closing")


def _run_cusum_per_block(
    df: DataFrame, block_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Run CUSUM over each block starting from its `opening` sum, and return its alarm rows and last row."""

    def compute_cusum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            restarts, steps, limits, is_last = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("restart", "step", "limit", "closes_block")
            )
            sums = []
            for restart, step, limit in zip(
                restarts.tolist(), steps.tolist(), limits.tolist(), strict=True
            ):
                total = max((restart if restart >= 0 else total) + step, 0.0)
                sums.append(total)
                if total > limit:
                    total = 0.0
            yield batch.append_column("cusum", pa.array(sums, pa.float64())).filter(
                (np.array(sums) > limits) | is_last
            )

    # `compute_cusum` relies on this window leaving each block's rows contiguous and sorted.
    # Sums are never negative, so a negative `restart` is a sentinel for continuing from the previous row's sum.
    window = Window.partitionBy(*block_key).orderBy(*order)
    flagged = df.withColumns(
        {
            "restart": F.when(
                F.row_number().over(window) == 1, F.coalesce("opening", F.lit(0.0))
            ).otherwise(-1.0),
            "closes_block": F.lead(F.lit(False), default=True).over(window),
        }
    )
    return flagged.mapInArrow(
        compute_cusum, StructType([*flagged.schema, StructField("cusum", DoubleType())])
    )
