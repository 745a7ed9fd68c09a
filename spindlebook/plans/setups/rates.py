"""Setup outlier rates: trends over time and sensitivity to the IQR multiplier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.operators.quantiles import is_above_fence, upper_fence
from spindlebook.plans.report.cycles import (
    LOT_DAY_KEY,
    REPORT_KEY,
    group_setups,
    mark_first_cycles,
)
from spindlebook.plans.report.outliers import (
    can_be_flagged,
    flag_outliers,
    get_flagged_cycles,
)
from spindlebook.sources.tables import Tables

CANDIDATE_MULTIPLIERS = (1.0, 1.5, 2.0, 3.0)


def compute_rolling_outlier_rate(tables: Tables) -> DataFrame:
    """Compute the outlier rate for each report, the 7 days ending on its date, and the 7 days before that."""
    # Each enterprise has one row per day here, so window partition size is bounded by the number of days.
    date_window = Window.partitionBy("ent_id").orderBy(F.unix_date("report_date"))

    def compute_rate(start_offset: int, end_offset: int) -> Column:
        range_window = date_window.rangeBetween(start_offset, end_offset)
        return F.try_divide(
            F.sum("outliers").over(range_window), F.sum("judged").over(range_window)
        )

    eligible_count = F.count_if(can_be_flagged(F.col("idle_fence")))
    return (
        get_flagged_cycles(tables)
        .groupBy(*REPORT_KEY)
        .agg(eligible_count.alias("judged"), F.count_if("is_outlier").alias("outliers"))
        .withColumn("rate", F.try_divide("outliers", "judged"))
        .withColumns(
            {"rate_7d": compute_rate(-6, 0), "rate_prior_7d": compute_rate(-13, -7)}
        )
    )


def compare_multipliers(
    tables: Tables, multipliers: Sequence[float] = CANDIDATE_MULTIPLIERS
) -> DataFrame:
    """Compute outlier counts and rates per enterprise and multiplier. Quartiles are computed once and reused."""
    fence = upper_fence(F.col("idle_q1"), F.col("idle_q3"), F.col("k"))
    return (
        group_setups(tables)
        .pipe(mark_first_cycles, flag_outliers(tables.options.default_k))
        .withColumn("k", F.explode(F.lit([float(k) for k in multipliers])))
        .groupBy(*LOT_DAY_KEY, "k")
        .agg(
            F.count_if(can_be_flagged(fence)).alias("judged"),
            F.count_if(is_above_fence(F.col("idle_s"), fence)).alias("outliers"),
        )
        .groupBy("ent_id", "k")
        .agg(
            F.sum("judged").alias("judged"),
            F.sum("outliers").alias("outliers"),
            F.count_if(F.col("outliers") > 0).alias("flagged_lot_days"),
        )
        .withColumn("rate", F.try_divide("outliers", "judged"))
    )


def outlier_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enterprise's daily setup outlier rate with the current and prior 7-day rolling rates."""
    return compute_rolling_outlier_rate(Tables.read(spark, data_dir))


def fence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of setups each candidate multiplier would flag, to help tune the setting."""
    return compare_multipliers(Tables.read(spark, data_dir))
