"""Alternatives to the daily outlier fence: whole-lot, trailing-week and iteratively trimmed fences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.quantiles import (
    QUARTILES,
    Quantiles,
    is_above_fence,
    upper_fence,
)
from spindlebook.operators.trimming import trim_outliers
from spindlebook.plans.report.cycles import group_setups, mark_first_cycles
from spindlebook.plans.report.outliers import (
    flag_outliers,
    lot_setups,
    is_eligible_for_statistics,
)
from spindlebook.plans.report.settings import get_outlier_multiplier
from spindlebook.sources.tables import Tables

SERIES_KEY = ("ent_id", "mkey", "program")


def compare_with_whole_lot(tables: Tables) -> DataFrame:
    """Return setups that exceed the daily fence, the fence computed over all days of their lot, or both."""
    k = get_outlier_multiplier(tables)
    setup_time = F.col("idle_s")

    def add_whole_lot_stats(cycles: Groups) -> Groups:
        lots = cycles.where(
            is_eligible_for_statistics() & setup_time.isNotNull()
        ).regroup(["ent_id", "lot"], ["seq"])
        return lots.with_totals(
            lot_n=F.count("*"), lot_quartiles=Quantiles(setup_time, QUARTILES)
        )

    quartiles = F.col("lot_quartiles")
    lot_fence = upper_fence(quartiles[0], quartiles[2], k)
    cycles_with_stats = group_setups(tables, ["ent_id"]).pipe(
        mark_first_cycles, flag_outliers(k), add_whole_lot_stats
    )
    return cycles_with_stats.select(
        "ent_id",
        "seq",
        "report_date",
        "lot",
        setup_time,
        "lot_n",
        F.col("idle_fence").alias("day_fence"),
        lot_fence.alias("lot_fence"),
        F.col("is_outlier").alias("day_outlier"),
        is_above_fence(setup_time, lot_fence).alias("lot_outlier"),
    ).where(F.col("day_outlier") | F.col("lot_outlier"))


def compare_with_previous_days(tables: Tables, lookback_days: int = 7) -> DataFrame:
    """Compare daily setups per machine and program with a fence from the previous `lookback_days` days.

    This detects uniformly slow days, which raise their own daily fence and so produce no daily outliers.
    """
    k = get_outlier_multiplier(tables)
    setup_time = F.col("idle_s")
    age = F.col("age")
    baseline_time = F.when(age > 0, setup_time)
    quartiles = F.col("baseline_quartiles")
    fence = upper_fence(quartiles[0], quartiles[2], k)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def explode_into_windows(cycles: DataFrame) -> DataFrame:
        return (
            cycles.where(
                F.col("first_flag").isNull() & all_not_null("program", "idle_s")
            )
            .groupBy(*SERIES_KEY, "report_date", setup_time)
            .count()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
            .select(
                *SERIES_KEY,
                F.date_add("report_date", age).alias("day"),
                age,
                setup_time,
                "count"
            )
        )

    def compare_with_baseline(cycles: Groups) -> Groups:
        return (
            cycles.transform(explode_into_windows)
            .regroup([*SERIES_KEY, "day"], ["age", "idle_s"])
            .with_totals(
                baseline_n=count_where(age > 0),
                baseline_quartiles=Quantiles(baseline_time, QUARTILES, "count"),
            )
            .where(age == 0)
            .totals(
                n=F.sum("count"),
                day_median=Quantiles(setup_time, 0.5, "count"),
                baseline_n=F.first("baseline_n"),
                baseline_median=F.first(quartiles[1]),
                baseline_fence=F.first(fence),
                outliers=count_where(is_above_fence(setup_time, fence)),
            )
        )

    # Group by machine first so rows are exploded into sliding windows after the shuffle.
    by_machine = group_setups(tables, ["ent_id", "mkey"])
    return by_machine.pipe(mark_first_cycles, compare_with_baseline).withColumnRenamed(
        "day", "report_date"
    )


def trim_lot_setups(tables: Tables) -> DataFrame:
    """Iteratively remove outliers per lot and day, recomputing the fence until none remain."""
    k = get_outlier_multiplier(tables)

    def trim(lots: Groups) -> Groups:
        return trim_outliers(lots.where(F.col("idle_s").isNotNull()), "idle_s", k)

    return group_setups(tables).pipe(mark_first_cycles, lot_setups, trim)


def whole_lot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return setup outliers with both their whole-lot and daily flags."""
    return compare_with_whole_lot(Tables.read(spark, data_dir))


def trailing_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's setups with a trailing 7-day baseline for the same machine and program."""
    return compare_with_previous_days(Tables.read(spark, data_dir))


def trimmed_setup_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lot's normal setup time by iteratively removing outliers until none remain."""
    return trim_lot_setups(Tables.read(spark, data_dir))
