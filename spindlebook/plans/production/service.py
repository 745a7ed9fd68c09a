"""Service-wide metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import week_start
from spindlebook.functions.nulls import all_not_null
from spindlebook.sources.tables import read_table

ACTIVITY_WINDOW_DAYS = (1, 7)
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14


def roll_up_weeks(lot_summary: DataFrame) -> DataFrame:
    """Deduplicate the stored lot summaries and roll them up by week: per machine, per enterprise and overall.

    Utilisation is a ratio of sums over rows with non-null active time and positive work time, not a mean
    of the stored ratios.
    """
    work_s = F.col("net_work_s")
    active_s = F.col("net_active_s")
    has_valid_times = active_s.isNotNull() & (work_s > 0)
    grain = (
        F.when(F.grouping("ent_id") == 1, "all")
        .when(F.grouping("mkey") == 1, "enterprise")
        .otherwise("machine")
    )
    # A weekday bitmask counts distinct days without a second shuffle.
    weekday_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.weekday("report_date"))
    )
    sum_columns = ("parts_made", "net_work_s", "net_active_s")
    return (
        lot_summary.where(all_not_null("report_date", "ent_id", "mkey"))
        .distinct()
        .withColumn("week_start", week_start(F.col("report_date")))
        .groupingSets(
            [
                ["week_start", "ent_id", "mkey"],
                ["week_start", "ent_id"],
                ["week_start"],
            ],
            "week_start",
            "ent_id",
            "mkey",
        )
        .agg(
            grain.alias("grain"),
            F.bit_count(weekday_mask).cast("bigint").alias("n_days"),
            *[F.sum(name).alias(name) for name in sum_columns],
            (
                F.sum(F.when(has_valid_times, active_s))
                / F.sum(F.when(has_valid_times, work_s))
            ).alias("utilisation"),
        )
        .select(
            "week_start",
            "grain",
            "ent_id",
            "mkey",
            "n_days",
            *sum_columns,
            "utilisation",
        )
    )


def estimate_activity(cycles: DataFrame) -> DataFrame:
    """Estimate distinct machine, lot and program counts per day and trailing 7-day window.

    Cycles are scanned once to build daily HyperLogLog sketches, which are merged for the weekly counts.
    """
    sketch_inputs = {
        "n_machines": F.col("mkey"),
        "n_lots": F.when(F.col("lot").isNotNull(), F.xxhash64("ent_code", "lot")),
        "n_programs": F.when(
            F.col("program").isNotNull(), F.xxhash64("ent_code", "program")
        ),
    }
    age_days = F.col("age_days")
    return (
        cycles.where(all_not_null("start_ts", "ent_code"))
        .groupBy(F.col("start_ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_cycles"),
            *[
                F.hll_sketch_agg(expr, SKETCH_SIZE_LOG2).alias(name)
                for name, expr in sketch_inputs.items()
            ],
        )
        .withColumn("window_days", F.explode(F.lit(list(ACTIVITY_WINDOW_DAYS))))
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .groupBy(F.date_add("day", age_days).alias("work_date"), "window_days")
        .agg(
            F.sum("n_cycles").alias("n_cycles"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
            F.bool_or(age_days == 0).alias("has_own_cycles"),
        )
        .where("has_own_cycles")
        .drop("has_own_cycles")
    )


def weekly_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly rollups of the stored daily lot summaries at machine, enterprise and service level."""
    return roll_up_weeks(read_table(spark, data_dir, "lot_summary"))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of active machines, lots and programs per day and trailing week."""
    return estimate_activity(read_table(spark, data_dir, "cycles"))
