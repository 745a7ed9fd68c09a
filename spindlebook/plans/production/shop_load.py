"""Machine load, peak concurrency and stoppages per shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, HOUR_S, from_clock_second
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import PrecedingMax
from spindlebook.operators.schedules import covered_seconds
from spindlebook.operators.spans import (
    filter_valid_spans,
    split_by_period,
    trim_overlaps,
)
from spindlebook.plans.production.schedule import get_working_intervals
from spindlebook.sources.tables import Tables, read_table

START_ORDER = ("start_s", "seq")
MIN_STOPPAGE_S = HOUR_S // 2


def get_busy_intervals(cycles: DataFrame) -> DataFrame:
    """Return the busy intervals per shop and machine. Duplicate and overlapping cycles are not double-counted."""
    spans = filter_valid_spans(cycles.where(all_not_null("ent_code", "mkey")))
    spans = spans.select("ent_code", "mkey", *START_ORDER, "end_s")
    shops = Groups.of(
        spans,
        ["ent_code"],
        START_ORDER,
        size=cycles.count(),
        identity="seq",
        regroup_by=["mkey"],
    )
    return shops.pipe(
        lambda shop: trim_overlaps(shop.regroup(["ent_code", "mkey"], START_ORDER))
    )


def compute_hourly_load(cycles: DataFrame) -> DataFrame:
    """Compute the busy machine count and busy seconds per shop and hour, splitting cycles at hour boundaries."""
    return (
        split_by_period(get_busy_intervals(cycles), HOUR_S)
        .groupBy("ent_code", "period_start_s")
        .agg(
            F.count_distinct("mkey").alias("n_machines"),
            F.sum(F.col("end_s") - F.col("start_s")).alias("busy_s"),
        )
        .select(
            "ent_code",
            from_clock_second(F.col("period_start_s")).alias("hour_start"),
            "n_machines",
            "busy_s",
            (F.col("busy_s") / HOUR_S).alias("mean_running"),
        )
    )


def find_daily_peaks(cycles: DataFrame) -> DataFrame:
    """Return peak machine concurrency per shop and date, with the peak's first occurrence and total duration."""
    events = [
        F.struct(F.col(name).alias("at"), F.lit(delta).alias("step"))
        for name, delta in (("start_s", 1), ("end_s", -1))
    ]
    shop_day_key = ["ent_code", "period_start_s"]
    # Start and end events are aggregated per second first, so each window partition has at most 86,401 rows.
    day_window = Window.partitionBy(*shop_day_key)
    sweep_window = day_window.orderBy("at")
    return (
        split_by_period(get_busy_intervals(cycles), DAY_S)
        .select(*shop_day_key, F.inline(F.array(*events)))
        .groupBy(*shop_day_key, "at")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "running": F.sum("step").over(sweep_window),
                "lasts_s": F.lead("at").over(sweep_window) - F.col("at"),
            }
        )
        .withColumn("peak_machines", F.max("running").over(day_window))
        .where(F.col("running") == F.col("peak_machines"))
        .groupBy(*shop_day_key, "peak_machines")
        .agg(
            from_clock_second(F.min("at")).alias("peak_at"),
            F.sum("lasts_s").alias("peak_s"),
        )
        .select(
            "ent_code",
            F.col("peak_at").cast("date").alias("work_date"),
            "peak_machines",
            "peak_at",
            "peak_s",
        )
    )


def find_stoppages(tables: Tables, min_stoppage_s: int = MIN_STOPPAGE_S) -> DataFrame:
    """Return gaps between a shop's cycles that cover at least `min_stoppage_s` seconds of scheduled working time."""
    spans = filter_valid_spans(tables.cycles.where(F.col("ent_code").isNotNull()))
    shops = Groups.of(
        spans, ["ent_code"], START_ORDER, size=tables.cycle_count, identity="seq"
    )
    gap_start = F.col("latest_end_s")
    gap_end = F.col("start_s")
    gaps = shops.with_running(latest_end_s=PrecedingMax("end_s")).rows.where(
        gap_end - gap_start >= max(min_stoppage_s, 1)
    )
    gaps_with_schedule = lookup_join(
        lookup_join(gaps, tables.enterprises, ["ent_code"]),
        get_working_intervals(tables.work_times),
        ["ent_id"],
    )
    return gaps_with_schedule.select(
        "ent_id",
        from_clock_second(gap_start).alias("gap_start"),
        from_clock_second(gap_end).alias("gap_end"),
        (gap_end - gap_start).alias("gap_s"),
        covered_seconds(F.col("cover"), gap_start, gap_end).alias("working_s"),
    ).where(F.col("working_s") >= min_stoppage_s)


def hourly_shop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's hourly machine load."""
    return compute_hourly_load(read_table(spark, data_dir, "cycles"))


def peak_running_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily peak number of concurrently running machines."""
    return find_daily_peaks(read_table(spark, data_dir, "cycles"))


def shop_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when all of an enterprise's machines were idle for at least 30 minutes of scheduled work."""
    return find_stoppages(Tables.read(spark, data_dir))
