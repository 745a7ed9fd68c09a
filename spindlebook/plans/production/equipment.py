"""Standard equipment metrics: machine reliability and overall equipment effectiveness (OEE)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import to_clock_second
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.spans import filter_valid_spans
from spindlebook.plans.production.programs import PROGRAM_KEY
from spindlebook.plans.production.schedule import with_break_seconds
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    MACHINE_DAY_KEY,
    map_totals_to_enterprises,
    get_dated_cycles,
    group_setups,
    mark_first_cycles,
)
from spindlebook.plans.report.outliers import can_be_flagged, flag_outliers
from spindlebook.plans.report.settings import get_outlier_multiplier
from spindlebook.sources.tables import Tables


def measure_reliability(tables: Tables) -> DataFrame:
    """Compute each machine's stop count, mean machining time between stops and mean stop duration.

    A stop is an outlier setup that still exceeds its fence after subtracting scheduled breaks. Its duration is that
    net time minus the lot's median. Running time includes only cycles whose setup is eligible for flagging. Cycles are
    deduplicated by machine and start time, keeping the first received. Both means are null if there are no stops.
    """
    with_outlier_flags = flag_outliers(get_outlier_multiplier(tables))
    setup_cols = ("idle_s", "idle_median", "idle_fence")
    outlier = F.when(F.col("is_outlier"), F.struct("start_ts", *setup_cols)).alias(
        "outlier"
    )
    # Both aggregations reuse the report's shuffle, producing one row per outlier plus one per machine-day for the rest.
    runs = (
        group_setups(tables, also=["machining_s"])
        .pipe(mark_first_cycles, with_outlier_flags)
        .groupBy(*MACHINE_DAY_KEY, "start_ts")
        .agg(
            F.min_by(F.struct("machining_s", "is_outlier", *setup_cols), "seq").alias(
                "piece"
            )
        )
        .select(*MACHINE_DAY_KEY, "start_ts", "piece.*")
        .where(can_be_flagged(F.col("idle_fence")))
        .groupBy(*MACHINE_DAY_KEY, outlier)
        .agg(F.sum(F.greatest("machining_s", F.lit(0))).alias("running_s"))
        .select("ent_id", "mkey", "running_s", "outlier.*")
    )
    setup_end = to_clock_second(F.col("start_ts"))
    net_idle_s = F.col("idle_s") - F.col("break_s")
    stop_s = F.when(net_idle_s > F.col("idle_fence"), net_idle_s - F.col("idle_median"))
    return (
        with_break_seconds(
            runs, tables.work_times, setup_end - F.col("idle_s"), setup_end
        )
        .groupBy("ent_id", "mkey")
        .agg(
            F.sum("running_s").alias("running_s"),
            F.count(stop_s).alias("stops"),
            F.avg(stop_s).alias("mean_stop_s"),
        )
        .withColumn("mean_between_stops_s", F.try_divide("running_s", "stops"))
    )


def measure_effectiveness(tables: Tables) -> DataFrame:
    """Compute availability, performance and effectiveness per machine and day.

    Planned time runs from first start to last end, excluding breaks. `availability` is machining / planned time,
    `performance` is standard / machining time, and `effectiveness` is their product, as scrap is not recorded.
    Standard time is the shop's median for the program, or the cycle's own time if the program is null. Cycles need a
    valid span and a positive machining time, and are deduplicated by machine and start second, keeping the first.
    """
    cycles = filter_valid_spans(get_dated_cycles(tables)).where(
        F.col("machining_s") > 0
    )
    cycles_with_program = cycles.where(all_not_null(*PROGRAM_KEY)).select(
        *PROGRAM_KEY, "seq", "machining_s"
    )
    program_groups = Groups.of(
        cycles_with_program,
        PROGRAM_KEY,
        ["seq"],
        size=tables.cycle_count,
        identity="seq",
    )
    standard_times = program_groups.totals(median_s=Quantiles("machining_s", 0.5)).rows

    span_aggs = [F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s")]
    total_machining_s = F.sum("machining_s").alias("machining_s")
    program_totals = (
        cycles.groupBy(*ENT_CODE_MACHINE_DAY_KEY, "start_s")
        .agg(
            *[
                F.min_by(name, "seq").alias(name)
                for name in ("program", "end_s", "machining_s")
            ]
        )
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY, "program")
        .agg(F.count("*").alias("n_cycles"), total_machining_s, *span_aggs)
    )
    standard_s = F.coalesce(F.col("n_cycles") * F.col("median_s"), "machining_s")
    daily_totals = (
        lookup_join(program_totals, standard_times, PROGRAM_KEY, "left")
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY)
        .agg(
            F.sum("n_cycles").alias("n_cycles"),
            F.sum(standard_s).alias("standard_s"),
            total_machining_s,
            *span_aggs,
        )
    )
    start, end = F.col("start_s"), F.col("end_s")
    planned_s = end - start - F.col("break_s")
    return with_break_seconds(
        map_totals_to_enterprises(daily_totals, tables), tables.work_times, start, end
    ).select(
        *MACHINE_DAY_KEY,
        "n_cycles",
        planned_s.alias("planned_s"),
        "machining_s",
        "standard_s",
        F.try_divide("machining_s", planned_s).alias("availability"),
        F.try_divide("standard_s", "machining_s").alias("performance"),
        F.try_divide("standard_s", planned_s).alias("effectiveness"),
    )


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean time between abnormal stops and mean stop duration, for maintenance planning."""
    return measure_reliability(Tables.read(spark, data_dir))


def machine_day_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily equipment effectiveness, separating downtime losses from speed losses."""
    return measure_effectiveness(Tables.read(spark, data_dir))
