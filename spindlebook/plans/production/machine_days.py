"""Production aggregates per machine-day and per shift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, second_of_day
from spindlebook.functions.durations import korean_text
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.schedules import filter_valid_intervals
from spindlebook.operators.spans import filter_valid_spans
from spindlebook.plans.production.schedule import with_break_seconds
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    MACHINE_DAY_KEY,
    map_totals_to_enterprises,
    get_dated_cycles,
    get_report_cycles,
)
from spindlebook.sources.schemas import SHIFT
from spindlebook.sources.tables import Tables

NO_SHIFT = -1


def summarise_machine_days(tables: Tables) -> DataFrame:
    """Sum machining and setup time per machine-day, in seconds and as text, excluding the first cycle's setup."""
    # Subtracting the first cycle's setup after summing allows partial aggregation before the shuffle.
    first_setup = F.min_by("setup_s", "seq")
    has_intraday_setup = F.count("setup_s") > first_setup.isNotNull().cast("int")
    intraday_setup_s = F.when(
        has_intraday_setup, F.sum("setup_s") - F.coalesce(first_setup, F.lit(0))
    )
    machine_days = get_dated_cycles(tables).groupBy(*ENT_CODE_MACHINE_DAY_KEY)
    totals = machine_days.agg(
        F.sum("machining_s").alias("machining_s"), intraday_setup_s.alias("setup_s")
    )
    return map_totals_to_enterprises(totals, tables).withColumns(
        {
            "machining_text": korean_text(F.col("machining_s")),
            "setup_text": korean_text(F.col("setup_s")),
        }
    )


def measure_utilisation(tables: Tables) -> DataFrame:
    """Compute utilisation per machine-day: cutting time divided by time from first start to last end, net of breaks.

    A machine's cycles that start in the same second are deduplicated, keeping the first to arrive.
    """
    machine_days = (
        filter_valid_spans(get_dated_cycles(tables))
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY, "start_s")
        .agg(
            F.min_by("end_s", "seq").alias("end_s"),
            F.min_by("active_s", "seq").alias("active_s"),
        )
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY)
        .agg(
            F.count("*").alias("n_cycles"),
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.coalesce(F.sum("active_s"), F.lit(0)).alias("active_s"),
        )
    )
    start, end = F.col("start_s"), F.col("end_s")
    return with_break_seconds(
        map_totals_to_enterprises(machine_days, tables), tables.work_times, start, end
    ).select(
        *MACHINE_DAY_KEY,
        "n_cycles",
        (end - start).alias("span_s"),
        "break_s",
        "active_s",
        F.try_divide("active_s", end - start - F.col("break_s")).alias("utilisation"),
    )


def aggregate_shift_output(tables: Tables) -> DataFrame:
    """Aggregate output per shift. An overnight shift is attributed entirely to its start date.

    Each cycle is assigned to the most recently started shift that contains its start time. Cycles that match
    no shift are grouped under their own date, with `NO_SHIFT` as the shift start.
    """
    start = F.col("start_sod")
    end = F.col("end_sod")
    cycle_start = F.col("started_sod")
    # Only the longest shift per start time matters, which bounds the list to one entry per second of the day.
    shifts = (
        filter_valid_intervals(tables.work_times)
        .where((F.col("kind") == SHIFT) & (start < DAY_S))
        .groupBy("ent_id", start)
        .agg(
            F.max(F.when(end < start, end + DAY_S).otherwise(end) - start).alias(
                "length_s"
            )
        )
        .groupBy("ent_id")
        .agg(F.collect_list(F.struct(start, "length_s")).alias("shifts"))
    )

    def get_elapsed_seconds(shift: Column) -> Column:
        elapsed = F.pmod(cycle_start - shift["start_sod"], F.lit(DAY_S))
        return F.when(elapsed < shift["length_s"], elapsed)

    cycles = get_report_cycles(tables).withColumn(
        "started_sod", second_of_day(F.col("start_ts")).cast("int")
    )
    shift_start = F.col("began_sod")
    return (
        lookup_join(cycles, shifts, ["ent_id"], "left")
        .withColumn(
            "began_sod",
            cycle_start - F.array_min(F.transform("shifts", get_elapsed_seconds)),
        )
        .groupBy(
            "ent_id",
            F.date_sub("report_date", F.when(shift_start < 0, 1).otherwise(0)).alias(
                "shift_date"
            ),
            F.coalesce(F.pmod(shift_start, F.lit(DAY_S)), F.lit(NO_SHIFT)).alias(
                "shift_start_sod"
            ),
        )
        .agg(
            F.count("*").alias("n_cycles"),
            F.count_distinct("mkey").alias("n_machines"),
            F.sum("machining_s").alias("machining_s"),
            F.sum("active_s").alias("active_s"),
        )
    )


def machine_day_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily machining and setup time, formatted as Korean text."""
    return summarise_machine_days(Tables.read(spark, data_dir))


def machine_day_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily utilisation, net of scheduled breaks."""
    return measure_utilisation(Tables.read(spark, data_dir))


def shift_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle count, machine count and machining time per shift."""
    return aggregate_shift_output(Tables.read(spark, data_dir))
