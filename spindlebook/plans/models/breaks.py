"""Infer each shop's actual break times from machine idle periods.

During working time an operator restarts an idle machine within minutes. During a break nobody does, so idle
machines accumulate. A break is therefore a time of day with a consistently low restart rate across days.
Using restarts per idle machine rather than raw start counts also makes this work for single-machine shops.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, HOUR_S, to_clock_second
from spindlebook.functions.numbers import integer_divide
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.schedules import filter_valid_intervals
from spindlebook.plans.production.schedule import (
    MAX_AUTOMATIC_SETUP_S,
    with_break_seconds,
)
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    get_dated_cycles,
    get_report_cycles,
)
from spindlebook.sources.schemas import BREAK
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize

SLOT_S = 300
SLOTS_PER_DAY = DAY_S // SLOT_S
# A machine's longest idle period of the day is treated as its overnight gap only if it is at least this long.
MIN_NIGHT_S = 5 * HOUR_S
# A slot is idle if at most this fraction of its waiting machines are restarted within the slot.
MAX_IDLE_RESTART_RATIO = 0.15
# Minimum duration and number of observed days for consecutive idle slots to count as a break.
MIN_BREAK_S = 2 * SLOT_S
MIN_OBSERVED_DAYS = 4
# An inferred break is confirmed if registered breaks cover at least this fraction of it.
MIN_CONFIRMED_COVERAGE = 0.75


def aggregate_waits_by_slot(tables: Tables) -> DataFrame:
    """Count waiting machines, restarts and the days with each outcome, per enterprise and time-of-day slot.

    Includes all idle periods within a machine's working span, regardless of length. Excludes the overnight gap
    and downtime of a day or more, which covers every time of day equally.
    """
    idle_s = F.col("idle_s")
    restart_s = to_clock_second(F.col("start_ts"))
    slots = F.sequence(
        integer_divide(restart_s - idle_s, SLOT_S), integer_divide(restart_s, SLOT_S)
    )
    long_pauses = get_dated_cycles(tables).where(idle_s >= MIN_NIGHT_S)
    overnight_gaps = long_pauses.groupBy(*ENT_CODE_MACHINE_DAY_KEY).agg(
        F.max(idle_s).alias("night_s")
    )
    return (
        lookup_join(
            get_report_cycles(tables), overnight_gaps, ENT_CODE_MACHINE_DAY_KEY, "left"
        )
        .where(
            (idle_s > MAX_AUTOMATIC_SETUP_S)
            & (idle_s < F.least("night_s", F.lit(DAY_S)))
        )
        .select(
            "ent_id",
            integer_divide(restart_s, SLOT_S).alias("restart_slot"),
            F.explode(slots).alias("clock_slot"),
        )
        .groupBy("ent_id", "clock_slot")
        .agg(
            F.count("*").alias("waits"),
            F.count_if(F.col("clock_slot") == F.col("restart_slot")).alias("restarts"),
        )
        .groupBy("ent_id", (F.col("clock_slot") % SLOTS_PER_DAY).alias("slot"))
        .agg(
            F.sum("waits").alias("waits"),
            F.sum("restarts").alias("restarts"),
            F.count_if(F.col("waits") > F.col("restarts")).alias("days"),
            F.count_if(F.col("restarts") > 0).alias("restart_days"),
        )
    )


def infer_breaks(tables: Tables) -> DataFrame:
    """Infer each enterprise's recurring breaks at five-minute resolution and compare them with its schedule.

    `finding` is 'confirmed', 'differs' (only partly covered by registered breaks) or 'unregistered'. Registered
    breaks during which machines are regularly restarted are returned as 'not_observed', with the number of days
    that had restarts. As in the schedule, an end time earlier than the start time falls on the next day.
    """
    slots = materialize(aggregate_waits_by_slot(tables))
    start = F.col("start_s")
    end = F.col("end_s")
    registered_s = F.col("break_s")
    finding = (
        F.when(~F.col("is_taken"), "not_observed")
        .when(registered_s >= (end - start) * MIN_CONFIRMED_COVERAGE, "confirmed")
        .when(registered_s > 0, "differs")
        .otherwise("unregistered")
    )
    observed_breaks = _find_idle_intervals(slots).withColumn("is_taken", F.lit(True))
    skipped_breaks = _find_skipped_breaks(slots, tables.work_times).withColumn(
        "is_taken", F.lit(False)
    )
    return with_break_seconds(
        observed_breaks.unionByName(skipped_breaks), tables.work_times, start, end
    ).select(
        "ent_id",
        (start % DAY_S).cast("int").alias("start_sod"),
        (end % DAY_S).cast("int").alias("end_sod"),
        (end - start).alias("length_s"),
        "days_seen",
        "restart_share",
        registered_s.alias("registered_s"),
        finding.alias("finding"),
    )


def _is_idle_slot() -> Column:
    return F.col("restarts") <= F.col("waits") * MAX_IDLE_RESTART_RATIO


def _find_skipped_breaks(slots: DataFrame, work_times: DataFrame) -> DataFrame:
    start = F.col("start_sod").cast("bigint")
    end = F.col("end_sod").cast("bigint")
    end = F.when(end < start, end + DAY_S).otherwise(end)
    registered_breaks = filter_valid_intervals(work_times).where(
        (F.col("kind") == BREAK) & (start < end)
    )
    covered_slots = F.sequence(
        integer_divide(F.col("start_s"), SLOT_S),
        integer_divide(F.col("end_s") - 1, SLOT_S),
    )
    return (
        registered_breaks.select("ent_id", start.alias("start_s"), end.alias("end_s"))
        .distinct()
        .withColumn(
            "slot",
            F.explode(F.transform(covered_slots, lambda slot: slot % SLOTS_PER_DAY)),
        )
        .join(slots, ["ent_id", "slot"])
        .groupBy("ent_id", "start_s", "end_s")
        .agg(
            F.max("restart_days").alias("days_seen"),
            (F.sum("restarts") / F.sum("waits")).alias("restart_share"),
            F.max(_is_idle_slot()).alias("is_ever_quiet"),
        )
        .where(~F.col("is_ever_quiet") & (F.col("days_seen") >= MIN_OBSERVED_DAYS))
        .drop("is_ever_quiet")
    )


def _find_idle_intervals(slots: DataFrame) -> DataFrame:
    # Window partitions are bounded: an enterprise has at most one row per time-of-day slot.
    enterprise_window = Window.partitionBy("ent_id")
    interval_window = Window.partitionBy("ent_id", "stretch")
    slot = F.col("slot")
    # The interval containing slot 0 has `stretch` 0. An interval ending at midnight merges into it with negative slots.
    ends_at_midnight = (F.max(slot).over(interval_window) == SLOTS_PER_DAY - 1) & (
        F.col("stretch") > 0
    )
    start, end = F.col("start_s"), F.col("end_s")
    return (
        slots.where(_is_idle_slot())
        .withColumn(
            "stretch", slot + 1 - F.row_number().over(enterprise_window.orderBy(slot))
        )
        .withColumns(
            {
                "slot": F.when(ends_at_midnight, slot - SLOTS_PER_DAY).otherwise(slot),
                "stretch": F.when(ends_at_midnight, 0).otherwise(F.col("stretch")),
            }
        )
        .groupBy("ent_id", "stretch")
        .agg(
            (F.min(slot) * SLOT_S + DAY_S).alias("start_s"),
            ((F.max(slot) + 1) * SLOT_S + DAY_S).alias("end_s"),
            F.max("days").alias("days_seen"),
            (F.sum("restarts") / F.sum("waits")).alias("restart_share"),
        )
        .where((end - start >= MIN_BREAK_S) & (F.col("days_seen") >= MIN_OBSERVED_DAYS))
        .drop("stretch")
    )


def inferred_break_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enterprise's inferred daily breaks, for completing or correcting its registered schedule."""
    return infer_breaks(Tables.read(spark, data_dir))
