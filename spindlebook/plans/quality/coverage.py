"""Completeness and consistency checks that detect silent omissions and errors in reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.functions.clock import has_report_day
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    MACHINE_DAY_KEY,
    REPORT_KEY,
    map_totals_to_enterprises,
    count_cycles,
    get_dated_cycles,
)
from spindlebook.plans.report.sections import list_summarised_days
from spindlebook.sources.tables import Tables


def find_unreported_cycles(tables: Tables) -> DataFrame:
    """Return cycles excluded from all reports, with the first failed check as the reason."""
    matched = F.lit(True)
    codes = tables.enterprises.groupBy("ent_code").agg(
        F.bool_or(F.col("ent_name").isNotNull()).alias("has_name")
    )
    machines = tables.machines.select("mkey", matched.alias("has_machine"))
    summaries = (
        lookup_join(list_summarised_days(tables), tables.enterprises, ["ent_id"])
        .select("ent_code", "report_date", matched.alias("has_summary"))
        .distinct()
    )
    start = F.col("start_ts")
    cycles = tables.cycles.withColumn("report_date", start.cast("date"))
    cycles = lookup_join(
        lookup_join(cycles, codes, ["ent_code"], "left"), machines, ["mkey"], "left"
    )
    reason = (
        F.when(start.isNull(), "no_start")
        .when(~has_report_day(start), "day_edge")
        .when(F.col("has_name").isNull(), "unknown_code")
        .when(F.col("has_machine").isNull(), "unknown_machine")
        .when(~F.col("has_name"), "no_name")
        .when(F.col("has_summary").isNull(), "no_summary")
    )
    return (
        lookup_join(cycles, summaries, ["ent_code", "report_date"], "left")
        .select("seq", "ent_code", "mkey", start, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def reconcile_sections(tables: Tables) -> DataFrame:
    """Return mismatches between each report's summary and detail sections, by machine and lot.

    The two sides are unioned and aggregated together, which avoids an outer join and lets null keys match.
    """
    group_key = [*MACHINE_DAY_KEY, "lot"]
    summaries = tables.lot_summary.where(all_not_null(*REPORT_KEY)).select(
        *group_key, "parts_made", F.lit(1).alias("stored")
    )
    summary_rows = F.col("summary_rows")
    detail_rows = F.col("detail_rows")
    finding = (
        F.when(summary_rows == 0, "no_summary")
        .when(detail_rows == 0, "no_detail")
        .when(summary_rows > 1, "repeated_summary")
        .when(~F.col("parts_made").eqNullSafe(detail_rows), "count_differs")
    )
    return (
        summaries.unionByName(count_cycles(tables, "lot"), allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(
            F.count("stored").alias("summary_rows"),
            F.max("parts_made").alias("parts_made"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("detail_rows"),
        )
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
    )


def compare_first_cycles(tables: Tables) -> DataFrame:
    """Compare the first cycle to arrive, which reports flag, with the earliest-starting cycle per machine-day."""
    first_arrival_columns = {
        "first_seq": "seq",
        "first_start": "start_ts",
        "first_idle_s": "idle_s",
    }
    comparison = (
        get_dated_cycles(tables)
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY)
        .agg(
            F.count("*").alias("n_cycles"),
            *[
                F.min_by(column, "seq").alias(name)
                for name, column in first_arrival_columns.items()
            ],
            F.min(F.struct("start_ts", "seq", "idle_s")).alias("earliest"),
        )
        .withColumns(
            {
                "earliest_seq": F.col("earliest.seq"),
                "earliest_start": F.col("earliest.start_ts"),
                "earliest_idle_s": F.col("earliest.idle_s"),
                "misplaced": F.col("first_seq") != F.col("earliest.seq"),
            }
        )
        .drop("earliest")
    )
    return map_totals_to_enterprises(comparison, tables)


def find_missing_machine_days(tables: Tables) -> DataFrame:
    """Return each enterprise's working days on which a previously active machine has no cycles.

    Cycles are first aggregated to machine-days, so array sizes are bounded by the number of calendar days.
    """
    machine_days = count_cycles(tables).select(*MACHINE_DAY_KEY)
    calendars = machine_days.groupBy("ent_id").agg(
        F.sort_array(F.collect_set("report_date")).alias("working_days")
    )
    last_active = F.col("last_active_date")
    next_active = F.col("next_active_date")
    machine_window = Window.partitionBy("ent_id", "mkey").orderBy(last_active)
    gaps = (
        machine_days.withColumnRenamed("report_date", "last_active_date")
        .withColumn("next_active_date", F.lead(last_active).over(machine_window))
        .where(~F.datediff(next_active, last_active).eqNullSafe(1))
    )
    missing_days = F.filter(
        "working_days",
        lambda day: (day > last_active) & (next_active.isNull() | (day < next_active)),
    )
    return (
        lookup_join(gaps, calendars, ["ent_id"])
        .select(
            "ent_id",
            "mkey",
            last_active,
            F.posexplode(missing_days).alias("days_before", "report_date"),
        )
        .withColumn("silent_days", F.col("days_before").cast("bigint") + 1)
        .select("ent_id", "mkey", "report_date", last_active, "silent_days")
    )


def unreported_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles that cannot appear in any report, with the exclusion reason."""
    return find_unreported_cycles(Tables.read(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return piece count mismatches between the stored summary and the collected cycles."""
    return reconcile_sections(Tables.read(spark, data_dir))


def machine_first_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's first cycle of the day and whether a late arrival caused the wrong one to be flagged."""
    return compare_first_cycles(Tables.read(spark, data_dir))


def silent_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a machine is missing from a report although other machines in its enterprise were active."""
    return find_missing_machine_days(Tables.read(spark, data_dir))
