"""Interval calculations based on an enterprise's registered shifts and breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.operators.joins import lookup_join
from spindlebook.operators.schedules import covered_seconds, build_daily_coverage
from spindlebook.sources.schemas import BREAK, SHIFT

# Setups up to this duration are performed by an automatic loader, so scheduled breaks do not apply.
MAX_AUTOMATIC_SETUP_S = 8


def get_break_intervals(work_times: DataFrame) -> DataFrame:
    """Return each enterprise's daily break intervals, with overlapping breaks merged."""
    return build_daily_coverage(work_times, "ent_id", F.col("kind") == BREAK)


def get_working_intervals(work_times: DataFrame) -> DataFrame:
    """Return each enterprise's daily working intervals: its shifts excluding its breaks."""
    return build_daily_coverage(
        work_times, "ent_id", F.col("kind") == SHIFT, F.col("kind") == BREAK
    )


def with_break_seconds(
    df: DataFrame, work_times: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Add `break_s`, the clock seconds in [`start`, `end`) that overlap the breaks of the row's enterprise."""
    joined = lookup_join(df, get_break_intervals(work_times), ["ent_id"], "left")
    return joined.withColumn(
        "break_s", covered_seconds(F.col("cover"), start, end)
    ).drop("cover")
