"""Base cycle datasets for reports and most other queries.

All reports are computed in one plan. Cycles are grouped, usually by enterprise and day, and steps such as
`mark_first_cycles` are chained onto the groups with `Groups.pipe`, so that they share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.functions.durations import shown_seconds, whole_seconds
from spindlebook.functions.numbers import leading_number
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import fits_broadcast, lookup_join
from spindlebook.sources.tables import Tables

REPORT_KEY = ("ent_id", "report_date")
MACHINE_DAY_KEY = (*REPORT_KEY, "mkey")
ENT_CODE_MACHINE_DAY_KEY = ("ent_code", "report_date", "mkey")
LOT_DAY_KEY = (*REPORT_KEY, "lot")
SETUP_DIMENSIONS = (*MACHINE_DAY_KEY, "lot", "program")
CYCLE_ORDER = ("start_ts", "seq")
DURATION_COLUMNS = ("machining_s", "active_s", "setup_s", "wait_s", "cycle_s")


def get_report_cycles(tables: Tables, wanted: DataFrame | None = None) -> DataFrame:
    """Return registered machines' cycles with report date and durations, one row per enterprise matching the code.

    If given, `wanted` holds the `ent_id` and `report_date` of the reports to include.
    """
    cycles = _with_report_day(tables)
    if fits_broadcast(tables.enterprises) and fits_broadcast(tables.machines):
        return _identify(cycles, tables, wanted).withColumns(_duration_columns())
    # Without a broadcast, each join would shuffle all cycles. Join at machine-day grain, then join back to cycles once.
    machine_days = Groups.of(
        cycles,
        ENT_CODE_MACHINE_DAY_KEY,
        ["seq"],
        size=tables.cycle_count,
        identity="seq",
    )
    return machine_days.look_up(
        lambda days: _identify(days, tables, wanted)
    ).withColumns(_duration_columns())


def get_dated_cycles(tables: Tables) -> DataFrame:
    """Return cycles that belong to a report day, with report date and durations, without joining other tables."""
    return _with_report_day(tables).withColumns(_duration_columns())


def map_totals_to_enterprises(totals: DataFrame, tables: Tables) -> DataFrame:
    """Convert `get_dated_cycles` aggregates per code and machine to the equivalent `get_report_cycles` aggregates.

    `ent_id` replaces `ent_code`. Joining after the aggregation avoids shuffling cycles for the joins, even
    when the enterprise and machine tables are too large to broadcast.
    """
    return _identify(totals, tables).select(
        *["ent_id" if name == "ent_code" else name for name in totals.columns]
    )


def count_cycles(tables: Tables, *extra_keys: str | Column) -> DataFrame:
    """Return the `count` of `get_report_cycles` rows per enterprise, day, machine and any `extra_keys`."""
    return map_totals_to_enterprises(
        get_dated_cycles(tables)
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY, *extra_keys)
        .count(),
        tables,
    )


def _with_report_day(tables: Tables) -> DataFrame:
    start = F.col("start_ts")
    return tables.cycles.where(tables.options.has_report_day(start)).withColumn(
        "report_date", start.cast("date")
    )


def _identify(
    df: DataFrame, tables: Tables, wanted: DataFrame | None = None
) -> DataFrame:
    join_key = tables.options.matched_code(F.col("ent_code")).alias("_code")
    enterprises = tables.enterprises.select("ent_id", "ent_name", join_key)
    df = lookup_join(df.select("*", join_key), enterprises, ["_code"]).drop("_code")
    if wanted is not None:
        df = lookup_join(df, wanted, REPORT_KEY, "semi")
    return lookup_join(
        df,
        tables.machines.withColumn("machine_no", leading_number(F.col("machine_no"))),
        ["mkey"],
    )


def _duration_columns() -> dict[str, Column]:
    """Build the duration column expressions.

    Each duration is rounded independently, so cycle time may differ from machining plus setup by one second.
    """
    active = F.col("active_ms")
    idle = F.col("idle_ms")
    # Cast to double to avoid overflow on corrupt values. It stays exact far beyond the range a report can display.
    period = F.col("period_ms").cast("double")
    return {
        "machining_s": shown_seconds(period),
        "active_s": shown_seconds(active),
        "setup_s": shown_seconds(idle),
        "wait_s": shown_seconds(F.abs(period - active)),
        "cycle_s": shown_seconds(period + idle),
        "idle_s": whole_seconds(idle),
    }


def group_setups(
    tables: Tables,
    keys: Sequence[str] = REPORT_KEY,
    also: Sequence[str] = (),
    wanted: DataFrame | None = None,
) -> Groups:
    """Select setup dimensions, setup duration and the `also` columns from `get_report_cycles`, grouped by `keys`."""
    setups = get_report_cycles(tables, wanted).select(
        *SETUP_DIMENSIONS, *CYCLE_ORDER, "idle_s", *also
    )
    return Groups.of(
        setups,
        keys,
        CYCLE_ORDER,
        size=tables.cycle_count,
        identity="seq",
        regroup_by=SETUP_DIMENSIONS,
    )


def mark_first_cycles(reports: Groups) -> Groups:
    """Set `first_flag` to 'Y' on the first cycle to arrive for each machine-day.

    That cycle's setup time usually starts at the end of the previous working day, so statistics exclude it.
    """
    machine_days = reports.regroup(MACHINE_DAY_KEY, ["seq"]).with_totals(
        lowest_seq=F.min("seq")
    )
    return machine_days.with_columns(
        first_flag=F.when(F.col("seq") == F.col("lowest_seq"), "Y")
    )


def get_intraday_setups(tables: Tables, also: Sequence[str] = ()) -> DataFrame:
    """Return setups within a working day: the `group_setups` rows excluding each machine-day's first cycle."""
    return (
        group_setups(tables, MACHINE_DAY_KEY, also)
        .pipe(mark_first_cycles)
        .where(F.col("first_flag").isNull())
    )
