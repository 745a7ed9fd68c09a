"""Detail section: the cycles of each enterprise and day, in display order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups
from spindlebook.operators.running import RowNumber
from spindlebook.plans.report.cycles import (
    REPORT_KEY,
    CYCLE_ORDER,
    mark_first_cycles,
    get_report_cycles,
)
from spindlebook.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, columns
from spindlebook.sources.tables import Tables

DETAIL_ORDER = ("machine_no", "machine_name", *CYCLE_ORDER)

CYCLE_DETAIL_SCHEMA = columns(
    report_date=DATE,
    seq=BIGINT,
    ent_id=BIGINT,
    mkey=BIGINT,
    lot=BIGINT,
    ent_code=TEXT,
    ent_name=TEXT,
    machine_no=BIGINT,
    machine_name=TEXT,
    program=TEXT,
    plan_count=BIGINT,
    part_count=BIGINT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    machining_s=BIGINT,
    active_s=BIGINT,
    setup_s=BIGINT,
    wait_s=BIGINT,
    cycle_s=BIGINT,
    first_flag=TEXT,
    idle_s=BIGINT,
)


def group_details(tables: Tables, wanted: DataFrame | None = None) -> Groups:
    """Return the detail columns of `get_report_cycles`, grouped by report in display order."""
    cycles = get_report_cycles(tables, wanted).drop("period_ms", "active_ms", "idle_ms")
    group_keys = ["report_date", "ent_id"]
    subgroup_keys = ["mkey", "lot"]
    return Groups.of(
        cycles,
        group_keys,
        DETAIL_ORDER,
        size=tables.cycle_count,
        identity="seq",
        regroup_by=subgroup_keys,
    )


def number_detail_rows(reports: Groups) -> Groups:
    """Add `row_no`, the row number within each report. Machine numbers sort numerically, so 2 precedes 10."""
    return reports.regroup(REPORT_KEY, DETAIL_ORDER).with_running(row_no=RowNumber())


def is_odd(col_name: str) -> Column:
    """Check whether a 1-based row or run number is odd, for alternating background shading."""
    return F.col(col_name) % 2 == 1


def list_cycles(tables: Tables) -> DataFrame:
    """Return the detail section without statistics."""
    return (
        group_details(tables)
        .pipe(mark_first_cycles, number_detail_rows)
        .select(*CYCLE_DETAIL_SCHEMA.names, "row_no")
    )


def band_lines(numbered: Groups) -> Groups:
    """Stripe alternate rows and shade alternate runs of the same lot. Apply after `number_detail_rows`.

    A lot that reappears starts a new run. Leading rows with a null lot stay unshaded.
    """
    lot_runs = numbered.with_run_no("lot_run", "lot")
    return lot_runs.with_columns(
        is_striped=is_odd("row_no"), is_lot_shaded=is_odd("lot_run")
    )


def build_detail_layout(tables: Tables) -> DataFrame:
    """Build the row striping and lot shading flags for the detail section."""
    layout_df = group_details(tables).pipe(number_detail_rows, band_lines)
    return layout_df.select(
        *REPORT_KEY, "seq", "lot", "row_no", "is_striped", "lot_run", "is_lot_shaded"
    )


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's numbered cycles with five durations, flagging each machine's first cycle."""
    return list_cycles(Tables.read(spark, data_dir))


def detail_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row striping and lot shading flags for every detail section."""
    return build_detail_layout(Tables.read(spark, data_dir))
