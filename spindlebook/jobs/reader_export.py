"""Export report sections to CSV with only the user-facing columns, using their display labels as headers.

Each export covers all reports unless filtered by enterprise, date or both.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.durations import clock_text
from spindlebook.plans.report.cycles import DURATION_COLUMNS
from spindlebook.plans.report.detail import list_cycles
from spindlebook.plans.report.sections import build_break_section, build_summary_section
from spindlebook.sinks.csv import read_csv, write_csv
from spindlebook.sources.operational_names import COLUMN_NAMES
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import LOT_SUMMARY_SCHEMA
from spindlebook.sources.tables import Tables
from spindlebook.storage import prepare_output_folder

EXPORT_SORT_COLUMNS = ("report_date", "ent_id", "row_no")
# Limit file size: a multiline CSV is read by a single task, and a spreadsheet holds about a million rows.
LINES_PER_FILE = 500_000

# The user-facing columns of each section, in output order, mapped to their display labels.
DETAIL_LABELS = {
    "report_date": "report_date",
    "ent_name": "ent_name",
    "machine_no": "machine_no",
    "machine_name": "mid",
    "program": "program",
    "plan_count": "plan",
    "part_count": "count",
    "start_ts": "start",
    "end_ts": "end",
    "machining_time": "가공시간",
    "active_time": "실가공시간",
    "setup_time": "준비교체시간",
    "wait_time": "가공중대기시간",
    "cycle_time": "CT",
}
SUMMARY_LABELS = {
    name: COLUMN_NAMES["lot_summary"].get(name, name)
    for name in LOT_SUMMARY_SCHEMA.names
    if name not in ("ent_id", "mkey", "lot")
}
BREAK_LABELS = {
    "ent_name": "ent_name",
    "start_time": "start_time",
    "end_time": "end_time",
}


def export_section(
    section_df: DataFrame, labels: dict[str, str], path: str
) -> DataFrame:
    """Write a sorted section to CSV with `labels` as headers, and read it back with the original column names.

    `ent_id` and `row_no` are included so that each row can be traced to its report.
    """
    column_names = ["ent_id", "row_no", *labels]
    labelled_df = section_df.select(*column_names).toDF(
        "ent_id", "row_no", *labels.values()
    )
    write_csv(labelled_df, path)
    return read_csv(section_df.sparkSession, path, labelled_df.schema).toDF(
        *column_names
    )


def partition_for_export(
    df: DataFrame,
    row_count: int,
    range_cols: Sequence[str] = EXPORT_SORT_COLUMNS,
    then: Sequence[str] = (),
) -> DataFrame:
    """Range-partition and sort about `row_count` rows into evenly sized partitions, one per output file.

    Rows that tie on `range_cols` stay in the same file and are sorted by the `then` columns.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // LINES_PER_FILE
    )
    return df.repartitionByRange(num_partitions, *range_cols).sortWithinPartitions(
        *range_cols, *then
    )


def with_formatted_durations(detail: DataFrame) -> DataFrame:
    """Add an HH:MM:SS column for each duration, such as `setup_time` for `setup_s`."""
    return detail.withColumns(
        {
            name.removesuffix("_s") + "_time": clock_text(F.col(name))
            for name in DURATION_COLUMNS
        }
    )


def detail_reader_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
    ent_id: int | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Export every detail section to CSV, with durations as HH:MM:SS, and return the exported rows."""
    tables = Tables.read(spark, data_dir, options).narrowed(ent_id, report_date)
    detail = with_formatted_durations(
        partition_for_export(list_cycles(tables), tables.cycle_count)
    )
    return export_section(
        detail,
        DETAIL_LABELS,
        f"{prepare_output_folder(spark, out_dir, 'export')}/detail_csv",
    )


def summary_reader_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
    ent_id: int | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Export every summary section to CSV, and return the exported rows."""
    lot_summary = (
        Tables.read(spark, data_dir, options).narrowed(ent_id, report_date).lot_summary
    )
    summary = partition_for_export(
        build_summary_section(lot_summary), lot_summary.count()
    )
    return export_section(
        summary,
        SUMMARY_LABELS,
        f"{prepare_output_folder(spark, out_dir, 'export')}/summary_csv",
    )


def break_reader_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
    ent_id: int | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Export every break section to CSV, with times of day as HH:MM:SS, and return the exported rows."""
    tables = Tables.read(spark, data_dir, options).narrowed(ent_id, report_date)
    breaks = partition_for_export(
        build_break_section(tables), tables.work_times.count(), ["ent_id", "row_no"]
    )
    breaks = breaks.withColumns(
        {
            f"{bound}_time": clock_text(F.col(f"{bound}_sod"))
            for bound in ("start", "end")
        }
    )
    return export_section(
        breaks,
        BREAK_LABELS,
        f"{prepare_output_folder(spark, out_dir, 'export')}/breaks_csv",
    )
