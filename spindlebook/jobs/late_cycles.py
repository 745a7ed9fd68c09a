"""Refresh stored detail sections when cycles arrive after their report was generated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.jobs.report_store import ReportStore
from spindlebook.plans.report.cycles import REPORT_KEY, get_report_cycles
from spindlebook.plans.report.outliers import build_detail_section
from spindlebook.plans.report.timeliness import find_late_cycles
from spindlebook.sinks.parquet import VersionedTable
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize, prepare_output_folder


def refresh_details(
    detail_table: VersionedTable, tables: Tables, new_cycles: DataFrame
) -> DataFrame:
    """Rebuild the detail sections affected by `new_cycles` and return a summary of the changes per report.

    `tables` must contain all cycles, including the new ones. Sections are rewritten in full because one cycle can
    shift its lot's outlier threshold and the line numbers of all other rows. To refresh all three sections and the
    index, pass the affected report keys to `ReportStore.write`.
    """
    affected_keys = materialize(
        get_report_cycles(tables.replace(cycles=new_cycles))
        .select(*REPORT_KEY)
        .distinct()
    )

    def select_outlier_flags(detail_rows: DataFrame, alias: str) -> DataFrame:
        return detail_rows.select(*REPORT_KEY, "seq", F.col("is_outlier").alias(alias))

    detail_table.recover()
    old_flags = materialize(
        select_outlier_flags(detail_table.read(affected_keys), "before")
    )
    new_rows = detail_table.write(
        build_detail_section(tables.for_reports(affected_keys), affected_keys),
        affected_keys,
    )
    return (
        old_flags.join(
            select_outlier_flags(new_rows, "after"), [*REPORT_KEY, "seq"], "full"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            F.count_if("before").alias("outliers_before"),
            F.count_if("after").alias("outliers_after"),
            F.count_if(F.col("before") != F.col("after")).alias("flags_changed"),
        )
    )


def report_rerun_after_late_cycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Write the detail sections without late cycles, refresh them with those cycles, and return a change summary."""
    tables = Tables.read(spark, data_dir, options)
    detail_table = ReportStore(
        spark, prepare_output_folder(spark, out_dir, "late-cycles")
    ).detail
    late_cycles = materialize(find_late_cycles(tables.cycles))
    on_time_tables = tables.replace(
        cycles=tables.cycles.join(late_cycles, "seq", "anti")
    )
    detail_table.write(
        build_detail_section(on_time_tables, in_ranges=True), in_ranges=True
    )
    return refresh_details(
        detail_table, tables, tables.cycles.join(late_cycles, "seq", "semi")
    )
