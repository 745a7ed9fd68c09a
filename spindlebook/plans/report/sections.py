"""Summary and break sections, and report availability per enterprise and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import number_rows
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import REPORT_KEY, count_cycles
from spindlebook.plans.report.detail import is_odd
from spindlebook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    BREAK,
    INT,
    LOT_SUMMARY_SCHEMA,
    TEXT,
    columns,
)
from spindlebook.sources.tables import Tables, read_table

SUMMARY_SECTION_SCHEMA = columns(LOT_SUMMARY_SCHEMA, row_no=BIGINT, is_striped=BOOLEAN)
BREAK_SECTION_SCHEMA = columns(
    ent_id=BIGINT,
    ent_name=TEXT,
    start_sod=INT,
    end_sod=INT,
    row_no=BIGINT,
    is_striped=BOOLEAN,
)

# Unlike in the detail section, machine numbers sort lexicographically here.
SUMMARY_ORDER = ("machine_no", "machine_name", "work_start")


def build_summary_section(lot_summary: DataFrame, size: int | None = None) -> DataFrame:
    """Number the stored lot summaries within each report, using the remaining columns as tiebreakers.

    `size` is an upper bound on the row count, if already known.
    """
    tiebreakers = [
        name
        for name in LOT_SUMMARY_SCHEMA.names
        if name not in (*REPORT_KEY, *SUMMARY_ORDER)
    ]
    numbered_df = number_rows(
        lot_summary.where(all_not_null(*REPORT_KEY)),
        REPORT_KEY,
        [*SUMMARY_ORDER, *tiebreakers],
        size=size,
    )
    return numbered_df.withColumn("is_striped", is_odd("row_no")).select(
        *SUMMARY_SECTION_SCHEMA.names
    )


def build_break_section(tables: Tables) -> DataFrame:
    """Number each enterprise's scheduled breaks in time order. The schedule is undated and applies to every day."""
    breaks = tables.work_times.where(
        (F.col("kind") == BREAK) & F.col("ent_id").isNotNull()
    )
    numbered_df = number_rows(
        breaks,
        ["ent_id"],
        ["start_sod", "end_sod"],
        size=tables.count_rows("work_times")[0],
    )
    enriched_df = lookup_join(numbered_df, tables.enterprises, ["ent_id"], "left")
    return enriched_df.withColumn("is_striped", is_odd("row_no")).select(
        *BREAK_SECTION_SCHEMA.names
    )


def build_summary_and_break_sections(
    tables: Tables, reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the summary and break sections for each enterprise and day in `reports`."""
    lot_summary = lookup_join(tables.lot_summary, reports, REPORT_KEY, "semi")
    summary = build_summary_section(
        lot_summary, size=tables.count_rows("lot_summary")[0]
    )
    return summary, lookup_join(
        build_break_section(tables), reports.select(*REPORT_KEY), ["ent_id"]
    )


def list_summarised_days(tables: Tables, wanted: DataFrame | None = None) -> DataFrame:
    """Return report keys with a lot summary and a non-null enterprise name. A report also requires cycles."""
    named_enterprises = tables.enterprises.where(F.col("ent_name").isNotNull())
    report_keys = lookup_join(
        tables.lot_summary.select(*REPORT_KEY).distinct(),
        named_enterprises,
        ["ent_id"],
        "semi",
    )
    return (
        report_keys
        if wanted is None
        else lookup_join(report_keys, wanted, REPORT_KEY, "semi")
    )


def list_available_reports(tables: Tables) -> DataFrame:
    """Return one row per enterprise and day that has a report, with its cycle count as `detail_rows`."""
    cycle_counts = (
        count_cycles(tables)
        .groupBy(*REPORT_KEY)
        .agg(F.sum("count").alias("detail_rows"))
    )
    return cycle_counts.join(list_summarised_days(tables), list(REPORT_KEY), "semi")


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary section of every report."""
    return build_summary_section(read_table(spark, data_dir, "lot_summary"))


def break_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the break section of every enterprise."""
    return build_break_section(Tables.read(spark, data_dir))
