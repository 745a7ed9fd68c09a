"""The report store, and the jobs that populate it for every enterprise and date."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.outliers import (
    DETAIL_SECTION_SCHEMA,
    build_detail_section,
    find_outliers,
)
from spindlebook.plans.report.sections import (
    BREAK_SECTION_SCHEMA,
    SUMMARY_SECTION_SCHEMA,
    build_summary_and_break_sections,
    list_summarised_days,
)
from spindlebook.sinks.parquet import VersionedTable
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import BIGINT, DATE, columns
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize, prepare_output_folder

SECTION_COUNTS_SCHEMA = columns(
    summary_rows=BIGINT, detail_rows=BIGINT, break_rows=BIGINT, outliers=BIGINT
)
INDEX_SCHEMA = columns(
    columns(ent_id=BIGINT, report_date=DATE),
    SECTION_COUNTS_SCHEMA,
    top_seq=BIGINT,
    bottom_seq=BIGINT,
)


class Report(NamedTuple):
    summary: DataFrame
    detail: DataFrame
    breaks: DataFrame


class ReportStore:
    """Stores reports as one table per section, plus an index with one row per report.

    Each table is partitioned by date and sorted by enterprise and row number. Reading a report therefore scans a few
    Parquet pages of one partition, without the small files that partitioning by report would create. Rebuilt reports
    go to a new version folder within their date partition, so writing one report does not rewrite the others.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        def make_table(name, schema, sort_cols=("ent_id", "row_no")):
            return VersionedTable(
                spark,
                out_dir,
                f"reports/{name}",
                schema,
                "report_date",
                sort_cols,
                REPORT_KEY,
            )

        self.summary = make_table("summary", SUMMARY_SECTION_SCHEMA)
        self.detail = make_table("detail", DETAIL_SECTION_SCHEMA)
        self.breaks = make_table(
            "breaks", columns(BREAK_SECTION_SCHEMA, report_date=DATE)
        )
        self.index = make_table("index", INDEX_SCHEMA, ["ent_id"])

    def write(self, tables: Tables, wanted: DataFrame | None = None) -> DataFrame:
        """Rebuild only the `wanted` reports, or the whole store if `wanted` is None, and return their index rows.

        A requested report that no longer has data is removed. The index is written last.
        """
        if wanted is not None:
            tables = tables.for_reports(wanted)
        tables.count_rows("cycles", "lot_summary", "work_times")
        detail = build_detail_section(
            tables, list_summarised_days(tables, wanted), in_ranges=True
        )
        reports = materialize(
            summarize_details(self.detail.write(detail, wanted, in_ranges=True))
        )
        summary, breaks = build_summary_and_break_sections(tables, reports)
        index = index_reports(
            reports,
            self.summary.write(summary, wanted),
            self.breaks.write(breaks, wanted),
        )
        return self.index.write(index, wanted)

    def bundle_path(self) -> Column:
        """Return each row's report location: a glob for the date partition of every section, plus the enterprise ID."""
        return F.concat(
            F.lit("reports/*/report_date="), "report_date", F.lit("#ent_id="), "ent_id"
        )

    def read(self, ent_id: int, report_date: str) -> Report:
        """Read a report's three sections, each sorted by `row_no`. All are empty if the report does not exist."""
        key_values = [F.lit(ent_id).cast("bigint"), F.lit(report_date).cast("date")]
        key_df = self.index.spark.range(1).select(*key_values).toDF(*REPORT_KEY)
        sections = (self.summary, self.detail, self.breaks)
        return Report(*(section.read(key_df).orderBy("row_no") for section in sections))

    def compact(self, at_least: int = 2) -> None:
        """Compact each date partition with `at_least` or more versions into one version, dropping superseded data."""
        for table in (self.summary, self.detail, self.breaks, self.index):
            table.compact(at_least=at_least)


def summarize_details(detail: DataFrame) -> DataFrame:
    """Aggregate the detail section into one row of statistics per report."""
    return detail.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("detail_rows"),
        F.count_if("is_outlier").alias("outliers"),
        F.min_by("seq", "row_no").alias("top_seq"),
        F.max_by("seq", "row_no").alias("bottom_seq"),
    )


def index_reports(
    stats_df: DataFrame, summary: DataFrame, breaks: DataFrame
) -> DataFrame:
    """Add the summary and break row counts (each section's maximum `row_no`) to the output of `summarize_details`."""
    for name, section in {"summary_rows": summary, "break_rows": breaks}.items():
        stats_df = stats_df.unionByName(
            section.select(*REPORT_KEY, F.col("row_no").alias(name)), True
        )
    agg_exprs = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in INDEX_SCHEMA.names
        if name not in REPORT_KEY
    ]
    return stats_df.groupBy(*REPORT_KEY).agg(*agg_exprs)


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Backfill reports for every enterprise and date, whether requested or not, and return the store's index."""
    return ReportStore(spark, prepare_output_folder(spark, out_dir, "backfill")).write(
        Tables.read(spark, data_dir, options)
    )


def loose_code_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Write all reports with loose code matching, and return per-report counts of recovered cycles and changed flags.

    A row counts as recovered if its `ent_code` differs from its enterprise's registered code. Only reports with such
    rows are recomputed with strict matching, to find which of their other rows gained or lost the outlier flag.
    """
    store = ReportStore(spark, prepare_output_folder(spark, out_dir, "loose-codes"))
    index = store.write(
        Tables.read(spark, data_dir, replace(options, loose_codes=True))
    )

    strict_tables = Tables.read(spark, data_dir, replace(options, loose_codes=False))
    registered_codes = strict_tables.enterprises.select(
        "ent_id", F.col("ent_code").alias("registered_code")
    )
    detail = lookup_join(store.detail.read(), registered_codes, ["ent_id"])
    is_recovered = F.col("ent_code") != F.col("registered_code")
    detail = detail.select(
        *REPORT_KEY, "seq", "is_outlier", is_recovered.alias("is_new")
    )
    recovered_or_outlier_df = materialize(
        detail.where(F.col("is_new") | F.col("is_outlier"))
    )
    recovered_counts = (
        recovered_or_outlier_df.where("is_new")
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("recovered_rows"))
    )

    row_key = [*REPORT_KEY, "seq"]
    loose_outliers = lookup_join(
        recovered_or_outlier_df.where(~F.col("is_new")),
        recovered_counts,
        REPORT_KEY,
        "semi",
    )
    outlier_keys = loose_outliers.select(*row_key).union(
        find_outliers(strict_tables, recovered_counts).select(*row_key)
    )
    changed_keys = outlier_keys.groupBy(*row_key).count().where(F.col("count") == 1)
    changed_counts = changed_keys.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("flags_changed")
    )
    section_counts = index.select(*REPORT_KEY, *SECTION_COUNTS_SCHEMA.names)
    return (
        section_counts.join(recovered_counts, list(REPORT_KEY), "left")
        .join(changed_counts, list(REPORT_KEY), "left")
        .fillna(0)
    )


def compact_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Drop the superseded versions from a report store, and return its index."""
    store = ReportStore(spark, prepare_output_folder(spark, out_dir, "compaction"))
    store.compact()
    return store.index.read()
