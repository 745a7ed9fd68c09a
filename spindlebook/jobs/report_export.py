"""Deliver requested reports in their display format: one CSV folder per report, and emails that reference it.

A report's sheet contains its three sections in sequence, each with a header row. The first cell of each data row
holds the section name.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.durations import clock_text
from spindlebook.functions.numbers import integer_divide
from spindlebook.jobs.daily_report import ReportService, build_request_message
from spindlebook.jobs.reader_export import (
    DETAIL_LABELS,
    LINES_PER_FILE,
    SUMMARY_LABELS,
    partition_for_export,
    with_formatted_durations,
)
from spindlebook.jobs.report_store import summarize_details, index_reports
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.pruning import MAX_IN_LIST_KEYS, distinct_texts
from spindlebook.plans.report.answers import DEFAULT_MAIL_CONFIG, MailConfig
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.detail import CYCLE_DETAIL_SCHEMA
from spindlebook.plans.report.outliers import build_formatted_detail
from spindlebook.plans.report.sections import (
    build_summary_and_break_sections,
    list_summarised_days,
)
from spindlebook.sinks.csv import csv_field, csv_line, read_csv, write_csv
from spindlebook.sinks.messages import MESSAGE_KEY, with_publish_date
from spindlebook.sinks.sheets import SHEET_FILE, list_sheets, read_sheets, write_sheets
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    LOT_SUMMARY_SCHEMA,
    TEXT,
    columns,
)
from spindlebook.sources.tables import Tables
from spindlebook.storage import exists, materialize, mounted_path, prepare_output_folder

# Column labels for each section, in output order: traceability columns, user-facing columns, then formatting flags.
TRACE_LABELS = {"ent_id": "ent_id", "row_no": "row_no"}
STRIPE_LABELS = {"is_striped": "is_striped"}
BREAK_TIME_LABELS = {"break_start": "start_time", "break_end": "end_time"}
SECTION_LABELS = {
    "summary": TRACE_LABELS | SUMMARY_LABELS | STRIPE_LABELS,
    "detail": TRACE_LABELS
    | DETAIL_LABELS
    | STRIPE_LABELS
    | {"is_lot_shaded": "is_lot_shaded", "is_outlier": "is_outlier"},
    "breaks": TRACE_LABELS
    | {"report_date": "report_date", "ent_name": "ent_name"}
    | BREAK_TIME_LABELS
    | STRIPE_LABELS,
}
ROW_COUNT_COLUMNS = ("summary_rows", "detail_rows", "break_rows")
LINE_ORDER = ("section_no", "row_no")
CELL_COLUMNS = [
    f"cell_{position}" for position in range(1 + max(map(len, SECTION_LABELS.values())))
]
FLAGS_SCHEMA = columns(is_striped=BOOLEAN, is_lot_shaded=BOOLEAN, is_outlier=BOOLEAN)
# Unlisted columns are strings, as is the machine number in both the summary and detail sections.
COLUMN_TYPES = {
    field.name: field.dataType
    for field in columns(
        CYCLE_DETAIL_SCHEMA, LOT_SUMMARY_SCHEMA, FLAGS_SCHEMA, row_no=BIGINT
    )
}


class ReportExports:
    """Reads and writes the exported reports in an output folder. Writing a report overwrites only its own subfolder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.path = f"{out_dir}/exports"
        self.mount = mounted_path(spark, out_dir)

    def write(self, tables: Tables, wanted: DataFrame) -> DataFrame:
        """Export the `wanted` reports that exist, and return one row per report with its section row counts."""
        tables = tables.for_reports(wanted)
        tables.count_rows("cycles", "lot_summary", "work_times")
        detail = with_formatted_durations(
            build_formatted_detail(tables, list_summarised_days(tables, wanted))
        )
        detail = materialize(detail.select("seq", *SECTION_LABELS["detail"]))
        reports = materialize(summarize_details(detail))
        summary, breaks = map(
            materialize, build_summary_and_break_sections(tables, reports)
        )
        breaks = breaks.withColumns(
            {
                f"break_{bound}": clock_text(F.col(f"{bound}_sod"))
                for bound in ("start", "end")
            }
        )

        sections = zip(SECTION_LABELS, (summary, detail, breaks), strict=True)
        lines = reduce(
            DataFrame.union,
            [_build_csv_lines(name, df, reports) for name, df in sections],
        )
        index = materialize(index_reports(reports, summary, breaks))
        self._write_sheets(lines, index)
        return index

    def bundle_path(self) -> Column:
        """Return the report folder for each row's enterprise and date. Very large sections span multiple files."""
        return F.concat(
            F.lit("exports/report_date="), "report_date", F.lit("/ent_id="), "ent_id"
        )

    def read(self, bundles: DataFrame) -> DataFrame:
        """Read the data rows at each `bundle_path` in `bundles`, with their `section` and typed columns."""
        if self.mount is None:
            sheets = self._read_from_store(bundles)
        else:
            sheets = read_sheets(bundles, self.mount, "bundle_path", CELL_COLUMNS)
        column_names = dict.fromkeys(
            name for labels in SECTION_LABELS.values() for name in labels
        )
        return sheets.where(F.col(CELL_COLUMNS[0]).isin(*SECTION_LABELS)).select(
            *bundles.columns,
            F.col(CELL_COLUMNS[0]).alias("section"),
            *[
                _get_cell_column(name).cast(COLUMN_TYPES.get(name, TEXT)).alias(name)
                for name in column_names
            ],
        )

    def _write_sheets(self, lines: DataFrame, index: DataFrame) -> None:
        """Write single-file sheets directly from tasks on a mounted file system; use Spark's writer otherwise."""
        if self.mount is None:
            self._write_pages(lines, index)
            return
        paged_reports = self._paged_reports(index)
        if not paged_reports.isEmpty():
            self._write_pages(
                lookup_join(lines, paged_reports, REPORT_KEY, "semi"), paged_reports
            )
            lines = lookup_join(lines, paged_reports, REPORT_KEY, "anti")
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            _count_lines(index) // LINES_PER_FILE,
        )
        sheets = lines.repartition(num_partitions, *REPORT_KEY).sortWithinPartitions(
            *REPORT_KEY, *LINE_ORDER
        )
        write_sheets(
            sheets.select(self.bundle_path().alias("bundle_path"), "line"), self.mount
        )

    def _paged_reports(self, index: DataFrame) -> DataFrame:
        """Return reports that need a full folder overwrite: they span multiple files, or did in an earlier run."""
        is_large = F.greatest(*ROW_COUNT_COLUMNS) >= LINES_PER_FILE
        if not exists(self.spark, self.path):
            return index.where(is_large)
        small_reports = index.where(~is_large).withColumn(
            "bundle_path", self.bundle_path()
        )
        files = list_sheets(small_reports, self.mount, "bundle_path", missing_ok=True)
        previously_paged = (
            files.where(F.col("file_name") != SHEET_FILE)
            .select(*index.columns)
            .distinct()
        )
        return materialize(index.where(is_large).union(previously_paged))

    def _write_pages(self, lines: DataFrame, index: DataFrame) -> None:
        partition_cols = ["report_date", "ent_id"]
        pages = lines.withColumn(
            "page", integer_divide(F.col("row_no"), LINES_PER_FILE)
        )
        sheets = partition_for_export(
            pages, _count_lines(index), [*partition_cols, "page"], then=LINE_ORDER
        )
        cells = [
            F.get("cells", position).alias(name)
            for position, name in enumerate(CELL_COLUMNS)
        ]
        write_csv(
            sheets.select(*partition_cols, *cells),
            self.path,
            partition_cols,
            header=False,
        )

    def _read_from_store(self, bundles: DataFrame) -> DataFrame:
        bundle_paths = distinct_texts(bundles, "bundle_path", MAX_IN_LIST_KEYS)
        paths = (
            [self.path]
            if bundle_paths is None
            else [f"{self.out_dir}/{bundle}" for bundle in bundle_paths]
        )
        sheets = read_csv(
            self.spark,
            paths,
            columns(**dict.fromkeys(CELL_COLUMNS, TEXT)),
            header=False,
        )
        folder = F.regexp_extract(
            "_metadata.file_path", "/(exports/report_date=[^/]*/ent_id=[^/]*)/[^/]*$", 1
        )
        return lookup_join(
            sheets.select(folder.alias("bundle_path"), *CELL_COLUMNS),
            bundles,
            ["bundle_path"],
        )


def _build_csv_lines(section: str, df: DataFrame, reports: DataFrame) -> DataFrame:
    """Serialise a section's rows as both a `cells` array and a CSV `line`, adding a header as row 0 for each report."""
    labels = SECTION_LABELS[section]
    section_no = F.lit(list(SECTION_LABELS).index(section)).alias("section_no")
    cells = F.array(
        F.lit(section), *[F.col(name).cast("string") for name in labels]
    ).alias("cells")
    fields = [
        csv_field(F.col(name)) if df.schema[name].dataType == TEXT else F.col(name)
        for name in labels
    ]
    line = csv_line([F.lit(section), *fields], len(CELL_COLUMNS)).alias("line")
    header = ["section", *labels.values()]
    header_line = csv_line(
        [csv_field(F.lit(label)) for label in header], len(CELL_COLUMNS)
    )
    headers_df = reports.select(
        *REPORT_KEY, section_no, F.lit(0), F.lit(header), header_line
    )
    return df.select(*REPORT_KEY, section_no, "row_no", cells, line).union(headers_df)


def _count_lines(index: DataFrame) -> int:
    return (
        index.agg(
            F.sum(sum(map(F.col, ROW_COUNT_COLUMNS)) + len(SECTION_LABELS))
        ).first()[0]
        or 0
    )


def _get_cell_column(name: str) -> Column:
    positions = {
        section: 1 + list(labels).index(name)
        for section, labels in SECTION_LABELS.items()
        if name in labels
    }
    return F.coalesce(
        *[
            F.when(F.col(CELL_COLUMNS[0]) == section, F.col(CELL_COLUMNS[position]))
            for section, position in positions.items()
        ]
    )


def requested_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    options: InputOptions = STRICT_OPTIONS,
    ent_id: int | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Export each requested report once, queue emails in the outbox, and return the exported rows they reference.

    If `ent_id` and `report_date` are given, export only that report and address it to its registered recipients.
    """
    if (ent_id is None) != (report_date is None):
        raise ValueError("Give both an enterprise and a day, or neither.")
    tables = Tables.read(spark, data_dir, options).narrowed(ent_id, report_date)
    request_fields = {"ent_id": ent_id, "report_date": report_date}
    requests = (
        tables.report_requests
        if ent_id is None
        else build_request_message(spark, request_fields)
    )
    out_dir = prepare_output_folder(spark, out_dir, "report-export")
    exports = ReportExports(spark, out_dir)
    service = ReportService(spark, out_dir, letterhead, exports)
    service.answer(requests, tables)

    emails = service.outbox.read(
        with_publish_date(requests).select(*MESSAGE_KEY).distinct()
    )
    lines = exports.read(
        materialize(emails.groupBy("bundle_path").agg(F.count("*").alias("messages")))
    )
    leading_cols = [
        *REPORT_KEY,
        "section",
        "row_no",
        "messages",
        "bundle_path",
        *FLAGS_SCHEMA.names,
    ]
    return lines.select(
        *leading_cols, *[name for name in lines.columns if name not in leading_cols]
    )
