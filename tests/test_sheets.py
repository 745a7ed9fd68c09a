"""Test that report exports avoid per-report driver work, round-trip strings and fully overwrite old output."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spindlebook.jobs import report_export
from spindlebook.jobs.report_export import requested_report_export
from spindlebook.sinks.sheets import SHEET_FILE, read_sheets
from tests.support import (
    assert_tables_equal,
    configured,
    cycle,
    frame,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import DAY, SHOPS

# Synthetic strings covering CSV parsing edge cases.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "NULL",
    "가공",
    "long" * 500 + "\0",
]


def test_executor_sheet_io_matches_spark_csv_io(spark, tmp_path, monkeypatch):
    cycles = [cycle(seq, program=text) for seq, text in enumerate(TEXTS)]
    data_dir = write_tables(tmp_path / "in", **SHOPS | {"cycles": cycles})
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        lines = requested_report_export(spark, data_dir, str(tmp_path / "by tasks"))
    assert collect_tuples(
        lines.where("section = 'detail'"), "row_no", "program"
    ) == list(enumerate(TEXTS, start=1))
    assert not [path for path in lines.inputFiles() if "/exports/" in path]
    (executor_csv,) = [
        path for path in (tmp_path / "by tasks/exports").rglob("*") if path.is_file()
    ]

    monkeypatch.setattr(report_export, "mounted_path", lambda spark, location: None)
    assert_tables_equal(
        requested_report_export(spark, data_dir, str(tmp_path / "store")).toArrow(),
        lines.toArrow(),
    )
    (spark_csv,) = (tmp_path / "store/exports").rglob("part-*.csv")
    assert spark_csv.read_bytes() == executor_csv.read_bytes()


def test_reexport_leaves_no_stale_rows_when_file_count_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_export, "LINES_PER_FILE", 4)
    for run, row_count in enumerate((2, 9, 1)):
        cycles = [cycle(seq) for seq in range(100, 100 + row_count)]
        cycles += [row for row in SHOPS["cycles"] if row["ent_code"] != "acme"]
        data_dir = write_tables(tmp_path / f"in{run}", **SHOPS | {"cycles": cycles})
        detail = requested_report_export(spark, data_dir, str(tmp_path / "out")).where(
            "section = 'detail'"
        )
        assert collect_tuples(detail, "ent_id", "row_no") == [
            *((1, i + 1) for i in range(row_count)),
            (2, 1),
        ]
        assert Path(
            tmp_path, f"out/exports/report_date={DAY}/ent_id=2", SHEET_FILE
        ).exists()


def test_read_sheets_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_sheets(
            frame(spark, "folder string", [("absent",)]),
            str(tmp_path),
            "folder",
            ["cell"],
        ).collect()
