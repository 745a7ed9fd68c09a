"""Tests for the command-line interface."""

import pytest

from spindlebook.catalog import JOBS, QUERIES, STREAMS
from spindlebook.cli import main
from spindlebook.jobs.daily_report import ReportService
from tests.support import (
    assert_tables_equal,
    cycle,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*QUERIES, *JOBS, *STREAMS, "extract"])


def test_query_command_prints_and_writes_results(spark, small_dir, tmp_path, capsys):
    out_dir = str(tmp_path / "subscribers")
    main(["subscriber_list", "--data", small_dir, "--out", out_dir, "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert_tables_equal(
        spark.read.parquet(out_dir).toArrow(),
        run_reference_sql("subscriber_list", small_dir),
    )


def test_report_command_queues_one_report_for_given_recipient(
    spark, rough_dir, tmp_path
):
    args = [
        "--ent-id",
        "1",
        "--date",
        "2024-03-02",
        "--to",
        "qa@example.com",
        "--sender",
        "service@example.com",
    ]
    main(["report", "--data", rough_dir, "--out", str(tmp_path), *args])
    outbox_df = ReportService(spark, str(tmp_path)).outbox.read()
    assert collect_tuples(outbox_df, "ent_id", "sender", "to_header") == [
        (1, "service@example.com", "qa@example.com")
    ]


def test_input_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", cycles=[cycle(1, "23:59:59.5", ent_code="ACME ")]
    )
    options = [
        "--loose-codes",
        "--whole-days",
        "--default-k",
        "3",
        "--ent-id",
        "1",
        "--date",
        "2024-03-05",
    ]
    main(
        [
            "detail_reader_export",
            "--data",
            data_dir,
            "--out",
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert (
        spark.read.csv(str(tmp_path / "out" / "detail_csv"), header=True).count() == 1
    )


def test_stream_command_processes_available_data_and_stops(
    spark, small_dir, tmp_path, capsys
):
    main(
        [
            "stream_machine_status",
            "--data",
            small_dir,
            "--out",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "n_cycles" in capsys.readouterr().out
    assert spark.streams.active == []
