"""Tests that a new request or cycle reads and writes only the affected data and leaves other files unchanged."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spindlebook.jobs.daily_report import (
    ReportService,
    answer_plain_request,
    daily_report_job,
)
from spindlebook.jobs.report_export import SECTION_LABELS, requested_report_export
from spindlebook.jobs.report_store import ReportStore, compact_reports
from spindlebook.plans.report.outliers import build_detail_section
from spindlebook.sinks.parquet import BatchLog
from spindlebook.sources.tables import Tables
from spindlebook.streaming import cycles, machines, request_health
from tests.support import (
    arrow_table,
    parse_ts,
    configured,
    cycle,
    frame,
    make_message,
    physical_plan,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import DAY, SHOPS
from tests.test_streaming import StreamInputFolder


def list_data_files(directory):
    """Return the table data files under an output directory. Spark never reuses a file name."""
    return {
        path
        for path in Path(directory).rglob("part-*")
        if not {"_staging", "_checkpoints"} & set(path.parts)
    }


def count_file_rows(files):
    return sum(pq.read_metadata(path).num_rows for path in files)


def count_scanned_rows(df, table):
    """Execute `df` and return the number of rows output by its Parquet scans of `table`."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    table_scans = [
        scan
        for scan in scans
        if "parquet" in scan.nodeName() and table in scan.relation().inputFiles()[0]
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def test_non_adjacent_reports_push_down_enterprise_code_and_per_day_filters(
    spark, small_dir
):
    tables = Tables.read(spark, small_dir)
    ent_id, code, _ = tables.enterprises.dropna().first()
    report_keys_df = frame(
        spark,
        "ent_id bigint, report_date date",
        [(ent_id, date(2024, 2, 20)), (ent_id, date(2024, 3, 15))],
    )
    filtered_tables = tables.for_reports(report_keys_df)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(build_detail_section(filtered_tables, report_keys_df))
    (pushed_filters,) = [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "cycles.parquet" in line
    ]
    bounds = [
        "LessThan(start_ts,2024-02-21T00:00)",
        "GreaterThanOrEqual(start_ts,2024-03-15T00:00)",
    ]
    assert all(
        predicate in pushed_filters
        for predicate in [f"EqualTo(ent_code,{code})", *bounds]
    )


def test_request_appends_only_its_own_rows_to_populated_store(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    break_overrides = {
        "work_times": [(ent_id, "BRK", 43_200, 46_800) for ent_id in (1, 2)]
    }
    daily_report_job(
        spark, write_tables(tmp_path / "in", **SHOPS | break_overrides), out_dir
    )
    files_before = list_data_files(out_dir)
    updated_dir = write_tables(
        tmp_path / "later", **SHOPS | {"cycles": [cycle(1)], "work_times": []}
    )
    answer_plain_request(spark, updated_dir, {"ent_id": 1, "report_date": DAY}, out_dir)

    assert files_before < list_data_files(out_dir)
    added_ids = [
        pq.ParquetFile(path).read(["ent_id"])[0].to_pylist()
        for path in list_data_files(out_dir) - files_before
    ]
    assert {ent_id for ent_ids in added_ids for ent_id in ent_ids} == {1}
    bundle_paths = {
        path
        for (path,) in collect_tuples(
            ReportService(spark, out_dir).outbox.read(), "bundle_path"
        )
    }
    assert bundle_paths == {
        f"reports/*/report_date={DAY}#ent_id={ent_id}" for ent_id in (1, 2)
    }

    assert [
        section.count() for section in ReportStore(spark, out_dir).read(1, DAY)
    ] == [1, 1, 0]
    assert collect_tuples(
        compact_reports(spark, out_dir), "ent_id", "detail_rows", "break_rows"
    ) == [(1, 1, 0), (2, 1, 1)]
    assert [
        count_file_rows(list_data_files(f"{out_dir}/reports/{name}"))
        for name in ("detail", "breaks")
    ] == [2, 1]


def test_single_report_export_overwrites_only_its_own_csv(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", **SHOPS)
    for _ in range(2):
        export_df = requested_report_export(spark, data_dir, out_dir)
        assert (
            collect_tuples(export_df, "ent_id", "messages")
            == [(1, 2)] * 4 + [(2, 1)] * 2
        )
    other_files = {
        path for path in list_data_files(out_dir) if "ent_id=1" not in path.parts
    }

    updated_dir = write_tables(tmp_path / "later", **SHOPS | {"work_times": []})
    export_df = requested_report_export(
        spark, updated_dir, out_dir, ent_id=1, report_date=date.fromisoformat(DAY)
    )
    assert other_files < list_data_files(out_dir)
    (csv_path,) = list_data_files(Path(out_dir, export_df.first().bundle_path))
    csv_rows = list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines()))
    assert [row[0] for row in csv_rows] == [
        "section",
        "summary",
        "section",
        "detail",
        "detail",
        "section",
    ]
    assert [label for label in csv_rows[2][1:] if label] == list(
        SECTION_LABELS["detail"].values()
    )


@pytest.mark.parametrize(
    ("stream", "log"),
    [
        (cycles.stream_cycle_dedup, "distinct_cycles"),
        (cycles.stream_setup_outliers, "arrived_cycles"),
        (cycles.stream_hourly_output, "machine_hours"),
        (machines.stream_machine_sessions, "machine_sessions"),
        (request_health.stream_request_health, "deliveries"),
    ],
)
def test_single_row_increment_scans_few_pages_and_does_not_rewrite_log(
    spark, tmp_path, monkeypatch, stream, log
):
    def make_event(seq):
        event_ts = parse_ts("00:30") + timedelta(hours=seq % 24)
        shop = seq // 24 % 100
        if log == "deliveries":
            return make_message(seq, {}, str(event_ts))
        return cycle(seq, event_ts, ent_code=f"shop{shop}", mkey=shop)

    table = "report_requests" if log == "deliveries" else "cycles"
    shops = {
        "enterprises": [(n, f"shop{n}", "Shop") for n in range(100)],
        "machines": [(n, "1") for n in range(100)],
    }
    source = StreamInputFolder(
        write_tables(tmp_path / "static", **shops), tmp_path, table
    )
    source.receive(arrow_table(table, [make_event(seq) for seq in range(2400)]))
    with configured(spark, {"parquet.page.row.count.limit": "100"}):
        stream(spark, source.data_dir, source.out_dir)
    files_before = list_data_files(source.out_dir)
    scanned_counts = []
    original_read = BatchLog.read

    def spy_read(batch_log, scope=None, before_batch=None):
        df = original_read(batch_log, scope, before_batch)
        if scope is not None:
            scanned_counts.append(count_scanned_rows(df, f"/{log}/"))
        return df

    monkeypatch.setattr(BatchLog, "read", spy_read)
    source.receive(arrow_table(table, [make_event(3612)]))
    stream(spark, source.data_dir, source.out_dir)
    # Request windows need the largest scan: three hours at 100 rows per hour, plus the new row.
    assert 0 < sum(scanned_counts) <= 3 * 100 + 1
    assert count_file_rows(list_data_files(source.out_dir) - files_before) <= (
        100 if log == "deliveries" else 25
    )
    assert all(
        "request_health" in path.parts
        for path in files_before - list_data_files(source.out_dir)
    )


def test_status_upsert_rewrites_one_bucket_and_rejects_bucket_count_change(
    spark, tmp_path
):
    source = StreamInputFolder(write_tables(tmp_path / "static"), tmp_path, "cycles")
    source.receive(
        arrow_table("cycles", [cycle(mkey, mkey=mkey) for mkey in range(1, 10)])
    )
    machines.stream_machine_status(spark, source.data_dir, source.out_dir, buckets=1000)
    files_before = list_data_files(source.out_dir)
    source.receive(arrow_table("cycles", [cycle(10, "09:00")]))
    assert (
        machines.stream_machine_status(spark, source.data_dir, source.out_dir).count()
        == len(files_before)
        == 9
    )
    assert len(files_before - list_data_files(source.out_dir)) == 1
    with pytest.raises(ValueError, match="has 1000 buckets"):
        machines.stream_machine_status(
            spark, source.data_dir, source.out_dir, buckets=8
        )
