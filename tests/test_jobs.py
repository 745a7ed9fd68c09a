"""Tests for batch job outputs, idempotent reruns and recovery after a failure."""

import csv
import json
from base64 import b64decode
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spindlebook.jobs.cycle_history import cycle_history_load
from spindlebook.jobs.daily_report import (
    ReportService,
    answer_plain_request,
    daily_report_job,
    build_request_message,
    report_outbox,
)
from spindlebook.jobs.dispatch import Dispatcher, dispatch_job, scheduled_report_run
from spindlebook.jobs.late_cycles import refresh_details, report_rerun_after_late_cycles
from spindlebook.jobs.lot_totals import LotTotalsStore
from spindlebook.jobs.reader_export import (
    DETAIL_LABELS,
    detail_reader_export,
    summary_reader_export,
)
from spindlebook.jobs.repairs import cycle_history_repair, lot_summary_rebuild
from spindlebook.jobs.report_export import requested_report_export
from spindlebook.jobs.report_store import (
    ReportStore,
    loose_code_report_run,
    report_backfill,
)
from spindlebook.jobs.validation import cycle_validation
from spindlebook.plans.report.answers import MailConfig
from spindlebook.plans.report.timeliness import find_late_cycles
from spindlebook.sinks.parquet import KeyedTable, VersionedTable
from spindlebook.sources.options import InputOptions
from spindlebook.sources.schemas import SchemaError
from spindlebook.sources.tables import Tables
from tests.support import (
    Interrupted,
    arrow_table,
    assert_tables_equal,
    cycle,
    make_message,
    make_setting,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

DAY = "2024-03-05"
SHOPS = {
    "enterprises": [(1, "acme", "Acme"), (2, "bolt", "Bolt"), (3, "anon", None)],
    "cycles": [
        cycle(1),
        cycle(2, "09:00:00"),
        cycle(3, ent_code="bolt"),
        cycle(4, "2024-03-06 08:00:00"),
    ],
    "lot_summary": [
        {"ent_id": ent_id, "report_date": date(2024, 3, day)}
        for ent_id, day in [(1, 5), (2, 5), (1, 7)]
    ],
    "work_times": [(1, "BRK", 43_200, 46_800), (1, "WRK", 28_800, 64_800)],
    "ref_codes": [
        make_setting("proc_report_recvs", "1", "a@acme.example, b@acme.example"),
        make_setting("proc_report_ver_hist", "1", "v1.0"),
    ],
    # All messages, including the malformed ones, are synthetic test data.
    "report_requests": [
        make_message(1, {"ent_id": "1", "report_date": DAY}),
        make_message(1, {"ent_id": "1", "report_date": DAY}),
        make_message(
            2, {"ent_id": 1, "report_date": DAY, "recv_email_addr": "qa@example.com"}
        ),
        make_message(3, {"ent_id": 2, "report_date": DAY, "recv_email_addr": ""}),
        make_message(4, {"ent_id": 2, "report_date": DAY}),
        make_message(
            5, {"ent_id": 3, "report_date": DAY, "recv_email_addr": "qa@example.com"}
        ),
        make_message(6, {}),
        make_message(7, {"ent_id": 1, "report_date": "2024-03-06"}),
        make_message(8, {"ent_id": 1, "report_date": "2024-03-07"}),
        make_message(9, {"ent_id": 1, "report_date": "0000-00-00"}),
        make_message(10, "{broken"),
        make_message(11, {"ent_id": 1, "report_date": "0001-01-01"}),
        make_message(12, {"ent_id": 1, "report_date": "9999-12-31"}),
    ],
    "dispatch_requests": [
        make_message(21, {"report_date": "0000-00-00"}, "2024-03-05 15:00:00"),
        make_message(22, {"report_date": "0000-00-00"}, "2024-03-05 14:59:59.999"),
        make_message(23, {"report_date": DAY, "only_receive_email": "qa@example.com"}),
        make_message(24, {}),
        make_message(25, "[1]"),
    ],
}


@pytest.fixture
def shops_dir(tmp_path):
    return write_tables(tmp_path / "in", **SHOPS)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_daily_report_job_records_request_outcomes_and_is_idempotent(
    spark, shops_dir, out_dir
):
    service = ReportService(spark, out_dir)
    for _ in range(2):
        outcomes = daily_report_job(spark, shops_dir, out_dir)
        assert collect_tuples(
            outcomes,
            "request_id",
            "status",
            "reason",
            "to_header",
            "detail_rows",
            "break_rows",
        ) == [
            (1, 200, "ok", "a@acme.example, b@acme.example", 2, 1),
            (2, 200, "ok", "qa@example.com", 2, 1),
            (3, 200, "ok", "", 1, 0),
            (4, 204, "no_recipient", None, None, None),
            (5, 204, "unknown_enterprise", None, None, None),
            (6, 204, "unknown_enterprise", None, None, None),
            (7, 204, "no_data", None, None, None),
            (8, 204, "no_data", None, None, None),
            (9, 204, "no_data", None, None, None),
            (10, 400, "bad_request", None, None, None),
            (11, 204, "no_data", None, None, None),
            (12, 204, "no_data", None, None, None),
        ]
        assert collect_tuples(service.outbox.read(), "request_id") == [(1,), (2,), (3,)]
        assert collect_tuples(service.store.detail.read(), "seq") == [(1,), (2,), (3,)]
        assert spark.read.parquet(service.store.detail.path).count() == 3
        assert [section.count() for section in service.store.read(1, DAY)] == [1, 2, 1]


def test_outbox_mail_has_expected_headers_body_and_attachment_name(
    spark, shops_dir, out_dir
):
    mail_config = MailConfig("service@example.com", "Good morning.")
    report_outbox(spark, shops_dir, out_dir, mail_config)
    first, _, empty_recipient_mail = (
        report_outbox(spark, shops_dir, out_dir, mail_config)
        .orderBy("request_id")
        .collect()
    )
    assert (first.sender, first.recipients) == (
        "service@example.com",
        ["a@acme.example", "b@acme.example"],
    )
    assert (first.subject, first.file_name) == (
        f"Acme 일일 가공 리포트 ({DAY})",
        f"{DAY} Acme 일일가공리포트.xlsx",
    )
    assert (
        first.body.startswith("Good morning.")
        and first.file_name in first.body
        and first.body.endswith("v1.0")
    )
    assert empty_recipient_mail.recipients == [""]


def test_plain_request_succeeds_and_preserves_other_stored_reports(
    spark, shops_dir, out_dir
):
    answer_plain_request(spark, shops_dir, {"ent_id": 1, "report_date": DAY}, out_dir)
    request = {
        "ent_id": "2",
        "report_date": date(2024, 3, 5),
        "recv_email_addr": "qa@example.com",
    }
    outcome = answer_plain_request(spark, shops_dir, request, out_dir)
    assert collect_tuples(outcome, "ent_id", "status", "detail_rows") == [(2, 200, 1)]
    assert collect_tuples(
        ReportStore(spark, out_dir).index.read(), "ent_id", "detail_rows"
    ) == [(1, 2), (2, 1)]


def test_missing_table_fails_job_instead_of_reporting_no_data(spark, tmp_path, out_dir):
    for name, rows in SHOPS.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    with pytest.raises(AnalysisException, match="machines.parquet"):
        daily_report_job(spark, str(tmp_path), out_dir)
    assert not ReportService(spark, out_dir).status.exists()


def test_dispatches_are_queued_once_even_if_subscribers_change(
    spark, tmp_path, shops_dir, out_dir
):
    dispatch_job(spark, shops_dir, out_dir)
    updated_ref_codes = [
        *SHOPS["ref_codes"],
        make_setting("proc_report_recvs", "2", "new@bolt.example"),
    ]
    queue = dispatch_job(
        spark,
        write_tables(tmp_path / "later", **SHOPS | {"ref_codes": updated_ref_codes}),
        out_dir,
    )
    assert [
        (request_id, json.loads(b64decode(data)))
        for request_id, data in collect_tuples(queue, "request_id", "data")
    ] == [
        (21, {"ent_id": 1, "report_date": DAY}),
        (22, {"ent_id": 1, "report_date": "2024-03-04"}),
        (23, {"ent_id": 1, "report_date": DAY, "recv_email_addr": "qa@example.com"}),
        (24, {"ent_id": 1, "report_date": None}),
    ]
    statuses = collect_tuples(
        Dispatcher(spark, out_dir).status.read(), "request_id", "status"
    )
    assert statuses == [(21, 200), (22, 200), (23, 200), (24, 200), (25, 400)]


@pytest.mark.parametrize(
    "failing_table", ["dispatch_status", "reports/summary", "request_status"]
)
def test_scheduled_run_resumes_without_duplicate_mail(
    spark, shops_dir, out_dir, monkeypatch, failing_table
):
    table_cls = VersionedTable if failing_table.startswith("reports/") else KeyedTable
    original_write = table_cls.write

    def failing_write(table, *args, **kwargs):
        if table.name == failing_table:
            raise Interrupted
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(table_cls, "write", failing_write)
        scheduled_report_run(spark, shops_dir, out_dir)

    outcomes = collect_tuples(
        scheduled_report_run(spark, shops_dir, out_dir),
        "request_id",
        "messages",
        "reason",
    )
    assert outcomes == [
        (21, 1, "ok"),
        (22, 1, "no_data"),
        (23, 1, "ok"),
        (24, 1, "no_data"),
    ]
    assert ReportService(spark, out_dir).outbox.read().count() == 2


def test_backfill_stores_complete_sections(spark, small_dir, out_dir):
    stored_reports = (
        report_backfill(spark, small_dir, out_dir)
        .select("ent_id", "report_date")
        .toArrow()
    )
    store = ReportStore(spark, out_dir)
    sections = {
        "summary_report": store.summary,
        "detail_report_with_stats": store.detail,
        "break_report": store.breaks,
    }
    for name, section in sections.items():
        reference = run_reference_sql(name, small_dir)
        join_keys = [
            key for key in stored_reports.column_names if key in reference.column_names
        ]
        assert_tables_equal(
            section.read().toArrow(),
            reference.join(stored_reports, join_keys, join_type="inner"),
        )


def test_backfill_rerun_removes_stale_reports(spark, tmp_path, shops_dir, out_dir):
    report_backfill(spark, shops_dir, out_dir)
    updated_tables = SHOPS | {
        "cycles": [cycle(9, "2024-03-07 08:00:00")],
        "work_times": [],
    }
    index = report_backfill(
        spark, write_tables(tmp_path / "later", **updated_tables), out_dir
    )
    assert collect_tuples(index) == [(1, date(2024, 3, 7), 1, 1, 0, 0, 9, 9)]
    assert [
        section.count() for section in ReportStore(spark, out_dir).read(1, DAY)
    ] == [0, 0, 0]


def test_late_cycle_refresh_matches_full_run_and_is_idempotent(
    spark, rough_dir, out_dir
):
    report_rerun_after_late_cycles(spark, rough_dir, out_dir)
    details = ReportStore(spark, out_dir).detail
    tables = Tables.read(spark, rough_dir)
    changes = refresh_details(
        details, tables, tables.cycles.join(find_late_cycles(tables.cycles), "seq")
    ).collect()
    assert changes and all(
        row.rows_before == row.rows_after and row.flags_changed == 0 for row in changes
    )
    assert_tables_equal(
        details.read().toArrow(),
        run_reference_sql("detail_report_with_stats", rough_dir),
    )


def test_history_load_partitions_by_date_and_is_idempotent(spark, rough_dir, out_dir):
    for _ in range(2):
        cycle_history_load(spark, rough_dir, out_dir)
    history_df, undated_df = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name in ("cycle_history", "cycles_without_day")
    )
    assert_tables_equal(
        history_df.drop("report_date").union(undated_df).toArrow(),
        pq.read_table(f"{rough_dir}/cycles.parquet"),
    )
    partition = pq.read_table(f"{out_dir}/cycle_history/report_date=2024-03-02")
    assert {start.date() for start in partition["start_ts"].to_pylist()} == {
        date(2024, 3, 2)
    }


@pytest.mark.parametrize(
    ("lot", "problem"), [(None, "is missing"), (["7"], "is string")]
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, tmp_path, out_dir, lot, problem
):
    cycles = arrow_table("cycles", [cycle(1)]).drop_columns("lot")
    pq.write_table(
        cycles.append_column("lot", pa.array(lot)) if lot else cycles,
        tmp_path / "cycles.parquet",
    )
    with pytest.raises(SchemaError, match=f"lot should be bigint but {problem}"):
        cycle_history_load(spark, str(tmp_path), out_dir)


def test_union_of_clean_and_quarantined_cycles_equals_input(spark, rough_dir, out_dir):
    cycle_validation(spark, rough_dir, out_dir)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name in ("clean_cycles", "quarantined_cycles")
    )
    assert_tables_equal(
        clean_df.union(quarantined_df.drop("broken_rules")).toArrow(),
        pq.read_table(f"{rough_dir}/cycles.parquet"),
    )


def test_lot_totals_deduplicate_repeated_and_overlapping_batches(
    spark, rough_dir, out_dir
):
    cycles = Tables.read(spark, rough_dir).cycles
    totals = LotTotalsStore(spark, out_dir)
    for batch_filter in (
        "seq < 100",
        "seq < 100",
        "seq BETWEEN 0 AND 2000",
        "seq > 2000",
        "seq < 100",
    ):
        totals.merge(cycles.where(batch_filter))
    assert_tables_equal(
        totals.read().toArrow(), run_reference_sql("lot_totals_upsert", rough_dir)
    )


def test_lot_totals_merge_out_of_order_batches(spark, tmp_path, out_dir):
    cycles = Tables.read(
        spark, write_tables(tmp_path / "in", cycles=[cycle(seq) for seq in range(10)])
    ).cycles
    totals = LotTotalsStore(spark, out_dir)
    for batch_filter in ("seq >= 5", "seq < 5", "seq BETWEEN 3 AND 7"):
        totals.merge(cycles.where(batch_filter))
    assert collect_tuples(totals.read(), "n_cycles", "last_seq") == [(10, 9)]


def test_identical_plain_requests_share_one_id_per_day(spark):
    timestamps = [
        datetime(2024, 3, 6, 0),
        datetime(2024, 3, 6, 23),
        datetime(2024, 3, 7, 0),
    ]
    first_id, same_day_id, next_day_id = (
        build_request_message(spark, {"ent_id": 1}, ts).first().request_id
        for ts in timestamps
    )
    assert first_id == same_day_id != next_day_id


def test_requested_exports_match_reference_and_are_partitioned_by_report(
    spark, rough_dir
):
    lines = requested_report_export(spark, rough_dir).toArrow()
    expected = run_reference_sql("requested_report_lines", rough_dir)
    content = lines.drop_columns("bundle_path")
    assert_tables_equal(content, expected.select(content.column_names))
    report_paths = (
        lines.group_by(["ent_id", "report_date", "bundle_path"])
        .aggregate([])
        .to_pylist()
    )
    partition_template = "/report_date={report_date}/ent_id={ent_id}"
    assert all(
        row["bundle_path"].endswith(partition_template.format(**row))
        for row in report_paths
    )


def test_section_export_can_be_filtered_to_one_report(spark, shops_dir):
    exported = detail_reader_export(
        spark, shops_dir, ent_id=1, report_date=date(2024, 3, 5)
    )
    assert collect_tuples(exported, "ent_id", "row_no") == [(1, 1), (1, 2)]


def test_loose_matching_equals_strict_matching_on_normalized_codes(
    spark, rough_dir, tmp_path
):
    tables = {
        path.stem: pq.read_table(path).to_pylist()
        for path in Path(rough_dir).glob("*.parquet")
    }
    for row in tables["cycles"] + tables["enterprises"]:
        row["ent_code"] = row["ent_code"] and row["ent_code"].rstrip(" ").lower()
    normalized_dir = write_tables(tmp_path, **tables)
    strict, loose = (
        run_reference_sql("detail_report_with_stats", data_dir).to_pandas()
        for data_dir in (rough_dir, normalized_dir)
    )
    merged = loose.merge(
        strict, "left", ["ent_id", "report_date", "seq"], suffixes=("", "_before")
    )
    merged["recovered_rows"] = merged.is_outlier_before.isna()
    merged["flags_changed"] = ~merged.recovered_rows & (
        merged.is_outlier != merged.is_outlier_before
    )
    changes = merged.groupby(["ent_id", "report_date"], as_index=False)[
        ["recovered_rows", "flags_changed"]
    ].sum()
    row_counts = run_reference_sql("report_backfill", normalized_dir).drop_columns(
        ["top_seq", "bottom_seq"]
    )
    expected = row_counts.to_pandas().merge(changes)
    assert expected.recovered_rows.sum() > 0
    assert_tables_equal(
        loose_code_report_run(spark, rough_dir).toArrow(),
        pa.Table.from_pandas(expected),
    )


def test_reports_read_repaired_tables_from_overlays(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        cycles=[cycle(1), cycle(2, "09:00", ent_code=None), cycle(3, "10:00")],
    )
    repaired_dir = str(tmp_path / "mended")
    rebuilt_dir = str(tmp_path / "completed")
    for _ in range(2):
        cycle_history_repair(spark, data_dir, repaired_dir)
        lot_summary_rebuild(
            spark, data_dir, rebuilt_dir, InputOptions(overlays=[repaired_dir])
        )
    assert collect_tuples(
        spark.read.parquet(f"{rebuilt_dir}/lot_summary.parquet"),
        "parts_made",
        "is_derived",
    ) == [(3, True)]
    index = report_backfill(
        spark, data_dir, options=InputOptions(overlays=[repaired_dir, rebuilt_dir])
    )
    assert collect_tuples(index, "summary_rows", "detail_rows") == [(1, 3)]
    with pytest.raises(ValueError, match="is read by this job"):
        cycle_history_repair(spark, repaired_dir, f"file:{repaired_dir}/")


def test_summary_export_uses_display_labels_as_headers(spark, rough_dir, out_dir):
    summary_reader_export(spark, rough_dir, out_dir)
    labels = spark.read.csv(f"{out_dir}/summary_csv", header=True).columns
    assert labels[2:8] == [
        "report_date",
        "집계 대상 업체",
        "machine_no",
        "machine_name",
        "program",
        "가공개수",
    ]
    assert (len(labels), labels[-1]) == (23, "실 Cycle Time")


def test_detail_export_writes_standard_csv_with_headers_and_sorted_rows(
    spark, rough_dir, out_dir
):
    exported = detail_reader_export(spark, rough_dir, out_dir)
    sort_keys = []
    for path in sorted(Path(out_dir, "detail_csv").glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["ent_id", "row_no", *DETAIL_LABELS.values()]
        sort_keys += [
            (day, int(ent_id), int(row_no)) for ent_id, row_no, day, *_ in rows
        ]
    assert len(sort_keys) == exported.count() and sort_keys == sorted(sort_keys)
