"""One small edge-case test per analysis, with expected rows calculated by hand."""

import math
from datetime import date, timedelta

import pytest

from spindlebook.catalog import JOBS, QUERIES, STREAMS
from tests.support import (
    parse_ts,
    cycle,
    make_message,
    make_setting,
    collect_tuples,
    write_tables,
)

DAY = date(2024, 3, 5)
# The day's first cycle followed by ten setups, the last two of which exceed the 10-second outlier fence.
TWO_SLOW_SETUPS = [9000, *[10] * 8, 50, 70]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: {**QUERIES, **JOBS, **STREAMS}[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_setup_cycles(setup_seconds, first_seq=1, day=5, **overrides):
    """Build one cycle per setup time, ten minutes apart from 08:00 on the given day in March 2024."""
    start_times = (
        parse_ts(f"2024-03-{day:02} 08:00") + timedelta(minutes=10 * step)
        for step in range(len(setup_seconds))
    )
    indexed_setups = enumerate(zip(start_times, setup_seconds, strict=True), first_seq)
    return [
        cycle(seq, start, idle_ms=idle_s and idle_s * 1000, **overrides)
        for seq, (start, idle_s) in indexed_setups
    ]


def make_lot_summary_row(ent_id=1, day=5, **overrides):
    return {"ent_id": ent_id, "report_date": date(2024, 3, day), **overrides}


def recipients(key, addresses, name=None):
    """Build a report recipients setting. All addresses and messages in this module are synthetic."""
    return make_setting("proc_report_recvs", key, addresses, name=name)


def test_report_request_numbers_are_parsed_from_literal_text(run):
    payloads = [
        '{"ent_id":1e2}',
        '{"ent_id":7e-1}',
        '{"ent_id":7.99999999999999999}',
        '{"recv_email_addr":1.50}',
        "7",
    ]
    requests = [
        make_message(request_id, payload, "15:00:00.0709")
        for request_id, payload in enumerate(payloads)
    ]
    decoded_df = run("decoded_report_requests", report_requests=requests)
    expected = [(0, True, 1, None), (1, True, 7, None), (2, True, 7, None)]
    expected += [(3, True, None, "1.50"), (4, False, None, None)]
    assert (
        collect_tuples(decoded_df, "request_id", "valid", "ent_id", "recv_email_addr")
        == expected
    )
    assert decoded_df.first().published_local == "2024-03-06 00:00:00.070"


def test_dispatch_request_numbers_preserve_literal_text(run):
    requests = [make_message(1, '{"report_date":2024.10,"only_receive_email":1e2}')]
    decoded_df = run("decoded_dispatch_requests", dispatch_requests=requests)
    assert collect_tuples(decoded_df, "report_date", "only_receive_email") == [
        ("2024.10", "1e2")
    ]


def test_settings_use_minimum_value_and_preserve_empty_strings(run):
    ref_codes = [
        recipients("1", "b@x"),
        recipients(" 01-old", ""),
        recipients("test", "zero@x"),
        recipients("2", None),
    ]
    ref_codes += [
        make_setting("proc_report_const", "1", number=k) for k in (-math.inf, 3.0, 2.0)
    ]
    ref_codes.append(make_setting("proc_report_ver_hist", "01", "under another key"))
    result_df = run(
        "enterprise_settings",
        enterprises=[(0, "a", None), (1, "b", "B"), (2, "c", "C")],
        ref_codes=ref_codes,
    )
    assert collect_tuples(result_df) == [
        (0, None, "zero@x", "", 2.0),
        (1, "B", "", "", 2.0),
        (2, "C", None, "", 2.0),
    ]


def test_addresses_are_split_only_on_comma_space_delimiter(run):
    addresses_df = run(
        "recipient_addresses",
        ref_codes=[recipients("1", "a@x,  A@X, b@x,c@x, "), recipients("2", None)],
    )
    assert collect_tuples(addresses_df.drop("ent_name")) == [
        (1, 1, "a@x", True, False),
        (1, 2, " A@X", False, True),
        (1, 3, "b@x,c@x", False, False),
        (1, 4, "", False, False),
        (2, None, None, False, False),
    ]


def test_registered_recipients_sort_numerically_and_include_null_lists(run):
    recipients_df = run(
        "registered_recipients",
        ref_codes=[recipients("10", "a@x", "Ten"), recipients("9", None, "Nine")],
    )
    assert collect_tuples(recipients_df) == [
        (1, 9, "Nine", None),
        (2, 10, "Ten", "a@x"),
    ]


def test_summary_sorts_machine_numbers_lexicographically_with_nulls_first(run):
    machines = [("2", "a"), ("10", "a"), ("10", "B"), (None, "z"), ("10", "B")]
    summary_rows = [
        make_lot_summary_row(machine_no=number, machine_name=name)
        for number, name in machines
    ]
    summary_df = run(
        "summary_report", lot_summary=[*summary_rows, make_lot_summary_row(ent_id=None)]
    )
    expected = [
        (1, None, "z"),
        (2, "10", "B"),
        (3, "10", "B"),
        (4, "10", "a"),
        (5, "2", "a"),
    ]
    assert (
        collect_tuples(summary_df, "row_no", "machine_no", "machine_name") == expected
    )


@pytest.mark.parametrize(
    ("name", "columns", "bounds"),
    [
        (
            "break_report",
            ("start_sod", "end_sod"),
            [(None, 60), (86_399, 61), (86_399, 86_400)],
        ),
        (
            "break_reader_export",
            ("start_time", "end_time"),
            [(None, "00:01:00"), ("23:59:59", "00:01:01"), ("23:59:59", "24:00:00")],
        ),
    ],
)
def test_breaks_are_sorted_by_start_and_end(run, name, columns, bounds):
    work_times = [
        (1, "BRK", 86_399, 86_400),
        (1, "BRK", 86_399, 61),
        (1, "brk", 0, 1),
        (1, "BRK", None, 60),
    ]
    actual = collect_tuples(run(name, work_times=work_times), "row_no", *columns)
    assert actual == [(row_no, *interval) for row_no, interval in enumerate(bounds, 1)]


def test_redirected_only_report_is_undelivered(run):
    payload = {"ent_id": 1, "report_date": "2024-03-05"}
    undelivered_df = run(
        "undelivered_reports",
        cycles=[cycle(day, f"2024-03-0{day} 08:00") for day in (5, 6, 7)],
        lot_summary=[make_lot_summary_row(day=day) for day in (5, 6, 7)],
        ref_codes=[recipients("1", "a@x")],
        report_requests=[make_message(1, payload | {"recv_email_addr": "a@x"})] * 2,
        dispatch_requests=[
            make_message(2, payload | {"only_receive_email": ""}),
            make_message(3, {"report_date": "2024-03-06"}),
        ],
    )
    assert collect_tuples(undelivered_df) == [
        (1, DAY, "redirected_only", 2, 1),
        (1, date(2024, 3, 7), "never_requested", 0, 1),
    ]


def test_digest_deduplicates_addresses_and_breaks_ties_by_lowest_enterprise_id(run):
    digest_df = run(
        "recipient_daily_digest",
        enterprises=[(1, "acme", "Acme"), (2, "acme", "Twin")],
        cycles=make_setup_cycles(TWO_SLOW_SETUPS),
        lot_summary=[make_lot_summary_row(1), make_lot_summary_row(2)],
        ref_codes=[recipients("1", "A@x,  a@x , "), recipients("2", "a@x, b@x")],
    )
    assert collect_tuples(digest_df) == [
        ("a@x", DAY, 2, 22, 4, 1),
        ("b@x", DAY, 1, 11, 2, 2),
    ]


def test_unreported_cycle_gets_first_matching_reason(run):
    cycles = [
        cycle(1, None, mkey=0),
        cycle(2, "23:59:59.001", ent_code=None),
        cycle(3, ent_code="ACME", mkey=0),
    ]
    cycles += [
        cycle(4, mkey=None),
        cycle(5, ent_code="anon"),
        cycle(6, "2024-03-06 00:00"),
        cycle(7, "23:59:59"),
    ]
    enterprises = [(1, "acme", "Acme"), (2, "anon", None)]
    result_df = run(
        "unreported_cycles",
        cycles=cycles,
        enterprises=enterprises,
        lot_summary=[make_lot_summary_row()],
    )
    reasons = [
        "no_start",
        "day_edge",
        "unknown_code",
        "unknown_machine",
        "no_name",
        "no_summary",
    ]
    assert collect_tuples(result_df, "seq", "reason") == list(enumerate(reasons, 1))


def test_reconciliation_is_null_safe_on_lot(run):
    summary_rows = [
        make_lot_summary_row(mkey=1, lot=lot, parts_made=parts_made)
        for lot, parts_made in [(None, 1), (2, 1), (2, 0), (3, None), (4, 9)]
    ]
    cycles = [cycle(seq, lot=lot) for seq, lot in enumerate([None, 1, 2, 3])]
    result_df = run("summary_reconciliation", cycles=cycles, lot_summary=summary_rows)
    assert collect_tuples(
        result_df, "lot", "summary_rows", "parts_made", "detail_rows", "finding"
    ) == [
        (1, 0, None, 1, "no_summary"),
        (2, 2, 1, 1, "repeated_summary"),
        (3, 1, None, 1, "count_differs"),
        (4, 1, 9, 0, "no_detail"),
    ]


def test_late_arrival_causes_first_cycle_mismatch(run):
    cycles = [
        cycle(1, "09:00", idle_ms=1500),
        cycle(2, "08:00", idle_ms=None),
        cycle(3, "08:00"),
    ]
    actual = collect_tuples(run("machine_first_cycles", cycles=cycles))
    assert actual == [
        (1, DAY, 1, 3, 1, parse_ts("09:00"), 2, 2, parse_ts("08:00"), None, True)
    ]


def test_name_history_creates_version_for_reused_name_and_keeps_latest_duplicate(run):
    observations = [
        ("11:00", "A"),
        ("08:00", "A"),
        ("09:00", "wrong"),
        ("09:00", "A"),
        ("09:30", None),
        ("10:00", "a"),
    ]
    cycles = [
        cycle(seq, start, machine_name=name)
        for seq, (start, name) in enumerate(observations)
    ]
    assert collect_tuples(run("machine_name_history", cycles=cycles)) == [
        (1, 1, "A", parse_ts("08:00"), parse_ts("10:00"), False, 2),
        (1, 2, "a", parse_ts("10:00"), parse_ts("11:00"), False, 1),
        (1, 3, "A", parse_ts("11:00"), None, True, 1),
    ]


def test_lot_run_continues_across_midnight_and_null_lots(run):
    cycles = [
        cycle(1, "22:00", idle_ms=None),
        cycle(2, "23:00", lot=None),
        cycle(3, "2024-03-06 01:00"),
    ]
    cycles += [
        cycle(4, "2024-03-06 02:00", lot=8, end_ts=None),
        cycle(5, "2024-03-06 03:00"),
    ]
    assert collect_tuples(
        run("machine_lot_runs", cycles=cycles).drop("mkey", "run_start")
    ) == [
        (1, 7, parse_ts("2024-03-06 01:01"), 2, None, False),
        (2, 8, None, 1, 10_000, False),
        (3, 7, parse_ts("2024-03-06 03:01"), 1, 10_000, True),
    ]


def test_daily_totals_are_formatted_as_duration_text(run):
    cycles = [
        cycle(1, period_ms=90_000_000),
        cycle(2, period_ms=500, idle_ms=-500),
        cycle(3, mkey=2, period_ms=499),
    ]
    actual = collect_tuples(
        run("machine_day_time_text", cycles=cycles).drop("ent_id", "report_date")
    )
    assert actual == [
        (1, 90_001, -1, "25시간 1초", "59분 59초"),
        (2, 0, None, "", None),
    ]


def test_utilisation_subtracts_overlapping_breaks_once_across_midnight(run):
    overnight_cycle = cycle(
        3, "23:30", end_ts=parse_ts("2024-03-06 00:30"), active_ms=1_750_000
    )
    work_times = [(1, "BRK", 85_800, 600), (1, "BRK", 300, 1200), (1, "BRK", 0, 86_401)]
    cycles = [cycle(1, "23:00"), cycle(2, "23:00:00.9"), overnight_cycle]
    result_df = run("machine_day_utilisation", cycles=cycles, work_times=work_times)
    assert collect_tuples(result_df) == [(1, DAY, 1, 2, 5400, 1800, 1800, 0.5)]


def test_load_splits_at_hour_boundaries_and_counts_overlaps_once(run):
    cycles = [cycle(1, "08:30", end_ts=parse_ts("10:00")), cycle(2, "08:45")]
    cycles.append(cycle(3, "09:30", end_ts=parse_ts("10:00:00.9"), mkey=99))
    actual = collect_tuples(run("hourly_shop_load", cycles=cycles))
    assert actual == [
        ("acme", parse_ts("08:00"), 1, 1800, 0.5),
        ("acme", parse_ts("09:00"), 2, 5400, 1.5),
    ]


def test_weekly_rollup_ends_on_sunday_and_drops_only_exact_duplicates(run):
    sunday_row = make_lot_summary_row(
        day=10, mkey=1, parts_made=3, net_work_s=100, net_active_s=25
    )
    summary_rows = [
        sunday_row,
        sunday_row,
        sunday_row | {"net_work_s": 0},
        make_lot_summary_row(day=4, mkey=2),
        make_lot_summary_row(day=11, mkey=None),
    ]
    assert collect_tuples(run("weekly_summary_rollup", lot_summary=summary_rows)) == [
        (date(2024, 3, 4), "all", None, None, 2, 6, 100, 50, 0.25),
        (date(2024, 3, 4), "enterprise", 1, None, 2, 6, 100, 50, 0.25),
        (date(2024, 3, 4), "machine", 1, 1, 1, 6, 100, 50, 0.25),
        (date(2024, 3, 4), "machine", 1, 2, 1, None, None, None, None),
    ]


def test_program_quantiles_interpolate_and_skip_first_cycle(run):
    result_df = run(
        "program_duration_quantiles",
        cycles=make_setup_cycles(
            [9000, -20, 0, 100, None], period_ms=None, active_ms=None
        ),
    )
    assert collect_tuples(result_df) == [
        pytest.approx((1, "P1", "setup_s", 3, -18, -10, 0, 50, 90))
    ]


def test_changeovers_skip_null_programs_and_do_not_cross_midnight(run):
    programs = ["A", None, "B", "A", "B"]
    cycles = [
        row | {"program": name}
        for row, name in zip(
            make_setup_cycles([1, 2, 30, None, -5]), programs, strict=True
        )
    ]
    result_df = run(
        "program_changeovers",
        cycles=[*cycles, cycle(9, "2024-03-06 08:00", program="C")],
    )
    assert collect_tuples(result_df) == [
        (1, "A", "B", 2, 1, 25, 12.5, 30),
        (1, "B", "A", 1, 1, None, None, None),
    ]


def test_benchmark_assigns_same_rank_to_tied_machines(run):
    periods = [(1, 10), (1, 30), (2, 20), (2, 0), (3, 50)]
    cycles = [
        cycle(seq, mkey=mkey, period_ms=period)
        for seq, (mkey, period) in enumerate(periods)
    ]
    result_df = run(
        "program_machine_benchmark", cycles=[*cycles, cycle(9, program="alone")]
    ).drop("ent_code", "program")
    assert collect_tuples(result_df) == [
        (1, 2, 20, 20, 1, 1),
        (2, 1, 20, 20, 1, 1),
        (3, 1, 50, 20, 2.5, 3),
    ]


def test_frequent_programs_include_five_percent_share_but_not_three(run):
    programs = ["main"] * 92 + ["five"] * 5 + ["three"] * 3 + [None]
    result_df = run(
        "approx_frequent_programs",
        cycles=[cycle(seq, program=name) for seq, name in enumerate(programs)],
    )
    assert collect_tuples(result_df) == [
        ("acme", "five", 5, 100),
        ("acme", "main", 92, 100),
    ]


def test_setup_at_fence_after_subtracting_breaks_is_not_an_outlier(run):
    # The slow setups end at 09:30:00 and 09:40:00.
    work_times = [(1, "BRK", 34_160, 34_300), (1, "BRK", 34_700, 34_789)]
    result_df = run(
        "setup_outliers_net_of_breaks",
        cycles=make_setup_cycles(TWO_SLOW_SETUPS),
        work_times=work_times,
    )
    assert collect_tuples(result_df) == [
        (1, DAY, 10, 50, 10, 40, 10, False),
        (1, DAY, 11, 70, 10, 59, 11, True),
    ]


def test_loss_share_denominator_includes_machines_outside_top_three(run):
    max_setup_by_machine = {1: 20, 2: 20, 3: 70, 4: 30}
    cycles = [
        row
        for mkey, max_setup_s in max_setup_by_machine.items()
        for row in make_setup_cycles(
            [9000, *[10] * 5, max_setup_s], 10 * mkey, mkey=mkey
        )
    ]
    actual = collect_tuples(run("top_setup_loss_machines", cycles=cycles))
    assert actual == [
        (1, 1, 3, 1, 1, 60, 0.6),
        (1, 2, 4, 1, 1, 20, 0.2),
        (1, 3, 1, 1, 1, 10, 0.1),
    ]


def test_weekly_outlier_rate_uses_seven_day_rolling_window(run):
    cycles = (
        make_setup_cycles(TWO_SLOW_SETUPS)
        + make_setup_cycles([9000, 0, 0], 20, day=11)
        + make_setup_cycles([9000, 10], 30, day=12)
    )
    assert collect_tuples(run("outlier_rate_trend", cycles=cycles).drop("ent_id")) == [
        (DAY, 10, 2, 0.2, 0.2, None),
        (date(2024, 3, 11), 0, 0, None, 0.2, None),
        (date(2024, 3, 12), 1, 0, 0.0, 0.0, 0.2),
    ]


def test_null_setup_time_ends_outlier_streak(run):
    result_df = run(
        "outlier_streaks",
        cycles=make_setup_cycles([*TWO_SLOW_SETUPS, None, 90, *[10] * 4]),
    )
    assert collect_tuples(result_df) == [
        (1, DAY, 1, 10, 11, parse_ts("09:30"), parse_ts("09:40"), 2, 120)
    ]


def test_setup_equal_to_fence_is_not_flagged(run):
    # The quartiles are 20 and 40, so the fences are 60, 70, 80 and 100.
    result_df = run(
        "fence_sensitivity", cycles=make_setup_cycles([9000, 10, 20, 30, 40, 80])
    ).drop("ent_id")
    assert collect_tuples(result_df) == [
        (1.0, 5, 1, 1, 0.2),
        (1.5, 5, 1, 1, 0.2),
        (2.0, 5, 0, 0, 0.0),
        (3.0, 5, 0, 0, 0.0),
    ]


def test_single_slow_setup_is_an_outlier_per_lot_but_not_per_day(run):
    result_df = run(
        "whole_lot_outliers",
        cycles=make_setup_cycles([9000, 10, 10, 10, 10])
        + make_setup_cycles([9000, 50], 20, day=6),
    )
    assert collect_tuples(result_df) == [
        (1, 21, date(2024, 3, 6), 7, 50, 5, 50, 10, False, True)
    ]


def test_trailing_baseline_uses_seven_day_lookback(run):
    cycles = (
        make_setup_cycles([9000, 10, 30])
        + make_setup_cycles([9000, 40, 41], 10, day=12)
        + make_setup_cycles([9000, 99], 20, day=20)
    )
    assert collect_tuples(
        run("trailing_baseline_outliers", cycles=cycles).drop(
            "ent_id", "mkey", "program"
        )
    ) == [
        (DAY, 2, 20, 0, None, None, 0),
        (date(2024, 3, 12), 2, 40.5, 2, 20, 40, 1),
        (date(2024, 3, 20), 1, 99, 0, None, None, 0),
    ]


def test_histogram_uses_power_of_two_bins_and_separate_zero_bin(run):
    result_df = run(
        "setup_time_histogram",
        cycles=make_setup_cycles([9000, -1, None, 0, 64, 127, 128]),
    )
    assert collect_tuples(result_df) == [
        (1, 0, 1, 0, 0.25),
        (1, 64, 2, 191, 0.75),
        (1, 128, 1, 128, 1.0),
    ]


def test_one_aborted_cycle_among_twenty_is_an_anomaly(run):
    cycles = [
        cycle(0, period_ms=6000),
        *map(cycle, range(1, 20)),
        cycle(20, program="alone"),
        cycle(21, active_ms=0),
    ]
    scores = collect_tuples(
        run("cycle_anomaly_scores", cycles=cycles), "seq", "n", "score", "is_anomaly"
    )
    variance = 0.05 * 0.95 * math.log(10) ** 2 + 0.0001
    assert scores[0] == (
        0,
        20,
        pytest.approx(1 + (0.95 * math.log(10)) ** 2 / variance),
        True,
    )
    assert scores[1] == (
        1,
        20,
        pytest.approx(1 + (0.05 * math.log(10)) ** 2 / variance),
        False,
    )
    assert scores[20:] == [(20, 1, 1.0, False)]


def test_hourly_output_attributes_cycle_to_start_hour(run):
    cycles = [
        cycle(1, "23:59:59.5"),
        cycle(2, "23:00", mkey=None),
        cycle(3, "22:59:59", mkey=99, active_ms=None),
    ]
    actual = collect_tuples(
        run("stream_hourly_output", cycles=[*cycles, cycle(4, None)])
    )
    assert actual == [
        (1, parse_ts("22:00"), 1, 1, 60_000, None),
        (1, parse_ts("23:00"), 2, 1, 120_000, 100_000),
    ]


def test_nulls_are_imputed_from_original_values_only(run):
    cycles = [
        cycle(1, "08:00", end_ts=None),
        cycle(2, "08:10", ent_code=None, lot=None, program=None, idle_ms=None),
        cycle(3, "08:20:00.0009", lot=None, program="p1", period_ms=None, idle_ms=None),
        cycle(4, "08:20:00.0009", idle_ms=None),
        cycle(5, "08:21", lot=None, idle_ms=None, end_ts=None, period_ms=0),
        cycle(6, mkey=None, lot=None, end_ts=None, period_ms=86_400_000),
    ]
    assert collect_tuples(
        run("cycle_history_repair", cycles=cycles),
        "seq",
        "lot",
        "end_ts",
        "idle_ms",
        "filled",
    ) == [
        (1, 7, parse_ts("08:01"), 10_000, "end_ts"),
        (2, 7, parse_ts("08:11"), None, "ent_code,lot"),
        (3, 7, parse_ts("08:21:00.0009"), 540_000, "idle_ms,lot,period_ms"),
        (4, 7, parse_ts("08:21:00.0009"), 540_000, "idle_ms"),
        (5, None, None, None, ""),
        (6, None, parse_ts("2024-03-06 08:00"), 10_000, "end_ts"),
    ]


def test_lot_summary_rebuild_deduplicates_cycles_and_excludes_first_setup(run):
    cycles = [
        cycle(1, idle_ms=9_000_000),
        cycle(2, "08:09", program="P2"),
        cycle(3, "08:09", lot=8),
    ]
    cycles.append(
        cycle(4, "09:00", lot=None, end_ts=parse_ts("09:00:00.5"), period_ms=0)
    )
    summary_df = run(
        "lot_summary_rebuild", cycles=cycles, work_times=[(1, "BRK", 28_900, 29_000)]
    )
    assert collect_tuples(
        summary_df,
        "lot",
        "machine_no",
        "program",
        "parts_made",
        *summary_df.columns[-14:],
    ) == [
        (
            None,
            "1",
            "P1",
            1,
            None,
            None,
            0,
            50,
            None,
            -50,
            None,
            None,
            0,
            50,
            10,
            50,
            10,
            True,
        ),
        (
            7,
            "1",
            "P1",
            2,
            100,
            500,
            120,
            100,
            400,
            20,
            0.2,
            100 / 120,
            60,
            50,
            10,
            10,
            70,
            True,
        ),
    ]


def test_recovered_first_cycle_allows_previous_first_cycle_to_be_flagged(run):
    cycles = [
        cycle(0, "07:00", ent_code="ACME "),
        *make_setup_cycles([9000, *[10] * 6]),
        cycle(20, ent_code=" acme"),
    ]
    cycles.append(cycle(30, "2024-03-06 08:00", ent_code="Acme"))
    result_df = run(
        "loose_code_report_run",
        cycles=cycles,
        lot_summary=[make_lot_summary_row(day=5), make_lot_summary_row(day=6)],
    )
    assert collect_tuples(result_df) == [
        (1, DAY, 1, 8, 0, 1, 1, 1),
        (1, date(2024, 3, 6), 1, 1, 0, 0, 1, 0),
    ]


def test_reliability_counts_deduplicated_outliers_net_of_breaks_as_stops(run):
    # The slow setups end at 09:50 and 10:00. Subtracting 40 seconds of break time makes the first equal to the fence.
    cycles = make_setup_cycles([9000, *[10] * 10, 50, 70])
    cycles += [
        {**cycles[-1], "seq": 50},
        *make_setup_cycles([9000, 10], first_seq=60, mkey=2),
        cycle(70, mkey=3),
    ]
    break_row = (1, "BRK", 9 * 3600 + 49 * 60, 9 * 3600 + 49 * 60 + 50)
    reliability_df = run("machine_reliability", cycles=cycles, work_times=[break_row])
    assert collect_tuples(reliability_df) == [
        (1, 1, 720, 1, 60.0, 720.0),
        (1, 2, 60, 0, None, None),
    ]


def test_effectiveness_separates_availability_and_performance_losses(run):
    normal_cycles = [
        cycle(1, "08:00:00"),
        cycle(2, "08:01:00"),
        cycle(3, "08:05:00"),
        cycle(4, "08:05:00"),
    ]
    slow_cycles = [
        cycle(5, mkey=2, end_ts=parse_ts("08:02:00"), period_ms=120_000),
        cycle(6, "09:00:00", mkey=2, period_ms=0),
    ]
    null_program_break_cycle = cycle(
        7, "08:03:00", mkey=3, program=None, period_ms=45_000
    )
    break_row = (1, "BRK", 8 * 3600 + 120, 8 * 3600 + 240)
    effectiveness_df = run(
        "machine_day_effectiveness",
        cycles=[*normal_cycles, *slow_cycles, null_program_break_cycle],
        work_times=[break_row],
    )
    assert collect_tuples(
        effectiveness_df,
        "mkey",
        "n_cycles",
        "planned_s",
        "availability",
        "performance",
        "effectiveness",
    ) == [
        (1, 3, 240, 0.75, 1.0, 0.75),
        (2, 1, 120, 1.0, 0.5, 0.5),
        (3, 1, 0, None, 1.0, None),
    ]


def test_cycle_lagging_its_enterprise_by_at_least_one_hour_is_late_unless_duplicate(
    run,
):
    on_time_cycles = [
        cycle(1, "20:00:00", ent_code="other", mkey=3),
        cycle(2, "06:00:00", mkey=2),
        cycle(3, "10:00:00"),
    ]
    delayed_cycles = [
        cycle(seq, start, mkey=2)
        for seq, start in enumerate(["08:59:01", "08:59", "07:59", "06:00"], 4)
    ]
    assert collect_tuples(
        run("collector_delays", cycles=on_time_cycles + delayed_cycles)
    ) == [
        ("acme", 1, 1, 0, None, None, 0.0),
        ("acme", 2, 4, 2, 5400.0, 7200, 0.5),
        ("other", 3, 1, 0, None, None, 0.0),
    ]
