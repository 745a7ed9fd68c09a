"""Edge case tests for the analytical queries, with hand-computed expected results."""

from datetime import date

import pytest

from spindlebook.catalog import QUERIES
from tests.support import parse_ts, cycle, make_message, collect_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_timed_cycle(seq, start, end, **overrides):
    return cycle(seq, start, end_ts=parse_ts(end), **overrides)


def test_shift_output_uses_shift_start_date_and_prefers_latest_started_shift(run):
    shifts = [(1, "WRK", 79_200, 25_200), (1, "WRK", 21_600, 50_400)]
    starts = [
        "22:00:00",
        "2024-03-06 05:59:59.9",
        "2024-03-06 06:00:00",
        "2024-03-06 14:00:00",
    ]
    output_df = run(
        "shift_output",
        cycles=[cycle(*args) for args in enumerate(starts)],
        work_times=shifts,
    )
    assert collect_tuples(output_df, "shift_date", "shift_start_sod", "n_cycles") == [
        (date(2024, 3, 5), 79_200, 2),
        (date(2024, 3, 6), -1, 1),
        (date(2024, 3, 6), 21_600, 1),
    ]


def test_back_to_back_cycles_are_not_concurrent(run):
    cycles = [
        make_timed_cycle(1, "08:00:00", "09:00:00"),
        make_timed_cycle(2, "08:30:00", "09:00:00"),
        make_timed_cycle(3, "09:00:00", "09:10:00", mkey=2),
        make_timed_cycle(4, "23:50:00", "2024-03-06 00:05:00", mkey=2),
    ]
    peaks = collect_tuples(
        run("peak_running_machines", cycles=cycles),
        "peak_at",
        "peak_machines",
        "peak_s",
    )
    assert peaks == [
        (parse_ts("08:00:00"), 1, 4800),
        (parse_ts("2024-03-06 00:00:00"), 1, 300),
    ]


def test_stoppage_requires_30_working_minutes_excluding_breaks(run):
    work_times = [(1, "WRK", 28_800, 61_200), (1, "BRK", 43_200, 46_800)]
    cycles = [
        make_timed_cycle(1, "08:00:00", "11:45:00"),
        make_timed_cycle(2, "13:14:59", "16:45:00"),
        cycle(3, "2024-03-06 08:15:00"),
    ]
    stoppages_df = run("shop_stoppages", cycles=cycles, work_times=work_times)
    assert collect_tuples(stoppages_df, "gap_start", "gap_s", "working_s") == [
        (parse_ts("16:45:00"), 55_800, 1800)
    ]


def test_overlap_detection_finds_non_adjacent_cycles_and_ignores_duplicates(run):
    cycles = [
        make_timed_cycle(1, "08:00:00", "10:00:00"),
        make_timed_cycle(2, "08:00:00.4", "10:00:00.9"),
        make_timed_cycle(3, "08:10:00", "08:11:00"),
        make_timed_cycle(4, "09:59:30", "10:05:00"),
        make_timed_cycle(5, "10:05:00", "10:06:00"),
    ]
    assert collect_tuples(
        run("overlapping_cycles", cycles=cycles), "seq", "other_seq", "overlap_s"
    ) == [(3, 1, 60), (4, 1, 30)]


def test_late_or_duplicate_cycles_do_not_create_counter_gaps(run):
    arrivals = [
        ("08:00", 1),
        ("08:20", 3),
        ("08:20", 3),
        ("08:10", 2),
        ("08:30", 6),
        ("08:40", 1),
    ]
    cycles = [
        cycle(seq, start, part_count=count)
        for seq, (start, count) in enumerate(arrivals)
    ]
    findings = collect_tuples(
        run("part_counter_gaps", cycles=cycles), "seq", "finding", "n_missing"
    )
    assert findings == [(4, "gap", 2), (5, "reset", None)]


def test_lot_progress_uses_latest_plan_and_deduplicates_pieces(run):
    arrivals = [("08:00", 9), ("08:00", 9), ("10:00", 2), ("09:00", 0)]
    cycles = [
        cycle(seq, start, plan_count=plan) for seq, (start, plan) in enumerate(arrivals)
    ]
    progress = collect_tuples(
        run("lot_progress", cycles=cycles),
        "pieces",
        "plan_count",
        "completion",
        "plan_reached_at",
    )
    assert progress == [(3, 2, 1.5, parse_ts("09:00"))]


def test_silent_machine_days_counts_only_days_with_shop_activity(run):
    active_days = [(1, 4), (2, 4), (1, 5), (1, 8), (3, 8)]
    cycles = [
        cycle(seq, f"2024-03-0{day} 08:00", mkey=mkey)
        for seq, (mkey, day) in enumerate(active_days)
    ]
    silent_days = collect_tuples(
        run("silent_machine_days", cycles=cycles), "mkey", "report_date", "silent_days"
    )
    assert silent_days == [(2, date(2024, 3, 5), 1), (2, date(2024, 3, 8), 2)]


def test_request_at_last_cycle_end_is_not_premature(run):
    payload = {"ent_id": 1, "report_date": "2024-03-05"}
    requests = [
        make_message(1, payload, "08:59:59.999"),
        make_message(2, payload, "09:00:00"),
    ]
    cycles = [
        cycle(1),
        make_timed_cycle(2, "17:00:00", "18:00:00"),
        cycle(3, end_ts=None),
    ]
    premature_df = run("premature_reports", cycles=cycles, report_requests=requests)
    assert collect_tuples(premature_df, "request_id", "detail_rows", "missed_rows") == [
        (1, 3, 1)
    ]


def test_machine_cells_link_shared_lots_transitively_and_ignore_null_lots(run):
    edges = [(4, 1), (3, 1), (3, 2), (2, 2), (5, None), (6, None), (6, 3)]
    cells_df = run(
        "machine_cells",
        cycles=[
            cycle(seq, mkey=mkey, lot=lot) for seq, (mkey, lot) in enumerate(edges)
        ],
    )
    expected = [(2, 2, 3, 2), (3, 2, 3, 2), (4, 2, 3, 2), (5, 5, 1, 0), (6, 6, 1, 1)]
    assert (
        collect_tuples(cells_df, "mkey", "cell_id", "cell_size", "cell_lots")
        == expected
    )
