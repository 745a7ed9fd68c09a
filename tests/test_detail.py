"""Tests for the report's detail section, using one day of data with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spindlebook.plans.report.detail import detail_layout, list_cycles
from spindlebook.plans.report.outliers import (
    detail_report_with_stats,
    build_detail_section,
    lot_setup_stats,
    compute_lot_statistics,
)
from spindlebook.sources.options import InputOptions
from spindlebook.sources.tables import Tables
from tests.support import (
    assert_tables_equal,
    cycle,
    frame,
    make_setting,
    collect_tuples,
    write_tables,
)

MACHINES = [(101, "10"), (102, "2"), (103, "A1")]
CYCLES = [
    cycle(1, "2024-03-04 23:59:59", mkey=101, idle_ms=5000),
    cycle(
        2, "00:00:00", mkey=101, period_ms=60_500, active_ms=50_400, idle_ms=50_000_000
    ),
    cycle(3, "08:00:00", mkey=101, idle_ms=10_000),
    cycle(4, "08:05:00", mkey=101, idle_ms=12_000),
    cycle(5, "08:10:00", mkey=101, idle_ms=14_000),
    cycle(6, "08:15:00", mkey=101, idle_ms=16_000),
    cycle(7, "08:20:00", mkey=101, idle_ms=100_000),
    cycle(8, "08:25:00", mkey=101, idle_ms=None),
    cycle(9, "09:00:00", mkey=102, lot=8, idle_ms=90_000_000),
    cycle(10, "08:00:00", mkey=102, lot=8, idle_ms=0),
    cycle(11, "09:05:00", mkey=102, lot=8, idle_ms=0),
    cycle(12, "09:10:00", mkey=102, lot=8, idle_ms=0),
    cycle(13, "09:15:00", mkey=102, lot=8, idle_ms=0),
    cycle(14, "09:20:00", mkey=102, lot=8, idle_ms=30_000),
    cycle(15, "10:00:00", mkey=103, lot=9, idle_ms=4_000_000_000),
    cycle(
        16, "23:59:59", mkey=103, lot=9, period_ms=1400, active_ms=3900, idle_ms=1400
    ),
    cycle(17, "23:59:59.5", mkey=103, lot=9, idle_ms=1000),
    cycle(18, "11:00:00", mkey=199, idle_ms=1000),
    cycle(19, "11:05:00", mkey=199, idle_ms=999_000),
    cycle(20, "08:12:00", mkey=101, lot=None, idle_ms=500_000),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("one_day"), cycles=CYCLES, machines=MACHINES
    )


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    report_df = detail_report_with_stats(spark, data_dir).where(
        F.col("report_date") == "2024-03-05"
    )
    return {row.seq: row for row in report_df.orderBy("row_no").collect()}


def test_lines_sort_by_machine_number_and_start_and_exclude_unknown_machines_and_starts_after_cutoff(
    lines,
):
    assert list(lines) == [15, 16, 10, 9, 11, 12, 13, 14, 2, 3, 4, 5, 20, 6, 7, 8]
    assert [line.row_no for line in lines.values()] == list(range(1, 17))


def test_first_flag_uses_arrival_order_not_start_time(lines):
    assert {seq for seq, line in lines.items() if line.first_flag == "Y"} == {2, 9, 15}


@pytest.mark.parametrize(
    ("seq", "expected"),
    [
        (2, (61, 50, 50_000, 10, 50_061, 50_000)),
        (8, (60, 50, None, 10, None, None)),
        (15, (60, 50, 3_020_399, 10, 3_020_399, 4_000_000)),
        (16, (1, 4, 1, 3, 3, 1)),
    ],
)
def test_durations_are_rounded_independently_and_clamped(lines, seq, expected):
    line = lines[seq]
    assert (
        line.machining_s,
        line.active_s,
        line.setup_s,
        line.wait_s,
        line.cycle_s,
        line.idle_s,
    ) == expected


@pytest.mark.parametrize(
    ("seqs", "expected"),
    [
        ([3, 4, 5, 6, 7, 8], (30.4, 38.9718, 10, 12, 14, 16, 100, 22)),
        ([10, 11, 12, 13, 14], (6, 13.4164, 0, 0, 0, 0, 30, 0)),
        ([16], (1, None, 1, 1, 1, 1, 1, 1)),
        ([2, 9, 15, 20], (None,) * 8),
    ],
)
def test_cycles_are_enriched_with_lot_statistics(lines, seqs, expected):
    for seq in seqs:
        statistics = [
            lines[seq][f"idle_{name}"]
            for name in ("mean", "std", "min", "q1", "q2", "q3", "max", "fence")
        ]
        assert statistics == pytest.approx(expected, abs=1e-4)


def test_zero_upper_fence_flags_no_outliers(lines):
    assert {seq for seq, line in lines.items() if line.is_outlier} == {7}


def test_null_lot_splits_consecutive_lot_run(spark, data_dir):
    layout_df = detail_layout(spark, data_dir).where(
        F.col("report_date") == "2024-03-05"
    )
    assert [run for _, run in collect_tuples(layout_df, "row_no", "lot_run")] == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        3,
        4,
        5,
        5,
        5,
    ]


def shared_lot():
    """Return one lot's cycles on two machines. Non-first setups are 10, 20, 30 and 40 s (Q1 = 17.5, Q3 = 32.5)."""
    setups = [(1, 999), (2, 999), (1, 10), (1, 20), (2, 30), (2, 40)]
    return [
        cycle(seq, mkey=mkey, idle_ms=idle_s * 1000)
        for seq, (mkey, idle_s) in enumerate(setups)
    ]


def test_lot_statistics_aggregate_across_machines_per_enterprise_and_day(
    spark, tmp_path
):
    other_cycles = [cycle(seq, ent_code="other") for seq in (10, 11)]
    other_cycles += [cycle(seq, "2024-03-06 08:00") for seq in (12, 13)]
    enterprises = [(1, "acme", "Acme"), (2, "other", "Other")]
    stats_df = lot_setup_stats(
        spark,
        write_tables(
            tmp_path, cycles=shared_lot() + other_cycles, enterprises=enterprises
        ),
    )
    assert collect_tuples(stats_df, "ent_id", "n", "idle_fence") == [
        (1, 1, 10),
        (1, 4, 55),
        (2, 1, 10),
    ]


@pytest.mark.parametrize(
    ("stored", "fence"),
    [([], 77.5), ([float("nan")], 77.5), ([2.0, 1.0], 47.5), ([0.0], 32.5)],
)
def test_stored_iqr_multiplier_overrides_default(spark, tmp_path, stored, fence):
    ref_codes = [make_setting("proc_report_const", "1", number=k) for k in stored]
    data_dir = write_tables(tmp_path, cycles=shared_lot(), ref_codes=ref_codes)
    tables = Tables.read(spark, data_dir, InputOptions(default_k=3))
    assert collect_tuples(compute_lot_statistics(tables), "idle_fence") == [(fence,)]


def test_lenient_options_include_unnormalized_codes_and_starts_after_cutoff(
    spark, tmp_path
):
    cycles = [
        cycle(1),
        cycle(2, ent_code="ACME "),
        cycle(3, "23:59:59.5"),
        cycle(4, None),
        cycle(5, ent_code=" acme"),
    ]
    tables = Tables.read(spark, write_tables(tmp_path, cycles=cycles))
    assert collect_tuples(list_cycles(tables), "seq") == [(1,)]
    lenient_df = list_cycles(
        Tables(tables.load, InputOptions(loose_codes=True, whole_days=True))
    )
    source_cols = ["seq", "ent_code", "start_ts"]
    assert collect_tuples(lenient_df, *source_cols) == collect_tuples(
        tables.cycles.where("seq <= 3"), *source_cols
    )


def test_single_report_matches_same_report_from_full_run(spark, rough_dir):
    tables = Tables.read(spark, rough_dir)
    report_keys_df = frame(
        spark, "ent_id bigint, report_date date", [(2, date(2024, 3, 9))]
    )
    actual = build_detail_section(
        tables.for_reports(report_keys_df), report_keys_df
    ).toArrow()
    assert actual.num_rows > 0
    assert_tables_equal(
        actual,
        build_detail_section(tables)
        .where("ent_id = 2 AND report_date = '2024-03-09'")
        .toArrow(),
    )


def test_lot_statistics_ignore_first_cycle_setup_time(spark, data_dir):
    tables = Tables.read(spark, data_dir)
    modified_df = tables.cycles.withColumn(
        "idle_ms", F.when(F.col("seq").isin(2, 9, 15), -1).otherwise(F.col("idle_ms"))
    )
    assert_tables_equal(
        compute_lot_statistics(tables.replace(cycles=modified_df)).toArrow(),
        compute_lot_statistics(tables).toArrow(),
    )
