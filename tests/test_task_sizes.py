"""Tests that task count, not task size, scales with the input, even with few configured shuffle partitions."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spindlebook.catalog import QUERIES
from spindlebook.operators.skew import TASK_ROWS_SETTING
from spindlebook.plans.report.cycles import get_report_cycles
from spindlebook.sources.tables import Tables
from tests.support import (
    SMALL_HOT_GROUPS,
    assert_tables_equal,
    parse_ts,
    configured,
    cycle,
    physical_plan,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

CYCLES, TASKS = 1200, 12
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write three days of cycles for nine machines, with overlaps, duplicates, late arrivals and a few long setups."""
    cycles = [
        cycle(
            seq,
            parse_ts("08:00:00")
            + timedelta(days=seq % 7 % 3, seconds=seq * 37 % 101 * 40),
            mkey=1 + seq % 9,
            idle_ms=900_000 if seq % 50 == 0 else 1000 * (seq % 23),
        )
        for seq in range(CYCLES)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), cycles=cycles)


def collect_shuffles(spark, query_name, data_dir):
    """Check a query against its reference SQL and return each shuffle's keys and partition count, last shuffle first."""
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "2", TASK_ROWS_SETTING: str(CYCLES // TASKS)},
    ):
        result_df = QUERIES[query_name](spark, data_dir)
        plan = re.sub(r"#\d+L?", "", physical_plan(result_df))
        assert_tables_equal(
            result_df.toArrow(), run_reference_sql(query_name, data_dir)
        )
    return [
        (keys, int(num_partitions))
        for keys, num_partitions in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\)", plan
        )
    ]


def test_collector_delays_aggregate_by_machine_after_enterprise_window(spark, busy_dir):
    assert collect_shuffles(spark, "collector_delays", busy_dir) == [
        ("ent_code, mkey", TASKS),
        ("ent_code", TASKS),
    ]


def test_trailing_baselines_use_one_shuffle_sized_to_input(spark, busy_dir):
    assert collect_shuffles(spark, "trailing_baseline_outliers", busy_dir) == [
        ("ent_id, mkey", TASKS)
    ]


def test_audit_sample_is_independent_of_partition_count(spark, busy_dir):
    expected = QUERIES["cycle_audit_sample"](spark, busy_dir).toArrow()
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "2", TASK_ROWS_SETTING: str(CYCLES // TASKS)},
    ):
        sample_df = QUERIES["cycle_audit_sample"](spark, busy_dir)
        assert sample_df.rdd.getNumPartitions() == TASKS
        assert_tables_equal(sample_df.toArrow(), expected)


def test_overlapping_cycles_use_one_shuffle_sized_to_input(spark, busy_dir):
    assert collect_shuffles(spark, "overlapping_cycles", busy_dir) == [("mkey", TASKS)]


def test_cycle_join_shuffle_is_sized_to_input_without_broadcasts(spark, busy_dir):
    with configured(spark, NO_BROADCASTS):
        cycle_shuffles = collect_shuffles(
            spark, "trailing_baseline_outliers", busy_dir
        )[:2]
    assert cycle_shuffles == [
        ("ent_id, mkey", TASKS),
        ("ent_code, report_date, mkey", TASKS),
    ]


def test_join_spreads_skewed_machine_day_across_partitions_without_losing_rows(
    spark, tmp_path, hot_groups
):
    unmatched_cycles = [
        cycle(-1, mkey=None),
        cycle(-2, ent_code=None),
        cycle(-3, mkey=10),
        cycle(-4, ent_code="other"),
    ]
    same_code_enterprises = [(1, "acme", "Acme"), (2, "acme", "Acme East")]
    data_dir = write_tables(
        tmp_path,
        cycles=[*map(cycle, range(CYCLES)), *unmatched_cycles],
        enterprises=same_code_enterprises,
    )
    with configured(spark, {**NO_BROADCASTS, TASK_ROWS_SETTING: str(CYCLES // TASKS)}):
        joined_df = get_report_cycles(Tables.read(spark, data_dir))
        assert collect_tuples(joined_df, "ent_id", "seq") == [
            (ent_id, seq) for ent_id in (1, 2) for seq in range(CYCLES)
        ]
        assert (
            max(
                row_count
                for _, row_count in collect_tuples(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < CYCLES / 2
        )


def test_audit_sample_uses_one_sort_for_sampling_and_counting(spark, busy_dir):
    plan = physical_plan(QUERIES["cycle_audit_sample"](spark, busy_dir))
    assert len(re.findall(r"Sort \[.*is_outlier", plan)) == 1


def test_audit_sample_is_unchanged_with_skew_handling_and_no_broadcasts(
    spark, busy_dir
):
    expected = QUERIES["cycle_audit_sample"](spark, busy_dir).toArrow()
    with configured(
        spark,
        {**NO_BROADCASTS, **SMALL_HOT_GROUPS, TASK_ROWS_SETTING: str(CYCLES // TASKS)},
    ):
        assert_tables_equal(
            QUERIES["cycle_audit_sample"](spark, busy_dir).toArrow(), expected
        )


def test_deduplication_shuffle_for_skewed_machine_is_sized_to_input(
    spark, busy_dir, hot_groups
):
    shuffles = collect_shuffles(spark, "overlapping_cycles", busy_dir)
    assert {
        num_partitions
        for keys, num_partitions in shuffles
        if keys == "mkey, start_s, end_s"
    } == {TASKS}
