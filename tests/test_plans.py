"""Tests for physical plan properties that affect performance at scale."""

from datetime import date

import pytest

from spindlebook.catalog import QUERIES
from spindlebook.plans.report.outliers import detail_report_with_stats, find_outliers
from spindlebook.sources.tables import Tables
from tests.support import (
    assert_tables_equal,
    configured,
    physical_plan,
    run_reference_sql,
)

PYTHON_UDF_QUERIES = {"machining_drift_alarms", "setup_machine_program_effects"}


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_forced_broadcast_cartesian_product_and_single_partition(
    spark, small_dir, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(QUERIES[name](spark, small_dir))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "SinglePartition", "EvalPython")
        if node in plan
    ]
    assert ("InArrow" in plan) == (name in PYTHON_UDF_QUERIES)


def test_detail_report_uses_one_cycles_scan_and_one_shuffle(spark, small_dir):
    plan = physical_plan(detail_report_with_stats(spark, small_dir))
    assert plan.count("FileScan parquet [seq") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_detail_report_shuffles_cycles_twice_when_broadcast_is_disabled(
    spark, rough_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        detail = detail_report_with_stats(spark, rough_dir)
        plan_above_scan = physical_plan(detail).partition("FileScan parquet [seq")[0]
        assert plan_above_scan.count("Exchange hashpartitioning") == 2
        assert_tables_equal(
            detail.toArrow(), run_reference_sql("detail_report_with_stats", rough_dir)
        )


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(spark, small_dir):
    filtered_tables = Tables.read(spark, small_dir).between(
        date(2024, 3, 5), date(2024, 3, 5)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = [
            line
            for line in physical_plan(find_outliers(filtered_tables)).splitlines()
            if "cycles.parquet" in line
        ]
    assert (
        "GreaterThanOrEqual(start_ts,2024-03-05T00:00), LessThan(start_ts,2024-03-06T00:00)"
        in scan
    )
    assert "machine_name" not in scan and "period_ms" not in scan
