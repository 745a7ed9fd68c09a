"""Tests that approximate aggregations and samples stay within their error bounds."""

import math

import pyarrow.parquet as pq
import pytest

from spindlebook.plans.production.service import approx_active_counts, estimate_activity
from spindlebook.plans.setups.audit import cycle_audit_sample, draw_audit_sample
from spindlebook.plans.setups.distribution import (
    SKETCHED_QUANTILES,
    approx_setup_quantiles,
)
from spindlebook.sources.tables import Tables
from tests.support import run_reference_sql, collect_tuples


def test_approx_setup_quantiles_rank_error_is_within_half_percent(spark, either_dir):
    detail = run_reference_sql("detail_report", either_dir).to_pandas()
    setups = detail[detail.first_flag.isna() & detail.idle_s.notna()]
    groups = {
        ("enterprise", ent_id): rows for ent_id, rows in setups.groupby("ent_id")
    } | {("all", None): setups}

    estimates = {
        (row.grain, row.ent_id): row
        for row in approx_setup_quantiles(spark, either_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, row in estimates.items():
        values = sorted(groups[key].idle_s)
        assert row.n == len(values)
        for name, p in SKETCHED_QUANTILES.items():
            min_rank = max(math.floor((p - 0.005) * row.n), 1)
            max_rank = min(math.ceil((p + 0.005) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_active_counts_match_exact_counts_within_tolerance(spark, either_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_reference_sql("exact_active_counts", either_dir).to_pylist()
    )
    for approx_row, exact_row in zip(
        collect_tuples(approx_active_counts(spark, either_dir)), exact_rows, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_active_counts_handle_high_cardinality_and_all_null_columns(spark):
    cycles_df = spark.range(300_000).selectExpr(
        "id AS mkey",
        "string(id % 3) AS ent_code",
        "id DIV 6 AS lot",
        "string(NULL) AS program",
        "TIMESTAMP_NTZ '2024-03-05' AS start_ts",
    )
    for row in estimate_activity(cycles_df).collect():
        assert (row.n_machines, row.n_lots, row.n_programs) == pytest.approx(
            (300_000, 150_000, 0), rel=0.05
        )


def test_audit_sample_represents_every_stratum_without_position_bias(spark, medium_dir):
    stratum_cols = ["ent_id", "report_date", "is_outlier"]
    detail = run_reference_sql("detail_report_with_stats", medium_dir).to_pandas()
    detail["place"] = detail.groupby(stratum_cols).seq.rank()
    sizes = detail.groupby(stratum_cols).size()

    sample = cycle_audit_sample(spark, medium_dir).toArrow().to_pandas()
    joined = sample.merge(
        detail, on=[*stratum_cols, "seq", "idle_s"], validate="one_to_one"
    )
    assert len(joined) == len(sample)
    assert joined.groupby(stratum_cols).weight.sum().to_dict() == pytest.approx(
        sizes.to_dict()
    )
    assert joined.groupby(stratum_cols).draw_no.apply(sorted).to_dict() == {
        key: [1, 2, 3][:n] for key, n in sizes.items()
    }
    large_strata = joined[joined.stratum_rows >= 10]
    assert (
        len(large_strata) >= 1000
        and 0.45
        < ((large_strata.place - 0.5) / large_strata.stratum_rows).mean()
        < 0.55
    )


def test_audit_sample_is_independent_of_input_order(spark, rough_dir):
    tables = Tables.read(spark, rough_dir)
    sample = collect_tuples(draw_audit_sample(tables))
    sorted_df = spark.createDataFrame(
        pq.read_table(f"{rough_dir}/cycles.parquet").sort_by("seq"),
        tables.cycles.schema,
    )
    assert collect_tuples(draw_audit_sample(tables.replace(cycles=sorted_df))) == sample
