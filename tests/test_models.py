"""Test models against a direct calculation where one exists, otherwise against a baseline on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spindlebook.plans.models import machining_time, outlier_risk
from spindlebook.plans.models.breaks import inferred_break_times
from spindlebook.plans.models.cutting import machining_drift_alarms, tool_wear_trend
from spindlebook.plans.models.lot_finish import forecast_lot_finish, lot_finish_forecast
from spindlebook.plans.models.output_forecast import (
    daily_output_forecast,
    forecast_last_week,
)
from spindlebook.plans.models.peer_groups import (
    SHARE_SOURCE_COLUMNS,
    assign_peer_groups,
    machine_profile_clusters,
)
from spindlebook.plans.models.setup_effects import setup_machine_program_effects
from spindlebook.sources.tables import Tables
from tests.support import (
    assert_tables_equal,
    parse_ts,
    cycle,
    frame,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

FIRST_TEST_DAY = date(2024, 3, 11)


def as_pandas(df):
    return df.toArrow().to_pandas()


def in_test_week():
    return F.col("start_ts").cast("date") >= FIRST_TEST_DAY


def test_drift_alarms_match_reference_implementation(spark, either_dir):
    cycles = (
        pd.read_parquet(f"{either_dir}/cycles.parquet")
        .dropna(subset="start_ts")
        .sort_values(["start_ts", "seq"])
    )
    expected = []
    for _, series in cycles[cycles.active_ms > 0].groupby(["mkey", "program"]):
        median = series.active_ms.median()
        cusum = 0.0
        alarm_count = 0
        for seq, active_ms in zip(series.seq, series.active_ms, strict=True):
            cusum = max(cusum + active_ms - median * 33 / 32, 0.0)
            if cusum > median / 2:
                alarm_count += 1
                expected.append((seq, alarm_count, median, cusum))
                cusum = 0.0
    actual = collect_tuples(
        machining_drift_alarms(spark, either_dir),
        "seq",
        "alarm_no",
        "median_ms",
        "excess_ms",
    )
    assert actual and actual == sorted(expected)


def test_constant_cutting_time_has_zero_slope_and_null_correlation(spark, tmp_path):
    increasing = [cycle(seq, active_ms=1000 + 10 * seq) for seq in (1, 2, 4)]
    constant = [cycle(seq, mkey=2, active_ms=333) for seq in range(10, 17)]
    two_part_counts = [
        cycle(seq, mkey=3, part_count=1 + seq % 2) for seq in range(20, 25)
    ]
    trends = collect_tuples(
        tool_wear_trend(
            spark,
            write_tables(tmp_path, cycles=increasing + constant + two_part_counts),
        )
    )
    assert trends == [
        pytest.approx((1, 7, 3, 10, 1010, 1040, 1)),
        (2, 7, 7, 0, 333, 333, None),
    ]


def test_setup_effects_minimize_ridge_objective(spark, either_dir):
    detail = run_reference_sql("detail_report", either_dir).to_pandas()
    group_keys = ["ent_id", "mkey", "program"]
    medians = (
        detail[detail.first_flag.isna() & (detail.idle_s > 0)]
        .groupby(group_keys)
        .idle_s.median()
    )

    fit = (
        as_pandas(setup_machine_program_effects(spark, either_dir))
        .set_index(group_keys)
        .sort_index()
    )
    assert fit.median_idle_s.to_dict() == medians.to_dict()
    log_fit = np.log(fit)
    np.testing.assert_allclose(
        log_fit.base_s, log_fit.median_idle_s.groupby("ent_id").transform("mean")
    )
    residual = (
        log_fit.median_idle_s
        - log_fit.base_s
        - log_fit.machine_factor
        - log_fit.program_factor
    )
    for level, effect in (
        ("mkey", log_fit.machine_factor),
        ("program", log_fit.program_factor),
    ):
        np.testing.assert_allclose(
            residual.groupby(["ent_id", level]).transform("sum"), effect, atol=1e-9
        )


def test_machining_time_mae_is_under_half_of_median_baseline(spark, medium_dir):
    result = as_pandas(machining_time.machining_time_model(spark, medium_dir))
    assert len(result) >= 5000
    mae = (
        result[["predicted_ms", "baseline_ms"]]
        .sub(result.period_ms, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_ms < mae.baseline_ms / 2


def test_every_test_cycle_has_prediction_and_enterprise_or_global_median_baseline(
    spark, either_dir
):
    cycles = pd.read_parquet(f"{either_dir}/cycles.parquet").dropna(
        subset=["ent_code", "mkey", "start_ts"]
    )
    cycles = cycles[cycles.period_ms > 0].set_index("seq")
    is_test = cycles.start_ts.dt.date >= FIRST_TEST_DAY
    medians = cycles[~is_test].groupby("ent_code").period_ms.median()
    expected = (
        cycles[is_test]
        .ent_code.map(medians)
        .fillna(cycles[~is_test].period_ms.median())
    )

    result = as_pandas(
        machining_time.machining_time_model(spark, either_dir)
    ).set_index("seq")
    assert result.index.is_unique and result.baseline_ms.to_dict() == expected.to_dict()
    assert (result.predicted_ms > 0).all()


def test_machining_predictions_have_no_test_week_leakage(spark, rough_dir):
    cycles = Tables.read(spark, rough_dir).cycles
    perturbed = cycles.withColumn(
        "period_ms", F.col("period_ms") * F.when(in_test_week(), 3).otherwise(1)
    )
    assert_tables_equal(
        *(
            machining_time.predict_last_week(df).drop("period_ms").toArrow()
            for df in (cycles, perturbed)
        )
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, cycles=[cycle(1), cycle(2, "09:00:00")])
    assert collect_tuples(
        machining_time.machining_time_model(spark, data_dir), "predicted_ms"
    ) == [(None,), (None,)]
    assert collect_tuples(
        outlier_risk.setup_outlier_risk(spark, data_dir), "seq", "risk"
    ) == [(2, 0.5)]
    assert daily_output_forecast(spark, data_dir).collect() == []


def test_outlier_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    result = as_pandas(outlier_risk.setup_outlier_risk(spark, medium_dir))
    detail = run_reference_sql("detail_report_with_stats", medium_dir).to_pandas()
    test_set = detail[
        detail.idle_s.notna()
        & (detail.idle_fence > 0)
        & (detail.report_date >= FIRST_TEST_DAY)
    ]
    assert (
        len(result)
        == len(test_set)
        == len(
            result.merge(test_set, on=["ent_id", "seq", "report_date", "is_outlier"])
        )
    )

    outlier_count = result.is_outlier.sum()
    area_under_roc = (
        result.risk.rank()[result.is_outlier].mean() - (outlier_count + 1) / 2
    ) / (len(result) - outlier_count)
    assert area_under_roc >= 0.68
    assert result.risk.between(0, 1).all() and result.risk.mean() == pytest.approx(
        outlier_count / len(result), abs=0.03
    )


def test_setup_features_have_no_target_leakage_even_with_duplicate_cycles(
    spark, tmp_path
):
    def collect_features(subdir, start, idle_ms):
        duplicates = [
            cycle(seq, start, part_count=2, idle_ms=idle_ms) for seq in (2, 3, 4)
        ]
        data_dir = write_tables(
            tmp_path / subdir,
            cycles=[cycle(1), *duplicates],
            work_times=[(1, "BRK", 43_200, 46_800)],
        )
        return [
            row.situation
            for row in outlier_risk.build_setup_features(
                Tables.read(spark, data_dir)
            ).collect()
        ]

    features = collect_features("quick", "08:01:01", 1000) + collect_features(
        "slow", "12:10:00", 9_000_000
    )
    assert len(features) == 6 and len(set(features)) == 1


def test_output_forecast_beats_mean_baseline(spark, medium_dir):
    result = as_pandas(daily_output_forecast(spark, medium_dir))
    assert (result.forecast - result.actual).abs().sum() <= 0.85 * (
        result.baseline - result.actual
    ).abs().sum()


def test_output_forecast_zero_fills_missing_days_and_has_no_test_week_leakage(
    spark, rough_dir
):
    days = pd.date_range("2024-03-01", "2024-03-17").date
    detail = run_reference_sql("detail_report", rough_dir).to_pandas()
    daily_counts = pd.crosstab(detail.ent_id, detail.report_date).reindex(
        columns=days, fill_value=0
    )
    expected = [
        (ent_id, day, row[day], row[days[:-7]].mean())
        for ent_id, row in daily_counts.iterrows()
        for day in days[-7:]
    ]

    tables = Tables.read(spark, rough_dir)
    forecast = forecast_last_week(tables)
    assert collect_tuples(forecast.drop("forecast")) == expected
    subset_forecast = forecast_last_week(
        tables.replace(
            cycles=tables.cycles.where(~in_test_week() | (F.col("mkey") == 1))
        )
    )
    assert collect_tuples(subset_forecast.drop("actual")) == collect_tuples(
        forecast.drop("actual")
    )


def test_output_forecast_uses_full_training_history(spark, tmp_path):
    days = [parse_ts("2024-03-17 08:00") - timedelta(days=age) for age in range(200)]
    # Output was three times as high until nine weeks ago, and only one Sunday in the training data has any output.
    starts = [
        day
        for age, day in enumerate(days)
        for _ in range(1 + 2 * (age >= 63))
        if day.weekday() < 6 or age < 8
    ]
    forecast = daily_output_forecast(
        spark, write_tables(tmp_path, cycles=[cycle(*row) for row in enumerate(starts)])
    )
    assert [
        row[1:] for row in collect_tuples(forecast, "report_date", "actual", "forecast")
    ] == [(1, 3)] * 6 + [(1, 0)]


def test_peer_groups_are_compact_and_assign_machines_to_nearest_centroid(
    spark, either_dir
):
    machines = (
        as_pandas(machine_profile_clusters(spark, either_dir))
        .set_index(["ent_id", "mkey"])
        .sort_index()
    )
    detail = run_reference_sql("detail_report", either_dir).to_pandas()
    is_eligible = (
        detail.first_flag.isna()
        & (detail.active_s > 0)
        & detail.wait_s.notna()
        & detail.setup_s.between(0, 3600)
    )
    sums = (
        detail[is_eligible]
        .groupby(["ent_id", "mkey"])[list(SHARE_SOURCE_COLUMNS.values())]
        .sum()
    )
    points = machines[list(SHARE_SOURCE_COLUMNS)].to_numpy()
    np.testing.assert_allclose(points, sums.div(sums.sum(axis=1), axis=0))

    centroids = machines.groupby("cluster_id").mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), machines.cluster_id]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, distinct):
    records = [(step / 10, 0.1, 0.9 - step / 10) for step in range(distinct)] + [
        (0.0, 0.1, 0.9)
    ] * 200
    clustered_df = assign_peer_groups(
        frame(
            spark,
            ", ".join(f"{share} double" for share in SHARE_SOURCE_COLUMNS),
            records,
        )
    )
    assert clustered_df.distinct().count() == distinct
    assert {row.cluster_id for row in clustered_df.collect()} == set(
        range(min(distinct, 4))
    )


def test_inferred_breaks_match_held_out_registered_breaks(spark, medium_dir):
    inferred = as_pandas(inferred_break_times(spark, medium_dir)).query(
        "finding != 'not_observed'"
    )
    registered = (
        run_reference_sql("break_clock", medium_dir)
        .to_pandas()
        .groupby("ent_id")
        .size()
    )
    cycle_counts = (
        run_reference_sql("detail_report", medium_dir)
        .to_pandas()
        .groupby("ent_id")
        .size()
    )
    high_volume_ids = registered.index.intersection(
        cycle_counts[cycle_counts >= 500].index
    )

    comparable = inferred[inferred.ent_id.isin(registered.index)]
    assert comparable.registered_s.sum() / comparable.length_s.sum() >= 0.9
    assert (
        inferred[inferred.ent_id.isin(high_volume_ids)].registered_s.sum()
        / registered[high_volume_ids].sum()
        >= 0.8
    )


def test_break_inference_spans_midnight_and_ignores_one_off_downtime(spark, tmp_path):
    def is_paused(ts):
        minute = ts.hour * 60 + ts.minute
        return (
            minute >= 1410
            or minute < 20
            or 720 <= minute < 780
            or (ts.day, ts.hour) == (6, 9)
        )

    timestamps = (
        parse_ts("2024-03-04 06:00:00") + timedelta(minutes=2 * step)
        for step in range(5 * 720)
    )
    starts = [ts for ts in timestamps if not is_paused(ts)]
    cycles = [
        cycle(seq, start, idle_ms=(start - starts[seq - 1]).seconds * 1000 - 60_000)
        for seq, start in enumerate(starts[1:], start=1)
    ]
    data_dir = write_tables(
        tmp_path, cycles=cycles, work_times=[(1, "BRK", 45_000, 48_600)]
    )
    actual = collect_tuples(
        inferred_break_times(spark, data_dir),
        "start_sod",
        "end_sod",
        "registered_s",
        "finding",
    )
    assert actual == [
        (43_200, 46_800, 1800, "differs"),
        (84_600, 1200, 0, "unregistered"),
    ]


def test_break_inference_separates_long_breaks_from_overnight_gaps_and_flags_stale_entries(
    spark, tmp_path
):
    minutes = [*range(8 * 60, 12 * 60, 2), *range(14 * 60 + 30, 18 * 60, 2)]
    starts = [
        parse_ts("2024-03-04 00:00") + timedelta(day, minutes=minute)
        for day in range(5)
        for minute in minutes
    ]
    cycles = [
        cycle(seq, start, idle_ms=(start - starts[seq - 1]).seconds * 1000 - 60_000)
        for seq, start in enumerate(starts[1:], start=1)
    ]
    data_dir = write_tables(
        tmp_path,
        cycles=cycles,
        work_times=[(1, "BRK", 36_000, 37_800), (1, "BRK", 3600, 7200)],
    )
    actual = collect_tuples(
        inferred_break_times(spark, data_dir),
        "start_sod",
        "end_sod",
        "days_seen",
        "finding",
    )
    assert actual == [
        (36_000, 37_800, 5, "not_observed"),
        (43_200, 52_200, 5, "unregistered"),
    ]


def test_remaining_work_is_scheduled_within_working_hours(spark, tmp_path):
    hours = (8, 9, 10, 11, 13, 14, 15, 16)
    weekday_starts = [
        parse_ts(f"2024-03-0{day} {hour:02}:00:00")
        for day in range(4, 9)
        for hour in hours
    ]
    hourly_cycles = [
        cycle(seq, start, plan_count=46) for seq, start in enumerate(weekday_starts)
    ]
    other_cycles = [
        cycle(100, mkey=2, lot=1, plan_count=3, part_count=1, period_ms=900_000),
        cycle(101, "09:00:00", mkey=2, lot=2, plan_count=1, part_count=1),
        cycle(102, "10:00:00", mkey=2, lot=3, plan_count=9_999_999, part_count=1),
        cycle(103, mkey=3, lot=4, plan_count=2**62, part_count=1),
    ]
    work_times = [(1, "WRK", 28_800, 61_200), (1, "BRK", 43_200, 46_800)]
    forecast = lot_finish_forecast(
        spark,
        write_tables(
            tmp_path, cycles=hourly_cycles + other_cycles, work_times=work_times
        ),
    )
    # Lot 3 needs the last hour of this week, 4166 weeks of forty hours, three days and 98 minutes.
    lot_3_finish = parse_ts("2024-03-11 09:38") + timedelta(weeks=4166, days=3)
    assert collect_tuples(
        forecast, "lot", "state", "remaining", "expected_finish", "finish_if_resumed"
    ) == [
        (1, "abandoned", 2, None, lot_3_finish + timedelta(minutes=30)),
        (3, "open_ended", 9_999_998, lot_3_finish, None),
        (4, "open_ended", 2**62 - 1, None, None),
        (7, "running", 6, parse_ts("2024-03-11 14:00:00"), None),
    ]


def test_lot_completion_handles_missing_cycles_and_part_counter_resets(spark, tmp_path):
    part_counts_by_lot = {1: [1, 2, 10], 2: [4, 6, 1, 4], 3: [4, 6, None, 1, 3]}
    cycles = [
        cycle(
            10 * lot + step,
            f"1{step}:00",
            mkey=lot,
            lot=lot,
            plan_count=10,
            part_count=count,
        )
        for lot, counts in part_counts_by_lot.items()
        for step, count in enumerate(counts)
    ]
    assert collect_tuples(
        lot_finish_forecast(spark, write_tables(tmp_path, cycles=cycles)),
        "lot",
        "pieces",
    ) == [(3, 9)]


def test_paused_lot_is_queued_behind_running_lot_when_likely_to_resume(spark, tmp_path):
    lots = [1, 2, 3, 1, 2, 3, 4, 5]
    cycles = [
        cycle(
            seq,
            f"08:0{seq}",
            lot=lot,
            plan_count=11 if lot == 5 else 2,
            part_count=None,
        )
        for seq, lot in enumerate(lots)
    ]
    forecast = lot_finish_forecast(spark, write_tables(tmp_path, cycles=cycles))
    actual = collect_tuples(
        forecast, "lot", "state", "resume_chance", "expected_finish"
    )
    assert actual == [
        (4, "queued", 0.6, parse_ts("08:18")),
        (5, "running", None, parse_ts("08:17")),
    ]


def test_lot_finish_backtest_is_accurate_for_every_state_including_abandoned(
    spark, medium_dir
):
    tables = Tables.read(spark, medium_dir)
    backtest = as_pandas(
        forecast_lot_finish(
            tables.between(date.min, FIRST_TEST_DAY - timedelta(days=1))
        )
    )
    final = as_pandas(forecast_lot_finish(tables))
    backtest["finished"] = backtest.merge(
        final, "left", ["ent_id", "lot"]
    ).state_y.isna()
    backtest["promised"] = backtest.expected_finish <= final.as_of[0]

    assert {"running", "abandoned"} <= set(backtest.state)
    assert (backtest.promised == backtest.finished).groupby(
        backtest.state
    ).mean().min() >= 0.8
    assert (
        backtest[backtest.promised].finished.mean() >= 0.85
        and backtest[backtest.finished].promised.mean() >= 0.85
    )


def test_lot_finish_forecast_beats_linear_extrapolation(spark, medium_dir):
    tables = Tables.read(spark, medium_dir)
    forecast = forecast_lot_finish(tables.between(date.min, date(2024, 3, 7))).join(
        tables.enterprises, "ent_id"
    )
    outcomes = (
        run_reference_sql("lot_progress", medium_dir)
        .to_pandas()
        .dropna(subset="plan_reached_at")
    )
    outcomes = outcomes[
        ["ent_code", "lot", "plan_count", "first_start", "plan_reached_at"]
    ]
    lots = as_pandas(forecast.where(F.col("state") == "running")).merge(outcomes)

    extrapolated_finish = (
        lots.as_of + (lots.as_of - lots.first_start) * lots.remaining / lots.pieces
    )
    assert len(lots) >= 15
    baseline_error = (extrapolated_finish - lots.plan_reached_at).abs().median()
    assert (
        lots.expected_finish - lots.plan_reached_at
    ).abs().median() < baseline_error / 2
