"""Registry of the queries, batch jobs and streaming jobs that run on a directory of tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spindlebook.jobs import (
    cycle_history,
    daily_report,
    dispatch,
    late_cycles,
    lot_totals,
    reader_export,
    repairs,
    report_export,
    report_store,
    validation,
)
from spindlebook.plans.models import (
    breaks,
    cutting,
    lot_finish,
    machining_time,
    outlier_risk,
    output_forecast,
    peer_groups,
    setup_effects,
)
from spindlebook.plans.production import (
    cells,
    equipment,
    lots,
    machine_days,
    programs,
    service,
    shop_load,
)
from spindlebook.plans.quality import collectors, coverage
from spindlebook.plans.report import (
    delivery,
    detail,
    outliers,
    requests,
    sections,
    settings,
    timeliness,
)
from spindlebook.plans.setups import audit, causes, distribution, fences, rates
from spindlebook.streaming import cycles, machines, messages, request_health


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Called as (spark, data_dir).
QUERIES = _index_by_name(
    detail.detail_report,
    detail.detail_layout,
    outliers.lot_setup_stats,
    outliers.detail_report_with_stats,
    outliers.setup_outliers,
    sections.summary_report,
    sections.break_report,
    settings.subscriber_list,
    settings.registered_recipients,
    settings.recipient_addresses,
    settings.enterprise_settings,
    requests.decoded_report_requests,
    requests.decoded_dispatch_requests,
    delivery.undelivered_reports,
    delivery.recipient_daily_digest,
    timeliness.premature_reports,
    causes.setup_outliers_net_of_breaks,
    causes.top_setup_loss_machines,
    causes.outlier_streaks,
    rates.outlier_rate_trend,
    rates.fence_sensitivity,
    fences.whole_lot_outliers,
    fences.trailing_baseline_outliers,
    fences.trimmed_setup_fences,
    distribution.setup_time_histogram,
    distribution.approx_setup_quantiles,
    distribution.program_duration_quantiles,
    distribution.program_changeovers,
    audit.cycle_audit_sample,
    machine_days.machine_day_time_text,
    machine_days.machine_day_utilisation,
    machine_days.shift_output,
    equipment.machine_day_effectiveness,
    equipment.machine_reliability,
    shop_load.hourly_shop_load,
    shop_load.peak_running_machines,
    shop_load.shop_stoppages,
    lots.machine_lot_runs,
    lots.lot_progress,
    programs.program_machine_benchmark,
    programs.approx_frequent_programs,
    service.weekly_summary_rollup,
    service.approx_active_counts,
    cells.machine_cells,
    coverage.unreported_cycles,
    coverage.summary_reconciliation,
    coverage.machine_first_cycles,
    coverage.silent_machine_days,
    collectors.overlapping_cycles,
    collectors.part_counter_gaps,
    collectors.collector_delays,
    collectors.machine_name_history,
    cutting.tool_wear_trend,
    cutting.machining_drift_alarms,
    cutting.cycle_anomaly_scores,
    setup_effects.setup_machine_program_effects,
    machining_time.machining_time_model,
    outlier_risk.setup_outlier_risk,
    output_forecast.daily_output_forecast,
    peer_groups.machine_profile_clusters,
    breaks.inferred_break_times,
    lot_finish.lot_finish_forecast,
)

# Called as (spark, data_dir, out_dir).
JOBS = _index_by_name(
    dispatch.scheduled_report_run,
    dispatch.dispatch_job,
    daily_report.daily_report_job,
    daily_report.report_outbox,
    report_export.requested_report_export,
    report_store.report_backfill,
    report_store.loose_code_report_run,
    late_cycles.report_rerun_after_late_cycles,
    reader_export.detail_reader_export,
    reader_export.summary_reader_export,
    reader_export.break_reader_export,
    cycle_history.cycle_history_load,
    validation.cycle_validation,
    repairs.cycle_history_repair,
    repairs.lot_summary_rebuild,
    lot_totals.lot_totals_upsert,
)

# Called as (spark, data_dir, out_dir, pace).
STREAMS = _index_by_name(
    messages.stream_dispatch_job,
    messages.stream_report_job,
    request_health.stream_request_health,
    cycles.stream_cycle_dedup,
    cycles.stream_setup_outliers,
    cycles.stream_hourly_output,
    machines.stream_machine_status,
    machines.stream_machine_sessions,
)
