"""Detection of late-arriving cycles and reports requested before their data was complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S, utc_to_factory_time, seconds
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import PrecedingMax, RunningSum
from spindlebook.plans.report.cycles import REPORT_KEY, get_report_cycles
from spindlebook.plans.report.requests import decode_requests
from spindlebook.sources.tables import Tables

LATE_AFTER_S = 12 * HOUR_S


def find_late_cycles(cycles: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Return the `seq` of cycles that started over `late_after_s` before the latest start seen for their enterprise."""
    valid_cycles = cycles.where(all_not_null("ent_code", "start_ts"))
    arrivals = Groups.of(valid_cycles, ["ent_code"], ["seq"], size=cycles.count())
    running_max_df = arrivals.with_running(latest_start=PrecedingMax("start_ts")).rows
    return running_max_df.where(
        F.col("latest_start") - F.col("start_ts") > seconds(late_after_s)
    ).select("seq")


def find_premature_requests(tables: Tables) -> DataFrame:
    """Return requests published before all cycles in their report had ended.

    Cycle ends and requests are unioned into one timeline per report with a running count of ended cycles,
    so each report is read once regardless of how often it was requested.
    """
    end_events = get_report_cycles(tables).select(
        *REPORT_KEY,
        F.col("end_ts").alias("at"),
        F.lit(False).alias("is_request"),
        F.col("seq").alias("id"),
    )
    request_events = decode_requests(tables.report_requests).select(
        *REPORT_KEY,
        utc_to_factory_time(F.col("published_at")),
        F.lit(True),
        "request_id",
    )
    event_time = F.col("at")
    is_end = ~F.col("is_request")
    max_rows = tables.cycle_count + tables.report_requests.count()
    timeline = (
        Groups.of(
            end_events.union(request_events),
            REPORT_KEY,
            ["at", "is_request", "id"],
            size=max_rows,
            identity="id",
        )
        # Null end times sort first, so those cycles count as ended before any request.
        .with_running(ended=RunningSum(is_end.cast("int"))).with_totals(
            detail_rows=F.count_if(is_end),
            complete_at=F.max(F.when(is_end, event_time)),
        )
    )
    missed_rows = F.col("detail_rows") - F.col("ended")
    return timeline.rows.where(~is_end & (missed_rows > 0)).select(
        F.col("id").alias("request_id"),
        *REPORT_KEY,
        event_time.alias("asked_at"),
        "detail_rows",
        missed_rows.alias("missed_rows"),
        "complete_at",
    )


def premature_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were published before their report was complete and should be resubmitted."""
    return find_premature_requests(Tables.read(spark, data_dir))
