"""Streaming jobs that fan out dispatches to the job queue and process report requests into reports and emails."""

from pyspark.sql import DataFrame, SparkSession

from spindlebook.jobs.daily_report import OUTCOME_SCHEMA, ReportService
from spindlebook.jobs.dispatch import DISPATCH_STATUS_SCHEMA
from spindlebook.jobs.report_store import ReportStore
from spindlebook.plans.report.answers import (
    DEFAULT_MAIL_CONFIG,
    MailConfig,
    assign_dispatch_status,
)
from spindlebook.plans.report.requests import (
    QUEUE_SCHEMA,
    decode_dispatches,
    describe_queue,
    list_subscriptions,
    fan_out_dispatches,
)
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.tables import Tables, read_stream, read_table, table_path
from spindlebook.storage import materialize, prepare_output_folder
from spindlebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    each_batch,
    run_streams,
)


def stream_dispatch_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Fan out incoming dispatches to the job queue, and return the decoded queued requests.

    The queue is the `report_requests` table in the output directory, so `stream_report_job` can consume it.
    Spark's file sink commits each micro-batch exactly once. Redeliveries are deduplicated using one state row
    per dispatch, so state grows by about one row a day. Subscriptions are read once at the start of the run.
    """
    out_dir = prepare_output_folder(spark, out_dir, "dispatch-stream")
    queue_path = table_path(out_dir, "report_requests")
    status_path = table_path(out_dir, "dispatch_status")
    dispatches = decode_dispatches(
        read_stream(spark, data_dir, "dispatch_requests", pace.files_per_batch)
    )
    requests = fan_out_dispatches(
        dispatches,
        materialize(list_subscriptions(read_table(spark, data_dir, "ref_codes"))),
    )
    statuses = assign_dispatch_status(dispatches).select(*DISPATCH_STATUS_SCHEMA.names)
    run_streams(
        out_dir,
        pace,
        job_queue=requests.writeStream.format("parquet").option("path", queue_path),
        dispatch_status=statuses.writeStream.format("parquet").option(
            "path", status_path
        ),
    )
    return describe_queue(spark.read.schema(QUEUE_SCHEMA).parquet(queue_path))


def stream_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    queue_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Process report requests, rereading the source tables for each micro-batch, and return the status table.

    A redelivered request does not trigger a duplicate email. If `queue_dir` is set to the output directory of
    `stream_dispatch_job`, requests are read from that job's queue instead of `data_dir`.
    """
    out_dir = prepare_output_folder(spark, out_dir, "report-stream")
    store = ReportStore(spark, out_dir)
    service = ReportService(spark, out_dir, letterhead, store)
    requests = read_stream(
        spark, queue_dir or data_dir, "report_requests", pace.files_per_batch
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pace.is_compaction_due(batch_id):
            for sink in (store, service.outbox, service.status):
                sink.compact(at_least=pace.compact_every)
        service.answer_new(batch_df, Tables.read(spark, data_dir, options))

    run_streams(out_dir, pace, reports=each_batch(requests, process_batch))
    return service.status.read().select(*OUTCOME_SCHEMA.names)
