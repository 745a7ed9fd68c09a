"""Fan out dispatches to the job queue, and run the daily pipeline that processes the queued requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.jobs.daily_report import ReportService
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
from spindlebook.sinks.messages import (
    MESSAGE_KEY,
    get_message_table,
    filter_new_deliveries,
    with_publish_date,
)
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import BIGINT, INT, MESSAGES_SCHEMA, TEXT, columns
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize, prepare_output_folder

DISPATCH_STATUS_SCHEMA = columns(request_id=BIGINT, status=INT, reason=TEXT)


class Dispatcher:
    """Manages the job queue and dispatch status table in one output directory."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.queue = get_message_table(spark, out_dir, "job_queue", QUEUE_SCHEMA)
        self.status = get_message_table(
            spark, out_dir, "dispatch_status", DISPATCH_STATUS_SCHEMA
        )

    def dispatch(self, deliveries: DataFrame, ref_codes: DataFrame) -> None:
        """Enqueue one report request per subscriber for each dispatch that has no status yet.

        The status is written last, so an interrupted dispatch is retried and its partial output is overwritten.
        """
        dispatches = materialize(
            with_publish_date(
                decode_dispatches(filter_new_deliveries(deliveries, self.status))
            )
        )
        dispatch_keys = dispatches.select(*MESSAGE_KEY)
        requests = with_publish_date(
            fan_out_dispatches(dispatches, list_subscriptions(ref_codes))
        )
        self.queue.write(
            requests, dispatch_keys.withColumnRenamed("request_id", "dispatch_id")
        )
        self.status.write(assign_dispatch_status(dispatches), dispatch_keys)


def dispatch_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fan out all dispatches to the job queue and return the details of the queued requests."""
    tables = Tables.read(spark, data_dir)
    dispatcher = Dispatcher(spark, prepare_output_folder(spark, out_dir, "dispatch"))
    dispatcher.dispatch(tables.dispatch_requests, tables.ref_codes)
    return describe_queue(dispatcher.queue.read())


def scheduled_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Run the daily pipeline from dispatch to outbox, and return the outcome per dispatch and enterprise.

    Each stage processes only the messages that have no status, so the run can be restarted at any point.
    """
    tables = Tables.read(spark, data_dir, options)
    out_dir = prepare_output_folder(spark, out_dir, "scheduled-run")
    dispatcher = Dispatcher(spark, out_dir)
    service = ReportService(spark, out_dir, letterhead)
    dispatcher.dispatch(tables.dispatch_requests, tables.ref_codes)
    queue = dispatcher.queue.read()
    service.answer_new(queue.select(*MESSAGES_SCHEMA.names), tables)

    outcome_cols = [
        "report_date",
        "status",
        "reason",
        "to_header",
        "detail_rows",
        "outliers",
    ]
    return (
        queue.join(service.status.read(), list(MESSAGE_KEY))
        .groupBy("dispatch_id", "ent_id", *outcome_cols)
        .agg(F.count("*").alias("messages"))
        .select(
            F.col("dispatch_id").alias("request_id"),
            "ent_id",
            "messages",
            *outcome_cols
        )
    )
