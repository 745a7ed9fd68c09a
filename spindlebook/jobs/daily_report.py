"""Process report requests: write the reports, add emails to the outbox and record each request's status.

This module does not send email. A separate mailer reads the outbox and locates each attachment by its `bundle_path`.
"""

import json
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.messages import wrap
from spindlebook.jobs.report_store import SECTION_COUNTS_SCHEMA, ReportStore
from spindlebook.plans.report.answers import (
    DEFAULT_MAIL_CONFIG,
    MAIL_SCHEMA,
    MailConfig,
    validate_requests,
    compose_mail,
    assign_request_status,
)
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.requests import decode_requests
from spindlebook.plans.report.sections import list_available_reports
from spindlebook.plans.report.settings import get_version_history
from spindlebook.sinks.messages import (
    MESSAGE_KEY,
    get_message_table,
    filter_new_deliveries,
    with_publish_date,
)
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import BIGINT, DATE, INT, TEXT, columns
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize, prepare_output_folder

OUTCOME_SCHEMA = columns(
    columns(
        request_id=BIGINT,
        ent_id=BIGINT,
        report_date=DATE,
        status=INT,
        reason=TEXT,
        to_header=TEXT,
    ),
    SECTION_COUNTS_SCHEMA,
)


class ReportSink(Protocol):
    """Storage interface for the reports that outbox emails reference."""

    def write(self, tables: Tables, wanted: DataFrame) -> DataFrame:
        """Write the reports in `wanted` that have data, and return their row counts per section."""

    def bundle_path(self) -> Column:
        """Return the report path within the output directory for a row's `ent_id` and `report_date`."""


class ReportService:
    """Manages the reports, outbox and status table in one output directory. The default sink is a `ReportStore`."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
        store: ReportSink | None = None,
    ):
        self.letterhead = letterhead
        self.store = store or ReportStore(spark, out_dir)
        self.outbox = get_message_table(
            spark, out_dir, "outbox", columns(MAIL_SCHEMA, bundle_path=TEXT)
        )
        self.status = get_message_table(
            spark, out_dir, "request_status", OUTCOME_SCHEMA
        )

    def answer(self, deliveries: DataFrame, tables: Tables) -> None:
        """Process each request once, overwriting any previous result for the same request.

        Each report is generated once, even if several requests ask for it. The status is written last, so any
        request with a status has been fully processed.
        """
        validated, report_keys = _validate_requests(deliveries, tables)
        outcomes = materialize(
            assign_request_status(validated, self.store.write(tables, report_keys))
        )
        message_keys = outcomes.select(*MESSAGE_KEY)
        self.post(outcomes, message_keys, tables)
        self.status.write(outcomes, message_keys)

    def answer_new(self, deliveries: DataFrame, tables: Tables) -> None:
        """Process only the requests that have no status yet, leaving existing results unchanged."""
        self.answer(filter_new_deliveries(deliveries, self.status), tables)

    def post(
        self, outcomes: DataFrame, message_keys: DataFrame, tables: Tables
    ) -> None:
        """Write emails for successful requests to the outbox, replacing any existing rows for `message_keys`."""
        emails = compose_mail(outcomes, get_version_history(tables), self.letterhead)
        self.outbox.write(
            emails.withColumn("bundle_path", self.store.bundle_path()), message_keys
        )


def _validate_requests(
    deliveries: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return all requests with their validation results, and the distinct report keys of the accepted ones."""
    validated = materialize(
        with_publish_date(validate_requests(decode_requests(deliveries), tables))
    )
    accepted = validated.where(
        F.col("refusal").isNull() & F.col("report_date").isNotNull()
    )
    return validated, materialize(accepted.select(*REPORT_KEY).distinct())


def build_request_message(
    spark: SparkSession, request: dict, sent_at: datetime | None = None
) -> DataFrame:
    """Build a request message published at `sent_at` (UTC, default now). Its id is a hash of the payload and date."""
    payload = F.lit(json.dumps(request, sort_keys=True, default=str))
    published_at = F.lit(
        (sent_at or datetime.now(UTC)).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")
    return spark.range(1, numPartitions=1).select(
        F.xxhash64(payload, published_at.cast("date")).alias("request_id"),
        published_at.alias("published_at"),
        wrap(payload).alias("data"),
    )


def daily_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Process all report requests and return the status table."""
    tables = Tables.read(spark, data_dir, options)
    service = ReportService(
        spark, prepare_output_folder(spark, out_dir, "daily-report"), letterhead
    )
    service.answer(tables.report_requests, tables)
    return service.status.read().select(*OUTCOME_SCHEMA.names)


def answer_plain_request(
    spark: SparkSession,
    data_dir: str,
    request: dict,
    out_dir: str | None = None,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Process a single request that has no message envelope and return its status row.

    Example request: `{"ent_id": 7, "report_date": "2024-03-05"}`. Repeating a request on the same UTC day
    overwrites the previous result.
    """
    message = build_request_message(spark, request)
    service = ReportService(
        spark, prepare_output_folder(spark, out_dir, "daily-report"), letterhead
    )
    service.answer(message, Tables.read(spark, data_dir, options))
    return service.status.read(with_publish_date(message).select(*MESSAGE_KEY)).select(
        *OUTCOME_SCHEMA.names
    )


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    letterhead: MailConfig = DEFAULT_MAIL_CONFIG,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Write only the emails for successful requests and return the outbox. A separate backfill writes the reports."""
    tables = Tables.read(spark, data_dir, options)
    service = ReportService(
        spark, prepare_output_folder(spark, out_dir, "outbox"), letterhead
    )
    validated, report_keys = _validate_requests(tables.report_requests, tables)
    outcomes = assign_request_status(
        validated, list_available_reports(tables.for_reports(report_keys))
    )
    service.post(outcomes, validated.select(*MESSAGE_KEY), tables)
    return service.outbox.read().select(*MAIL_SCHEMA.names)
