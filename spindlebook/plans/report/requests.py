"""Message handling for report requests (one report) and dispatches (one report per subscriber)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import (
    factory_day,
    utc_to_factory_time,
    millisecond_text,
    strict_date,
)
from spindlebook.functions.messages import parse_json_object, unwrap, wrap
from spindlebook.functions.numbers import leading_id
from spindlebook.operators.groups import number_rows
from spindlebook.operators.joins import fan_out
from spindlebook.plans.report.settings import list_subscribers
from spindlebook.sources.schemas import BIGINT, MESSAGES_SCHEMA, columns
from spindlebook.sources.tables import Tables, read_table

# Payload fields for each message type, and the sentinel date a dispatch uses to request yesterday's reports.
REQUEST_FIELDS = ("ent_id", "report_date", "recv_email_addr")
DISPATCH_FIELDS = ("report_date", "only_receive_email")
YESTERDAY_SENTINEL = "0000-00-00"

# A queued message is a report request plus the ID of its source dispatch.
QUEUE_SCHEMA = columns(MESSAGES_SCHEMA, dispatch_id=BIGINT)


def parse_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `valid` and the payload `fields` as strings. Malformed messages get null fields without failing the job."""
    payload = F.col("_payload")
    return (
        messages.withColumn("_text", unwrap(F.col("data")))
        # The explode blocks predicate pushdown, which would otherwise parse every message again.
        .withColumn(
            "_payload", F.explode(F.array(parse_json_object(F.col("_text"), fields)))
        )
        .withColumns(
            {
                "valid": payload.isNotNull(),
                **{field: payload[field] for field in fields},
            }
        )
        .drop("_text", "_payload")
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered report requests and parse them into typed columns.

    The enterprise ID may be a JSON number or string. Invalid dates become null.
    """
    requests = parse_messages(messages.distinct(), REQUEST_FIELDS).drop("data")
    return requests.withColumns(
        {
            "ent_id": leading_id(F.col("ent_id")),
            "report_date": strict_date(F.col("report_date")),
        }
    )


def decode_dispatches(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse batch or streaming dispatches. The date stays a string for the report job to validate.

    The yesterday sentinel is resolved relative to `published_at`, so a replay requests the same date.
    """
    requested_date = F.col("report_date")
    yesterday = factory_day(F.col("published_at"), -1).cast("string")
    dispatches = parse_messages(messages.distinct(), DISPATCH_FIELDS).drop("data")
    return dispatches.withColumn(
        "report_date",
        F.when(requested_date == YESTERDAY_SENTINEL, yesterday).otherwise(
            requested_date
        ),
    )


def encode_request(ent_id: Column, report_date: Column, recipients: Column) -> Column:
    """Encode a report request payload. Recipients are included only when they override the registered list."""
    fields = [
        value.alias(key)
        for value, key in zip(
            (ent_id, report_date, recipients), REQUEST_FIELDS, strict=True
        )
    ]
    json_options = {"ignoreNullFields": "false"}
    default_json = F.to_json(F.struct(*fields[:2]), json_options)
    override_json = F.to_json(F.struct(*fields), json_options)
    return wrap(F.when(recipients.isNull(), default_json).otherwise(override_json))


def list_subscriptions(ref_codes: DataFrame) -> DataFrame:
    """Return each subscriber's `ent_id`, with a `subscription_no` to distinguish duplicate registrations."""
    return number_rows(
        list_subscribers(ref_codes).select("ent_id"), ["ent_id"], [], "subscription_no"
    )


def fan_out_dispatches(dispatches: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Create one report request per valid decoded dispatch and subscription.

    The request ID is a deterministic hash of both, so reprocessing a dispatch produces the same messages.
    """
    return fan_out(dispatches.where("valid"), subscriptions).select(
        F.xxhash64("request_id", "subscription_no", "ent_id").alias("request_id"),
        "published_at",
        encode_request(
            F.col("ent_id"), F.col("report_date"), F.col("only_receive_email")
        ).alias("data"),
        F.col("request_id").alias("dispatch_id"),
    )


def describe_queue(queue: DataFrame) -> DataFrame:
    """Parse queued messages, returning each one's dispatch ID as `request_id`."""
    parsed_df = parse_messages(queue, REQUEST_FIELDS).withColumn(
        "ent_id", leading_id(F.col("ent_id"))
    )
    return parsed_df.select(
        F.col("dispatch_id").alias("request_id"), *REQUEST_FIELDS, "data"
    )


def decoded_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded report requests with their publish timestamps in factory local time."""
    published_local = millisecond_text(
        utc_to_factory_time(F.col("published_at"))
    ).alias("published_local")
    requests = decode_requests(read_table(spark, data_dir, "report_requests"))
    return requests.select("request_id", "valid", *REQUEST_FIELDS, published_local)


def decoded_dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded dispatches with the number of subscribers each one targets."""
    tables = Tables.read(spark, data_dir)
    subscriber_count = list_subscribers(tables.ref_codes).count()
    return decode_dispatches(tables.dispatch_requests).select(
        "request_id",
        "valid",
        factory_day(F.col("published_at")).alias("local_today"),
        *DISPATCH_FIELDS,
        F.when(F.col("valid"), subscriber_count)
        .otherwise(0)
        .cast("bigint")
        .alias("subscribers"),
    )
