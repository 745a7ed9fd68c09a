"""Request validation, response statuses and email composition for successful requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spindlebook.functions.addresses import split_addresses
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.settings import get_enterprise_recipients
from spindlebook.sources.schemas import BIGINT, DATE, TEXT, columns
from spindlebook.sources.tables import Tables

OK = 200
NO_CONTENT = 204
BAD_REQUEST = 400

# Templates for the email subject and attachment file name. %1$s is the enterprise name and %2$s the date.
SUBJECT_TEMPLATE = "%1$s 일일 가공 리포트 (%2$s)"
FILE_NAME_TEMPLATE = "%2$s %1$s 일일가공리포트.%3$s"

MAIL_SCHEMA = columns(
    request_id=BIGINT,
    ent_id=BIGINT,
    report_date=DATE,
    sender=TEXT,
    to_header=TEXT,
    recipients=ArrayType(TEXT),
    subject=TEXT,
    file_name=TEXT,
    body=TEXT,
)


@dataclass(frozen=True)
class MailConfig:
    """Email settings configurable by the service operator."""

    sender: str = "reports@example.com"
    greeting: str = "안녕하세요. 요청하신 일일 가공 리포트를 보내 드립니다."
    file_extension: str = "xlsx"


DEFAULT_MAIL_CONFIG = MailConfig()


def validate_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Resolve recipients for decoded requests and set `refusal` on those that fail before the report lookup.

    An enterprise with a null name is treated as unknown. An empty, non-null recipient list is accepted.
    """
    rejection_reason = (
        F.when(~F.col("valid"), "bad_request")
        .when(F.col("ent_name").isNull(), "unknown_enterprise")
        .when(F.col("to_header").isNull(), "no_recipient")
    )
    return (
        lookup_join(requests, get_enterprise_recipients(tables), ["ent_id"], "left")
        .withColumn("to_header", F.coalesce("recv_email_addr", "recipients"))
        .withColumn("refusal", rejection_reason)
        .drop("recipients")
    )


def assign_request_status(
    validated_requests: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add `status` and `reason` to validated requests.

    `reports` has one row of metrics, including `detail_rows`, per available report. These metrics and
    `to_header` are populated for successful requests and null for all others.
    """
    reason = F.coalesce(
        "refusal", F.when(F.col("detail_rows").isNull(), "no_data").otherwise("ok")
    )
    success_columns = [
        "to_header",
        *(name for name in reports.columns if name not in REPORT_KEY),
    ]
    return (
        lookup_join(validated_requests, reports, REPORT_KEY, "left")
        .withColumn("reason", reason)
        .withColumn("status", _status_for_reason(F.col("reason")))
        .withColumns(
            {
                name: F.when(F.col("status") == OK, F.col(name))
                for name in success_columns
            }
        )
    )


def assign_dispatch_status(dispatches: DataFrame) -> DataFrame:
    """Add `status` and `reason` to decoded dispatches. A dispatch fails only if it could not be decoded."""
    reason = F.when(F.col("valid"), "ok").otherwise("bad_request")
    return dispatches.withColumns(
        {"status": _status_for_reason(reason), "reason": reason}
    )


def _status_for_reason(reason: Column) -> Column:
    return (
        F.when(reason == "ok", OK)
        .when(reason == "bad_request", BAD_REQUEST)
        .otherwise(NO_CONTENT)
    )


def compose_mail(
    responses: DataFrame, footer: str, mail_config: MailConfig = DEFAULT_MAIL_CONFIG
) -> DataFrame:
    """Return successful requests with the `MAIL_SCHEMA` columns added. `footer` is appended to each body."""
    ent_name = F.col("ent_name")
    report_date = F.col("report_date").cast("string")
    file_name = F.format_string(
        FILE_NAME_TEMPLATE, ent_name, report_date, F.lit(mail_config.file_extension)
    )
    body = F.concat(
        F.lit(f"{mail_config.greeting}\n\n첨부 파일은 "),
        file_name,
        F.lit(f" 입니다.\n\n{footer}"),
    )
    return responses.where(F.col("status") == OK).withColumns(
        {
            "sender": F.lit(mail_config.sender),
            "recipients": split_addresses(F.col("to_header")),
            "subject": F.format_string(SUBJECT_TEMPLATE, ent_name, report_date),
            "file_name": file_name,
            "body": body,
        }
    )
