"""Per-recipient report digests and detection of undelivered reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.addresses import mailbox, split_addresses
from spindlebook.functions.clock import strict_date
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.outliers import get_flagged_cycles
from spindlebook.plans.report.requests import decode_dispatches, decode_requests
from spindlebook.plans.report.sections import (
    list_available_reports,
    list_summarised_days,
)
from spindlebook.plans.report.settings import get_enterprise_recipients
from spindlebook.sources.tables import Tables


def find_undelivered_reports(tables: Tables) -> DataFrame:
    """Return available reports that were never sent to their registered recipients, with the reason.

    A dispatch applies to every enterprise that has recipients, so dispatches are counted per day instead of
    being fanned out per enterprise.
    """

    def count_sends(override_col: str, suffix: str) -> list[Column]:
        return [
            F.count_if(F.isnull(override_col)).alias(f"direct_{suffix}"),
            F.count(override_col).alias(f"redirected_{suffix}"),
        ]

    request_counts = (
        decode_requests(tables.report_requests)
        .groupBy(*REPORT_KEY)
        .agg(*count_sends("recv_email_addr", "requests"))
    )
    dispatch_counts = (
        decode_dispatches(tables.dispatch_requests)
        .groupBy(strict_date(F.col("report_date")).alias("report_date"))
        .agg(*count_sends("only_receive_email", "dispatches"))
    )
    reports = lookup_join(
        list_available_reports(tables), get_enterprise_recipients(tables), ["ent_id"]
    )
    reports = lookup_join(
        lookup_join(reports, request_counts, REPORT_KEY, "left"),
        dispatch_counts,
        ["report_date"],
        "left",
    ).fillna(0)

    has_recipients = F.col("recipients").isNotNull()
    is_delivered = has_recipients & (
        F.col("direct_requests") + F.col("direct_dispatches") > 0
    )
    n_redirected = F.col("redirected_requests") + F.when(
        has_recipients, F.col("redirected_dispatches")
    ).otherwise(0)
    reason = (
        F.when(~has_recipients, "no_recipient")
        .when(n_redirected > 0, "redirected_only")
        .otherwise("never_requested")
    )
    return reports.where(~is_delivered).select(
        *REPORT_KEY,
        reason.alias("reason"),
        n_redirected.alias("redirected_sends"),
        "detail_rows",
    )


def build_recipient_digests(tables: Tables) -> DataFrame:
    """Aggregate reports per recipient address and day, identifying the enterprise with the most outliers."""
    reports = (
        get_flagged_cycles(tables)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("detail_rows"),
            F.count_if("is_outlier").alias("outliers"),
        )
        .join(list_summarised_days(tables), list(REPORT_KEY), "semi")
    )
    mailboxes = F.array_remove(
        F.array_distinct(F.transform(split_addresses(F.col("recipients")), mailbox)), ""
    )
    addresses = get_enterprise_recipients(tables).select(
        "ent_id", mailboxes.alias("addresses")
    )
    return (
        lookup_join(reports, addresses, ["ent_id"])
        .withColumn("address", F.explode("addresses"))
        .groupBy("address", "report_date")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("detail_rows").alias("detail_rows"),
            F.sum("outliers").alias("outliers"),
            F.min_by("ent_id", F.struct(-F.col("outliers"), "ent_id")).alias(
                "worst_ent_id"
            ),
        )
    )


def undelivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that have data but were never sent to their registered recipients."""
    return find_undelivered_reports(Tables.read(spark, data_dir))


def recipient_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recipient and day summarising all of that recipient's reports."""
    return build_recipient_digests(Tables.read(spark, data_dir))
