"""Settings table lookups: report recipients, version history and the outlier multiplier."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.addresses import is_well_formed, mailbox, split_addresses
from spindlebook.functions.numbers import leading_id
from spindlebook.operators.groups import number_rows
from spindlebook.operators.joins import lookup_join
from spindlebook.sources.tables import Tables, read_table

# Group codes in the settings table, and the key used for service-wide settings.
RECIPIENTS_GROUP = "proc_report_recvs"
VERSION_HISTORY_GROUP = "proc_report_ver_hist"
MULTIPLIER_GROUP = "proc_report_const"
SERVICE_KEY = "1"


def get_outlier_multiplier(tables: Tables) -> float:
    """Return the multiplier k for the outlier fence, Q3 + k * IQR."""
    value = F.col("value_num")
    configured_k = _get_service_setting(
        tables.ref_codes, MULTIPLIER_GROUP, F.when(F.abs(value) < math.inf, value)
    )
    return float(tables.options.default_k if configured_k is None else configured_k)


def get_version_history(tables: Tables) -> str:
    """Return the version history text appended to every email."""
    return (
        _get_service_setting(
            tables.ref_codes, VERSION_HISTORY_GROUP, F.col("value_str")
        )
        or ""
    )


def _get_service_setting(
    ref_codes: DataFrame, group_code: str, value: Column
) -> float | str | None:
    """Look up a service-wide setting. If it has duplicates, take the minimum so the result is deterministic."""
    setting_df = ref_codes.where(
        (F.col("grp_cd") == group_code) & (F.col("cd") == SERVICE_KEY)
    )
    min_row = setting_df.select(value.alias("value")).dropna().orderBy("value").first()
    return None if min_row is None else min_row.value


def list_registrations(ref_codes: DataFrame) -> DataFrame:
    """Return every stored recipient list with the enterprise ID parsed from its key."""
    return ref_codes.where(F.col("grp_cd") == RECIPIENTS_GROUP).select(
        "grp_cd",
        leading_id(F.col("cd")).alias("ent_id"),
        F.col("cd_name").alias("ent_name"),
        F.col("value_str").alias("recipients"),
    )


def list_subscribers(ref_codes: DataFrame) -> DataFrame:
    """Return registrations with a non-null (possibly empty) recipient list. Duplicate registrations are kept."""
    return list_registrations(ref_codes).where(F.col("recipients").isNotNull())


def get_enterprise_recipients(tables: Tables) -> DataFrame:
    """Return each enterprise's name and recipient list, taking the lexicographic minimum if there are several."""
    recipient_lists = (
        list_subscribers(tables.ref_codes)
        .groupBy("ent_id")
        .agg(F.min("recipients").alias("recipients"))
    )
    return lookup_join(
        tables.enterprises.select("ent_id", "ent_name"),
        recipient_lists,
        ["ent_id"],
        "left",
    )


def list_addresses(ref_codes: DataFrame) -> DataFrame:
    """Explode each recipient list into one row per address, flagging malformed and duplicate entries.

    First occurrences are not flagged as duplicates. A registration without a list yields one row with a null address.
    """

    def build_address_struct(address: Column, index: Column) -> Column:
        return F.struct(
            mailbox(address).alias("mailbox"),
            (index + 1).alias("address_no"),
            address.alias("address"),
        )

    # Sorting each list by mailbox makes duplicates adjacent, so they can be detected without a shuffle.
    def flag_duplicate(entry: Column, index: Column) -> Column:
        return entry.withField(
            "repeated", F.get("pieces", index - 1)["mailbox"] == entry["mailbox"]
        )

    return (
        list_registrations(ref_codes)
        .withColumn(
            "pieces",
            F.sort_array(
                F.transform(split_addresses(F.col("recipients")), build_address_struct)
            ),
        )
        .select(
            "ent_id", "ent_name", F.inline_outer(F.transform("pieces", flag_duplicate))
        )
        .withColumn("well_formed", is_well_formed(F.col("address")))
        .select(
            "ent_id", "ent_name", "address_no", "address", "well_formed", "repeated"
        )
        .fillna(False)
    )


def subscriber_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enterprises targeted by a dispatch, numbered in ID order."""
    subscribers = list_subscribers(read_table(spark, data_dir, "ref_codes")).drop(
        "recipients"
    )
    return number_rows(subscribers, ["grp_cd"], ["ent_id", "ent_name"]).select(
        "row_no", "ent_id", "ent_name"
    )


def registered_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with their raw recipient lists, numbered in ID order. Those without a list get no email."""
    sort_cols = ["ent_id", "ent_name", "recipients"]
    registrations = list_registrations(read_table(spark, data_dir, "ref_codes"))
    return number_rows(registrations, ["grp_cd"], sort_cols).select(
        "row_no", *sort_cols
    )


def recipient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered address as passed to the mailer, flagging malformed and duplicate entries."""
    return list_addresses(read_table(spark, data_dir, "ref_codes"))


def enterprise_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients, version history and outlier multiplier for each enterprise's reports."""
    tables = Tables.read(spark, data_dir)
    return get_enterprise_recipients(tables).withColumns(
        {
            "version_history": F.lit(get_version_history(tables)),
            "k": F.lit(get_outlier_multiplier(tables)),
        }
    )
