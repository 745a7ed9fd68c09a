"""Load raw cycles into a table partitioned by report date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import has_report_day
from spindlebook.sinks.parquet import KeyedTable, overwrite_table
from spindlebook.sources.schemas import CYCLES_SCHEMA, DATE, columns
from spindlebook.sources.tables import read_table
from spindlebook.storage import prepare_output_folder

HISTORY_SCHEMA = columns(CYCLES_SCHEMA, report_date=DATE)


def load_history(cycles: DataFrame, out_dir: str) -> DataFrame:
    """Write each cycle once, unchanged, and return all stored cycles.

    Cycles that fall outside any report day are quarantined and returned with a null `report_date`.
    """
    start_ts = F.col("start_ts")
    has_report_date = F.coalesce(has_report_day(start_ts), F.lit(False))
    history = KeyedTable(
        cycles.sparkSession,
        out_dir,
        "cycle_history",
        HISTORY_SCHEMA,
        "report_date",
        ["ent_code", "seq"],
    )
    history.write(
        cycles.where(has_report_date).withColumn("report_date", start_ts.cast("date"))
    )
    quarantine = overwrite_table(
        cycles.where(~has_report_date), f"{out_dir}/cycles_without_day"
    )
    return history.read().unionByName(quarantine, allowMissingColumns=True)


def control_totals(history: DataFrame) -> DataFrame:
    """Compute counts and sums per report date for reconciling a load with its source."""
    # Pre-aggregate by machine before the distinct counts, since a day has far fewer machines than cycles.
    machine_totals = history.groupBy("report_date", "ent_code", "mkey").agg(
        F.count("*").alias("n_cycles"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.sum("period_ms").alias("period_ms"),
    )
    return machine_totals.groupBy("report_date").agg(
        F.sum("n_cycles").alias("n_cycles"),
        F.count_distinct("ent_code").alias("n_codes"),
        F.count_distinct("mkey").alias("n_machines"),
        F.min("min_seq").alias("min_seq"),
        F.max("max_seq").alias("max_seq"),
        F.sum("period_ms").alias("period_ms"),
    )


def cycle_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cycle history by report date and return control totals for the stored data."""
    cycles = read_table(spark, data_dir, "cycles")
    return control_totals(
        load_history(cycles, prepare_output_folder(spark, out_dir, "cycle-history"))
    )
