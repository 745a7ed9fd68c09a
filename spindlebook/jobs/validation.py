"""Validate cycles against row-level data quality rules and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.sinks.parquet import overwrite_table
from spindlebook.sources.tables import read_table
from spindlebook.storage import prepare_output_folder

# Most machines record timestamps in whole seconds, so a cycle's start and end may each be off by up to a second.
PERIOD_TOLERANCE_MS = 2000
DURATIONS = ("period_ms", "active_ms", "idle_ms")


def cycle_rules() -> dict[str, Column]:
    """Return a mapping from each rule name to the condition under which a cycle violates it."""
    start = F.col("start_ts")
    end = F.col("end_ts")
    period = F.col("period_ms")
    elapsed_ms = (end - start).cast("decimal(18,6)") * 1000
    return {
        "missing_key": ~all_not_null("ent_code", "mkey"),
        "missing_time": ~all_not_null("start_ts", "end_ts"),
        "missing_duration": ~all_not_null(*DURATIONS),
        "negative_duration": F.least(*DURATIONS) < 0,
        "not_forward": end <= start,
        "active_above_period": F.col("active_ms") > period,
        "period_mismatch": F.abs(elapsed_ms - period) > PERIOD_TOLERANCE_MS,
    }


def split_by_rules(
    df: DataFrame, rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and invalid rows with their `broken_rules`. A null condition is not a violation."""
    is_invalid = F.greatest(*rules.values(), F.lit(False))
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        "broken_rules", violations
    )


def cycle_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid and quarantined cycles, and return one row per cycle and violated rule."""
    out_dir = prepare_output_folder(spark, out_dir, "validation")
    valid_df, invalid_df = split_by_rules(
        read_table(spark, data_dir, "cycles"), cycle_rules()
    )
    overwrite_table(valid_df, f"{out_dir}/clean_cycles")
    quarantined_df = overwrite_table(invalid_df, f"{out_dir}/quarantined_cycles")
    return quarantined_df.select(
        "seq", F.explode("broken_rules").alias("rule_name"), "mkey"
    )
