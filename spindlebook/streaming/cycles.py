"""Streaming jobs over machining cycles: deduplication, setup outlier detection and hourly output aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S, clock_hour, from_clock_second
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import REPORT_KEY, get_report_cycles
from spindlebook.plans.report.outliers import OUTLIERS_SCHEMA, find_outliers
from spindlebook.sinks.parquet import BatchLog, VersionedTable, partition_day
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import (
    BIGINT,
    CYCLES_SCHEMA,
    DATE,
    TEXT,
    TIMESTAMP,
    columns,
)
from spindlebook.sources.tables import Tables, read_stream, read_table
from spindlebook.storage import materialize, prepare_output_folder
from spindlebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    each_batch,
    run_streams,
)

DAY_HOUR_SCHEMA = columns(day=DATE, hour=BIGINT)
HOUR_KEY = ("day", "hour", "ent_id")
HOURLY_OUTPUT_SCHEMA = columns(
    ent_id=BIGINT,
    hour_start=TIMESTAMP,
    n_cycles=BIGINT,
    n_machines=BIGINT,
    period_ms=BIGINT,
    active_ms=BIGINT,
)
MACHINE_HOURS_SCHEMA = columns(
    DAY_HOUR_SCHEMA,
    ent_id=BIGINT,
    mkey=BIGINT,
    n_cycles=BIGINT,
    period_ms=BIGINT,
    active_ms=BIGINT,
)


def _with_day_and_hour(cycles: DataFrame) -> DataFrame:
    return cycles.withColumns(
        {"day": partition_day("start_ts"), "hour": clock_hour(F.col("start_ts"))}
    )


def stream_cycle_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the cycle stream, no matter how late duplicates arrive, and return the resulting table.

    Duplicates differ only in `seq`, so each micro-batch is compared only with stored cycles from the same hours.
    """
    out_dir = prepare_output_folder(spark, out_dir, "cycle-dedup")
    sink = BatchLog(
        spark,
        out_dir,
        "distinct_cycles",
        columns(CYCLES_SCHEMA, DAY_HOUR_SCHEMA),
        "day",
        ["hour", "seq"],
    )
    dedup_cols = [name for name in CYCLES_SCHEMA.names if name != "seq"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pace.prepare(batch_id, sink)
        incoming_df = _with_day_and_hour(
            batch_df.groupBy(*dedup_cols).agg(F.min("seq").alias("seq"))
        )
        existing_df = sink.read(
            _with_day_and_hour(batch_df).select("day", "hour").distinct(),
            before_batch=batch_id,
        )
        is_duplicate = [
            incoming_df[name].eqNullSafe(existing_df[name]) for name in dedup_cols
        ]
        sink.append(incoming_df.join(existing_df, is_duplicate, "anti"), batch_id)

    cycles = read_stream(spark, data_dir, "cycles", pace.files_per_batch)
    run_streams(out_dir, pace, distinct_cycles=each_batch(cycles, process_batch))
    return sink.read().select(*CYCLES_SCHEMA.names)


def stream_setup_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Incrementally update the setup outliers table from the cycle stream, and return it.

    A new cycle can change its lot's outlier threshold, or become its machine's first cycle and change another
    lot's. Outliers are therefore fully recomputed for each enterprise and day in a micro-batch, using the logged
    cycles for that code and day. All runs on one output directory must use the same enterprise code matching.
    """
    out_dir = prepare_output_folder(spark, out_dir, "outlier-stream")
    cycle_log = BatchLog(
        spark,
        out_dir,
        "arrived_cycles",
        columns(CYCLES_SCHEMA, day=DATE, code=TEXT),
        "day",
        ["code", "seq"],
    )
    outliers = VersionedTable(
        spark,
        out_dir,
        "setup_outliers",
        OUTLIERS_SCHEMA,
        "report_date",
        ["ent_id", "seq"],
        REPORT_KEY,
    )
    log_key_cols = [
        partition_day("start_ts").alias("day"),
        options.matched_code(F.col("ent_code")).alias("code"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pace.prepare(batch_id, cycle_log, outliers)
        tables = Tables.read(spark, data_dir, options)
        cycle_log.append(batch_df.select("*", *log_key_cols), batch_id)
        affected_keys = materialize(
            get_report_cycles(tables.replace(cycles=batch_df))
            .select(*REPORT_KEY, *log_key_cols)
            .distinct()
        )
        logged_cycles = cycle_log.read(affected_keys.select("day", "code")).select(
            *CYCLES_SCHEMA.names
        )
        report_keys = affected_keys.select(*REPORT_KEY)
        outliers.write(
            find_outliers(tables.replace(cycles=logged_cycles), report_keys),
            report_keys,
            batch_id=batch_id,
        )

    cycles = read_stream(spark, data_dir, "cycles", pace.files_per_batch)
    run_streams(out_dir, pace, setup_outliers=each_batch(cycles, process_batch))
    return outliers.read()


def stream_hourly_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of cycle count, machine count and machining time by enterprise and start hour.

    Each micro-batch is logged as partial aggregates per machine and hour, so distinct machine counts are exact.
    """
    out_dir = prepare_output_folder(spark, out_dir, "hourly-output")
    machine_hours = BatchLog(
        spark, out_dir, "machine_hours", MACHINE_HOURS_SCHEMA, "day", HOUR_KEY[1:]
    )
    schema = columns(HOURLY_OUTPUT_SCHEMA, DAY_HOUR_SCHEMA)
    hourly_output = VersionedTable(
        spark, out_dir, "hourly_output", schema, "day", HOUR_KEY[1:], HOUR_KEY
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_cycles", "period_ms", "active_ms")
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pace.prepare(batch_id, machine_hours, hourly_output)
        valid_df = _with_day_and_hour(
            batch_df.where(F.col("start_ts").isNotNull())
        ).withColumn("n_cycles", F.lit(1))
        enriched_df = lookup_join(
            valid_df, read_table(spark, data_dir, "enterprises"), ["ent_code"]
        )
        batch_totals = materialize(
            enriched_df.groupBy(*HOUR_KEY, "mkey").agg(*sum_exprs)
        )
        machine_hours.append(batch_totals, batch_id)
        affected_keys = batch_totals.select(*HOUR_KEY).distinct()
        hourly_df = (
            machine_hours.read(affected_keys)
            .groupBy(*HOUR_KEY)
            .agg(F.count_distinct("mkey").alias("n_machines"), *sum_exprs)
        )
        hourly_df = hourly_df.withColumn(
            "hour_start", from_clock_second(F.col("hour") * HOUR_S)
        )
        hourly_output.write(hourly_df, affected_keys, batch_id=batch_id)

    cycles = read_stream(spark, data_dir, "cycles", pace.files_per_batch)
    # Select columns up front because Spark cannot prune them from inside foreachBatch.
    cycles = cycles.select("ent_code", "mkey", "start_ts", "period_ms", "active_ms")
    run_streams(out_dir, pace, hourly_output=each_batch(cycles, process_batch))
    return hourly_output.read().select(*HOURLY_OUTPUT_SCHEMA.names)
