"""Streaming tables of machine status and work sessions, built from cycles that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, HOUR_S, date_literal, seconds
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.pruning import build_pruning_predicate
from spindlebook.operators.running import PrecedingMax, RunningSum
from spindlebook.sinks.parquet import KeyedTable, VersionedTable, partition_day
from spindlebook.sources.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from spindlebook.sources.tables import read_stream, read_table
from spindlebook.storage import pin_layout_setting, materialize, prepare_output_folder
from spindlebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    each_batch,
    run_streams,
)

SESSION_GAP_S = HOUR_S // 2

# Structs compare field by field, so start_ts and seq must come first for max() to return the latest cycle.
LATEST_CYCLE_COLUMNS = (
    "start_ts",
    "seq",
    "ent_code",
    "lot",
    "program",
    "plan_count",
    "part_count",
    "end_ts",
)
MACHINE_STATUS_SCHEMA = columns(
    mkey=BIGINT,
    seq=BIGINT,
    ent_code=TEXT,
    lot=BIGINT,
    program=TEXT,
    plan_count=BIGINT,
    part_count=BIGINT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    n_cycles=BIGINT,
)
SESSIONS_SCHEMA = columns(
    mkey=BIGINT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_cycles=BIGINT,
    active_ms=BIGINT,
)


def stream_machine_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the latest cycle and cycle count for each registered machine, and return the status table.

    Cycles are ordered by start time, so a late-arriving older cycle only increments the count. The state holds
    one row per machine. Each micro-batch rewrites only the buckets containing its machines. The first run fixes
    the number of `buckets`, which defaults to the number of shuffle partitions.
    """
    out_dir = prepare_output_folder(spark, out_dir, "machine-status")
    buckets = pin_layout_setting(
        spark,
        out_dir,
        "buckets",
        buckets,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    table = KeyedTable(
        spark,
        out_dir,
        "machine_status",
        columns(MACHINE_STATUS_SCHEMA, bucket=INT),
        "bucket",
        ["mkey"],
    )
    statuses = (
        read_stream(spark, data_dir, "cycles", pace.files_per_batch)
        .where(F.col("start_ts").isNotNull())
        .groupBy("mkey")
        .agg(
            F.max(F.struct(*LATEST_CYCLE_COLUMNS)).alias("latest"),
            F.count("*").alias("n_cycles"),
        )
        .select(
            "mkey",
            "latest.*",
            "n_cycles",
            F.pmod(F.hash("mkey"), F.lit(buckets)).alias("bucket"),
        )
    )

    def upsert(batch_df: DataFrame, _: int) -> None:
        registered = materialize(batch_df).join(
            read_table(spark, data_dir, "machines"), "mkey", "semi"
        )
        table.write(registered, registered.select("bucket", "mkey"))

    run_streams(out_dir, pace, machine_status=each_batch(statuses, upsert))
    return table.read().select(*MACHINE_STATUS_SCHEMA.names)


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each machine's intervals (cycles or existing sessions) that are at most `SESSION_GAP_S` apart."""
    agg_exprs = [F.sum(name).alias(name) for name in ("n_cycles", "active_ms")]
    agg_exprs.append(F.max("session_end").alias("session_end"))
    distinct_starts = intervals.groupBy("mkey", "session_start").agg(*agg_exprs)
    is_new_session = F.col("session_start") - F.col("busy_until") > seconds(
        SESSION_GAP_S
    )
    sessionized = (
        Groups.of(distinct_starts, ["mkey"], ["session_start"], size=intervals.count())
        .with_running(busy_until=PrecedingMax("session_end"))
        .with_running(session_no=RunningSum(F.when(is_new_session, 1).otherwise(0)))
    )
    sessions = sessionized.rows.groupBy("mkey", "session_no").agg(
        F.min("session_start").alias("session_start"), *agg_exprs
    )
    return sessions.select(*SESSIONS_SCHEMA.names)


def _as_sessions(cycles: DataFrame) -> DataFrame:
    """Convert each cycle with a machine key and a valid duration to a single-cycle session."""
    start, end = F.col("start_ts"), F.col("end_ts")
    valid_cycles = cycles.where(
        F.col("mkey").isNotNull() & (end > start) & (end - start <= seconds(DAY_S))
    )
    return valid_cycles.select("mkey", start, end, F.lit(1), "active_ms").toDF(
        *SESSIONS_SCHEMA.names
    )


def _find_affected_days(
    stored_sessions: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Return the (end_day, mkey) keys of new sessions and of stored sessions that end late enough to merge with them."""
    lookback_day = (F.col("session_start") - seconds(SESSION_GAP_S)).cast("date")
    machine_cutoffs = new_sessions.groupBy("mkey").agg(
        F.min(lookback_day).alias("from_day")
    )
    is_recent = F.col("end_day") >= date_literal(
        new_sessions.agg(F.min(lookback_day)).first()[0]
    )
    recent_sessions = stored_sessions.where(
        is_recent & build_pruning_predicate(new_sessions, "mkey")
    )
    candidates = lookup_join(recent_sessions, machine_cutoffs, ["mkey"]).where(
        F.col("end_day") >= F.col("from_day")
    )
    return (
        candidates.select("end_day", "mkey")
        .union(new_sessions.select(partition_day("session_end"), "mkey"))
        .distinct()
    )


def stream_machine_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each machine's cycles, splitting on idle gaps over 30 minutes, and return the sessions table.

    New cycles are merged with their machines' stored sessions, so a late-arriving cycle can merge two sessions.
    The table is partitioned by session end date, and only the affected days of those machines are written.
    """
    out_dir = prepare_output_folder(spark, out_dir, "machine-sessions")
    schema = columns(SESSIONS_SCHEMA, end_day=DATE)
    sort_columns = ["mkey", "session_start"]
    table = VersionedTable(
        spark,
        out_dir,
        "machine_sessions",
        schema,
        "end_day",
        sort_columns,
        ["end_day", "mkey"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        pace.prepare(batch_id, table)
        new_sessions = materialize(merge_sessions(batch_df))
        affected_keys = materialize(
            _find_affected_days(table.read(before_batch=batch_id), new_sessions)
        )
        merged = merge_sessions(
            table.read(affected_keys, batch_id)
            .select(*SESSIONS_SCHEMA.names)
            .unionByName(new_sessions)
        )
        table.write(
            merged.withColumn("end_day", partition_day("session_end")),
            affected_keys,
            batch_id=batch_id,
        )

    cycles = read_stream(spark, data_dir, "cycles", pace.files_per_batch)
    run_streams(
        out_dir, pace, machine_sessions=each_batch(_as_sessions(cycles), merge_batch)
    )
    return table.read().select(*SESSIONS_SCHEMA.names)
