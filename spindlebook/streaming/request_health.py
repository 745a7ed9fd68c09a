"""Sliding-window metrics for the request stream: volume, redeliveries and malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S, clock_hour, seconds
from spindlebook.plans.report.requests import parse_messages
from spindlebook.sinks.messages import with_publish_date
from spindlebook.sinks.parquet import BatchLog, KeyedTable
from spindlebook.sources.schemas import BIGINT, BOOLEAN, DATE, TIMESTAMP, columns
from spindlebook.sources.tables import read_stream
from spindlebook.storage import materialize, prepare_output_folder
from spindlebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    each_batch,
    run_streams,
)

WINDOW, SLIDE = "1 hour", "15 minutes"
DELIVERIES_SCHEMA = columns(
    request_id=BIGINT,
    published_at=TIMESTAMP,
    valid=BOOLEAN,
    is_redirected=BOOLEAN,
    published_on=DATE,
    hour=BIGINT,
)
COUNTS_SCHEMA = columns(
    deliveries=BIGINT, requests=BIGINT, bad_requests=BIGINT, redirected=BIGINT
)
HEALTH_SCHEMA = columns(columns(window_start=TIMESTAMP), COUNTS_SCHEMA)


def count_by_window(deliveries: DataFrame) -> DataFrame:
    """Compute `HEALTH_SCHEMA` counts per window. Redeliveries keep their publish time, so distinct counts are additive."""
    requests = deliveries.groupBy(
        "request_id", "published_at", "valid", "is_redirected"
    ).count()
    return (
        _assign_windows(requests)
        .groupBy("day", "window_start")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("requests"),
            F.count_if(~F.col("valid")).alias("bad_requests"),
            F.count_if("is_redirected").alias("redirected"),
        )
    )


def _assign_windows(df: DataFrame) -> DataFrame:
    windowed = df.withColumn(
        "window_start", F.window("published_at", WINDOW, SLIDE)["start"]
    )
    return windowed.withColumn("day", F.col("window_start").cast("date"))


def _with_day_and_hour(messages: DataFrame) -> DataFrame:
    return with_publish_date(messages).withColumn(
        "hour", clock_hour(F.col("published_at"))
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return exact request counts over one-hour windows that slide every 15 minutes."""
    out_dir = prepare_output_folder(spark, out_dir, "request-health")
    delivery_log = BatchLog(
        spark,
        out_dir,
        "deliveries",
        DELIVERIES_SCHEMA,
        "published_on",
        ["hour", "request_id"],
    )
    # Each daily partition holds at most 96 rows, regardless of request volume.
    health_table = KeyedTable(
        spark,
        out_dir,
        "request_health",
        columns(HEALTH_SCHEMA, day=DATE),
        "day",
        ["window_start"],
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        pace.prepare(batch_id, delivery_log)
        parsed = _with_day_and_hour(parse_messages(batch_df, ["recv_email_addr"]))
        delivery_log.append(
            parsed.withColumn("is_redirected", F.col("recv_email_addr").isNotNull()),
            batch_id,
        )
        affected_keys = materialize(
            _assign_windows(batch_df).select("day", "window_start").distinct()
        )
        window_bounds = F.explode(
            F.array("window_start", F.col("window_start") + seconds(HOUR_S - 1))
        ).alias("published_at")
        hours = (
            _with_day_and_hour(affected_keys.select(window_bounds))
            .select("published_on", "hour")
            .distinct()
        )
        health_table.write(
            count_by_window(delivery_log.read(hours)).join(
                affected_keys, affected_keys.columns, "semi"
            ),
            affected_keys,
        )

    requests = read_stream(spark, data_dir, "report_requests", pace.files_per_batch)
    run_streams(out_dir, pace, request_health=each_batch(requests, update_metrics))
    return health_table.read().select(*HEALTH_SCHEMA.names)
