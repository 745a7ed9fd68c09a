"""Lot runs and lot progress across machines and days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import Lag, RowNumber, RunningSum
from spindlebook.plans.report.cycles import CYCLE_ORDER
from spindlebook.sources.tables import read_table

LOT_KEY = ("ent_code", "lot")


def find_lot_runs(cycles: DataFrame) -> DataFrame:
    """Group each machine's consecutive cycles of the same lot into runs.

    Day boundaries, idle periods and cycles with a null lot do not end a run.
    """
    valid_cycles = cycles.where(all_not_null("mkey", "lot", "start_ts"))

    def aggregate_runs(df: DataFrame) -> DataFrame:
        return df.groupBy("mkey", "run_no", "lot").agg(
            F.min("start_ts").alias("run_start"),
            F.max("end_ts").alias("run_end"),
            F.count("*").alias("n_cycles"),
            F.min_by("idle_ms", F.struct(*CYCLE_ORDER)).alias("changeover_ms"),
        )

    runs = (
        Groups.of(valid_cycles, ["mkey"], CYCLE_ORDER, size=cycles.count())
        .with_run_no("run_no", "lot")
        .transform(aggregate_runs)
        .regroup(["mkey", "lot"], ["run_no"])
        .with_running(visit_no=RowNumber())
    )
    return runs.rows.withColumn("resumed", F.col("visit_no") > 1).drop("visit_no")


def track_lot_progress(cycles: DataFrame) -> DataFrame:
    """Compare each lot's piece count with its latest plan, including the start time of the piece that met the plan.

    Pieces are identified by machine and start time, so duplicate cycles are counted once.
    """
    valid_cycles = cycles.where(all_not_null(*LOT_KEY, "mkey", "start_ts"))
    start = F.col("start_ts")
    piece_key = F.struct("start_ts", "mkey")
    prev_piece_key = F.col("piece_before")
    is_new_day = ~start.cast("date").eqNullSafe(prev_piece_key["start_ts"].cast("date"))
    numbered_pieces = (
        Groups.of(
            valid_cycles, LOT_KEY, ["start_ts", "mkey", "seq"], size=cycles.count()
        )
        .with_totals(
            plan=F.max_by("plan_count", F.when(F.col("plan_count") > 0, F.col("seq")))
        )
        .with_running(piece_before=Lag(piece_key))
        .with_running(
            piece_no=RunningSum((~piece_key.eqNullSafe(prev_piece_key)).cast("int"))
        )
    )
    return numbered_pieces.rows.groupBy(*LOT_KEY).agg(
        F.max("piece_no").alias("pieces"),
        F.count_distinct("mkey").alias("n_machines"),
        F.count_if(is_new_day).alias("n_days"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.max("plan").alias("plan_count"),
        (F.max("piece_no") / F.max("plan")).alias("completion"),
        F.min(F.when(F.col("piece_no") == F.col("plan"), start)).alias(
            "plan_reached_at"
        ),
    )


def machine_lot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's timeline of lot runs, with resumed lots flagged."""
    return find_lot_runs(read_table(spark, data_dir, "cycles"))


def lot_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's actual and planned output, and when the planned count was reached."""
    return track_lot_progress(read_table(spark, data_dir, "cycles"))
