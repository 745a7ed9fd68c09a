"""Root cause and lost-time analysis for setup outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import to_clock_second
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import RowNumber, RunningSum
from spindlebook.plans.production.schedule import with_break_seconds
from spindlebook.plans.report.cycles import MACHINE_DAY_KEY, REPORT_KEY, CYCLE_ORDER
from spindlebook.plans.report.outliers import find_outliers, get_flagged_cycles
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize


def subtract_breaks(outliers: DataFrame, work_times: DataFrame) -> DataFrame:
    """Subtract scheduled breaks from each outlier's setup time and flag whether it still exceeds the fence."""
    setup_end = to_clock_second(F.col("start_ts"))
    net_setup_time = F.col("idle_s") - F.col("break_s")
    return with_break_seconds(
        outliers, work_times, setup_end - F.col("idle_s"), setup_end
    ).select(
        *REPORT_KEY,
        "seq",
        "idle_s",
        "idle_fence",
        "break_s",
        net_setup_time.alias("net_idle_s"),
        (net_setup_time > F.col("idle_fence")).alias("still_outlier"),
    )


def rank_setup_losses(tables: Tables, top_n: int = 3) -> DataFrame:
    """Return each enterprise's `top_n` machines by total outlier setup time in excess of the lot median."""
    losses = (
        get_flagged_cycles(tables)
        .where("is_outlier")
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            F.count("*").alias("outliers"),
            F.sum(F.col("idle_s") - F.col("idle_median")).alias("lost_s"),
        )
        .groupBy("ent_id", "mkey")
        .agg(
            F.sum("outliers").alias("outliers"),
            F.count("*").alias("outlier_days"),
            F.sum("lost_s").alias("lost_s"),
        )
        .withColumn("most_lost_first", -F.col("lost_s"))
    )
    ranked = (
        Groups.of(materialize(losses), ["ent_id"], ["most_lost_first", "mkey"])
        .with_totals(total_lost_s=F.sum("lost_s"))
        .with_running(place=RowNumber())
    )
    return ranked.rows.where(F.col("place") <= top_n).select(
        "ent_id",
        F.col("place").cast("int"),
        "mkey",
        "outliers",
        "outlier_days",
        "lost_s",
        F.try_divide("lost_s", "total_lost_s").alias("loss_share"),
    )


def find_outlier_streaks(tables: Tables, min_length: int = 2) -> DataFrame:
    """Find streaks of at least `min_length` consecutive outlier cycles per machine and day."""
    is_outlier = F.col("is_outlier")

    def assign_streak_ids(reports: Groups) -> Groups:
        # Gaps and islands: the running count of non-outliers is constant within a streak.
        return reports.regroup(MACHINE_DAY_KEY, CYCLE_ORDER).with_running(
            streak=RunningSum((~is_outlier).cast("int"))
        )

    sort_key = F.struct(*CYCLE_ORDER)
    return (
        get_flagged_cycles(tables, assign_streak_ids)
        .where(is_outlier)
        .groupBy(*MACHINE_DAY_KEY, "streak")
        .agg(
            F.min_by("seq", sort_key).alias("first_seq"),
            F.max_by("seq", sort_key).alias("last_seq"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            F.count("*").alias("n_cycles"),
            F.sum("idle_s").alias("idle_s"),
        )
        .where(F.col("n_cycles") >= min_length)
        .drop("streak")
    )


def setup_outliers_net_of_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return setup outliers, flagging those that remain outliers after subtracting scheduled breaks."""
    tables = Tables.read(spark, data_dir)
    return subtract_breaks(find_outliers(tables), tables.work_times)


def top_setup_loss_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three machines per enterprise that lose the most time to setup outliers."""
    return rank_setup_losses(Tables.read(spark, data_dir))


def outlier_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive setup outliers on a machine, which suggest a persistent problem."""
    return find_outlier_streaks(Tables.read(spark, data_dir))
