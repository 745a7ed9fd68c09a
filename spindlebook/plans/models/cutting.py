"""Machine condition monitoring from cutting time: tool wear trends, drift detection and anomaly scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.cusum import cusum_alarms
from spindlebook.operators.groups import Groups
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.running import RowNumber
from spindlebook.plans.report.cycles import CYCLE_ORDER
from spindlebook.sources.tables import read_table

SERIES_KEY = ("mkey", "program")
EPSILON = 1e-6
# CUSUM allowance (tolerated slowdown per cycle) and alarm threshold, both as fractions of the median.
DRIFT_ALLOWANCE = 1 / 32
DRIFT_LIMIT = 1 / 2
# Added to both variances so the covariance matrix stays invertible for a machine with constant times.
VARIANCE_FLOOR = 1e-4
ANOMALY_SCORE_THRESHOLD = 15


def fit_wear_lines(cycles: DataFrame) -> DataFrame:
    """Fit a least-squares line of cutting time on part count per machine and lot with at least three distinct counts."""
    part_count = F.col("part_count")
    cutting_ms = F.col("active_ms")
    fits = (
        cycles.where(all_not_null("mkey", "lot") & (part_count > 0) & (cutting_ms > 0))
        .groupBy("mkey", "lot")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(part_count).alias("n_counts"),
            F.try_divide(
                F.covar_pop(cutting_ms, part_count), F.var_pop(part_count)
            ).alias("slope"),
            F.try_divide(F.var_pop(part_count), F.var_pop(cutting_ms)).alias(
                "variance_ratio"
            ),
            (F.min(part_count) - F.avg(part_count)).alias("first_offset"),
            (F.max(part_count) - F.avg(part_count)).alias("last_offset"),
            F.avg(cutting_ms).alias("mean_ms"),
            (F.min(cutting_ms) < F.max(cutting_ms)).alias("varies"),
        )
        .where(F.col("n_counts") >= 3)
    )
    slope = F.col("slope")
    fit_columns = {
        "slope_ms": slope,
        "first_fit_ms": F.col("mean_ms") + slope * F.col("first_offset"),
        "last_fit_ms": F.col("mean_ms") + slope * F.col("last_offset"),
        "r_squared": F.when(F.col("varies"), slope * slope * F.col("variance_ratio")),
    }
    return fits.select(
        "mkey",
        "lot",
        "n",
        *[_snap_to_zero(value).alias(name) for name, value in fit_columns.items()]
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def find_drift(cycles: DataFrame) -> DataFrame:
    """Return CUSUM alarms for cutting time drifting above its median, per machine and program."""
    cutting_ms = F.col("active_ms")
    median = F.col("median_ms")
    valid_cycles = cycles.where(
        all_not_null(*SERIES_KEY, "start_ts") & (cutting_ms > 0)
    ).select(*SERIES_KEY, *CYCLE_ORDER, cutting_ms)
    series = (
        Groups.of(valid_cycles, SERIES_KEY, CYCLE_ORDER, size=cycles.count())
        .with_totals(median_ms=Quantiles(cutting_ms, 0.5))
        .with_columns(
            step=cutting_ms - median * (1 + DRIFT_ALLOWANCE), limit=median * DRIFT_LIMIT
        )
    )
    alarms = cusum_alarms(series).with_running(alarm_no=RowNumber()).rows
    return alarms.select(
        "seq",
        *SERIES_KEY,
        "start_ts",
        "alarm_no",
        median,
        F.col("cusum").alias("excess_ms")
    )


def score_cycles(cycles: DataFrame) -> DataFrame:
    """Score each cycle as 1 plus its squared Mahalanobis distance from the mean for its machine and program.

    Machining and cutting times are log-transformed, so half the usual duration is as anomalous as twice
    the usual duration.
    """
    valid_cycles = cycles.where(
        all_not_null(*SERIES_KEY) & (F.col("period_ms") > 0) & (F.col("active_ms") > 0)
    )
    x, y = F.log("period_ms"), F.log("active_ms")
    cycles_with_stats = Groups.of(
        valid_cycles, SERIES_KEY, ["seq"], size=cycles.count()
    ).with_totals(
        n=F.count("*"),
        mean_x=F.avg(x),
        mean_y=F.avg(y),
        var_x=F.var_pop(x),
        var_y=F.var_pop(y),
        covariance=F.covar_pop(x, y),
    )
    dx = x - F.col("mean_x")
    dy = y - F.col("mean_y")
    covariance = F.col("covariance")
    var_x = F.col("var_x") + VARIANCE_FLOOR
    var_y = F.col("var_y") + VARIANCE_FLOOR
    determinant = var_x * var_y - covariance * covariance
    score = (
        1 + (dx * dx * var_y - 2 * dx * dy * covariance + dy * dy * var_x) / determinant
    )
    scored = cycles_with_stats.rows.select(
        "seq", *SERIES_KEY, "n", score.alias("score")
    )
    return scored.withColumn("is_anomaly", F.col("score") > ANOMALY_SCORE_THRESHOLD)


def tool_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tool wear as the trend of cutting time over part count, per machine and lot."""
    return fit_wear_lines(read_table(spark, data_dir, "cycles"))


def machining_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for sustained increases in cutting time, per machine and program."""
    return find_drift(read_table(spark, data_dir, "cycles"))


def cycle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle's anomaly score within its machine and program, to detect aborted and stalled cycles."""
    return score_cycles(read_table(spark, data_dir, "cycles"))
