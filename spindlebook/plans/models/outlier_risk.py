"""Predict, at the end of a cycle, the probability that the machine's next setup is flagged as an outlier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import to_clock_second
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import PrecedingMax, Lag
from spindlebook.operators.schedules import covered_seconds
from spindlebook.plans.models.holdout import is_test_day
from spindlebook.plans.production.schedule import (
    MAX_AUTOMATIC_SETUP_S,
    get_break_intervals,
)
from spindlebook.plans.report.cycles import CYCLE_ORDER, group_setups, mark_first_cycles
from spindlebook.plans.report.outliers import can_be_flagged, flag_outliers
from spindlebook.plans.report.settings import get_outlier_multiplier
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize

# Lookahead for scheduled breaks after a cycle ends, and the bucket size for the break time within it.
BREAK_HORIZON_S = 240
BREAK_STEP_S = 40
# Number of observations at which a situation's own outlier rate and the overall rate have equal weight.
PRIOR_WEIGHT = 20


def build_setup_features(tables: Tables) -> DataFrame:
    """Return each setup eligible for flagging, with its label and the features known before it began (`situation`)."""
    cycle_fields = F.struct("start_ts", "end_ts", "lot", "idle_s")
    previous = F.col("previous")
    # The previous row may be a duplicate of the current cycle, which would leak its setup time into the features.
    previous_if_earlier = F.when(previous["start_ts"] < F.col("start_ts"), previous)

    def with_previous_cycle(cycles: Groups) -> Groups:
        return (
            cycles.regroup(["ent_id", "mkey"], CYCLE_ORDER)
            .with_running(previous=Lag(cycle_fields))
            .with_running(before_copies=PrecedingMax(previous_if_earlier))
            .with_columns(before=F.coalesce(previous_if_earlier, "before_copies"))
        )

    with_outlier_flags = flag_outliers(get_outlier_multiplier(tables))
    cycles = group_setups(tables, ["ent_id"], also=["end_ts", "part_count"]).pipe(
        mark_first_cycles, with_outlier_flags, with_previous_cycle
    )
    setups = cycles.where(can_be_flagged(F.col("idle_fence")))
    setups = lookup_join(
        setups, get_break_intervals(tables.work_times), ["ent_id"], "left"
    )
    return setups.select(
        "ent_id",
        "seq",
        "report_date",
        "is_outlier",
        _situation_key(F.col("before")).alias("situation"),
    )


def _situation_key(previous_cycle: Column) -> Column:
    """Build a low-cardinality feature key from upcoming break time, lot change, first piece and automatic loading."""
    previous_end_s = to_clock_second(previous_cycle["end_ts"])
    break_steps = F.ceil(
        covered_seconds(
            F.col("cover"), previous_end_s, previous_end_s + BREAK_HORIZON_S
        )
        / BREAK_STEP_S
    )
    return F.struct(
        break_steps.alias("break_steps"),
        (F.col("lot") != previous_cycle["lot"]).alias("changes_lot"),
        (F.col("part_count") == 1).alias("is_first_piece"),
        (previous_cycle["idle_s"] <= MAX_AUTOMATIC_SETUP_S).alias("has_loader"),
    )


def estimate_risk(training: DataFrame, setups: DataFrame) -> DataFrame:
    """Add `risk`: the training outlier rate per `situation`, with rare situations shrunk towards the overall rate."""
    outlier_count = F.count_if("is_outlier")
    total_count = F.count("*")
    overall_rate = training.agg((outlier_count + 1) / (total_count + 2)).first()[0]
    smoothed_rate = (outlier_count + PRIOR_WEIGHT * overall_rate) / (
        total_count + PRIOR_WEIGHT
    )
    rates = training.groupBy("situation").agg(smoothed_rate.alias("risk"))
    return lookup_join(setups, rates, ["situation"], "left").fillna(
        {"risk": overall_rate}
    )


def predict_last_week(tables: Tables) -> DataFrame:
    """Train on all but the last week, and predict the outlier risk of each setup in that week."""
    setups = materialize(build_setup_features(tables))
    is_test = is_test_day(
        F.col("report_date"), setups.agg(F.max("report_date")).first()[0]
    )
    return estimate_risk(setups.where(~is_test), setups.where(is_test)).drop(
        "situation"
    )


def setup_outlier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each setup in the last week is abnormally long, with the actual label."""
    return predict_last_week(Tables.read(spark, data_dir))
