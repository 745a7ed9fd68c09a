"""Forecast when each unfinished lot will reach its planned quantity.

Production rate is measured in the shop's working seconds, and remaining work is projected onto its weekly schedule,
so a lot with three hours left on Friday afternoon finishes on Monday morning. Breakdowns and rush orders
cannot be predicted, so when a forecast is wrong the lot nearly always finishes later.

Many paused lots are never resumed. The resume probability is estimated from historical pauses of lots with
similar progress, using the Kaplan-Meier product-limit estimator (JASA 1958).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.functions.clock import (
    DAY_S,
    HOUR_S,
    WEEK_S,
    from_clock_second,
    comparable_weekdays,
    to_clock_second,
)
from spindlebook.functions.numbers import clamp, integer_divide
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import PreviousNonNull, PrecedingMax, RunningSum
from spindlebook.operators.schedules import add_covered_seconds, covered_seconds
from spindlebook.plans.production.schedule import get_working_intervals
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    CYCLE_ORDER,
    map_totals_to_enterprises,
    get_dated_cycles,
)
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize

# A day type or hour counts as working time if it has at least this fraction of the busiest one's cycles.
MIN_WORKING_DAY_RATIO = 0.25
# A planned quantity that needs more working time than this is treated as a placeholder for open-ended production.
OPEN_ENDED_S = 365 * DAY_S
# Clock second at the end of year 9999, the upper bound of the timestamp range.
END_OF_CALENDAR_S = date.max.toordinal() * DAY_S
LOT = ("ent_id", "lot")
MACHINE = ("ent_id", "mkey")


def build_weekly_schedules(tables: Tables) -> DataFrame:
    """Build each enterprise's weekly working intervals (`cover`) for the day types on which it is active.

    Working time is the registered shifts minus breaks, falling back to the hours in which cycles start.
    Monday to Friday form one day type, so that a holiday does not remove its weekday from the schedule.
    """
    time_buckets = [
        comparable_weekdays(F.col("report_date")).alias("weekdays"),
        F.hour("start_ts").alias("hour"),
    ]
    machine_counts = map_totals_to_enterprises(
        get_dated_cycles(tables).groupBy("ent_code", "mkey", *time_buckets).count(),
        tables,
    )
    # At most 3 day types x 24 hours = 72 rows per enterprise.
    start_counts = materialize(
        machine_counts.groupBy("ent_id", "weekdays", "hour").agg(
            F.sum("count").alias("count")
        )
    )

    def get_active_periods(period_col: str) -> DataFrame:
        volumes = start_counts.groupBy("ent_id", period_col).agg(
            F.sum(F.col("count") / F.size("weekdays")).alias("volume")
        )
        volumes_with_peak = volumes.withColumn(
            "busiest", F.max("volume").over(Window.partitionBy("ent_id"))
        )
        return volumes_with_peak.where(
            F.col("volume") >= F.col("busiest") * MIN_WORKING_DAY_RATIO
        ).select("ent_id", period_col)

    hour_interval = F.struct(
        (F.col("hour") * HOUR_S).alias("low"),
        ((F.col("hour") + 1) * HOUR_S).alias("high"),
    )
    observed_hours = (
        get_active_periods("hour")
        .groupBy("ent_id")
        .agg(F.collect_list(hour_interval).alias("hours"))
    )
    day_start = F.col("weekday") * DAY_S
    weekly_interval = F.struct(
        (day_start + F.col("low")).alias("low"),
        (day_start + F.col("high")).alias("high"),
    )
    return (
        get_active_periods("weekdays")
        .join(observed_hours, "ent_id")
        .join(get_working_intervals(tables.work_times), "ent_id", "left")
        .withColumn("weekday", F.explode("weekdays"))
        .select("ent_id", "weekday", F.inline(F.coalesce("cover", "hours")))
        .groupBy("ent_id")
        .agg(F.sort_array(F.collect_list(weekly_interval)).alias("cover"))
    )


def lot_runs(tables: Tables, schedules: DataFrame) -> DataFrame:
    """Aggregate each contiguous run of a lot on a machine: pieces, latest plan, first and last start, and rate inputs.

    The machine's part counter also covers cycles that were lost or predate the history. A decrease is treated as a
    counter reset. If the counter is missing, the recorded cycle starts are counted instead.
    """
    part_count = F.col("part_count").cast("double")
    previous_count = F.coalesce("earlier_count", F.lit(0))
    cycles = get_dated_cycles(tables).where(F.col("lot").isNotNull())
    cycles = cycles.select(
        *ENT_CODE_MACHINE_DAY_KEY,
        *CYCLE_ORDER,
        "lot",
        "plan_count",
        "part_count",
        "machining_s",
    )

    def with_run_and_previous_count(machine_groups: Groups) -> Groups:
        lot_groups = machine_groups.with_run_no("run", "lot").regroup(
            ["ent_code", "mkey", "lot"], CYCLE_ORDER
        )
        return lot_groups.with_running(earlier_count=PreviousNonNull("part_count"))

    cycle_count = tables.cycle_count
    machine_groups = Groups.of(
        cycles,
        ["ent_code", "mkey"],
        CYCLE_ORDER,
        size=cycle_count,
        identity="seq",
        regroup_by=["lot"],
    )
    daily_runs = (
        machine_groups.pipe(with_run_and_previous_count)
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY, "lot", "run")
        .agg(
            F.count_distinct("start_ts").alias("starts"),
            F.sum(
                F.when(part_count < previous_count, 1).otherwise(
                    part_count - previous_count
                )
            ).alias("counted"),
            to_clock_second(F.min("start_ts")).alias("first_s"),
            to_clock_second(F.max("start_ts")).alias("last_s"),
            F.avg(F.when(F.col("machining_s") > 0, F.col("machining_s"))).alias(
                "machining_s"
            ),
            F.max(F.when(F.col("plan_count") > 0, F.struct("seq", "plan_count"))).alias(
                "plan"
            ),
        )
    )
    # Measure working time within each day, so that days when the machine was idle do not lower the rate.
    worked_s = covered_seconds(
        F.col("cover"), F.col("first_s"), F.col("last_s"), WEEK_S
    )
    return (
        lookup_join(
            map_totals_to_enterprises(daily_runs, tables), schedules, ["ent_id"]
        )
        .withColumn("worked_s", worked_s)
        .groupBy(*MACHINE, "lot", "run")
        .agg(
            F.greatest(F.sum("starts"), F.sum("counted").try_cast("int")).alias(
                "pieces"
            ),
            F.max("plan").alias("plan"),
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.sum("worked_s").alias("worked_s"),
            F.sum(F.col("starts") - 1).alias("intervals"),
            F.avg("machining_s").alias("machining_s"),
        )
    )


def _compute_lot_progress(runs: DataFrame) -> DataFrame:
    """Compute each lot's planned and produced pieces, last machine, active machine count and `rate` per working second."""
    seconds_per_piece = F.try_divide(F.sum("worked_s"), F.sum("intervals"))
    machine_lots = runs.groupBy(*MACHINE, "lot").agg(
        F.sum("pieces").alias("pieces"),
        *[F.max(name).alias(name) for name in ("plan", "last_s", "run")],
        (
            1
            / F.when(seconds_per_piece > 0, seconds_per_piece).otherwise(
                F.avg("machining_s")
            )
        ).alias("rate"),
    )
    is_current_lot = F.col("run") == F.col("latest_run")
    rate = F.col("rate")
    recency = F.struct("last_s", "mkey")
    last_known_rate = F.max_by(rate, F.when(rate.isNotNull(), recency))
    return (
        lookup_join(
            machine_lots,
            runs.groupBy(*MACHINE).agg(F.max("run").alias("latest_run")),
            MACHINE,
        )
        .groupBy(*LOT)
        .agg(
            F.max("plan")["plan_count"].alias("plan_count"),
            F.sum("pieces").alias("pieces"),
            F.count_if(is_current_lot).alias("n_machines"),
            F.max("last_s").alias("last_s"),
            F.max_by("mkey", recency).alias("mkey"),
            F.coalesce(F.sum(F.when(is_current_lot, rate)), last_known_rate).alias(
                "rate"
            ),
        )
        .withColumn("remaining", F.col("plan_count") - F.col("pieces"))
        .withColumn("work_s", F.col("remaining") / F.col("rate"))
    )


def _pause_buckets(pieces: Column, pause_s: Column) -> list[Column]:
    return [
        F.floor(pieces / F.col("plan_count") * 10).alias("tenths_done"),
        integer_divide(pause_s, DAY_S).alias("days"),
    ]


def _estimate_resume_probabilities(
    runs: DataFrame, lots: DataFrame, paused: DataFrame
) -> DataFrame:
    """Estimate the probability that a lot is ever resumed, by progress (`tenths_done`) and `days` paused so far."""
    lot_groups = Groups.of(runs, LOT, ["first_s", "mkey", "run"])
    resumed_runs = lot_groups.with_running(
        made=RunningSum("pieces"), left_s=PrecedingMax("last_s")
    ).rows
    resumed_runs = lookup_join(
        resumed_runs.where(F.col("first_s") > F.col("left_s")),
        lots.select(*LOT, "plan_count"),
        LOT,
    )
    buckets = _pause_buckets(
        F.col("made") - F.col("pieces"), F.col("first_s") - F.col("left_s")
    )
    pauses = resumed_runs.select(*buckets, F.lit(1).alias("ended")).union(
        paused.select("tenths_done", "days", F.lit(0))
    )
    counts = pauses.where(F.col("tenths_done") < 10).groupBy("tenths_done", "days")
    counts = counts.agg(F.sum("ended").alias("ended"), F.count("*").alias("pauses"))
    # The date range bounds this window. One censored pseudo-observation keeps a single resume from giving probability 1.
    at_risk_window = Window.partitionBy("tenths_done").orderBy(F.desc("days"))
    survival = counts.withColumn(
        "goes_on", 1 - F.col("ended") / (F.sum("pauses").over(at_risk_window) + 1)
    )
    resume_probability = 1 - F.product("goes_on").over(at_risk_window)
    return survival.select(
        "tenths_done", "days", resume_probability.alias("resume_chance")
    )


def _with_queue_wait(
    paused: DataFrame, runs: DataFrame, unfinished: DataFrame
) -> DataFrame:
    """Add `wait_s`: the remaining work on the last machine's current lot and on its more recently paused queued lots."""
    current_lots = runs.groupBy(*MACHINE).agg(F.max_by("lot", "run").alias("lot"))
    current_work = lookup_join(
        current_lots, unfinished.select(*LOT, F.col("work_s").alias("busy_s")), LOT
    ).drop("lot")
    queued_work_s = F.coalesce(
        F.when(_is_likely_to_resume(), F.col("work_s")), F.lit(0.0)
    )
    queues = Groups.of(
        materialize(paused.withColumn("turn", -F.col("last_s"))),
        MACHINE,
        ["turn", "lot"],
    )
    queued = lookup_join(
        queues.with_running(claimed_s=RunningSum(queued_work_s)).rows,
        current_work,
        MACHINE,
        "left",
    )
    return queued.withColumn(
        "wait_s", F.coalesce("busy_s", F.lit(0.0)) + F.col("claimed_s") - queued_work_s
    )


def _is_likely_to_resume() -> Column:
    return F.col("resume_chance") >= 0.5


def forecast_lot_finish(tables: Tables) -> DataFrame:
    """Forecast the finish time of each lot below its planned quantity, as of the latest cycle across all lots.

    A lot is 'running' if it is the latest lot on any machine. Otherwise it is 'queued' behind its last machine's
    other work if it is likely to resume, or 'abandoned' if not, with only `finish_if_resumed` and no expected
    finish. A lot that needs more than a year of work is 'open_ended'. Dates after year 9999 are null.
    """
    schedules = materialize(build_weekly_schedules(tables))
    runs = materialize(lot_runs(tables, schedules))
    lots = materialize(_compute_lot_progress(runs))
    as_of_s = F.lit(lots.agg(F.max("last_s")).first()[0]).cast("bigint")

    unfinished = lots.where(F.col("remaining") > 0)
    is_paused = F.col("n_machines") == 0
    paused = unfinished.where(is_paused).select(
        "*", *_pause_buckets(F.col("pieces"), as_of_s - F.col("last_s"))
    )
    paused = lookup_join(
        paused,
        _estimate_resume_probabilities(runs, lots, paused),
        ["tenths_done", "days"],
        "left",
    )
    running = unfinished.where(~is_paused).withColumn("wait_s", F.lit(0.0))
    lots_with_wait = running.unionByName(
        _with_queue_wait(paused, runs, unfinished), allowMissingColumns=True
    )

    remaining_s = clamp(
        F.round(F.col("wait_s") + F.col("work_s")), 1, END_OF_CALENDAR_S
    ).cast("bigint")
    finish_ts = F.when(
        F.col("finish_s") < END_OF_CALENDAR_S, from_clock_second(F.col("finish_s"))
    )
    is_abandoned = is_paused & ~_is_likely_to_resume()
    state = (
        F.when(is_abandoned, "abandoned")
        .when(F.col("work_s") > OPEN_ENDED_S, "open_ended")
        .when(is_paused, "queued")
        .otherwise("running")
    )
    lots_with_schedule = lookup_join(lots_with_wait, schedules, ["ent_id"])
    return lots_with_schedule.withColumn(
        "finish_s", add_covered_seconds(F.col("cover"), as_of_s, remaining_s, WEEK_S)
    ).select(
        *LOT,
        state.alias("state"),
        "plan_count",
        "pieces",
        "remaining",
        "n_machines",
        (F.col("rate") * HOUR_S).alias("pieces_per_hour"),
        from_clock_second(F.col("last_s")).alias("last_start"),
        from_clock_second(as_of_s).alias("as_of"),
        F.when(~is_abandoned, finish_ts).alias("expected_finish"),
        "resume_chance",
        F.when(is_paused, finish_ts).alias("finish_if_resumed"),
    )


def lot_finish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each unfinished lot's finish time from its production rate and the shop's weekly schedule."""
    return forecast_lot_finish(Tables.read(spark, data_dir))
