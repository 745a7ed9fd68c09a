"""Distributions of setup times and other durations over the full history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.running import Lag
from spindlebook.plans.report.cycles import (
    MACHINE_DAY_KEY,
    DURATION_COLUMNS,
    CYCLE_ORDER,
    group_setups,
    get_intraday_setups,
    mark_first_cycles,
)
from spindlebook.sources.tables import Tables

STANDARD_TIME_QUANTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
}
SKETCHED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The rank error of an approximate quantile over n values is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def bucket_setup_times(tables: Tables) -> DataFrame:
    """Build a setup-time histogram per enterprise, with buckets starting at 0 and at each power of two."""
    setup_time = F.col("idle_s")
    # The bit length gives the exact exponent, whereas a logarithm can be off by one.
    power_of_two = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(setup_time)) - 1
    )
    buckets = (
        get_intraday_setups(tables)
        .where(setup_time >= 0)
        .groupBy(
            "ent_id",
            F.when(setup_time > 0, power_of_two).otherwise(0).alias("band_start_s"),
        )
        .agg(F.count("*").alias("n"), F.sum(setup_time).alias("total_s"))
    )
    # Window partitions stay small: an enterprise has at most 64 buckets.
    enterprise_window = Window.partitionBy("ent_id")
    cumulative_count = F.sum("n").over(enterprise_window.orderBy("band_start_s"))
    return buckets.withColumn(
        "cumulative_share", cumulative_count / F.sum("n").over(enterprise_window)
    )


def sketch_setup_quantiles(tables: Tables) -> DataFrame:
    """Compute approximate quantiles per enterprise and overall, using sketches merged before the shuffle."""
    approx_quantiles = F.percentile_approx(
        "idle_s", list(SKETCHED_QUANTILES.values()), SKETCH_ACCURACY
    )
    grain = F.when(F.grouping("ent_id") == 1, "all").otherwise("enterprise")
    quantile_cols = [
        F.col("estimates")[i].cast("double").alias(name)
        for i, name in enumerate(SKETCHED_QUANTILES)
    ]
    return (
        get_intraday_setups(tables)
        .where(F.col("idle_s").isNotNull())
        .rollup("ent_id")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n"),
            approx_quantiles.alias("estimates"),
        )
        .select("grain", "ent_id", "n", *quantile_cols)
    )


def compute_program_quantiles(tables: Tables) -> DataFrame:
    """Compute exact quantiles of each of the five durations, per enterprise and program."""
    probabilities = list(STANDARD_TIME_QUANTILES.values())

    # Aggregate all five durations before unpivoting, so each cycle is shuffled only once.
    def aggregate_durations(cycles: Groups) -> Groups:
        eligible_cycles = cycles.where(
            F.col("first_flag").isNull() & F.col("program").isNotNull()
        )
        return eligible_cycles.regroup(["ent_id", "program"], ["seq"]).totals(
            **{f"n_{name}": F.count(name) for name in DURATION_COLUMNS},
            **{name: Quantiles(name, probabilities) for name in DURATION_COLUMNS},
        )

    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"n_{name}").alias("n"),
            F.col(name).alias("quantiles"),
        )
        for name in DURATION_COLUMNS
    ]
    quantile_cols = [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(STANDARD_TIME_QUANTILES)
    ]
    return (
        group_setups(tables, ["ent_id"], also=DURATION_COLUMNS)
        .pipe(mark_first_cycles, aggregate_durations)
        .select("ent_id", "program", F.inline(F.array(*measures)))
        .where(F.col("n") > 0)
        .select("ent_id", "program", "measure", "n", *quantile_cols)
    )


def build_changeover_matrix(tables: Tables) -> DataFrame:
    """Aggregate counts and setup times for program changeovers that occur on the same machine and day."""
    program = F.col("program")

    def aggregate_changeovers(cycles: Groups) -> Groups:
        return (
            cycles.where(program.isNotNull())
            .regroup(MACHINE_DAY_KEY, CYCLE_ORDER)
            .with_running(from_program=Lag(program))
            .where(F.col("from_program") != program)
            .transform(
                lambda df: df.select(
                    "ent_id", "from_program", program, "mkey", "seq", "idle_s"
                )
            )
            .regroup(["ent_id", "from_program", "program"], ["seq"])
            .totals(
                changeovers=F.count("*"),
                n_machines=F.count_distinct("mkey"),
                total_idle_s=F.sum("idle_s"),
                median_idle_s=Quantiles("idle_s", 0.5),
                max_idle_s=F.max("idle_s"),
            )
        )

    return (
        group_setups(tables, ["ent_id"])
        .pipe(aggregate_changeovers)
        .withColumnRenamed("program", "to_program")
    )


def setup_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each enterprise's setup times with power-of-two buckets."""
    return bucket_setup_times(Tables.read(spark, data_dir))


def approx_setup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and the 99th percentile of setup times, per enterprise and overall."""
    return sketch_setup_quantiles(Tables.read(spark, data_dir))


def program_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of each duration per program, as a basis for standard times."""
    return compute_program_quantiles(Tables.read(spark, data_dir))


def program_changeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each enterprise's program changeovers."""
    return build_changeover_matrix(Tables.read(spark, data_dir))
