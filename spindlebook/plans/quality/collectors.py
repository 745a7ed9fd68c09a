"""Data quality checks for machine collectors: overlapping cycles, counter gaps, late arrivals and name changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S, to_clock_second
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import PrecedingMax, Lead, Lag, RowNumber
from spindlebook.operators.spans import filter_valid_spans
from spindlebook.plans.report.cycles import CYCLE_ORDER
from spindlebook.sources.tables import read_table


def find_overlaps(cycles: DataFrame) -> DataFrame:
    """Return cycles that overlap earlier cycles on the same machine, each paired with the latest-ending of those.

    Times are compared in whole seconds. Duplicates with the same start and end do not count as overlaps.
    """
    start = F.col("start_s")
    end = F.col("end_s")
    prior_cycle = F.col("other")
    spans = cycles.select(
        "mkey",
        "seq",
        to_clock_second(F.col("start_ts")).alias("start_s"),
        to_clock_second(F.col("end_ts")).alias("end_s"),
    ).where(F.col("mkey").isNotNull() & (end > start))
    # The max must break end-time ties by lowest seq; bitwise NOT reverses the order without overflow.
    end_sort_key = F.struct(end, F.bitwise_not("seq").alias("reversed_seq"))

    def deduplicate(machines: Groups) -> Groups:
        # An aggregation would keep state per cycle, with a skewed machine limited to the session's shuffle parallelism.
        span_groups = machines.regroup(["mkey", "start_s", "end_s"], ["seq"])
        return span_groups.with_running(copy_no=RowNumber()).where(
            F.col("copy_no") == 1
        )

    def add_prior_cycle(machines: Groups) -> Groups:
        return machines.regroup(["mkey"], ["start_s", "seq"]).with_running(
            other=PrecedingMax(end_sort_key)
        )

    return (
        Groups.of(
            spans,
            ["mkey"],
            ["start_s", "seq"],
            size=cycles.count(),
            regroup_by=["end_s"],
        )
        .pipe(deduplicate, add_prior_cycle)
        .where(start < prior_cycle["end_s"])
        .select(
            "seq",
            "mkey",
            F.bitwise_not(prior_cycle["reversed_seq"]).alias("other_seq"),
            (F.least(end, prior_cycle["end_s"]) - start).alias("overlap_s"),
        )
    )


def find_counter_gaps(cycles: DataFrame) -> DataFrame:
    """Return cycles where a machine's piece counter skips values or decreases within a lot.

    Cycles are ordered by start time, so late arrivals do not produce false gaps.
    """
    valid_cycles = cycles.where(all_not_null("mkey", "lot", "part_count", "start_ts"))
    count = F.col("part_count")
    prev_count = F.col("previous_count")
    n_missing = F.when(count > prev_count, count - 1 - prev_count)
    finding = F.when(count < prev_count, "reset").when(n_missing > 0, "gap")
    lagged = Groups.of(
        valid_cycles, ["mkey", "lot"], CYCLE_ORDER, size=cycles.count()
    ).with_running(previous_seq=Lag("seq"), previous_count=Lag(count))
    return lagged.rows.where(finding.isNotNull()).select(
        "seq",
        "mkey",
        "lot",
        count,
        "previous_seq",
        prev_count,
        finding.alias("finding"),
        n_missing.alias("n_missing"),
    )


def measure_arrival_delays(
    cycles: DataFrame, late_threshold_s: int = HOUR_S
) -> DataFrame:
    """Compute per-machine counts and delays of cycles that arrived at least `late_threshold_s` after they ended.

    Only arrival order is recorded, not arrival time. A cycle cannot have arrived before the latest start time
    already received from its shop, so the delays are lower bounds. A machine's cycles that start in the same
    second are deduplicated, keeping the first to arrive.
    """
    spans = filter_valid_spans(cycles).where(all_not_null("ent_code", "mkey"))
    spans = spans.select("ent_code", "mkey", "seq", "start_s", "end_s")
    machine_key = ["ent_code", "mkey"]
    arrival_delay = (F.col("clock_s") - F.col("end_s")).alias("behind_s")
    late_delay = F.when(F.col("behind_s") >= late_threshold_s, F.col("behind_s"))

    def aggregate_delays(arrivals: DataFrame) -> DataFrame:
        deduplicated = arrivals.groupBy(*machine_key, "start_s").agg(
            F.min_by("behind_s", "seq").alias("behind_s")
        )
        return deduplicated.groupBy(*machine_key).agg(
            F.count("*").alias("n_cycles"),
            F.count(late_delay).alias("late_cycles"),
            F.avg(late_delay).alias("mean_delay_s"),
            F.max(late_delay).alias("longest_delay_s"),
        )

    # Deduplication uses memory per cycle, so it runs after a shuffle by machine instead of on the per-shop partitions.
    return (
        Groups.of(
            spans, ["ent_code"], ["seq"], size=cycles.count(), regroup_by=["mkey"]
        )
        .with_running(clock_s=PrecedingMax("start_s"))
        .transform(
            lambda arrivals: arrivals.select(
                *machine_key, "seq", "start_s", arrival_delay
            )
        )
        .regroup(machine_key, ["seq"])
        .pipe(lambda machines: machines.transform(aggregate_delays))
        .withColumn("late_share", F.col("late_cycles") / F.col("n_cycles"))
    )


def build_machine_name_history(cycles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of machine names. Reverting to an earlier name creates a new version.

    When a machine's cycles share a start time, the last to arrive supersedes the others.
    """
    valid_cycles = cycles.where(all_not_null("mkey", "machine_name", "start_ts"))

    def aggregate_versions(df: DataFrame) -> DataFrame:
        versions = df.groupBy("mkey", "version_no", "machine_name")
        return versions.agg(
            F.min("start_ts").alias("valid_from"), F.count("*").alias("n_cycles")
        )

    versions = (
        Groups.of(valid_cycles, ["mkey"], CYCLE_ORDER, size=cycles.count())
        .with_running(next_start=Lead("start_ts"))
        .where(~F.col("start_ts").eqNullSafe(F.col("next_start")))
        .with_run_no("version_no", "machine_name")
        .transform(aggregate_versions)
        .regroup(["mkey"], ["version_no"])
        .with_running(valid_to=Lead("valid_from"))
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return versions.rows.select(
        "mkey",
        "version_no",
        "machine_name",
        "valid_from",
        "valid_to",
        is_current,
        "n_cycles",
    )


def overlapping_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles that overlap an earlier cycle on the same machine, a sign of clock or collector faults."""
    return find_overlaps(read_table(spark, data_dir, "cycles"))


def part_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing cycles and counter resets from jumps in each machine's piece counter."""
    return find_counter_gaps(read_table(spark, data_dir, "cycles"))


def collector_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and length of each machine's collector delays, which cause incomplete reports."""
    return measure_arrival_delays(read_table(spark, data_dir, "cycles"))


def machine_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's name history, which is recorded only in its cycles."""
    return build_machine_name_history(read_table(spark, data_dir, "cycles"))
