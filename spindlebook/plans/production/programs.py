"""Program frequency per shop and machine benchmarks per program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.running import RowNumber
from spindlebook.sources.tables import read_table

PROGRAM_KEY = ("ent_code", "program")


def benchmark_machines(cycles: DataFrame) -> DataFrame:
    """Rank the machines that ran the same program in a shop by median machining time. Ties get the same rank."""
    valid_cycles = cycles.where(
        all_not_null(*PROGRAM_KEY, "mkey") & (F.col("period_ms") > 0)
    )
    valid_cycles = valid_cycles.select(*PROGRAM_KEY, "mkey", "seq", "period_ms")

    def rank_machines(programs: Groups) -> Groups:
        return (
            programs.regroup([*PROGRAM_KEY, "mkey"], ["seq"])
            .totals(n_cycles=F.count("*"), median_ms=Quantiles("period_ms", 0.5))
            .regroup(PROGRAM_KEY, ["median_ms", "mkey"])
            .with_totals(n_machines=F.count("*"), best_median_ms=F.min("median_ms"))
            .with_running(position=RowNumber())
            .where(F.col("n_machines") > 1)
            .regroup([*PROGRAM_KEY, "median_ms"], ["mkey"])
            .with_totals(place=F.min("position"))
        )

    ranked = Groups.of(
        valid_cycles, PROGRAM_KEY, ["seq"], size=cycles.count(), regroup_by=["mkey"]
    ).pipe(rank_machines)
    slowdown = (F.col("median_ms") / F.col("best_median_ms")).alias("slowdown")
    return ranked.select(
        *PROGRAM_KEY,
        "mkey",
        "n_cycles",
        "median_ms",
        "best_median_ms",
        slowdown,
        "place"
    )


def find_frequent_programs(cycles: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the programs that account for at least `min_percent` of a shop's cycles.

    Counts are partially aggregated before the shuffle and program cardinality is low relative to cycle
    count, so a sketch would save nothing here: `est_cycles` is exact.
    """
    valid_cycles = cycles.where(all_not_null(*PROGRAM_KEY))
    program_counts = valid_cycles.groupBy(*PROGRAM_KEY).agg(
        F.count("*").alias("est_cycles")
    )
    shop_totals = program_counts.groupBy("ent_code").agg(
        F.sum("est_cycles").alias("total_cycles")
    )
    is_frequent = F.col("est_cycles") * 100 >= F.col("total_cycles") * min_percent
    return lookup_join(program_counts, shop_totals, ["ent_code"]).where(is_frequent)


def program_machine_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's machines by median machining time for the same program."""
    return benchmark_machines(read_table(spark, data_dir, "cycles"))


def approx_frequent_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's most frequent programs, where reducing cycle time has the greatest impact."""
    return find_frequent_programs(read_table(spark, data_dir, "cycles"))
