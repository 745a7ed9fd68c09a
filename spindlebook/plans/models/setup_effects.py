"""Decompose setup time into machine and program effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.effects import two_way_effects
from spindlebook.operators.groups import Groups
from spindlebook.operators.quantiles import Quantiles
from spindlebook.plans.report.cycles import group_setups, mark_first_cycles
from spindlebook.sources.tables import Tables

MACHINE_PROGRAM_KEY = ("ent_id", "mkey", "program")


def estimate_setup_effects(tables: Tables) -> DataFrame:
    """Model each machine-program pair's median setup time as enterprise baseline * machine factor * program factor.

    Uses ridge regression on log-transformed times, which shrinks factors with few observations towards 1 and
    gives a unique solution even when a program has run on only one machine.
    """
    is_valid_setup = (
        F.col("first_flag").isNull()
        & F.col("program").isNotNull()
        & (F.col("idle_s") > 0)
    )
    log_median = F.log("median_idle_s")

    def fit_effects(cycles: Groups) -> Groups:
        pairs = (
            cycles.where(is_valid_setup)
            .regroup(MACHINE_PROGRAM_KEY, ["seq"])
            .totals(median_idle_s=Quantiles("idle_s", 0.5))
            .regroup(["ent_id"], ["mkey", "program"])
            .with_totals(log_base=F.avg(log_median))
            .with_columns(deviation=log_median - F.col("log_base"))
        )
        return two_way_effects(pairs, "mkey", "program", "deviation")

    enterprise_groups = group_setups(tables, ["ent_id"])
    return enterprise_groups.pipe(mark_first_cycles, fit_effects).select(
        *MACHINE_PROGRAM_KEY,
        "median_idle_s",
        F.exp("log_base").alias("base_s"),
        F.exp("first_effect").alias("machine_factor"),
        F.exp("second_effect").alias("program_factor"),
    )


def setup_machine_program_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine and program factors of setup time for each observed machine-program pair."""
    return estimate_setup_effects(Tables.read(spark, data_dir))
