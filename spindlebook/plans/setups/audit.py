"""Stratified sampling of each report's cycles for manual review of outlier flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups
from spindlebook.operators.running import RowNumber
from spindlebook.plans.report.cycles import REPORT_KEY
from spindlebook.plans.report.outliers import get_flagged_cycles
from spindlebook.sources.tables import Tables

STRATUM_KEY = (*REPORT_KEY, "is_outlier")


def draw_audit_sample(tables: Tables, sample_size: int = 3, seed: int = 0) -> DataFrame:
    """Sample up to `sample_size` cycles per report and outlier flag value, with sampling weights.

    Cycles are selected in the order of a seeded hash of their ID. Sampling is uniform within each stratum
    and independent of input order and partitioning.
    """
    sample_hash = F.xxhash64(F.lit(seed), "seq").alias("ticket")

    def rank_within_strata(reports: Groups) -> Groups:
        # Rank first so the count reuses the sort order; counting first would add another sort per task.
        return (
            reports.transform(
                lambda cycles: cycles.select(*STRATUM_KEY, "seq", "idle_s", sample_hash)
            )
            .regroup(STRATUM_KEY, ["ticket", "seq"])
            .with_running(draw_no=RowNumber())
            .with_totals(stratum_rows=F.count("*"))
        )

    stratum_size = F.col("stratum_rows")
    weight = (stratum_size / F.least(stratum_size, F.lit(sample_size))).alias("weight")
    sample_df = get_flagged_cycles(tables, rank_within_strata).where(
        F.col("draw_no") <= sample_size
    )
    return sample_df.select(
        *STRATUM_KEY,
        F.col("draw_no").cast("int"),
        "seq",
        "idle_s",
        stratum_size,
        weight
    )


def cycle_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to three flagged and three unflagged cycles per report, with sampling weights."""
    return draw_audit_sample(Tables.read(spark, data_dir))
