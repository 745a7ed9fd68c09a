"""Setup-time statistics per lot and day, and outlier detection using each lot's upper fence.

Statistics are computed across all machines running a lot, separately for each calendar day. First cycles
and cycles with a null lot are excluded and never flagged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups, Aggregation
from spindlebook.operators.quantiles import Quantiles, is_above_fence, upper_fence
from spindlebook.plans.report.cycles import LOT_DAY_KEY, group_setups, mark_first_cycles
from spindlebook.plans.report.detail import (
    CYCLE_DETAIL_SCHEMA,
    band_lines,
    group_details,
    number_detail_rows,
)
from spindlebook.plans.report.settings import get_outlier_multiplier
from spindlebook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    columns,
)
from spindlebook.sources.tables import Tables

BOX_PLOT_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

STATISTICS_SCHEMA = columns(
    idle_mean=DOUBLE,
    idle_median=DOUBLE,
    idle_std=DOUBLE,
    idle_min=DOUBLE,
    idle_q1=DOUBLE,
    idle_q2=DOUBLE,
    idle_q3=DOUBLE,
    idle_max=DOUBLE,
    idle_iqr=DOUBLE,
    idle_fence=DOUBLE,
)
DETAIL_SECTION_SCHEMA = columns(
    CYCLE_DETAIL_SCHEMA, STATISTICS_SCHEMA, is_outlier=BOOLEAN, row_no=BIGINT
)
OUTLIERS_SCHEMA = columns(
    ent_id=BIGINT,
    report_date=DATE,
    seq=BIGINT,
    mkey=BIGINT,
    lot=BIGINT,
    program=TEXT,
    start_ts=TIMESTAMP,
    idle_s=BIGINT,
    idle_fence=DOUBLE,
)


def is_eligible_for_statistics() -> Column:
    """Check whether a cycle contributes to and receives its lot's statistics. Requires `first_flag`."""
    return F.col("first_flag").isNull() & F.col("lot").isNotNull()


def can_be_flagged(fence: Column) -> Column:
    """Check whether the setup time is non-null and the fence is positive."""
    return F.col("idle_s").isNotNull() & (fence > 0)


def _moments(setup_time: Column) -> dict[str, Aggregation]:
    return {"idle_mean": F.avg(setup_time), "idle_std": F.stddev_samp(setup_time)}


def _box_plot(quantiles: Column, k: float) -> dict[str, Column]:
    minimum, q1, q2, q3, maximum = (quantiles[i] for i in range(5))
    return {
        "idle_median": q2,
        "idle_min": minimum,
        "idle_q1": q1,
        "idle_q2": q2,
        "idle_q3": q3,
        "idle_max": maximum,
        "idle_iqr": q3 - q1,
        "idle_fence": upper_fence(q1, q3, k),
    }


def flag_outliers(k: float, with_moments: bool = False) -> Callable[[Groups], Groups]:
    """Return a step that adds lot box plot statistics and `is_outlier`. Apply after `mark_first_cycles`."""
    setup_time = F.when(is_eligible_for_statistics(), F.col("idle_s"))
    aggs = {
        "five_numbers": Quantiles(setup_time, BOX_PLOT_QUANTILES),
        **(_moments(setup_time) if with_moments else {}),
    }

    def add_outlier_columns(reports: Groups) -> Groups:
        return (
            reports.regroup(LOT_DAY_KEY, ["seq"])
            .with_totals(**aggs)
            .with_columns(
                **{
                    name: F.when(is_eligible_for_statistics(), F.col(name))
                    for name in aggs
                }
            )
            .with_columns(**_box_plot(F.col("five_numbers"), k))
            .with_columns(
                is_outlier=is_above_fence(F.col("idle_s"), F.col("idle_fence"))
            )
        )

    return add_outlier_columns


def lot_setups(reports: Groups) -> Groups:
    """Filter to cycles eligible for statistics and group by lot and day. Apply after `mark_first_cycles`."""
    return reports.where(is_eligible_for_statistics()).regroup(LOT_DAY_KEY, ["seq"])


def get_flagged_cycles(
    tables: Tables, *steps: Callable[[Groups], Groups], wanted: DataFrame | None = None
) -> DataFrame:
    """Return cycles with lot box plot statistics and `is_outlier`. Additional `steps` reuse the same shuffle."""
    outlier_step = flag_outliers(get_outlier_multiplier(tables))
    return group_setups(tables, wanted=wanted).pipe(
        mark_first_cycles, outlier_step, *steps
    )


def find_outliers(tables: Tables, wanted: DataFrame | None = None) -> DataFrame:
    """Return cycles with abnormally long setup times, optionally limited to the reports in `wanted`."""
    return (
        get_flagged_cycles(tables, wanted=wanted)
        .where("is_outlier")
        .select(*OUTLIERS_SCHEMA.names)
    )


def build_detail_section(
    tables: Tables, wanted: DataFrame | None = None, *, in_ranges: bool = False
) -> DataFrame:
    """Build the detail section for storage: numbered cycles with lot statistics and the outlier flag.

    If `in_ranges` is set, the result is range-partitioned by day and enterprise, ready for writing.
    """
    outlier_step = flag_outliers(get_outlier_multiplier(tables), with_moments=True)
    section = group_details(tables, wanted).pipe(
        mark_first_cycles, outlier_step, number_detail_rows, in_ranges=in_ranges
    )
    return section.select(*DETAIL_SECTION_SCHEMA.names)


def build_formatted_detail(
    tables: Tables, wanted: DataFrame | None = None
) -> DataFrame:
    """Build the detail section for display: numbered cycles with striping, lot shading and outlier flags."""
    outlier_step = flag_outliers(get_outlier_multiplier(tables))
    return group_details(tables, wanted).pipe(
        mark_first_cycles, outlier_step, number_detail_rows, band_lines
    )


def compute_lot_statistics(tables: Tables) -> DataFrame:
    """Compute setup-time statistics per lot and day. Lots with no measured setups get `n` = 0 and null statistics."""
    setup_time = F.col("idle_s")

    def aggregate_lots(lots: Groups) -> Groups:
        return lots.totals(
            n=F.count(setup_time),
            five_numbers=Quantiles(setup_time, BOX_PLOT_QUANTILES),
            **_moments(setup_time)
        )

    return (
        group_setups(tables)
        .pipe(mark_first_cycles, lot_setups, aggregate_lots)
        .withColumns(_box_plot(F.col("five_numbers"), get_outlier_multiplier(tables)))
        .select(*LOT_DAY_KEY, "n", *STATISTICS_SCHEMA.names)
    )


def setup_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles whose setup time is abnormally long for their lot and day."""
    return find_outliers(Tables.read(spark, data_dir))


def detail_report_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's numbered cycles with lot setup statistics and the outlier flag."""
    return build_detail_section(Tables.read(spark, data_dir))


def lot_setup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, quartiles and outlier fence of setup times per lot and day."""
    return compute_lot_statistics(Tables.read(spark, data_dir))
