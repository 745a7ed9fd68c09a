"""Input repair jobs: impute nulls in cycles, and derive lot metrics for days that have none.

Each job writes one table under its standard name, so any report job can use the output folder as an overlay.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, milliseconds_between, to_clock_second
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import PreviousNonNull, NextNonNull, Lag
from spindlebook.plans.production.schedule import with_break_seconds
from spindlebook.plans.report.cycles import (
    ENT_CODE_MACHINE_DAY_KEY,
    REPORT_KEY,
    DURATION_COLUMNS,
    CYCLE_ORDER,
    map_totals_to_enterprises,
    get_dated_cycles,
)
from spindlebook.sinks.parquet import overwrite_table
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import CYCLES_SCHEMA, LOT_SUMMARY_SCHEMA
from spindlebook.sources.tables import Tables, table_path
from spindlebook.storage import materialize, prepare_output_folder, is_same_location

# A null in one of these columns is filled if the machine's previous and next non-null values match.
SLOWLY_CHANGING_COLUMNS = ("ent_code", "lot", "program")
MAX_CYCLE_MS = DAY_S * 1000


def impute_nulls(cycles: DataFrame) -> DataFrame:
    """Return all cycles, filling nulls that can be inferred from the same row or the machine's neighbouring cycles.

    Only original values are used, so imputations never cascade. `filled` lists the names of the imputed columns.
    """
    start = F.col("start_ts")
    end = F.col("end_ts")
    period = F.col("period_ms")
    has_window_keys = all_not_null("mkey", "start_ts")
    # Cycles with the same start time, such as resent duplicates, share a predecessor: the last cycle to start earlier.
    predecessor = F.when(F.col("previous.start_ts") < start, F.col("previous"))
    windowed = (
        Groups.of(
            cycles.where(has_window_keys),
            ["mkey"],
            CYCLE_ORDER,
            size=cycles.count(),
            identity="seq",
        )
        .with_running(
            previous=Lag(F.struct(start, end)),
            **{
                f"earlier_{name}": PreviousNonNull(name)
                for name in SLOWLY_CHANGING_COLUMNS
            },
            **{f"later_{name}": NextNonNull(name) for name in SLOWLY_CHANGING_COLUMNS},
        )
        .with_columns(handover=predecessor)
        .with_running(earlier_handover=PreviousNonNull("handover"))
    )
    elapsed_ms = milliseconds_between(start, end)
    idle_ms = milliseconds_between(
        F.coalesce("handover", "earlier_handover")["end_ts"], start
    )
    fill_exprs = {
        "end_ts": F.when(
            period.between(1, MAX_CYCLE_MS),
            start + F.expr("INTERVAL '0.001' SECOND") * period,
        ),
        "period_ms": F.when(elapsed_ms.between(1, MAX_CYCLE_MS), elapsed_ms),
        "idle_ms": F.when(idle_ms >= 0, idle_ms),
    }
    for name in SLOWLY_CHANGING_COLUMNS:
        fill_exprs[name] = F.when(
            F.col(f"earlier_{name}") == F.col(f"later_{name}"), F.col(f"earlier_{name}")
        )
    filled_cols = F.concat_ws(
        ",",
        *[
            F.when(F.isnull(name) & fill_exprs[name].isNotNull(), name)
            for name in sorted(fill_exprs)
        ],
    )
    return (
        windowed.rows.unionByName(
            cycles.where(~has_window_keys), allowMissingColumns=True
        )
        .withColumns(
            {
                "filled": filled_cols,
                **{name: F.coalesce(name, expr) for name, expr in fill_exprs.items()},
            }
        )
        .select(*CYCLES_SCHEMA.names, "filled")
    )


def derive_lot_metrics(tables: Tables) -> DataFrame:
    """Compute the `lot_summary` columns per day, machine and lot with this library's formulas, not the source system's.

    Work time runs from the first start to the last end, excluding breaks, and load time is machining time. Downtime and
    utilisation compare each with cutting time. `fills_gap` is true if the enterprise and day have no stored summary.
    """
    lots = lookup_join(
        map_totals_to_enterprises(
            _aggregate_lot_totals(get_dated_cycles(tables)), tables
        ),
        tables.enterprises,
        ["ent_id"],
    )
    stored_days = tables.lot_summary.select(
        *REPORT_KEY, F.lit(True).alias("is_stored")
    ).distinct()
    lots = lookup_join(
        lookup_join(lots, tables.machines, ["mkey"]), stored_days, REPORT_KEY, "left"
    )

    start, end = (to_clock_second(F.col(name)) for name in ("work_start", "work_end"))
    break_s = F.when(end > start, F.col("break_s"))
    cutting_s = F.col("net_active_s")
    metrics = with_break_seconds(lots, tables.work_times, start, end)
    metrics = metrics.withColumns(
        {"break_s": break_s, "net_work_s": end - start - break_s}
    )
    for basis in ("work", "load"):
        basis_s = F.col(f"net_{basis}_s")
        metrics = metrics.withColumns(
            {
                f"down_vs_{basis}_s": basis_s - cutting_s,
                f"util_vs_{basis}": F.when(basis_s > 0, cutting_s / basis_s),
            }
        )
    return metrics.select(
        *LOT_SUMMARY_SCHEMA.names, F.isnull("is_stored").alias("fills_gap")
    )


def _aggregate_lot_totals(cycles: DataFrame) -> DataFrame:
    """Deduplicate each machine's cycles by start time, keeping the first to arrive, and aggregate per day and lot.

    A machine's first cycle of the day has no setup, so it is excluded from the setup and cycle time averages.
    """
    cycle_struct = F.struct(
        "seq", "lot", "machine_name", "program", "end_ts", *DURATION_COLUMNS
    )
    deduplicated_df = cycles.groupBy(*ENT_CODE_MACHINE_DAY_KEY, "start_ts").agg(
        F.min_by(cycle_struct, "seq").alias("piece")
    )
    setup_metrics = {"avg_setup_s": "setup_s", "actual_cycle_s": "cycle_s"}
    lots = materialize(
        deduplicated_df.select(*ENT_CODE_MACHINE_DAY_KEY, "start_ts", "piece.*")
        .groupBy(*ENT_CODE_MACHINE_DAY_KEY, "lot")
        .agg(
            *[
                F.min_by(name, "start_ts").alias(name)
                for name in ("machine_name", "program")
            ],
            F.count("*").alias("parts_made"),
            F.min("start_ts").alias("work_start"),
            F.max("end_ts").alias("work_end"),
            F.sum("machining_s").alias("net_load_s"),
            F.sum("active_s").alias("net_active_s"),
            *[
                F.avg(name).alias(f"avg_{name}")
                for name in ("machining_s", "active_s", "wait_s")
            ],
            F.min("seq").alias("lowest_seq"),
            *[
                F.array(F.sum(name), F.count(name), F.min_by(name, "seq")).alias(name)
                for name in setup_metrics.values()
            ],
        )
    )

    # Subtracting the first cycle after aggregation avoids a second pass over the cycles.
    def mean_without_first(totals: Column) -> Column:
        first_value = F.when(F.col("lowest_seq") == F.col("first_seq"), totals[2])
        return F.try_divide(
            totals[0] - F.coalesce(first_value, F.lit(0)),
            totals[1] - first_value.isNotNull().cast("int"),
        )

    first_seq_df = lots.groupBy(*ENT_CODE_MACHINE_DAY_KEY).agg(
        F.min("lowest_seq").alias("first_seq")
    )
    mean_exprs = {
        metric: mean_without_first(F.col(source_col))
        for metric, source_col in setup_metrics.items()
    }
    return lookup_join(lots, first_seq_df, ENT_CODE_MACHINE_DAY_KEY).withColumns(
        mean_exprs
    )


def cycle_history_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls using each machine's neighbouring cycles, then write and return the repaired cycles."""
    output_path = _resolve_output_path(spark, "cycles", out_dir, data_dir)
    return overwrite_table(
        impute_nulls(Tables.read(spark, data_dir).cycles), output_path
    )


def lot_summary_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: InputOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Write a copy of `lot_summary` with missing days backfilled from the cycles, and return all derived lot metrics.

    Backfilled rows have `is_derived` set to true.
    """
    output_path = _resolve_output_path(
        spark, "lot_summary", out_dir, data_dir, *options.overlays
    )
    tables = Tables.read(spark, data_dir, options)
    derived_df = materialize(derive_lot_metrics(tables))
    backfill_df = derived_df.where("fills_gap").withColumnRenamed(
        "fills_gap", "is_derived"
    )
    overwrite_table(
        tables.lot_summary.withColumn("is_derived", F.lit(False)).unionByName(
            backfill_df
        ),
        output_path,
    )
    return derived_df


def _resolve_output_path(
    spark: SparkSession, table_name: str, out_dir: str | None, *source_dirs: str
) -> str:
    if out_dir is not None and any(
        is_same_location(spark, str(out_dir), source) for source in source_dirs
    ):
        raise ValueError(
            f"{out_dir} is read by this job; a repair leaves its sources as they are."
        )
    return table_path(prepare_output_folder(spark, out_dir, "repair"), table_name)
