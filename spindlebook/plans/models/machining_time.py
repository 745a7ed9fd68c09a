"""Predict machining time for quoting and planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.quantiles import Quantiles
from spindlebook.plans.models.holdout import is_test_day
from spindlebook.sources.tables import read_table
from spindlebook.storage import materialize

CELL_KEY = ("ent_code", "mkey", "program", "lot")
# Grouping keys for each estimate level, in fallback order. The lot is a proxy for a missing program.
LEVEL_KEYS = {
    "by_machine_and_program": ("ent_code", "mkey", "program"),
    "by_program": ("ent_code", "program"),
    "by_lot": ("ent_code", "lot"),
}


class MachiningTimeModel:
    """Multi-level model that pools medians per machine, program and lot using a weighted geometric mean.

    Predictions use the most specific level with matching training data, falling back to the shop median and then
    the global median. Program names refer to different parts in different shops and are never pooled across shops.
    """

    def __init__(self, training: DataFrame, size: int | None = None):
        training = training.select(*CELL_KEY, "seq", "period_ms")
        median = Quantiles("period_ms", 0.5)

        def aggregate_cells(shop_groups: Groups) -> Groups:
            cells = shop_groups.with_totals(shop_ms=median).regroup(CELL_KEY, ["seq"])
            return cells.totals(
                n=F.count("*"), median_ms=median, shop_ms=F.first("shop_ms")
            )

        shop_groups = Groups.of(
            training, ["ent_code"], ["seq"], size=size, regroup_by=CELL_KEY
        )
        self.cells = materialize(shop_groups.pipe(aggregate_cells))
        global_group = Groups.of(
            training.withColumn("service", F.lit(0)), ["service"], ["seq"], size=size
        )
        self.service_ms = (
            global_group.totals(median_ms=median)
            .rows.agg(F.max("median_ms"))
            .first()[0]
        )

    def predict(self, cycles: DataFrame) -> DataFrame:
        """Add `predicted_ms` and, for comparison, the shop or global median as `baseline_ms`."""
        geometric_mean = F.exp(F.sum(F.col("n") * F.log("median_ms")) / F.sum("n"))
        for level, keys in LEVEL_KEYS.items():
            cycles = lookup_join(
                cycles,
                self.cells.groupBy(*keys).agg(geometric_mean.alias(level)),
                keys,
                "left",
            )
        shop_medians = self.cells.select("ent_code", "shop_ms").distinct()
        return (
            lookup_join(cycles, shop_medians, ["ent_code"], "left")
            .withColumn("baseline_ms", F.coalesce("shop_ms", F.lit(self.service_ms)))
            .withColumn("predicted_ms", F.coalesce(*LEVEL_KEYS, "baseline_ms"))
            .drop(*LEVEL_KEYS, "shop_ms")
        )


def predict_last_week(cycles: DataFrame) -> DataFrame:
    """Train on all but the last week, and predict the machining time of each cycle in that week."""
    day = F.col("start_ts").cast("date")
    valid_cycles = cycles.where(
        all_not_null("ent_code", "mkey", "start_ts") & (F.col("period_ms") > 0)
    )
    # Normalize program names, which operators enter with inconsistent case and trailing spaces.
    valid_cycles = valid_cycles.withColumn("program", F.upper(F.trim("program")))
    is_test = is_test_day(day, valid_cycles.agg(F.max(day)).first()[0])
    model = MachiningTimeModel(valid_cycles.where(~is_test), size=cycles.count())
    return model.predict(valid_cycles.where(is_test)).select(
        "seq", "mkey", "period_ms", "baseline_ms", "predicted_ms"
    )


def machining_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the machining time of each cycle in the last week from the preceding weeks."""
    return predict_last_week(read_table(spark, data_dir, "cycles"))
