"""Iteratively remove outliers above the upper Tukey fence until none remain.

Only the largest values are ever removed, so the retained values are a prefix of the group's sorted histogram.
A group's state is its last retained histogram entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.quantiles import (
    histogram_quantile,
    interpolate,
    is_above_fence,
    upper_fence,
)
from spindlebook.operators.running import RunningSum
from spindlebook.storage import materialize


def trim_outliers(groups: Groups, value_col: str, k: float) -> Groups:
    """Trim each group of non-null integers and return `n`, `kept`, `rounds`, `final_fence`, `kept_mean`, `kept_max`.

    `rounds` counts the iterations that removed outliers. Histograms that fit in one task are trimmed in a single
    expression; larger ones take a Spark job per iteration.
    """
    keys, k = groups.keys, max(k, 0.0)
    regular_df, hot_df = (
        groups.transform(
            lambda df: df.groupBy(*keys, F.col(value_col).alias("value")).count()
        )
        .regroup(keys, ["value"])
        .with_running(
            count_upto=RunningSum("count"),
            sum_upto=RunningSum(F.col("value") * F.col("count")),
        )
        .with_columns(entry=F.struct("value", "count_upto", "sum_upto"))
        .split()
    )
    states = _trim_local(regular_df, keys, k)
    if hot_df is not None:
        states = states.unionByName(_trim_distributed(hot_df, keys, k))
    last = F.col("last")
    stats_df = states.select(
        *keys,
        "n",
        last["count_upto"].alias("kept"),
        "rounds",
        F.col("fence").alias("final_fence"),
        (last["sum_upto"] / last["count_upto"]).alias("kept_mean"),
        last["value"].alias("kept_max"),
    )
    return Groups(stats_df, keys, ())


def _is_retained(entry: Column, last: Column, fence: Column) -> Column:
    return (entry["value"] <= last["value"]) & ~is_above_fence(entry["value"], fence)


def _trim_local(histogram: DataFrame, keys: Sequence[str], k: float) -> DataFrame:
    entries = F.col("entries")

    def get_value_at(rank: Column) -> Column:
        return F.filter(entries, lambda entry: entry["count_upto"] > rank)[0]["value"]

    def make_state(last: Column, rounds: Column) -> Column:
        positions = [
            (last["count_upto"] - 1) * probability for probability in (0.25, 0.75)
        ]
        q1, q3 = (
            interpolate(get_value_at(F.floor(pos)), get_value_at(F.ceil(pos)), pos)
            for pos in positions
        )
        return F.struct(
            last.alias("last"),
            upper_fence(q1, q3, k).alias("fence"),
            rounds.alias("rounds"),
        )

    def trim(state: Column, _: Column) -> Column:
        last, fence = state["last"], state["fence"]
        new_last = F.slice(
            F.filter(entries, lambda entry: _is_retained(entry, last, fence)), -1, 1
        )
        next_state = F.transform(
            new_last, lambda entry: make_state(entry, state["rounds"] + 1)
        )[0]
        return F.when(is_above_fence(last["value"], fence), next_state).otherwise(state)

    # Every iteration before convergence removes at least one entry, so one iteration per entry is always enough.
    max_entry = F.element_at(entries, -1)
    return (
        histogram.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .withColumns(
            {
                "n": max_entry["count_upto"],
                "state": F.aggregate(entries, make_state(max_entry, F.lit(0)), trim),
            }
        )
        .select(*keys, "n", "state.*")
    )


def _trim_distributed(histogram: DataFrame, keys: Sequence[str], k: float) -> DataFrame:
    histogram = materialize(histogram.select(*keys, "entry"))
    entry = F.col("entry")
    last = F.col("last")
    fence = F.col("fence")

    def with_fence(states: DataFrame) -> DataFrame:
        q1, q3 = (
            histogram_quantile(
                entry["value"], entry["count_upto"], last["count_upto"], p
            )
            for p in (0.25, 0.75)
        )
        grouped = lookup_join(histogram, states, keys).groupBy(
            *keys, "n", "last", "rounds"
        )
        return materialize(grouped.agg(upper_fence(q1, q3, k).alias("fence")))

    initial_df = histogram.groupBy(*keys).agg(F.max(entry).alias("last"))
    states = with_fence(
        initial_df.withColumns({"n": last["count_upto"], "rounds": F.lit(0)})
    )
    has_outliers = is_above_fence(last["value"], fence)
    while not states.where(has_outliers).isEmpty():
        states = with_fence(
            lookup_join(histogram, states, keys)
            .where(_is_retained(entry, last, fence))
            .groupBy(
                *keys, "n", (F.col("rounds") + has_outliers.cast("int")).alias("rounds")
            )
            .agg(F.max(entry).alias("last"))
        )
    return states
