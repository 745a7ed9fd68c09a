"""Daily recurring intervals and their overlap with time spans.

A schedule is stored as one small array per key, and overlaps are computed in closed form. The cost is therefore
independent of a span's length, and rows are never exploded by day or interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S
from spindlebook.functions.numbers import integer_divide


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals whose bounds differ and fall within the day. An end before the start wraps past midnight."""
    start, end = F.col("start_sod"), F.col("end_sod")
    return intervals.where(
        start.between(0, DAY_S) & end.between(0, DAY_S) & (start != end)
    )


def build_daily_coverage(
    intervals: DataFrame, key: str, included: Column, excluded: Column | None = None
) -> DataFrame:
    """Compute, per key, the parts of the day that fall in an `included` interval and in no `excluded` interval.

    `cover` is a sorted array of disjoint `(low, high)` ranges in seconds of the day. The sweep line runs over
    distinct seconds of the day, so it processes at most 86,401 rows per key regardless of the interval count.
    """
    start, end = F.col("start_sod"), F.col("end_sod")
    wraps_midnight = (end < start).cast("int")
    events = [
        (start, F.lit(1)),
        (end, F.lit(-1)),
        (F.lit(0), wraps_midnight),
        (F.lit(DAY_S), -wraps_midnight),
    ]
    conditions = {
        "included": included,
        "excluded": F.lit(False) if excluded is None else excluded,
    }
    window = Window.partitionBy(key).orderBy("low")
    return (
        filter_valid_intervals(intervals)
        .select(
            "*",
            F.inline(
                F.array(
                    *[
                        F.struct(time.alias("low"), delta.alias("step"))
                        for time, delta in events
                    ]
                )
            ),
        )
        .groupBy(key, "low")
        .agg(
            *[
                F.sum(F.when(cond, F.col("step")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .withColumns(
            {
                "high": F.lead("low").over(window),
                **{name: F.sum(name).over(window) for name in conditions},
            }
        )
        .where((F.col("included") > 0) & (F.col("excluded") == 0))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("cover"))
    )


def covered_seconds(
    coverage: Column, start: Column, end: Column, period_s: int = DAY_S
) -> Column:
    """Count the clock seconds in `[start, end)` that fall within the recurring `coverage`; 0 if it is null."""

    def count_before(second: Column, interval: Column) -> Column:
        length = interval["high"] - interval["low"]
        period_offset = F.pmod(second, F.lit(period_s))
        last_period_overlap = F.least(
            F.greatest(period_offset - interval["low"], F.lit(0)), length
        )
        return (
            integer_divide(second - period_offset, period_s) * length
            + last_period_overlap
        )

    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        coverage,
        zero,
        lambda acc, x: acc + count_before(end, x) - count_before(start, x),
    )
    return F.coalesce(total, zero)


def add_covered_seconds(
    coverage: Column, start: Column, duration_s: Column, period_s: int = DAY_S
) -> Column:
    """Invert `covered_seconds`: return the first clock second by which a positive `duration_s` has been covered."""
    period_start = start - start % period_s
    covered_per_period = F.aggregate(
        coverage, F.lit(0), lambda acc, x: acc + x["high"] - x["low"]
    )
    # Zero-based index of the last required second among the covered seconds since the start of the period.
    last_index = (
        covered_seconds(coverage, period_start, start, period_s) + duration_s - 1
    )

    def skip_gap(second: Column, gap: Column) -> Column:
        return F.when(second >= gap["gap_start"], second + gap["gap_s"]).otherwise(
            second
        )

    def get_preceding_gap(interval: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get(coverage, index - 1)["high"], F.lit(0))
        return F.struct(
            gap_start.alias("gap_start"), (interval["low"] - gap_start).alias("gap_s")
        )

    period_offset = F.aggregate(
        F.transform(coverage, get_preceding_gap),
        last_index % covered_per_period,
        skip_gap,
    )
    return (
        period_start
        + integer_divide(last_index, covered_per_period) * period_s
        + period_offset
        + 1
    )
