"""Half-open time spans `[start_s, end_s)` in whole clock seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.functions.clock import DAY_S, to_clock_second
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import PrecedingMax


def filter_valid_spans(df: DataFrame) -> DataFrame:
    """Derive `start_s` and `end_s` from `start_ts` and `end_ts`, and keep spans lasting one second to one day."""
    spans = df.withColumns(
        {
            "start_s": to_clock_second(F.col("start_ts")),
            "end_s": to_clock_second(F.col("end_ts")),
        }
    )
    return spans.where((F.col("end_s") - F.col("start_s")).between(1, DAY_S))


def trim_overlaps(spans: Groups) -> Groups:
    """Trim each span's overlap with earlier spans in its group, in start order, and drop fully covered spans."""
    return (
        spans.with_running(covered_until=PrecedingMax("end_s"))
        .with_columns(start_s=F.greatest("start_s", "covered_until"))
        .where(F.col("start_s") < F.col("end_s"))
    )


def split_by_period(spans: DataFrame, period_s: int) -> DataFrame:
    """Split each span into one row per period it overlaps, such as an hour or a day, and add `period_start_s`."""
    start, last = F.col("start_s"), F.col("end_s") - 1
    period_start = F.col("period_start_s")
    period_starts = F.sequence(
        start - start % period_s, last - last % period_s, F.lit(period_s).cast("bigint")
    )
    return spans.withColumn("period_start_s", F.explode(period_starts)).withColumns(
        {
            "start_s": F.greatest(start, period_start),
            "end_s": F.least(F.col("end_s"), period_start + period_s),
        }
    )
