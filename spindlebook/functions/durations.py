"""Duration rounding and formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S
from spindlebook.functions.numbers import clamp, integer_divide

# 838:59:59, the maximum duration a report can display.
MAX_DISPLAY_DURATION_S = 3_020_399
# The Korean words for hours, minutes and seconds.
KOREAN_UNITS = ("시간", "분", "초")


def whole_seconds(milliseconds: Column) -> Column:
    """Round milliseconds to seconds (half away from zero) using integer arithmetic."""
    return integer_divide(milliseconds, 500) - integer_divide(milliseconds, 1000)


def shown_seconds(milliseconds: Column) -> Column:
    """Round like `whole_seconds`, clamping to the range a report can display."""
    limit_ms = MAX_DISPLAY_DURATION_S * 1000
    return whole_seconds(clamp(milliseconds, -limit_ms, limit_ms).cast("bigint"))


def clock_text(seconds: Column) -> Column:
    """Format seconds as HH:MM:SS. Hours can exceed 24, and negative durations get a leading minus sign."""
    abs_s = F.abs(seconds.cast("bigint"))
    hours, minutes, secs = map(
        _zero_pad,
        (integer_divide(abs_s, HOUR_S), integer_divide(abs_s, 60) % 60, abs_s % 60),
    )
    return F.concat(
        F.when(seconds < 0, "-").otherwise(""),
        hours,
        F.lit(":"),
        minutes,
        F.lit(":"),
        secs,
    )


def _zero_pad(number: Column) -> Column:
    return F.concat(F.when(number < 10, "0").otherwise(""), number.cast("string"))


def korean_text(seconds: Column) -> Column:
    """Format seconds with Korean units, omitting zero components: 3601 is '1시간 1초' and 0 is ''.

    Negative durations wrap modulo one hour, so -1 is '59분 59초'.
    """
    remainder_s = F.pmod(seconds, F.lit(HOUR_S))
    amounts = (
        integer_divide(seconds, HOUR_S),
        integer_divide(remainder_s, 60),
        remainder_s % 60,
    )
    parts = [
        F.when(amount > 0, F.concat(amount.cast("string"), F.lit(unit)))
        for amount, unit in zip(amounts, KOREAN_UNITS, strict=True)
    ]
    return F.when(seconds.isNotNull(), F.concat_ws(" ", *parts))
