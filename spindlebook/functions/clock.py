"""Date and time expressions in factory local time.

Timestamps are timezone-naive. This module avoids `date_trunc`, `date_format` and `timestampdiff`, which convert
through the session time zone and would shift values that fall in a daylight-saving gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S
WEEK_S = 7 * DAY_S
FACTORY_UTC_OFFSET_S = 9 * HOUR_S

# The origin is a Monday at midnight, so clock seconds modulo DAY_S or WEEK_S give the second of the day or week.
CLOCK_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds, to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def date_literal(day: date | None) -> Column:
    """Return a date literal, cast from a string because `lit` fails on the very early years a message may contain."""
    return F.lit(day and day.isoformat()).cast("date")


def to_clock_second(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since `CLOCK_ORIGIN`, truncating fractional seconds."""
    return (timestamp - F.expr(CLOCK_ORIGIN)).cast("bigint")


def from_clock_second(clock_second: Column) -> Column:
    """Convert seconds since `CLOCK_ORIGIN` to a timestamp."""
    return F.expr(CLOCK_ORIGIN) + clock_second.cast("interval second")


def clock_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since `CLOCK_ORIGIN`, or 0 if the timestamp is null."""
    return F.coalesce(F.floor(to_clock_second(timestamp) / HOUR_S), F.lit(0))


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed milliseconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(24,6)") * 1000).cast("bigint")


def second_of_day(timestamp: Column) -> Column:
    return to_clock_second(timestamp) % DAY_S


def report_day_end(timestamp: Column) -> Column:
    """Return 23:59:59.000 on the timestamp's date, the inclusive cutoff for a daily report."""
    return timestamp.cast("date").cast("timestamp_ntz") + seconds(DAY_S - 1)


def has_report_day(timestamp: Column) -> Column:
    """Check that a timestamp falls in a report day. No report covers times after 23:59:59.000 and before midnight."""
    return timestamp <= report_day_end(timestamp)


def utc_to_factory_time(utc: Column) -> Column:
    """Convert a UTC timestamp to factory local time, which does not observe daylight saving."""
    return utc + seconds(FACTORY_UTC_OFFSET_S)


def factory_day(utc: Column, offset_days: int = 0) -> Column:
    """Return the factory local date of a UTC timestamp, shifted by `offset_days`."""
    return F.date_add(utc_to_factory_time(utc).cast("date"), offset_days)


def millisecond_text(timestamp: Column) -> Column:
    """A timestamp cut to milliseconds and written like 2024-03-05 17:04:09.070."""
    text, dot = timestamp.cast("string"), F.lit(".")
    return F.concat(
        F.substring_index(text, ".", 1),
        dot,
        F.rpad(F.split_part(text, dot, F.lit(2)), 3, "0"),
    )


def strict_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null for any other format or an invalid date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def comparable_weekdays(day: Column) -> Column:
    """Return the weekdays (Monday = 0) with the same work schedule as `day`: Monday to Friday, Saturday, or Sunday."""
    return F.when(F.weekday(day) < 5, F.lit([0, 1, 2, 3, 4])).otherwise(
        F.array(F.weekday(day))
    )
