"""Time-based train/test split that holds out the last week of history."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlebook.functions.clock import date_literal

TEST_DAYS = 7


def is_test_day(day: Column, last_day: date | None) -> Column:
    """Return whether `day` falls in the holdout week ending on `last_day`."""
    return F.datediff(date_literal(last_day), day) < TEST_DAYS
