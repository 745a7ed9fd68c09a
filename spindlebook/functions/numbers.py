"""Integer arithmetic and number parsing for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEADING_DIGITS_PATTERN = r"\A *([0-9]+)"
LEADING_NUMBER_PATTERN = r"\A *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def integer_divide(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", value, F.lit(divisor))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp `value` between `low` and `high`. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def leading_id(text: Column) -> Column:
    """Parse the leading digits of `text`: '007' and ' 7-old' give 7, 'test' gives 0, and overflow gives null."""
    digits = F.regexp_extract(text, LEADING_DIGITS_PATTERN, 1)
    return F.concat(F.lit("0"), digits).try_cast("bigint")


def leading_number(text: Column) -> Column:
    """Parse and round the numeric prefix of `text`: '12A' gives 12, '2.5' gives 3, '4e1' gives 40 and 'A1' gives 0.

    Return null if the result has more than ten digits.
    """
    number = F.regexp_extract(text, LEADING_NUMBER_PATTERN, 1)
    magnitude = F.abs(number.try_cast("double"))
    # Use the double to rule out extreme exponents, then round as a decimal to avoid floating-point error.
    return F.when((number == "") | (magnitude < 0.1), 0).when(
        magnitude < 1e11, number.try_cast("decimal(10,0)").cast("bigint")
    )
