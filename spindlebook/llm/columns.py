"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text_col: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def sanitize_utf8(text_col: str) -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8, which Python cannot decode, with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text_col))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results are independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53)
