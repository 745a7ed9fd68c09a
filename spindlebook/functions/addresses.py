"""Helpers for email address lists stored as delimited strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9._%+-]+\z"


def split_addresses(addresses: Column) -> Column:
    """Split an address list for the mailer. A comma without a space is not a delimiter, and nothing is trimmed."""
    return F.split(addresses, SEPARATOR)


def mailbox(address: Column) -> Column:
    """Normalize an address for comparison by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(address), string.ascii_uppercase, string.ascii_lowercase)


def is_well_formed(address: Column) -> Column:
    return address.rlike(EMAIL_PATTERN)
