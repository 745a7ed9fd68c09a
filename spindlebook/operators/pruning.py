"""Build pushdown predicates from a small table's keys, so Parquet scans can skip data that a join would read."""

from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger key sets are not worth inlining in a plan; the scan reads more data instead and the join filters it.
MAX_IN_LIST_KEYS = 1000
MAX_RANGES = 32


@lru_cache(maxsize=32)
def distinct_texts(
    rows: DataFrame, column: str, at_most: int | None = None
) -> tuple[str, ...] | None:
    """Collect a column's distinct non-null values as strings, or None if more than `at_most`. Results are cached."""
    values_df = rows.select(F.col(column).cast("string")).dropna().distinct()
    collected = (
        values_df if at_most is None else values_df.limit(at_most + 1)
    ).collect()
    return (
        None
        if at_most is not None and len(collected) > at_most
        else tuple(row[0] for row in collected)
    )


def covering_ranges(values: Iterable[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges of consecutive values, merging across the smallest gaps to stay within `MAX_RANGES`."""
    sorted_values = sorted(set(values))
    gaps = [(prev, curr) for prev, curr in pairwise(sorted_values) if curr - prev > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        *sorted_values[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *sorted_values[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def build_pruning_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate matching a superset of the non-null values in an integer or string column of `keys_df`."""
    values = distinct_texts(keys_df, column, MAX_IN_LIST_KEYS)
    if values is None:
        return F.lit(True)
    if dict(keys_df.dtypes)[column] == "string":
        return F.col(column).isin(list(values))
    return any_of(
        F.col(column).between(lower, upper)
        for lower, upper in covering_ranges(map(int, values))
    )
