"""Tests for skew handling: splitting hot groups into blocks preserves results and bounds block size."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlebook.operators.groups import Groups, number_rows
from spindlebook.operators.quantiles import Quantiles
from spindlebook.operators.running import (
    PreviousNonNull,
    PrecedingMax,
    NextNonNull,
    Lead,
    Lag,
    RowNumber,
    RunningSum,
)
from spindlebook.operators.skew import (
    MAX_HOT_GROUP_THRESHOLD,
    BLOCK_COL,
    MIN_HOT_GROUP_THRESHOLD,
    get_hot_group_threshold,
)
from tests.support import configured, frame, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def records():
    """Return skewed records: hot string and null keys, many small groups, and ties and nulls in the sort column."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, "no values", f"small {rng.randrange(100)}"]),
            rng.choice([None, 5, 5, rng.randrange(50)]),
            row_id,
            rng.choice([None, 7, rng.randrange(-1000, 1000)]),
        )
        for row_id in range(1200)
    ]


@pytest.fixture
def rows(spark, records):
    df = frame(spark, "key string, position int, id bigint, value bigint", records)
    return df.withColumn(
        "value", F.when(~F.col("key").eqNullSafe("no values"), F.col("value"))
    )


def sorted_groups(df):
    """Return the (id, value) pairs for each key, sorted by position and id with nulls first."""
    groups = {}
    for key, _, row_id, value in collect_tuples(df):
        groups.setdefault(key, []).append((row_id, value))
    return groups


def test_running_measures_match_python_reference(rows, either_path):
    expected = []
    for group in sorted_groups(rows).values():
        values = [None] + [value for _, value in group] + [None]
        for row_no, (row_id, value) in enumerate(group, start=1):
            preceding = [x for x in values[:row_no] if x is not None]
            run_no = sum(a != b for a, b in itertools.pairwise(values[: row_no + 1]))
            total = sum(preceding) + (value or 0)
            preceding_max = max(preceding, default=None)
            following = [x for x in values[row_no + 1 :] if x is not None]
            nearest = [None, *preceding][-1], [*following, None][0]
            expected.append(
                (
                    row_id,
                    row_no,
                    total,
                    preceding_max,
                    values[row_no - 1],
                    values[row_no + 1],
                    *nearest,
                    run_no,
                )
            )

    measures = {
        "place": RowNumber(),
        "total": RunningSum(F.coalesce("value", F.lit(0))),
        "greatest": PrecedingMax("value"),
        "before": Lag("value"),
        "after": Lead("value"),
        "known_before": PreviousNonNull("value"),
        "known_after": NextNonNull("value"),
    }
    result = (
        Groups.of(rows, ["key"], ["position", "id"])
        .with_running(**measures)
        .with_run_no("run", "value")
    )
    assert collect_tuples(result.rows, "id", *measures, "run") == sorted(expected)
    assert result.rows.columns == [*rows.columns, *measures, "run"]


@pytest.mark.parametrize("method", ["totals", "with_totals"])
def test_totals_and_quantiles_match_numpy(rows, either_path, method):
    probabilities = [0.0, 0.05, 0.25, 0.75, 1.0]
    aggs = {
        "n": F.count("value"),
        "quantiles": Quantiles("value", probabilities),
        "middle": Quantiles("id", 0.5),
    }
    result = getattr(Groups.of(rows, ["key"], ["id"]), method)(**aggs).rows.collect()

    groups = sorted_groups(rows)
    assert len(result) == (len(groups) if method == "totals" else rows.count())
    for row in result:
        values = [value for _, value in groups[row.key] if value is not None]
        assert row.n == len(values)
        assert row.quantiles == (
            pytest.approx(np.quantile(values, probabilities).tolist())
            if values
            else None
        )
        assert row.middle == np.median([row_id for row_id, _ in groups[row.key]])


def test_pipe_processes_each_row_once(rows, either_path):
    def add_row_number_per_position(groups):
        return groups.regroup(["key", "position"], ["id"]).with_running(
            place=RowNumber()
        )

    result_df = Groups.of(rows, ["key"], ["id"]).pipe(add_row_number_per_position)
    expected = [
        (*record[:3], row_no)
        for _, group in itertools.groupby(
            collect_tuples(rows), key=lambda record: record[:2]
        )
        for row_no, record in enumerate(group, start=1)
    ]
    assert collect_tuples(result_df, "key", "position", "id", "place") == expected


def test_only_hot_groups_are_split_into_bounded_blocks(rows, hot_groups):
    blocks = (
        Groups.of(rows, ["key"], ["position", "id"])
        .blocks()
        .groupBy("key", BLOCK_COL)
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) <= 32
    assert {block.key for block in blocks if block[BLOCK_COL] > 0} == {
        "hot",
        "no values",
        None,
    }


def test_default_hot_group_threshold_is_clamped(spark):
    assert [get_hot_group_threshold(spark, size) for size in (0, 10**12)] == [
        MIN_HOT_GROUP_THRESHOLD,
        MAX_HOT_GROUP_THRESHOLD,
    ]


def test_default_config_detects_hot_key_covering_one_third_of_large_table(spark):
    df = spark.range(30_000_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    assert collect_tuples(Groups.of(df, ["key"], ["id"]).hot.table, "key") == [(None,)]


def test_configured_threshold_applies_regardless_of_table_size(rows, hot_groups):
    assert collect_tuples(
        Groups.of(rows, ["key"], ["id"], size=10**8).hot.table, "key"
    ) == [(None,), ("hot",), ("no values",)]


def test_hot_groups_fall_back_to_shuffle_join_above_broadcast_threshold(
    spark, rows, hot_groups
):
    def build_numbered_df():
        return Groups.of(rows, ["key"], ["id"]).pipe(
            lambda groups: groups.with_running(place=RowNumber())
        )

    expected = collect_tuples(build_numbered_df())
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = build_numbered_df()
        assert (
            "Broadcast" not in physical_plan(shuffled_df)
            and collect_tuples(shuffled_df) == expected
        )


def test_split_and_unsplit_quantiles_match_exactly(spark, rows, hot_groups):
    quantiles = Quantiles(
        "value", [percentile / 100 for percentile in range(1, 100, 7)]
    )
    split = Groups.of(rows, ["key"], ["id"])
    unsplit = Groups(rows, ["key"], ["id"])
    assert collect_tuples(split.totals(quantiles=quantiles).rows) == collect_tuples(
        unsplit.totals(quantiles=quantiles).rows
    )


def test_plan_has_no_join_without_hot_groups(rows):
    numbered_df = Groups.of(rows, ["key"], ["id"]).with_running(place=RowNumber()).rows
    assert "Join" not in physical_plan(numbered_df)


def test_duplicate_rows_get_consecutive_row_numbers(spark, either_path):
    df = frame(
        spark,
        "key int, value string",
        [(1, "b")] * 300 + [(1, None), (1, "a"), (1, "c"), (2, "b")],
    )
    expected = [
        (1, None, 1),
        (1, "a", 2),
        *[(1, "b", row_no) for row_no in range(3, 303)],
        (1, "c", 303),
        (2, "b", 1),
    ]
    assert collect_tuples(number_rows(df, ["key"], ["value"])) == expected
