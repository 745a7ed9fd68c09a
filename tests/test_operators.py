"""Test the generic operators against brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlebook.operators.components import connected_components
from spindlebook.operators.cusum import cusum_alarms, find_candidate_segments
from spindlebook.operators.effects import two_way_effects
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import fan_out, lookup_join
from spindlebook.operators.pruning import MAX_RANGES, covering_ranges
from spindlebook.operators.schedules import (
    add_covered_seconds,
    covered_seconds,
    build_daily_coverage,
)
from spindlebook.operators.trimming import trim_outliers
from tests.support import configured, frame, physical_plan, collect_tuples


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=16).withColumn(
        "key", F.least(F.col("id"), F.lit(3000))
    )
    key_counts = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark, skew_join_conf):
        result = (
            lookup_join(skewed_df, key_counts, ["key"])
            .groupBy("key")
            .agg(F.max(F.col("id") + F.col("count")))
        )
        assert len(result.collect()) == 3001
        assert "skew=true" in physical_plan(result)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="int on one side and bigint on the other"):
        lookup_join(frame(spark, "id int", [(1,)]), spark.range(2), ["id"])


def test_ranges_cover_all_values_and_keep_the_widest_gaps():
    assert covering_ranges([]) == [] and covering_ranges([9, 2, 1, 2]) == [
        (1, 2),
        (9, 9),
    ]
    squares = [number**2 for number in range(MAX_RANGES + 5)]
    assert covering_ranges(squares) == [
        (0, 25),
        *((square, square) for square in squares[6:]),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_fan_out_preserves_duplicate_and_null_recipients(spark, broadcast_limit):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = fan_out(
            frame(spark, "text string", [("a",), ("b",)]),
            frame(spark, "to int", [(1,), (1,), (None,)]),
        )
    assert collect_tuples(result, "text", "to") == [
        ("a", None),
        ("a", 1),
        ("a", 1),
        ("b", None),
        ("b", 1),
        ("b", 1),
    ]


def test_covered_seconds_match_brute_force_count(spark):
    intervals = [
        (1, "in", 79_200, 21_600),
        (1, "in", 18_000, 30_000),
        (1, "in", 86_400, 100),
        (1, "in", 50_000, 50_000),
        (1, "in", None, 60_000),
        (1, "in", 60_000, 86_401),
        (1, "out", 86_000, 600),
        (1, "out", 20_000, 20_001),
    ]
    daily_mask = np.zeros(86_400, dtype=int)
    daily_mask[79_200:86_000] = daily_mask[600:20_000] = daily_mask[20_001:30_000] = 1
    prefix_sums = np.concatenate([[0], np.tile(daily_mask, 6).cumsum()])
    rng = random.Random(2)
    boundaries = [0, 600, 20_000, 20_001, 86_000, 86_400, 200_000]
    spans = [
        sorted(rng.choice([*boundaries, rng.randrange(400_000)]) for _ in range(2))
        for _ in range(80)
    ]

    intervals_df = frame(
        spark, "owner int, kind string, start_sod int, end_sod int", intervals
    )
    coverage_df = build_daily_coverage(
        intervals_df, "owner", F.col("kind") == "in", F.col("kind") == "out"
    )
    start, end = F.col("start"), F.col("end")
    result = frame(
        spark, "owner int, start bigint, end bigint", [(1, *span) for span in spans]
    ).join(coverage_df, "owner")
    result = result.withColumn("covered", covered_seconds(F.col("cover"), start, end))
    result = result.withColumn(
        "next", add_covered_seconds(F.col("cover"), start, F.col("covered") + 1)
    )
    expected = [
        (
            a,
            b,
            prefix_sums[b] - prefix_sums[a],
            np.searchsorted(prefix_sums, prefix_sums[b] + 1),
        )
        for a, b in spans
    ]
    assert collect_tuples(result, "start", "end", "covered", "next") == sorted(expected)


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    graphs = {
        "chain": list(zip(chain, chain[1:], strict=False)),
        "star": [(500, leaf) for leaf in range(200)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
        + [(7, 7)],
    }
    expected = []
    for graph, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (graph, node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ]

    edges = [(graph, *edge) for graph, edges in graphs.items() for edge in edges] + [
        ("sparse", 999, None)
    ]
    components = connected_components(
        frame(spark, "graph string, a int, b int", edges), ["graph"], "a", "b"
    )
    assert collect_tuples(components, "graph", "node", "root") == sorted(expected)


def test_cusum_matches_reference_implementation(spark, either_path):
    rng = random.Random(4)
    series = {
        "noisy": [rng.choice([-9.0, -4.0, 2.5, 6.0, 11.0]) for _ in range(200)],
        # The sum only resets on an alarm, so each block depends on all preceding blocks.
        "creeping": [3.0] * 44,
        "at the limit": [10.0, -20.0, 10.0],
        "single": [10.5],
    }
    expected = []
    for name, steps in series.items():
        cusum = 0.0
        for position, step in enumerate(steps):
            cusum = max(cusum + step, 0.0)
            if cusum > 10:
                expected.append((name, position, cusum))
                cusum = 0.0

    records = [
        (name, position, step, 10.0)
        for name, steps in series.items()
        for position, step in enumerate(steps)
    ]
    df = frame(
        spark,
        "name string, place int, step double, limit double",
        rng.sample(records, len(records)),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        alarms = cusum_alarms(Groups.of(df, ["name"], ["place"])).rows
        assert collect_tuples(alarms, "name", "place", "cusum") == sorted(expected)


def test_find_candidate_segments_prunes_segments_that_cannot_alarm(spark):
    steps = [4.0, 6.0, -10.0, 7.0, 4.0, -1.0, -30.0, 9.0]
    records = [(1, position, step, 10.0) for position, step in enumerate(steps)]
    df = frame(spark, "name int, place int, step double, limit double", records)
    assert collect_tuples(
        find_candidate_segments(Groups.of(df, ["name"], ["place"])).rows, "place"
    ) == [(3,), (4,), (5,)]


@pytest.mark.parametrize("k", [1.5, -1.0])
def test_trim_outliers_matches_reference_implementation(spark, either_path, k):
    rng = random.Random(5)
    groups = {
        "long tail": [int(rng.paretovariate(1.2) * 40) for _ in range(300)],
        "fence at zero": [0] * 8 + [500],
        "negative": [-9, -8, -8, -8, -7, 100],
        "one": [5],
    }
    expected = []
    for name, values in groups.items():
        inliers, iterations = values, 0
        while True:
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            upper_fence = q3 + max(k, 0) * (q3 - q1)
            if upper_fence <= 0 or max(inliers) <= upper_fence:
                break
            inliers, iterations = [
                value for value in inliers if value <= upper_fence
            ], iterations + 1
        expected.append(
            (
                name,
                len(values),
                len(inliers),
                iterations,
                upper_fence,
                sum(inliers) / len(inliers),
                max(inliers),
            )
        )

    records = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = frame(spark, "name string, place int, setup bigint", records)
    assert collect_tuples(
        trim_outliers(Groups.of(df, ["name"], ["place"]), "setup", k).rows
    ) == sorted(expected)


def test_two_way_effects_match_closed_form_ridge_solution(spark, either_path):
    rng = random.Random(6)
    groups = {
        "large": [
            (a, str(b), rng.gauss(a / 4, 1))
            for a in range(8)
            for b in range(8)
            if (a, b) != (0, 0)
        ],
        None: [
            (a, str(b), rng.gauss(a, 1))
            for a in range(3)
            for b in range(10 * a, 10 * a + 25)
        ],
        "apart": [(1, "1", 2.0), (2, "2", -1.0), (2, "3", 0.5)],
        "one": [(1, "1", 0.0)],
    }
    df = frame(
        spark,
        "name string, a int, b string, y double",
        [(n, *c) for n, cs in groups.items() for c in cs],
    )
    actual = two_way_effects(
        Groups.of(df, ["name"], ["a", "b"]), "a", "b", "y"
    ).rows.collect()

    assert len(actual) == df.count()
    for name, group in groups.items():
        levels = list({level for a, b, _ in group for level in (a, b)})
        design = np.array(
            [[level in (a, b) for level in levels] for a, b, _ in group], dtype=float
        )
        values = np.array([y for _, _, y in group])
        solution = np.linalg.solve(
            design.T @ design + np.eye(len(levels)), design.T @ values
        )
        effects = dict(zip(levels, solution, strict=True))
        for row in (row for row in actual if row.name == name):
            assert (row.first_effect, row.second_effect) == pytest.approx(
                (effects[row.a], effects[row.b]), abs=1e-9
            )
