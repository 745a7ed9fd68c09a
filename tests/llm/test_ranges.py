"""Tests that range partitions are globally sorted and balanced by bytes, even with skewed data."""

import pytest
from pyspark.sql import functions as F

from spindlebook.llm.ranges import range_partition_and_sort

NUM_RANGES = 6


def partition_sizes(df):
    partitioned_df = range_partition_and_sort(
        df, ["key"], F.col("size"), NUM_RANGES
    ).withColumn("range", F.spark_partition_id())
    rows = partitioned_df.collect()
    assert [row.key for row in rows] == [row.key for row in df.orderBy("key").collect()]
    return [
        sum(row.size for row in rows if row.range == partition_id)
        for partition_id in range(NUM_RANGES)
    ]


def test_balances_partitions_by_bytes_with_skewed_row_sizes(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "if(id < 19000, 10, 1000) AS size"
    )
    sizes = partition_sizes(df)
    assert sizes == pytest.approx([sum(sizes) / NUM_RANGES] * NUM_RANGES, rel=0.3)


def test_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 20_000, 1, 40).selectExpr(
        "if(id % 10 = 0, id, 7001) AS key", "10 AS size"
    )
    sizes = partition_sizes(df)
    assert max(sizes) < sum(sizes) / 3


def test_handles_empty_input_and_rejects_invalid_partition_count(spark):
    assert range_partition_and_sort(
        spark.range(0), ["id"], F.lit(1), NUM_RANGES
    ).isEmpty()
    with pytest.raises(ValueError, match="ranges"):
        range_partition_and_sort(spark.range(1), ["id"], F.lit(1), 0)
