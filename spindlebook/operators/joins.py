"""Joins that allow adaptive query execution (AQE) to split skewed partitions.

A join side is broadcast only if it fits within `autoBroadcastJoinThreshold`, and is shuffled otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS_PER_CORE = 4


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate (the file size, for file sources) is within the broadcast threshold."""
    if df.isStreaming:
        return False
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= broadcast_limit(df.sparkSession)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be skewed, to `lookup_df`, which has few rows per key.

    AQE splits a skewed join only if the join shares its partitioning with neither the aggregation that
    produced `lookup_df` nor the downstream operator. Adding a hash of the keys as an extra join key
    guarantees both without changing the result.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is {left_types[key]} on one side and {right_types[key]} on the other."
            )
    key_hash = F.xxhash64(*keys)
    joined_df = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined_df.drop("_hash")


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` with the keys wrapped in a struct, so that null keys match each other."""
    key = F.struct(*keys).alias("_group")
    return lookup_join(
        df.select("*", key), lookup_df.select("*", key).drop(*keys), ["_group"], how
    ).drop("_group")


def fan_out(messages: DataFrame, receivers: DataFrame) -> DataFrame:
    """Cross join `messages` with `receivers`, producing one copy of each message per receiver.

    Messages are broadcast if small enough. Otherwise receivers are hashed into buckets and each message is replicated
    to every bucket, so neither side has to fit in memory and the cost is proportional to the output size.
    """
    if fits_broadcast(messages):
        return receivers.crossJoin(F.broadcast(messages))
    num_buckets = SLOTS_PER_CORE * messages.sparkSession.sparkContext.defaultParallelism
    bucketed_df = receivers.withColumn(
        "_slot", F.pmod(F.hash(*receivers.columns), F.lit(num_buckets))
    )
    replicated_df = messages.withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
    return bucketed_df.join(replicated_df.hint("merge"), "_slot").drop("_slot")
