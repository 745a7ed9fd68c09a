"""Incrementally update running totals per lot from newly arrived cycles."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import week_start
from spindlebook.functions.nulls import all_not_null
from spindlebook.operators.pruning import any_of
from spindlebook.plans.production.lots import LOT_KEY
from spindlebook.sinks.parquet import KeyedTable, partition_day
from spindlebook.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, columns
from spindlebook.sources.tables import read_table
from spindlebook.storage import materialize, prepare_output_folder

LOT_TOTALS_SCHEMA = columns(
    ent_code=TEXT,
    lot=BIGINT,
    n_cycles=BIGINT,
    period_ms=BIGINT,
    active_ms=BIGINT,
    first_start=TIMESTAMP,
    last_end=TIMESTAMP,
    last_seq=BIGINT,
    plan_count=BIGINT,
)


class LotTotalsStore:
    """Stores totals per lot, partitioned by the week the lot last ran so that finished lots are not rewritten."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = KeyedTable(
            spark,
            out_dir,
            "lot_totals",
            columns(LOT_TOTALS_SCHEMA, week=DATE),
            "week",
            LOT_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*LOT_TOTALS_SCHEMA.names)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch into the totals. Batches may arrive in any order but must hold all cycles in their `seq` range.

        The table records each processed range, so repeated or overlapping batches are not double-counted.
        """
        self.table.recover()
        processed = _merge_ranges(
            tuple(map(int, batch_id.split("_"))) for batch_id in self.table.receipts()
        )
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None or any(
            start <= min_seq and max_seq <= end for start, end in processed
        ):
            return
        overlaps = [
            F.col("seq").between(start, end)
            for start, end in processed
            if start <= max_seq and min_seq <= end
        ]
        delta = materialize(
            _aggregate_totals(_cycles_to_totals(batch.where(~any_of(overlaps))))
        )
        keys = (
            self.table.read()
            .join(delta, list(LOT_KEY), "semi")
            .unionByName(delta)
            .select("week", *LOT_KEY)
        )
        self.table.merge(
            keys,
            lambda existing: _aggregate_totals(existing.unionByName(delta)),
            f"{min_seq}_{max_seq}",
        )

    def catch_up(self, cycles: DataFrame, loads: int) -> None:
        """Merge a backlog in `loads` batches of equal `seq` width, so that a failure loses at most one batch."""
        min_seq, max_seq = cycles.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        bounds = [
            min_seq + (max_seq - min_seq + 1) * i // loads for i in range(loads + 1)
        ]
        for start, stop in pairwise(bounds):
            self.merge(cycles.where(F.col("seq").between(start, stop - 1)))


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent inclusive integer ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cycles_to_totals(cycles: DataFrame) -> DataFrame:
    """Convert each cycle with a non-null lot key to a single-cycle totals row."""
    return (
        cycles.where(all_not_null(*LOT_KEY))
        .withColumnsRenamed(
            {"start_ts": "first_start", "end_ts": "last_end", "seq": "last_seq"}
        )
        .withColumns(
            {"n_cycles": F.lit(1), "week": week_start(partition_day("last_end"))}
        )
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*LOT_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_cycles", "period_ms", "active_ms")],
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("plan_count", "last_seq").alias("plan_count"),
        F.max("week").alias("week"),
    )


def lot_totals_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert lot totals from unprocessed cycles and return the updated table."""
    store = LotTotalsStore(spark, prepare_output_folder(spark, out_dir, "lot-totals"))
    store.catch_up(read_table(spark, data_dir, "cycles"), loads)
    return store.read()
