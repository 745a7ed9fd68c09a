"""Output tables stored as partitioned Parquet. Concurrent writers are not supported.

A `scope` is a DataFrame of non-null key columns, including the partition column. It must cover all rows written
with it. It is evaluated more than once, so it should be cheap to compute.
"""

import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlebook.functions.clock import date_literal
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.pruning import distinct_texts, build_pruning_predicate
from spindlebook.sources.schemas import BIGINT, BOOLEAN, TEXT, columns
from spindlebook.storage import create_marker, exists, list_names

WRITERS_PER_PARTITION = 8
# True for placeholder rows, which mark a key or partition as replaced even if it has no data rows left.
PLACEHOLDER = "is_placeholder"
RECEIPT_PREFIX = "_RECEIPT_"
# Batch ID of compacted rows. It sorts before all other batch IDs.
COMPACTED = -1
# Spark puts the same UUID in the name of every file from a single write.
WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class _Table(ABC):
    """Base table. Files are sorted by `order`, so filters on its first column skip most pages via Parquet stats."""

    spark: SparkSession
    out_dir: str
    name: str
    schema: StructType
    partition: str
    order: Sequence[str]

    @property
    def path(self) -> str:
        return f"{self.out_dir}/{self.name}"

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def recover(self) -> None:
        """Publish any rewrite that was staged but not yet published."""
        markers = list_names(self.spark, self._staging)
        if "_STAGED" not in markers or "_PUBLISHED" in markers:
            return
        staged_df = self.spark.read.schema(
            columns(self.schema, **{PLACEHOLDER: BOOLEAN})
        ).parquet(self._staging)
        is_data_row = F.col(PLACEHOLDER).isNull()
        row_counts = (
            staged_df.groupBy(F.col(self.partition).cast("string"))
            .agg(F.count_if(is_data_row))
            .collect()
        )
        self._publish(staged_df.where(is_data_row).drop(PLACEHOLDER), dict(row_counts))
        for commit_marker in (
            name for name in markers if name.startswith(RECEIPT_PREFIX)
        ):
            create_marker(self.spark, f"{self.path}/{commit_marker}")
        create_marker(self.spark, f"{self._staging}/_PUBLISHED")

    def _rewrite(
        self, affected_df: DataFrame, rows: DataFrame, commit_id: str | None = None
    ) -> None:
        """Overwrite every partition present in `rows` or `affected_df` with `rows`.

        The data is staged first. A failure before staging completes leaves the table unchanged. After a later
        failure, `recover` finishes the rewrite.
        """
        placeholders = affected_df.select(
            self.partition, F.lit(True).alias(PLACEHOLDER)
        ).distinct()
        rows.unionByName(placeholders, allowMissingColumns=True).write.parquet(
            self._staging, mode="overwrite"
        )
        if commit_id is not None:
            create_marker(self.spark, f"{self._staging}/{RECEIPT_PREFIX}{commit_id}")
        create_marker(self.spark, f"{self._staging}/_STAGED")
        self.recover()

    @abstractmethod
    def _publish(self, rows: DataFrame, row_counts: dict[str, int]) -> None:
        """Overwrite the partitions in `row_counts`, which maps each partition to its row count in `rows`."""

    @property
    def _staging(self) -> str:
        return f"{self.out_dir}/_staging/{self.name}"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _partitions(self, scope: DataFrame | None) -> list[str]:
        """List existing partitions, limited to `scope` if given. They are days or buckets, so cardinality is low."""
        prefix = f"{self.partition}="
        existing = {
            name.removeprefix(prefix)
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        }
        if existing and scope is not None:
            existing &= set(distinct_texts(scope, self.partition))
        return sorted(existing)

    def _scan(self, schema: StructType, partitions: Sequence[str]) -> DataFrame:
        if not partitions:
            return _empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, partitions)).selectExpr(*schema.names)

    def _within(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        first_sort_col = self.order[0]
        if first_sort_col in scope.columns and self.schema[first_sort_col].dataType in (
            BIGINT,
            TEXT,
        ):
            df = df.where(build_pruning_predicate(scope, first_sort_col))
        return lookup_join(df, scope, scope.columns, "semi").select(*df.columns)

    def _balance(self, rows: DataFrame) -> DataFrame:
        """Rebalance for writing, colocating equal values of the first sort column unless they are skewed."""
        salted_df = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(self.order[0]), F.lit(WRITERS_PER_PARTITION))
        )
        return salted_df.hint("rebalance", self.partition, "_salt").drop("_salt")


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A copy-on-write table with upserts by key. New keys append files; existing keys trigger a partition rewrite."""

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the table, filtered to `scope` if given. The result is empty if the table was never written."""
        partitions = self._partitions(scope)
        existing_df = self._scan(self.schema, partitions)
        return (
            self._within(existing_df, scope)
            if partitions and scope is not None
            else existing_df
        )

    def write(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Replace the existing rows in `scope` with `rows`, or overwrite the whole table if `scope` is None."""
        self.recover()
        writer = self._arrange(rows.select(*self.schema.names)).write.partitionBy(
            self.partition
        )
        if scope is None:
            writer.option("partitionOverwriteMode", "static").parquet(
                self.path, mode="overwrite"
            )
        elif self._partitions(scope) and not self.read(scope).isEmpty():
            self.merge(scope, lambda existing_df: rows)
        else:
            # With the default attempt ID, an append would also commit files left over from an interrupted run.
            writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            ).parquet(self.path, "append")

    def merge(
        self,
        scope: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        commit_id: str | None = None,
    ) -> None:
        """Replace the rows in `scope` with `merge_fn` applied to them and record `commit_id`, all or nothing."""
        self.recover()
        affected_df = self._scan(self.schema, self._partitions(scope))
        unchanged_df = lookup_join(affected_df, scope, scope.columns, "anti")
        merged_df = merge_fn(
            lookup_join(affected_df, scope, scope.columns, "semi")
        ).select(*self.schema.names)
        self._rewrite(affected_df, merged_df.unionByName(unchanged_df), commit_id)

    def compact(self, at_least: int = 2) -> None:
        """Compact each partition that has files from `at_least` or more writes, without changing its rows."""
        self.recover()
        to_compact = [
            part
            for part in self._partitions(None)
            if self._count_writes(part) >= max(at_least, 2)
        ]
        if to_compact:
            existing_df = self._scan(self.schema, to_compact)
            self._rewrite(existing_df, existing_df)

    def receipts(self) -> set[str]:
        names = list_names(self.spark, self.path)
        return {
            name.removeprefix(RECEIPT_PREFIX)
            for name in names
            if name.startswith(RECEIPT_PREFIX)
        }

    def _publish(self, rows: DataFrame, row_counts: dict[str, int]) -> None:
        _overwrite_partitions(self._arrange(rows), self.path, [self.partition])
        for empty_partition in (
            partition for partition, row_count in row_counts.items() if row_count == 0
        ):
            _empty_dataframe(self.spark, self.schema).drop(
                self.partition
            ).write.parquet(self._folder(empty_partition), "overwrite")

    def _count_writes(self, partition: str) -> int:
        names = list_names(self.spark, self._folder(partition))
        return len({match[1] for match in map(WRITE_ID.match, names) if match})

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return self._balance(rows).sortWithinPartitions(self.partition, *self.order)


@dataclass(frozen=True)
class BatchLog(_Table):
    """An append-only table subpartitioned by batch ID. A replayed batch overwrites its own directories."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write_batch(self._balance(rows.select(*self.schema.names)), batch_id)

    def read(
        self, scope: DataFrame | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `scope` and to batches earlier than `before_batch`."""
        partitions = self._partitions(scope)
        snapshot_df = self._current(partitions, before_batch)
        return (
            self._within(snapshot_df, scope)
            if partitions and scope is not None
            else snapshot_df
        )

    def compact(self, before_batch: int | None = None, at_least: int = 2) -> None:
        """Compact each partition that has `at_least` or more batches into a single batch.

        Streams pass the upcoming batch ID as `before_batch`, which drops any output from a failed attempt at it.
        """
        self.recover()
        to_compact = [
            part
            for part in self._partitions(None)
            if len(self._batches(part)) >= max(at_least, 2)
        ]
        if to_compact:
            self._rewrite(
                self._scan(self.schema, to_compact),
                self._current(to_compact, before_batch),
            )

    def _current(
        self, partitions: Sequence[str], before_batch: int | None
    ) -> DataFrame:
        return self._logged(partitions, before_batch).select(*self.schema.names)

    def _logged(self, partitions: Sequence[str], before_batch: int | None) -> DataFrame:
        log_df = self._scan(
            columns(self.schema, batch_id=BIGINT, **{PLACEHOLDER: BOOLEAN}), partitions
        )
        return (
            log_df
            if before_batch is None
            else log_df.where(F.col("batch_id") < before_batch)
        )

    def _batches(self, partition: str) -> list[int]:
        names = list_names(self.spark, self._folder(partition))
        return [
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        ]

    def _write_batch(
        self, partitioned_df: DataFrame, batch_id: int, overwrite_mode: str = "dynamic"
    ) -> None:
        partition_cols = [self.partition, "batch_id"]
        df = partitioned_df.withColumn(
            "batch_id", F.lit(batch_id)
        ).sortWithinPartitions(*partition_cols, *self.order)
        _overwrite_partitions(df, self.path, partition_cols, overwrite_mode)

    def _publish(self, rows: DataFrame, row_counts: dict[str, int]) -> None:
        for partition in row_counts:
            df = rows.where(
                F.col(self.partition)
                == F.lit(partition).cast(self.schema[self.partition].dataType)
            )
            batch_df = (
                df.drop(self.partition)
                .repartitionByRange(*self.order)
                .withColumn("batch_id", F.lit(COMPACTED))
            )
            writer = batch_df.sortWithinPartitions(
                "batch_id", *self.order
            ).write.partitionBy("batch_id")
            writer.option("partitionOverwriteMode", "static").parquet(
                self._folder(partition), mode="overwrite"
            )


@dataclass(frozen=True)
class VersionedTable(BatchLog):
    """A merge-on-read log. The latest batch containing a `key` holds all its rows, so upserts rewrite no files.

    Superseded rows stay in the files until `compact` runs; `read` filters them out.
    """

    key: Sequence[str]

    def write(
        self,
        rows: DataFrame,
        scope: DataFrame | None = None,
        *,
        batch_id: int | None = None,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Replace the rows in `scope` (the whole table if None) with `rows`, and read back the written rows.

        Set `in_ranges` to skip the shuffle when `rows` is already range-partitioned by the partition column.
        """
        self.recover()
        output_df = rows.select(*self.schema.names)
        output_df = output_df if in_ranges else self._balance(output_df)
        # Streams need their earlier batches for replay, but a rerun batch job can discard the rows it supersedes.
        if batch_id is None and scope is not None and self._is_all_in(scope):
            scope = None
        partitions = [] if scope is None else self._partitions(scope)
        if partitions:
            in_existing_partition = (
                F.col(self.partition).cast("string").isin(partitions)
            )
            tombstones = scope.where(in_existing_partition).withColumn(
                PLACEHOLDER, F.lit(True)
            )
            output_df = output_df.unionByName(
                self._balance(tombstones), allowMissingColumns=True
            )
        if batch_id is None:
            batch_id = (
                max(
                    (batch for part in partitions for batch in self._batches(part)),
                    default=COMPACTED,
                )
                + 1
            )
        self._write_batch(output_df, batch_id, "static" if scope is None else "dynamic")
        return self._real(
            self._logged(self._partitions(scope), None).where(
                F.col("batch_id") == batch_id
            )
        )

    def _current(
        self, partitions: Sequence[str], before_batch: int | None
    ) -> DataFrame:
        multi_batch_partitions = [
            partition for partition in partitions if len(self._batches(partition)) > 1
        ]
        rows = self._logged(
            sorted({*partitions} - {*multi_batch_partitions}), before_batch
        )
        if multi_batch_partitions:
            versions = self._logged(multi_batch_partitions, before_batch)
            latest_batches = versions.groupBy(*self.key).agg(
                F.max("batch_id").alias("batch_id")
            )
            rows = rows.unionByName(
                lookup_join(versions, latest_batches, [*self.key, "batch_id"], "semi")
            )
        return self._real(rows)

    def _is_all_in(self, scope: DataFrame) -> bool:
        partitions = self._partitions(None)
        if partitions != self._partitions(scope):
            return False
        return (
            not partitions
            or lookup_join(self.read(), scope, scope.columns, "anti").isEmpty()
        )

    def _real(self, log_df: DataFrame) -> DataFrame:
        return log_df.where(F.col(PLACEHOLDER).isNull()).select(*self.schema.names)


def partition_day(timestamp_col: str) -> Column:
    """Return the date of a timestamp column as a partition value. Nulls map to `date.min`."""
    return F.coalesce(F.col(timestamp_col).cast("date"), date_literal(date.min))


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table without a shuffle, and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _overwrite_partitions(
    rows: DataFrame, path: str, partitions: list[str], mode: str = "dynamic"
) -> None:
    rows.write.option("partitionOverwriteMode", mode).parquet(
        path, mode="overwrite", partitionBy=partitions
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).where("false").selectExpr(*null_exprs)
