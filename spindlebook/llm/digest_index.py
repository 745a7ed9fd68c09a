"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each load is deduplicated by digest and sort-merge
anti-joined to the index, then the new digests are appended. Only the load's digests are shuffled, never the index.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.llm.columns import WHITESPACE_CHARS, null_to_empty
from spindlebook.llm.rows import select_rows_by_key, row_key
from spindlebook.operators.joins import lookup_join
from spindlebook.storage import (
    pin_layout_setting,
    materialize,
    prepare_output_folder,
    is_same_location,
)

DIGEST_COL = "text_sha256"


def text_digest(text_col: str) -> Column:
    """Return the lowercase hex SHA-256 of the text with whitespace removed. Null is treated as an empty string."""
    return F.sha2(
        F.regexp_replace(null_to_empty(text_col), f"[{WHITESPACE_CHARS}]+", ""), 256
    )


class DigestIndex:
    """A persistent index mapping each text digest to its canonical document and the load that introduced it.

    The index is stored in `folder` (by default a new one under the shared folder) and can be reopened by later
    sessions. The bucket count is fixed at creation and defaults to the number of shuffle partitions. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = prepare_output_folder(spark, folder, "digest-index")
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = pin_layout_setting(
            spark, self.folder, "buckets", buckets, shuffle_partitions
        )
        self.table = (
            f"digest_index_{hashlib.sha256(self.folder.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST_COL} STRING, keep_id BIGINT, load_name STRING) USING parquet"
            f" CLUSTERED BY ({DIGEST_COL}) SORTED BY ({DIGEST_COL}) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=self.folder,
        )

    def entries(self) -> DataFrame:
        """Return one row per indexed digest: `text_sha256`, `keep_id` and `load_name`."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(
        self,
        df: DataFrame,
        load_name: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index a load and return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` per row.

        Texts are duplicates if they match ignoring whitespace; null is treated as an empty string. Documents from
        earlier loads take precedence. Within a load, the row with the most code points is kept, with ties broken by
        lowest id, nulls last. Only one copy of identical rows is kept. `group_size` counts the rows in this load that
        share the digest. Other columns are ignored, and an empty load is a no-op.

        Idempotent: re-adding a load under the same name, even after a failure, returns the same result and writes no
        duplicate entries.
        """
        hashed_df = materialize(
            df.select(
                F.col(id_col).cast("bigint").alias("doc_id"),
                row_key(id_col, text_col),
                text_digest(text_col).alias(DIGEST_COL),
                F.char_length(null_to_empty(text_col)).alias("length"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        sort_key = F.struct(
            -F.col("length"), F.col("doc_id").isNull(), "doc_id", "row_key", "row_no"
        )
        groups_df = hashed_df.groupBy(DIGEST_COL).agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        best_cols = [
            F.col("best.doc_id").alias("best_id"),
            F.col("best.row_no").alias("best_row_no"),
        ]
        groups_df = materialize(groups_df.select(DIGEST_COL, "group_size", *best_cols))

        self._append_unseen(groups_df.select(DIGEST_COL, "best_id", F.lit(load_name)))

        is_canonical = (F.col("load_name") == load_name) & F.col("keep_id").eqNullSafe(
            F.col("doc_id")
        )
        is_kept = is_canonical & (F.col("row_no") == F.col("best_row_no"))
        joined_df = lookup_join(hashed_df, self._meet(groups_df, "inner"), [DIGEST_COL])
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            DIGEST_COL,
            "row_key",
        )

    def keep_new(
        self,
        df: DataFrame,
        load_name: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index a load with `add` and return its deduplicated rows with all columns unchanged."""
        flagged_df = self.add(df, load_name, id_col=id_col, text_col=text_col)
        return select_rows_by_key(df, flagged_df.where("kept"), id_col, text_col)

    def compacted(
        self, folder: str | None = None, buckets: int | None = None
    ) -> "DigestIndex":
        """A copy of the index in another folder with one sorted file per bucket, where each load had added its own.

        It may have more `buckets`, as a grown corpus needs. This index is left as it is. Running it again, also after
        a failure or further loads, copies only the entries that the copy lacks.
        """
        if folder is not None and is_same_location(
            self.spark, str(folder), self.folder
        ):
            raise ValueError("An index is compacted into another folder than its own.")
        target_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        target_index._append_unseen(self.entries())
        return target_index

    def _append_unseen(self, entries_df: DataFrame) -> None:
        self._meet(entries_df, "left_anti").write.insertInto(self.table)

    def _meet(self, df: DataFrame, how: str) -> DataFrame:
        """Run a bucketed join with the index. The result keeps its partitioning, so appends add one file per bucket."""
        return df.repartition(self.buckets, DIGEST_COL).join(
            self.entries().hint("merge"), DIGEST_COL, how
        )
