"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank the pivots in a similar order. Each vector is therefore represented by an ordered list of its
nearest pivots, and added to each of those pivots' posting lists along with the pivot's rank. A query reads the posting
lists of its nearest pivots, ranks the vectors by Spearman's footrule distance between the permutations, and reranks
the top candidates by exact distance (Amato and Savino, "Approximate Similarity Search in Metric Spaces using Inverted
Files", InfoScale 2008).

The index is sharded by a hash of the vector id rather than by pivot, so hot pivots and heavily duplicated vectors do
not cause skew. Each task searches one shard for one block of queries and returns only the top results per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spindlebook.llm.rows import bounded_sample
from spindlebook.storage import (
    IterationCheckpointer,
    materialize,
    prepare_output_folder,
)

# Number of candidate vectors sampled per pivot.
SAMPLE_PER_PIVOT = 2
# Pivot indices are stored as int16.
MAX_PIVOTS = 2**15
VECTORS_PER_BATCH = 512
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


class InvertedFiles(NamedTuple):
    """Posting lists by pivot. The `rows` containing pivot p and its `ranks` in them span `bounds[p]:bounds[p + 1]`."""

    bounds: np.ndarray
    rows: np.ndarray
    ranks: np.ndarray

    @classmethod
    def post(cls, permutations: np.ndarray, n_pivots: int) -> Self:
        order = np.argsort(permutations, axis=None, kind="stable")
        bounds = np.searchsorted(permutations.ravel()[order], np.arange(n_pivots + 1))
        return cls(bounds, *np.divmod(order, permutations.shape[1]))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each row's footrule distance to `permutation`, ranking missing pivots just past the prefix."""
        length = len(permutation)
        starts = self.bounds[permutation]
        sizes = np.diff(self.bounds)[permutation]
        postings = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
            sizes.sum()
        )
        # Disjoint permutations have distance length * (length + 1); each shared pivot reduces it by this amount.
        reductions = 2 * (
            length
            - np.maximum(self.ranks[postings], np.repeat(np.arange(length), sizes))
        )
        row_reductions = np.bincount(
            self.rows[postings], reductions, len(self.rows) // length
        )
        return (length * (length + 1) - row_reductions).astype(
            np.min_scalar_type(length * (length + 1))
        )


@dataclass(frozen=True)
class PermutationIndex:
    """An index of `size` vectors, with the `id`, `vector` and `permutation` of each stored in `entries`.

    Vectors that are null, all zero or contain a null or non-finite component are dropped from both entries and queries,
    as are rows with a null id and vectors that do not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """

    entries: DataFrame
    size: int
    pivots: np.ndarray
    prefix: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        pivots: int = 2048,
        prefix: int = 96,
        seed: int = 0,
    ) -> Self:
        """Select up to `pivots` pivots from a sample twice that size and index each vector by its `prefix` nearest."""
        if not 0 < pivots <= MAX_PIVOTS:
            raise ValueError(f"An index has from 1 to {MAX_PIVOTS} pivots.")
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        dimension = (
            valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
        )
        checkpointer = IterationCheckpointer()
        unique_df = checkpointer.advance(_deduplicate_by_id(valid_df, dimension))
        sample = bounded_sample(
            unique_df, "id", SAMPLE_PER_PIVOT * pivots, seed
        ).toArrow()
        pivot_vectors = _select_pivots(
            _to_matrix(sample["vector"].combine_chunks(), dimension)
        )
        prefix = min(prefix, len(pivot_vectors))
        entries = checkpointer.advance(
            unique_df.withColumn(
                "permutation", _compute_permutation(pivot_vectors, prefix)
            )
        )
        return cls(entries, entries.count(), pivot_vectors, prefix)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written to `folder` by `save`."""
        table = spark.read.parquet(f"{folder}/pivots").toArrow().sort_by("number")
        entries = spark.read.parquet(f"{folder}/entries")
        pivots = _to_matrix(table["vector"].combine_chunks(), -1)
        return cls(entries, entries.count(), pivots, table["prefix"][0].as_py())

    def save(self, folder: str) -> None:
        """Write the index as Parquet to a folder that does not already contain one.

        The pivots are written last, so a partially written index cannot be opened.
        """
        spark = self.entries.sparkSession
        folder = prepare_output_folder(spark, folder, "permutation-index")
        self.entries.write.parquet(f"{folder}/entries")
        pivots = spark.createDataFrame(
            pa.table({"number": range(len(self.pivots)), "vector": list(self.pivots)})
        )
        pivots.withColumn("prefix", F.lit(self.prefix)).coalesce(1).write.parquet(
            f"{folder}/pivots"
        )

    def recall(self, queries: DataFrame, k: int = 10, **options) -> float:
        """Compute recall@k for `search` with the given options, or return 1 if there are no true neighbours.

        The ground truth comes from a brute-force search over all entries.
        """
        retrieved = self.search(queries, k, **options).select(
            "query_id", "vec_id", F.lit(True).alias("is_found")
        )
        ground_truth = self.search(
            queries, k, **(options | {"first_depth": self.size + 1})
        )
        joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        hits, total = joined.agg(F.count("is_found"), F.count("*")).first()
        return hits / total if total else 1.0

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_rows: int = 16_384,
        block_rows: int = 16_384,
        first_depth: int = 32,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, one-based `rank`, `vec_id` and exact `distance`.

        The entry with the query's own id is excluded, and ties are broken by the smaller id. If there are fewer than
        `k` candidates, all are returned; with no candidates or no queries the result is empty. The candidate count is
        not capped: in each shard, the reranking depth starts at `first_depth * k` and doubles until the results stop
        improving. A larger `first_depth` improves recall at the cost of run time.
        """
        if min(k, first_depth) < 1:
            raise ValueError(
                "A search wants at least one neighbour, and one candidate for each."
            )
        query_df = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_col, vector_col), self.pivots.shape[1]
        )
        query_df = materialize(
            query_df.withColumn(
                "permutation", _compute_permutation(self.pivots, self.prefix)
            )
        )
        shards = max(math.ceil(self.size / shard_rows), 1)
        blocks = max(math.ceil(query_df.count() / block_rows), 1)
        n_pivots = len(self.pivots)

        def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            batches = _search_shard(entries, query_block, n_pivots, k, first_depth * k)
            return pa.Table.from_batches(batches, NEIGHBOURS_SCHEMA).combine_chunks()

        entries = self.entries.withColumn("shard", _hash_bucket(shards)).withColumn(
            "block", _explode_buckets(blocks)
        )
        query_df = query_df.withColumn("block", _hash_bucket(blocks)).withColumn(
            "shard", _explode_buckets(shards)
        )
        cogrouped = entries.groupBy("shard", "block").cogroup(
            query_df.groupBy("shard", "block")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, from_arrow_schema(NEIGHBOURS_SCHEMA)
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "distance"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(F.col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    # Float vectors are stored and shuffled in single precision, and upcast only for computation.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.where(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_matrix(
    list_array: pa.Array, width: int, dtype: type = np.float64
) -> np.ndarray:
    return np.asarray(list_array.flatten().to_numpy(), dtype).reshape(
        len(list_array), width
    )


def _select_pivots(sample: np.ndarray) -> np.ndarray:
    """Select pivots by farthest-first traversal, so that clusters of near-duplicates get few pivots."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sq_norms = np.square(sample).sum(axis=1)
    selected, dists = [], np.full(len(sample), np.inf)
    for _ in range(math.ceil(len(sample) / SAMPLE_PER_PIVOT)):
        selected.append(farthest := dists.argmax())
        dists = np.minimum(
            dists,
            sq_norms
            + sq_norms[farthest]
            - 2 * np.einsum("ij,j", sample, sample[farthest]),
        )
    return sample[selected]


def _compute_permutation(pivots: np.ndarray, prefix: int) -> Column:
    """Return the indices of the `prefix` pivots nearest to each `vector`, nearest first."""
    half_sq_norms = np.square(pivots).sum(axis=1) / 2

    def rank_pivots(vectors: np.ndarray) -> np.ndarray:
        distance_scores = half_sq_norms - vectors @ pivots.T
        nearest = np.argpartition(distance_scores, prefix - 1)[:, :prefix]
        return np.take_along_axis(
            nearest,
            np.lexsort((nearest, np.take_along_axis(distance_scores, nearest, 1))),
            1,
        )

    def compute_permutations(list_array: pa.Array) -> pa.Array:
        vectors = _to_matrix(list_array, pivots.shape[1])
        ranked = [
            rank_pivots(batch)
            for batch in np.array_split(
                vectors, math.ceil(len(vectors) / VECTORS_PER_BATCH)
            )
        ]
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * prefix
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(ranked, axis=None, dtype=np.int16)
        )

    return F.arrow_udf(compute_permutations, "array<smallint>")("vector")


def _search_shard(
    entries: pa.Table, queries: pa.Table, n_pivots: int, k: int, depth: int
) -> Iterator[pa.RecordBatch]:
    if not entries.num_rows or not queries.num_rows:
        return
    ids, vectors, permutations = _to_numpy_arrays(entries.sort_by("id"))
    inverted_index = InvertedFiles.post(permutations, n_pivots)
    for query_id, query, permutation in zip(*_to_numpy_arrays(queries), strict=True):
        ranking = np.argsort(inverted_index.footrule(permutation), kind="stable")
        rows, distances = _rerank(
            ranking[ids[ranking] != query_id], vectors, query, k, depth
        )
        yield pa.record_batch(
            {
                "query_id": np.full(len(rows), query_id),
                "vec_id": ids[rows],
                "distance": distances,
            }
        )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, permutations = (
        table[name].combine_chunks() for name in ("vector", "permutation")
    )
    return (
        table["id"].to_numpy(),
        _to_matrix(vectors, -1),
        _to_matrix(permutations, -1, np.int16),
    )


def _rerank(
    ranking: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` nearest rows and exact distances, doubling `depth` until none come from the second half."""
    distances = np.empty(0)
    while True:
        new_candidates = vectors[ranking[len(distances) : depth]]
        distances = np.append(
            distances, np.sqrt(np.square(new_candidates - query).sum(axis=1))
        )
        top_k = np.lexsort((ranking[:depth], distances))[:k]
        if depth >= len(ranking) or top_k.max() < depth // 2:
            return ranking[top_k], distances[top_k]
        depth *= 2
