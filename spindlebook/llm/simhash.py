"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and pivot distance tables.

A pivot table stores each fingerprint's Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, the largest per-pivot difference between two rows is a lower bound on the distance between their
fingerprints. Pairs whose bound exceeds the threshold are pruned, and the remaining candidates are verified exactly.

A corpus does not fit in one table, so distinct fingerprints are assigned to overlapping, size-bounded buckets (cells)
such that every near-duplicate pair shares one. Each bucket builds its own table and emits a spanning forest rather
than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import null_to_empty
from spindlebook.llm.rows import select_rows_by_key, row_key
from spindlebook.llm.text_blocks import bounded_ranges, offsets_to_segment_ids
from spindlebook.operators.components import connected_components
from spindlebook.operators.joins import lookup_join
from spindlebook.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# A bucket holds the fingerprints for which `fingerprint & mask == bits`.
BUCKET_KEY = ["mask", "bits"]
# Batch sizes that limit how many shingles and pivot table rows a task holds in memory.
SHINGLES_PER_BATCH = 1 << 16
TABLE_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Detect near duplicates: texts whose word-shingle fingerprints differ in at most `max_distance` bits.

    Text is ASCII-lowercased and split on whitespace. A text with fewer than `shingle_words` words forms a single
    shingle. Null and empty texts have fingerprint zero and are matched like any other. `pivots` and `cell_size` affect
    only how the work is divided, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    cell_size: int = 1024
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "A cell must hold 2 ** max_distance fingerprints, since that many can all be linked."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` (signed bigint) and `component_id` (its component's minimum id).

        Matching is transitive, and duplicate rows are preserved. Rows with null ids are matched like any other, but
        `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
        produces empty output.
        """
        hashed = self._fingerprints(docs)
        joined = lookup_join(hashed, self._leaders(hashed), ["fingerprint"])
        return joined.select(
            F.col("row_key.id").alias("doc_id"),
            "fingerprint",
            F.col("leader.id").alias("component_id"),
        )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping a row with the minimum id and all its columns."""
        leaders = self._leaders(self._fingerprints(docs)).where("leads")
        return select_rows_by_key(
            docs,
            leaders.select(F.col("leader").alias("row_key")),
            self.id_col,
            self.text_col,
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (`node`, `root`) edges over distinct fingerprints, with the same connectivity as all matching pairs."""
        buckets = (
            self.cells(fingerprints)
            .groupBy(*BUCKET_KEY)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        pivots = np.random.default_rng(HASH_SEED).integers(
            0, 1 << FINGERPRINT_BITS, self.pivots, np.uint64
        )
        max_distance = self.max_distance

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["members"].values.to_numpy()
                offsets = batch["members"].offsets.to_numpy()
                for start, end in bounded_ranges(offsets, TABLE_ROWS_PER_BATCH):
                    chunk = values[offsets[start] : offsets[end]]
                    yield _find_spanning_edges(
                        chunk,
                        offsets_to_segment_ids(offsets[start : end + 1]),
                        pivots,
                        max_distance,
                    )

        return (
            buckets.where(F.size("members") > 1)
            .select("members")
            .mapInArrow(find_edges, "node bigint, root bigint")
        )

    def cells(self, fingerprints: DataFrame) -> DataFrame:
        """Assign fingerprints to buckets, splitting repeatedly until no bucket exceeds `cell_size`.

        A bucket's unmasked bits are divided into `max_distance + 1` bands. A near-duplicate pair must match on at
        least one band, so assigning each member to one sub-bucket per band keeps every such pair together.
        """
        zero_mask = fingerprints.sparkSession.range(1, numPartitions=1).toDF("mask")
        initial_masks = F.lit(zero_mask.select(self._finer_masks()).first().finer).cast(
            "array<bigint>"
        )
        members = _refine_buckets(fingerprints.withColumn("finer", initial_masks))
        finalized = []
        while True:
            sizes = members.groupBy(*BUCKET_KEY).count()
            oversized = materialize(
                sizes.where(F.col("count") > self.cell_size).select(
                    *BUCKET_KEY, self._finer_masks()
                )
            )
            if oversized.isEmpty():
                return reduce(DataFrame.unionByName, finalized, members)
            finalized.append(lookup_join(members, oversized, BUCKET_KEY, "left_anti"))
            members = materialize(
                _refine_buckets(lookup_join(members, oversized, BUCKET_KEY))
            )

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

        fingerprint_expr = F.arrow_udf(compute_fingerprints, "bigint")(
            null_to_empty(self.text_col).cast("binary")
        )
        return materialize(
            docs.select(
                row_key(self.id_col, self.text_col),
                fingerprint_expr.alias("fingerprint"),
            )
        )

    def _leaders(self, hashed: DataFrame) -> DataFrame:
        """Map each distinct fingerprint to its component's canonical row key, `leader`.

        `leads` is true for the canonical row's own fingerprint.
        """
        sort_key = F.struct(F.col("row_key.id").isNull().alias("is_null"), "row_key")
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            self.links(distinct), [], "node", "root"
        ).withColumnRenamed("node", "fingerprint")
        nodes = lookup_join(distinct, roots, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        with_leader = lookup_join(
            nodes, nodes.groupBy("root").agg(F.min("first").alias("least")), ["root"]
        )
        is_leader = F.col("first") == F.col("least")
        return with_leader.select(
            "fingerprint",
            F.col("least.row_key").alias("leader"),
            is_leader.alias("leads"),
        )

    def _finer_masks(self) -> Column:
        n_bands = self.max_distance + 1
        bit_masks = F.array(
            *[
                F.shiftleft(F.lit(1).cast("bigint"), shift)
                for shift in range(FINGERPRINT_BITS)
            ]
        )
        unmasked_bits = F.filter(
            bit_masks, lambda bit: bit.bitwiseAND(F.col("mask")) == 0
        )

        def extend_mask(band: Column) -> Column:
            band_bits = F.filter(
                unmasked_bits, lambda _, index: index % n_bands == band
            )
            return F.aggregate(
                band_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
            )

        return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), extend_mask).alias(
            "finer"
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _refine_buckets(members: DataFrame) -> DataFrame:
    exploded = members.select("fingerprint", F.explode("finer").alias("mask"))
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(
    members: np.ndarray, bucket_ids: np.ndarray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Search a batch of buckets, returning an edge from each non-root member to its component's root in that bucket."""
    table = np.bitwise_count(members.view(np.uint64)[:, None] ^ pivots).astype(np.int8)
    # Sort by bucket and distance to the first pivot, so that a row's candidate matches immediately follow it.
    sort_key = bucket_ids * (2 * FINGERPRINT_BITS + 1) + table[:, 0]
    order = np.argsort(sort_key)
    members = members[order]
    table = table[order]
    sort_key = sort_key[order]
    window_sizes = np.searchsorted(
        sort_key, sort_key + max_distance, "right"
    ) - np.arange(len(members))

    roots = np.arange(len(members))
    rows = np.arange(len(members))
    for offset in range(1, window_sizes.max()):
        rows = rows[window_sizes[rows] > offset]
        candidates = rows[
            np.abs(table[rows] - table[rows + offset]).max(axis=1) <= max_distance
        ]
        distances = np.bitwise_count(
            (members[candidates] ^ members[candidates + offset]).view(np.uint64)
        )
        matches = candidates[distances <= max_distance]
        _union_sets(roots, matches, matches + offset)
    is_non_root = roots != np.arange(len(members))
    return pa.record_batch(
        {"node": members[is_non_root], "root": members[roots[is_non_root]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place. On entry and exit, every row points directly to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
