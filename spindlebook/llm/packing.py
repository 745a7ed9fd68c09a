"""Order-preserving packing of documents into training sequences using dynamic programming.

The token ids of consecutive documents form a stream that can be split at document boundaries at no cost, or at
sentence boundaries with a penalty. Split points are chosen to minimize padding plus penalties. Each candidate's best
predecessor is a sliding window minimum, which a monotonic queue provides in amortized constant time.

Range partitions are packed in parallel, each in size-bounded chunks that are solved exactly. Chunk boundaries add
padding to one sequence in several hundred. Partitions and chunks depend only on the documents, so a training set can
be reproduced exactly on another cluster.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import sanitize_utf8
from spindlebook.llm.ranges import range_partition_and_sort
from spindlebook.llm.text_blocks import (
    TextBlock,
    bounded_ranges,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)
from spindlebook.llm.token_ids import TokenEncoder

ID_BYTES = 4
SEQUENCE_SCHEMA = """
    n_tokens bigint,
    ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes with `tokenizer_file`, appends `end_id` to each document and packs sequences of up to `window` tokens.

    Penalties are measured in padding tokens: a split between sentences costs `sentence_penalty`. Long sentences can
    also be split every `run_on_tokens` tokens at a cost of `run_on_penalty`, so any text fits. Sequences are padded
    with `pad_id` unless their length is a power of two, since those can be batched by length without padding.
    `ranges` is the number of tasks, and by default scales with the text size in bytes.
    """

    tokenizer_file: str
    end_id: int
    pad_id: int = 0
    window: int = 2048
    sentence_penalty: int = 16
    run_on_penalty: int = 64
    run_on_tokens: int = 128
    stretch_bytes: int = 4 << 20
    ranges: int | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def pack(self, docs: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
        """Return one row per sequence: `sequence_id`, unpadded `n_tokens`, `ids` (little-endian uint32) and `pieces`.

        A piece is a slice (`start`, `length`) of the `doc_tokens` tokens in `doc_id`, at `offset` in the sequence.
        Sequence ids increase, with gaps, in `order_by` order (default: id, nulls first, ties broken by text hash).
        The output is independent of input partitioning, unless duplicates of one row exceed a range partition.
        An empty `order_by` preserves the order within each partition and avoids the shuffle.

        A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Rows with null
        or duplicate ids are each packed in full. Other columns are ignored. Empty input produces empty output.
        """
        order_by = [self.id_col] if order_by is None else order_by
        sort_keys = {f"key_{index}": name for index, name in enumerate(order_by)}
        rows = docs.select(
            F.col(self.id_col).cast("bigint").alias("doc_id"),
            sanitize_utf8(self.text_col).alias("text"),
            *[F.col(name).alias(key) for key, name in sort_keys.items()],
        )
        if sort_keys:
            hashed = rows.withColumn("text_hash", F.xxhash64("text"))
            row_bytes = F.octet_length("text") + ID_BYTES
            rows = range_partition_and_sort(
                hashed, [*sort_keys, "doc_id", "text_hash"], row_bytes, self.ranges
            )
        encoder = TokenEncoder(docs.sparkSession, self.tokenizer_file)
        sequences = rows.select("doc_id", "text").mapInArrow(
            partial(self._pack_range, encoder), SEQUENCE_SCHEMA
        )
        return sequences.select(
            F.monotonically_increasing_id().alias("sequence_id"), "*"
        )

    def _pack_range(
        self, encoder: TokenEncoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block, doc_ids in self._stretches(batches):
            text_token_ids, text_bounds = encoder.encode(block)
            token_ids = np.insert(text_token_ids, text_bounds[1:], self.end_id)
            doc_bounds = text_bounds + np.arange(len(text_bounds))
            is_sentence_end = np.insert(
                encoder.sentence_ends(text_token_ids), text_bounds[1:], False
            )
            splits = find_optimal_splits(
                *self._candidates(doc_bounds, is_sentence_end), self.window
            )
            yield self._sequences(token_ids, splits, doc_bounds, doc_ids)

    def _stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[TextBlock, pa.Array]]:
        """Yield each chunk's texts and document ids. A batch's last chunk carries over, so batch size has no effect."""
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            # Count the end-of-document tokens so that a run of empty texts cannot create an unbounded chunk.
            offsets = get_bytes_and_offsets(rows["text"])[1] + ID_BYTES * np.arange(
                len(rows) + 1
            )
            chunks = [
                rows[start:end]
                for start, end in bounded_ranges(offsets, self.stretch_bytes)
            ]
            yield from map(_extract_texts_and_ids, chunks[:-1])
            pending = chunks[-1:]
        yield from map(_extract_texts_and_ids, pending)

    def _candidates(
        self, doc_bounds: np.ndarray, is_sentence_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate split positions, including both ends of the stream, and their penalties."""
        penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
        penalties[1:][is_sentence_end] = self.sentence_penalty
        # Keep the end-of-document token with the document's last sentence.
        penalties[doc_bounds[1:] - 1] = -1
        penalties[doc_bounds] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        step = min(self.run_on_tokens, self.window)
        for index in np.flatnonzero(np.diff(boundaries) > step):
            penalties[boundaries[index] + step : boundaries[index + 1] : step] = (
                self.run_on_penalty
            )
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]

    def _sequences(
        self,
        token_ids: np.ndarray,
        splits: np.ndarray,
        doc_bounds: np.ndarray,
        doc_ids: pa.Array,
    ) -> pa.RecordBatch:
        piece_bounds = np.union1d(splits, doc_bounds)
        list_offsets = np.searchsorted(piece_bounds, splits)
        doc_indices = offsets_to_segment_ids(np.searchsorted(piece_bounds, doc_bounds))
        pieces = pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": piece_bounds[:-1] - doc_bounds[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "offset": piece_bounds[:-1]
                - splits[offsets_to_segment_ids(list_offsets)],
            }
        )
        return pa.record_batch(
            {
                "n_tokens": np.diff(splits),
                "ids": [
                    self._padded(sequence)
                    for sequence in np.split(token_ids, splits[1:-1])
                ],
                "pieces": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), pieces.to_struct_array()
                ),
            }
        )

    def _padded(self, token_ids: np.ndarray) -> bytes:
        padding = 0 if len(token_ids).bit_count() == 1 else self.window - len(token_ids)
        return (
            token_ids.astype("<u4").tobytes()
            + self.pad_id.to_bytes(ID_BYTES, "little") * padding
        )


def _extract_texts_and_ids(rows: pa.RecordBatch) -> tuple[TextBlock, pa.Array]:
    data, offsets = get_bytes_and_offsets(rows["text"])
    return (
        TextBlock(0, data[offsets[0] : offsets[-1]], offsets - offsets[0]),
        rows["doc_id"],
    )


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Select `positions` at most `window` apart, including the first and last, that minimize padding plus penalties.

    cost[j] = penalty[j] + min(cost[i] + window - (position[j] - position[i])) over all i within one window before j.
    Substituting score = cost + position gives score[j] = penalty[j] + window + min(score[i]). A monotonic queue holds
    the candidates that can still be that minimum, in ascending score order.
    """
    queue = deque([(0, int(positions[0]), 0)])
    predecessors = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist(), strict=True), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        min_score, _, best_index = queue[0]
        predecessors.append(best_index)
        score = min_score + window + penalty
        while queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]
