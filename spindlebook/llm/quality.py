"""A quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

Updates use FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013). Each epoch
trains on shards of the examples in parallel and averages their optimizer states (McDonald et al., "Distributed
Training Strategies for the Structured Perceptron", NAACL 2010). Scoring is a sparse dot product and needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import sanitize_utf8
from spindlebook.llm.rows import bounded_sample
from spindlebook.llm.text_blocks import (
    TextBlock,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    split_into_blocks,
)
from spindlebook.storage import materialize

SPACE, LETTER, SYMBOL = range(3)
BYTE_CLASSES = np.array(
    [
        (
            SPACE
            if byte <= 0x20
            else LETTER if byte >= 0x80 or chr(byte).isalnum() else SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)
SPACES = "".join(map(chr, np.flatnonzero(BYTE_CLASSES == SPACE)))
REPEATED_WORD_HASH = xxhash.xxh64_intdigest(b"<repeated word>")
# Fibonacci hashing constant (2^64 / golden ratio). Multiplying by it mixes a hash into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseRows(NamedTuple):
    """A CSR matrix: row i has `values[bounds[i]:bounds[i + 1]]` at the unique `features` indices in the same slice."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class HashedNgrams(NamedTuple):
    """Extracts L2-normalized counts of word n-grams up to length `longest`, hashed to `bits` bits, plus a bias term.

    A word is a case-sensitive run of alphanumerics or of symbols, since both case and symbols help distinguish junk
    from prose. An alphanumeric word that also occurs one or two positions earlier is replaced with a special token,
    so repetition is detected regardless of which word is repeated.
    """

    longest: int = 2
    bits: int = 18

    @property
    def width(self) -> int:
        return (1 << self.bits) + 1

    def of(self, block: TextBlock) -> SparseRows:
        word_hashes, doc_indices = _hash_words(block)
        bias_index = 1 << self.bits
        row_base_keys = np.arange(len(block.bounds)) << (self.bits + 1)
        keys = [row_base_keys[:-1] | bias_index]
        ngram_hashes = word_hashes
        for offset in range(self.longest):
            is_same_doc = doc_indices[: len(ngram_hashes)] == doc_indices[offset:]
            feature_indices = (
                ngram_hashes * HASH_MULTIPLIER >> np.uint64(64 - self.bits)
            ).view(np.int64)
            keys.append(
                (row_base_keys[doc_indices[offset:]] | feature_indices)[is_same_doc]
            )
            ngram_hashes = (
                ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset + 1 :]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.searchsorted(unique_keys, row_base_keys)
        # The bias term is the last feature of each row and is excluded from normalization.
        norms = np.sqrt(np.maximum(np.add.reduceat(counts**2, bounds[:-1]) - 1, 1))
        values = counts / np.repeat(norms, np.diff(bounds))
        values[bounds[1:] - 1] = 1.0
        return SparseRows(unique_keys & (2 * bias_index - 1), values, bounds)


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer with per-weight learning rate `alpha / (beta + sqrt(n))` and L1 and L2 penalties.

    The state holds two values per weight: `z`, the adjusted sum of gradients, and `n`, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


class QualityModel(NamedTuple):
    """A logistic regression model with one weight per hashed feature, so its size is independent of the corpus."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add `score_col` with the predicted probability of label 1, based only on each row's full text.

        Null and empty texts are scored using only the bias term. Identical texts get identical scores. An existing
        `score_col` column is overwritten and all other columns are preserved.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score_block(block) for block in split_into_blocks(texts)]
                )
            )

        return docs.withColumn(
            score_col, F.arrow_udf(score_batch, "double")(sanitize_utf8(text_col))
        )

    def _score_block(self, block: TextBlock) -> np.ndarray:
        rows = self.ngrams.of(block)
        return _sigmoid(
            np.add.reduceat(self.weights[rows.features] * rows.values, rows.bounds[:-1])
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 4,
    shards: int = 6,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier on the full texts of up to `max_examples` labelled ids, sampled by hash.

    Labels with a null id, a value other than 0 or 1, or no matching document are ignored. For duplicate ids, labels are
    averaged and the lexicographically smallest text is used. With no examples, every score is 0.5. Other columns are
    ignored. The model is independent of input partitioning.
    """
    valid_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    valid_df = valid_df.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    sampled_labels = bounded_sample(
        valid_df.groupBy("id").agg(F.avg("label").alias("label")),
        "id",
        max_examples,
        seed,
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    # The broadcast size is bounded by `max_examples`.
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    examples = materialize(
        labelled.groupBy("id", "label").agg(F.min("text").alias("text"))
    )

    state = np.zeros((2, ngrams.width), np.float32)
    for epoch in range(epochs):
        shuffle_key = F.xxhash64("id", F.lit(seed), F.lit(epoch))
        shard = F.pmod(shuffle_key, F.lit(shards)).cast("int")
        sharded = examples.repartitionById(shards, shard).sortWithinPartitions(
            shuffle_key, "id"
        )
        results = sharded.mapInArrow(
            partial(_train_shard, state, ngrams, ftrl), "state binary"
        ).collect()
        if results:
            state = np.mean(
                [np.frombuffer(row.state, np.float32) for row in results], axis=0
            ).reshape(state.shape)
    return QualityModel(ngrams, ftrl.weights(*state))


def _train_shard(
    start: np.ndarray,
    ngrams: HashedNgrams,
    ftrl: Ftrl,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state, n_examples = start.astype(np.float64), 0
    for batch in batches:
        labels = batch["label"].to_numpy()
        n_examples += len(labels)
        for block in split_into_blocks(batch["text"]):
            rows = ngrams.of(block)
            for row_index, (begin, end) in enumerate(
                pairwise(rows.bounds), block.first_row
            ):
                ftrl.update(
                    state,
                    rows.features[begin:end],
                    rows.values[begin:end],
                    labels[row_index],
                )
    if n_examples:
        yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})


def _hash_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of each word in the block, in order."""
    byte_classes = BYTE_CLASSES[block.data]
    segments = block.cut(
        (byte_classes != np.roll(byte_classes, 1)) & (byte_classes != SPACE)
    )
    data, offsets = get_bytes_and_offsets(segments.distinct)
    word_classes = BYTE_CLASSES[data[offsets[:-1]]]
    trimmed = pc.ascii_rtrim(segments.distinct, SPACES).cast(pa.large_binary())
    vocab_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, trimmed.to_pylist()), np.uint64, len(trimmed)
    )

    is_word = word_classes[segments.codes] != SPACE
    codes = segments.codes[is_word]
    doc_indices = offsets_to_segment_ids(segments.bounds)[is_word]
    word_hashes = vocab_hashes[codes]
    is_repeat = np.zeros(len(codes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
    word_hashes[is_repeat & (word_classes[codes] == LETTER)] = REPEATED_WORD_HASH
    return word_hashes, doc_indices


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
