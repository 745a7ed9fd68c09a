"""Weighted source mixing by upsampling and downsampling documents.

The weights determine a target word count per source, and the sampling rate is that target divided by the source's
word count. Each document is emitted floor(rate) times, plus once more with probability equal to the fractional part.
Sampling uses a hash of the document, so it is deterministic across reruns and task retries. Text is not shuffled as
long as the rates table is small enough for Spark to broadcast; otherwise Spark splits skewed join partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import (
    WHITESPACE_CHARS,
    null_to_empty,
    deterministic_uniform,
)
from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.operators.running import RowNumber, RunningSum
from spindlebook.storage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources by weight.

    `weights` is either a mapping from source to weight (missing sources get 0) or a sequence assigned round-robin to
    the sources in code point order, nulls last. The word budget is `budget` times the total word count. Each target is
    capped at `max_rate` times the source's word count, and the excess is redistributed to the other sources by weight.

    Null is treated as a regular source, and a null text has no words. A source with no words has rate 0. Duplicate
    rows are each counted and emitted; rows with the same id and text, including nulls, get the same sampling decision.
    Empty input produces empty output. Other columns have no effect, regardless of their names.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_rate) < 0:
            raise ValueError(
                "A mix needs weights, and no weight, budget or rate may be negative."
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` emitted unchanged once per sampled copy."""
        copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self.allot(docs).select("row", copies).select("row.*")

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each document as a `row` struct with its `size`, `source_size`, `target`, `rate` and `copies`."""
        # Wrap the join key in a struct to make the join null-safe.
        rates = self.rates(docs).select(
            F.struct("source").alias("key"), "source_size", "target", "rate"
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            F.struct(self._source()).alias("key"),
            self._size().alias("size"),
            deterministic_uniform(self.seed, self.id_col, self.text_col).alias("draw"),
        )
        base_copies = F.floor("rate")
        copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast(
            "bigint"
        )
        return (
            lookup_join(keyed_docs, rates, ["key"], "left")
            .withColumn("copies", copies)
            .drop("key", "draw")
        )

    def rates(self, docs: DataFrame) -> DataFrame:
        """Return one row per `source` with its `source_size` (words), `weight`, `target` (words) and `rate`."""
        sizes = docs.groupBy(self._source()).agg(
            F.sum(self._size()).alias("source_size")
        )
        sources = materialize(
            self._weigh(sizes).withColumn(
                "cap", F.col("source_size") * float(self.max_rate)
            )
        )
        target = F.least("cap", F.col("weight") * self._words_per_weight(sources))
        rate = F.least(
            F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
            F.lit(float(self.max_rate)),
        )
        return sources.select(
            "source",
            "source_size",
            "weight",
            target.alias("target"),
            rate.alias("rate"),
        )

    def _source(self) -> Column:
        return F.col(self.source_col).cast("string").alias("source")

    def _size(self) -> Column:
        return F.regexp_count(
            null_to_empty(self.text_col), F.lit(f"[^{WHITESPACE_CHARS}]+")
        ).cast("bigint")

    def _weigh(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(F.col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        flagged = materialize(sources).withColumn("is_null", F.col("source").isNull())
        ranked = (
            _as_ordered_group(flagged, "is_null", "source")
            .with_running(place=RowNumber())
            .rows
        )
        index = (F.col("place") - 1) % len(self.weights)
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in self.weights])[index].alias("weight"),
        )

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Compute the words per unit weight at which the capped targets sum to the budget, without iterating.

        Sources reach their caps in order of cap / weight. Each source gives a candidate value by assuming that only the
        preceding sources are capped. Every candidate is a lower bound and one is exact, so the maximum is the solution.
        """
        totals = sources.agg(
            F.sum("source_size").alias("words"), F.sum("weight").alias("weight")
        ).first()
        if not totals.weight:
            return 0.0
        weighted = sources.where(F.col("weight") > 0).withColumn(
            "capped_at", F.col("cap") / F.col("weight")
        )
        ordered = _as_ordered_group(weighted, "capped_at", "source")
        running_sums = ordered.with_running(
            caps=RunningSum("cap"), used=RunningSum("weight")
        )
        remaining_words = self.budget * totals.words - (F.col("caps") - F.col("cap"))
        remaining_weight = totals.weight - (F.col("used") - F.col("weight"))
        return running_sums.rows.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]


def _as_ordered_group(sources: DataFrame, *order_cols: str) -> Groups:
    """Treat all sources as one ordered group, split into blocks if it is too large for a single task."""
    return Groups.of(sources.withColumn("all", F.lit(True)), ["all"], order_cols)
