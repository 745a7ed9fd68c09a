"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
return input rows with every column unchanged, including arbitrary extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spindlebook.llm.digest_index import DigestIndex
from spindlebook.llm.language import train_language_model
from spindlebook.llm.queries import (
    NEAR_DEDUP_SIMHASH,
    TRAINING_MIX,
    pack_and_list_pieces,
    read_corpus_table,
)
from spindlebook.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a language labelled in `docs`.

    The filter looks only at the text, so rows with a null id or language may pass, and duplicates get the same result.
    """
    return train_language_model(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and then the lowest id (nulls last).

    Null text is treated as empty. Fully duplicate rows are reduced to one.
    """
    return DigestIndex(spark).keep_new(docs, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id (nulls last) in each connected component of SimHash fingerprints.

    Null and empty texts belong to the same component. Fully duplicate rows are reduced to one.
    """
    return NEAR_DEDUP_SIMHASH.keep_one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source towards its target, emitting each row at most twice with its original id.

    A null source counts as a separate source, null text counts as zero words, and duplicate rows are each resampled.
    """
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences in id order (nulls first) and return the position of each segment.

    Duplicate rows are packed once per occurrence. Null or empty text contributes only the end-of-document token.
    """
    return pack_and_list_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
