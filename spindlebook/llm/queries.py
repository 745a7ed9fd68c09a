"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.llm.chat import format_conversations
from spindlebook.llm.chatml import audit_chatml, build_chatml_format
from spindlebook.llm.digest_index import DigestIndex
from spindlebook.llm.host_reputation import ALLOW, BLOCK, UrlRule, classify_urls
from spindlebook.llm.language import train_language_model
from spindlebook.llm.license_templates import KEY_PHRASES
from spindlebook.llm.licenses import scan_licenses
from spindlebook.llm.mixing import MixConfig
from spindlebook.llm.packing import ID_BYTES, SequencePacker
from spindlebook.llm.permutation_index import PermutationIndex
from spindlebook.llm.quality import train_quality_model
from spindlebook.llm.simhash import SimHash
from spindlebook.operators.joins import lookup_join

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Captures a page's document id: the number at the end of the URL path, before any extension or trailing slash.
URL_DOC_ID_PATTERN = r"://[^?#]*/([0-9]+)(?:\.\w+|/)?(?:[?#]|\z)"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_rate=2)
NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, max_distance=3)
MIN_QUALITY = 0.3
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
NEIGHBOURS, QUERY_EVERY = 10, 100


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation.

    A page counts as bad if the document referenced by its path is labelled toxic or low quality. Pages without a
    labelled document have a null outcome but are still classified.
    """
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = read_corpus_table(spark, data_dir, "labels")
    outcomes = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(is_bad).alias("is_bad")
    )
    url_doc_id = F.regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("bigint")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.alias("doc_id")
    )
    classified = classify_urls(
        lookup_join(pages, outcomes, ["doc_id"], "left"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return (
        DigestIndex(spark)
        .add(read_corpus_table(spark, data_dir, "documents"), "documents")
        .drop("row_key")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    allocations = TRAINING_MIX.allot(read_corpus_table(spark, data_dir, "documents"))
    n_words = F.col("size") * F.col("copies")
    return allocations.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        n_words.alias("taken"),
        "row.source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five label folds from training."""
    is_held_out = _in_fold(0, of=5)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    components = NEAR_DEDUP_SIMHASH.components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, plus the count and first and last start of key-phrase (`base`) matches."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin([phrase.name for phrase in KEY_PHRASES]),
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_and_list_pieces(read_corpus_table(spark, data_dir, "documents"))


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` and return one row per piece. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )

    def with_checksum(piece: Column) -> Column:
        start, length = (
            (piece[name] * ID_BYTES).cast("int") for name in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", start + 1, length))
        )

    sequences = SequencePacker(tokenizer_file, END_ID).pack(docs)
    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count, holding out one of four folds from training."""
    is_held_out = _in_fold(2, of=4)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify().alias("found")
    )
    span_count = F.size("found.spans").cast("bigint").alias("n_spans")
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        span_count,
    )


def format_and_audit_chats(messages: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then parse the output and return its counts and digests."""
    return audit_chatml(format_conversations(messages, build_chatml_format()))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    results = PermutationIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return results.withColumnRenamed("distance", "score")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
