"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "row row_key row_no id key host path rule verdict kept keep_id text_sha256 size copies rate draw score label found"
    " fingerprint component_id words spans place origin part start length sequence_id vector permutation shard a.b"
).split()


def make_documents(spark, *rows):
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    return frame(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def with_clashing_columns(df):
    return df.select(
        "*", *[F.lit(f"extra {name}").alias(name) for name in CLASHING_NAMES]
    )


def generate_prose(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne")
):
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def query_duckdb(data_dir, statement):
    """Run a SQL statement in DuckDB against the corpus tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages", "conversations", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
