"""Row selection and sampling for tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import deterministic_uniform


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact (id, text hash) key so documents can be processed without shuffling their text."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    ).alias("row_key")


def select_rows_by_key(
    docs: DataFrame, selected_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of `docs` for each `row_key` in `selected_keys`, shuffling the text only once.

    Rows with the same id and text are deduplicated map-side, keeping the one whose other columns sort first as JSON.
    """
    # Match the key types exactly: even a nullability mismatch adds a cast to the join, which reshuffles the text.
    join_key = row_key(id_col, text_col).cast(selected_keys.schema["row_key"].dataType)
    keyed = docs.select(join_key.alias("row_key"), F.struct("*").alias("row"))
    deduped = keyed.groupBy("row_key").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields(text_col))).alias("row")
    )
    return deduped.join(selected_keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def bounded_sample(df: DataFrame, key_col: str, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` rows for model training, taking the lowest hashes of `key_col`, which must be unique."""
    sample_score = deterministic_uniform(seed, key_col)
    # Pre-filter so that each task does not send its own `limit` rows to the final merge.
    oversample_rate = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(sample_score < oversample_rate)
        .orderBy(sample_score, key_col)
        .limit(limit)
    )
