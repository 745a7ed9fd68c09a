"""License text detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. Every hit votes for a
diagonal: its position in the document minus its position in the template. An exact copy of a template puts all its
votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an adjacent one. Each peak is
therefore merged with its neighbours into a band, up to the template's edit limit. The span covered by the band is
trimmed of spurious hits and verified by its word-level edit distance to the template.

Documents are read once and never shuffled; only the votes are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlebook.llm.columns import ascii_lower, null_to_empty
from spindlebook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from spindlebook.storage import materialize

# Matches a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Template words are encoded as single characters from this code point up, so `levenshtein` counts word-level edits.
FIRST_SYMBOL = 0x1000
UNKNOWN_WORD = "?"
# Limits the size of the template broadcast and keeps the symbols below the Unicode surrogate range.
MAX_TEMPLATE_WORDS = 50_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    gram_words: int = 2,
) -> DataFrame:
    """Scan each document's full text and return `doc_id`, `n_words` and its template matches as sorted `spans`.

    Each span has zero-based `first_word` and `last_word`, `template`, `label` and `similarity`. Spans may overlap.
    Matching ignores ASCII case and punctuation. A word matches only as part of a matching n-gram of `gram_words` words.
    Copies of a template whose word offsets differ by no more than its edit limit count as one match.

    Null and empty texts have no words and no spans. Rows with null or duplicate ids are each scanned and returned.
    Other columns are ignored. Empty input produces empty output.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates, gram_words)
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(id_col).alias("doc_id"),
        _tokenize(null_to_empty(text_col)).alias("words"),
    )
    votes = materialize(_find_ngram_hits(tokenized, templates_df, gram_words))
    bands = _find_candidate_bands(
        votes.where(F.col("template").isNotNull()), templates_df, gram_words
    )
    matches = (
        _verify_spans(bands, templates_df, gram_words)
        .groupBy("row_no")
        .agg(F.collect_list("span").alias("spans"))
    )

    scanned = (
        votes.where(F.col("place") == 0)
        .select("row_no", "doc_id", "n_words")
        .distinct()
    )
    spans = F.coalesce(F.array_sort("spans"), F.array())
    return scanned.join(matches, "row_no", "left").select(
        "doc_id", "n_words", spans.alias("spans")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _explode_ngrams(
    df: DataFrame, gram_words: int, *keep_cols: Column | str
) -> DataFrame:
    """Explode `words` into one row per position (`place`) with its `gram` and hash. Empty arrays give an empty gram."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(gram_words)
    ]
    zipped = df.select(*keep_cols, F.arrays_zip(*shifted).alias("grams"))
    ngrams = zipped.select(
        *zipped.columns[:-1], F.posexplode_outer("grams").alias("place", "gram")
    )
    return ngrams.withColumns(
        {"place": F.coalesce("place", F.lit(0)), "gram_hash": F.xxhash64("gram")}
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Build one row per `template` with its `label`, `words`, symbol encoding (`spelling`) and `max_edits`."""
    if not templates or len({template.name for template in templates}) < len(templates):
        raise ValueError("There must be templates, and each needs a name of its own.")
    literals = [
        F.struct(*[F.lit(value).alias(name) for name, value in tmpl._asdict().items()])
        for tmpl in templates
    ]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*literals)))
    df = df.withColumn("words", _tokenize(F.col("text")))
    word_counts = [row[0] for row in df.select(F.size("words")).collect()]
    if min(word_counts) < gram_words or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need {gram_words} words each, and may have {MAX_TEMPLATE_WORDS} in all."
        )

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(FIRST_SYMBOL + F.array_position("words", word))), "UTF-16BE"
        )

    return df.select(
        F.col("name").alias("template"),
        "label",
        "words",
        F.array_join(F.transform("words", encode_word), "").alias("spelling"),
        F.floor(F.round((1 - F.col("min_similarity")) * F.size("words"), 6)).alias(
            "max_edits"
        ),
    )


def _find_ngram_hits(
    docs: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Join document n-grams to template n-grams. Position 0 is always kept to record that a document was scanned."""
    template_ngrams = _explode_ngrams(
        templates_df, gram_words, "template", "spelling"
    ).select(
        "template",
        F.col("gram_hash").alias("known_hash"),
        F.col("gram").alias("known_gram"),
        F.col("place").alias("known_place"),
        F.substring("spelling", F.col("place") + 1, gram_words).alias("symbols"),
    )
    template_ngrams = template_ngrams.where(F.char_length("symbols") == gram_words)
    doc_ngrams = _explode_ngrams(
        docs,
        gram_words,
        "row_no",
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
    )
    hits = doc_ngrams.join(
        F.broadcast(template_ngrams), F.col("gram_hash") == F.col("known_hash"), "left"
    )
    return hits.where(F.col("template").isNotNull() | (F.col("place") == 0)).select(
        "row_no",
        "doc_id",
        "n_words",
        "place",
        F.when(F.col("gram") == F.col("known_gram"), F.col("template")).alias(
            "template"
        ),
        (F.col("place") - F.col("known_place")).alias("diagonal"),
        "symbols",
    )


def _find_candidate_bands(
    votes: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Return one row per band with enough votes to match, with its `diagonals` and their `hits` in document order.

    A match stays within `max_edits` of its strongest diagonal, so each band extends that far from a peak.
    Merging adjacent diagonals transitively would let common phrases extend a band across the whole document.
    """
    diagonals = (
        votes.repartition("row_no")
        .groupBy("row_no", "template", "diagonal")
        .agg(
            F.count("*").alias("votes"),
            F.min("place").cast("bigint").alias("first_word"),
            (F.max("place") + gram_words - 1).cast("bigint").alias("last_word"),
            F.collect_list(F.struct("place", "symbols")).alias("hits"),
        )
    )
    min_votes = (F.size("words") - F.col("max_edits")) / gram_words
    thresholds = templates_df.select(
        "template", "max_edits", min_votes.alias("min_votes")
    )
    # Scale each template's edit limit to just under 1 so that one window frame works for all templates.
    scaled_diagonal = F.col("diagonal") / (F.col("max_edits") + 0.5)
    window = (
        Window.partitionBy("row_no", "template").orderBy("scaled").rangeBetween(-1, 1)
    )
    score = F.struct("votes", (-F.col("diagonal")).alias("earliness"))
    is_peak = (score == F.max(score).over(window)) & (
        F.sum("votes").over(window) >= F.col("min_votes")
    )
    return (
        diagonals.join(F.broadcast(thresholds), "template")
        .withColumn("scaled", scaled_diagonal)
        .withColumn("peak", F.when(is_peak, F.col("diagonal")))
        .withColumn("peaks", F.collect_list("peak").over(window))
        .withColumn("band", F.explode("peaks"))
        .groupBy("row_no", "template", "band")
        .agg(
            F.collect_list(
                F.struct("diagonal", "votes", "first_word", "last_word")
            ).alias("diagonals"),
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        )
    )


def _verify_spans(
    bands: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Encode each band's words as symbols and keep the span with the lowest edit distance, if within `max_edits`."""

    def encode_hit(hit: Column, index: Column) -> Column:
        words_to_next_hit = F.coalesce(
            F.get("hits", index + 1)["place"] - hit["place"], F.lit(gram_words)
        )
        return F.rpad(hit["symbols"], words_to_next_hit, UNKNOWN_WORD)

    def score_span(first: Column, last: Column) -> Column:
        span_symbols = F.substring(
            "spelled", first - F.col("hits")[0]["place"] + 1, last - first + 1
        )
        edits = F.levenshtein(span_symbols, "spelling")
        return F.struct(
            edits.alias("edits"), first.alias("first_word"), last.alias("last_word")
        )

    def score_spans_from(first: Column) -> Column:
        return F.transform("ends", lambda last: score_span(first, last))

    encoded = bands.join(
        F.broadcast(templates_df.drop("words")), "template"
    ).withColumns(
        {
            "spelled": F.array_join(F.transform("hits", encode_hit), ""),
            "ends": _outermost_edge("last_word", 1),
        }
    )
    best_span = F.array_min(
        F.flatten(F.transform(_outermost_edge("first_word", -1), score_spans_from))
    )
    # Use a generator so Spark evaluates the expression once instead of repeating it for the filter and each field.
    verified = encoded.select("*", F.inline(F.array(best_span))).where(
        F.col("edits") <= F.col("max_edits")
    )
    similarity = (1 - F.col("edits") / F.char_length("spelling")).alias("similarity")
    return verified.select(
        "row_no",
        F.struct("first_word", "last_word", "template", "label", similarity).alias(
            "span"
        ),
    )


def _outermost_edge(edge_field: str, direction: int) -> Column:
    """Return each diagonal's `edge_field`, unless one with more votes extends closer to that end of the template."""

    def extent(diagonal: Column) -> Column:
        return direction * (diagonal[edge_field] - diagonal["diagonal"])

    def is_non_dominated(diag: Column) -> Column:
        return ~F.exists(
            "diagonals",
            lambda other: (other["votes"] > diag["votes"])
            & (extent(other) > extent(diag)),
        )

    return F.filter("diagonals", is_non_dominated)[edge_field]
