"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored by naive Bayes over hashed character n-grams.
Viterbi decoding then assigns a language to every word in the text, with a penalty for each language switch. The model
has a fixed size per language, and inference requires no shuffle.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.columns import sanitize_utf8, null_to_empty, deterministic_uniform
from spindlebook.llm.scripts import NO_LETTER, NUM_SCRIPT_CODES, build_script_table
from spindlebook.llm.text_blocks import (
    Segments,
    TextBlock,
    offsets_to_segment_ids,
    split_into_blocks,
)

UNDETERMINED = "und"
FEATURE_BITS = 17
# Caps the model size, which grows by half a megabyte per language.
MAX_LANGUAGES = 500
# A language is a candidate for any script that makes up at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
SMOOTHING = 0.5
EXCLUDED_LANGUAGE_SCORE = -1e6
# Scoring batch size per task, measured as text bytes times the number of languages.
SCORES_PER_BATCH = 16 << 20
# Fibonacci hashing multiplier (2^32 / golden ratio), which mixes a hash into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
COUNTS_SCHEMA = "lang string, features binary, scripts array<bigint>"
RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"


class LetterFeatures(NamedTuple):
    """Per-letter arrays: `word` index, `script` code, and hashed `features` with one row per n-gram length."""

    word: np.ndarray
    script: np.ndarray
    features: np.ndarray


class LanguageSpans(NamedTuple):
    """Single-language spans, each with its `text` index, code point offset, letter count and per-language scores.

    `familiar` counts the letters whose script is used by at least one language in the model.
    """

    text: np.ndarray
    language: np.ndarray
    start: np.ndarray
    letters: np.ndarray
    familiar: np.ndarray
    scores: np.ndarray


class LanguageModel(NamedTuple):
    """Feature log probabilities and a per-script candidate mask, each with one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    switch_penalty: float

    def identify(self, text_col: str = "text") -> Column:
        """Return a struct of `lang`, `score` and `spans`, computed solely from the full text in `text_col`.

        The spans cover the text as [`start`, `end`) code point ranges. `lang` is the language with the most letters;
        ties go to the one with more training text. `score` is its fraction of the letters times its probability over
        its own spans. Letters in a script unknown to the model are included in the surrounding span, but do not count
        towards any language. Null texts and texts without letters return `und` with score 0 and no spans, as do all
        texts if the model has no languages.
        """
        block_bytes = SCORES_PER_BATCH // max(len(self.languages), 4)

        def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            script_table = build_script_table()
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._identify(block, script_table)
                        for block in split_into_blocks(texts, block_bytes)
                    ]
                )

        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                RESULT_TYPE
            )
        # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
        return F.arrow_udf(identify_batches, RESULT_TYPE).asNondeterministic()(
            sanitize_utf8(text_col)
        )

    def keep_identified(
        self,
        df: DataFrame,
        min_score: float = 0.5,
        wanted: Collection[str] | None = None,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least `min_score` in a `wanted` language, preserving columns and duplicates.

        `wanted` defaults to all languages in the model. Texts without letters are always dropped. If the model has no
        languages, there is no basis for filtering further, so all other rows are kept.
        """
        if not self.languages:
            return df.where(null_to_empty(text_col).rlike(r"\p{L}"))
        scored_df = df.select(
            F.struct("*").alias("row"), self.identify(text_col).alias("found")
        )
        is_target_lang = F.col("found.lang").isin(
            list(self.languages if wanted is None else wanted)
        )
        return scored_df.where(
            is_target_lang & (F.col("found.score") >= min_score)
        ).select("row.*")

    def _identify(self, block: TextBlock, script_table: np.ndarray) -> pa.StructArray:
        segments = _split_words(block)
        word_offsets = np.append(
            0, np.cumsum(pc.utf8_length(segments.distinct).to_numpy()[segments.codes])
        )
        spans = self._spans(segments, word_offsets, script_table)
        text_offsets = word_offsets[segments.bounds]
        text_ids = np.arange(len(text_offsets) - 1)
        undetermined_id = len(self.languages)

        letter_counts, log_likelihoods = np.zeros(
            (2, len(text_ids), len(self.languages))
        )
        np.add.at(letter_counts, (spans.text, spans.language), spans.familiar)
        primary_lang = letter_counts.argmax(axis=1)
        is_primary = spans.language == primary_lang[spans.text]
        np.add.at(log_likelihoods, spans.text[is_primary], spans.scores[is_primary])
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        total_letters = np.bincount(spans.text, spans.letters, len(text_ids))
        primary_share = letter_counts[text_ids, primary_lang] / np.maximum(
            total_letters, 1
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        span_ends = np.minimum(
            np.append(spans.start, word_offsets[-1])[1:], text_offsets[spans.text + 1]
        )
        text_starts = text_offsets[spans.text]
        span_fields = {
            "lang": labels.take(spans.language),
            "start": spans.start - text_starts,
            "end": span_ends - text_starts,
        }
        list_offsets = np.searchsorted(spans.text, np.arange(len(text_offsets))).astype(
            np.int32
        )
        result = {
            "lang": labels.take(
                np.where(total_letters > 0, primary_lang, undetermined_id)
            ),
            "score": primary_share
            * likelihoods[text_ids, primary_lang]
            / likelihoods.sum(axis=1),
            "spans": pa.ListArray.from_arrays(
                list_offsets, pa.record_batch(span_fields).to_struct_array()
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _spans(
        self, segments: Segments, word_offsets: np.ndarray, script_table: np.ndarray
    ) -> LanguageSpans:
        """Label words that contain letters and merge same-language runs into spans. Words start at `word_offsets`."""
        scores, letter_counts, known_counts = self._word_scores(
            segments.distinct, script_table
        )
        word_indices = np.flatnonzero(letter_counts[segments.codes])
        word_ids = segments.codes[word_indices]
        offsets = np.searchsorted(word_indices, segments.bounds)
        path = viterbi(scores, word_ids, offsets, self.switch_penalty)

        text_ids = offsets_to_segment_ids(offsets)
        is_text_start = np.diff(text_ids, prepend=-1) != 0
        run_starts = np.flatnonzero(is_text_start | (path != np.roll(path, 1)))
        span_starts = word_offsets[
            np.where(
                is_text_start[run_starts],
                segments.bounds[text_ids[run_starts]],
                word_indices[run_starts],
            )
        ]
        span_totals = [
            np.add.reduceat(values.take(word_ids, axis=0), run_starts)
            for values in (letter_counts, known_counts, scores)
        ]
        return LanguageSpans(
            text_ids[run_starts], path[run_starts], span_starts, *span_totals
        )

    def _word_scores(
        self, words: pa.Array, script_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's log likelihoods relative to its best language, letter count and known-script count."""
        letters = _extract_letter_features(words, script_table)
        is_known_script = self.candidates.any(axis=1)
        # The n-grams around a letter overlap, so average their log probabilities.
        letter_scores = sum(
            self.log_probabilities.take(row, axis=0) for row in letters.features
        ) / len(letters.features)
        mask_scores = np.where(
            is_known_script[:, None], np.float32(EXCLUDED_LANGUAGE_SCORE), np.float32(0)
        )
        letter_scores = np.where(
            self.candidates.take(letters.script, axis=0),
            letter_scores,
            mask_scores[letters.script],
        )

        counts = np.bincount(letters.word, minlength=len(words))
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        scores[counts > 0] = np.add.reduceat(
            letter_scores, (np.cumsum(counts) - counts)[counts > 0]
        )
        known_counts = np.bincount(
            letters.word[is_known_script[letters.script]], minlength=len(words)
        )
        return scores - scores.max(axis=1, keepdims=True), counts, known_counts


def train_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 5000,
    switch_penalty: float = 12.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a hash-based sample of up to roughly `texts_per_language` full texts per language.

    Rows labelled null or `und` are ignored, as are languages whose texts contain no letters. Duplicate texts count
    once. Other columns are ignored. `switch_penalty` is the log likelihood cost of a language switch.
    """
    train_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    )
    train_df = train_df.where(F.col("lang") != UNDETERMINED)
    lang_counts = (
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values, so it can hardly hold languages."
        )
    sample_rates = F.create_map(
        *[
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, texts_per_language / count)
        ]
    )
    sample_df = train_df.where(
        deterministic_uniform(seed, "text")
        < sample_rates.cast("map<string, double>")[F.col("lang")]
    ).distinct()
    count_rows = (
        sample_df.groupBy("lang").applyInArrow(_count_features, COUNTS_SCHEMA).collect()
    )
    lang_stats = sorted(
        (row for row in count_rows if any(row.scripts)),
        key=lambda row: (-sum(row.scripts), row.lang),
    )

    feature_counts = (
        np.array([np.frombuffer(row.features, np.float32) for row in lang_stats])
        .reshape(-1, 1 << FEATURE_BITS)
        .T
    )
    script_counts = (
        np.array([row.scripts for row in lang_stats]).reshape(-1, NUM_SCRIPT_CODES).T
    )
    smoothed_counts = feature_counts.astype(np.float64) + SMOOTHING
    return LanguageModel(
        languages=tuple(row.lang for row in lang_stats),
        log_probabilities=np.ascontiguousarray(
            np.log(smoothed_counts / smoothed_counts.sum(axis=0)), np.float32
        ),
        candidates=script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        switch_penalty=switch_penalty,
    )


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-word languages that maximise each text's sum of `scores`, minus `penalty` per language switch.

    Text i is `word_ids[offsets[i]:offsets[i + 1]]`, where each id is a row index into `scores`. Decoding is vectorised
    across texts, sorted longest first. Since the switch penalty is uniform, a path either stays in the same language or
    transitions from the best-scoring one.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    text_starts = offsets[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()

    path = np.empty(len(word_ids), np.int16)
    is_self_transition = np.empty((len(word_ids), scores.shape[1]), bool)
    path_scores = np.zeros((scores.shape[1], len(text_starts)), scores.dtype)
    for step, num_active in enumerate(active_counts):
        positions = text_starts[:num_active] + step
        path_scores = np.maximum(path_scores[:, :num_active], -penalty)
        path_scores += scores.take(word_ids[positions], axis=0).T
        path_scores -= path_scores.max(axis=0)
        path[positions], is_self_transition[positions] = (
            path_scores.argmax(axis=0),
            (path_scores >= -penalty).T,
        )
    for step in range(len(active_counts) - 1, 0, -1):
        positions = text_starts[: active_counts[step]] + (step - 1)
        next_lang = path[positions + 1]
        path[positions] = np.where(
            is_self_transition[positions, next_lang], next_lang, path[positions]
        )
    return path


def _count_features(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    script_table = build_script_table()
    feature_counts = np.zeros(1 << FEATURE_BITS)
    script_counts = np.zeros(NUM_SCRIPT_CODES)
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            segments = _split_words(block)
            letters = _extract_letter_features(segments.distinct, script_table)
            frequencies = np.bincount(segments.codes)[letters.word]
            script_counts += np.bincount(
                letters.script, frequencies, len(script_counts)
            )
            for row in letters.features:
                feature_counts += np.bincount(row, frequencies, len(feature_counts))
    counts = {
        "features": [feature_counts.astype(np.float32).tobytes()],
        "scripts": [script_counts.astype(np.int64)],
    }
    yield pa.record_batch({"lang": [key[0].as_py()], **counts})


def _split_words(block: TextBlock) -> Segments:
    """Split after whitespace and between ASCII letters and unspaced scripts. Words keep their trailing whitespace."""
    data = block.data
    is_space, lowercased = data <= 0x20, data | 0x20
    is_latin = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    # Lead byte of a three-byte UTF-8 sequence for a South or East Asian character.
    is_asian = (data == 0xE0) | ((data >= 0xE3) & (data <= 0xED))
    is_script_boundary = (np.roll(is_latin, 1) & is_asian) | (
        np.roll(is_asian, 3) & is_latin
    )
    return block.cut((np.roll(is_space, 1) & ~is_space) | is_script_boundary)


def _extract_letter_features(
    words: pa.Array, script_table: np.ndarray
) -> LetterFeatures:
    """Hash the character n-grams of length 1 to 5 around each letter. N-grams do not extend past non-letters."""
    lowercased = pc.utf8_lower(words)
    code_points = np.frombuffer(
        " ".join([*lowercased.to_pylist(), " "]).encode("utf-32-le"), np.uint32
    )
    word_offsets = np.append(0, np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1))
    code_points = np.where(
        script_table[code_points] == NO_LETTER, np.uint32(0), code_points
    )
    positions = np.flatnonzero(code_points)
    prev_chars = code_points[positions - 1]
    next_chars = code_points[positions + 1]
    ngram_hashes = np.zeros(len(positions), np.uint32)
    features = []
    for chars in (
        code_points[positions],
        prev_chars,
        next_chars,
        code_points[positions - 2] * (prev_chars > 0),
        code_points[positions + 2] * (next_chars > 0),
    ):
        ngram_hashes = (ngram_hashes + chars + np.uint32(1)) * HASH_MULTIPLIER
        features.append(ngram_hashes >> np.uint32(32 - FEATURE_BITS))
    return LetterFeatures(
        offsets_to_segment_ids(word_offsets)[positions],
        script_table[code_points[positions]],
        np.stack(features),
    )
