"""Tests for language spans: Viterbi decoding, scripts, edge cases and held-out accuracy. The languages are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from spindlebook.llm.language import train_language_model, viterbi
from spindlebook.llm.queries import document_languages
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, collect_tuples

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu"),
    "bb": ("sch", "ün", "eg", "pf"),
    "cc": ("да", "ни", "го", "ру"),
}


def generate_text(language, num_words, seed=0):
    return generate_prose(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (6, generate_text("aa", 50), None),
        (7, "123", "digits"),
        (8, "kalo", "und"),
    ]
    return train_language_model(
        with_clashing_columns(make_documents(spark, *rows, *rows, *invalid_rows))
    )


def predict_languages(spark, model, *texts):
    predictions = make_documents(spark, *enumerate(texts)).select(
        "doc_id", model.identify().alias("found")
    )
    return [row.found for row in sorted(predictions.collect())]


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(2)
    scores = rng.integers(-6, 1, (20, 3)).astype(np.float32)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    word_ids = rng.integers(0, 20, offsets[-1])
    path = viterbi(scores, word_ids, offsets, 2.5)

    def score_path(text_word_ids, languages):
        return scores[text_word_ids, list(languages)].sum() - 2.5 * sum(
            a != b for a, b in pairwise(languages)
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(word_ids[start:end], candidate)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(word_ids[start:end], path[start:end]) == best_score


def test_spans_cover_mixed_text_without_splitting_on_single_foreign_word(spark, model):
    parts = [
        f"  1. {generate_text('bb', 20)} ",
        f"{generate_text('aa', 40)} eg {generate_text('aa', 40)} 42\n",
        generate_text("cc", 1) + " !",
    ]
    (prediction,) = predict_languages(spark, model, "".join(parts))
    assert [span.lang for span in prediction.spans] == ["bb", "aa", "cc"]
    assert ["".join(parts)[span.start : span.end] for span in prediction.spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (prediction.lang, prediction.score) == (
        "aa",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_script_restricts_candidate_languages_for_unseen_letters(spark, model):
    unseen_cyrillic, unseen_latin, unknown_script = predict_languages(
        spark, model, "щэфъ", "xqz", "한글"
    )
    assert (unseen_cyrillic.lang, unseen_cyrillic.score) == ("cc", 1.0)
    assert unseen_latin.lang in ("aa", "bb")
    assert (unknown_script.lang, unknown_script.score) == (model.languages[0], 0)


def test_filter_drops_text_mostly_in_unknown_script(spark, model):
    text = "한글 " * 47 + "kalomi"
    (prediction,) = predict_languages(spark, model, text)
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(0.06))
    assert model.keep_identified(make_documents(spark, (1, text))).isEmpty()


def test_spans_split_on_script_change_without_whitespace(spark):
    unspaced_text = generate_prose(0, 200, "山川田中").replace(" ", "")
    trained_model = train_language_model(
        make_documents(
            spark, (1, generate_text("aa", 200), "aa"), (2, unspaced_text, "dd")
        )
    )
    (prediction,) = predict_languages(
        spark, trained_model, "山川田中山川Kalo mitu田中山川"
    )
    assert [tuple(span) for span in prediction.spans] == [
        ("dd", 0, 6),
        ("aa", 6, 15),
        ("dd", 15, 19),
    ]


def test_non_alphabetic_text_is_undetermined_and_long_text_is_not_truncated(
    spark, model
):
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    mostly_bb = generate_text("aa", 9000) + " " + generate_text("bb", 30_000)
    *non_alpha_predictions, long_text_prediction = predict_languages(
        spark, model, None, "", " 12 ½ … 😀\0", mostly_bb
    )
    assert [tuple(prediction) for prediction in non_alpha_predictions] == [
        ("und", 0.0, [])
    ] * 3
    assert long_text_prediction.lang == "bb" and len(long_text_prediction.spans) == 2


def test_filter_preserves_valid_rows_and_drops_rows_without_dominant_language(
    spark, model
):
    valid_rows = [
        (None, generate_text("aa", 30), "bb"),
        (2, generate_text("bb", 30)),
        (2, generate_text("bb", 30)),
    ]
    rejected_rows = [
        (3, None),
        (4, "1234"),
        (5, " ".join(generate_text(language, 30) for language in SYLLABLES)),
    ]
    docs = with_clashing_columns(make_documents(spark, *valid_rows, *rejected_rows))
    assert_tables_equal(
        model.keep_identified(docs).toArrow(),
        with_clashing_columns(make_documents(spark, *valid_rows)).toArrow(),
    )
    assert collect_tuples(model.keep_identified(docs, wanted=["aa"]), "doc_id") == [
        (None,)
    ]
    assert model.keep_identified(make_documents(spark)).isEmpty()


def test_untrained_model_predicts_undetermined_and_drops_only_non_alphabetic_text(
    spark,
):
    untrained_model = train_language_model(make_documents(spark))
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, untrained_model, "kalo")
    ] == [("und", 0.0, [])]
    assert collect_tuples(
        untrained_model.keep_identified(
            make_documents(spark, (1, "kalo"), (2, "12"), (3, None))
        ),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in query_duckdb(medium_dir, "FROM documents").to_pylist()
    }
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(true_languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
