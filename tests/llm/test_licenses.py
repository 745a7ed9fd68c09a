"""Tests for license span detection against a brute-force reference, including fuzzy matches."""

import random
import re

import pyarrow.parquet as pq
import pytest

from spindlebook.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from spindlebook.llm.licenses import scan_licenses
from spindlebook.llm.queries import license_findings
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import collect_tuples

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
# Synthetic template of 20 distinct words, which tolerates up to four edits.
WORDS = [f"w{n}" for n in range(20)]
NUMBERED_TEMPLATES = [LicenseTemplate("numbered", "test", " ".join(WORDS))]
NOISE_WORD_COUNT = 400


def reference_findings(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if tuple(words[pos : pos + len(phrase)]) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def min_edit_distance(words, template_words):
    """Return the minimum edit distance between the template and any span of `words`."""
    costs = list(range(len(template_words) + 1))
    min_distance = len(template_words)
    for word in words:
        prev_costs, costs = costs, [0]
        for i, template_word in enumerate(template_words):
            costs.append(
                min(
                    prev_costs[i] + (word != template_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
        min_distance = min(min_distance, costs[-1])
    return min_distance


def generate_scattered_phrases(rng, template_words):
    """Generate noise made of random template bigrams separated by filler words."""
    positions = [
        rng.randrange(len(template_words) - 1) for _ in range(NOISE_WORD_COUNT // 4)
    ]
    return [
        word for pos in positions for word in ("y", *template_words[pos : pos + 2], "z")
    ]


def collect_spans(spark, texts, templates):
    scanned = (
        scan_licenses(make_documents(spark, *enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.first_word, span.last_word, round(span.similarity, 2))
            for span in row.spans
        ]
        for row in scanned
    ]


def test_corpus_key_phrases_match_reference(spark, medium_dir):
    docs = query_duckdb(
        medium_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    findings = license_findings(spark, medium_dir)
    assert collect_tuples(findings, *BASE_COLUMNS) == [
        reference_findings(**doc) for doc in docs
    ]
    labelled = collect_tuples(findings, "base_labels", "labels", "score")
    assert all(
        set(base.split(",")) - {""} <= set(labels.split(","))
        for base, labels, _ in labelled
    )
    assert {("", "", 0.0), ("", "mit", 1.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= set(
        labelled
    )


def test_key_phrase_edge_cases_match_reference(spark, tmp_path):
    texts = [
        None,
        "",
        "--",
        "cc",
        "CC_BY",
        "cc by cc by cc by",
        "all rights\xa0reserved",
        "all rİghts reserved",
    ]
    texts += [
        "all rights, all rights reserved",
        "general public x public license",
        generate_prose(1, 200_000) + " cc\nby",
    ]
    pq.write_table(
        make_documents(spark, *enumerate(texts)).toArrow(),
        tmp_path / "documents.parquet",
    )
    expected = [reference_findings(*row) for row in enumerate(texts)]
    assert (
        collect_tuples(license_findings(spark, str(tmp_path)), *BASE_COLUMNS)
        == expected
    )


def test_merges_adjacent_diagonals_and_verifies_spans_by_edit_distance(spark):
    cases = {
        ("x", "y", *WORDS, "z"): [(2, 21, 1.0)],
        (*WORDS[:6], "x", *WORDS[6:14], "y", "z", *WORDS[14:]): [(0, 22, 0.85)],
        (*WORDS[:5], *WORDS[7:12], "x", *WORDS[13:]): [(0, 17, 0.85)],
        (*WORDS, *WORDS): [(0, 19, 1.0), (20, 39, 1.0)],
        (*WORDS[:16],): [(0, 15, 0.8)],
        (*WORDS[:15],): [],
        (*WORDS[:10], *"abcdef", *WORDS[10:]): [],
        # All words are present on nearby diagonals, but reordered. From "w0", these cases need four and six edits.
        (*WORDS[2:4], *WORDS[:2], *WORDS[6:8], *WORDS[4:6], *WORDS[8:]): [(2, 19, 0.8)],
        (
            *WORDS[2:4],
            *WORDS[:2],
            *WORDS[6:8],
            *WORDS[4:6],
            *WORDS[10:12],
            *WORDS[8:10],
            *WORDS[12:],
        ): [],
    }
    assert collect_spans(spark, map(" ".join, cases), NUMBERED_TEMPLATES) == list(
        cases.values()
    )
    assert [min_edit_distance(words, WORDS) <= 4 for words in cases] == [
        bool(spans) for spans in cases.values()
    ]


@pytest.mark.parametrize("length", [30, 1500])
def test_surrounding_noise_does_not_affect_exact_match_span(spark, length):
    rng = random.Random(length)
    # The synthetic vocabulary is small enough that the long template repeats many of its phrases.
    template_words = [f"w{rng.randrange(60)}" for _ in range(length)]
    texts = [
        " ".join(
            [
                *generate_scattered_phrases(rng, template_words),
                *template_words,
                *generate_scattered_phrases(rng, template_words),
            ]
        )
        for _ in range(10)
    ]
    actual = collect_spans(
        spark, texts, [LicenseTemplate("made up", "test", " ".join(template_words))]
    )
    assert actual == [[(NOISE_WORD_COUNT, NOISE_WORD_COUNT + length - 1, 1.0)]] * len(
        texts
    )


def test_fuzzy_similarity_in_noisy_text_matches_brute_force(spark):
    rng = random.Random(5)
    template_words = [f"w{n}" for n in range(40)]
    texts = []
    for _ in range(150):
        edited = list(template_words)
        # Leave at least two words between edits, since an isolated word matches no k-gram.
        for pos in sorted(rng.sample(range(2, 38, 3), rng.randrange(11)), reverse=True):
            edited[pos : pos + 1] = rng.choice([[], ["x"], ["x", edited[pos]]])
        texts.append(
            [
                *generate_scattered_phrases(rng, template_words),
                *edited,
                *generate_scattered_phrases(rng, template_words),
            ]
        )
    actual = collect_spans(
        spark,
        map(" ".join, texts),
        [LicenseTemplate("numbered", "test", " ".join(template_words))],
    )
    distances = [min_edit_distance(words, template_words) for words in texts]
    assert [[span[2] for span in spans] for spans in actual] == [
        [round(1 - n / 40, 2)] * (n <= 8) for n in distances
    ]


def test_detects_every_embedded_notice_with_one_word_substituted(spark):
    def embed_with_substitution(text):
        words = text.split()
        return " ".join(
            [
                generate_prose(1, 50),
                *words[:4],
                "something",
                *words[5:],
                generate_prose(2, 50),
            ]
        )

    docs = make_documents(
        spark,
        *[
            (n, embed_with_substitution(notice.text))
            for n, notice in enumerate(LICENSE_NOTICES)
        ],
    )
    actual = collect_tuples(
        scan_licenses(docs, LICENSE_NOTICES), "doc_id", "spans.template"
    )
    assert actual == [(n, [notice.name]) for n, notice in enumerate(LICENSE_NOTICES)]


def test_scans_rows_with_null_or_duplicate_ids_independently(spark):
    docs = with_clashing_columns(
        make_documents(
            spark, (None, "cc by"), (None, "by"), (1, "x cc by"), (1, "x cc by")
        )
    )
    scanned = collect_tuples(
        scan_licenses(docs), "doc_id", "n_words", "spans.first_word"
    )
    assert scanned == [(None, 1, []), (None, 2, [0]), (1, 3, [1]), (1, 3, [1])]
    assert scan_licenses(make_documents(spark)).isEmpty()


@pytest.mark.parametrize(
    "templates",
    [
        [],
        NUMBERED_TEMPLATES * 2,
        [LicenseTemplate("short", "x", "one")],
        [LicenseTemplate("long", "x", "w " * 60_000)],
    ],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="emplates"):
        scan_licenses(make_documents(spark), templates)
