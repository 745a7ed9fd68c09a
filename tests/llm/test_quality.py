"""Tests for the quality classifier: feature extraction, FTRL updates and held-out accuracy."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spindlebook.llm.quality import Ftrl, HashedNgrams, train_quality_model
from spindlebook.llm.queries import quality_scores
from spindlebook.llm.text_blocks import split_into_blocks
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import frame, collect_tuples


def make_labels(spark, rows):
    return frame(spark, "doc_id bigint, quality int", rows)


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic prose."""
    return generate_prose(seed, 40).replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_documents(
        spark,
        *[
            (n, generate_prose(n, 40) if n % 2 else generate_corrupted_text(n))
            for n in range(120)
        ],
    )
    return docs, make_labels(spark, [(n, n % 2) for n in range(120)])


def test_features_are_normalized_ngram_counts_per_document():
    texts = ["  a b c a b!! é9\n", "", "one", " ", "x. y. z. x"]
    (batch,) = map(HashedNgrams(bits=30).of, split_into_blocks(pa.array(texts)))
    for text, (start, end) in zip(texts, pairwise(batch.bounds), strict=True):
        words = re.findall(r"\w+|[^\w\s]+", text)
        counts = Counter([*words, *pairwise(words)]).values()
        assert sorted(batch.values[start:end]) == pytest.approx(
            sorted([1, *(n / math.hypot(*counts) for n in counts)])
        )
        (single_doc_batch,) = map(
            HashedNgrams(bits=30).of, split_into_blocks(pa.array([text]))
        )
        assert list(single_doc_batch.features) == list(batch.features[start:end])


def test_unregularized_ftrl_matches_adaptive_gradient_descent():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(l1=0, l2=0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for values, label in zip(
        rng.normal(size=(30, 4)), rng.integers(0, 2, 30), strict=True
    ):
        ftrl.update(state, np.arange(4), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= ftrl.alpha / (ftrl.beta + np.sqrt(squared_gradient_sum)) * gradient
    np.testing.assert_allclose(ftrl.weights(*state), weights, rtol=1e-6)
    assert not Ftrl(l1=np.abs(state[0]).max()).weights(*state).any()


def test_predicts_held_out_labels(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in query_duckdb(medium_dir, "FROM labels").to_pylist()
    }
    scored = quality_scores(spark, medium_dir).collect()
    assert len(scored) == len(query_duckdb(medium_dir, "FROM documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_edge_case_scores_depend_only_on_full_text(spark, examples):
    clean_text = generate_prose(500, 2000)
    rows = [
        (1, None),
        (None, ""),
        (2, clean_text),
        (2, clean_text),
        (3, f"{clean_text} {generate_corrupted_text(501) * 8000}"),
    ]
    scored = train_quality_model(*examples).score(
        with_clashing_columns(make_documents(spark, *rows))
    )
    null_id, null_text, clean, duplicate, mostly_corrupted = (
        score for _, score in collect_tuples(scored, "doc_id", "score")
    )
    assert 0 < null_id == null_text < 1
    assert mostly_corrupted < 0.3 < clean == duplicate
    assert scored.first().label == "extra label"


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, examples
):
    docs, labels = examples
    invalid_labels = make_labels(spark, [(None, 1), (1, None), (2, 7), (999, 0)])
    duplicated_inputs = docs.union(docs), labels.union(labels).union(invalid_labels)
    dirty_inputs = [
        with_clashing_columns(df).repartition(3) for df in duplicated_inputs
    ]
    clean_model, dirty_model = (
        train_quality_model(*inputs, epochs=1) for inputs in (examples, dirty_inputs)
    )
    np.testing.assert_array_equal(dirty_model.weights, clean_model.weights)


def test_training_respects_max_examples(spark):
    docs = make_documents(spark, *[(n, f"word{n}") for n in range(500)])
    model = train_quality_model(
        docs,
        make_labels(spark, [(n, n % 2) for n in range(500)]),
        max_examples=7,
        epochs=1,
    )
    assert 0 < np.count_nonzero(model.weights[:-1]) <= 7


def test_score_is_one_half_with_empty_training_set(spark):
    model = train_quality_model(make_documents(spark), make_labels(spark, []), epochs=1)
    assert collect_tuples(model.score(make_documents(spark, (1, "text"))), "score") == [
        (0.5,)
    ]
    assert model.score(make_documents(spark)).isEmpty()
