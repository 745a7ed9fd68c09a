"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from spindlebook.llm.queries import near_copies
from spindlebook.storage import materialize
from tests.llm.corpus import make_documents, generate_prose, with_clashing_columns
from tests.support import collect_tuples


def test_stages_handle_edge_case_rows_and_preserve_columns(spark):
    first, second, third = (generate_prose(seed, 4000) for seed in range(3))
    rows = [
        *[
            (1, first, "aa", "web"),
            (1, first, "aa", "web"),
            (2, second, None, None),
            (None, third, "aa", None),
        ],
        *[(3, None, "aa", "web"), (4, "", "aa", "web"), (5, "12 34", "aa", "web")],
        *[
            (6, second.replace(" ", "  "), "aa", "web"),
            (7, first + " kalo", "aa", "web"),
        ],
    ]
    docs = input_docs = with_clashing_columns(make_documents(spark, *rows))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == input_docs.columns and set(collect_tuples(docs)) <= set(
            collect_tuples(input_docs)
        )
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])
    assert ids_by_stage[:3] == [[None, 1, 1, 2, 6, 7], [None, 1, 6, 7], [None, 1, 6]]
    assert (
        set(ids_by_stage[3]) == {None, 1, 6}
        and max(Counter(ids_by_stage[3]).values()) <= 2
    )

    segments = corpus_pipeline.pack_sequences(spark, docs, "")
    assert [
        doc_id for (doc_id,) in collect_tuples(segments.where("start = 0"), "doc_id")
    ] == ids_by_stage[3]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_result(spark, name):
    assert materialize(
        dict(corpus_pipeline.STAGES)[name](spark, make_documents(spark), "")
    ).isEmpty()


def test_pipeline_outputs_complete_documents_without_near_duplicates(spark, small_dir):
    segments = corpus_pipeline.run(spark, small_dir).collect()
    doc_counts = Counter(segment.doc_id for segment in segments if segment.start == 0)
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in segments if segment.start == 0
    )
    assert set(doc_counts.values()) == {1, 2}

    components = dict(
        collect_tuples(near_copies(spark, small_dir), "doc_id", "component_id")
    )
    assert (
        len({components[doc_id] for doc_id in doc_counts})
        == len(doc_counts)
        > 0.75 * len(set(components.values()))
    )
