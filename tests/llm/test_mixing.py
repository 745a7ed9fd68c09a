"""Tests for source mixing: target sizes, sampling rates and document sampling."""

import math
import random
from collections import Counter

import pytest

from spindlebook.llm.mixing import MixConfig
from spindlebook.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    ascii_words,
    make_documents,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_tuples


def reference_capped_targets(sizes):
    """Compute the production targets by capping and redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_targets_match_iterative_redistribution(spark, either_path):
    rng = random.Random(4)
    sources = [None, "", "Z", "￿", "😀", *[f"s{n}" for n in range(120)]]
    sizes = {source: rng.choice([0, 1, 30, rng.randrange(400)]) for source in sources}
    docs = make_documents(
        spark,
        *[
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    assert dict(
        collect_tuples(TRAINING_MIX.rates(docs), "source", "target")
    ) == pytest.approx(reference_capped_targets(sizes))


def test_upsamples_and_downsamples_deterministically_at_source_rate(spark):
    docs = make_documents(
        spark, *[(n, "one two", None, "abc"[n % 3]) for n in range(9000)]
    )
    mix = MixConfig({"a": 9, "b": 1})
    mixed = collect_tuples(mix.apply(docs), "doc_id", "source")
    assert Counter(source for _, source in mixed) == pytest.approx(
        {"a": 8100, "b": 900}, abs=80
    )
    assert {(source, copies) for (_, source), copies in Counter(mixed).items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert collect_tuples(mix.apply(docs.repartition(5)), "doc_id", "source") == mixed


def test_edge_case_rows_are_allocated_independently_and_emitted_unchanged(spark):
    rows = [
        (1, None, None, "empty"),
        (None, "a\xa0b c"),
        (2, " a\x0bb "),
        (2, " a\x0bb "),
        (3, "w " * 200_000),
    ]
    docs = with_clashing_columns(make_documents(spark, *rows))
    mix = MixConfig([1], budget=2)
    allocations = collect_tuples(mix.allot(docs), "row.doc_id", "size", "copies")
    assert allocations == [
        (None, 2, 2),
        (1, 0, 0),
        (2, 2, 2),
        (2, 2, 2),
        (3, 200_000, 2),
    ]
    non_null_docs = docs.where("text IS NOT NULL")
    assert collect_tuples(mix.apply(docs)) == collect_tuples(
        non_null_docs.union(non_null_docs)
    )


def test_caps_every_source_when_budget_exceeds_all_caps(spark):
    docs = make_documents(spark, (1, "a", None, "x"), (2, "a b c", None, "y"))
    assert collect_tuples(
        MixConfig([3, 1], budget=9, max_rate=2).rates(docs), "target", "rate"
    ) == [(2, 2), (6, 2)]


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert TRAINING_MIX.apply(make_documents(spark)).isEmpty()
    for weights in ([], {"a": -1}):
        with pytest.raises(ValueError, match="weights"):
            MixConfig(weights)


def test_corpus_sources_approximate_targets_without_shuffling_text(spark, medium_dir):
    result = source_mix(spark, medium_dir)
    assert not [
        node
        for node in ("Exchange hashpartitioning", "Python", "Arrow")
        if node in physical_plan(result)
    ]
    rows, sizes = result.collect(), Counter()
    for doc in query_duckdb(medium_dir, "FROM documents").to_pylist():
        sizes[doc["source"]] += len(ascii_words(doc["text"]))
    for source, target in reference_capped_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        # Allow four standard deviations, assuming worst-case sampling variance.
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * math.hypot(
            *[row.size for row in source_rows]
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)
