"""Tests for the permutation index: Spearman footrule ranking and recall against brute-force search."""

import math

import numpy as np
import pytest

from spindlebook.llm.permutation_index import InvertedFiles, PermutationIndex
from spindlebook.llm.queries import nearest_embeddings
from tests.llm.corpus import query_duckdb, with_clashing_columns
from tests.support import frame, collect_tuples


def make_embeddings(spark, rows):
    return frame(spark, "vec_id bigint, embedding array<double>", rows)


def recall(results, vectors):
    """Validate each query's ranks and distances, then return the mean recall@10."""
    recalls = []
    for query_id in {row[0] for row in results}:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = math.inf
        ranks, ids, result_distances = zip(
            *[row[1:] for row in results if row[0] == query_id], strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(result_distances) == sorted(
            result_distances
        )
        np.testing.assert_allclose(result_distances, distances[list(ids)], rtol=1e-12)
        recalls.append(
            len(set(ids) & set(np.argsort(distances, kind="stable")[:10])) / 10
        )
    return np.mean(recalls)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    query, *prefixes = (rng.permutation(12)[:5] for _ in range(40))

    def get_pivot_ranks(prefix):
        return np.array(
            [list(prefix).index(pivot) if pivot in prefix else 5 for pivot in range(12)]
        )

    expected = [
        np.abs(get_pivot_ranks(prefix) - get_pivot_ranks(query)).sum()
        for prefix in prefixes
    ]
    assert (
        InvertedFiles.post(np.array(prefixes), 12).footrule(query).tolist() == expected
    )


def test_recall_on_corpus(spark, medium_dir):
    vectors = np.array(
        query_duckdb(medium_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")[
            0
        ].to_pylist()
    )
    results = collect_tuples(nearest_embeddings(spark, medium_dir))
    assert {row[0] for row in results} == set(range(0, len(vectors), 100))
    assert recall(results, vectors) >= 0.9


@pytest.mark.parametrize("spread", [0.0, 0.01, 1.0])
def test_recall_across_shards_and_blocks_with_clustered_vectors(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 64))
    vectors[::3] = vectors[0] + spread * vectors[::3]
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    index = PermutationIndex.build(embeddings)
    for search_options in ({"shard_rows": 4096, "block_rows": 50}, {}):
        results = collect_tuples(
            index.search(embeddings.where("vec_id % 100 = 0"), **search_options)
        )
        assert index.size == 8000 and len(results) == 800
        assert recall(results, vectors) >= 0.9


def test_reloaded_index_returns_same_results_and_reports_recall(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(600, 32))
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    queries = embeddings.where("vec_id % 20 = 0")
    coarse_index = PermutationIndex.build(embeddings, pivots=16, prefix=4)
    coarse_index.save(str(tmp_path))
    reloaded_index = PermutationIndex.open(spark, str(tmp_path))

    results = collect_tuples(coarse_index.search(queries, first_depth=1))
    assert collect_tuples(reloaded_index.search(queries, first_depth=1)) == results
    assert reloaded_index.recall(queries, first_depth=1) == pytest.approx(
        recall(results, vectors)
    )
    assert reloaded_index.recall(queries, k=1, first_depth=1) < 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (13, [1.0, 2.0]),
        *[(12, [1.0, -2.0])] * 2,
        (11, [1.0, 0.0]),
        (11, [9.0, 9.0]),
    ]
    embeddings = with_clashing_columns(
        make_embeddings(
            spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
        )
    )
    results = PermutationIndex.build(embeddings).search(
        embeddings.where("vec_id IS NULL OR vec_id <= 10")
    )
    assert collect_tuples(results) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, 2.0),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_row_df).isEmpty()
    index = PermutationIndex.build(single_row_df)
    assert index.search(single_row_df).isEmpty() and index.search(empty_df).isEmpty()
