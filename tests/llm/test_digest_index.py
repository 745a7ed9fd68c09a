"""Tests for exact deduplication within a load, across loads and across restarts."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spindlebook.llm.digest_index import DIGEST_COL, DigestIndex
from spindlebook.llm.queries import exact_copies
from spindlebook.sql_statements import build_sql_statement
from tests.llm.corpus import make_documents, query_duckdb, with_clashing_columns
from tests.support import assert_tables_equal, physical_plan, collect_tuples

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_copies_matches_reference_sql(spark, medium_dir):
    assert_tables_equal(
        exact_copies(spark, medium_dir).toArrow(),
        query_duckdb(medium_dir, build_sql_statement("exact_copies")),
    )


def test_keeps_one_row_per_digest_for_edge_cases(spark):
    long_text = "word " * 300_000
    rows = [
        *[(1, "a b"), (2, "a\t\x0b\x0c\r\nb"), (3, "a\xa0b"), (4, "A b")],
        *[(5, None), (6, ""), (7, "x"), (7, "x"), (None, "x"), (None, "y")],
        *[(8, long_text + "1"), (9, long_text + "2")],
    ]
    decisions = DigestIndex(spark).add(
        with_clashing_columns(make_documents(spark, *rows)), "first"
    )
    assert collect_tuples(decisions, *DECISION_COLUMNS) == [
        *[(None, None, 1, True), (None, 7, 3, False)],
        *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)],
        *[(5, 5, 2, True), (6, 5, 2, False), (7, 7, 3, False), (7, 7, 3, True)],
        *[(8, 8, 1, True), (9, 9, 1, True)],
    ]
    assert (
        dict(collect_tuples(decisions, "doc_id", DIGEST_COL))[3]
        == hashlib.sha256("a\xa0b".encode()).hexdigest()
    )


def test_incremental_loads_deduplicate_against_stored_index_and_are_idempotent(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(make_documents(spark, (5, "old"), (6, "other")), "monday")
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, str(tmp_path))
    second_load = make_documents(spark, (1, "o l d"), (6, "other"), (7, "new"))
    for _ in range(2):
        decisions = reopened.add(second_load, "tuesday")
        assert collect_tuples(decisions, *DECISION_COLUMNS) == [
            (1, 5, 1, False),
            (6, 6, 1, False),
            (7, 7, 1, True),
        ]
        assert collect_tuples(reopened.entries(), "keep_id", "load_name") == [
            (5, "monday"),
            (6, "monday"),
            (7, "tuesday"),
        ]
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_load_writes_one_sorted_file_per_bucket_without_shuffling_index(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    decisions = index.add(
        make_documents(spark, *[(n, f"text {n}") for n in range(200)]), "first"
    )
    file_digests = [
        pq.read_table(path)[DIGEST_COL].to_pylist()
        for path in Path(tmp_path).glob("*.parquet")
    ]
    assert len(file_digests) == 3 and all(
        digests == sorted(digests) for digests in file_digests
    )

    plan = physical_plan(decisions)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=3)
    for start_id in (0, 100):
        index.add(
            make_documents(
                spark, *[(n, f"text {n}") for n in range(start_id, start_id + 100)]
            ),
            f"from {start_id}",
        )
    for _ in range(2):
        compacted = index.compacted(str(tmp_path / "compact"), buckets)
    file_digests = [
        pq.read_table(path)[DIGEST_COL].to_pylist()
        for path in tmp_path.glob("compact/*.parquet")
    ]
    assert len(file_digests) == (buckets or 3) and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert collect_tuples(compacted.entries()) == collect_tuples(index.entries())

    decisions = compacted.add(
        make_documents(spark, (900, "text 150"), (901, "new")), "later"
    )
    assert collect_tuples(decisions, *DECISION_COLUMNS) == [
        (900, 150, 1, False),
        (901, 901, 1, True),
    ]
    with pytest.raises(ValueError, match="another folder"):
        index.compacted(index.folder)


def test_keep_new_deduplicates_without_modifying_rows(spark):
    docs = with_clashing_columns(
        make_documents(
            spark, (1, "a", "en"), (1, "a", "de"), (1, "b"), (2, "b"), (None, None)
        )
    )
    expected = with_clashing_columns(
        make_documents(spark, (1, "a", "de"), (1, "b"), (None, None))
    )
    assert_tables_equal(
        DigestIndex(spark).keep_new(docs, "first").toArrow(), expected.toArrow()
    )


def test_empty_load_is_noop(spark):
    index = DigestIndex(spark)
    assert (
        index.add(make_documents(spark), "nothing").isEmpty()
        and index.entries().isEmpty()
    )
