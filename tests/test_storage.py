"""Tests for output folders, intermediate tables and keyed table upserts."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spindlebook.sinks import parquet
from spindlebook.sinks.parquet import BatchLog, KeyedTable, VersionedTable
from spindlebook.sources.schemas import INT, TEXT, columns
from spindlebook.storage import (
    IterationCheckpointer,
    exists,
    materialize,
    prepare_output_folder,
    get_shared_folder,
    short_lived_steps,
)
from tests.support import Interrupted, frame, collect_tuples

SCHEMA = columns(day=INT, key=TEXT, amount=INT)


def make_rows(spark, *records):
    return frame(spark, "day int, key string, amount int", records)


def make_scope(spark, *keys):
    return frame(spark, "day int, key string", keys)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "amounts", SCHEMA, "day", ["key"])
    table.write(make_rows(spark, (1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4)))
    return table


def test_scoped_write_upserts_and_deletes_only_in_affected_partitions(spark, table):
    unaffected_files = sorted(Path(table.path, "day=3").iterdir())
    table.write(
        make_rows(spark, (1, "a", 10), (4, "c", 11)),
        make_scope(spark, (1, "a"), (2, "a"), (4, "c"), (5, "x")),
    )
    assert collect_tuples(table.read()) == [
        (1, "a", 10),
        (1, "b", 2),
        (3, "a", 4),
        (4, "c", 11),
    ]
    assert sorted(Path(table.path, "day=3").iterdir()) == unaffected_files


def test_rows_for_new_partitions_are_added_without_staging(spark, table):
    table.write(make_rows(spark, (4, "a", 5)), make_scope(spark, (4, "a")))
    assert not Path(table.out_dir, "_staging").exists()
    table.write(make_rows(spark, (4, "a", 6)), make_scope(spark, (4, "a")))
    assert collect_tuples(table.read(), "amount") == [(1,), (2,), (3,), (4,), (6,)]


def test_compaction_only_rewrites_partitions_that_reach_the_threshold(spark, table):
    for key in ("c", "d"):
        table.write(make_rows(spark, (1, key, 0)), make_scope(spark, (1, key)))
    table.write(make_rows(spark, (2, "b", 0)), make_scope(spark, (2, "b")))
    expected_rows = collect_tuples(table.read())
    unaffected_files = sorted(Path(table.path, "day=2").iterdir())
    table.compact(at_least=3)
    assert collect_tuples(table.read()) == expected_rows
    assert len(list(Path(table.path, "day=1").glob("*.parquet"))) == 1
    assert sorted(Path(table.path, "day=2").iterdir()) == unaffected_files


def test_recovery_completes_merge_interrupted_during_publish_exactly_once(
    spark, table, monkeypatch
):
    original_overwrite = parquet._overwrite_partitions

    def write_partially_and_fail(df, *args):
        original_overwrite(df.where(F.col("key") == "a"), *args)
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(parquet, "_overwrite_partitions", write_partially_and_fail)
        table.merge(
            make_scope(spark, (1, "a")),
            lambda existing_df: existing_df.withColumn("amount", F.col("amount") + 100),
        )

    for _ in range(2):
        table.recover()
        assert collect_tuples(table.read()) == [
            (1, "a", 101),
            (1, "b", 2),
            (2, "a", 3),
            (3, "a", 4),
        ]


def test_replayed_batch_overwrites_its_first_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log", SCHEMA, "day", ["key"])
    log.append(make_rows(spark, (1, "a", 1), (2, "a", 2)), 0)
    for _ in range(2):
        log.append(make_rows(spark, (1, "b", 3)), 1)
    assert collect_tuples(log.read()) == [(1, "a", 1), (1, "b", 3), (2, "a", 2)]
    assert collect_tuples(
        log.read(make_scope(spark, (1, "x")).select("day"), before_batch=1)
    ) == [(1, "a", 1)]


def test_appending_new_keys_ignores_temp_files_from_an_interrupted_append(spark, table):
    (existing_file,) = Path(table.path, "day=1").glob("part-*")
    orphaned_file = Path(
        table.path,
        "_temporary/0/task_202403050000000_0001_m_000000/day=1/part-0.parquet",
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_bytes(existing_file.read_bytes())
    table.write(make_rows(spark, (1, "c", 5)), make_scope(spark, (1, "c")))
    assert existing_file.exists() and collect_tuples(table.read(), "amount") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "versions",
        SCHEMA,
        "day",
        ["key", "amount"],
        ["day", "key"],
    )
    table.write(
        make_rows(
            spark, (1, "b", 3), (1, "a", 2), (1, "a", 1), (2, "a", 4), (3, "a", 5)
        )
    )
    return table


def test_new_version_upserts_and_deletes_without_rewriting_files(spark, versioned):
    (original_file,) = Path(versioned.path, "day=1").rglob("part-*")
    written_df = versioned.write(
        make_rows(spark, (1, "a", 10), (4, "c", 11)),
        make_scope(spark, (1, "a"), (2, "a"), (4, "c")),
    )
    assert collect_tuples(written_df) == [(1, "a", 10), (4, "c", 11)]
    assert collect_tuples(versioned.read()) == [
        (1, "a", 10),
        (1, "b", 3),
        (3, "a", 5),
        (4, "c", 11),
    ]
    assert collect_tuples(
        versioned.read(make_scope(spark, (1, "a")), before_batch=1)
    ) == [(1, "a", 1), (1, "a", 2)]
    assert pq.ParquetFile(original_file).read()["amount"].to_pylist() == [1, 2, 3]


def test_recovery_completes_interrupted_compaction_and_later_versions_take_precedence(
    spark, versioned, monkeypatch
):
    versioned.write(
        make_rows(spark, (1, "a", 10)), make_scope(spark, (1, "a"), (2, "a"))
    )
    original_publish = VersionedTable._publish

    def publish_partially_and_fail(table, df, sizes):
        original_publish(table, df.where("key = 'a'"), sizes)
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(VersionedTable, "_publish", publish_partially_and_fail)
        versioned.compact()
    versioned.recover()
    assert collect_tuples(spark.read.parquet(versioned.path), *SCHEMA.names) == [
        (1, "a", 10),
        (1, "b", 3),
        (3, "a", 5),
    ]
    versioned.write(make_rows(spark, (1, "b", 20)), make_scope(spark, (1, "b")))
    assert collect_tuples(versioned.read(), "amount") == [(5,), (10,), (20,)]


def test_iteration_checkpointer_retains_only_the_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    second_df = checkpointer.advance(first_df.where("id > 0"))
    assert second_df.count() == 2 and not any(
        exists(spark, file) for file in first_df.inputFiles()
    )


def test_prepare_output_folder_rejects_a_folder_with_unrelated_content(spark, tmp_path):
    out_dir = prepare_output_folder(spark, str(tmp_path / "own"), "test")
    assert prepare_output_folder(spark, out_dir, "test") == out_dir
    with pytest.raises(FileExistsError):
        prepare_output_folder(spark, str(tmp_path), "test")


def test_intermediate_tables_are_written_to_the_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_steps_deletes_only_tables_materialized_in_its_context(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_steps():
        temp_files = materialize(retained_df).inputFiles()
    assert temp_files and not any(exists(spark, file) for file in temp_files)
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_a_cluster_without_a_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
