"""Shared file system utilities, and DataFrame checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_MARKER = "_SPINDLEBOOK"

_created_in_scope: ContextVar[list | None] = ContextVar("made_in_block", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spindlebook-"))
    return sc.getCheckpointDir()


def prepare_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Prepare and return a job's output directory: `out_dir`, or a new one under the checkpoint directory.

    A rerun overwrites the job's previous output. To protect unrelated data, a directory that was not empty
    before the first run is rejected.
    """
    folder = (
        _new_folder_path(spark, job_name)
        if out_dir is None
        else str(out_dir).rstrip("/")
    )
    entries = list_names(spark, folder)
    if OUTPUT_MARKER not in entries:
        if entries:
            raise FileExistsError(
                f"{folder} holds files that this library did not write; choose an empty folder."
            )
        create_marker(spark, f"{folder}/{OUTPUT_MARKER}")
    return folder


def pin_layout_setting(
    spark: SparkSession, folder: str, name: str, requested: int | None, default: int
) -> int:
    """Return a directory's numeric layout setting. The first run persists it, and later runs cannot change it."""
    prefix = f"_{name.upper()}_"
    pinned = [
        int(entry.removeprefix(prefix))
        for entry in list_names(spark, folder)
        if entry.startswith(prefix)
    ]
    if not pinned:
        create_marker(spark, f"{folder}/{prefix}{requested or default}")
        return requested or default
    if requested not in (None, *pinned):
        raise ValueError(f"{folder} has {pinned[0]} {name}, not {requested}.")
    return pinned[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new checkpoint and read it back, which computes it once and truncates its lineage.

    The checkpoint is deleted when the application exits, or at the end of an enclosing `short_lived_steps` block.
    """
    return _write_checkpoint(rows, _new_folder_path(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, deleting the previous checkpoint once the next is written."""

    def __init__(self):
        self._folder = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _new_folder_path(
            state_df.sparkSession, "step"
        )
        checkpointed_df = _write_checkpoint(state_df, self._folder)
        if previous_folder is not None:
            file_system, path = _get_fs_and_path(state_df.sparkSession, previous_folder)
            file_system.delete(path, True)
        return checkpointed_df


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the checkpoints `materialize` created in the block, so they do not accumulate in a stream."""
    created_paths = []
    token = _created_in_scope.set(created_paths)
    try:
        yield
    finally:
        _created_in_scope.reset(token)
        for file_system, path in created_paths:
            file_system.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    return (
        {entry.getPath().getName() for entry in file_system.listStatus(path)}
        if file_system.exists(path)
        else set()
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    fs_paths = (_get_fs_and_path(spark, location) for location in (first, second))
    return (
        len(
            {
                file_system.makeQualified(path).toString()
                for file_system, path in fs_paths
            }
        )
        == 1
    )


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path of a location, or None for remote storage such as HDFS or S3."""
    file_system, path = _get_fs_and_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def modified_at(spark: SparkSession, location: str) -> int | None:
    """Return the modification time of a file or directory in epoch milliseconds, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    return (
        file_system.getFileStatus(path).getModificationTime()
        if file_system.exists(path)
        else None
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path).close()


def _write_checkpoint(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    rows.write.parquet(folder)
    file_system, path = _get_fs_and_path(spark, folder)
    created_paths = _created_in_scope.get()
    if created_paths is None:
        file_system.deleteOnExit(path)
    else:
        created_paths.append((file_system, path))
    return spark.read.schema(rows.schema).parquet(folder)


def _new_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/spindlebook/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
