"""Read and write many small CSV sheets, each in its own directory under a `root` mounted on every executor.

Spark's writer commits these directories serially on the driver, and its reader also lists them on the driver. To
avoid that bottleneck, tasks read and write the files directly. The task functions are nested so that executors
do not need to import this package.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.sources.schemas import BIGINT, TEXT, columns
from spindlebook.storage import materialize

SHEET_FILE = "part-00000.csv"
BYTES_PER_TASK = 64 << 20
BYTES_PER_BATCH = 2 << 20

Batches = Iterator[pa.RecordBatch]


def write_sheets(lines: DataFrame, root: str) -> None:
    """Write (directory, line) rows to each directory's `SHEET_FILE`. Rows for a directory must be contiguous.

    Each sheet is written to a temporary file and renamed atomically, so readers never see a partial file.
    """

    def iter_chunks(batches: Batches) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            folders = pc.run_end_encode(batch[0])
            line_groups = pa.ListArray.from_arrays(
                [0, *folders.run_ends.to_pylist()], batch[1].cast(pa.binary())
            )
            yield from zip(
                folders.values.to_pylist(),
                pc.binary_join(line_groups, b"\n").to_pylist(),
                strict=True,
            )

    def write_partition(batches: Batches) -> Batches:
        for folder, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            with open(f"{root}/{folder}/.{uuid.uuid4().hex}", "xb") as temp_file:
                temp_file.writelines(chunk + b"\n" for _, chunk in chunks)
            os.replace(temp_file.name, f"{root}/{folder}/{SHEET_FILE}")
        yield from ()

    lines.mapInArrow(write_partition, lines.schema).write.save(
        format="noop", mode="overwrite"
    )


def list_sheets(
    df: DataFrame, root: str, folder_col: str, missing_ok: bool = False
) -> DataFrame:
    """Expand each row to one row per file in its `folder_col` directory, adding `file_name` and `file_size`."""

    def list_data_files(path: str) -> list[os.DirEntry]:
        if missing_ok and not os.path.exists(path):
            return []
        return [
            entry for entry in os.scandir(path) if not entry.name.startswith((".", "_"))
        ]

    def add_file_metadata(batches: Batches) -> Batches:
        for batch in batches:
            listings = [
                list_data_files(f"{root}/{name}")
                for name in batch[folder_col].to_pylist()
            ]
            files = [entry for entries in listings for entry in entries]
            expanded = batch.take(
                np.arange(len(listings)).repeat([len(entries) for entries in listings])
            )
            expanded = expanded.append_column(
                "file_name", pa.array([entry.name for entry in files], pa.string())
            )
            yield expanded.append_column(
                "file_size",
                pa.array([entry.stat().st_size for entry in files], pa.int64()),
            )

    return df.mapInArrow(
        add_file_metadata, columns(df.schema, file_name=TEXT, file_size=BIGINT)
    )


def read_sheets(
    df: DataFrame, root: str, folder_col: str, csv_cols: Sequence[str]
) -> DataFrame:
    """Expand each row to one row per CSV record in its `folder_col` directory, adding `csv_cols` as strings.

    A missing directory or a malformed record raises an error.
    """
    input_cols = df.columns

    def parse_files(files: pa.RecordBatch) -> Batches:
        file_contents = []
        for folder, file_name in zip(
            files[folder_col].to_pylist(), files["file_name"].to_pylist(), strict=True
        ):
            with open(f"{root}/{folder}/{file_name}", "rb") as csv_file:
                file_contents.append(csv_file.read())
        # A newline ends a record unless it is inside a quoted field.
        row_counts = [
            sum(part.count(b"\n") for part in data.split(b'"')[::2])
            for data in file_contents
        ]
        csv_bytes = b"".join(file_contents)
        # Arrow's parser can miss a delimiter after a NUL byte, so substitute 0xFF, which never occurs in UTF-8.
        parsed = csv.read_csv(
            pa.BufferReader(csv_bytes.replace(b"\0", b"\xff")),
            csv.ReadOptions(
                column_names=csv_cols, block_size=len(csv_bytes) + 1, use_threads=False
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(csv_cols, pa.binary()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        ).columns
        if b"\0" in csv_bytes:
            parsed = [pc.replace_substring(column, b"\xff", b"\0") for column in parsed]
        input_rows = files.select(input_cols).take(
            np.arange(len(file_contents)).repeat(row_counts)
        )
        table = pa.table(
            [*input_rows.columns, *(col.cast(pa.string()) for col in parsed)],
            [*input_cols, *csv_cols],
        )
        yield from table.to_batches(10_000)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            offsets = np.unique(
                np.cumsum(batch["file_size"].to_numpy()) // BYTES_PER_BATCH,
                return_index=True,
            )[1]
            for offset, length in zip(
                offsets, np.diff(offsets, append=len(batch)), strict=True
            ):
                yield from parse_files(batch.slice(offset, length))

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_df = materialize(list_sheets(df.repartition(parallelism), root, folder_col))
    total_bytes = files_df.agg(F.sum("file_size")).first()[0] or 0
    repartitioned_df = files_df.repartition(
        max(parallelism, total_bytes // BYTES_PER_TASK)
    )
    return repartitioned_df.mapInArrow(
        read_partition, columns(df.schema, **dict.fromkeys(csv_cols, TEXT))
    )
