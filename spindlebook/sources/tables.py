"""Read the input tables from a directory containing one Parquet file or directory per table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cached_property, lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import date_literal
from spindlebook.operators.pruning import (
    MAX_IN_LIST_KEYS,
    any_of,
    covering_ranges,
    distinct_texts,
)
from spindlebook.sources.options import STRICT_OPTIONS, InputOptions
from spindlebook.sources.schemas import SCHEMAS, require_columns
from spindlebook.storage import exists, is_file, modified_at


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing or mistyped columns raise instead of reading as null."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(_validated_path(spark, data_dir, name))
        .selectExpr(*schema.names)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = _validated_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        table_path(data_dir, "{" + name + "}") if is_file(spark, path) else path
    )


def build_date_filters(start_date: date, end_date: date) -> dict[str, Column]:
    """Build an inclusive date range filter for each table that has dates. The filters support predicate pushdown."""
    start = date_literal(start_date)
    end = date_literal(end_date)
    start_ts = F.col("start_ts")
    return {
        "cycles": (start_ts >= start.cast("timestamp_ntz"))
        & (start_ts < F.date_add(end, 1).cast("timestamp_ntz")),
        "lot_summary": F.col("report_date").between(start, end),
    }


def _validated_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    _validate_schema(spark, path, name, modified_at(spark, path))
    return path


@lru_cache(maxsize=64)
def _validate_schema(
    spark: SparkSession, path: str, name: str, _modified_at: int | None
) -> None:
    """Validate a table's schema. Cached by modification time because it lists files and runs a Spark job."""
    require_columns(spark.read.parquet(path).schema, SCHEMAS[name], path)


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.load(name))


class Tables:
    """The input tables of a run. Each is loaded lazily by calling `load` with its name on first access."""

    cycles = _lazy_table("cycles")
    lot_summary = _lazy_table("lot_summary")
    enterprises = _lazy_table("enterprises")
    machines = _lazy_table("machines")
    work_times = _lazy_table("work_times")
    ref_codes = _lazy_table("ref_codes")
    report_requests = _lazy_table("report_requests")
    dispatch_requests = _lazy_table("dispatch_requests")

    def __init__(
        self, load: Callable[[str], DataFrame], options: InputOptions = STRICT_OPTIONS
    ):
        self.load = load
        self.options = options
        self._sizes: dict[str, int] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, options: InputOptions = STRICT_OPTIONS
    ) -> Tables:
        for folder in options.overlays:
            if not exists(spark, folder):
                raise FileNotFoundError(f"The overlay {folder} does not exist.")

        def load(name: str) -> DataFrame:
            overlays = (
                folder
                for folder in options.overlays
                if exists(spark, table_path(folder, name))
            )
            return read_table(spark, next(overlays, data_dir), name)

        return cls(load, options)

    def count_rows(self, *names: str) -> list[int]:
        """Return the row counts of the named tables. Uncached counts are computed in a single query."""
        uncached = [name for name in names if name not in self._sizes]
        if uncached:
            tagged_dfs = [
                getattr(self, name).select(F.lit(i).alias("place"))
                for i, name in enumerate(uncached)
            ]
            count_exprs = [
                F.count_if(F.col("place") == i) for i in range(len(uncached))
            ]
            self._sizes.update(
                zip(
                    uncached,
                    reduce(DataFrame.union, tagged_dfs).agg(*count_exprs).first(),
                    strict=True,
                )
            )
        return [self._sizes[name] for name in names]

    @property
    def cycle_count(self) -> int:
        return self.count_rows("cycles")[0]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else getattr(self, name),
            self.options,
        )

    def between(self, start_date: date, end_date: date) -> Tables:
        """Return a copy with `cycles` and `lot_summary` filtered to an inclusive date range."""
        return self._filtered(build_date_filters(start_date, end_date))

    def on_days(self, days: Iterable[date]) -> Tables:
        """Filter like `between`, but exclude the gaps between `days` unless there are too many to list."""
        filters = [
            build_date_filters(*map(date.fromordinal, bounds))
            for bounds in covering_ranges(day.toordinal() for day in days)
        ]
        return self._filtered(
            {
                name: any_of(f[name] for f in filters)
                for name in ("cycles", "lot_summary")
            }
        )

    def of_enterprises(self, ent_ids: Collection[int]) -> Tables:
        """Return a copy filtered at scan time to a small set of enterprises."""
        id_filter = F.col("ent_id").isin(list(ent_ids))
        code = self.options.matched_code(F.col("ent_code"))
        codes = [
            row[0]
            for row in self.enterprises.where(id_filter).select(code).dropna().collect()
        ]
        filters_by_table = dict.fromkeys(
            ("enterprises", "lot_summary", "work_times"), id_filter
        )
        return self._filtered({"cycles": code.isin(codes), **filters_by_table})

    def for_reports(self, reports: DataFrame) -> Tables:
        """Return a copy filtered to the dates in `reports`, and to its enterprises if they fit in an IN list."""
        date_filtered = self.on_days(
            map(date.fromisoformat, distinct_texts(reports, "report_date"))
        )
        ent_ids = distinct_texts(reports, "ent_id", MAX_IN_LIST_KEYS)
        return (
            date_filtered
            if ent_ids is None
            else date_filtered.of_enterprises([int(ent_id) for ent_id in ent_ids])
        )

    def narrowed(self, ent_id: int | None, report_date: date | None) -> Tables:
        """Filter the tables by enterprise and report date, skipping either filter if its argument is None."""
        date_filtered = (
            self if report_date is None else self.between(report_date, report_date)
        )
        return (
            date_filtered if ent_id is None else date_filtered.of_enterprises([ent_id])
        )

    def _filtered(self, filters: dict[str, Column]) -> Tables:
        def load(name: str) -> DataFrame:
            return (
                getattr(self, name).where(filters[name])
                if name in filters
                else getattr(self, name)
            )

        return Tables(load, self.options)
