"""Test helpers for building small input tables and comparing results."""

import base64
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlebook.operators.skew import HOT_GROUP_ROWS_SETTING
from spindlebook.sources.schemas import SCHEMAS
from spindlebook.sql_statements import build_sql_statement

SMALL_HOT_GROUPS = {HOT_GROUP_ROWS_SETTING: "32"}


class Interrupted(Exception):
    """Raised by tests to simulate a crash."""


def parse_ts(text):
    """Parse 'YYYY-MM-DD HH:MM:SS' or a time of day. The date defaults to Tuesday 2024-03-05."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-05 {text}")


def cycle(seq, start="08:00:00", **values):
    """Build a one-minute cycle record for machine 1 of shop 'acme', with optional column overrides."""
    start_ts = parse_ts(start) if isinstance(start, str) else start
    return {
        "seq": seq,
        "ent_code": "acme",
        "mkey": 1,
        "machine_name": "M1",
        "lot": 7,
        "program": "P1",
        "plan_count": 100,
        "part_count": seq,
        "start_ts": start_ts,
        "end_ts": start_ts and start_ts + timedelta(minutes=1),
        "period_ms": 60_000,
        "active_ms": 50_000,
        "idle_ms": 10_000,
        **values,
    }


def make_setting(group, key, text=None, number=None, name=None):
    return {
        "grp_cd": group,
        "cd": key,
        "cd_name": name,
        "value_str": text,
        "value_num": number,
    }


def encoded(payload):
    """Base64-encode a payload, first serializing it to JSON unless it is bytes or a string."""
    text = payload if isinstance(payload, (str, bytes)) else json.dumps(payload)
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def make_message(request_id, payload, published_at="2024-03-05 21:00:00"):
    return {
        "request_id": request_id,
        "published_at": parse_ts(published_at),
        "data": encoded(payload),
    }


def arrow_table(name, rows):
    """Build an Arrow input table from dicts or from tuples in column order. Missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the directory. Defaults to one shop with machines 1 to 9."""
    defaults = {
        "enterprises": [(1, "acme", "Acme")],
        "machines": [(mkey, str(mkey)) for mkey in range(1, 10)],
    }
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, {**defaults, **tables}.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def frame(spark, schema_ddl, rows):
    """Create a DataFrame from tuples, using Arrow so that evaluating it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def physical_plan(df):
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain()
    return output.getvalue()


def run_reference_sql(name, data_dir):
    """Run the library's SQL statement `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_statement(name)).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float noise."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"\n{actual.column_names}\n{got}\n{wanted}"


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _schema_signature(table):
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    """Sort nulls first and NaN last. Doubles are rounded so that floating-point noise does not reorder rows."""
    if isinstance(value, float):
        return (2, None) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (int(value is not None), value)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
