"""Tests for column expressions on boundary, out-of-range and malformed values."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindlebook.functions import addresses, clock, durations, messages, numbers
from tests.support import parse_ts, encoded

CASES = {
    durations.whole_seconds: {
        499: 0,
        500: 1,
        1499: 1,
        2500: 3,
        -499: 0,
        -2500: -3,
        2**63 - 1: 9_223_372_036_854_776,
    },
    durations.shown_seconds: {
        3_020_398_499: 3_020_398,
        3_020_399_500: 3_020_399,
        -(2**63): -3_020_399,
    },
    durations.clock_text: {
        0: "00:00:00",
        61: "00:01:01",
        -61: "-00:01:01",
        90_000: "25:00:00",
        3_020_399: "838:59:59",
    },
    durations.korean_text: {
        0: "",
        59: "59초",
        3600: "1시간",
        3601: "1시간 1초",
        90_061: "25시간 1분 1초",
        -1: "59분 59초",
        -7200: "",
    },
    numbers.leading_number: {
        "10": 10,
        "07": 7,
        " 7": 7,
        "\t7": 0,
        "12A": 12,
        "3호기": 3,
        "A1": 0,
        "": 0,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        ".5": 1,
        "7.": 7,
        "+4": 4,
        "4e1": 40,
        "4e": 4,
        "0e999": 0,
        "1e-999999999": 0,
        "1e999": None,
        "9999999999": 9_999_999_999,
        "9999999999.5": None,
    },
    numbers.leading_id: {
        "007": 7,
        " 7-old": 7,
        "2.9": 2,
        "test": 0,
        "-3": 0,
        "٣": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    clock.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "0000-00-00": None,
        "2024-3-5": None,
        "2024-03-05\n": None,
        "2024-03-05T10": None,
    },
    clock.has_report_day: {
        parse_ts("00:00:00"): True,
        parse_ts("23:59:59"): True,
        parse_ts("23:59:59.000001"): False,
    },
    clock.factory_day: {
        parse_ts("14:59:59.999"): date(2024, 3, 5),
        parse_ts("15:00:00"): date(2024, 3, 6),
    },
    clock.second_of_day: {
        parse_ts("2024-03-10 02:30:00.9"): 9000,
        parse_ts("1969-12-31 23:59:59.5"): 86_399,
    },
    clock.millisecond_text: {
        parse_ts("17:04:09"): "2024-03-05 17:04:09.000",
        parse_ts("17:04:09.07"): "2024-03-05 17:04:09.070",
        parse_ts("2024-03-10 02:30:59.999999"): "2024-03-10 02:30:59.999",
    },
    clock.week_start: {
        date(2024, 3, 4): date(2024, 3, 4),
        date(2024, 3, 10): date(2024, 3, 4),
    },
    addresses.split_addresses: {
        "a, b": ["a", "b"],
        "a,b": ["a,b"],
        "": [""],
        "a,  b, ": ["a", " b", ""],
    },
    addresses.mailbox: {" Ab@X.example ": "ab@x.example", "Ä\t": "Ä\t"},
    addresses.is_well_formed: {
        "a.b+c@x.example": True,
        "a@b": True,
        "@b": False,
        "a@b@c": False,
        "a@b\n": False,
    },
    messages.wrap: {"{}": "e30=", "긴" * 100: encoded("긴" * 100)},
    # The malformed payloads are synthetic test data.
    messages.unwrap: {
        "e30=": "{}",
        **dict.fromkeys(["e30", "e3\n0=", "e30=e30=", "e===", encoded(b"\xff")]),
    },
}


def evaluate(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": values}), _infer_schema(values[0]))
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def _infer_schema(value):
    spark_types = {
        "int": "bigint",
        "str": "string",
        "date": "date",
        "datetime": "timestamp_ntz",
    }
    return f"value {spark_types[type(value).__name__]}"


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values_and_propagates_null(spark, function):
    expected = {**CASES[function], None: None}
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected)), strict=True))
        == expected
    )


def test_clock_second_round_trip_truncates_to_whole_seconds(spark):
    timestamps = [parse_ts("2024-03-10 02:30:00.75"), parse_ts("1969-12-31 23:59:59.5")]
    restored = evaluate(
        spark, lambda ts: clock.from_clock_second(clock.to_clock_second(ts)), timestamps
    )
    assert restored == [ts.replace(microsecond=0) for ts in timestamps]


def test_parse_json_object_returns_fields_as_strings(spark):
    expected = {
        '{"a": "x"}': "x",
        ' {"a":""}\n': "",
        '{"a": 7}': "7",
        '{"a": 12345678.5}': "12345678.5",
        '{"a": "1.5E7"}': "1.5E7",
        '{"a": true}': "true",
        '{"a": -0.0E+2 }': "-0.0E+2",
        '{"b": "\\"1,\\\\", "a": [1.50,{"2,": 1e2},"3"]}': '[1.50,{"2,":1e2},"3"]',
        '{"b": "' + "x\\n" * 50_000 + '", "a": ' + "9" * 1200 + "}": "9" * 1200,
        '{"a": [1, {"b": 2}]}': '[1,{"b":2}]',
        '{"a": 1, "a": 2}': "2",
        '{"a": 1, "a": null}': None,
        '{"A": 1, "b": {"a": 2}, "error": "x", "value": 3}': None,
        '{"\\u0061": "\\uac00"}': "가",
        "{}": None,
    }
    parsed = evaluate(
        spark, lambda text: messages.parse_json_object(text, ["a"]), list(expected)
    )
    assert parsed == [{"a": value} for value in expected.values()]


def test_parse_json_object_rejects_malformed_and_non_object_input(spark):
    # All of these invalid inputs are synthetic test data.
    non_objects = ["", "null", "7", '"x"', "[]", '[{"a": 1}]']
    non_standard = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"b": NaN}',
        '{"b": 01}',
        '{"b": "\t"}',
        '{"b": "\\x"}',
        "﻿{}",
    ]
    truncated_or_trailing = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}}',
        '{"a": 1}]',
        "{}, {}",
        '{}, "x": {}',
    ]
    invalid_numbers = [
        "{1: 2}",
        '{"a": 1.}',
        '{"a": +1}',
        '{"a": -}',
        '{"a": 1e}',
        '{"a": 1 2}',
    ]
    inputs = non_objects + non_standard + truncated_or_trailing + invalid_numbers
    assert evaluate(
        spark, lambda text: messages.parse_json_object(text, ["a"]), inputs
    ) == [None] * len(inputs)
