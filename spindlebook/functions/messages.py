"""Encode and decode message payloads, each a single UTF-8 JSON object encoded as base64."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"
# Captures the text from the previous match to the next unquoted number, then the number if it is a complete JSON value.
JSON_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Prefix for numbers that are temporarily quoted during parsing. It is random so that senders cannot spoof it.
NUMBER_SENTINEL = uuid.uuid4().hex
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def wrap(text: Column) -> Column:
    """Encode a string as base64 without line breaks."""
    return F.translate(F.base64(text.cast("binary")), "\r\n", "")


def unwrap(data: Column) -> Column:
    """Decode padded base64 to a string, returning null if the base64 or the UTF-8 is invalid."""
    is_base64 = data.rlike(BASE64_PATTERN) & (F.length(data) % 4 == 0)
    return F.when(is_base64, F.try_validate_utf8(F.unbase64(data).cast("string")))


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level JSON `fields` into a struct of strings, returning null unless `text` is exactly one object.

    Non-string values are returned as JSON text, and numbers keep their original formatting. For duplicate keys,
    the last value is used.
    """
    # Quote numbers first; otherwise Spark parses them as doubles, turning 1.50 into 1.5 and 1e2 into 100.0.
    quoted = F.regexp_replace(text, JSON_NUMBER_PATTERN, f'$1"{NUMBER_SENTINEL}$2"')
    # Spark's JSON functions ignore trailing content after the first value. To reject it, require the
    # text to parse both as an object member and as the only element of an array.
    wrapped_json = F.concat(F.lit('{"value":'), quoted, F.lit("}"))
    is_single_value = F.json_array_length(F.concat(F.lit("["), quoted, F.lit("]"))) == 1
    fields_ddl = ", ".join(f"{field}: string" for field in fields)
    parsed = F.from_json(
        wrapped_json, f"value struct<{fields_ddl}>, error string", STRICT_JSON_OPTIONS
    )

    def extract_fields(parse_result: Column) -> Column:
        value = parse_result["value"]
        sentinel_pattern = f'"?{NUMBER_SENTINEL}([^"]*)"?'
        field_cols = [
            F.regexp_replace(value[field], sentinel_pattern, "$1").alias(field)
            for field in fields
        ]
        return F.when(
            parse_result["error"].isNull() & value.isNotNull(), F.struct(*field_cols)
        )

    # Transforming a one-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return F.when(is_single_value, F.transform(F.array(parsed), extract_fields)[0])
