"""Input table schemas. Timestamps are in factory local time, except `published_at`, which is in UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaError` unless `actual` has every `expected` column with the same type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


# One row per machining cycle (one part). `seq` is unique and increases in arrival order, not start time order.
CYCLES_SCHEMA = columns(
    seq=BIGINT,
    ent_code=TEXT,
    mkey=BIGINT,
    machine_name=TEXT,
    lot=BIGINT,
    program=TEXT,
    plan_count=BIGINT,
    part_count=BIGINT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    period_ms=BIGINT,
    active_ms=BIGINT,
    idle_ms=BIGINT,
)

# Daily metrics per machine and lot, computed by an upstream system.
LOT_SUMMARY_SCHEMA = columns(
    report_date=DATE,
    ent_id=BIGINT,
    mkey=BIGINT,
    lot=BIGINT,
    ent_name=TEXT,
    machine_no=TEXT,
    machine_name=TEXT,
    program=TEXT,
    parts_made=BIGINT,
    work_start=TIMESTAMP,
    work_end=TIMESTAMP,
    break_s=BIGINT,
    net_work_s=BIGINT,
    net_load_s=BIGINT,
    net_active_s=BIGINT,
    down_vs_work_s=BIGINT,
    down_vs_load_s=BIGINT,
    util_vs_work=DOUBLE,
    util_vs_load=DOUBLE,
    avg_machining_s=DOUBLE,
    avg_active_s=DOUBLE,
    avg_setup_s=DOUBLE,
    avg_wait_s=DOUBLE,
    actual_cycle_s=DOUBLE,
)

# `ent_id` is unique, but several enterprises may share an `ent_code`, the join key to cycles.
ENTERPRISES_SCHEMA = columns(ent_id=BIGINT, ent_code=TEXT, ent_name=TEXT)
MACHINES_SCHEMA = columns(mkey=BIGINT, machine_no=TEXT)
# Daily recurring intervals in seconds since midnight, followed by the two `kind` values in use.
WORK_TIMES_SCHEMA = columns(ent_id=BIGINT, kind=TEXT, start_sod=INT, end_sod=INT)
BREAK = "BRK"
SHIFT = "WRK"
# Settings by group and key.
REF_CODES_SCHEMA = columns(
    grp_cd=TEXT, cd=TEXT, cd_name=TEXT, value_str=TEXT, value_num=DOUBLE
)
# One row per message delivery. A redelivery is an exact duplicate row.
MESSAGES_SCHEMA = columns(request_id=BIGINT, published_at=TIMESTAMP, data=TEXT)

SCHEMAS = {
    "cycles": CYCLES_SCHEMA,
    "lot_summary": LOT_SUMMARY_SCHEMA,
    "enterprises": ENTERPRISES_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "work_times": WORK_TIMES_SCHEMA,
    "ref_codes": REF_CODES_SCHEMA,
    "report_requests": MESSAGES_SCHEMA,
    "dispatch_requests": MESSAGES_SCHEMA,
}
