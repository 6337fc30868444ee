"""Declared schemas of the input tables and the clean-line table, and input validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("log_file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

LOG_FILES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("log_file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("byte_count", T.LongType()),
    ]
)

LIVE_LINES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

IP_RESPONSES = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("response_json", T.StringType()),
    ]
)

FILE_MACHINES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("log_file_name", T.StringType()),
        T.StructField("machine_id", T.StringType()),
    ]
)

TOKENS = [f"t{i}" for i in range(1, 14)]

# Column order of the clean-line table.
CLEAN_COLUMNS = [
    "client_id",
    "log_file_name",
    "line_no",
    "message",
    "log_date",
    "log_time",
    "log_timestamp",
    "lagged_time_diff",
    "is_date_rollover",
    *TOKENS,
]

CLEAN = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("log_file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("log_time", T.StringType()),
        T.StructField("log_timestamp", T.TimestampNTZType()),
        T.StructField("lagged_time_diff", T.LongType()),
        T.StructField("is_date_rollover", T.IntegerType()),
        *[T.StructField(t, T.StringType()) for t in TOKENS],
    ]
)


class SchemaError(ValueError):
    """An input table lacks a column or has one of the wrong type."""


def validate(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with its type; return only those columns.

    Extra columns are dropped so that later joins and unions see exactly the declared layout.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())
