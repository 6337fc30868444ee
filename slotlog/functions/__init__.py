"""Column expressions shared by the operators: dating, time parsing, tokens and value extraction."""

from slotlog.functions.parsing import (
    clock_seconds,
    epoch,
    TOKEN_COUNT,
    digits_as_double,
    file_date,
    first_ipv4,
    line_text,
    line_time,
    raw_timestamp,
    seconds_between,
    size_in_mib,
    slot_from_token,
    time_bucket,
    token_columns,
)

__all__ = [
    "clock_seconds",
    "epoch",
    "TOKEN_COUNT",
    "digits_as_double",
    "file_date",
    "first_ipv4",
    "line_text",
    "line_time",
    "raw_timestamp",
    "seconds_between",
    "size_in_mib",
    "slot_from_token",
    "time_bucket",
    "token_columns",
]
