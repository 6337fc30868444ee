"""Column expressions for parsing client log lines.

All of them are built-in Spark expressions (no Python UDFs), so they run inside whole-stage codegen,
and all of them return null instead of raising on dirty text, which matters because Spark 4 runs in
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line is "HH:MM:SS:" followed by colon-separated tokens; the text starts at character 10 and the
# clean table keeps at most characters 10 to 10000 of it.
TEXT_START = 10
TEXT_END = 10000
# Number of positional tokens t1..t13 kept from the text.
TOKEN_COUNT = 13
# Characters removed from both ends of the text: space, tab, carriage return and line feed.
TRIM_CHARS = " \t\r\n"



def epoch() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``, the origin of time buckets.

    Cast from text, so it does not depend on the session or machine time zone.
    """
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name: str | Column) -> Column:
    """Date of an archived log from its file name.

    The first run of digits in the name, its first 8 digits read as yyyyMMdd; null when the run is
    shorter than 8 digits or is not a valid date (``log-manual-7.txt`` has no date).
    """
    digits = F.regexp_substr(_col(name), F.lit(r"\d+"))
    first8 = F.when(F.length(digits) >= 8, F.substring(digits, 1, 8))
    return F.try_to_date(first8, "yyyyMMdd")


def line_time(message: str | Column) -> Column:
    """Time of day as written at the start of a line: characters 1-8."""
    return F.substring(_col(message), 1, 8)


def line_text(message: str | Column) -> Column:
    """Text of a line after its time: characters 10-10000 with surrounding whitespace removed."""
    text = F.substring(_col(message), TEXT_START, TEXT_END - TEXT_START + 1)
    return F.btrim(text, F.lit(TRIM_CHARS))


def raw_timestamp(log_date: str | Column, log_time: str | Column) -> Column:
    """Date plus time of day as ``timestamp_ntz``; null unless the time is a valid HH:MM:SS."""
    t = _col(log_time)
    stamp = F.concat(_col(log_date).cast("string"), F.lit(" "), t).try_cast("timestamp_ntz")
    return F.when(t.rlike(r"^\d\d:\d\d:\d\d$"), stamp)


def clock_seconds(log_date: str | Column, log_time: str | Column) -> Column:
    """Seconds from 1970-01-01 to a date and a time of day that is known to be a valid HH:MM:SS.

    Far cheaper than :func:`seconds_between`, which goes through calendar objects for every row.
    """
    hours, minutes, seconds = (F.substring(_col(log_time), start, 2).try_cast("long") for start in (1, 4, 7))
    return F.unix_date(_col(log_date)) * F.lit(86400).cast("long") + hours * 3600 + minutes * 60 + seconds


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (null for a null time).

    Used to split one key's rows into independent, time-ordered pieces so that no window has to
    hold a whole hot key in one task.
    """
    return F.floor(seconds_between(epoch(), _col(ts)) / F.lit(bucket_seconds)).cast("long")


def token_columns(text: str | Column, prefix: str = "t") -> list[Column]:
    """The text split at every ':' into ``t1``..``t13``: missing tokens null, extra tokens dropped."""
    parts = F.split(_col(text), ":", -1)
    return [F.get(parts, i).alias(f"{prefix}{i + 1}") for i in range(TOKEN_COUNT)]


def slot_from_token(token: str | Column) -> Column:
    """Slot id from a token such as ``FS01``: the token without its first two characters."""
    return F.substring(_col(token), 3, 1 << 20)


def digits_as_double(text: str | Column) -> Column:
    """The first run of digits as a double, so a fraction is dropped; null when there is none."""
    return F.regexp_substr(_col(text), F.lit(r"\d+")).try_cast("double")


def first_ipv4(text: str | Column) -> Column:
    """The first four digit groups joined by literal dots, such as ``192.0.2.10``; else null."""
    return F.regexp_substr(_col(text), F.lit(r"\d+\.\d+\.\d+\.\d+"))


# Transfer sizes: digits, optionally '.' and digits, then directly a letter (any script).
SIZE_PATTERN = r"(\d+(?:\.\d+)?)(\p{L})"
def size_in_mib(text: str | Column) -> Column:
    """Transfer size in MiB from text such as ``Downloading 12.50MiB``; null for bytes or no size.

    KiB divide by 1000 and GiB multiply by 1000 (not 1024); any other unit letter has no size.
    """
    t = _col(text)
    number = F.regexp_extract(t, SIZE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(t, SIZE_PATTERN, 2)
    return (
        F.when(unit == "K", number / 1000.0)
        .when(unit == "M", number)
        .when(unit == "G", number * 1000.0)
    )
