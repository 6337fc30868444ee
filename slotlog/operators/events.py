"""Event tables selected from clean lines: work-unit lines, diagnostics, credits, transfers,
connections and progress steps.

These are filters and projections only; they add no shuffle to the clean-line plan. All text
matches are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.functions import digits_as_double, first_ipv4, size_in_mib, slot_from_token

LINE_KEY = ["client_id", "log_file_name", "line_no"]
# Diagnostic levels written as the first token of a line.
DIAGNOSTIC_LEVELS = ["WARNING", "ERROR"]
# Text marks of the line kinds.
CREDIT_MARK = "Final"
DOWNLOAD_MARK = "Downloading"
UPLOAD_MARK = "Uploading"
CONNECT_MARK = "Connecting"
PROGRESS_MARK = "Completed"
CORE_PREFIX = "0x"
RUN_START_MARK = "Started FahCore on PID"


def work_unit_lines(clean: DataFrame) -> DataFrame:
    """Clean lines of a work unit on a slot: t2 holds ``FS`` and a digit; t1 is the work unit.

    Diagnostic lines do not match, as their tokens are shifted by the level.
    """
    return clean.filter(F.col("t2").rlike(r"FS\d")).select(
        *LINE_KEY,
        "log_date",
        "log_time",
        "log_timestamp",
        F.col("t1").alias("work_unit"),
        slot_from_token("t2").alias("folding_slot"),
        "t3",
        "t4",
        "t5",
        "message",
    )


def _is_diagnostic() -> Column:
    return F.col("t1").isin(DIAGNOSTIC_LEVELS)


def _is_step() -> Column:
    return F.col("t3").startswith(CORE_PREFIX) & F.col("t4").contains(PROGRESS_MARK)


def steps_and_diagnostics(clean: DataFrame) -> DataFrame:
    """The clean lines, and their columns, that :func:`progress_steps` and :func:`diagnostic_lines` read."""
    return clean.where(_is_diagnostic() | _is_step()).select(
        *LINE_KEY, "log_date", "log_time", "log_timestamp", "message", "t1", "t2", "t3", "t4"
    )


def diagnostic_lines(clean: DataFrame) -> DataFrame:
    """Warning and error lines, with level, work unit and slot taken by position.

    The slot keeps its ``FS`` prefix, and a line without a work unit puts its text in
    ``work_unit``; ``message`` keeps the whole text.
    """
    return clean.filter(_is_diagnostic()).select(
        *LINE_KEY,
        "log_date",
        "log_timestamp",
        F.col("t1").alias("debug_level"),
        F.col("t2").alias("work_unit"),
        F.col("t3").alias("folding_slot"),
        "message",
    )


def credit_events(work_units: DataFrame) -> DataFrame:
    """Credit award lines: t3 contains ``Final``; the credit is its first digit run."""
    return work_units.filter(F.col("t3").contains(CREDIT_MARK)).select(
        *LINE_KEY,
        "work_unit",
        "folding_slot",
        digits_as_double("t3").alias("credits_attributed"),
        "log_time",
        "log_date",
        "log_timestamp",
    )


def transfer_events(work_units: DataFrame, keep_text: bool = False) -> DataFrame:
    """Download and upload lines with direction and size in MiB, in one pass over the lines.

    A line that names both directions gives a row for each, with the same size.
    """
    t3 = F.col("t3")
    marks = {"download": DOWNLOAD_MARK, "upload": UPLOAD_MARK}
    directions = F.array_compact(F.array(*[F.when(t3.contains(mark), F.lit(name)) for name, mark in marks.items()]))
    lines = work_units.filter(t3.contains(DOWNLOAD_MARK) | t3.contains(UPLOAD_MARK))
    cols = [
        *LINE_KEY,
        "folding_slot",
        "work_unit",
        "log_date",
        "log_time",
        "log_timestamp",
        "network_direction",
        size_in_mib(t3).alias("usage_mib"),
    ]
    if keep_text:
        cols.append("t3")
    return lines.select("*", F.explode(directions).alias("network_direction")).select(*cols)


def connection_events(work_units: DataFrame) -> DataFrame:
    """Server connection lines with the IPv4 address contacted (null for a host name)."""
    return work_units.filter(F.col("t3").contains(CONNECT_MARK)).select(
        *LINE_KEY,
        "log_date",
        "log_time",
        "log_timestamp",
        "folding_slot",
        "work_unit",
        first_ipv4("t3").alias("ip_address"),
    )


def progress_steps(clean: DataFrame) -> DataFrame:
    """Progress lines of a running core: t3 starts with ``0x`` and t4 contains ``Completed``."""
    return clean.filter(_is_step()).select(
        *LINE_KEY,
        "log_date",
        "log_time",
        "log_timestamp",
        slot_from_token("t2").alias("folding_slot"),
        F.col("t1").alias("work_unit"),
        F.col("t3").alias("core"),
        F.col("t4").alias("progress_message"),
    )
