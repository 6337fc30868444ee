"""Normalisation of raw log lines into the clean-line table.

Raw lines (client, file, line number, message and the file's date) become typed, correctly dated,
tokenised rows:

1. the time of day and the text are split off and form an uncorrected timestamp;
2. within each file, in line order, a step back in time is a midnight rollover, and the running
   count of rollovers is added in days to the timestamp and the date;
3. the text is split into thirteen positional tokens.

Step 2 is a running scan per file. A file can be very large (a cloned machine image may write most
of a client's lines), so each file is cut into chunks of ``chunk_lines`` line numbers. Every chunk
is scanned on its own; a per-chunk summary (first and last valid time, rollovers inside the chunk)
is carried across the chunks of the file, then joined back. The only row-level shuffle is by
(client, file, chunk), which also removes repeated copies of re-delivered files; the chunk
summary reads the same exchange and needs only the key, line number and time of each row. Times are
parsed once, ahead of that shuffle, and compared as plain numbers of seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import clock_seconds, line_text, line_time, raw_timestamp, token_columns
from slotlog.schemas import CLEAN_COLUMNS, TOKENS
from slotlog.sources.lines import each_once

FILE_KEY = ["client_id", "log_file_name"]
# Default chunk of a file scanned by one task: about 100 MB of typical log text.
DEFAULT_CHUNK_LINES = 1_000_000


def parse_time_and_text(raw: DataFrame) -> DataFrame:
    """Add ``log_time`` and ``raw_timestamp`` and replace ``message`` by the trimmed text."""
    return raw.withColumns(
        {
            "log_time": line_time("message"),
            "message": line_text("message"),
        }
    ).withColumn("raw_timestamp", raw_timestamp("log_date", "log_time"))


def _chunked(raw: DataFrame, chunk_lines: int, file_key: list[str]) -> DataFrame:
    """Raw rows with a chunk index and time, hash-partitioned by (file key, chunk); copies still present."""
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    stamp = raw_timestamp("log_date", line_time("message"))
    return raw.withColumns({"_chunk": chunk, "raw_timestamp": stamp}).repartition(*file_key, "_chunk")


def _clocked(rows: DataFrame, log_time: str | Column) -> DataFrame:
    """Add ``_clock``: the uncorrected time in seconds, null where there is no valid time."""
    return rows.withColumn("_clock", F.when(F.col("raw_timestamp").isNotNull(), clock_seconds("log_date", log_time)))


def _scan_chunks(parsed: DataFrame, file_key: list[str]) -> DataFrame:
    """Within each chunk, in line order: the last earlier valid time and the running step count."""
    in_chunk = Window.partitionBy(*file_key, "_chunk").orderBy("line_no")
    earlier = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parsed.withColumn(
        "_prev_in", F.last("_clock", ignorenulls=True).over(earlier)
    ).withColumn(
        "_step_in", F.when(F.col("_clock") < F.col("_prev_in"), 1).otherwise(0)
    ).withColumn("_roll_in", F.sum("_step_in").over(so_far))


def chunk_carries(chunked: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """Per (file, chunk): what the chunk inherits from the earlier chunks of its file.

    ``_carried`` is the last valid time before the chunk, ``_offset`` the rollovers before it,
    ``_boundary`` whether the chunk's first valid time steps back from ``_carried``, and
    ``_first_line`` the line of that first valid time. Only the key, line number and time of each
    row are used, and copies of a line need not be removed first: a copy repeats the same time,
    which is never a backward step.
    """
    slim = _clocked(chunked, line_time("message")).select(*file_key, "_chunk", "line_no", "_clock")
    valid_line = F.when(F.col("_clock").isNotNull(), F.col("line_no"))
    # The file's key is also taken as a value. A join by the grouping columns has Spark look for keys without nulls ahead
    # of the shuffle, which is then another one than that of the rows and reads and parses all lines again.
    values = {f"_of_{name}": name for name in file_key}
    chunks = _scan_chunks(slim, file_key).groupBy(*file_key, "_chunk").agg(
        F.min(valid_line).alias("_first_line"),
        F.min_by("_clock", valid_line).alias("_first"),
        F.max_by("_clock", valid_line).alias("_last"),
        F.sum("_step_in").alias("_steps"),
        *[F.max(name).alias(value) for value, name in values.items()],
    ).drop(*file_key).withColumnsRenamed(values)
    earlier_chunks = (
        Window.partitionBy(*file_key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.withColumn(
        "_carried", F.last("_last", ignorenulls=True).over(earlier_chunks)
    ).withColumn(
        "_boundary", F.when(F.col("_first") < F.col("_carried"), 1).otherwise(0)
    )
    return chunks.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_steps") + F.col("_boundary")).over(earlier_chunks), F.lit(0)),
    ).select(*file_key, "_chunk", "_first_line", "_carried", "_boundary", "_offset")


def recover_dates(
    parsed: DataFrame, carries: DataFrame, file_key: list[str] = FILE_KEY
) -> DataFrame:
    """Add ``lagged_time_diff`` and ``is_date_rollover``; roll ``log_timestamp`` and ``log_date``.

    ``parsed`` holds each line once with ``_chunk``, ``log_time`` and ``raw_timestamp``; ``carries`` comes from
    :func:`chunk_carries`. Per file in line order, ``lagged_time_diff`` is the raw time minus the
    last earlier non-null raw time, in seconds. A negative difference, even one second, is a
    rollover; ``is_date_rollover`` counts them up to and including the row. Silences of 24 hours or
    more cannot be detected.
    """
    raw_ts = F.col("raw_timestamp")
    joined = _scan_chunks(_clocked(parsed, "log_time"), file_key).join(carries, [*file_key, "_chunk"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_carried"))
    boundary_seen = F.when(F.col("line_no") >= F.col("_first_line"), F.col("_boundary")).otherwise(0)
    rollovers = (
        F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_roll_in") + boundary_seen
    ).cast("int")
    later = F.timestamp_add("DAY", F.col("is_date_rollover"), raw_ts)
    return (
        joined.withColumn("lagged_time_diff", F.col("_clock") - prev)
        .withColumn("is_date_rollover", rollovers)
        .withColumn("log_timestamp", F.when(F.col("is_date_rollover") == 0, raw_ts).otherwise(later))
        .withColumn("log_date", F.date_add("log_date", F.col("is_date_rollover")))
        .drop(
            "_prev_in", "_step_in", "_roll_in", "_first_line", "_carried", "_boundary", "_offset",
            "_chunk", "_clock",
        )
    )


def _dated(raw: DataFrame, chunk_lines: int, file_key: list[str]) -> DataFrame:
    chunked = _chunked(raw, chunk_lines, file_key)
    unique = chunked.dropDuplicates([*file_key, "_chunk", "line_no"])
    parsed = unique.withColumns({"log_time": line_time("message"), "message": line_text("message")})
    return recover_dates(parsed, chunk_carries(chunked, file_key), file_key)


def tokenise(df: DataFrame) -> DataFrame:
    """Add ``t1``..``t13``: the text split at every ':', missing tokens null, tokens untrimmed."""
    return df.select("*", *token_columns("message"))


def clean_lines(
    raw: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    extra_key: tuple[str, ...] = (),
) -> DataFrame:
    """The clean-line table from raw rows ``(client_id, log_file_name, line_no, message, log_date)``.

    ``raw`` holds kept lines (no empty lines or banners); copies of a line, as from a file
    delivered twice, count once. Rows keep their own line numbers. ``extra_key`` names further
    columns that identify a file (such as the capture time of a live log); they are kept.
    """
    file_key = [*FILE_KEY, *extra_key]
    return tokenise(_dated(raw, chunk_lines, file_key)).select(*CLEAN_COLUMNS, *extra_key)


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Kept raw rows with time of day, trimmed text and uncorrected timestamp, each line once."""
    return parse_time_and_text(each_once(raw))


def rollover_columns(raw: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per kept line: the rollover count and the corrected date and timestamp."""
    return _dated(raw, chunk_lines, FILE_KEY).select(
        "client_id",
        "log_file_name",
        "line_no",
        "lagged_time_diff",
        "is_date_rollover",
        "log_date",
        "log_timestamp",
    )


def token_table(raw: DataFrame) -> DataFrame:
    """Per kept line: the thirteen positional tokens of its trimmed text."""
    parsed = parsed_lines(raw)
    return parsed.select("client_id", "log_file_name", "line_no", *token_columns("message"))


__all__ = [
    "DEFAULT_CHUNK_LINES",
    "TOKENS",
    "clean_lines",
    "parse_time_and_text",
    "parsed_lines",
    "recover_dates",
    "rollover_columns",
    "token_table",
    "tokenise",
]
