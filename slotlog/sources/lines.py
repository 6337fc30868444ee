"""Line scans over the archived-lines table: kept lines, manifest-listed lines, name-pattern scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlog.functions import file_date

LINE_KEY = ["client_id", "log_file_name", "line_no"]


def kept(lines: DataFrame) -> DataFrame:
    """Lines that carry content: not the empty string and not a ``*`` banner.

    Lines of only spaces, a tab or a quote are kept; the message stays verbatim.
    """
    msg = F.col("message")
    return lines.filter((msg != "") & ~msg.startswith("*"))


def each_once(lines: DataFrame) -> DataFrame:
    """Each line once, however often its file was delivered.

    Copies are brought together first. Left to itself, Spark would also look for them in each part of the
    input, and hold and sort all lines of that part for it.
    """
    return lines.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def line_scan(log_lines: DataFrame) -> DataFrame:
    """Kept lines of archived files, each line once even when its file was delivered twice."""
    return each_once(kept(log_lines)).select(*LINE_KEY, "message")


def manifest(log_files: DataFrame) -> DataFrame:
    """One row per listed file: the time its first copy was received and the date in its name."""
    return log_files.groupBy("client_id", "log_file_name").agg(
        F.min("received_at").alias("first_received_at")
    ).withColumn("log_date", file_date("log_file_name"))


def listed_lines(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Kept lines of files listed in the manifest, dated by file name; copies not yet removed.

    The file's date is parsed once per file on the manifest side, which is one row per file;
    Spark broadcasts it when its measured size allows and shuffles both sides otherwise.
    """
    return kept(log_lines).join(manifest(log_files), ["client_id", "log_file_name"], "inner")


def manifest_scan(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Kept lines of the files listed in the manifest, dated by file name, each line once."""
    return each_once(listed_lines(log_lines, log_files)).select(*LINE_KEY, "message", "log_date", "first_received_at")


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a file-name glob: ``*`` any run of characters, ``?`` one character."""
    out = ["^"]
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\x{%x}" % ord(ch))
    out.append("$")
    return "".join(out)


def directory_scan(log_lines: DataFrame, pattern: str = "*.txt") -> DataFrame:
    """Kept, dated lines of every archived file whose whole name matches the glob ``pattern``."""
    named = kept(log_lines).filter(F.col("log_file_name").rlike(glob_to_regex(pattern)))
    return each_once(named).select(*LINE_KEY, "message", file_date("log_file_name").alias("log_date"))
