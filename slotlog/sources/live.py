"""Live log captures: the current ``log.txt`` of each client, dated by its Log Started banner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIVE_FILE_NAME = "log.txt"
# A banner line such as "*** Log Started 2024-03-05T10:00:00Z ***" dates the live file.
BANNER_MARK = " Log Started"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"


def latest_live_capture(live_lines: DataFrame) -> DataFrame:
    """Rows of each client's newest capture only, each line once.

    The newest capture time per client is a grouped maximum (partially aggregated before the
    shuffle), joined back on (client, capture time), so a client with many captures is not held in
    one task.
    """
    newest = live_lines.groupBy("client_id").agg(F.max("captured_at").alias("captured_at"))
    return live_lines.join(newest, ["client_id", "captured_at"], "left_semi").dropDuplicates(
        ["client_id", "captured_at", "line_no"]
    )


def capture_dates(capture: DataFrame) -> DataFrame:
    """Per (client, capture): the first ISO date of the lowest-numbered line with a banner mark."""
    banners = capture.filter(F.col("message").contains(BANNER_MARK))
    first = banners.groupBy("client_id", "captured_at").agg(
        F.min_by(F.regexp_substr("message", F.lit(ISO_DATE)), F.col("line_no")).alias("_d")
    )
    return first.select(
        "client_id", "captured_at", F.try_to_date("_d", "yyyy-MM-dd").alias("log_date")
    )


def live_raw_lines(captures: DataFrame) -> DataFrame:
    """Raw lines of live captures named ``log.txt`` and dated from their banner.

    Works on any set of captures; each (client, capture time) is dated on its own. The banner is
    searched before banners are dropped, so a client banner dates the file even before any core
    has started.
    """
    dates = capture_dates(captures)
    return captures.join(dates, ["client_id", "captured_at"], "left").select(
        "client_id",
        "captured_at",
        F.lit(LIVE_FILE_NAME).alias("log_file_name"),
        "line_no",
        "message",
        "log_date",
    )
