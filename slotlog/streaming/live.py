"""Reports on each client's live log, kept current as captures of its ``log.txt`` stream in.

Every capture holds the live file from its first line up to the capture time, so a client's newest
capture says all that earlier ones did. A capture may arrive in parts, in any order. Its date comes
from its first banner and its days from the lines before, so a part alone cannot be read rightly: the
lines of each client's newest capture are kept, and with every further part the capture is read anew.
Older captures that arrive late, and captures sent again, change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotlog import schemas
from slotlog.operators import normalize, status, utc
from slotlog.plans.fleet import slot_status_of
from slotlog.sources.lines import kept
from slotlog.sources.live import latest_live_capture, live_raw_lines
from slotlog.streaming.versions import BATCH_COLUMN, VersionedTable, read_or_empty, write_batch

# A report over live logs: from clean lines with their ``captured_at``, one capture for each client, to rows with a ``client_id``.
Report = Callable[[DataFrame], DataFrame]


def live_captures_stream(spark: SparkSession, landing: str, **options) -> DataFrame:
    """A stream of live log lines from new Parquet files with the ``live_lines`` columns."""
    reader = spark.readStream
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.schema(schemas.LIVE_LINES).parquet(landing)


def clean_captures(captures: DataFrame, chunk_lines: int = normalize.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Clean lines of live captures, each (client, capture time) cleaned on its own; copies of a line count once."""
    raw = kept(live_raw_lines(captures))
    return normalize.clean_lines(raw, chunk_lines, extra_key=("captured_at",))


def slot_status(clean: DataFrame) -> DataFrame:
    """Hardware, latest progress and last run start of every slot."""
    return slot_status_of(clean.drop("captured_at"))


def stalled_slots(clean: DataFrame) -> DataFrame:
    """Slots whose job still runs, how long they have been silent, and whether they seem to hang."""
    taken = clean.select("client_id", "captured_at").distinct()
    return status.stalled_slots(utc.utc_line_times(clean, keep=status.JOB_COLUMNS), taken)


class LiveTracker:
    """``foreachBatch`` handler that keeps a report on live logs under ``root``.

    ``captures`` has the lines of each client's newest capture, ``clients`` the index to them, and
    ``published`` the rows of the report that each batch changed.
    """

    def __init__(self, root: str, report: Report = slot_status):
        self.root = root.rstrip("/")
        self.report = report

    @property
    def captures(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/captures", f"{self.root}/clients", schemas.LIVE_LINES, ["client_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch_id = batch.sparkSession, int(batch_id)
        sent = batch.select(*schemas.LIVE_LINES.names)
        earlier = self.captures.newest(spark, of=sent, before=batch_id)
        self.captures.write(latest_live_capture(earlier.unionByName(sent)), batch_id)
        clean = clean_captures(self.captures.written(spark, batch_id)).persist()  # reports read it in several branches
        try:
            write_batch(self.report(clean), f"{self.root}/published", batch_id)
        finally:
            clean.unpersist()
        self.captures.publish(sent.select("client_id").distinct(), batch_id)


def read_live_report(spark: SparkSession, root: str, report: Report = slot_status) -> DataFrame:
    """The current rows of a report kept by :class:`LiveTracker`."""
    tracker = LiveTracker(root, report)
    columns = report(clean_captures(spark.createDataFrame([], schemas.LIVE_LINES))).schema
    published = read_or_empty(spark, f"{tracker.root}/published", columns.add(BATCH_COLUMN, "long"))
    current = tracker.captures.versions(spark)
    return published.join(current, ["client_id", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def start_live_report(
    captures: DataFrame, root: str, checkpoint: str, report: Report = slot_status, available_now: bool = True
) -> StreamingQuery:
    """Start keeping a report under ``root`` current from a stream of live capture lines."""
    writer = captures.writeStream.foreachBatch(LiveTracker(root, report)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
