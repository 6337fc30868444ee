"""The shared building blocks of every report, built once per report from one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from slotlog.operators import events, hardware, machines, normalize, runs, status, uptime
from slotlog.plans.stored import store_once
from slotlog.schemas import CLEAN, CLEAN_COLUMNS
from slotlog.sources import lines, live
from slotlog.sources.tables import LogTables
from slotlog.sources.text import read_text_logs


# Column layout of a stored clean table: the partition column comes last.
STORED_CLEAN = T.StructType(
    [f for f in CLEAN.fields if f.name != "client_id"] + [T.StructField("client_id", T.StringType())]
)


class FleetLogs:
    """Clean lines and event tables of one collection of client logs.

    Every attribute is a lazy DataFrame; nothing runs until a report is collected or written.
    Reports that need several event tables share the same clean-line plan, so Spark reuses its
    scan and shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunk_lines: int = normalize.DEFAULT_CHUNK_LINES,
        step_limit: int = runs.DEFAULT_STEP_LIMIT,
        clean_table: str | None = None,
        store_clean: bool = False,
        store_steps: bool = False,
        with_live: bool = False,
        by_machine: bool = False,
    ):
        """``clean_table`` names a clean table written by the archive load (partitioned by
        client); when given, reports start from it instead of cleaning the raw lines again.
        ``store_clean`` computes the clean lines once and reads them back (see
        :func:`slotlog.plans.stored.store_once`), for reports that use them in several branches.
        ``store_steps`` does the same with the progress steps alone, for reports that need nothing else.
        ``with_live`` adds each client's newest live capture to the archived lines of every report;
        ``by_machine`` treats each machine of a client as a client of its own (see
        :func:`slotlog.operators.machines.by_machine`).
        """
        self.spark = spark
        self.tables = LogTables(spark, folder)
        self.chunk_lines = chunk_lines
        self.step_limit = step_limit
        self.clean_table = clean_table
        self.store_clean = store_clean
        self.store_steps = store_steps
        self.with_live = with_live
        self.by_machine = by_machine

    # Archived lines -------------------------------------------------------------------------
    @cached_property
    def listed_raw(self) -> DataFrame:
        """Kept lines of manifest-listed files, dated by name (copies not yet removed)."""
        return lines.listed_lines(self.tables.log_lines, self.tables.log_files)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean lines that the reports read."""
        clean = self.live_and_archive if self.with_live else self.archived
        return machines.by_machine(clean, self.tables.file_machines) if self.by_machine else clean

    @cached_property
    def archived(self) -> DataFrame:
        """The clean-line table of all archived, manifest-listed files."""
        if self.clean_table is not None:
            return read_clean_table(self.spark, self.clean_table)
        clean = normalize.clean_lines(self.listed_raw, self.chunk_lines)
        return store_once(clean, "clean") if self.store_clean else clean

    @cached_property
    def work_units(self) -> DataFrame:
        return events.work_unit_lines(self.clean)

    @cached_property
    def diagnostics(self) -> DataFrame:
        return events.diagnostic_lines(self.clean)

    @cached_property
    def credits(self) -> DataFrame:
        return events.credit_events(self.work_units)

    @cached_property
    def transfers(self) -> DataFrame:
        return events.transfer_events(self.work_units)

    @cached_property
    def connections(self) -> DataFrame:
        return events.connection_events(self.work_units)

    @cached_property
    def steps(self) -> DataFrame:
        steps = events.progress_steps(self.clean)
        return store_once(steps, "steps") if self.store_steps else steps

    @cached_property
    def segmented(self) -> DataFrame:
        return runs.segment_runs(self.steps, self.step_limit)

    @cached_property
    def processing(self) -> DataFrame:
        table = runs.processing_time(self.segmented)
        return store_once(table, "processing") if self.store_clean else table

    @cached_property
    def uptime(self) -> DataFrame:
        table = uptime.daily_uptime(self.clean)
        return store_once(table, "uptime") if self.store_clean else table

    @cached_property
    def idle(self) -> DataFrame:
        return uptime.daily_idle_time(self.processing, self.uptime)

    # Live lines ------------------------------------------------------------------------------
    @cached_property
    def live_clean(self) -> DataFrame:
        """Clean lines of each client's newest live capture, named ``log.txt``."""
        capture = live.latest_live_capture(self.tables.live_lines)
        raw = lines.kept(live.live_raw_lines(capture)).drop("captured_at")
        return normalize.clean_lines(raw, self.chunk_lines)

    @cached_property
    def live_and_archive(self) -> DataFrame:
        """Archived clean lines followed by live clean lines; every row of both is kept."""
        if self.store_clean and self.clean_table is None:
            archived = normalize.clean_lines(self.listed_raw, self.chunk_lines)
            return store_once(archived.unionByName(self.live_clean), "clean-with-live")
        return self.archived.unionByName(self.live_clean)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean table (Parquet partitioned by ``client_id``), in clean-line column order."""
    return spark.read.schema(STORED_CLEAN).parquet(path).select(*CLEAN_COLUMNS)


def clean_text_logs(spark: SparkSession, path: str, chunk_lines: int = normalize.DEFAULT_CHUNK_LINES) -> DataFrame:
    """The clean-line table of clients' text log folders: archived files and the current ``log.txt``.

    ``log.txt`` is dated by its first banner, all other files by their names. See
    :func:`slotlog.sources.text.read_text_logs` for the layout of the folders.
    """
    text = read_text_logs(spark, path)
    is_live = text.log_file_name == live.LIVE_FILE_NAME
    captures = text.where(is_live).drop("log_date").withColumnRenamed("modified_at", "captured_at")
    archived = normalize.clean_lines(lines.kept(text.where(~is_live)).drop("modified_at"), chunk_lines)
    current = lines.kept(live.live_raw_lines(captures)).drop("captured_at")
    return archived.unionByName(normalize.clean_lines(current, chunk_lines))


def hardware_of(clean: DataFrame) -> DataFrame:
    """Slot hardware rows from a clean-line table."""
    devices = hardware.gpu_devices(clean)
    bindings = hardware.gpu_slot_bindings(clean, devices)
    cpus = hardware.slot_cpus(events.work_unit_lines(clean))
    return hardware.slot_hardware(cpus, bindings)


def slot_status_of(clean: DataFrame) -> DataFrame:
    """Slot hardware with current progress and run start, from a clean-line table."""
    progress = status.slot_progress(events.work_unit_lines(clean))
    return status.slot_status(hardware_of(clean), progress)
