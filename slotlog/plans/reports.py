"""Every report as a function of ``(spark, folder)``: read the log tables under ``folder``, return
the report as a lazy DataFrame.

The folder holds ``log_lines``, ``log_files``, ``live_lines`` and ``ip_responses`` as Parquet.
Reports over archived lines read only manifest-listed files; each line of a file delivered twice
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.operators import (
    activity,
    audit,
    credits,
    enrich,
    events,
    hardware,
    ledger,
    machines,
    network,
    normalize,
    performance,
    runs,
    status,
    uptime,
    utc,
    waiting,
)
from slotlog.operators.scan import running_sum
from slotlog.plans.fleet import FleetLogs, hardware_of, slot_status_of
from slotlog.plans.stored import store_once
from slotlog.sources import lines


def _shared(spark: SparkSession, folder: str, fleet: FleetLogs | None, **options) -> FleetLogs:
    """The fleet for a report that reads the clean lines in several branches: unless one is
    given, the clean lines are computed once and read back by every branch."""
    return fleet or FleetLogs(spark, folder, store_clean=True, **options)


def _steps_only(spark: SparkSession, folder: str, fleet: FleetLogs | None, **options) -> FleetLogs:
    """The given fleet, or one that stores its progress steps and no other lines."""
    return fleet or FleetLogs(spark, folder, store_steps=True, **options)


# Scans ---------------------------------------------------------------------------------------


def line_scan(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Kept lines of archived files: no empty lines, no ``*`` banners, each line once."""
    return lines.line_scan((fleet or FleetLogs(spark, folder)).tables.log_lines)


def manifest_scan(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Kept lines of manifest-listed files, dated by file name, with the file's first receipt."""
    t = (fleet or FleetLogs(spark, folder)).tables
    return lines.manifest_scan(t.log_lines, t.log_files)


def directory_scan(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.txt",
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Kept, dated lines of archived files whose name matches a glob pattern."""
    return lines.directory_scan((fleet or FleetLogs(spark, folder)).tables.log_lines, pattern)


def line_numbering(
    spark: SparkSession,
    folder: str,
    chunk_lines: int = normalize.DEFAULT_CHUNK_LINES,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """A running row index per client over its kept lines, ordered by file name and line number.

    The count runs over (file, line chunk) buckets, so a client with a huge share of the lines is
    numbered by many tasks.
    """
    log_lines = (fleet or FleetLogs(spark, folder)).tables.log_lines
    keys = lines.kept(log_lines).select("client_id", "log_file_name", "line_no").distinct()
    scanned = keys.withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    ).withColumn("_one", F.lit(1).cast("long"))
    numbered = running_sum(
        scanned, ["client_id"], ["log_file_name", "_chunk"], [F.col("line_no")], "_one",
        "log_row_index",
    )
    return numbered.select("client_id", "log_file_name", "line_no", "log_row_index")


# Clean lines ---------------------------------------------------------------------------------


def timestamp_parse(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Time of day, trimmed text and uncorrected timestamp of each kept line of listed files."""
    parsed = normalize.parsed_lines((fleet or FleetLogs(spark, folder)).listed_raw)
    return parsed.select(
        "client_id", "log_file_name", "line_no", "log_date", "log_time", "message", "raw_timestamp"
    )


def midnight_rollover(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """True date and timestamp of each kept line, from backward clock steps within its file."""
    fleet = fleet or FleetLogs(spark, folder)
    return normalize.rollover_columns(fleet.listed_raw, fleet.chunk_lines)


def tokenise_lines(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """The thirteen positional tokens of each kept line's text."""
    return normalize.token_table((fleet or FleetLogs(spark, folder)).listed_raw)


def archive_clean_load(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """The clean-line table of every archived, manifest-listed file."""
    return (fleet or FleetLogs(spark, folder)).clean


def client_reload(
    spark: SparkSession,
    folder: str,
    client: str | None = None,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Clean lines of one client rebuilt from all its archived files.

    Without ``client``, the client whose delivery arrived last in the manifest is rebuilt; it is
    found by a one-row aggregate and applied as a semi-join, so no value passes through the driver.
    """
    fleet = fleet or FleetLogs(spark, folder)
    raw = fleet.listed_raw
    if client is not None:
        raw = raw.filter(F.col("client_id") == client)
    else:
        newest = fleet.tables.log_files.agg(
            F.max_by("client_id", F.struct("received_at", "client_id")).alias("client_id")
        )
        raw = raw.join(F.broadcast(newest), "client_id", "left_semi")
    return normalize.clean_lines(raw, fleet.chunk_lines)


# Events --------------------------------------------------------------------------------------


def work_unit_lines(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Clean lines of a work unit on a slot."""
    return (fleet or FleetLogs(spark, folder)).work_units


def diagnostic_lines(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Warning and error lines with level, work unit and slot."""
    return (fleet or FleetLogs(spark, folder)).diagnostics


def credit_events(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Credit award lines with their credit."""
    return (fleet or FleetLogs(spark, folder)).credits


def transfer_events(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Download and upload lines with direction and MiB."""
    return (fleet or FleetLogs(spark, folder)).transfers


def connection_events(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Server connection lines with the address contacted."""
    return (fleet or FleetLogs(spark, folder)).connections


def progress_steps(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Progress lines of running cores."""
    return (fleet or FleetLogs(spark, folder)).steps


# Runs and processing time --------------------------------------------------------------------


def run_segmentation(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Progress steps split into runs ended by a 100% line."""
    return runs.run_segmentation(_steps_only(spark, folder, fleet).segmented)


def step_durations(
    spark: SparkSession,
    folder: str,
    limit: int = runs.DEFAULT_STEP_LIMIT,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Seconds between consecutive steps of a run; gaps over ``limit`` count 0."""
    return runs.step_durations(_steps_only(spark, folder, fleet, step_limit=limit).segmented)


def processing_time_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Hours of computation per client, slot, work unit, run and date."""
    return _steps_only(spark, folder, fleet).processing


def run_summary(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """One row per run with its first and last step, steps, end and processing hours."""
    return runs.run_summary(_steps_only(spark, folder, fleet).segmented)


def progress_resets(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Steps whose progress dropped below the previous step of the same run."""
    return runs.progress_resets(_steps_only(spark, folder, fleet).segmented)


def long_step_gaps(
    spark: SparkSession,
    folder: str,
    limit: int = runs.DEFAULT_STEP_LIMIT,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Silences over ``limit`` seconds between consecutive steps of a run."""
    return runs.long_step_gaps(_steps_only(spark, folder, fleet).segmented, limit)


def step_time_quantiles_approx(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of step seconds per core."""
    return runs.step_time_quantiles(_steps_only(spark, folder, fleet).segmented)


# Uptime and idle time ------------------------------------------------------------------------


def daily_uptime(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Seconds of logged activity per client and date, zero-filled."""
    return _shared(spark, folder, fleet).uptime


def total_uptime(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Total logged hours per client."""
    return uptime.total_uptime(_shared(spark, folder, fleet).uptime)


def utilisation_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Processing, logged and idle hours per client and slot."""
    fleet = _shared(spark, folder, fleet)
    return uptime.utilisation(fleet.processing, fleet.uptime)


def idle_share(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Idle percentage of logged slot time per client."""
    return uptime.idle_share(utilisation_report(spark, folder, fleet=fleet))


def daily_idle_time(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Processing, logged and idle hours per client, date and slot."""
    return _shared(spark, folder, fleet).idle


def daily_idle_grid(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Dense idle table over each client's slots and dates."""
    fleet = _shared(spark, folder, fleet)
    return uptime.daily_idle_grid(fleet.idle, fleet.uptime)


def daily_idle_totals(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Idle hours and active slots per client and date, with the client's daily mean."""
    return uptime.daily_idle_totals(_shared(spark, folder, fleet).idle)


def active_clients_daily(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Clients and slots with logged work per date across the fleet."""
    return uptime.active_clients_daily((fleet or FleetLogs(spark, folder)).work_units)


def slot_daily_summary(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Credits, processing hours and traffic per client, slot and date."""
    fleet = _shared(spark, folder, fleet)
    return uptime.slot_daily_summary(fleet.credits, fleet.processing, fleet.transfers)


# Credits -------------------------------------------------------------------------------------


def daily_credit_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Credits per client, slot and date over the archived logs."""
    return credits.daily_credits((fleet or FleetLogs(spark, folder)).credits)


def credit_summary_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Credit totals and means per client and slot, with client-wide first date and peak day."""
    return credits.credit_summary(_shared(spark, folder, fleet).credits)


def credit_summary_all_slots(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """The credit summary with every slot of a client pooled as ``all``."""
    return credits.credit_summary(_shared(spark, folder, fleet).credits, all_slots=True)


def credit_date_range(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """First and last credited date per client."""
    return credits.credit_date_range((fleet or FleetLogs(spark, folder)).credits)


def daily_credit_trend(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Least-squares slope of daily credits per client and slot."""
    return credits.daily_credit_trend(daily_credit_report(spark, folder, fleet=fleet))


def fleet_credit_leaderboard(
    spark: SparkSession, folder: str, k: int = 100, fleet: FleetLogs | None = None
) -> DataFrame:
    """Clients with the most credits, top ``k`` ranks with ties."""
    return credits.fleet_credit_leaderboard(_shared(spark, folder, fleet).credits, k)


def credit_quantiles_approx(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Approximate median and 95th percentile of credit per event, per client."""
    return credits.credit_quantiles((fleet or FleetLogs(spark, folder)).credits)


def credits_per_processing_hour(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Credits per hour of computation per client and slot."""
    fleet = _shared(spark, folder, fleet)
    return credits.credits_per_processing_hour(fleet.credits, fleet.processing)


# Network -------------------------------------------------------------------------------------


def daily_network_usage(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """MiB per client, slot, direction and date, zero-filled."""
    return network.daily_network_usage(_shared(spark, folder, fleet).transfers)


def network_usage_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Cumulative traffic per client, slot and direction over gap-filled days."""
    return network.cumulative_usage_by_slot(daily_network_usage(spark, folder, fleet=fleet))


def cumulative_usage_overall(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Client-wide daily traffic with running and grand totals in GiB."""
    return network.cumulative_usage_overall(daily_network_usage(spark, folder, fleet=fleet))


def upload_by_server(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Uploads and uploaded MiB per work server."""
    fleet = fleet or FleetLogs(spark, folder)
    return network.upload_by_server(events.transfer_events(fleet.work_units, keep_text=True))


def top_servers(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """The most contacted server addresses, top ``k`` ranks with ties."""
    return network.top_servers(_shared(spark, folder, fleet).connections, k)


def distinct_servers_approx(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Estimated distinct servers contacted per client and date."""
    return network.distinct_servers_approx((fleet or FleetLogs(spark, folder)).connections)


# Hardware and status -------------------------------------------------------------------------


def gpu_devices(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """GPU devices per client by number and name."""
    return hardware.gpu_devices((fleet or FleetLogs(spark, folder)).clean)


def gpu_slot_bindings(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """GPU slots with their GPU number and name."""
    return hardware.gpu_slot_bindings(_shared(spark, folder, fleet).clean)


def slot_cpus(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """CPU names reported on each slot."""
    return hardware.slot_cpus((fleet or FleetLogs(spark, folder)).work_units)


def slot_hardware(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Each slot's processor name and type."""
    return hardware_of(_shared(spark, folder, fleet).clean)


def gpu_inventory(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Clients and slots per GPU model."""
    return hardware.gpu_inventory(slot_hardware(spark, folder, fleet=fleet))


def hardware_changes(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Slots with more than one hardware description."""
    return hardware.hardware_changes(slot_hardware(spark, folder, fleet=fleet))


def live_log_load(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Clean lines of each client's newest live capture."""
    return (fleet or FleetLogs(spark, folder)).live_clean


def live_archive_union(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Archived and live clean lines together."""
    return (fleet or FleetLogs(spark, folder)).live_and_archive


def slot_status_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Hardware, latest progress and last run start of every slot, from live and archived lines."""
    return slot_status_of(_shared(spark, folder, fleet).live_and_archive)


def latest_runs_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Each slot's most recently credited run."""
    return status.latest_runs((fleet or FleetLogs(spark, folder)).work_units)


# Servers and providers -----------------------------------------------------------------------


def connection_enrichment(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Connection events with the cached lookup of their server."""
    fleet = fleet or FleetLogs(spark, folder)
    return enrich.connection_enrichment(fleet.connections, fleet.tables.ip_responses)


def connection_sample(
    spark: SparkSession,
    folder: str,
    n: int = 20,
    seed: int = 0,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """A repeatable sample of ``n`` connection events."""
    return enrich.connection_sample((fleet or FleetLogs(spark, folder)).connections, n, seed)


def server_provider_report(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Connection events per provider and organisation."""
    return enrich.server_provider_report(connection_enrichment(spark, folder, fleet=fleet))


# Archive checks ------------------------------------------------------------------------------


def duplicate_deliveries(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Files delivered more than once."""
    return audit.duplicate_deliveries((fleet or FleetLogs(spark, folder)).tables.log_files)


def late_deliveries(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Files first received after a newer file of the same client."""
    return audit.late_deliveries((fleet or FleetLogs(spark, folder)).tables.log_files)


def manifest_reconciliation(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Listed files without lines and delivered files not listed."""
    t = (fleet or FleetLogs(spark, folder)).tables
    return audit.manifest_reconciliation(t.log_files, t.log_lines)


def file_quality_audit(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Line counts, untimed lines, rollovers and time range per delivered file."""
    fleet = fleet or FleetLogs(spark, folder)
    return audit.file_quality_audit(fleet.tables.log_lines, fleet.clean)


def overlapping_files(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Files with a time range and overlapping file pairs per client."""
    fleet = _shared(spark, folder, fleet)
    return audit.overlapping_files(file_quality_audit(spark, folder, fleet=fleet))


def file_clock_offsets(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Start time in each listed file's name against its banner's UTC start time."""
    t = (fleet or FleetLogs(spark, folder)).tables
    return audit.file_clock_offsets(t.log_lines, t.log_files)


def diagnostics_daily_counts(
    spark: SparkSession,
    folder: str,
    fleet: FleetLogs | None = None,
) -> DataFrame:
    """Warning and error lines per client, date and level."""
    return audit.diagnostics_daily_counts((fleet or FleetLogs(spark, folder)).diagnostics)


# Machines, projects, servers and days ----------------------------------------------------------


def core_throughput(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Simulation steps done per hour of processing, per core type."""
    return performance.core_throughput((fleet or FleetLogs(spark, folder)).steps)


def completion_forecast(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Hours that each slot's current job still needs, from the newest live logs."""
    live = (fleet or FleetLogs(spark, folder)).live_clean
    return performance.completion_forecast(events.work_unit_lines(live), events.progress_steps(live))


def server_speed_report(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Speed and completion of transfers per work server and direction."""
    f = fleet or FleetLogs(spark, folder)
    return performance.server_speed(f.work_units, f.transfers, f.connections, enrich.parse_responses(f.tables.ip_responses))


def client_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credits, traffic and hours per client and day, from archived and live lines together."""
    f = FleetLogs(spark, folder, with_live=True)
    return performance.client_daily(f.clean, f.credits, f.transfers, f.uptime, f.processing)


def machine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Uptime, processing, idle share and credits of every machine, also under a shared client id."""
    f = FleetLogs(spark, folder, by_machine=True)
    return machines.machine_report(f.clean, f.credits, f.processing, f.uptime)


def abandoned_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs given up after an error, and the hours lost with them, per client and slot."""
    f = FleetLogs(spark, folder, by_machine=True)
    lines = store_once(events.steps_and_diagnostics(f.clean), "steps-and-diagnostics")
    return machines.abandoned_runs(events.progress_steps(lines), events.diagnostic_lines(lines))


def project_yield_report(spark: SparkSession, folder: str) -> DataFrame:
    """Results, credits and median turnaround per science project."""
    f = FleetLogs(spark, folder, by_machine=True)
    return machines.project_yield(f.work_units, f.credits)


def processor_yield_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credits earned per hour of processing for each processor model."""
    f = FleetLogs(spark, folder, by_machine=True)
    return machines.processor_yield(f.clean, f.credits, f.segmented)


# True times ------------------------------------------------------------------------------------


def utc_line_times(spark: SparkSession, folder: str) -> DataFrame:
    """True UTC date and time of every clean line, from the times that cores log at their start."""
    return utc.utc_line_times(FleetLogs(spark, folder).live_and_archive)


def hourly_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds logged per client and hour, with overlapping files counted once, and files side by side."""
    return utc.hourly_uptime(utc_line_times(spark, folder))


def error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring warnings and errors: how many clients each hits, since when, and its worst day."""
    return utc.diagnostic_patterns(FleetLogs(spark, folder).live_and_archive)


# Histories -------------------------------------------------------------------------------------


def job_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job a slot was given: project, core, times, restarts, credits and outcome."""
    f = FleetLogs(spark, folder)
    stretches = store_once(ledger.job_stretches(f.live_and_archive, f.chunk_lines), "job-stretches")
    return ledger.job_ledger(stretches, f.tables.file_machines)


def slot_hardware_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which processor each slot had from when to when, and what it earned in that time."""
    f = FleetLogs(spark, folder, by_machine=True)
    spans = store_once(ledger.slot_files(f.clean), "slot-files")
    return ledger.slot_hardware_history(spans, machines.file_processors(f.clean), f.credits, f.segmented)


def weekly_idle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why slots stand idle: hours per client, slot and week spent computing, moving data or waiting."""
    f = FleetLogs(spark, folder)
    return waiting.weekly_idle(store_once(waiting.slot_marks(f.live_and_archive), "slot-marks"))


def daily_activity(spark: SparkSession, folder: str, fleet: FleetLogs | None = None) -> DataFrame:
    """Mergeable daily sketches of active clients, contacted servers and credits."""
    return activity.daily_activity((fleet or FleetLogs(spark, folder)).work_units)


def rolling_activity_approx(spark: SparkSession, folder: str, days: int = activity.DEFAULT_DAYS) -> DataFrame:
    """Active clients, contacted servers and typical credits over the ``days`` days up to each date."""
    return activity.rolling_activity(store_once(daily_activity(spark, folder), "daily-activity"), days)
