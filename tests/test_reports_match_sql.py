"""Every exact report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from slotlog.plans import report_sql as S
from slotlog.plans import reports as R
from slotlog.sources.live import latest_live_capture
from slotlog.sources.tables import LogTables
from slotlog.streaming.live import clean_captures, stalled_slots
from tests.compare import diff_rows

REPORT_SQL = {
    "archive_clean_load": S.ARCHIVE_CLEAN_LINES,
    "line_scan": S.KEPT_ARCHIVE_LINES,
    "manifest_scan": S.MANIFEST_LINES,
    "directory_scan": S.DATED_TXT_LINES,
    "line_numbering": S.CLIENT_ROW_INDEX,
    "timestamp_parse": S.PARSED_TIMES,
    "midnight_rollover": S.ROLLOVER_DATES,
    "tokenise_lines": S.LINE_TOKENS,
    "client_reload": S.NEWEST_CLIENT_CLEAN_LINES,
    "work_unit_lines": S.WORK_UNIT_LINES,
    "diagnostic_lines": S.DIAGNOSTIC_LINES,
    "credit_events": S.CREDIT_EVENTS,
    "transfer_events": S.TRANSFER_EVENTS,
    "connection_events": S.CONNECTION_EVENTS,
    "progress_steps": S.PROGRESS_STEPS,
    "run_segmentation": S.RUN_SEGMENTS,
    "step_durations": S.STEP_DURATIONS,
    "processing_time_report": S.PROCESSING_HOURS,
    "run_summary": S.RUN_TOTALS,
    "daily_uptime": S.DAILY_UPTIME,
    "total_uptime": S.TOTAL_UPTIME,
    "utilisation_report": S.UTILISATION,
    "idle_share": S.IDLE_SHARE,
    "daily_idle_time": S.DAILY_IDLE_TIME,
    "daily_idle_grid": S.DAILY_IDLE_GRID,
    "daily_idle_totals": S.DAILY_IDLE_TOTALS,
    "active_clients_daily": S.ACTIVE_CLIENTS_DAILY,
    "slot_daily_summary": S.SLOT_DAILY_SUMMARY,
    "daily_credit_report": S.DAILY_CREDITS,
    "credit_summary_report": S.CREDIT_SUMMARY,
    "credit_summary_all_slots": S.CREDIT_SUMMARY_POOLED,
    "credit_date_range": S.CREDIT_DATE_RANGE,
    "daily_credit_trend": S.DAILY_CREDIT_SLOPE,
    "fleet_credit_leaderboard": S.CREDIT_LEADERBOARD,
    "credits_per_processing_hour": S.CREDITS_PER_HOUR,
    "daily_network_usage": S.DAILY_NETWORK_USAGE,
    "network_usage_report": S.CUMULATIVE_USAGE_BY_SLOT,
    "cumulative_usage_overall": S.CUMULATIVE_USAGE_OVERALL,
    "upload_by_server": S.UPLOADS_BY_SERVER,
    "top_servers": S.TOP_SERVERS,
    "gpu_devices": S.GPU_DEVICES,
    "gpu_slot_bindings": S.GPU_SLOT_BINDINGS,
    "slot_cpus": S.SLOT_CPUS,
    "slot_hardware": S.SLOT_HARDWARE,
    "gpu_inventory": S.GPU_INVENTORY,
    "hardware_changes": S.HARDWARE_CHANGES,
    "latest_runs_report": S.LATEST_CREDITED_RUNS,
    "diagnostics_daily_counts": S.DIAGNOSTICS_DAILY,
    "duplicate_deliveries": S.REPEATED_DELIVERIES,
    "late_deliveries": S.LATE_DELIVERIES,
    "manifest_reconciliation": S.MANIFEST_GAPS,
    "file_quality_audit": S.FILE_QUALITY,
    "overlapping_files": S.OVERLAPPING_FILE_PAIRS,
    "live_log_load": S.LIVE_CLEAN_LINES,
    "live_archive_union": S.LIVE_AND_ARCHIVE_LINES,
    "slot_status_report": S.SLOT_STATUS_LIVE_AND_ARCHIVE,
    "connection_enrichment": S.CONNECTIONS_WITH_PROVIDER,
    "server_provider_report": S.PROVIDER_COUNTS,
    "file_clock_offsets": S.FILE_CLOCK_OFFSETS,
    "long_step_gaps": S.LONG_STEP_GAPS,
    "progress_resets": S.PROGRESS_RESETS,
    "core_throughput": S.STEPS_PER_HOUR_BY_CORE,
    "completion_forecast": S.REMAINING_HOURS,
    "server_speed_report": S.SERVER_SPEEDS,
    "client_daily_report": S.CLIENT_DAYS,
    "machine_report": S.MACHINE_TOTALS,
    "abandoned_runs": S.ABANDONED_RUNS,
    "project_yield_report": S.PROJECT_TOTALS,
    "processor_yield_report": S.PROCESSOR_TOTALS,
    "utc_line_times": S.UTC_LINE_TIMES,
    "hourly_uptime": S.HOURS_LOGGED,
    "error_patterns": S.DIAGNOSTIC_PATTERNS,
    "job_ledger": S.JOBS,
    "slot_hardware_history": S.PROCESSOR_PERIODS,
    "weekly_idle_report": S.SLOT_WEEKS,
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql_on_dirty_tables(spark, odd_folder, name):
    df = getattr(R, name)(spark, odd_folder)
    assert diff_rows(df, odd_folder, REPORT_SQL[name]) is None


@pytest.mark.parametrize(
    "name", ["archive_clean_load", "daily_credit_report", "slot_status_report", "step_durations", "file_clock_offsets",
     "core_throughput", "completion_forecast", "server_speed_report", "client_daily_report", "machine_report",
     "abandoned_runs", "project_yield_report", "processor_yield_report", "utc_line_times", "hourly_uptime", "error_patterns",
     "job_ledger", "slot_hardware_history", "weekly_idle_report"]
)
def test_report_matches_sql_on_sample_tables(spark, small_folder, name):
    df = getattr(R, name)(spark, small_folder)
    assert diff_rows(df, small_folder, REPORT_SQL[name]) is None


def test_stalled_slots_match_sql(spark, odd_folder, small_folder):
    for folder in (odd_folder, small_folder):
        captures = latest_live_capture(LogTables(spark, folder).live_lines)
        assert diff_rows(stalled_slots(clean_captures(captures)), folder, S.STALLED_SLOTS) is None
