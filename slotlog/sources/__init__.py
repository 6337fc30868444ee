"""Readers for the log tables and the line scans built on them."""

from slotlog.sources.lines import (
    directory_scan,
    glob_to_regex,
    line_scan,
    manifest_scan,
)
from slotlog.sources.live import latest_live_capture, live_raw_lines
from slotlog.sources.tables import LogTables, read_log_tables

__all__ = [
    "LogTables",
    "directory_scan",
    "glob_to_regex",
    "latest_live_capture",
    "line_scan",
    "live_raw_lines",
    "manifest_scan",
    "read_log_tables",
]
