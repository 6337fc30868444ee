"""Structured Streaming jobs: incremental archive loading with running totals, and live slot status."""
from slotlog.streaming.live import LiveTracker, read_live_report, start_live_report

__all__ = [
    "LiveTracker",
    "read_live_report",
    "start_live_report",
]
