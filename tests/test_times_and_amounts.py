"""True UTC times, hours logged, and amounts on unusual lines. All log lines are made up for the tests."""

import pytest

from slotlog.operators import events
from tests.lines import clean_of

FILE = ("c1", "log-20240301-100000.txt")


def test_a_line_that_moves_data_both_ways_counts_for_each(spark):
    clean = clean_of(spark, {FILE: ["10:00:00:WU00:FS00:Downloading and Uploading 2.50MiB", "10:00:01:WU00:FS00:Uploading 3KiB"]})
    rows = events.transfer_events(events.work_unit_lines(clean)).collect()
    assert sorted((r.line_no, r.network_direction, r.usage_mib) for r in rows) == [(1, "download", 2.5), (1, "upload", 2.5), (2, "upload", 0.003)]
