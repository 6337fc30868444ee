"""Jobs, processors, idle weeks and rolling activity. All log lines are made up for the tests."""

import math

import pytest

from slotlog.operators import activity, waiting
from slotlog.operators.events import credit_events, progress_steps, work_unit_lines
from slotlog.operators.runs import segment_runs
from slotlog.plans import reports
from slotlog.plans.report_sql import CREDIT_EVENTS, CONNECTION_EVENTS, WORK_UNIT_LINES
from tests.compare import duckdb_result
from tests.lines import clean_of

MACHINES = "client_id string, log_file_name string, machine_id string"


def test_idle_time_is_split_by_what_the_slot_did(spark):
    lines = [
        "10:00:00:WU00:FS00:Connecting",
        "10:10:00:WU00:FS00:Downloading 1MiB",
        "10:20:00:WU00:FS00:Download complete",
        "10:30:00:WU00:FS00:Started FahCore on PID 1",
        "10:40:00:WU01:FS00:Downloading 1MiB",
        "11:00:00:WU00:FS00:FahCore returned: FINISHED_UNIT",
        "11:30:00:WU02:FS01:Connecting",
    ]
    clean = clean_of(spark, {("c1", "log-20240303-1.txt"): lines})
    rows = {r.folding_slot: r for r in waiting.weekly_idle(waiting.slot_marks(clean)).collect()}
    minutes = lambda r: [round(60 * h) for h in (r.log_hours, r.running_hours, r.transfer_hours, r.waiting_hours)]
    # The second download runs on to the end of the file, but counts only once the core is done.
    assert minutes(rows["00"]) == [90, 30, 40, 20] and minutes(rows["01"]) == [90, 0, 0, 90]
    assert str(rows["00"].week_start) == "2024-02-26"


@pytest.mark.parametrize("days", [1, 30])
def test_rolling_activity_is_close_to_exact_figures(spark, small_folder, days):
    lines, servers, credits = (duckdb_result(small_folder, sql) for sql in (WORK_UNIT_LINES, CONNECTION_EVENTS, CREDIT_EVENTS))
    rows = reports.rolling_activity_approx(spark, small_folder, days).orderBy("log_date").collect()
    dates = lines.log_date.dropna()
    assert len(rows) == (dates.max() - dates.min()).days + 1
    for row in rows:
        def window(table):
            age = (row.log_date - table.log_date.dt.date).map(lambda d: d.days if d == d else -1)
            return table[(age >= 0) & (age < days)]

        for got, values in ((row.n_clients, window(lines).client_id), (row.n_servers, window(servers).ip_address)):
            want = values.nunique()
            assert abs(got - want) <= max(1, 0.05 * want) and (want or not got)
        given = window(credits).credits_attributed.dropna()
        for q, value in ((0.5, row.credit_p50), (0.95, row.credit_p95)):
            if given.empty:
                assert value is None
            else:
                assert (given == value).any() and (given <= value).sum() >= math.floor((q - 0.01) * len(given))
                assert (given < value).sum() <= math.ceil((q + 0.01) * len(given))
