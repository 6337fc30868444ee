"""Behaviour on small hand-written logs: dating, tokens, extraction, gap filling, hardware,
status, latest runs and step limits. All log content here is made up for the tests."""

import datetime as dt

import pytest

from slotlog.operators import events, runs, status, uptime
from slotlog.plans.fleet import slot_status_of
from tests.lines import as_dicts, clean_of

D = dt.date
T = dt.datetime


def test_clock_wrapping_twice_spans_three_dates(spark):
    clean = clean_of(spark, {("c1", "log-20240301-230000.txt"): [
        "23:00:00:WU00:FS00:Connecting to 192.0.2.1:8080",
        "01:00:00:WU00:FS00:Downloading 1.00MiB",
        "23:30:00:WU00:FS00:Connecting to 192.0.2.1:8080",
        "00:30:00:WU00:FS00:Downloading 1.00MiB",
    ]})
    dates = [r["log_date"] for r in as_dicts(clean, ["line_no"])]
    assert dates == [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 2), D(2024, 3, 3)]


@pytest.mark.parametrize("chunk_lines", [1, 2, 1_000_000])
def test_one_second_step_back_and_bad_line_at_midnight(spark, chunk_lines):
    clean = clean_of(spark, {("c1", "log-20240301-230000.txt"): [
        "23:59:59:a",
        "23:59:58:b",
        "garbled",
        "00:00:01:c",
        "   ",
        "'",
        "",
        "****** banner",
    ]}, chunk_lines)
    rows = as_dicts(clean, ["line_no"])
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["is_date_rollover"] for r in rows] == [0, 1, 1, 2, 2, 2]
    assert [r["lagged_time_diff"] for r in rows] == [None, -1, None, -86397, None, None]
    assert rows[3]["log_timestamp"] == T(2024, 3, 3, 0, 0, 1)
    assert rows[2]["log_timestamp"] is None and rows[2]["log_date"] == D(2024, 3, 2)


def test_progress_line_tokens_and_timestamp(spark):
    clean = clean_of(spark, {("c1", "log-20200409-124015.txt"): [
        "12:40:15:WU01:FS00:0xa7:Completed 5000 out of 500000 steps (1%)\r",
    ]})
    row = clean.collect()[0]
    assert (row.t1, row.t2, row.t3, row.t4, row.t5) == (
        "WU01", "FS00", "0xa7", "Completed 5000 out of 500000 steps (1%)", None,
    )
    assert row.log_timestamp == T(2020, 4, 9, 12, 40, 15)
    assert row.message.endswith("(1%)")


def test_more_than_thirteen_tokens_are_dropped_and_empty_tokens_kept(spark):
    text = ":".join(f"x{i}" for i in range(1, 16))
    clean = clean_of(spark, {("c1", "log-20240301-000000.txt"): [f"10:00:00:{text}", "10:00:01:a::b"]})
    rows = as_dicts(clean, ["line_no"])
    assert rows[0]["t13"] == "x13"
    assert (rows[1]["t1"], rows[1]["t2"], rows[1]["t3"], rows[1]["t4"]) == ("a", "", "b", None)


def _transfers(spark, lines):
    clean = clean_of(spark, {("c1", "log-20240301-000000.txt"): lines})
    return events.transfer_events(events.work_unit_lines(clean))


def test_units_convert_to_mib(spark):
    sizes = ["1.0MiB", "1KiB", "1.00GiB", "27KiB", "512B", "3MiB"]
    lines = [f"10:00:0{i}:WU00:FS00:Downloading {s}" for i, s in enumerate(sizes)]
    lines.append("10:00:09:WU00:FS00:Uploading 12.50MiB to 192.0.2.10")
    rows = as_dicts(_transfers(spark, lines), ["line_no"])
    assert [r["usage_mib"] for r in rows] == [1.0, 0.001, 1000.0, 0.027, None, 3.0, 12.5]
    assert [r["network_direction"] for r in rows][-2:] == ["download", "upload"]


def test_credit_fraction_dropped_and_host_name_kept(spark):
    clean = clean_of(spark, {("c1", "log-20240301-000000.txt"): [
        "10:00:00:WU00:FS00:Final credit estimate, 1500.75 points",
        "10:00:01:WU00:FS00:Final credit estimate, points",
        "10:00:02:WU00:FS00:Connecting to assign.example.org:8080",
        "10:00:03:WARNING:Example warning without a work unit",
    ]})
    units = events.work_unit_lines(clean)
    assert [r.credits_attributed for r in events.credit_events(units).orderBy("line_no").collect()] == [1500.0, None]
    assert [r.ip_address for r in events.connection_events(units).collect()] == [None]
    diag = events.diagnostic_lines(clean).collect()
    assert [(d.debug_level, d.work_unit, d.folding_slot) for d in diag] == [
        ("WARNING", "Example warning without a work unit", None)
    ]


HEADER = [
    "10:00:00:   GPU 0: Bus:3 Slot:0 Func:0 ACME:7 Example GPU 900",
    "10:00:00:   GPU 10: Bus:4 Slot:0 Func:0 ACME:7 Example GPU 950",
    "10:00:00:Enabled folding slot 00: READY cpu:4",
    "10:00:00:Enabled folding slot 01: READY gpu:0:Example GPU 900",
    "10:00:00:Enabled folding slot 02: READY gpu:10:Example GPU 950",
]


def _status_lines(progress_01):
    lines = HEADER[:4] + [
        "10:00:01:WU00:FS00:Started FahCore on PID 11",
        "10:00:02:WU00:FS00:0xa7:     CPU: Example CPU",
        "10:00:03:WU01:FS01:Started FahCore on PID 12",
        "10:00:04:WU01:FS01:0x22:     CPU: Example CPU",
        "10:10:00:WU00:FS00:0xa7:Completed 50 out of 100 steps (50%)",
        "10:20:00:WU00:FS00:0xa7:Completed 100 out of 100 steps (100%)",
    ]
    return lines + progress_01


def test_finished_and_truncated_slots(spark):
    done = clean_of(spark, {("c1", "log-20240301-100000.txt"): _status_lines(
        ["10:30:00:WU01:FS01:0x22:Completed 100 out of 100 steps (100%)"])})
    assert [r["slot_progress"] for r in as_dicts(slot_status_of(done), ["folding_slot"])] == [100.0, 100.0]
    cut = clean_of(spark, {("c1", "log-20240301-100000.txt"): _status_lines([])[:-1]})
    rows = as_dicts(slot_status_of(cut), ["folding_slot"])
    assert [r["slot_progress"] for r in rows] == [50.0, None]
    assert rows[0]["progress_timestamp"] - rows[0]["work_start"] == dt.timedelta(minutes=9, seconds=59)


def test_latest_runs_keep_positive_durations_and_ties(spark):
    clean = clean_of(spark, {("c1", "log-20240301-100000.txt"): [
        "10:00:00:WU00:FS00:Started FahCore on PID 1",
        "10:30:00:WU01:FS00:Started FahCore on PID 2",
        "11:00:00:WU00:FS00:Final credit estimate, 100.00 points",
        "11:00:00:WU01:FS00:Final credit estimate, 200.00 points",
        "11:30:00:WU02:FS00:Started FahCore on PID 3",
        "11:30:00:WU02:FS00:Final credit estimate, 300.00 points",
        "11:40:00:WU00:FS01:Started FahCore on PID 4",
    ]})
    latest = status.latest_runs(events.work_unit_lines(clean))
    assert latest.columns == [
        "client_id", "folding_slot", "work_unit", "work_start", "work_end",
        "latest_work_duration", "latest_credits_attributed",
    ]
    got = [(r["work_unit"], r["latest_work_duration"], r["latest_credits_attributed"]) for r in as_dicts(latest, ["work_unit"])]
    # WU00 and WU01 tie on their end; WU02 has zero duration; FS01 has no credit.
    assert got == [("WU00", 1.0, 100.0), ("WU01", 0.5, 200.0)]


def test_restarted_label_has_negative_duration_and_is_dropped(spark):
    clean = clean_of(spark, {("c1", "log-20240301-100000.txt"): [
        "10:00:00:WU00:FS00:Started FahCore on PID 1",
        "11:00:00:WU00:FS00:Final credit estimate, 100.00 points",
        "12:00:00:WU00:FS00:Started FahCore on PID 2",
    ]})
    assert status.latest_runs(events.work_unit_lines(clean)).count() == 0


def test_step_limit_boundary_and_runs(spark):
    lines = [
        "10:00:00:WU00:FS00:0xa7:Completed 1 out of 100 steps (1%)",
        "10:16:40:WU00:FS00:0xa7:Completed 2 out of 100 steps (2%)",
        "10:33:21:WU00:FS00:0xa7:Completed 3 out of 100 steps (3%)",
        "10:33:21:WU00:FS00:0xa7:Completed 100 out of 100 steps (100%)",
        "10:33:30:WU00:FS00:0xa7:Completed 100 out of 100 steps (100%)",
        "10:34:00:WU00:FS00:0xa7:Completed 5 out of 100 steps (5%)",
    ]
    clean = clean_of(spark, {("c1", "log-20240301-100000.txt"): lines})
    seg = runs.segment_runs(events.progress_steps(clean), bucket_seconds=600)
    rows = as_dicts(seg, ["line_no"])
    assert [r["step_time_diff"] for r in rows] == [None, 1000, 0, 0, None, None]
    assert [r["work_id"] for r in rows] == ["00-WU00-0"] * 4 + ["00-WU00-1", "00-WU00-2"]


def test_missing_dates_in_uptime_are_zero(spark):
    clean = clean_of(spark, {
        ("c1", "log-20200409-124015.txt"): ["12:40:15:a", "13:40:15:b"],
        ("c1", "log-20200526-124016.txt"): ["12:40:16:a", "12:40:20:b"],
    })
    daily = uptime.daily_uptime(clean)
    rows = as_dicts(daily, ["log_date"])
    assert len(rows) == 48
    assert rows[0]["total_log_duration"] == 3600 and rows[-1]["total_log_duration"] == 4
    assert sum(r["total_log_duration"] for r in rows[1:-1]) == 0


def test_top_k_keeps_ties(spark):
    from slotlog.operators.ranking import top_k_with_ties

    df = spark.createDataFrame([(k, v) for k, v in zip("abcdef", [5, 5, 4, 4, 4, 1])], "k string, v long")
    got = {(r.k, r.rank) for r in top_k_with_ties(df, "v", 3).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 3), ("d", 3), ("e", 3)}


def test_silence_over_a_day_and_equal_times_are_not_rollovers(spark):
    # 10:00 on day one, then (after a 30-hour silence) 16:00 on day three: only a forward step
    # of six hours is visible, so no day is added; equal times are not steps either.
    clean = clean_of(spark, {("c1", "log-20240301-100000.txt"): [
        "10:00:00:a", "16:00:00:b", "16:00:00:c",
    ]})
    rows = as_dicts(clean, ["line_no"])
    assert [r["is_date_rollover"] for r in rows] == [0, 0, 0]
    assert [r["lagged_time_diff"] for r in rows] == [None, 21600, 0]
    assert {r["log_date"] for r in rows} == {D(2024, 3, 1)}
