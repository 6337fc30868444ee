"""Line scans: name patterns, manifest dating and live capture selection."""

import fnmatch

import pytest
from pyspark.sql import functions as F

from slotlog.sources import lines, live
from slotlog.sources.tables import LogTables


@pytest.mark.parametrize("pattern", ["*.txt", "log-2024030?-*", "*(1).txt", "log-manual-*.txt", "*.TXT", "*"])
def test_directory_scan_matches_whole_name_globs(spark, odd_folder, pattern):
    t = LogTables(spark, odd_folder)
    got = {r.log_file_name for r in lines.directory_scan(t.log_lines, pattern).select("log_file_name").distinct().collect()}
    names = {r.log_file_name for r in t.log_lines.select("log_file_name").distinct().collect()}
    kept_names = {
        r.log_file_name for r in lines.kept(t.log_lines).select("log_file_name").distinct().collect()
    }
    assert got == {n for n in names & kept_names if fnmatch.fnmatchcase(n, pattern)}


def test_file_dates_from_names(spark):
    df = spark.createDataFrame(
        [("log-20240305-100000.txt",), ("log-manual-7.txt",), ("log-20240230-000000.txt",),
         ("log-20240305123456.txt",), ("log-20240305-100000 (1).txt",), ("notes",)],
        "log_file_name string",
    )
    got = [r.d for r in df.select(lines.file_date("log_file_name").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == [
        "2024-03-05", None, None, "2024-03-05", "2024-03-05", None
    ]


def test_latest_capture_only_and_banner_date(spark):
    # Made-up captures of one client's live log; the later one extends the earlier one.
    rows = [
        ("c1", "2024-05-01 00:00:00", 1, "*** Log Started 2024-04-30T22:00:00Z ***"),
        ("c1", "2024-05-01 00:00:00", 2, "22:00:00:WU00:FS00:Started FahCore on PID 1"),
        ("c1", "2024-05-01 01:00:00", 1, "*** Log Started 2024-04-30T22:00:00Z ***"),
        ("c1", "2024-05-01 01:00:00", 2, "22:00:00:WU00:FS00:Started FahCore on PID 1"),
        ("c1", "2024-05-01 01:00:00", 2, "22:00:00:WU00:FS00:Started FahCore on PID 1"),
        ("c1", "2024-05-01 01:00:00", 3, "00:30:00:WU00:FS00:Downloading 1MiB"),
    ]
    df = spark.createDataFrame(rows, "client_id string, c string, line_no bigint, message string").select(
        "client_id", F.col("c").cast("timestamp_ntz").alias("captured_at"), "line_no", "message"
    )
    latest = live.latest_live_capture(df)
    assert sorted(r.line_no for r in latest.collect()) == [1, 2, 3]
    raw = live.live_raw_lines(latest).collect()
    assert {str(r.log_date) for r in raw} == {"2024-04-30"} and {r.log_file_name for r in raw} == {"log.txt"}


def test_live_capture_without_banner_has_no_date(spark):
    from slotlog.operators import normalize

    # Made-up capture that starts after its banner was lost.
    rows = [
        ("c2", "2024-05-01 00:00:00", 1, "22:00:00:WU00:FS00:Started FahCore on PID 1"),
        ("c2", "2024-05-01 00:00:00", 2, "22:10:00:WU00:FS00:Downloading 1MiB"),
    ]
    df = spark.createDataFrame(rows, "client_id string, c string, line_no bigint, message string").select(
        "client_id", F.col("c").cast("timestamp_ntz").alias("captured_at"), "line_no", "message"
    )
    raw = lines.kept(live.live_raw_lines(live.latest_live_capture(df))).drop("captured_at")
    clean = normalize.clean_lines(raw).collect()
    assert len(clean) == 2
    assert all(r.log_date is None and r.log_timestamp is None for r in clean)
    assert [r.log_time for r in sorted(clean, key=lambda r: r.line_no)] == ["22:00:00", "22:10:00"]
