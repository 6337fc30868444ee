"""Scans split into small chunks or time buckets give the same rows as unsplit scans.

The production defaults put a whole small file in one chunk; tiny chunk and bucket sizes here make
every boundary case (first valid time in a chunk, empty chunks, runs across buckets) occur.
"""

import pytest
from pyspark.sql import functions as F

from slotlog.operators import audit, events, runs
from slotlog.plans import report_sql as S
from slotlog.plans import reports as R
from slotlog.plans.fleet import FleetLogs
from tests.compare import diff_rows


@pytest.mark.parametrize("chunk_lines", [1, 3, 7, 64])
def test_clean_lines_with_small_chunks(spark, odd_folder, chunk_lines):
    clean = FleetLogs(spark, odd_folder, chunk_lines=chunk_lines).clean
    assert diff_rows(clean, odd_folder, S.ARCHIVE_CLEAN_LINES) is None


@pytest.mark.parametrize("bucket_seconds", [60, 600, 3600])
def test_runs_with_small_time_buckets(spark, odd_folder, bucket_seconds):
    steps = events.progress_steps(FleetLogs(spark, odd_folder).clean)
    segmented = runs.segment_runs(steps, bucket_seconds=bucket_seconds)
    assert diff_rows(runs.step_durations(segmented), odd_folder, S.STEP_DURATIONS) is None
    assert diff_rows(runs.run_segmentation(segmented), odd_folder, S.RUN_SEGMENTS) is None
    assert diff_rows(runs.progress_resets(segmented), odd_folder, S.PROGRESS_RESETS) is None


def test_line_numbering_with_small_chunks(spark, odd_folder):
    df = R.line_numbering(spark, odd_folder, chunk_lines=5)
    assert diff_rows(df, odd_folder, S.CLIENT_ROW_INDEX) is None


@pytest.mark.parametrize("bucket_seconds", [3600, 86400])
def test_late_deliveries_with_small_buckets(spark, odd_folder, bucket_seconds):
    files = FleetLogs(spark, odd_folder).tables.log_files
    assert diff_rows(audit.late_deliveries(files, bucket_seconds), odd_folder, S.LATE_DELIVERIES) is None


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_overlapping_files_with_small_buckets(spark, odd_folder, bucket_seconds):
    quality = R.file_quality_audit(spark, odd_folder)
    df = audit.overlapping_files(quality, bucket_seconds)
    assert diff_rows(df, odd_folder, S.OVERLAPPING_FILE_PAIRS) is None


def test_overlap_counts_equal_point_ranges_once(spark):
    rows = [
        ("c", "a", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
        ("c", "b", "2024-03-01 10:00:00", "2024-03-01 10:00:00"),
        ("c", "d", "2024-03-01 09:00:00", "2024-03-01 11:00:00"),
        ("c", "e", "2024-03-01 11:00:00", "2024-03-01 12:00:00"),
    ]
    df = spark.createDataFrame(rows, "client_id string, log_file_name string, f string, l string").select(
        "client_id",
        "log_file_name",
        F.col("f").cast("timestamp_ntz").alias("first_timestamp"),
        F.col("l").cast("timestamp_ntz").alias("last_timestamp"),
    )
    out = audit.overlapping_files(df, bucket_seconds=1800).collect()
    # Of the 6 pairs only (a, d) and (b, d) overlap: the two points a and b share one instant,
    # and d and e only touch at 11:00.
    assert [(r.n_files, r.n_overlapping_pairs) for r in out] == [(4, 2)]
