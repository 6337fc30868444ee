"""Plan shape: no Python UDFs or Cartesian products, pruned scans, one shuffle for cleaning."""

import pytest

from slotlog.functions import file_date
from slotlog.operators import normalize
from slotlog.plans import reports as R
from slotlog.sources.lines import kept
from slotlog.sources.tables import read_log_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_credit_report", "slot_status_report", "processing_time_report", "network_usage_report",
     "overlapping_files", "top_servers", "late_deliveries", "line_numbering"],
)
def test_no_python_udf_or_cartesian_product(spark, small_folder, name):
    plan = _plan(getattr(R, name)(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_credit_report_scans_only_needed_columns(spark, small_folder):
    df = R.daily_credit_report(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<client_id:string,log_file_name:string,line_no:bigint,message:string>" in plan
    assert "ReadSchema: struct<client_id:string,log_file_name:string>" in plan


def test_client_filter_reaches_the_scan(spark, small_folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = _plan(R.client_reload(spark, small_folder, client="abc"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    assert all("EqualTo(client_id,abc)" in line for line in scans)


def test_cleaning_reads_and_shuffles_lines_once(spark, small_folder):
    df = R.archive_clean_load(spark, small_folder)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    # The per-chunk summary reuses the row-level exchange instead of scanning the lines again.
    assert final.count("log_lines.parquet") == 1
    assert "ReusedExchange" in final
    assert "hashpartitioning(client_id#" in final and "_chunk" in final


def test_lines_without_a_manifest_are_read_and_shuffled_once_too(spark, small_folder):
    lines = kept(read_log_tables(spark, small_folder).log_lines).withColumn("log_date", file_date("log_file_name"))
    df = normalize.clean_lines(lines)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("log_lines.parquet") == 1 and "ReusedExchange" in final


def test_cleaning_parses_times_once_and_compares_numbers(spark, small_folder):
    plan = _plan(R.archive_clean_load(spark, small_folder))
    # The rows and the summary of chunks both read the time from the shuffle.
    above = [line for line in plan.splitlines() if "Window" in line or "Aggregate" in line or "SortMergeJoin" in line]
    assert above and "timestampdiff" not in plan
    for line in plan.splitlines():
        assert "RLIKE" not in line or "FLOOR" in line, "times are parsed in the step that feeds the shuffle"


def test_utc_times_take_the_time_of_day_as_a_number(spark, small_folder):
    assert "concat(1970-01-01" not in _plan(R.utc_line_times(spark, small_folder))


@pytest.mark.parametrize(
    "name, table",
    [("run_summary", "steps"), ("long_step_gaps", "steps"), ("step_time_quantiles_approx", "steps"),
     ("abandoned_runs", "steps-and-diagnostics")],
)
def test_step_reports_store_no_other_lines(spark, small_folder, name, table):
    files = [file for file in getattr(R, name)(spark, small_folder).inputFiles() if "file_machines" not in file]
    assert files and all(f"/slotlog-{table}-" in file for file in files)


@pytest.mark.parametrize(
    "name", ["directory_scan", "line_scan", "manifest_scan", "timestamp_parse", "tokenise_lines"]
)
def test_copies_of_lines_meet_before_they_are_sorted(spark, small_folder, name):
    plan = _plan(getattr(R, name)(spark, small_folder))
    above, below = plan.split("Exchange hashpartitioning(client_id#", 1)
    assert "Aggregate(key=[client_id#" in above
    # Below the shuffle, a task would sort all lines that it reads, however many.
    assert not [line for line in below.splitlines() if "Aggregate(key=" in line and "line_no#" in line]
