"""Runs of a work unit and the time spent on each step.

Work-unit labels are reused, so a run is a stretch of progress steps of one (client, slot, work
unit) ended by a ``100%)`` line, across files, in event order (timestamp, file, line; rows without a
timestamp last). The run number counts earlier end flags, so the 100% row belongs to the run it
closes.

A cloned client may put a large share of all steps under one (slot, work unit) label, so the scan
is split into time buckets: each bucket is scanned on its own, and a per-bucket summary (end
flags, last step's time and flag, from plain aggregates) is carried across buckets and joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import seconds_between, time_bucket
from slotlog.operators.status import progress_percent
from slotlog.operators.scan import bucket_or_last

RUN_KEY = ["client_id", "folding_slot", "work_unit"]
# A progress message containing this text ends a run.
END_MARK = "100%)"
# Steps further apart than this many seconds count as a silence of 0 seconds.
DEFAULT_STEP_LIMIT = 1000
# Width of the time buckets the per-label scan is split into.
DEFAULT_BUCKET_SECONDS = 3600


def _event_order():
    return [F.col("log_timestamp").asc_nulls_last(), F.col("log_file_name"), F.col("line_no")]


def segment_runs(
    steps: DataFrame,
    limit: int = DEFAULT_STEP_LIMIT,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add run and step columns to progress steps.

    Adds ``end_flag``, ``run_number``, ``work_id`` (slot-work unit-run, such as ``00-WU01-0``),
    ``previous_step_timestamp`` (the previous step of the same run) and ``step_time_diff`` (whole
    seconds since it; a gap over ``limit`` counts 0).
    """
    flag = F.col("progress_message").contains(END_MARK)
    steps_flagged = (
        steps.withColumn("end_flag", flag.cast("boolean"))
        .withColumn("_flag", F.when(flag, 1).otherwise(0))
        .withColumn("_bucket", bucket_or_last(time_bucket("log_timestamp", bucket_seconds)))
        .withColumn("_pct", progress_percent(F.col("progress_message")))
    )
    df = steps_flagged

    in_bucket = Window.partitionBy(*RUN_KEY, "_bucket").orderBy(*_event_order())
    earlier = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    df = (
        df.withColumn("_flags_before", F.coalesce(F.sum("_flag").over(earlier), F.lit(0)))
        .withColumn("_prev_ts_in", F.lag("log_timestamp").over(in_bucket))
        .withColumn("_prev_pct_in", F.lag("_pct").over(in_bucket))
        .withColumn("_prev_flags_in", F.lag("_flags_before").over(in_bucket))
        .withColumn("_first_in", F.row_number().over(in_bucket) == 1)
    )

    # Per-bucket summary from plain aggregates over the rows (no second window pass): end flags
    # in the bucket, and the time and flag of its last row in event order. Within a bucket all
    # timestamps are either set or null, so (timestamp, file, line) orders it.
    last_key = F.struct("log_timestamp", "log_file_name", "line_no")
    buckets = steps_flagged.groupBy(*RUN_KEY, "_bucket").agg(
        F.sum("_flag").alias("_flags"),
        F.max_by("log_timestamp", last_key).alias("_last_ts"),
        F.max_by("_flag", last_key).alias("_last_flag"),
        F.max_by("_pct", last_key).alias("_last_pct"),
    )
    earlier_buckets = Window.partitionBy(*RUN_KEY).orderBy("_bucket")
    buckets = (
        buckets.withColumn(
            "_offset",
            F.coalesce(
                F.sum("_flags").over(
                    earlier_buckets.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .withColumn("_carry_ts", F.lag("_last_ts").over(earlier_buckets))
        .withColumn("_carry_pct", F.lag("_last_pct").over(earlier_buckets))
        .withColumn(
            "_carry_run",
            F.lag(F.col("_offset") + F.col("_flags") - F.col("_last_flag")).over(earlier_buckets),
        )
        .select(*RUN_KEY, "_bucket", "_offset", "_carry_ts", "_carry_run", "_carry_pct")
    )

    df = df.join(buckets, [*RUN_KEY, "_bucket"], "left")
    run = F.col("_offset") + F.col("_flags_before")
    prev_run = F.when(
        F.col("_first_in"), F.col("_carry_run")
    ).otherwise(F.col("_offset") + F.col("_prev_flags_in"))
    prev_ts = F.when(F.col("_first_in"), F.col("_carry_ts")).otherwise(F.col("_prev_ts_in"))
    prev_pct = F.when(F.col("_first_in"), F.col("_carry_pct")).otherwise(F.col("_prev_pct_in"))
    gap = seconds_between("previous_step_timestamp", "log_timestamp")
    return (
        df.withColumn("run_number", run.cast("long"))
        .withColumn(
            "work_id",
            F.concat_ws("-", "folding_slot", "work_unit", F.col("run_number").cast("string")),
        )
        .withColumn("previous_step_timestamp", F.when(prev_run == run, prev_ts))
        .withColumn("progress_percent", F.col("_pct"))
        .withColumn("previous_progress_percent", F.when(prev_run == run, prev_pct))
        .withColumn("step_time_diff", F.when(gap > limit, F.lit(0).cast("long")).otherwise(gap))
        .drop(
            "_flag",
            "_bucket",
            "_flags_before",
            "_prev_ts_in",
            "_prev_flags_in",
            "_first_in",
            "_offset",
            "_carry_ts",
            "_carry_run",
            "_pct",
            "_prev_pct_in",
            "_carry_pct",
        )
    )


def run_segmentation(segmented: DataFrame) -> DataFrame:
    """Progress steps with their end flag and run id."""
    return segmented.select(
        "client_id",
        "log_file_name",
        "line_no",
        "log_date",
        "log_timestamp",
        "folding_slot",
        "work_unit",
        "core",
        "progress_message",
        "end_flag",
        "work_id",
    )


def step_durations(segmented: DataFrame) -> DataFrame:
    """Progress steps with the previous step of the same run and the seconds since it."""
    return segmented.select(
        "client_id",
        "log_file_name",
        "line_no",
        "log_date",
        "log_timestamp",
        "folding_slot",
        "work_unit",
        "work_id",
        "end_flag",
        "previous_step_timestamp",
        "step_time_diff",
    )


def processing_time(segmented: DataFrame) -> DataFrame:
    """Hours of computation per (client, slot, work unit, run, date); a step counts on its own date."""
    return segmented.groupBy("client_id", "folding_slot", "work_unit", "work_id", "log_date").agg(
        (F.coalesce(F.sum("step_time_diff"), F.lit(0)) / 3600.0).alias("total_processing_time")
    )


def run_summary(segmented: DataFrame) -> DataFrame:
    """One row per run: first and last step, step count, whether it ended, processing hours."""
    return segmented.groupBy("client_id", "work_id").agg(
        F.first("folding_slot").alias("folding_slot"),
        F.first("work_unit").alias("work_unit"),
        F.min("log_timestamp").alias("first_step_at"),
        F.max("log_timestamp").alias("last_step_at"),
        F.count(F.lit(1)).alias("n_steps"),
        F.max("end_flag").alias("ended"),
        (F.coalesce(F.sum("step_time_diff"), F.lit(0)) / 3600.0).alias("processing_hours"),
    )


def progress_resets(segmented: DataFrame) -> DataFrame:
    """Steps whose progress percent is below the previous step's in the same run.

    Only a 100% line ends a run, so an abandoned job merges into the next one under the same
    work-unit label; its trace is the progress dropping back between two steps of one run.
    """
    return segmented.filter(
        F.col("progress_percent") < F.col("previous_progress_percent")
    ).select(
        "client_id",
        "folding_slot",
        "work_unit",
        "work_id",
        "log_file_name",
        "line_no",
        "log_timestamp",
        "previous_progress_percent",
        "progress_percent",
    )


def long_step_gaps(segmented: DataFrame, limit: int = DEFAULT_STEP_LIMIT) -> DataFrame:
    """Silences between consecutive steps of a run longer than ``limit`` seconds.

    Processing time counts these gaps as 0; listing them shows where a run stalled (a sleeping
    machine, a paused slot) and how much time that left out.
    """
    gap = seconds_between("previous_step_timestamp", "log_timestamp")
    return segmented.filter(gap > limit).select(
        "client_id",
        "folding_slot",
        "work_unit",
        "work_id",
        F.col("previous_step_timestamp").alias("gap_start"),
        F.col("log_timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
        "log_file_name",
        "line_no",
    )


def step_time_quantiles(segmented: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of step seconds per core, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per core, so hot cores are partially
    aggregated before the shuffle; rank error is at most 1/``accuracy``.
    """
    timed = segmented.filter(F.col("step_time_diff").isNotNull())
    q = F.percentile_approx("step_time_diff", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy("core")
        .agg(F.count(F.lit(1)).alias("n_steps"), q.alias("_q"))
        .select(
            "core",
            "n_steps",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
