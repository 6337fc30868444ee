"""Current state of each slot and each slot's latest credited run.

"Latest" is the greatest (timestamp, file, line) among rows with a timestamp. It is computed with
``max_by`` over a struct ordering, a grouped aggregate that Spark combines map-side, so a slot with
very many lines does not need one task to see all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import digits_as_double, seconds_between, slot_from_token

RUN_START_MARK = "Started FahCore on PID"
PROGRESS_MARK = "Completed"
CREDIT_MARK = "Final"
RUN_END_MARK = "FahCore returned"
LAST_STEP_MARK = "100%)"
# A job may be silent for this many seconds before it seems to hang.
SILENCE_LIMIT = 1000
# What the list of stalled slots reads of a clean line, besides its true time.
JOB_COLUMNS = {"work_unit": "t1", "t2": "t2", "t3": "t3", "t4": "t4"}


def _latest_where(condition) -> F.Column:
    """Ordering key for ``max_by``: the event order for matching timed rows, else null (skipped)."""
    return F.when(
        condition & F.col("log_timestamp").isNotNull(),
        F.struct("log_timestamp", "log_file_name", "line_no"),
    )


def progress_percent(t4) -> F.Column:
    """The number between the first '(' and the next '(' or '%' of a progress message."""
    return F.get(F.split(t4, r"[(%]"), 1).try_cast("double")


def slot_progress(work_units: DataFrame) -> DataFrame:
    """Per (client, slot): latest progress percent and its time, and the latest run start."""
    is_progress = F.col("t4").contains(PROGRESS_MARK)
    is_start = F.col("t3").contains(RUN_START_MARK)
    latest = F.max_by(
        F.struct(progress_percent(F.col("t4")).alias("pct"), F.col("log_timestamp").alias("ts")),
        _latest_where(is_progress),
    )
    return (
        work_units.groupBy("client_id", "folding_slot")
        .agg(
            latest.alias("_p"),
            F.max(F.when(is_start, F.col("log_timestamp"))).alias("work_start"),
        )
        .select(
            "client_id",
            "folding_slot",
            F.col("_p.pct").alias("slot_progress"),
            F.col("_p.ts").alias("progress_timestamp"),
            "work_start",
        )
    )


def slot_status(hardware: DataFrame, progress: DataFrame) -> DataFrame:
    """Slot hardware rows with the slot's progress and run start; slots without hardware are left out."""
    return hardware.join(progress, ["client_id", "folding_slot"], "left").select(
        "client_id",
        "folding_slot",
        "cpu_name",
        "gpu_number",
        "gpu_name",
        "processor_name",
        "processor_type",
        "slot_progress",
        "progress_timestamp",
        "work_start",
    )


def latest_runs(work_units: DataFrame) -> DataFrame:
    """Each slot's most recently credited run: start, end, hours and credit; ties all kept.

    Per (client, slot, work unit) the last run start is paired with the latest credit line; runs
    of non-positive duration are dropped (a restarted label pairs a new start with an old credit).
    """
    is_start = F.col("t3").contains(RUN_START_MARK)
    is_credit = F.col("t3").contains(CREDIT_MARK)
    per_label = work_units.groupBy("client_id", "folding_slot", "work_unit").agg(
        F.max(F.when(is_start, F.col("log_timestamp"))).alias("work_start"),
        F.max_by(
            F.struct(F.col("log_timestamp").alias("ts"), digits_as_double("t3").alias("credit")),
            _latest_where(is_credit),
        ).alias("_c"),
    )
    runs = per_label.select(
        "client_id",
        "folding_slot",
        "work_unit",
        "work_start",
        F.col("_c.ts").alias("work_end"),
        (seconds_between("work_start", F.col("_c.ts")) / 3600.0).alias("latest_work_duration"),
        F.col("_c.credit").alias("latest_credits_attributed"),
    ).filter(
        F.col("work_start").isNotNull()
        & F.col("work_end").isNotNull()
        & (F.col("latest_work_duration") > 0)
    )
    slot = Window.partitionBy("client_id", "folding_slot")
    return (
        runs.withColumn("_last_end", F.max("work_end").over(slot))
        .filter(F.col("work_end") == F.col("_last_end"))
        .drop("_last_end")
    )


def stalled_slots(times: DataFrame, captures: DataFrame, limit: int = SILENCE_LIMIT) -> DataFrame:
    """Each slot whose current job still runs, with its last sign of progress and whether it seems to hang.

    ``times`` has the lines of one live log for each client with their true times; ``captures`` tells when
    each log was taken. A slot's current job is the one started last. It hangs if it has been silent for
    over ``limit`` seconds and longer than between any two of its steps.
    """
    slot, utc = ["client_id", "folding_slot"], F.col("utc_timestamp").alias("at")
    is_start, is_step = F.col("t3").contains(RUN_START_MARK), F.col("t3").startswith("0x") & F.col("t4").contains(PROGRESS_MARK)
    over = F.col("t3").contains(RUN_END_MARK) | (is_step & F.col("t4").contains(LAST_STEP_MARK))
    # The few lines that begin, advance or end a job are taken in a single pass over the log.
    marks = times.where(F.col("t2").rlike(r"FS\d") & (is_start | is_step | over)).withColumn("folding_slot", slot_from_token("t2"))
    whole = Window.partitionBy(*slot)
    earlier = whole.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    current = F.max(F.when(is_start, F.struct("line_no", "work_unit", utc))).over(whole)
    later = marks.withColumn("start", current).where("start is not null").withColumn(
        "later", F.expr("work_unit = start.work_unit and line_no > start.line_no")
    ).withColumn("step", F.when(F.col("later") & is_step, F.struct(utc)))
    steps = later.withColumn("before", F.last("step", ignorenulls=True).over(earlier))
    jobs = steps.groupBy(*slot).agg(
        F.first("start").alias("start"),
        F.max(F.when(F.col("later") & over, True)).alias("ended"),
        F.max_by("step", F.when(F.col("step").isNotNull(), F.col("line_no"))).alias("last"),
        F.max(seconds_between("before.at", "step.at")).alias("longest_step_seconds"),
    )
    running = jobs.where("ended is null").join(captures, "client_id")
    last = F.when(F.col("last").isNotNull(), F.col("last.at")).otherwise(F.col("start.at"))
    silent = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_progress_at"), F.col("captured_at")) / 1_000_000).cast("long")
    stalled = (F.col("silent_seconds") > limit) & (F.col("silent_seconds") > F.coalesce("longest_step_seconds", F.lit(-1)))
    return running.withColumn("last_progress_at", last).withColumn("silent_seconds", silent).select(
        *slot, "start.work_unit", "last_progress_at", "silent_seconds", "longest_step_seconds",
        F.when(F.col("silent_seconds").isNotNull(), stalled).alias("stalled"),
    )
