"""Reports that tell apart the machines behind one client id.

A cloned machine image makes many machines log under the same client id. Their runs and work-unit
labels have nothing to do with each other, so every scan here keeps to one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlog.functions import seconds_between
from slotlog.operators import hardware, uptime
from slotlog.operators.events import CORE_PREFIX, CREDIT_MARK, DOWNLOAD_MARK, work_unit_lines
from slotlog.operators.runs import DEFAULT_STEP_LIMIT, END_MARK
from slotlog.operators.scan import FILE_BUCKETS, last_earlier, running_sum, with_line_chunk
from slotlog.operators.status import progress_percent

LABEL = ["client_id", "folding_slot", "work_unit"]
SECONDS_PER_HOUR = 3600.0


def by_machine(clean: DataFrame, file_machines: DataFrame) -> DataFrame:
    """Clean lines whose ``client_id`` is a struct of the client's id and the machine of the file.

    Every report that groups by ``client_id`` then treats a machine as a client of its own. Files
    of unknown machines share one machine per client, with an empty id.
    """
    known = file_machines.groupBy("client_id", "log_file_name").agg(F.max("machine_id").alias("_machine"))
    machine = F.coalesce("_machine", F.lit("")).alias("machine_id")
    return (
        clean.join(known, ["client_id", "log_file_name"], "left")
        .withColumn("client_id", F.struct(F.col("client_id").alias("client_id"), machine))
        .select(*clean.columns)
    )


def machine_report(clean: DataFrame, credits: DataFrame, processing: DataFrame, daily: DataFrame) -> DataFrame:
    """Files, credits, logged and processing hours and idle share of every machine.

    All inputs come from lines keyed by machine. Each is summed per machine before they are joined.
    """
    files = clean.groupBy("client_id").agg(F.count_distinct("log_file_name").alias("n_files"))
    earned = credits.groupBy("client_id").agg(F.sum("credits_attributed").alias("_credits"))
    active = processing.groupBy("client_id").agg(F.sum("total_processing_time").alias("_active"))
    idle = uptime.idle_share(uptime.utilisation(processing, daily))
    joined = files
    for part in (earned, active, uptime.total_uptime(daily), idle):
        joined = joined.join(part, "client_id", "left")
    return joined.select(
        "client_id.client_id",
        F.nullif(F.col("client_id.machine_id"), F.lit("")).alias("machine_id"),
        "n_files",
        F.coalesce("_credits", F.lit(0.0)).alias("total_credits"),
        F.coalesce("total_hours", F.lit(0.0)).alias("total_log_hours"),
        F.coalesce("_active", F.lit(0.0)).alias("total_active_hours"),
        "idle_percentage",
    )


def abandoned_runs(steps: DataFrame, diagnostics: DataFrame, limit: int = DEFAULT_STEP_LIMIT) -> DataFrame:
    """Per client and slot: runs, runs given up after an error, and the hours lost with these.

    Labels are reused, so a run begins after a 100% step and where the percent drops. It is given
    up if it has no 100% step and an error of its slot follows its last step before any other step
    of the slot. Silences over ``limit`` seconds are no work.
    """
    steps = with_line_chunk(steps).select(
        *LABEL, *FILE_BUCKETS, "line_no", "log_timestamp",
        F.col("progress_message").contains(END_MARK).alias("ended"),
        progress_percent(F.col("progress_message")).alias("percent"),
    )
    before = F.col("before")
    begins = before.isNull() | before["ended"] | F.coalesce(F.col("percent") < before["percent"], F.lit(False))
    gap = seconds_between(before["log_timestamp"], "log_timestamp")
    scanned = last_earlier(steps, LABEL, {"before": F.struct("log_timestamp", "ended", "percent")}).select(
        *steps.columns,
        begins.cast("int").alias("begins"),
        F.when(~begins & gap.between(0, limit), gap).otherwise(0).alias("seconds"),
    )
    numbered = running_sum(scanned, LABEL, FILE_BUCKETS, [F.col("line_no")], "begins", "run")

    line = F.struct("log_file_name", "line_no")
    slot = ["client_id", "folding_slot"]
    errors = with_line_chunk(diagnostics.where("debug_level = 'ERROR' and startswith(folding_slot, 'FS')")).select(
        "client_id", F.expr("substring(folding_slot, 3)").alias("folding_slot"), *FILE_BUCKETS, "line_no",
        F.lit(None).cast("struct<log_file_name: string, line_no: bigint>").alias("step"),
    )
    slot_lines = steps.select(*slot, *FILE_BUCKETS, "line_no", line.alias("step")).unionByName(errors)
    failed = (
        last_earlier(slot_lines, slot, {"latest": F.col("step")})
        .where("step is null and latest is not null")
        .select("client_id", "latest.*", F.lit(True).alias("failed"))
        .distinct()
    )
    per_run = (
        numbered.join(failed, ["client_id", "log_file_name", "line_no"], "left")
        .groupBy(*LABEL, "run")
        .agg(
            F.max("ended").alias("ended"),
            F.max_by(F.coalesce("failed", F.lit(False)), line).alias("failed"),
            F.sum("seconds").alias("seconds"),
        )
    )
    lost = ~F.col("ended") & F.col("failed")
    return per_run.groupBy(F.col("client_id.client_id").alias("client_id"), "folding_slot").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(lost).alias("n_abandoned"),
        (F.sum(F.when(lost, F.col("seconds")).otherwise(0)) / SECONDS_PER_HOUR).alias("lost_hours"),
    )


def project_yield(work_units: DataFrame, credits: DataFrame) -> DataFrame:
    """Per science project: results, credits and the median hours from download to credit.

    A credit belongs to the project last named for its work unit, and its work began with the last
    download before it. Only project, download and credit lines are scanned.
    """
    project = F.col("t3").startswith(CORE_PREFIX) & F.col("t4").eqNullSafe("Project")
    download = F.col("t3").contains(DOWNLOAD_MARK)
    credit = F.col("t3").contains(CREDIT_MARK)
    number = F.regexp_substr("t5", F.lit(r"\d+")).try_cast("bigint")
    lines = with_line_chunk(work_units.where(project | download | credit))
    scanned = last_earlier(
        lines,
        LABEL,
        {
            "named": F.when(project, F.struct(number.alias("project"))),
            "fetched": F.when(download, F.struct("log_timestamp")),
        },
    ).where(credit)
    amounts = credits.select("client_id", "log_file_name", "line_no", "credits_attributed")
    seconds = seconds_between("fetched.log_timestamp", "log_timestamp")
    results = scanned.withColumn("seconds", F.when(seconds >= 0, seconds)).join(
        amounts, ["client_id", "log_file_name", "line_no"]
    )
    return results.groupBy(F.col("named.project").alias("project")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.coalesce(F.sum("credits_attributed"), F.lit(0.0)).alias("total_credits"),
        (F.median("seconds") / SECONDS_PER_HOUR).alias("median_turnaround_hours"),
    )


def _only(name: str) -> F.Column:
    """The single distinct value of a group, null if it has several."""
    return F.when(F.min(name) == F.max(name), F.min(name))


def file_processors(clean: DataFrame) -> DataFrame:
    """The processor of each slot by the lines of one file: its GPU, else its CPU, if there is just one."""
    whole = F.struct("client_id", "log_file_name")
    by_file = clean.withColumn("client_id", whole)
    gpus = hardware.gpu_slot_bindings(by_file).select("client_id", "folding_slot", F.col("gpu_name").alias("gpu"))
    cpus = hardware.slot_cpus(work_unit_lines(by_file)).select("client_id", "folding_slot", F.col("cpu_name").alias("cpu"))
    found = gpus.unionByName(cpus, allowMissingColumns=True).groupBy("client_id", "folding_slot").agg(
        F.count("gpu").alias("gpus"), _only("gpu").alias("gpu"), _only("cpu").alias("cpu")
    )
    name = F.when(F.col("gpus") > 0, F.col("gpu")).otherwise(F.col("cpu"))
    kind = F.when(F.col("gpus") > 0, "GPU").otherwise("CPU")
    return found.select(
        "client_id.client_id", "client_id.log_file_name", "folding_slot",
        name.alias("processor_name"), F.when(name.isNotNull(), kind).alias("processor_type"),
    )


def processor_yield(clean: DataFrame, credits: DataFrame, segmented: DataFrame) -> DataFrame:
    """Credits, processing hours and credits an hour of every processor model.

    Credits and step times are summed per file and slot before they meet the slot's processor.
    """
    place = ["client_id", "log_file_name", "folding_slot"]
    earned = credits.select(*place, "credits_attributed", F.lit(None).cast("long").alias("step_time_diff"))
    worked = segmented.select(*place, F.lit(None).cast("double").alias("credits_attributed"), "step_time_diff")
    sums = earned.unionByName(worked).groupBy(*place).agg(
        F.sum("credits_attributed").alias("credits"), F.sum("step_time_diff").alias("seconds")
    )
    totals = (
        sums.join(file_processors(clean), place, "left")
        .groupBy("processor_name", "processor_type")
        .agg(
            F.coalesce(F.sum("credits"), F.lit(0.0)).alias("total_credits"),
            (F.coalesce(F.sum("seconds"), F.lit(0)) / SECONDS_PER_HOUR).alias("processing_hours"),
        )
    )
    rate = F.when(F.col("processing_hours") != 0, F.col("total_credits") / F.col("processing_hours"))
    return totals.withColumn("credits_per_hour", rate)
