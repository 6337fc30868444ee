"""What slots do while their client is logging: compute, move data, or wait for work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import epoch, seconds_between, slot_from_token
from slotlog.operators.events import DOWNLOAD_MARK, RUN_START_MARK, UPLOAD_MARK
from slotlog.operators.normalize import FILE_KEY
from slotlog.operators.utc import utc_line_times

SECONDS_PER_HOUR = 3600.0
# Texts that begin and end a stretch of computing and of moving data.
MARKS = {
    "starts_run": [RUN_START_MARK],
    "ends_run": ["FahCore returned"],
    "starts_move": [DOWNLOAD_MARK, UPLOAD_MARK],
    "ends_move": ["Download complete", "Upload complete"],
}


def _contains_any(texts: list[str]) -> Column:
    found = F.lit(False)
    for text in texts:
        found = found | F.coalesce(F.col("t3").contains(text), F.lit(False))
    return found


def slot_marks(clean: DataFrame) -> DataFrame:
    """Lines that begin or end work one by one, all others summed per file, date and slot to their first and last second.

    This is the only pass over lines that :func:`weekly_idle` needs. Lines without a time are left out.
    """
    is_slot = F.coalesce(F.col("t2").rlike(r"FS\d"), F.lit(False))
    marks = {name: is_slot & _contains_any(texts) for name, texts in MARKS.items()}
    is_mark = F.greatest(*MARKS)
    times = utc_line_times(clean, keep={
        "slot": F.when(is_slot, slot_from_token("t2")), "label": F.when(is_slot, F.col("t1")), **marks,
    })
    second = seconds_between(epoch(), "utc_timestamp")
    return times.where("utc_timestamp is not null").groupBy(
        *FILE_KEY, "utc_date", "slot", F.when(is_mark, F.col("label")).alias("label"),
        F.when(is_mark, F.col("line_no")).alias("line_no"), *MARKS,
    ).agg(F.min(second).alias("first"), F.max(second).alias("last"))


def weekly_idle(marks: DataFrame) -> DataFrame:
    """Hours per client, slot and week spent computing, moving data with no core running, and waiting.

    ``marks`` comes from :func:`slot_marks`. Each file counts by itself, from its first to its last line of
    each date, for every slot it mentions. Work without an end lasts to the end of its file.
    """
    slot, day = [*FILE_KEY, "slot"], [*FILE_KEY, "utc_date"]
    ranges = marks.groupBy(*day).agg(F.min("first").alias("from"), F.max("last").alias("to"))
    ends = marks.groupBy(*FILE_KEY).agg(F.max("last").alias("file_end"))

    later = Window.partitionBy(*slot, "label").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)

    def stretch(kind: str) -> Column:
        end = F.first(F.when(F.col(f"ends_{kind}"), F.col("first")), ignorenulls=True).over(later)
        return F.when(F.col(f"starts_{kind}"), F.struct(
            F.lit(int(kind == "run")).alias("run"), F.lit(int(kind == "move")).alias("move"), F.col("first").alias("begin"), end.alias("end")
        ))

    begun = marks.where("line_no is not null").select(*slot, F.array(stretch("run"), stretch("move")).alias("stretches"))
    stretches = (
        begun.select(*slot, F.inline(F.array_compact("stretches"))).join(ends, FILE_KEY)
        .withColumn("end", F.coalesce("end", "file_end")).where("end > begin")
    )
    # Cut at midnight, so that each part meets the one range that its file has on that date.
    date = lambda second: F.to_date(F.timestamp_add("SECOND", second, epoch()))
    parts = stretches.select("*", F.explode(F.sequence(date(F.col("begin")), date(F.col("end")))).alias("utc_date")).join(ranges, day)
    parts = parts.withColumns({"begin": F.greatest("begin", "from"), "end": F.least("end", "to")}).where("end > begin")

    # Each part is a step up and a step down; between two steps nothing changes.
    step = lambda at, sign: F.struct(F.col(at).alias("second"), (F.col("run") * sign).alias("run"), (F.col("move") * sign).alias("move"))
    steps = parts.select(*slot, "utc_date", F.inline(F.array(step("begin", 1), step("end", -1))))
    summed = steps.groupBy(*slot, "utc_date", "second").agg(F.sum("run").alias("run"), F.sum("move").alias("move"))
    order = Window.partitionBy(*slot, "utc_date").orderBy("second")
    states = summed.select(
        *slot, "utc_date", F.sum("run").over(order).alias("run"), F.sum("move").over(order).alias("move"),
        (F.lead("second").over(order) - F.col("second")).alias("seconds"),
    )
    busy = states.groupBy(*slot, "utc_date").agg(
        F.sum(F.when(F.col("run") > 0, F.col("seconds"))).alias("running"),
        F.sum(F.when((F.col("run") == 0) & (F.col("move") > 0), F.col("seconds"))).alias("moving"),
    )
    logged = marks.where("slot is not null").select(*slot).distinct().join(ranges.where("to > from"), FILE_KEY)
    hours = lambda seconds: F.coalesce(F.sum(seconds), F.lit(0)) / SECONDS_PER_HOUR
    running, moving = (F.coalesce(name, F.lit(0)) for name in ("running", "moving"))
    length = F.col("to") - F.col("from")
    return logged.join(busy, [*slot, "utc_date"], "left").groupBy(
        "client_id", F.col("slot").alias("folding_slot"), F.date_trunc("week", "utc_date").cast("date").alias("week_start")
    ).agg(
        hours(length).alias("log_hours"), hours(running).alias("running_hours"), hours(moving).alias("transfer_hours"),
        hours(length - running - moving).alias("waiting_hours"),
    )
