"""Logged time, processing time and idle time per client, day and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import seconds_between

SECONDS_PER_HOUR = 3600.0


def daily_uptime(clean: DataFrame) -> DataFrame:
    """Seconds of logged activity per (client, date), 0 on days without logs.

    Per (client, file, date) the span from the earliest to the latest timestamp, summed per date;
    overlapping files count twice and the gap across midnight is lost. Both levels are grouped
    aggregates; the date spine runs from each client's first to last date.
    """
    timed = clean.filter(F.col("log_timestamp").isNotNull())
    per_file = timed.groupBy("client_id", "log_file_name", "log_date").agg(
        seconds_between(F.min("log_timestamp"), F.max("log_timestamp")).alias("_span")
    )
    per_day = per_file.groupBy("client_id", "log_date").agg(F.sum("_span").alias("_seconds"))
    bounds = per_day.groupBy("client_id").agg(
        F.min("log_date").alias("_lo"), F.max("log_date").alias("_hi")
    )
    spine = bounds.select("client_id", F.explode(F.sequence("_lo", "_hi")).alias("log_date"))
    return spine.join(per_day, ["client_id", "log_date"], "left").select(
        "client_id",
        "log_date",
        F.coalesce(F.col("_seconds"), F.lit(0)).cast("long").alias("total_log_duration"),
    )


def total_uptime(uptime: DataFrame) -> DataFrame:
    """Total logged hours per client."""
    return uptime.groupBy("client_id").agg(
        (F.sum("total_log_duration") / SECONDS_PER_HOUR).alias("total_hours")
    )


def utilisation(processing: DataFrame, uptime: DataFrame) -> DataFrame:
    """Per (client, slot): processing hours, the client's logged hours, and idle hours (unclamped)."""
    active = processing.groupBy("client_id", "folding_slot").agg(
        F.sum("total_processing_time").alias("total_active_hours")
    )
    logged = total_uptime(uptime).withColumnRenamed("total_hours", "total_log_hours")
    return active.join(logged, "client_id", "left").select(
        "client_id",
        "folding_slot",
        "total_active_hours",
        "total_log_hours",
        (F.col("total_log_hours") - F.col("total_active_hours")).alias("total_idle_hours"),
    )


def idle_share(util: DataFrame) -> DataFrame:
    """Percentage of logged slot time that was idle, per client; null when nothing was logged."""
    sums = util.groupBy("client_id").agg(
        F.sum("total_idle_hours").alias("_idle"), F.sum("total_log_hours").alias("_log")
    )
    return sums.select(
        "client_id",
        F.when(F.col("_log") != 0, 100.0 * F.col("_idle") / F.col("_log")).alias("idle_percentage"),
    )


def _daily_log_hours(uptime: DataFrame) -> DataFrame:
    return uptime.select(
        "client_id", "log_date", (F.col("total_log_duration") / SECONDS_PER_HOUR).alias("_log_hours")
    )


def daily_idle_time(processing: DataFrame, uptime: DataFrame) -> DataFrame:
    """Per (client, date, slot): processing hours, that day's logged hours and their difference."""
    daily = processing.groupBy("client_id", "log_date", "folding_slot").agg(
        F.sum("total_processing_time").alias("daily_processing_time")
    )
    return daily.join(_daily_log_hours(uptime), ["client_id", "log_date"], "left").select(
        "client_id",
        "log_date",
        "folding_slot",
        "daily_processing_time",
        F.col("_log_hours").alias("daily_log_hours"),
        (F.col("_log_hours") - F.col("daily_processing_time")).alias("daily_idle_time"),
    )


def daily_idle_grid(idle: DataFrame, uptime: DataFrame) -> DataFrame:
    """Every (slot, date) pair of a client's idle rows, absent pairs with null processing and idle.

    The grid is the client's distinct slots joined to its distinct dates, as large as the result.
    """
    slots = idle.select("client_id", "folding_slot").distinct()
    dates = idle.select("client_id", "log_date").distinct()
    grid = slots.join(dates, "client_id")
    values = idle.select(
        F.col("client_id").alias("_c"),
        F.col("log_date").alias("_d"),
        F.col("folding_slot").alias("_s"),
        "daily_processing_time",
        "daily_idle_time",
    )
    matched = grid.join(
        values,
        (F.col("client_id") == F.col("_c"))
        & F.col("log_date").eqNullSafe(F.col("_d"))
        & (F.col("folding_slot") == F.col("_s")),
        "left",
    ).drop("_c", "_d", "_s")
    return matched.join(_daily_log_hours(uptime), ["client_id", "log_date"], "left").select(
        "client_id",
        "log_date",
        "folding_slot",
        "daily_processing_time",
        F.col("_log_hours").alias("daily_log_hours"),
        "daily_idle_time",
    )


def daily_idle_totals(idle: DataFrame) -> DataFrame:
    """Per (client, date): summed idle hours, active slots, and the client's mean over its dates."""
    per_day = idle.groupBy("client_id", "log_date").agg(
        F.sum("daily_idle_time").alias("total_daily_idle_time"),
        F.count_distinct("folding_slot").alias("num_cores"),
    )
    client = Window.partitionBy("client_id")
    return per_day.withColumn(
        "mean_daily_idle_time", F.avg("total_daily_idle_time").over(client)
    )


def slot_daily_summary(credits: DataFrame, processing: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per (client, slot, date): credits, processing hours, downloaded and uploaded MiB.

    The three inputs are stacked as sparse rows and reduced by one grouped aggregate, one shuffle
    instead of two full outer joins.
    """
    key = ["client_id", "folding_slot", "log_date"]
    null = F.lit(None).cast("double")
    direction = F.col("network_direction")
    parts = [
        credits.select(*key, F.col("credits_attributed").alias("c"), null.alias("p"), null.alias("d"), null.alias("u")),
        processing.select(*key, null.alias("c"), F.col("total_processing_time").alias("p"), null.alias("d"), null.alias("u")),
        transfers.select(
            *key,
            null.alias("c"),
            null.alias("p"),
            F.when(direction == "download", F.col("usage_mib")).alias("d"),
            F.when(direction == "upload", F.col("usage_mib")).alias("u"),
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    zero = F.lit(0.0)
    return (
        stacked.filter(F.col("log_date").isNotNull())
        .groupBy(*key)
        .agg(
            F.coalesce(F.sum("c"), zero).alias("credits"),
            F.coalesce(F.sum("p"), zero).alias("processing_hours"),
            F.coalesce(F.sum("d"), zero).alias("download_mib"),
            F.coalesce(F.sum("u"), zero).alias("upload_mib"),
        )
    )


def active_clients_daily(work_units: DataFrame) -> DataFrame:
    """Clients and (client, slot) pairs with logged work on each date across the fleet."""
    pairs = (
        work_units.filter(F.col("log_date").isNotNull())
        .select("log_date", "client_id", "folding_slot")
        .distinct()
    )
    return pairs.groupBy("log_date").agg(
        F.count_distinct("client_id").alias("n_clients"),
        F.count(F.lit(1)).alias("n_slots"),
    )
