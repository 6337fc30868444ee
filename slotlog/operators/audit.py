"""Checks of the archive: repeated and late deliveries, manifest gaps, file quality, overlaps,
and warning and error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlog.functions import epoch, seconds_between
from slotlog.operators.scan import running_sum

FILE_KEY = ["client_id", "log_file_name"]
# Archived file names carry the time the file was started: log-yyyyMMdd-HHmmss, then anything.
NAME_TIME_PATTERN = r"^log-(\d{8}-\d{6})"
SECONDS_PER_DAY = 86400


def duplicate_deliveries(log_files: DataFrame) -> DataFrame:
    """Files listed more than once in the manifest, with their first and last receipt."""
    return (
        log_files.groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_deliveries") > 1)
    )


def _name_time(name) -> F.Column:
    """The start time written in an archived file name, as ``timestamp_ntz``; else null."""
    d = F.regexp_extract(name, NAME_TIME_PATTERN, 1)
    text = F.concat(
        F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2), F.lit("-"), F.substring(d, 7, 2),
        F.lit(" "), F.substring(d, 10, 2), F.lit(":"), F.substring(d, 12, 2), F.lit(":"),
        F.substring(d, 14, 2),
    )
    return F.when(d != "", text.try_cast("timestamp_ntz"))


def late_deliveries(log_files: DataFrame, bucket_seconds: int = 7 * SECONDS_PER_DAY) -> DataFrame:
    """Files first received after a file of the same client with a later name time.

    For file A the earliest first receipt among the client's files named strictly later is a
    suffix minimum in name-time order; A is late when that minimum precedes A's own first receipt,
    and ``lateness_seconds`` is the difference. The suffix minimum is split into name-time buckets
    (a running minimum from the latest name on inside each bucket, a small per-bucket table across buckets), so a client with a
    very large number of files is not held in one task.
    """
    files = (
        log_files.groupBy(*FILE_KEY)
        .agg(F.min("received_at").alias("first_received_at"))
        .withColumn("_name_s", seconds_between(epoch(), _name_time(F.col("log_file_name"))))
        .filter(F.col("_name_s").isNotNull())
        .withColumn("_bucket", F.floor(F.col("_name_s") / F.lit(bucket_seconds)).cast("long"))
    )
    in_bucket = (
        Window.partitionBy("client_id", "_bucket")
        .orderBy(F.desc("_name_s"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    files = files.withColumn("_later_in", F.min("first_received_at").over(in_bucket))
    buckets = files.groupBy("client_id", "_bucket").agg(F.min("first_received_at").alias("_bmin"))
    later_buckets = (
        Window.partitionBy("client_id").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    )
    buckets = buckets.select(
        "client_id", "_bucket", F.min("_bmin").over(later_buckets).alias("_later_out")
    )
    joined = files.join(buckets, ["client_id", "_bucket"], "left")
    earliest_later = F.least("_later_in", "_later_out")
    return joined.filter(earliest_later < F.col("first_received_at")).select(
        *FILE_KEY,
        "first_received_at",
        seconds_between(earliest_later, F.col("first_received_at")).alias("lateness_seconds"),
    )


# A banner line such as "*** Log Started 2024-03-05T10:00:00Z ***" carries the UTC start time.
BANNER_MARK = " Log Started"
BANNER_TIME_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def file_clock_offsets(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per listed file with a banner: the start time in its name, the UTC start time in its first
    ``Log Started`` banner, and the difference in minutes.

    Lines of an archived file are dated by its name, so a file named in local time carries the
    local date; a non-zero offset shows which clients do that and by how much. The banner is the
    lowest-numbered line containing the mark, found with a grouped ``min_by`` per file.
    """
    banners = log_lines.filter(F.col("message").contains(BANNER_MARK)).groupBy(*FILE_KEY).agg(
        F.min_by(F.regexp_substr("message", F.lit(BANNER_TIME_PATTERN)), F.col("line_no")).alias("_b")
    )
    banner_time = F.regexp_replace("_b", "T", " ").try_cast("timestamp_ntz")
    listed = log_files.select(*FILE_KEY).distinct()
    return (
        listed.join(banners, FILE_KEY, "inner")
        .select(
            *FILE_KEY,
            _name_time(F.col("log_file_name")).alias("name_time"),
            banner_time.alias("banner_time"),
        )
        .withColumn("offset_minutes", F.timestamp_diff("MINUTE", F.col("banner_time"), F.col("name_time")))
    )


def manifest_reconciliation(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Listed files without lines ('no_lines') and files with lines but not listed ('not_listed')."""
    listed = log_files.select(*FILE_KEY).distinct()
    delivered = log_lines.select(*FILE_KEY).distinct()
    both = listed.withColumn("_l", F.lit(True)).join(
        delivered.withColumn("_d", F.lit(True)), FILE_KEY, "full_outer"
    )
    issue = F.when(F.col("_d").isNull(), F.lit("no_lines")).when(
        F.col("_l").isNull(), F.lit("not_listed")
    )
    return both.select(*FILE_KEY, issue.alias("issue")).filter(F.col("issue").isNotNull())


def file_quality_audit(log_lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Per delivered file: distinct lines, kept lines, lines without a time, rollovers, time range.

    ``clean`` is the clean-line table (manifest-listed files). Line counts come from one pass over
    the delivered lines, reduced to (file, line, kept) before the shuffle; the clean lines are
    reduced to one row per file before the file-level join.
    """
    msg = F.col("message")
    per_line = log_lines.select(
        *FILE_KEY, "line_no", ((msg != "") & ~msg.startswith("*")).cast("int").alias("_kept")
    ).dropDuplicates([*FILE_KEY, "line_no"])
    counts = per_line.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_kept").alias("n_kept")
    )
    cleaned = clean.groupBy(*FILE_KEY).agg(
        F.count_if(F.col("log_timestamp").isNull()).alias("_bad"),
        F.max("is_date_rollover").alias("_roll"),
        F.min("log_timestamp").alias("first_timestamp"),
        F.max("log_timestamp").alias("last_timestamp"),
    )
    return counts.join(cleaned, FILE_KEY, "left").select(
        *FILE_KEY,
        "n_lines",
        F.coalesce(F.col("n_kept"), F.lit(0)).cast("long").alias("n_kept"),
        F.coalesce(F.col("_bad"), F.lit(0)).cast("long").alias("n_bad_time"),
        F.coalesce(F.col("_roll"), F.lit(0)).cast("int").alias("n_rollovers"),
        "first_timestamp",
        "last_timestamp",
    )


def overlapping_files(audit: DataFrame, bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Per client: files with a time range, and unordered pairs of files whose ranges overlap.

    Two ranges overlap unless one ends at or before the other starts. Instead of pairing files, the
    non-overlapping ordered pairs are counted with one running count: file starts and ends form one
    event stream per client in time order (ends first at equal times); at each start, the ends seen
    so far are the files that ended at or before it. Then

        overlapping = n(n-1)/2 - (ordered non-overlapping pairs) + (pairs of equal point ranges),

    since two equal point ranges are counted in both directions. The running count is split into
    time buckets, so one client with very many files is not one task.
    """
    ranged = audit.filter(F.col("first_timestamp").isNotNull() & F.col("last_timestamp").isNotNull())
    start_s = seconds_between(epoch(), F.col("first_timestamp"))
    end_s = seconds_between(epoch(), F.col("last_timestamp"))
    starts = ranged.select(
        "client_id", start_s.alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_is_end"),
        (start_s == end_s).alias("_point"),
    )
    ends = ranged.select(
        "client_id", end_s.alias("_t"), F.lit(0).alias("_kind"), F.lit(1).alias("_is_end"),
        F.lit(False).alias("_point"),
    )
    events = starts.unionByName(ends).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds)).cast("long")
    )
    counted = running_sum(
        events, ["client_id"], "_bucket", [F.col("_t"), F.col("_kind")], "_is_end", "_ends_so_far"
    )
    before = counted.filter(F.col("_kind") == 1).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.col("_ends_so_far") - F.when(F.col("_point"), 1).otherwise(0)).alias("_apart"),
    )
    points = (
        ranged.filter(F.col("first_timestamp") == F.col("last_timestamp"))
        .groupBy("client_id", "first_timestamp")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("client_id")
        .agg(F.sum(F.col("_k") * (F.col("_k") - 1) / 2).cast("long").alias("_same_points"))
    )
    n = F.col("n_files")
    return before.join(points, "client_id", "left").select(
        "client_id",
        n.cast("long").alias("n_files"),
        (
            n * (n - 1) / 2 - F.col("_apart") + F.coalesce(F.col("_same_points"), F.lit(0))
        ).cast("long").alias("n_overlapping_pairs"),
    )


def diagnostics_daily_counts(diagnostics: DataFrame) -> DataFrame:
    """Warning and error lines per (client, date, level); a null date is its own group."""
    return diagnostics.groupBy("client_id", "log_date", "debug_level").agg(
        F.count(F.lit(1)).alias("n")
    )


def hour_start(ts) -> F.Column:
    """The start of the hour holding a ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch(), ts), epoch())


def diagnostics_hourly_counts(diagnostics: DataFrame) -> DataFrame:
    """Warning and error lines per (client, hour, level), for lines with a timestamp."""
    return (
        diagnostics.filter(F.col("log_timestamp").isNotNull())
        .groupBy("client_id", hour_start(F.col("log_timestamp")).alias("window_start"), "debug_level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
