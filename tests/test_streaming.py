"""Streaming loaders: replayed batches, re-deliveries and late captures change nothing.

All log content here is made up for the tests.
"""

import os

from pyspark.sql import functions as F

from slotlog.operators import normalize
from slotlog.plans.fleet import slot_status_of
from slotlog.sources.lines import kept
from slotlog.sources.live import live_raw_lines
from slotlog.streaming import live
from tests.compare import rows_of
from tests.lines import raw_lines

FILES = {
    ("c1", "log-20240301-230000.txt"): [
        "23:00:00:WU00:FS00:Final credit estimate, 100.00 points",
        "00:10:00:WU00:FS00:Downloading 2.00MiB",
        "00:20:00:WARNING:WU00:FS00:Example warning",
    ],
    ("c1", "log-20240303-090000.txt"): [
        "09:00:00:WU01:FS01:Final credit estimate, 50.00 points",
        "09:10:00:WU01:FS01:Uploading 1.00GiB to 192.0.2.7",
    ],
    ("c2", "log-20240301-230000.txt"): ["23:00:00:WU00:FS00:Final credit estimate, 7.00 points"],
}


def _batch(spark, keys):
    return raw_lines(spark, {k: FILES[k] for k in keys}).drop("log_date")


def _sorted(df):
    return sorted(rows_of(df.toPandas(), df.columns), key=str)


CAPTURE = [
    "****** Log Started 2024-04-30T22:00:00Z ******",
    "22:00:00:   GPU 0: Bus:3 Slot:0 Func:0 ACME:7 Example GPU 900",
    "22:00:00:Enabled folding slot 01: READY gpu:0:Example GPU 900",
    "22:00:01:WU00:FS01:Started FahCore on PID 9",
    "22:00:02:WU00:FS01:0x22:     CPU: Example CPU",
    "23:50:00:WU00:FS01:0x22:Completed 10 out of 100 steps (10%)",
    "00:10:00:WU00:FS01:0x22:Completed 20 out of 100 steps (20%)",
]


def _captures(spark, ends):
    rows = [
        ("c9", f"2024-05-01 00:{end:02d}:00", i + 1, msg)
        for end in ends
        for i, msg in enumerate(CAPTURE[: 5 + end])
    ]
    df = spark.createDataFrame(rows, "client_id string, c string, line_no bigint, message string")
    return df.select("client_id", F.col("c").cast("timestamp_ntz").alias("captured_at"), "line_no", "message")


def test_live_status_ignores_late_and_repeated_captures(spark, scratch):
    tracker = live.LiveTracker(os.path.join(scratch, "live"))
    tracker(_captures(spark, [2]), 0)
    tracker(_captures(spark, [0, 1, 1]), 1)  # older captures arriving late, one sent twice
    tracker(_captures(spark, [0]), 1)  # batch 1 replayed with other content is replaced
    tracker(_captures(spark, [1]), 2)
    got = live.read_live_report(spark, tracker.root)
    latest = _captures(spark, [2])
    clean = normalize.clean_lines(kept(live_raw_lines(latest)).drop("captured_at"))
    assert _sorted(got) == _sorted(slot_status_of(clean))
    row = got.collect()[0]
    assert (row.processor_name, row.slot_progress) == ("Example GPU 900", 20.0)
    assert str(row.progress_timestamp) == "2024-05-01 00:10:00"


def test_captures_that_arrive_in_parts_read_as_a_whole(spark, scratch):
    whole = _captures(spark, [2])
    for report, order in ((live.slot_status, (2, 0, 1)), (live.stalled_slots, (1, 2, 0))):
        tracker = live.LiveTracker(os.path.join(scratch, report.__name__), report)
        for batch, part in enumerate(order):
            tracker(whole.filter(F.col("line_no") % 3 == part), batch)
        assert _sorted(live.read_live_report(spark, tracker.root, report)) == _sorted(report(live.clean_captures(whole)))


def test_stalled_slots_read_the_log_once(spark):
    clean = live.clean_captures(_captures(spark, [2]))
    clean = spark.createDataFrame(clean.collect(), clean.schema)
    plan = live.stalled_slots(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") <= 3  # the times take lines and chunks, and the capture times the rest
