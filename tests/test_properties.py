"""Properties: results do not depend on the session time zone or on other clients, and gap filling
keeps totals."""

import os

from pyspark.sql import functions as F

from slotlog.operators import audit, events
from slotlog.plans import reports as R
from slotlog.plans.fleet import FleetLogs
from tests.compare import rows_of

TABLES = ["log_lines", "log_files", "live_lines", "ip_responses"]


def _rows(df):
    return sorted(rows_of(df.toPandas(), df.columns), key=str)


def test_results_do_not_depend_on_session_time_zone(spark, odd_folder):
    def run():
        fleet = FleetLogs(spark, odd_folder)
        return [
            _rows(fleet.clean),
            _rows(audit.diagnostics_hourly_counts(fleet.diagnostics)),
            _rows(R.daily_uptime(spark, odd_folder)),
            _rows(R.late_deliveries(spark, odd_folder)),
        ]

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_adding_clients_leaves_others_unchanged(spark, odd_folder, scratch):
    lines = spark.read.parquet(os.path.join(odd_folder, "log_lines.parquet"))
    clients = sorted(r.client_id for r in lines.select("client_id").distinct().collect())
    keep = clients[: len(clients) // 2]
    subset = os.path.join(scratch, "subset")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(odd_folder, f"{name}.parquet"))
        if "client_id" in df.columns:
            df = df.filter(F.col("client_id").isin(keep))
        df.write.parquet(os.path.join(subset, f"{name}.parquet"))
    for name in ("processing_time_report", "daily_network_usage", "slot_status_report", "daily_uptime"):
        full = getattr(R, name)(spark, odd_folder).filter(F.col("client_id").isin(keep))
        assert _rows(getattr(R, name)(spark, subset)) == _rows(full)


def test_gap_filling_keeps_each_clients_total(spark, odd_folder):
    fleet = FleetLogs(spark, odd_folder)
    filled = R.daily_network_usage(spark, odd_folder).groupBy("client_id").agg(
        F.round(F.sum("total_usage_mib"), 6).alias("t")
    )
    transfers = events.transfer_events(fleet.work_units).filter(F.col("log_date").isNotNull())
    raw = transfers.groupBy("client_id").agg(F.round(F.coalesce(F.sum("usage_mib"), F.lit(0.0)), 6).alias("t"))
    assert _rows(filled) == _rows(raw)
