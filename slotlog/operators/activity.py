"""Active clients, contacted servers and typical credits over any period, from one small row per date.

Each date keeps sketches: summaries of fixed size that can be merged. A month's figures then come from 30
rows instead of a month of log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlog.operators.events import connection_events, credit_events

# 2^14 registers estimate distinct values to within about 0.8 % (one standard error).
DISTINCT_SKETCH_LG = 14
# Values kept per level of a quantile sketch: ranks are right to within about 0.2 %.
QUANTILE_SKETCH_K = 2000
DEFAULT_DAYS = 30


def daily_activity(work_units: DataFrame) -> DataFrame:
    """Partial results per date: sketches of clients, server addresses and credits. Undated lines are left out."""
    dated = work_units.where("log_date is not null")
    kinds = [
        dated.select("log_date", "client_id"),
        connection_events(dated).select("log_date", "ip_address"),
        credit_events(dated).select("log_date", F.col("credits_attributed").alias("credit")),
    ]
    rows = kinds[0].unionByName(kinds[1], allowMissingColumns=True).unionByName(kinds[2], allowMissingColumns=True)
    return rows.groupBy("log_date").agg(
        F.hll_sketch_agg("client_id", DISTINCT_SKETCH_LG).alias("clients"),
        F.hll_sketch_agg("ip_address", DISTINCT_SKETCH_LG).alias("servers"),
        F.kll_sketch_agg_double("credit", QUANTILE_SKETCH_K).alias("credits"),
    )


def rolling_activity(daily: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Figures over the ``days`` dates up to and including each date, from the rows of :func:`daily_activity`.

    Every date from the first to the last has a row. Distinct counts are estimates, and quantiles are credits
    that were really given, of nearly the right rank.
    """
    covered = daily.withColumn("log_date", F.explode(F.sequence("log_date", F.date_add("log_date", days - 1))))
    merged = covered.groupBy("log_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("servers")).alias("n_servers"),
        F.kll_merge_agg_double("credits", QUANTILE_SKETCH_K).alias("credits"),
    )
    given = F.kll_sketch_get_n_double("credits") > 0
    quantiles = {"credit_p50": 0.5, "credit_p95": 0.95}
    found = merged.select("log_date", "n_clients", "n_servers", *[
        F.when(given, F.kll_sketch_get_quantile_double("credits", F.lit(q))).alias(name) for name, q in quantiles.items()
    ])
    dates = daily.agg(F.explode(F.sequence(F.min("log_date"), F.max("log_date"))).alias("log_date"))
    return dates.join(found, "log_date", "left").withColumns(
        {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("n_clients", "n_servers")}
    )
