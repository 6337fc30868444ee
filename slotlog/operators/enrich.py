"""Server lookups attached to connections, repeatable connection samples and provider tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields taken from a cached address lookup; the key "as" becomes the column as_name.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("isp", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("as", T.StringType()),
    ]
)
PROVIDER_COLUMNS = ["status", "isp", "org", "country", "city", "as_name"]


def parse_responses(ip_responses: DataFrame) -> DataFrame:
    """One row per address with the lookup fields; invalid or null JSON gives nulls."""
    # As the only element of an array, a response with anything before or behind its object is invalid.
    listed = F.concat(F.lit("["), "response_json", F.lit("]"))
    parsed = F.from_json(listed, T.ArrayType(RESPONSE_SCHEMA), {"allowSingleQuotes": "false"})
    info = F.when(F.size(parsed) == 1, F.get(parsed, 0))
    return ip_responses.select(
        "ip_address",
        info["status"].alias("status"),
        info["isp"].alias("isp"),
        info["org"].alias("org"),
        info["country"].alias("country"),
        info["city"].alias("city"),
        info["as"].alias("as_name"),
    )


def connection_enrichment(connections: DataFrame, ip_responses: DataFrame) -> DataFrame:
    """Every connection event once, with the cached lookup of its address (nulls when unknown).

    The lookup table has one row per address. Spark broadcasts it when its measured size is under
    the broadcast threshold and shuffles otherwise; adaptive execution splits a hot address.
    """
    lookup = parse_responses(ip_responses)
    return connections.join(lookup, "ip_address", "left").select(
        "client_id",
        "log_file_name",
        "line_no",
        "log_date",
        "log_timestamp",
        "folding_slot",
        "work_unit",
        "ip_address",
        *PROVIDER_COLUMNS,
    )


def connection_sample(connections: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``n`` connection events, drawn without replacement.

    Events are ordered by a seeded 64-bit hash of their line key and the first ``n`` are kept, a
    distributed top-n: every event can be drawn and the same seed gives the same rows.
    """
    key = ["client_id", "log_file_name", "line_no"]
    draw = F.xxhash64(F.lit(seed), *key)
    return (
        connections.withColumn("_draw", draw)
        .orderBy("_draw", *key)
        .limit(n)
        .select(
            "client_id",
            "log_file_name",
            "line_no",
            "log_timestamp",
            "folding_slot",
            "work_unit",
            "ip_address",
        )
    )


def server_provider_report(enriched: DataFrame) -> DataFrame:
    """Connection events per (isp, org) of the contacted server; unknowns fall in (null, null)."""
    return enriched.groupBy("isp", "org").agg(F.count(F.lit(1)).alias("n"))
