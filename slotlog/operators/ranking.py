"""Top-k with ties, without a global window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most ``k``, with the rank.

    rank = 1 + the number of rows with a strictly greater value. The k-th largest value is found
    with a distributed top-k (each partition keeps k rows), so it is a one-row threshold; rows at or
    above it are exactly those ranked k or better. Ranks are then computed over the at most k
    distinct values above the threshold, a table of bounded size, and joined back.
    """
    ranked_values = df.filter(F.col(value).isNotNull())
    threshold = (
        ranked_values.select(value).orderBy(F.col(value).desc()).limit(k).agg(
            F.min(value).alias("_threshold")
        )
    )
    kept = ranked_values.join(
        F.broadcast(threshold), F.col(value) >= F.col("_threshold"), "inner"
    ).drop("_threshold")
    # At most k distinct values lie at or above the k-th largest value.
    values = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        value, (F.coalesce(F.sum("_n").over(by_value), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), value, "inner")
