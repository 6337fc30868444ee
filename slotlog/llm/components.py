"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    A large star moves neighbours above the node, a small star those below it and the node itself.
    Each is a grouped minimum joined back, so no node's neighbours are gathered in one place.
    """
    ways = links.select("a", "b").union(links.select("b", "a")).toDF("node", "next")
    if not large:
        ways = ways.where("next < node")
    least = ways.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = ways.where("next > node") if large else ways
    stars = moved.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    if not large:
        stars = stars.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return stars.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected to, ``root``, for every linked node.

    ``links`` has columns ``a`` and ``b``. Links stay in distributed tables throughout; only their
    count and a checksum come back after each round, to see whether anything still changes.
    """
    state = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    links = materialised(links.where("a <> b"))
    before = None
    while (now := links.select(state).first()[0]) != before:
        before = now
        links = materialised(_star(_star(links, large=True), large=False))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b")).distinct()
