"""Mixing sources to target weights by Poisson replication.

A source should make up a given share of the mixture, so each of its documents must appear at some
mean rate: once for a source that already has its share, more often for a small source that counts
for much, less than once for the reverse. The number of copies of a document is drawn from the
Poisson distribution with that mean by inverting it at a number hashed from a seed and the document,
so a rerun, or a task run again, gives the same mixture. All copies are then shuffled globally.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import free_name, materialised

# A larger mean is split into equal parts of at most this size, whose draws are added up, as sums
# of Poisson numbers are Poisson again. It keeps every table of probabilities short.
LARGEST_PART = 32
# Source tables up to this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_SOURCES = 100_000


def source_sizes(docs: DataFrame, source: str = "source", size: str | Column = "text") -> DataFrame:
    """Characters of text per source, null being a source of its own: ``source``, ``size``."""
    measure = F.coalesce(F.char_length(size), F.lit(0)) if isinstance(size, str) else size
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(measure).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights proportional to a power of each source's size: below 1 lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson number with this mean, until the rest is negligible."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(so_far["below"], F.array(F.element_at(so_far["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), first, add, lambda done: done["below"])


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """How often each source's documents appear on average: ``source``, ``rate``.

    ``total`` is the size of the mixture, by default that of all sources together. A source without
    a positive weight, or without any text, has rate 0.
    """
    wanted = weights.groupBy("source").agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = materialised(
        sizes.alias("s")
        .join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "s.size", F.when(F.col("s.size") > 0, F.col("w.weight")).alias("weight"))
    )
    sums = both.agg(F.sum("size"), F.sum("weight")).first()
    total = sums[0] if total is None else total
    rate = F.col("weight") / F.lit(sums[1] or 1.0) * F.lit(total or 0.0) / F.col("size")
    return both.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    key: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 17,
    copy_column: str = "copy_number",
) -> DataFrame:
    """Every document as often as drawn for it, in a globally shuffled order.

    ``rates`` has one row per ``source`` with its mean ``rate``; documents of other sources do not
    appear. Draws depend on ``key`` and ``seed``, so identical rows are drawn alike. The result has
    the columns of ``docs`` and the copy's number from 1; a column of that name in ``docs`` gives way.
    """
    docs = docs.drop(copy_column)
    rate, joined, parts, below = (free_name(docs, n) for n in ("mean_rate", "rate_source", "parts", "below"))
    table = rates.where("rate > 0").select(F.col("source").alias(joined), F.col("rate").alias(rate))
    table = table.withColumn(parts, F.greatest(F.lit(1), F.ceil(F.col(rate) / LARGEST_PART)).cast("int"))
    table = table.withColumn(below, _cumulative(F.col(rate) / F.col(parts)))
    if table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)

    identity = [F.struct(F.coalesce(F.col(c).cast("string"), F.lit("")), F.col(c).isNull()) for c in key]
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col(parts)),
        F.lit(0),
        lambda drawn, part: drawn + F.size(F.filter(below, lambda p: p <= _uniform(F.lit(seed), part, *identity))),
    )
    place = F.xxhash64(F.lit(seed + 1), F.col(copy_column), *identity)
    drawn = docs.join(table, F.col(source).eqNullSafe(F.col(joined))).withColumn(parts, copies)
    return (
        drawn.where(F.col(parts) > 0)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(parts))).alias(copy_column))
        .repartition(place)
        .sortWithinPartitions(place)
    )
