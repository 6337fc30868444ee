"""Running scans that stay parallel when one key holds a large share of the rows.

A running total over a key is normally one window partitioned by that key, which puts the whole
key into one task. Here each key's rows are cut into contiguous buckets of the total order (line
chunks of a file, or time buckets). Each bucket is scanned on its own, a small per-bucket summary is
prefix-summed across buckets, and the bucket offsets are joined back. The row-level table is only
ever partitioned by (key, bucket), so the largest task is one bucket, not one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel bucket for rows whose order value is null; it sorts after every real bucket.
LAST_BUCKET = (1 << 62)


def bucket_or_last(bucket: Column) -> Column:
    """The bucket index, or the sentinel that sorts last when the order value is null."""
    return F.coalesce(bucket, F.lit(LAST_BUCKET).cast("long"))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str | Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to this row.

    Rows are ordered by the ``bucket`` column or columns (non-null values that grow with the
    order) and then by ``order`` within a bucket. With ``inclusive=False`` the current row is left
    out.
    """
    keys = list(keys)
    buckets = [bucket] if isinstance(bucket, str) else list(bucket)
    in_bucket = Window.partitionBy(*keys, *buckets).orderBy(*order)
    frame = in_bucket.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    local = F.coalesce(F.sum(value).over(frame), F.lit(0))

    totals = df.groupBy(*keys, *buckets).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *buckets,
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_bucket_offset"),
    )
    return (
        df.withColumn("_local", local)
        .join(offsets, [*keys, *buckets], "left")
        .withColumn(out, F.col("_bucket_offset") + F.col("_local"))
        .drop("_local", "_bucket_offset")
    )


# Buckets of a scan in file order; the second column comes from ``with_line_chunk``.
FILE_BUCKETS = ["log_file_name", "_line_chunk"]


def with_line_chunk(df: DataFrame, chunk_lines: int = 1_000_000) -> DataFrame:
    """Add the chunk of its file that a line lies in, so that ``FILE_BUCKETS`` can bucket a scan."""
    return df.withColumn("_line_chunk", F.floor(F.col("line_no") / chunk_lines).cast("long"))


def last_earlier(df: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add, for every name in ``values``, its last non-null value among earlier lines of the same ``keys``.

    Lines are in file order: by file name, then by line number. ``df`` comes from ``with_line_chunk``.
    """
    rows = df.withColumns({f"_{name}_here": value for name, value in values.items()})
    bucket = [*keys, *FILE_BUCKETS]
    seen = [
        F.max_by(f"_{n}_here", F.when(F.col(f"_{n}_here").isNotNull(), F.col("line_no"))).alias(f"_{n}_last")
        for n in values
    ]
    before = Window.partitionBy(*keys).orderBy(*FILE_BUCKETS).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*bucket).agg(*seen).select(
        *bucket, *[F.last(f"_{n}_last", ignorenulls=True).over(before).alias(f"_{n}_carried") for n in values]
    )
    in_bucket = Window.partitionBy(*bucket).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{n}_own": F.last(f"_{n}_here", ignorenulls=True).over(in_bucket) for n in values})
    return rows.join(carried, bucket, "left").select(
        *df.columns, *[F.coalesce(f"_{n}_own", f"_{n}_carried").alias(n) for n in values]
    )
