"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import re
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores appended until no column of ``df`` is called so."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it.

    A plain column would be worked out anew at each reference where the optimiser moves a filter.
    """
    return F.get(F.transform(F.array(value), use), 0)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A session on one machine that has none gets a new temporary folder; a cluster must name one in
    ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    The folder is shared by the cluster, so the rows survive lost executors. With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes them once unused. Only
    narrow tables (keys, hashes, counts) and samples of bounded size go through here, never all texts.
    """
    context = df.sparkSession.sparkContext
    shared_folder(df.sparkSession)
    # Shuffle files go when the driver collects the garbage of finished steps; long before it would by
    # itself, they could fill the disks.
    gc.collect()
    context._jvm.System.gc()
    return df.checkpoint()


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow array in a row, and the offset where each text starts.

    The offsets have one entry more than there are texts; a null text has no bytes.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if texts.null_count and np.diff(bounds)[texts.is_null().to_numpy(zero_copy_only=False)].any():
        return utf8_parts(texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else ""))
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes each; a longer row stands alone."""
    row = 0
    while row < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        end = max(row + 1, min(end, len(bounds) - 1))
        yield row, end
        row = end
