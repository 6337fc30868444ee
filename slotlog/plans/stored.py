"""Materialising an intermediate table once, to cut lineage for plans that read it many times."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from slotlog.session import checkpoint_folder


def store_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back.

    With a checkpoint folder configured for the session (``spark.checkpoint.dir``, shared by the
    cluster), ``df`` is written there as Parquet and read back, so every later branch of a plan
    scans only the columns it needs instead of recomputing ``df``. Without one, ``df`` is
    persisted in executor memory and disk instead, and recomputed from lineage if an executor is
    lost.
    """
    spark = df.sparkSession
    base = checkpoint_folder(spark)
    if not base:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{base.rstrip('/')}/slotlog-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
