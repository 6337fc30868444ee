"""Access to the log tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotlog import schemas


@dataclass(frozen=True)
class LogTables:
    """The log tables of one collection: archived lines, delivery manifest, live captures, lookups, machines.

    Each attribute is read lazily from ``<folder>/<name>.parquet`` and checked against its schema.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return schemas.validate(df, schema, name)

    @property
    def log_lines(self) -> DataFrame:
        return self._read("log_lines", schemas.LOG_LINES)

    @property
    def log_files(self) -> DataFrame:
        return self._read("log_files", schemas.LOG_FILES)

    @property
    def live_lines(self) -> DataFrame:
        return self._read("live_lines", schemas.LIVE_LINES)

    @property
    def ip_responses(self) -> DataFrame:
        return self._read("ip_responses", schemas.IP_RESPONSES)

    @property
    def file_machines(self) -> DataFrame:
        return self._read("file_machines", schemas.FILE_MACHINES)


def read_log_tables(spark: SparkSession, folder: str) -> LogTables:
    """The log tables stored under ``folder``."""
    return LogTables(spark, folder)
