"""Small hand-written log files for tests; all names, hosts and numbers are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.functions import file_date
from slotlog.operators import normalize
from slotlog.sources.lines import kept


def raw_lines(spark: SparkSession, files: dict[tuple[str, str], list[str]]) -> DataFrame:
    """Raw rows of the given files: (client, file name) -> lines in file order."""
    rows = [
        (client, name, i + 1, message)
        for (client, name), messages in files.items()
        for i, message in enumerate(messages)
    ]
    df = spark.createDataFrame(
        rows, "client_id string, log_file_name string, line_no bigint, message string"
    )
    return df.withColumn("log_date", file_date("log_file_name"))


def clean_of(spark: SparkSession, files: dict[tuple[str, str], list[str]], chunk_lines: int = 1_000_000) -> DataFrame:
    return normalize.clean_lines(kept(raw_lines(spark, files)), chunk_lines)


def as_dicts(df: DataFrame, order: list[str]) -> list[dict]:
    return [r.asDict() for r in df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).collect()]
